"""Evaluation of binary predictions: decisions from logits, confusion
matrices, scores, reports, losses, learning curves and early stopping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLASS_NAMES = {1: "Airplane", 0: "Not Airplane"}


def logit_score(logit: str = "logit", logits: str = "logits") -> Column:
    """z from a single logit, or logits[1] - logits[0] for two-output rows."""
    return F.coalesce(F.col(logit), F.get(F.col(logits), 1) - F.get(F.col(logits), 0))


def is_valid_score(z: Column) -> Column:
    return z.isNotNull() & ~F.isnan(z)


def sigmoid(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))


def softplus(x: Column) -> Column:
    """ln(1 + e^x), stable for large |x|."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def decide(df: DataFrame, logit: str = "logit", logits: str = "logits", names=CLASS_NAMES) -> DataFrame:
    """probability, prediction, prediction_inclusive, class name and
    confidence = 100 * max(p, 1 - p).

    A single logit z gives p = sigmoid(z) and class 1 when p > 0.5
    (inclusive: p >= 0.5). Two logits give the softmax probability of index 1
    and the index of the larger logit, ties to 0 (inclusive: ties to 1).
    """
    z = logit_score(logit, logits)
    p = sigmoid(z)
    single = F.col(logit).isNotNull()
    l0, l1 = F.get(F.col(logits), 0), F.get(F.col(logits), 1)
    strict = F.when(single, p > 0.5).otherwise(l1 > l0)
    inclusive = F.when(single, p >= 0.5).otherwise(l1 >= l0)
    name = F.lit(None).cast("string")
    for k, v in names.items():
        name = F.when(F.col("prediction") == k, F.lit(v)).otherwise(name)
    return (df.withColumn("probability", p)
            .withColumn("prediction", F.when(strict, 1).otherwise(0).cast("int"))
            .withColumn("prediction_inclusive", F.when(inclusive, 1).otherwise(0).cast("int"))
            .withColumn("name", name)
            .withColumn("confidence", 100 * F.greatest(F.col("probability"), 1 - F.col("probability"))))


def confusion_matrix(pred: DataFrame, by=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per group and (label, prediction) cell, all four cells present."""
    by = list(by)
    counts = pred.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    groups = pred.select(*by).distinct() if by else pred.sparkSession.range(1).select()
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                                for a in (0, 1) for b in (0, 1)]))
    grid = groups.select(*by, cells.alias("__c")).select(*by, "__c.*")
    return (grid.join(counts, by + ["label", "prediction"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
            .select(*by, F.col("label").cast("int"), F.col("prediction").cast("int"), "count"))


def confusion_rates(cm: DataFrame, by=()) -> DataFrame:
    w = Window.partitionBy(*by, "label")
    return cm.withColumn("rate", F.try_divide(F.col("count").cast("double"), F.sum("count").over(w).cast("double"))
                         ).drop("count")


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def cell_totals(cm: DataFrame, by=()) -> DataFrame:
    """tp, fp, fn, tn per group from a confusion matrix."""
    def cell(a, b):
        return F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("count")).otherwise(0))
    return cm.groupBy(*by).agg(cell(1, 1).alias("tp"), cell(0, 1).alias("fp"),
                               cell(1, 0).alias("fn"), cell(0, 0).alias("tn"))


def class_scores(tp, fp, fn):
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    f1 = _safe_div(2 * tp, 2 * tp + fp + fn)
    return precision, recall, f1


def scores(cm: DataFrame, by=(), averages=("binary", "macro")) -> DataFrame:
    """accuracy (fraction), precision, recall, F1 for class 1 ('binary') and
    the plain mean over both classes ('macro'); zero denominators give 0."""
    t = cell_totals(cm, by)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    acc = _safe_div(tp + tn, tp + fp + fn + tn)
    p1, r1, f1 = class_scores(tp, fp, fn)
    p0, r0, f0 = class_scores(tn, fn, fp)
    parts = []
    if "binary" in averages:
        parts.append(t.select(*by, F.lit("binary").alias("average"), acc.alias("accuracy"),
                              p1.alias("precision"), r1.alias("recall"), f1.alias("f1")))
    if "macro" in averages:
        parts.append(t.select(*by, F.lit("macro").alias("average"), acc.alias("accuracy"),
                              ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                              ((f0 + f1) / 2).alias("f1")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classification_report(pred: DataFrame) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'."""
    t = cell_totals(confusion_matrix(pred))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1, f1 = class_scores(tp, fp, fn)
    p0, r0, f0 = class_scores(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _safe_div(tp + tn, n)
    rows = [("0", p0, r0, f0, s0), ("1", p1, r1, f1, s1), ("accuracy", acc, acc, acc, n),
            ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
            ("weighted avg", _safe_div(p0 * s0 + p1 * s1, n), _safe_div(r0 * s0 + r1 * s1, n),
             _safe_div(f0 * s0 + f1 * s1, n), n)]
    structs = [F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support")) for name, p, r, f, s in rows]
    return t.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def log_loss(df: DataFrame, z: Column, label: str = "label", pos_weight: float = 1.0, by=()) -> DataFrame:
    """Mean of -(w*y*ln p + (1-y)*ln(1-p)) over rows (not over total weight)."""
    y = F.col(label).cast("double")
    per_row = pos_weight * y * softplus(-z) + (1 - y) * softplus(z)
    return df.groupBy(*by).agg(F.avg(per_row).alias("loss")).withColumn("pos_weight", F.lit(float(pos_weight)))


METRICS = ["loss", "acc", "prec", "rec", "f1"]


def auc(df: DataFrame, label: str, score: str, by=(), buckets: int = 1024) -> DataFrame:
    """Per group the share of pairs of a row labelled 1 and one labelled 0 in which the first has the higher score.

    Equal scores count half. Rows are counted by score first; running sums over
    those counts then give the exact share without comparing pairs. The sums run
    within ranges of scores, so no task sorts all of a group. Null when either
    label has no rows. Scores must not be null or NaN.
    """
    by = list(by)
    counts = df.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    bounds = counts.agg(F.min(score), F.max(score)).first()
    low, width = bounds[0] or 0.0, ((bounds[1] or 0.0) - (bounds[0] or 0.0)) / buckets or 1.0
    counts = counts.withColumn("range", F.floor((F.col(score) - low) / width))
    before = lambda *within: F.coalesce(F.sum("zeros").over(Window.partitionBy(*by, *within).orderBy("range" if not within else score)
                                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy(*by, "range").agg(F.sum("zeros").alias("zeros")).withColumn("lower", before()).drop("zeros")
    counts = counts.withColumn("below", before("range")).join(F.broadcast(ranges), [*by, "range"])
    exact = lambda c: F.col(c).cast("decimal(19, 0)")
    # Twice the pairs won, as ties count half.
    won = F.sum((exact("ones") * (2 * (exact("below") + exact("lower")) + exact("zeros"))).cast("decimal(38, 0)"))
    pairs = F.sum("ones").cast("double") * F.sum("zeros").cast("double")
    return counts.groupBy(*by).agg(F.try_divide(won.cast("double"), 2 * pairs).alias("auc"))


def learning_curves(history: DataFrame) -> DataFrame:
    structs = [F.struct(F.lit(m).alias("metric"), F.col(f"train_{m}").alias("train"),
                        F.col(f"test_{m}").alias("test")) for m in METRICS]
    return history.select("run", "epoch", F.explode(F.array(*structs)).alias("r")).select("run", "epoch", "r.*")


def early_stop(history: DataFrame, patience: int = 3, loss: str = "test_loss") -> DataFrame:
    """Per run: the first epoch that is the ``patience``-th in a row without a
    lower loss than all earlier epochs (else the last epoch), and the best
    epoch up to it. NaN losses never improve; the first epoch always does.

    Runs hold a few dozen epochs, so windows per run are small.
    """
    w_run = Window.partitionBy("run").orderBy("epoch")
    valid = ~F.isnan(F.col(loss)) & F.col(loss).isNotNull()
    best_before = F.min(F.when(valid, F.col(loss))).over(w_run.rowsBetween(Window.unboundedPreceding, -1))
    first = F.row_number().over(w_run) == 1
    improved = first | (valid & (best_before.isNull() | (F.col(loss) < best_before)))
    h = history.select("run", "epoch", loss).withColumn("__imp", improved)
    misses = F.sum(F.when(F.col("__imp"), 0).otherwise(1)).over(w_run.rowsBetween(-(patience - 1), 0))
    seen = F.count(F.lit(1)).over(w_run.rowsBetween(-(patience - 1), 0))
    h = h.withColumn("__stop", (misses == patience) & (seen == patience))
    stops = h.groupBy("run").agg(F.min(F.when(F.col("__stop"), F.col("epoch"))).alias("__first_stop"),
                                 F.max("epoch").alias("__last"))
    stops = stops.select("run", F.coalesce("__first_stop", "__last").alias("stop_epoch"),
                         F.col("__first_stop").isNotNull().alias("stopped"))
    upto = h.join(stops, "run").where(F.col("epoch") <= F.col("stop_epoch"))
    best = upto.groupBy("run").agg(
        F.min(F.when(~F.isnan(F.col(loss)) & F.col(loss).isNotNull(), F.struct(F.col(loss), F.col("epoch"))))
        .alias("__b"))
    return (stops.join(best, "run", "left")
            .select("run", F.col("stop_epoch").cast("int"), "stopped",
                    F.col("__b.epoch").cast("int").alias("best_epoch"), F.col("__b")[loss].alias("best_loss")))


def macro_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Plain mean of both classes' F1 (a zero denominator gives 0)."""
    p = pred.select(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))
    return float(scores(confusion_matrix(p), averages=("macro",)).first()["f1"])


try:
    from pyspark.ml.evaluation import Evaluator
    from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol

    class MacroF1Evaluator(Evaluator, HasLabelCol, HasPredictionCol):
        """Macro F1 for MLlib tuning (``CrossValidator``, ``TrainValidationSplit``).

        MLlib's multiclass ``f1`` weights classes by size; model selection
        here ranks settings by the unweighted mean of the two classes' F1.
        Larger is better.
        """

        def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
            super().__init__()
            self._set(labelCol=labelCol, predictionCol=predictionCol)

        def _evaluate(self, dataset: DataFrame) -> float:
            return macro_f1(dataset, self.getLabelCol(), self.getPredictionCol())

        def isLargerBetter(self) -> bool:
            return True
except ImportError:
    MacroF1Evaluator = None
