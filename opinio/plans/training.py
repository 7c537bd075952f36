"""Jobs over training logs: per-item prediction logs and per-epoch metric
histories of image-classifier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.operators import cutoffs as co
from opinio.operators import evaluation as ev
from opinio.session import cut_lineage, new_output_path
from opinio.sources.tables import read_table, write_table

GROUP = ["run", "epoch", "split"]
METRIC_COLUMNS = ["train_loss", "test_loss", "train_acc", "test_acc", "train_prec", "test_prec",
                  "train_rec", "test_rec", "train_f1", "test_f1"]


def latest_predictions(log: DataFrame) -> DataFrame:
    """One row per (run, epoch, split, item): the earliest logged, ties to the
    smaller log_id. A grouped min of a struct combines map-side."""
    cols = [c for c in log.columns if c not in ("logged_at", "log_id")]
    first = F.min(F.struct("logged_at", "log_id", *[c for c in cols if c not in GROUP + ["item_id"]]))
    kept = log.groupBy(*GROUP, "item_id").agg(first.alias("__f"))
    return kept.select(*GROUP, "item_id", "__f.*")


def scored_log(spark: SparkSession, root: str) -> DataFrame:
    """Kept prediction-log rows with a valid score z."""
    log = latest_predictions(read_table(spark, root, "prediction_log"))
    z = ev.logit_score()
    return log.withColumn("z", z).where(ev.is_valid_score(F.col("z")))


def decide(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "prediction_log")
    z = ev.logit_score()
    valid = log.where(ev.is_valid_score(z))
    return ev.decide(valid).select("log_id", "probability", "prediction", "prediction_inclusive", "name",
                                   "confidence")


def _decided(spark, root):
    return ev.decide(scored_log(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(_decided(spark, root), GROUP)


def confusion_rates(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_rates(confusion_matrix(spark, root), GROUP)


def classification_scores(spark: SparkSession, root: str) -> DataFrame:
    return ev.scores(confusion_matrix(spark, root), GROUP)


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    rows = scored_log(spark, root)
    a = ev.log_loss(rows, F.col("z"), "label", 1.0, GROUP)
    b = ev.log_loss(rows, F.col("z"), "label", 9.0, GROUP)
    return a.unionByName(b).select(*GROUP, "pos_weight", "loss")


def epoch_metrics(decided: DataFrame) -> DataFrame:
    """The 11-column metric history per run and epoch from scored rows."""
    y = F.col("label")
    per = decided.groupBy(*GROUP).agg(
        F.avg(ev.softplus(F.col("z")) - y * F.col("z")).alias("loss"),
        (100 * F.avg(F.when(F.col("prediction") == y, 1.0).otherwise(0.0))).alias("acc"),
        F.count_if((y == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((y == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((y == 1) & (F.col("prediction") == 0)).alias("fn"))
    p, r, f = ev.class_scores(F.col("tp"), F.col("fp"), F.col("fn"))
    per = per.select("run", "epoch", "split", "loss", "acc", p.alias("prec"), r.alias("rec"), f.alias("f1"))
    wide = per.groupBy("run", "epoch").pivot("split", ["train", "test"]).agg(
        *[F.first(m).alias(m) for m in ev.METRICS])
    return wide.select("run", "epoch", *[F.col(f"{c.split('_')[0]}_{c.split('_')[1]}") for c in METRIC_COLUMNS])


def epoch_metrics_from_log(spark: SparkSession, root: str) -> DataFrame:
    return epoch_metrics(_decided(spark, root))


def latest_history(history: DataFrame) -> DataFrame:
    """One row per (run, epoch): the row with the latest logged_at."""
    last = F.max(F.struct("logged_at", *METRIC_COLUMNS)).alias("__l")
    return history.groupBy("run", "epoch").agg(last).select("run", "epoch", *[f"__l.{c}" for c in METRIC_COLUMNS],
                                                             "__l.logged_at")


def store_history(spark: SparkSession, history: DataFrame, path: str | None = None) -> DataFrame:
    """Write a metric history partitioned by run and read it back with the types it was written with."""
    path = path or new_output_path(spark, "metric_history")
    write_table(history, path, partition_by=["run"])
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def metric_history_latest(spark: SparkSession, root: str) -> DataFrame:
    stored = store_history(spark, read_table(spark, root, "epoch_history"))
    return latest_history(stored).select("run", "epoch", *METRIC_COLUMNS, "logged_at")


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    return ev.learning_curves(latest_history(read_table(spark, root, "epoch_history")))


def early_stop_epoch(spark: SparkSession, root: str) -> DataFrame:
    return ev.early_stop(latest_history(read_table(spark, root, "epoch_history")), 3)


def choose_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per run and epoch, the cut-off with the best F1 on training images, and what it gains over 0.5 on test images."""
    by = ["run", "epoch"]
    rows = cut_lineage(scored_log(spark, root).select(*GROUP, "label", F.col("z").alias("score")))
    chosen = cut_lineage(co.best_cutoffs(rows.where("split = 'train'"), by))
    measured = co.cutoff_scores(rows.where("split = 'test'"), chosen, by)
    return measured.select(*by, "cutoff_score", ev.sigmoid(F.col("cutoff_score")).alias("cutoff"), F.col("f1").alias("train_f1"),
                           F.col("precision").alias("test_precision"), F.col("recall").alias("test_recall"), "test_f1",
                           F.col("f1_default").alias("test_f1_default"))


def learning_history(decided: DataFrame) -> DataFrame:
    """How a run learned each item: epochs seen, epochs wrong, times forgotten, and the epoch from which on it stayed right.

    ``decided`` has one row for each run, split, item and epoch, with label and
    prediction. An item is forgotten when a wrong row follows a right one.
    """
    item = ["run", "split", "item_id"]
    rows = decided.select(*item, "epoch", (F.col("prediction") == F.col("label")).alias("right"))
    rows = rows.withColumn("was_right", F.lag("right").over(Window.partitionBy(*item).orderBy("epoch")))
    right, was_right = F.col("right"), F.coalesce("was_right", F.lit(False))
    # The last epoch in which the item turned right starts its final streak, if it ends right.
    turned = F.max(F.when(right & ~was_right, F.col("epoch")))
    return rows.groupBy(*item).agg(F.count("*").alias("epochs"), F.count_if(~right).alias("wrong_epochs"),
                                   F.count_if(~right & was_right).alias("forgotten"),
                                   F.when(F.max_by("right", "epoch"), turned).alias("learned_epoch"))


def image_learning_history(spark: SparkSession, root: str) -> DataFrame:
    """The learning history of every image in the prediction log, with its class."""
    classes = read_table(spark, root, "image_samples", ["image_id", "class_id"]).withColumnRenamed("image_id", "item_id")
    return (learning_history(_decided(spark, root)).join(classes, "item_id", "left")
            .select("run", "split", "item_id", "class_id", "epochs", "wrong_epochs", "forgotten", "learned_epoch"))


# --- reference SQL (DuckDB, tables as views under their names) --------------

_SCORE = "coalesce(logit, logits[2] - logits[1])"
_VALID = f"{_SCORE} IS NOT NULL AND NOT isnan({_SCORE})"
_KEPT = (f"kept AS (SELECT *, {_SCORE} AS z FROM prediction_log "
         "QUALIFY row_number() OVER (PARTITION BY run, epoch, split, item_id ORDER BY logged_at, log_id) = 1), "
         "valid AS (SELECT *, CASE WHEN logit IS NOT NULL THEN 1 / (1 + exp(-z)) > 0.5 "
         "ELSE logits[2] > logits[1] END AS yhat FROM kept WHERE z IS NOT NULL AND NOT isnan(z))")

DECIDE_SQL = (
    f"WITH s AS (SELECT log_id, logit, logits, {_SCORE} AS z FROM prediction_log WHERE {_VALID}), "
    "p AS (SELECT *, 1 / (1 + exp(-z)) AS probability FROM s) "
    "SELECT log_id, probability, "
    "CAST(CASE WHEN (logit IS NOT NULL AND probability > 0.5) OR (logit IS NULL AND logits[2] > logits[1]) "
    "THEN 1 ELSE 0 END AS INTEGER) AS prediction, "
    "CAST(CASE WHEN (logit IS NOT NULL AND probability >= 0.5) OR (logit IS NULL AND logits[2] >= logits[1]) "
    "THEN 1 ELSE 0 END AS INTEGER) AS prediction_inclusive, "
    "CASE WHEN (logit IS NOT NULL AND probability > 0.5) OR (logit IS NULL AND logits[2] > logits[1]) "
    "THEN 'Airplane' ELSE 'Not Airplane' END AS name, 100 * greatest(probability, 1 - probability) AS confidence FROM p")

CONFUSION_MATRIX_SQL = (
    f"WITH {_KEPT}, g AS (SELECT DISTINCT run, epoch, split FROM valid), "
    "c AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction)), "
    "n AS (SELECT run, epoch, split, label, CAST(yhat AS INTEGER) AS prediction, count(*) AS cnt FROM valid "
    "GROUP BY ALL) "
    "SELECT g.run, g.epoch, g.split, CAST(c.label AS INTEGER) AS label, CAST(c.prediction AS INTEGER) AS prediction, "
    "coalesce(n.cnt, 0) AS count FROM g CROSS JOIN c LEFT JOIN n ON g.run = n.run AND g.epoch = n.epoch "
    "AND g.split = n.split AND c.label = n.label AND c.prediction = n.prediction")

CONFUSION_RATES_SQL = (
    f"SELECT run, epoch, split, label, prediction, count / NULLIF(sum(count) OVER "
    f"(PARTITION BY run, epoch, split, label), 0) AS rate FROM ({CONFUSION_MATRIX_SQL})")

_CELLS = (f"t AS (SELECT run, epoch, split, sum(count) FILTER (WHERE label = 1 AND prediction = 1) AS tp, "
          "sum(count) FILTER (WHERE label = 0 AND prediction = 1) AS fp, "
          "sum(count) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
          f"sum(count) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM ({CONFUSION_MATRIX_SQL}) GROUP BY ALL)")


def _div(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / NULLIF({b}, 0), 0.0)"


CLASSIFICATION_SCORES_SQL = (
    f"WITH {_CELLS}, s AS (SELECT *, {_div('tp + tn', 'tp + fp + fn + tn')} AS acc, "
    f"{_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('2 * tp', '2 * tp + fp + fn')} AS f1, "
    f"{_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('2 * tn', '2 * tn + fn + fp')} AS f0 FROM t) "
    "SELECT run, epoch, split, 'binary' AS average, acc AS accuracy, p1 AS precision, r1 AS recall, f1 FROM s "
    "UNION ALL SELECT run, epoch, split, 'macro', acc, (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2 FROM s")


def _softplus(x: str) -> str:
    return f"(greatest({x}, 0) + ln(1 + exp(-abs({x}))))"


LOG_LOSS_SQL = (
    f"WITH {_KEPT}, w AS (SELECT unnest([1.0, 9.0]) AS pos_weight) "
    "SELECT run, epoch, split, CAST(pos_weight AS DOUBLE) AS pos_weight, "
    f"avg(pos_weight * label * {_softplus('-z')} + (1 - label) * {_softplus('z')}) AS loss "
    "FROM valid, w GROUP BY ALL")

EPOCH_METRICS_FROM_LOG_SQL = (
    f"WITH {_KEPT}, s AS (SELECT run, epoch, split, avg({_softplus('z')} - label * z) AS loss, "
    "100 * avg(CASE WHEN CAST(yhat AS INTEGER) = label THEN 1.0 ELSE 0.0 END) AS acc, "
    "count(*) FILTER (WHERE label = 1 AND yhat) AS tp, count(*) FILTER (WHERE label = 0 AND yhat) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND NOT yhat) AS fn FROM valid GROUP BY ALL), "
    f"m AS (SELECT run, epoch, split, loss, acc, {_div('tp', 'tp + fp')} AS prec, {_div('tp', 'tp + fn')} AS rec, "
    f"{_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM s) "
    "SELECT run, epoch, " + ", ".join(
        f"max({m}) FILTER (WHERE split = '{sp}') AS {sp}_{m}"
        for m, sp in [(m, sp) for m in ("loss", "acc", "prec", "rec", "f1") for sp in ("train", "test")])
    + " FROM m GROUP BY run, epoch")

_CUT = "v.split = 'test' AND v.label"
CHOOSE_CUTOFFS_SQL = (
    f"WITH {_KEPT}, g AS (SELECT run, epoch, z, count(*) FILTER (WHERE label = 1) AS ones, count(*) AS n FROM valid "
    "WHERE split = 'train' GROUP BY ALL), "
    "c AS (SELECT run, epoch, z, sum(ones) OVER w AS tp, sum(n) OVER w AS predicted, "
    "sum(ones) OVER (PARTITION BY run, epoch) AS positives FROM g WINDOW w AS (PARTITION BY run, epoch ORDER BY z DESC)), "
    "b AS (SELECT run, epoch, z AS cutoff_score, 2 * tp / (predicted + positives) AS train_f1 FROM c WHERE positives > 0 "
    "QUALIFY row_number() OVER (PARTITION BY run, epoch ORDER BY train_f1 DESC, z DESC) = 1), "
    "t AS (SELECT b.run, b.epoch, cutoff_score, train_f1, "
    f"count(*) FILTER (WHERE {_CUT} = 1 AND z >= cutoff_score) AS tp, count(*) FILTER (WHERE {_CUT} = 0 AND z >= cutoff_score) AS fp, "
    f"count(*) FILTER (WHERE {_CUT} = 1 AND z < cutoff_score) AS fn, count(*) FILTER (WHERE {_CUT} = 1 AND 1 / (1 + exp(-z)) > 0.5) AS tp5, "
    f"count(*) FILTER (WHERE {_CUT} = 0 AND 1 / (1 + exp(-z)) > 0.5) AS fp5, count(*) FILTER (WHERE {_CUT} = 1 AND 1 / (1 + exp(-z)) <= 0.5) AS fn5 "
    "FROM b LEFT JOIN valid v ON v.run = b.run AND v.epoch = b.epoch GROUP BY ALL) "
    "SELECT run, epoch, cutoff_score, 1 / (1 + exp(-cutoff_score)) AS cutoff, train_f1, "
    f"{_div('tp', 'tp + fp')} AS test_precision, {_div('tp', 'tp + fn')} AS test_recall, {_div('2 * tp', '2 * tp + fp + fn')} AS test_f1, "
    f"{_div('2 * tp5', '2 * tp5 + fp5 + fn5')} AS test_f1_default FROM t")

IMAGE_LEARNING_HISTORY_SQL = (
    f"WITH {_KEPT}, r AS (SELECT run, split, item_id, epoch, CAST(yhat AS INTEGER) = label AS ok FROM valid), "
    "h AS (SELECT *, lag(ok) OVER (PARTITION BY run, split, item_id ORDER BY epoch) AS was_ok, "
    "max(epoch) FILTER (WHERE NOT ok) OVER (PARTITION BY run, split, item_id) AS last_wrong FROM r), "
    "i AS (SELECT run, split, item_id, count(*) AS epochs, count(*) FILTER (WHERE NOT ok) AS wrong_epochs, "
    "count(*) FILTER (WHERE NOT ok AND was_ok) AS forgotten, "
    "min(epoch) FILTER (WHERE last_wrong IS NULL OR epoch > last_wrong) AS learned_epoch FROM h GROUP BY ALL) "
    "SELECT run, i.split, item_id, class_id, epochs, wrong_epochs, forgotten, learned_epoch FROM i LEFT JOIN image_samples ON image_id = item_id")
