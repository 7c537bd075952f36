"""Cut-offs for scores: the one that gives the best F1, and what a given one reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.operators import evaluation as ev
from opinio.operators.small import join_dimension
from opinio.session import cut_lineage


def add_lower_totals(table: DataFrame, by, value: str, columns) -> DataFrame:
    """Adds ``all_<c>``, the sum of each column over the group, and ``lower_<c>``, that over its rows with a smaller value.

    ``table`` has one row for each group and value, neither of them null. It is
    dealt by ranges of values, so no task has to sort a large group: rows are
    summed within their range, and the sums of lower ranges are added.
    """
    by = list(by)
    ranges = cut_lineage(table.repartitionByRange(*by, value).withColumn("__range", F.spark_partition_id()))
    before = lambda c, order, *within: F.coalesce(
        F.sum(c).over(Window.partitionBy(*by, *within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = ranges.groupBy(*by, "__range").agg(*[F.sum(c).alias(c) for c in columns])
    sums = sums.select(*by, "__range", *[before(c, "__range").alias(f"__{c}") for c in columns],
                       *[F.sum(c).over(Window.partitionBy(*by)).alias(f"all_{c}") for c in columns])
    inside = ranges.withColumns({f"lower_{c}": before(c, value, "__range") for c in columns})
    joined = inside.join(sums, [*by, "__range"])
    return joined.withColumns({f"lower_{c}": F.col(f"lower_{c}") + F.col(f"__{c}") for c in columns}).drop("__range", *[f"__{c}" for c in columns])


def best_cutoffs(rows: DataFrame, by, label: str = "label", score: str = "score") -> DataFrame:
    """For each group with a row labelled 1, the score that as cut-off gives the highest F1 for class 1.

    Rows from the cut-off upwards count as predicted. Ties go to the greater
    score. Scores must not be null or NaN; infinite ones are fine.
    """
    by = list(by)
    counts = rows.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count("*").alias("rows"))
    sums = add_lower_totals(counts, by, score, ["ones", "rows"]).where("all_ones > 0")
    # F1 = 2TP / (predicted + labelled 1)
    f1 = 2 * (F.col("all_ones") - F.col("lower_ones")) / (F.col("all_rows") - F.col("lower_rows") + F.col("all_ones"))
    best = sums.groupBy(*by).agg(F.max(F.struct(f1.alias("f1"), F.col(score))).alias("best"))
    return best.select(*by, F.col("best")[score].alias("cutoff_score"), F.col("best.f1").alias("f1"))


def cutoff_scores(rows: DataFrame, cutoffs: DataFrame, by, label: str = "label", score: str = "score") -> DataFrame:
    """``cutoffs`` with precision, recall and F1 of class 1 on ``rows``, and ``f1_default``, that of a probability above 0.5.

    Groups without rows get 0 throughout.
    """
    by = list(by)
    joined = join_dimension(rows.select(*by, label, score), cutoffs.select(*by, "cutoff_score"), by)
    predictions = {"chosen": F.col(score) >= F.col("cutoff_score"), "default": ev.sigmoid(F.col(score)) > 0.5}
    one = F.col(label) == 1
    cells = joined.groupBy(*by).agg(*[F.count_if(cell).alias(f"{cell_name}_{name}") for name, p in predictions.items()
                                      for cell_name, cell in (("tp", p & one), ("fp", p & ~one), ("fn", ~p & one))])
    precision, recall, f1 = ev.class_scores(*[F.col(f"{c}_chosen") for c in ("tp", "fp", "fn")])
    default = ev.class_scores(*[F.col(f"{c}_default") for c in ("tp", "fp", "fn")])[2]
    return cutoffs.join(cells, by, "left").select(*cutoffs.columns, precision.alias("precision"), recall.alias("recall"),
                                                  f1.alias("test_f1"), default.alias("f1_default"))
