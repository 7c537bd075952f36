"""The day from which a group's values changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def turning_points(rows: DataFrame, group: str, day: str, value: str, least: int = 10) -> DataFrame:
    """For each group the day that splits its values into the two most different parts.

    A day counts when at least ``least`` values lie before it and as many from it
    on. ``strength`` is the distance of both means, scaled by
    sqrt(before * after / (before + after)) and rounded to 6 decimals; ties go to
    the earliest day. Groups without such a day have no row. Values are summed by
    day first, so a group is never larger than its number of days. No column may
    hold nulls.
    """
    days = rows.groupBy(group, day).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    ordered = Window.partitionBy(group)
    before = ordered.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    # Counted from the last day backwards, as sums up to the end of a window are slow.
    after = ordered.orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, 0)
    parts = days.select(group, day, F.sum("n").over(before).alias("b"), F.sum("total").over(before).alias("sum_b"),
                        F.sum("n").over(after).alias("a"), F.sum("total").over(after).alias("sum_a")).where((F.col("b") >= least) & (F.col("a") >= least))
    b, a = F.col("b"), F.col("a")
    means = parts.withColumns({"mean_before": F.col("sum_b") / b, "mean_after": F.col("sum_a") / a})
    strength = F.round(F.abs(F.col("mean_after") - F.col("mean_before")) * F.sqrt(a * b / (a + b)), 6)
    best = means.groupBy(group).agg(F.max(F.struct(strength.alias("strength"), (-F.unix_date(day)).alias("early"), F.col(day).alias("turned_on"),
                                                   "b", "mean_before", "a", "mean_after")).alias("t"))
    return best.select(group, "t.turned_on", F.col("t.b").alias("reviews_before"), "t.mean_before",
                       F.col("t.a").alias("reviews_after"), "t.mean_after", "t.strength")
