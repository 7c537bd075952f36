"""Column profiles: missing values, non-blank texts, vocabulary, lengths,
summary statistics, histograms and density curves.

Statistics that look at every value (median, histogram, density) work on
value counts, so a group of any size is reduced map-side first and the
ordered work runs over distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions import text as tx


def _stack(df: DataFrame, names, fields, key: str = "column_name") -> DataFrame:
    """One row per name from a single-row frame with ``<field>__<name>`` columns."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{f}__{n}").alias(f) for f in fields])
               for n in names]
    return df.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, and nulls plus exact '' for strings; ranked largest first."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{f.name}"))
        empty = c.isNull() | (c == "") if isinstance(f.dataType, T.StringType) else c.isNull()
        aggs.append(F.count_if(empty).alias(f"nulls_or_empty__{f.name}"))
    wide = df.agg(*aggs)
    long = _stack(wide, df.columns, ["nulls", "nulls_or_empty"])
    # One row per column of the input: a handful of rows, so one window is fine.
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def nonblank_counts(df: DataFrame, cols, stage: str | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(tx.is_nonblank(c)).alias(f"nonblank__{c}") for c in cols]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("rows"),
                        F.col(f"nonblank__{c}").alias("nonblank")) for c in cols]
    out = wide.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")
    return out.select(F.lit(stage).alias("stage"), "*") if stage is not None else out


def all_tokens(df: DataFrame, cols) -> DataFrame:
    return df.select(F.explode(F.concat(*[tx.tokenize_whitespace(c) for c in cols])).alias("token"))


def vocabulary_size(df: DataFrame, cols) -> DataFrame:
    """Exact count of distinct whitespace tokens over ``cols`` together."""
    return all_tokens(df, cols).agg(F.count_distinct("token").cast("long").alias("vocabulary"))


def approx_vocabulary_size(df: DataFrame, cols, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the same count (relative error about ``rsd``)."""
    return all_tokens(df, cols).agg(
        F.approx_count_distinct("token", rsd).cast("long").alias("vocabulary_estimate"))


def mean_length(df: DataFrame, cols) -> DataFrame:
    """Mean code-point length, skipping nulls and with nulls counted as 0."""
    aggs = []
    for c in cols:
        aggs.append(F.avg(F.length(F.col(c))).alias(f"mean_skip_null__{c}"))
        aggs.append(F.coalesce(F.avg(F.coalesce(F.length(F.col(c)), F.lit(0))), F.lit(0.0))
                    .alias(f"mean_null_zero__{c}"))
    return _stack(df.agg(*aggs), cols, ["mean_skip_null", "mean_null_zero"])


def value_counts(df: DataFrame, value_col: str, by=()) -> DataFrame:
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*by, F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("cnt")))


def exact_median(counts: DataFrame, by=()) -> DataFrame:
    """Median (linear interpolation of the two middle values) from value counts."""
    by = list(by)
    w_all = Window.partitionBy(*by)
    w_cum = Window.partitionBy(*by).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    c = (counts.withColumn("__n", F.sum("cnt").over(w_all))
         .withColumn("__cum", F.sum("cnt").over(w_cum))
         .withColumn("__prev", F.col("__cum") - F.col("cnt")))
    lo_pos = F.floor((F.col("__n") + 1) / 2)
    hi_pos = F.floor(F.col("__n") / 2) + 1
    covers = lambda p: (F.col("__prev") < p) & (p <= F.col("__cum"))
    return c.groupBy(*by).agg(
        ((F.max(F.when(covers(lo_pos), F.col("value"))).cast("double")
          + F.max(F.when(covers(hi_pos), F.col("value"))).cast("double")) / 2).alias("median"))


def numeric_summary(df: DataFrame, cols, by=None, all_label: str = "all", labels=None) -> DataFrame:
    """min, max, exact median and mean per column, overall and per ``by`` value.

    One pass: every (column, group, value) is counted once, map-side combined,
    and all four statistics come from the value counts.
    """
    groups = [F.lit(all_label)] + ([F.col(by).cast("string")] if by else [])
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("double").alias("v")) for c in cols])).alias("r"),
                     F.explode(F.array(*groups)).alias("label")).select("r.*", "label")
    keys = ["column_name", "label"]
    counts = value_counts(long, "v", keys)
    stats = counts.groupBy(*keys).agg(F.min("value").alias("min"), F.max("value").alias("max"),
                                      (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"))
    med = exact_median(counts, keys)
    out = stats.join(med, keys, "left")
    if by:
        # Groups with no non-null values still get a row, with null statistics.
        if labels is not None:
            names = F.array(*[F.lit(str(x)) for x in [all_label, *labels]])
            grid = df.sparkSession.range(1).select(F.explode(names).alias("label"))
        else:
            present = df.select(F.col(by).cast("string").alias("label")).distinct()
            grid = present.union(df.sparkSession.range(1).select(F.lit(all_label).alias("label")))
        grid = grid.select("label", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
        out = grid.join(out, keys, "left")
    return out.select("column_name", "label", F.col("min").cast("long"), F.col("max").cast("long"),
                      "median", "mean")


def histogram(df: DataFrame, cols, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; all bins listed."""
    parts = []
    for c in cols:
        vc = value_counts(df, c).withColumn("column_name", F.lit(c))
        stats = vc.groupBy("column_name").agg(F.min("value").cast("double").alias("lo"),
                                              F.max("value").cast("double").alias("hi"))
        grid = (stats.where(F.col("lo").isNotNull())
                .select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
                .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
                .withColumn("lower", F.col("lo") + (F.col("bin") - 1) * F.col("w"))
                .withColumn("upper", F.when(F.col("bin") == bins, F.col("hi"))
                            .otherwise(F.col("lo") + F.col("bin") * F.col("w"))))
        x = F.col("value").cast("double")
        w = (F.col("hi") - F.col("lo")) / bins
        b0 = F.floor((x - F.col("lo")) / w).cast("int") + 1
        b1 = (F.when(x < F.col("lo") + (b0 - 1) * w, b0 - 1)
              .when(x >= F.col("lo") + b0 * w, b0 + 1).otherwise(b0))
        binned = vc.join(F.broadcast(stats), "column_name")
        binned = binned.withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                                   .otherwise(F.least(F.greatest(b1, F.lit(1)), F.lit(bins))))
        counts = binned.groupBy("bin").agg(F.sum("cnt").alias("count"))
        parts.append(grid.join(counts, "bin", "left").select(
            F.lit(c).alias("column_name"), F.col("bin").cast("int"), "lower", "upper",
            F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def density_curve(df: DataFrame, cols, points: int = 200) -> DataFrame:
    """Gaussian kernel density (bandwidth s * n^(-1/5)) on ``points`` grid points."""
    parts = []
    for c in cols:
        vc = (value_counts(df, c).withColumn("value", F.col("value").cast("double"))
              .withColumn("column_name", F.lit(c)))
        stats = df.where(F.col(c).isNotNull()).groupBy(F.lit(c).alias("column_name")).agg(
            F.count(F.lit(1)).alias("n"), F.stddev_samp(F.col(c).cast("double")).alias("s"),
            F.min(F.col(c)).cast("double").alias("lo"), F.max(F.col(c)).cast("double").alias("hi"))
        stats = (stats.where((F.col("s") > 0) & F.col("s").isNotNull())
                 .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
        contrib = (vc.join(F.broadcast(stats), "column_name")
                   .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
                   .withColumn("x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1))
                   .withColumn("u", (F.col("x") - F.col("value")) / F.col("h"))
                   .withColumn("phi", F.exp(-0.5 * F.col("u") * F.col("u")) / F.sqrt(F.lit(2 * 3.141592653589793))))
        dens = contrib.groupBy("k", "x", "n", "h").agg(F.sum(F.col("cnt") * F.col("phi")).alias("__s"))
        parts.append(dens.select(F.lit(c).alias("column_name"), F.col("k").cast("int"), "x",
                                 (F.col("__s") / (F.col("n") * F.col("h"))).alias("density")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution(df: DataFrame, label: str, dataset: str | None = None) -> DataFrame:
    counts = df.groupBy(F.coalesce(F.col(label).cast("string"), F.lit("null")).alias("label")).agg(
        F.count(F.lit(1)).alias("count"))
    out = counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
    return out.select(F.lit(dataset).alias("dataset"), "*") if dataset is not None else out
