"""Multinomial Naive Bayes as grouped aggregates and joins.

Fitting is two grouped sums (per class and term, per class); scoring joins
document-term weights to the model table and sums per document. Nothing is
collected, so the vocabulary can be as large as the data makes it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.small import BROADCAST_ROWS, join_dimension

CLASSES = (0, 1)


def fit(weights: DataFrame, labels: DataFrame, vocab: DataFrame, alpha: float = 1.0,
        prior=(0.5, 0.5), id_col: str = "review_id") -> DataFrame:
    """(label, term, log_likelihood, log_prior) for every class and vocabulary term.

    log_likelihood = ln((sum_ct + alpha) / (sum_c + alpha * V)); ``prior`` is
    a fixed class prior, or None to learn it from the training class shares.
    ``labels`` isn't joined to weights that bring a label along.
    """
    w = weights if "label" in weights.columns else weights.join(labels.select(id_col, "label"), id_col)
    sum_ct = w.groupBy("label", "term").agg(F.sum("weight").alias("sum_ct"))
    sum_c = w.groupBy("label").agg(F.sum("weight").alias("sum_c"))
    v = vocab.count()
    grid = vocab.select("term").withColumn("label", F.explode(F.array(*[F.lit(c) for c in CLASSES])))
    model = (grid.join(sum_ct, ["label", "term"], "left")
             .join(F.broadcast(sum_c), "label", "left")
             .withColumn("log_likelihood",
                         F.log((F.coalesce("sum_ct", F.lit(0.0)) + alpha)
                               / (F.coalesce("sum_c", F.lit(0.0)) + alpha * v))))
    if prior is not None:
        lp = F.lit(None).cast("double")
        for c, p in zip(CLASSES, prior):
            lp = F.when(F.col("label") == c, F.lit(math.log(p))).otherwise(lp)
    else:
        counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("__n"))
        from pyspark.sql import Window
        shares = counts.withColumn("__lp", F.log(F.col("__n") / F.sum("__n").over(Window.partitionBy())))
        model = model.join(F.broadcast(shares.select("label", "__lp")), "label", "left")
        lp = F.col("__lp")
    return model.select(F.col("label").cast("int"), "term", "log_likelihood", lp.alias("log_prior"))


def score(weights: DataFrame, docs: DataFrame, model: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Joint log score per class, prediction (ties to 0) and P(class 1) per document."""
    wide = model.groupBy("term").agg(
        *[F.max(F.when(F.col("label") == c, F.col("log_likelihood"))).alias(f"ll{c}") for c in CLASSES])
    # One prior per class: a bounded result, used as constants.
    priors = dict(model.groupBy("label").agg(F.first("log_prior")).collect())
    joined = join_dimension(weights.select(id_col, "term", "weight"), wide, "term", "inner", BROADCAST_ROWS)
    sums = joined.groupBy(id_col).agg(*[F.sum(F.col("weight") * F.col(f"ll{c}")).alias(f"__s{c}")
                                        for c in CLASSES])
    out = docs.join(sums, id_col, "left")
    s0 = F.lit(priors[0]) + F.coalesce("__s0", F.lit(0.0))
    s1 = F.lit(priors[1]) + F.coalesce("__s1", F.lit(0.0))
    return (out.withColumn("s0", s0).withColumn("s1", s1)
            .withColumn("prediction", F.when(F.col("s1") > F.col("s0"), 1).otherwise(0).cast("int"))
            .withColumn("probability", 1 / (1 + F.exp(F.col("s0") - F.col("s1"))))
            .drop("__s0", "__s1"))
