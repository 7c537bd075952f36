"""Guests' own scores, predicted from what they wrote."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.operators import features as fe, sampling as sp
from opinio.plans import corpus as cp
from opinio.plans.labels import SEED
from opinio.plans.sentiment import TextFeatures, text_vectors, top_terms
from opinio.session import cut_lineage, new_output_path
from opinio.sources.tables import write_table


def marked_tokens(positive: str, negative: str) -> F.Column:
    """Tokens of both texts; a sign in front tells which text a word stands in."""
    return F.concat(F.transform(tx.tokenize_whitespace(positive), lambda t: F.concat(F.lit("+"), t)),
                    F.transform(tx.tokenize_whitespace(negative), lambda t: F.concat(F.lit("-"), t)))


def errors(scored: DataFrame, mean: float) -> DataFrame:
    """Root mean squared and mean absolute error by split, of the model and of always predicting ``mean``."""
    guesses = F.explode(F.array(F.struct(F.lit("model").alias("predictor"), F.col("predicted_score").alias("guess")),
                                F.struct(F.lit("mean score").alias("predictor"), F.lit(mean).alias("guess"))))
    miss = F.col("g.guess") - F.col("reviewer_score")
    return (scored.select("split", "reviewer_score", guesses.alias("g")).groupBy("split", "g.predictor")
            .agg(F.sqrt(F.avg(miss * miss)).alias("rmse"), F.avg(F.abs(miss)).alias("mae")))


#: Penalties on large weights that are tried, from weak to strong.
PENALTIES = (0.001, 0.01, 0.03, 0.1, 0.3)


def fit_ridge(train: DataFrame, penalties=PENALTIES):
    """A ridge regression of reviewer_score with the penalty that predicts a fifth of ``train`` best when fitted on the rest.

    The strongest penalty is taken where there are too few rows to tell.
    """
    fit = lambda rows, penalty: LinearRegression(
        featuresCol="features", labelCol="reviewer_score", predictionCol="predicted_score", solver="l-bfgs",
        regParam=penalty, elasticNetParam=0.0, standardization=False, maxIter=100).fit(rows)
    held = F.pmod(F.xxhash64("review_id"), F.lit(5)) == 0
    rest, held = train.where(~held), train.where(held)
    miss = F.avg(F.pow(F.col("predicted_score") - F.col("reviewer_score"), 2))
    if rest.isEmpty() or held.isEmpty():
        return fit(train, penalties[-1])
    return fit(train, min(penalties, key=lambda p: fit(rest, p).transform(held).agg(miss).first()[0]))


def predict_scores(docs: DataFrame, longest: int = 1) -> DataFrame:
    """``docs`` (review_id, reviewer_score, split, tokens) with ``predicted_score``, by ridge regression on TF-IDF weights.

    Only 'train' rows are learned from. Predictions stay within their scores.
    The model with its vocabulary, its errors, and the terms that raise and
    lower a score most are written. Raises ValueError without training rows;
    if no term is frequent enough to learn from, all get the mean.
    """
    spark = docs.sparkSession
    feats = TextFeatures(docs, hi=longest)
    low, high, mean = feats.docs.where("split = 'train'").agg(F.min("reviewer_score"), F.max("reviewer_score"), F.avg("reviewer_score")).first()
    if mean is None:
        raise ValueError("no training review has a score")
    if feats.vocab.isEmpty():
        return feats.docs.drop("grams").withColumn("predicted_score", F.lit(mean))
    vocab, vectors = text_vectors(feats)
    model = fit_ridge(vectors.where("split = 'train'"))
    path = new_output_path(spark, "guest_score_model")
    model.write().save(f"{path}/regression")
    write_table(vocab, f"{path}/vocabulary")
    weights = fe.term_weights(vocab, model.coefficients.toArray())
    raising, lowering = [top_terms(weights, order=order).withColumn("side", F.lit(side)) for order, side in (("high", "raises"), ("low", "lowers"))]
    write_table(raising.unionByName(lowering), new_output_path(spark, "guest_score_terms"))
    scored = model.transform(vectors).withColumn("predicted_score", F.greatest(F.lit(low), F.least(F.lit(high), "predicted_score")))
    write_table(errors(scored, mean), new_output_path(spark, "guest_score_errors"))
    return scored.drop("features")


def predict_guest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Predicted scores of the test reviews, beside those that the guests gave."""
    corpus = cut_lineage(cp.cleaned(spark, root).select("review_id", "reviewer_score", marked_tokens("positive_review", "negative_review").alias("tokens")))
    split = sp.random_split(corpus.select("review_id"), "review_id", 0.2, SEED)
    finite = F.col("reviewer_score").isNotNull() & ~F.isnan("reviewer_score") & (F.abs("reviewer_score") != float("inf"))
    scored = predict_scores(corpus.where(finite).join(split, "review_id"))
    return scored.where("split = 'test'").select("review_id", "reviewer_score", "predicted_score")
