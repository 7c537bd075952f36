"""Test items whose content the training data also holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.operators import bayes, evaluation as ev
from opinio.plans import labels as lb
from opinio.plans.images import valid_images
from opinio.plans.sentiment import TextFeatures
from opinio.session import cut_lineage, new_output_path
from opinio.sources.tables import write_table


def leaked_items(items: DataFrame) -> DataFrame:
    """Each 'test' row of ``items`` (item_id, label, split, content) whose content a 'train' row has too.

    ``train_copies`` counts those rows, ``other_label_copies`` those with another
    label. Training rows are counted by content and label before the join, so
    repeated content doesn't multiply rows. Null content equals nothing.
    """
    counts = items.where("split = 'train'").groupBy("content", "label").agg(F.count("*").alias("n"))
    known = counts.groupBy("content").agg(F.sum("n").alias("train_copies"), F.collect_list(F.struct("label", "n")).alias("by_label"))
    others = F.aggregate("by_label", F.lit(0).cast("long"), lambda total, c: total + F.when(c["label"].eqNullSafe(F.col("label")), 0).otherwise(c["n"]))
    return items.where("split = 'test'").join(known, "content").select("item_id", "label", "train_copies", others.alias("other_label_copies"))


def leak_effect(scored: DataFrame, leaked: DataFrame) -> DataFrame:
    """Accuracy and macro F1 on all rows of ``scored`` (review_id, label, prediction) and on those not in ``leaked`` (item_id)."""
    clean = scored.join(leaked.select(F.col("item_id").alias("review_id")), "review_id", "left_anti")
    rows = scored.withColumn("reviews", F.lit("all")).unionByName(clean.withColumn("reviews", F.lit("without leaks")))
    return ev.scores(ev.confusion_matrix(rows, ["reviews"]), ["reviews"], averages=("macro",)).select("reviews", "accuracy", F.col("f1").alias("macro_f1"))


def find_split_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test reviews and images that the training data also holds, which make scores look better than they are.

    Reviews are equal when their cleaned tokens are, images when shape and
    pixels are. What the leaked reviews do to the Naive Bayes model's scores is
    written to a report.
    """
    corpus = cut_lineage(lb.split_corpus(spark, root).select("review_id", "label", "split", tx.tokenize_whitespace("review_text").alias("tokens")))
    reviews = leaked_items(corpus.select(F.col("review_id").alias("item_id"), "label", "split", F.sha2(F.array_join("tokens", " "), 256).alias("content")))
    reviews = cut_lineage(reviews)

    feats = TextFeatures(corpus)
    model = cut_lineage(bayes.fit(feats.train_weights(), corpus.where("split = 'train'"), feats.vocab))
    tests = corpus.where("split = 'test'").select("review_id", "label")
    scored = cut_lineage(bayes.score(feats.weights, tests, model).select("review_id", "label", "prediction"))
    write_table(leak_effect(scored, reviews), new_output_path(spark, "leak_effect"))

    shape = F.concat(F.concat_ws("x", "height", "width", "channels"), F.lit(":")).cast("binary")
    images = leaked_items(valid_images(spark, root).select(F.col("image_id").alias("item_id"), F.col("class_id").alias("label"), "split",
                                                           F.sha2(F.concat(shape, "pixels"), 256).alias("content")))
    return reviews.select(F.lit("reviews").alias("dataset"), "*").unionByName(images.select(F.lit("images").alias("dataset"), "*"))
