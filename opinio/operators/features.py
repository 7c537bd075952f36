"""Text features: n-gram terms, document-frequency vocabularies, TF-IDF,
hashed counts, ranked id vocabularies, encoding and padding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions import text as tx
from opinio.operators.small import BROADCAST_ROWS, join_dimension
from opinio.session import cut_lineage, new_output_path


def ordered_index(df: DataFrame, order_col: str, index_col: str = "term_id") -> DataFrame:
    """0-based position of each row in ``order_col`` order, without a
    single-partition window: range-partition and sort, checkpoint so the
    partitioning is fixed, then add per-partition offsets."""
    ordered = cut_lineage(df.repartitionByRange(order_col).sortWithinPartitions(order_col))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    tagged = ordered.withColumn("__pid", pid).withColumn("__local", local)
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table.
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(index_col, (F.col("__off") + F.col("__local")).cast("int"))
            .drop("__pid", "__local", "__off"))


def each_term(grams) -> Column:
    """One row for each n-gram, and one without a term for a document that has none.

    A plain ``explode`` makes Spark leave such documents out beforehand, for
    which it makes all n-grams an extra time.
    """
    return F.explode_outer(grams).alias("term")


def term_vocabulary(train: DataFrame, grams_col: str = "grams", min_df: int = 3,
                    with_ids: bool = True) -> DataFrame:
    """Terms in at least ``min_df`` training documents, with document counts."""
    terms = train.select(each_term(F.array_distinct(grams_col))).where(F.col("term").isNotNull())
    vocab = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))
             .where(F.col("doc_count") >= min_df))
    if with_ids:
        vocab = ordered_index(vocab, "term", "term_id").select("term", "term_id", "doc_count")
    return vocab


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed IDF: ln((1 + N) / (1 + df)) + 1."""
    return vocab.withColumn("idf", F.log((F.lit(1 + n_docs)) / (1 + F.col("doc_count"))) + 1)


def tfidf(docs: DataFrame, vocab_idf: DataFrame, id_col: str = "review_id",
          grams_col: str = "grams", keep=()) -> DataFrame:
    """(id, term, weight): raw count x IDF, divided by the document's L2 norm.

    Columns of ``keep``, which are the document's own, stay with its terms.

    Terms outside the vocabulary are ignored; documents with no known term
    have no rows. The vocabulary is broadcast when a count proves it small;
    otherwise the join shuffles and adaptive execution splits hot terms.
    """
    occ = docs.select(id_col, *keep, each_term(grams_col))
    known = join_dimension(occ, vocab_idf.select("term", "idf"), "term", "inner", BROADCAST_ROWS)
    tf = known.groupBy(id_col, *keep, "term").agg(F.count(F.lit(1)).alias("tf"), F.first("idf").alias("idf"))
    raw = tf.withColumn("__w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("__w") / norm).alias("weight"), "tf", *keep)


def hashed_features(df: DataFrame, tokens_col: str, buckets: int = 10000, id_col: str = "review_id"):
    """Unsigned hashed token counts (MLlib HashingTF), scaled to unit length."""
    from pyspark.ml.feature import HashingTF, Normalizer
    counts = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=buckets).transform(df)
    return Normalizer(inputCol="__tf", outputCol="features", p=2.0).transform(counts).drop("__tf")


def ranked_vocabulary(train: DataFrame, tokens_col: str = "tokens", id_col: str = "review_id",
                      size: int = 10000) -> DataFrame:
    """Most frequent tokens get ids from 2 (0 padding, 1 unknown); ties go to
    the token seen first (smallest id, then position)."""
    occ = train.select(id_col, F.posexplode(tokens_col).alias("pos", "term"))
    stats = occ.groupBy("term").agg(F.count(F.lit(1)).alias("count"),
                                    F.min(F.struct(F.col(id_col), F.col("pos"))).alias("first"))
    top = stats.orderBy(F.col("count").desc(), F.col("first")).limit(size)
    # At most ``size`` rows remain, so this ordered window is bounded.
    w = Window.orderBy(F.col("count").desc(), F.col("first"))
    return top.select("term", (F.row_number().over(w) + 1).cast("int").alias("term_id"), "count")


def encode_tokens(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens",
                  id_col: str = "review_id", unknown: int = 1) -> DataFrame:
    """Each token replaced by its vocabulary id in order; unknown tokens get 1."""
    occ = df.select(id_col, F.posexplode(tokens_col).alias("pos", "term"))
    ids = join_dimension(occ, vocab.select("term", "term_id"), "term", "left")
    grouped = ids.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("term_id", F.lit(unknown)).alias("id"))))
        .alias("__pairs"))
    encoded = grouped.select(id_col, F.transform("__pairs", lambda p: p["id"].cast("int")).alias("encoded"))
    empty = F.array().cast("array<int>")
    return (df.select(id_col).join(encoded, id_col, "left")
            .withColumn("encoded", F.coalesce("encoded", empty)))


def pad_sequences(col, length: int):
    """First ``length`` ids, then zeros up to exactly ``length``."""
    c = tx.col_(col)
    return F.slice(F.concat(c, F.array_repeat(F.lit(0), length)), 1, length)


def tfidf_vectors(df: DataFrame, vocab: DataFrame, grams_col: str = "grams", out: str = "features") -> DataFrame:
    """Sparse TF-IDF vectors (same weights as ``tfidf``) for MLlib models, in place of ``grams_col``.

    ``vocab`` has term, idf and term_id, the term's place in the vectors. It
    stays a table: no list of terms passes through the driver. ``df`` must
    give the same rows in the same partitions each time it is read. Rows without
    a known term get an empty vector. The vectors are written to a new location
    and read back from there, which turns plain columns into vectors.
    """
    spark = df.sparkSession
    size = vocab.count()
    rows = df.withColumn("__row", F.monotonically_increasing_id())
    occ = rows.select("__row", each_term(grams_col))
    known = join_dimension(occ, vocab.select("term", "term_id", "idf"), "term", "inner", BROADCAST_ROWS)
    tf = known.groupBy("__row", "term_id").agg((F.count(F.lit(1)) * F.first("idf")).alias("w"))
    entries = tf.groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("term_id", "w"))).alias("__entries"))
    # Summed in the order of the ids, so that every run gives the same bits.
    norm = F.sqrt(F.aggregate("__entries", F.lit(0.0), lambda total, e: total + e["w"] * e["w"]))
    # Repeated beforehand, as Spark would work the norm out again for each entry.
    norms = F.array_repeat(norm, F.size("__entries"))
    entries = entries.select("__row", F.col("__entries.term_id").alias("__ids"), F.zip_with("__entries", norms, lambda e, n: e["w"] / n).alias("__values"))
    # The fields of a sparse vector, as vectors are stored.
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).cast("int").alias("size"),
                      F.coalesce("__ids", F.array().cast("array<int>")).alias("indices"), F.coalesce("__values", F.array().cast("array<double>")).alias("values"))
    kept = [f for f in df.schema.fields if f.name != grams_col]
    path = new_output_path(spark, "text_vectors")
    rows.join(entries, "__row", "left").select(*[f.name for f in kept], vector.alias(out)).write.parquet(path)
    return spark.read.schema(T.StructType([*kept, T.StructField(out, VectorUDT())])).parquet(path)


def term_weights(vocab: DataFrame, weights) -> DataFrame:
    """(term, weight) of a model's ``weights``, an array by term_id."""
    table = vocab.sparkSession.createDataFrame(pd.DataFrame({"term_id": np.arange(len(weights), dtype=np.int32), "weight": weights}))
    return vocab.join(table, "term_id").select("term", "weight")
