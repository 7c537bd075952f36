"""From raw documents to token ids.

Documents without letters go and missing languages are filled in, then copies
and near copies go; the sources are mixed to their target weights, and what is left is encoded. Each stage works on
the stored result of the one before.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.encoding import RANKS_FILE, encode
from opinio.llm.exact_dedup import drop_copies
from opinio.llm.jaccard_join import drop_near_copies
from opinio.llm.language_id import UNKNOWN, fit_on, identify
from opinio.llm.mixing import mix_documents
from opinio.llm.tables import read
from opinio.llm.vocabulary import tokenizer_file
from opinio.session import new_output_path

#: Near copies share this percentage of their n-grams of so many words.
N_GRAM_WORDS, SIMILAR_PERCENT = 5, 80


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters; a missing language is the one found in the text, if any document has one to learn from."""
    found = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    worded = docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(worded, fit_on(docs)).withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, N_GRAM_WORDS, SIMILAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode(docs, tokenizer_file(RANKS_FILE))


STAGES = [
    ("language", name_languages),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored in the session's shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
