"""Turn a table of documents into token ids for training.

Language identification takes out what has no recognisable language, exact and
near copies are reduced to one document each, sources are mixed to their target
weights, and the mix is encoded.  Each stage is a function of
``(spark, docs, source_dir)`` whose result is stored and read again as the next
one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import encoding, exact_dedup, language, mixing, near_dedup, pieces
from starforge.llm.common import keep_documents, row_key, stored, whole_rows

LEAST_LANGUAGE_SCORE = 0.5


def recognised_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those whose best language has less than
    half of the likelihood."""
    found = language.identify_language(docs.withColumn("doc_id", row_key()), language.learn_languages(docs))
    return keep_documents(docs, found.where((F.col("lang_pred") != language.UNKNOWN)
                                            & (F.col("score") >= LEAST_LANGUAGE_SCORE))
                          .withColumnRenamed("doc_id", "row_key"))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    by_row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key().alias("row_key"))
    found = exact_dedup.exact_copies(docs.withColumn("doc_id", by_row))
    return keep_documents(docs, found.where("kept").select("doc_id.row_key"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_documents(docs, near_dedup.near_copies(docs).where("kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    taken = (mixing.mix_sources(docs.withColumn("doc_id", row_key())).where("taken > 0")
             .select(F.col("doc_id").alias("row_key"), (F.col("taken") / F.col("size")).cast("int").alias("times"))
             .dropDuplicates(["row_key"]))
    repeated = whole_rows(docs).join(taken, "row_key")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode every document of the mix."""
    return encoding.encode_texts(docs, pieces.load_vocabulary(pieces.default_model()))


STAGES = [
    ("language", recognised_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
