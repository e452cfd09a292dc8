"""Corpus jobs over stored tables.  Each takes ``(spark, source_dir)``, where
``source_dir`` holds the tables as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    credentials, encoding, exact_dedup, language, mixing, near_dedup, periodic_runs, personal_data, pieces,
    quality, repeated_passages, token_counts, vector_codes, vector_search)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Rows kept back from learning, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = language.learn_languages(docs.where(~_held_out(4, 2)))
    found = language.identify_language(docs, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").select("doc_id", "quality").where(~_held_out(3, 1))
    scored = quality.score_quality(docs, quality.learn_quality(docs.join(labels, "doc_id")))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """The token ids of every document."""
    vocabulary = pieces.load_vocabulary(model_file or pieces.default_model())
    return encoding.encode_texts(_table(spark, source_dir, "documents"), vocabulary)


def document_token_counts(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    vocabulary = pieces.load_vocabulary(model_file or pieces.default_model())
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), vocabulary)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each group that stays."""
    return exact_dedup.exact_copies(_table(spark, source_dir, "documents"))


def credential_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, by kind and position."""
    return credentials.credentials_by_document(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources by weight."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    vectors = vector_search.quantised(_table(spark, source_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents joined by links between near copies."""
    found = near_dedup.near_copies(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    cut = repeated_passages.remove_repeats(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, and digests
    of all runs and of the text with one period left of each."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every vector in eight parts, and how much is lost by it."""
    codes, books = vector_codes.learn_codes(_table(spark, source_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, by kind and position."""
    return personal_data.personal_data_by_document(_table(spark, source_dir, "documents"))
