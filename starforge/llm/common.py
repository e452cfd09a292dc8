"""What several corpus operators share: white space, words and row selection."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import broadcast_if_small
from starforge.session import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 2 << 20


def text_or_empty(text: str | Column) -> Column:
    """The text, with null read as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> Column:
    """Names a row by its ``doc_id`` and ``text``, since ids can be null or repeat.
    Only rows that repeat both share a key."""
    return F.xxhash64("doc_id", "text")


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``row`` beside its ``row_key``, so that no name of its
    columns can clash with one of ours."""
    return docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys``, with their columns as
    they are.  Of rows that repeat both id and text, one stays.

    The keys of the others are listed first.  If they are few, texts stay where they
    are and only the list travels; otherwise both sides are shuffled.
    """
    keyed = whole_rows(docs)
    others = stored(keyed.select("row_key").join(keys.select("row_key").distinct(), "row_key", "left_anti").distinct(),
                    "rows-left-out")
    kept = keyed.join(broadcast_if_small(others), "row_key", "left_anti")
    repeated = keyed.groupBy("row_key").count().where("count > 1")
    return (kept.dropDuplicates(["row_key"]) if repeated.take(1) else kept).select("row.*")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let Python functions get about ``BATCH_BYTES`` of rows at a time.

    Spark counts rows by default.  Thousands of whole texts at once are held several
    times over, by Spark and by Python, and take the more memory the longer they are.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it again, so that later
    steps do not repeat the work and survive the loss of executors."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
