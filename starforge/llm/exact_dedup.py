"""Exact copies of texts, found by sorting the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import WHITE_SPACE, shuffle_partitions, text_or_empty
from starforge.session import checkpoint_dir

SPLITTER_CHARACTERS = 32


def exact_copies(docs: DataFrame) -> DataFrame:
    """Find texts that are equal once each run of white space is one space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``keep_id`` (smallest id of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Sampled splitters deal the normalised texts into ranges, each range is
    sorted, and a window over the sorted rows compares each text with its
    neighbour in full.  A text with a large share of all rows is first cut into
    slices by id, so that no range holds all of its copies; the slices' results
    (a bounded number of rows) are put together by SHA-256.

    A null text is an empty text.  A null id counts as larger than any other.
    Of rows that repeat both id and text, one is kept.  An empty table gives an
    empty result.
    """
    checkpoint_dir(docs.sparkSession)
    partitions = shuffle_partitions(docs)
    rows = docs.select("doc_id", F.regexp_replace(text_or_empty("text"), WHITE_SPACE, " ").alias("body"))

    # At most 4 x partitions texts can each hold this share of the rows.
    share = max(docs.count() // (4 * partitions), 1)
    frequent = (rows.groupBy(F.xxhash64("body").alias("body_hash")).count()
                .where(F.col("count") > share)
                .select("body_hash", F.ceil(F.col("count") / share).alias("slices")))
    dealt = (rows.withColumn("body_hash", F.xxhash64("body"))
             .join(F.broadcast(frequent), "body_hash", "left")
             .select("doc_id", "body", "body_hash", F.col("slices").isNotNull().alias("sliced"),
                     F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.lit(0)).alias("slice")))

    # Splitters are sampled to the driver, so they are made of a bounded part of the text and its hash.
    ranges = (dealt.withColumn("start", F.substring("body", 1, SPLITTER_CHARACTERS))
              .repartitionByRange(partitions, "start", "body_hash", "slice"))
    equal = Window.partitionBy("start", "body_hash", "slice", "body")
    marks = ranges.select(
        "doc_id", "sliced", F.sha2("body", 256).alias("text_sha256"),
        F.min("doc_id").over(equal).alias("slice_id"),
        F.count(F.lit(1)).over(equal).alias("slice_size"),
        (F.row_number().over(equal.orderBy(F.col("doc_id").asc_nulls_last())) == 1).alias("first"),
    ).checkpoint()

    joined = (marks.where("sliced and first").groupBy("text_sha256")
              .agg(F.min("slice_id").alias("joined_id"), F.sum("slice_size").alias("joined_size")))
    keep_id = F.when(F.col("joined_size").isNull(), F.col("slice_id")).otherwise(F.col("joined_id"))
    return (marks.join(F.broadcast(joined), "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("joined_size", "slice_size").alias("group_size"),
                    (F.col("first") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
                    "text_sha256"))
