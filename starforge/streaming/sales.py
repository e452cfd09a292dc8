"""Stream of delivered sales lines into cleaned sales, daily revenue and
per-file quality counts.

The source is a folder (or glob) of Parquet files holding delivered lines
``(file_name, line_no, line)``.  Each micro-batch stores the lines that no
earlier batch, run or batch job has stored (see
:func:`starforge.plans.increments.receive_sales_lines`), in one commit.  A
batch replayed after a crash, or a stream begun anew with another checkpoint,
therefore adds nothing twice.  Revenue and quality counts are read from the
stored lines, so late and repeated files change them whatever their order.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans import increments as I
from starforge.sources.sinks import TableStore

LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                            T.StructField("line_no", T.IntegerType()),
                            T.StructField("line", T.StringType())])


class _Stop(Exception):
    """Raised inside a batch to end a bounded run; the batch is not committed."""


def run_sales_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                     as_of: str, max_files_per_trigger: int | None = None,
                     max_batches: int | None = None) -> None:
    """Process every delivered line available at ``source``, then stop.

    ``max_batches`` stops after that many micro-batches (a later call
    resumes from the checkpoint with the next unprocessed files).
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    seen, stopped = [], []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(seen) >= max_batches:
            stopped.append(batch_id)
            raise _Stop()
        I.receive_sales_lines(batch, store, as_of)
        seen.append(batch_id)

    query = (reader.parquet(source).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not stopped:
            raise


def daily_revenue(store: TableStore) -> DataFrame:
    """Lines, revenue and distinct orders per order date over all deliveries."""
    orders = (I.first_deliveries(store).where(F.col("sls_order_dt").isNotNull())
              .groupBy(F.col("sls_order_dt").alias("order_date"), "sls_ord_num")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("bigint")).alias("revenue")))
    return orders.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count("sls_ord_num").alias("orders"))


def quality_monitor(store: TableStore) -> DataFrame:
    """Defect counts per delivered file over all deliveries."""
    raw_sales = F.col(I.RAW_PREFIX + "sls_sales")
    defects = I.valid_deliveries(store).where("kind = 'valid'").groupBy("source_file").agg(
        F.count_if(F.col("redelivered")).alias("redelivered"),
        F.count_if(F.col("sls_order_dt").isNull()).alias("bad_order_date"),
        F.count_if(~raw_sales.eqNullSafe(F.col("sls_sales"))).alias("amount_repaired"))
    counts = I.line_counts(store).withColumnRenamed("file_name", "source_file")
    return counts.join(defects, "source_file", "left").select(
        F.col("source_file").alias("file_name"), (F.col("accepted") + F.col("rejected")).alias("data_lines"),
        F.col("rejected").alias("malformed"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("redelivered", "bad_order_date", "amount_repaired")])
