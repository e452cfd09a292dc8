"""Stream of CRM customer versions maintaining the current row per customer.

A streaming aggregation keeps, per customer id, the newest version seen so
far (the silver rule: newest date, NULL dates lose, ties by the other raw
columns) in Spark's state store, checkpointed with the query.  Each
micro-batch emits the customers it changed (update mode), which are
appended; the current table is the newest appended version per customer.  An
older version arriving later never wins, and neither arrival order, batch
sizes, replayed batches nor a new checkpoint change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.windows import latest_per_key, newest_row
from starforge.plans.silver import clean_customer_rows
from starforge.schemas import BRONZE, SILVER_COLUMNS
from starforge.sources.sinks import TableStore

UPDATES = ("silver", "customer_latest_updates")
CUSTOMER_COLUMNS = [c for c in SILVER_COLUMNS["crm_cust_info"] if c != "dwh_create_date"]


def run_customer_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every customer version available at ``source``, then stop."""
    schema = BRONZE["crm_cust_info"]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = reader.parquet(source)
    versions = versions.select(*[versions[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    agg, unpack = newest_row(versions.columns, dict(versions.dtypes), ["cst_id"], "cst_create_date")
    latest = (versions.where(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(agg)
              .select(*unpack))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append(*UPDATES, batch)

    query = (latest.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_customers(store: TableStore) -> DataFrame:
    """The current cleaned row per customer: the newest version of each id."""
    updates = store.read_appended(*UPDATES, BRONZE["crm_cust_info"])
    return clean_customer_rows(latest_per_key(updates, ["cst_id"], "cst_create_date")).select(*CUSTOMER_COLUMNS)
