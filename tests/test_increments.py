"""Delivered sales files, incremental appends, streams and customer merges."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starforge.plans import increments as I
from starforge.plans.warehouse import Warehouse
from starforge.sources.sinks import TableStore
from starforge.streaming import customers as CS
from starforge.streaming import sales as SS
from tests.conftest import AS_OF, sf_dir

SOURCE = sf_dir("0.01")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_applying_files_one_by_one_equals_all_at_once(spark):
    wh = Warehouse(spark, SOURCE, AS_OF)
    lines = wh.table("sales_extract_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    all_at_once = TableStore(spark, tempfile.mkdtemp(prefix="inc-"))
    I.receive_sales_lines(lines, all_at_once, AS_OF)
    one_by_one = TableStore(spark, tempfile.mkdtemp(prefix="inc-"))
    for f in files:
        I.receive_sales_lines(lines.where(F.col("file_name") <= f), one_by_one, AS_OF)
    assert I.receive_sales_lines(lines, one_by_one, AS_OF) == 0
    _same(I.sales_with_increments(wh.sales, all_at_once), I.sales_with_increments(wh.sales, one_by_one))


# made-up deliveries: "b" repeats the line of "a", has a bad line, and "c" has no valid line
HEADER = (1, "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price")
DELIVERIES = {
    "a": [HEADER, (2, "SO1,P-1,10,20250101,20250108,20250113,10,1,10"), (3, "broken")],
    "b": [HEADER, (2, "SO1,P-1,10,20250101,20250108,20250113,10,1,10"),
          (3, "SO2,P-1,10,20250101,20250108,20250113,99,2,10"), (4, "SO3,P-1,x,,,,,,")],
    "c": [HEADER, (2, "")],
}


def _deliver(spark, folder, *names):
    """Add the named deliveries to the extract folder, one Parquet file each."""
    for name in names:
        (spark.createDataFrame([(name, *line) for line in DELIVERIES[name]], SS.LINE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(os.path.join(folder, "sales_extract_lines.parquet")))


@pytest.fixture(scope="module")
def landing(spark):
    """The delivered lines split into one Parquet file per delivered file."""
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = Warehouse(spark, SOURCE, AS_OF).table("sales_extract_lines")
    for i, f in enumerate(sorted(r.file_name for r in lines.select("file_name").distinct().collect())):
        lines.where(F.col("file_name") == f).coalesce(1).write.parquet(os.path.join(folder, f"part{i:04d}"))
    return os.path.join(folder, "part*")


def test_customer_stream_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="cust-landing-")
    raw = Warehouse(spark, SOURCE, AS_OF).raw("crm_cust_info")
    # newest versions first, so older versions arrive later and must not win
    ranked = raw.withColumn("_b", F.when(F.col("cst_create_date") >= "2022-01-01", 0).otherwise(
        F.when(F.col("cst_create_date").isNull(), 2).otherwise(1)))
    for b in range(3):
        ranked.where(F.col("_b") == b).drop("_b").write.parquet(os.path.join(folder, f"batch{b}"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="cust-"))
    CS.run_customer_stream(spark, os.path.join(folder, "batch*"), store,
                           tempfile.mkdtemp(prefix="cust-ckpt-"), max_files_per_trigger=1)
    expected = Warehouse(spark, SOURCE, AS_OF).customers.drop("dwh_create_date")
    _same(CS.current_customers(store), expected)


def test_merge_keeps_the_bucket_count_of_a_stored_table(spark):
    from starforge.sources.sinks import BucketedTable
    store = TableStore(spark, tempfile.mkdtemp(prefix="buckets-"))
    rows = spark.range(50).withColumnRenamed("id", "cst_id")
    BucketedTable(store, "silver", "t", key="cst_id", buckets=4).write_buckets(rows)
    again = BucketedTable(store, "silver", "t", key="cst_id", buckets=16)
    assert again.buckets == 4
    again.write_buckets(again.current(rows.schema, [1]), [1])
    _same(again.current(rows.schema), rows)
