"""Deliveries carried through to the stored star schema, and views that follow cleaned sales."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from starforge.plans import deliveries, gold_views, reports
from starforge.plans import loads as plans_loads
from starforge.plans.loads import read_fact
from starforge.plans.warehouse import Warehouse
from starforge.schemas import BRONZE
from starforge.sources.sinks import TableStore
from tests.conftest import AS_OF, odd_dir, sf_dir

SOURCES = {"sf0.01": sf_dir("0.01"), "odd": odd_dir()}


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales"])
def test_views_have_the_keys_of_the_stored_tables(spark, name, monkeypatch):
    wh, store = Warehouse(spark, SOURCES["odd"], AS_OF), TableStore(spark, tempfile.mkdtemp(prefix="wh-"), views="same_keys_")
    for table in gold_views.RAW_TABLES:
        store.write("silver", table, wh.silver(table))
    gold_views.publish_gold_views(store)
    shown, built = spark.newSession().table(f"same_keys_gold_{name}").collect(), getattr(wh, name).collect()
    assert sorted(map(str, shown)) == sorted(map(str, built)) and len(built) > 10


def _small_warehouse(spark):
    """Made-up tables: 3 customers, 2 products, and 60 order lines of which some miss one of them."""
    day = dt.datetime(2020, 1, 1)
    rows = {"crm_cust_info": [(i, f"CX{i}", "A", "B", "M", "F", day.date()) for i in (1, 2, 3)],
            "crm_prd_info": [(i, f"AC-HE-P-{i}", "Bell", 5, "R", day, None) for i in (1, 2)],
            "crm_sales_details": [(f"SO{i}", f"P-{i % 3}", i % 4, 20240101 + i % 5 * 100, None, None, 10, 1, 10) for i in range(60)],
            "erp_cust_az12": [("CX1", None, "F")], "erp_loc_a101": [("CX-1", "DE"), ("CX-2", "France"), ("CX-2", "Italy")],
            "erp_px_cat_g1v2": [("AC_HE", "Accessories", "Helmets", "No")]}
    wh = Warehouse(spark, "", AS_OF)
    wh._raw.update({name: spark.createDataFrame(made, BRONZE[name]) for name, made in rows.items()})
    return wh


def test_the_fact_view_shuffles_order_lines_at_most_once(spark, monkeypatch):
    """Many products are joined by shuffle, also if they become many after publishing."""
    wh, store = _small_warehouse(spark), TableStore(spark, tempfile.mkdtemp(prefix="wh-"), views="few_products_")
    for table in gold_views.RAW_TABLES:
        store.write("silver", table, wh.silver(table))
    gold_views.publish_gold_views(store)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lambda: spark.table("few_products_gold_fact_sales")._jdf.queryExecution().sparkPlan().toString()
        assert re.findall(r"(\w+Join) \[.*?sls_\w+", plan()) == ["ShuffledHashJoin", "BroadcastHashJoin"]
        rows = spark.table("few_products_gold_fact_sales").count()
        monkeypatch.setattr(plans_loads, "KEY_MAP_BROADCAST_MAX_ROWS", 1)
        monkeypatch.setattr(gold_views, "KEY_MAP_BROADCAST_MAX_ROWS", 1)
        plans_loads.store_silver(store, "crm_prd_info", wh.products)
        assert "BroadcastHashJoin" not in plan() and spark.table("few_products_gold_fact_sales").count() == rows > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _source(spark, *names):
    """A copy of the small extracts with sales files of the given names, made up of the first ones."""
    folder = tempfile.mkdtemp(prefix="source-")
    for file in os.listdir(sf_dir("0.001")):
        if file != "sales_extract_lines.parquet":
            os.symlink(os.path.join(sf_dir("0.001"), file), os.path.join(folder, file))
    _deliver(spark, folder, *names)
    return folder


def _deliver(spark, folder, *names):
    lines = spark.read.parquet(os.path.join(SOURCES["sf0.01"], "sales_extract_lines.parquet"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for name in names:
        (lines.where(F.col("file_name") == files[int(name)]).where("line_no < 120").withColumn("file_name", F.lit(name))
         .write.mode("append").parquet(os.path.join(folder, "sales_extract_lines.parquet")))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _equals_a_rebuild(spark, folder, store):
    whole = deliveries.DeliveredWarehouse(Warehouse(spark, folder, AS_OF), store)
    _same(read_fact(store), whole.fact_sales)
    _same(deliveries.monthly_aggregate(store).drop("refreshed"), reports.agg_sales_monthly(whole.fact_sales, whole.dim_customers))


def test_the_monthly_aggregate_joins_customers_once(spark, monkeypatch):
    """The country of each line comes with its customer key."""
    wh, store = _small_warehouse(spark), TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    expected = reports.agg_sales_monthly(wh.fact_sales, wh.dim_customers)
    monkeypatch.setattr(reports, "_with_customer", None)
    _same(plans_loads.store_monthly_aggregate(wh, store), expected)
    # each line of customer 2 counts for both of their countries
    assert {r.country: r["sum(lines)"] for r in expected.groupBy("country").sum("lines").collect()} == {
        "GERMANY": 15, "France": 15, "Italy": 15, None: 30}
