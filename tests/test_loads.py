"""Audited loads: full refresh, repeatability, failure handling and resume."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starforge.plans import loads
from starforge.plans.warehouse import Warehouse
from starforge.schemas import RAW_TABLES
from starforge.sources.sinks import TableStore
from tests.conftest import AS_OF, sf_dir

SOURCE = sf_dir("0.001")


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="wh-"))


def _rows(audit):
    return {(r.layer, r.table_name): (r.status, r.rows) for r in audit.collect()}


def test_load_bronze_is_a_full_refresh(spark):
    store = _store(spark)
    first = _rows(loads.load_bronze(spark, SOURCE, store))
    for t in RAW_TABLES:
        n = spark.read.parquet(os.path.join(SOURCE, f"{t}.parquet")).count()
        assert first[("bronze", t)] == ("ok", n)
    again = _rows(loads.load_bronze(spark, SOURCE, store))
    assert again == first
    for t in RAW_TABLES:
        stored = store.read("bronze", t)
        raw = spark.read.parquet(os.path.join(SOURCE, f"{t}.parquet"))
        assert stored.exceptAll(raw.select(*stored.columns)).count() == 0
        assert stored.count() == raw.count()


def test_failure_stops_later_steps(spark):
    source = tempfile.mkdtemp(prefix="partial-source-")
    for t in RAW_TABLES[:2]:
        spark.read.parquet(os.path.join(SOURCE, f"{t}.parquet")).write.parquet(os.path.join(source, f"{t}.parquet"))
    audit = _rows(loads.load_bronze(spark, source, _store(spark)))
    assert [audit[("bronze", t)][0] for t in RAW_TABLES] == ["ok", "ok", "failed", "skipped", "skipped", "skipped"]
    assert audit[("bronze", RAW_TABLES[2])][1] is None


def test_refresh_includes_delivered_sales(spark):
    from starforge.plans import increments
    store = _store(spark)
    # a made-up delivery of one valid and one malformed line
    lines = spark.createDataFrame([("f", 2, "SO-NEW,P-1,10,20240101,20240108,20240113,10,1,10"), ("f", 3, "bad")],
                                  "file_name string, line_no int, line string")
    increments.receive_sales_lines(lines, store, AS_OF)
    loads.refresh_warehouse(spark, SOURCE, store, AS_OF, until=("gold", "fact_sales"))
    assert store.read("gold", "fact_sales").where("order_number = 'SO-NEW'").count() == 1


def test_materialized_keys_agree(spark):
    from starforge.plans.warehouse import Warehouse
    store = _store(spark)
    summary = {r.table_name: (r.rows, r.distinct_keys)
               for r in loads.materialize_gold(Warehouse(spark, SOURCE, AS_OF), store).collect()}
    dims_c = store.read("gold", "dim_customers")
    assert summary["dim_customers"] == (dims_c.count(), dims_c.count())
    fact = store.read("gold", "fact_sales")
    missing = fact.where(F.col("customer_key").isNotNull()).join(
        dims_c, "customer_key", "left_anti").count()
    assert missing == 0


def test_sinks_replace_and_publish(spark):
    from starforge.schemas import BRONZE
    from starforge.sources.sinks import full_refresh, publish_view
    store = _store(spark)
    store.recreate("bronze", "erp_loc_a101", BRONZE["erp_loc_a101"])
    assert store.read("bronze", "erp_loc_a101").count() == 0
    # made-up location rows
    df = spark.createDataFrame([("CX-1", "DE"), ("CX-2", None)], BRONZE["erp_loc_a101"])
    assert full_refresh(store, "bronze", "erp_loc_a101", df, ["cid", "cntry"]) == 2
    assert full_refresh(store, "bronze", "erp_loc_a101", df) == 2
    assert store.read("bronze", "erp_loc_a101").count() == 2
    publish_view(store, "bronze", "erp_loc_a101", "loc_view")
    assert spark.newSession().sql("SELECT count(*) AS n FROM loc_view WHERE cntry IS NULL").first().n == 1


def test_declared_tables_refuse_what_does_not_fit(spark):
    store = _store(spark)
    store.declare("typed", "t", T.StructType([T.StructField("code", T.StringType(), True, {"width": 3}),
                                              T.StructField("n", T.IntegerType())]))
    store.write("typed", "t", spark.createDataFrame([(1, "abc"), (None, None)], "n int, code string"))
    for rows, schema in [([("abc",)], "code string"), ([("abc", 1)], "code string, n long"),
                         ([("abc", 1, 1)], "code string, n int, more int"), ([("abcd", 1)], "code string, n int")]:
        with pytest.raises(Exception, match="declared as|too long"):
            store.write("typed", "t", spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in store.read("typed", "t").collect()} == {("abc", 1), (None, None)}


def test_refresh_publishes_gold_views(spark):
    store = _store(spark)
    audit = _rows(loads.refresh_warehouse(spark, SOURCE, store, AS_OF, until=("gold", "fact_sales")))
    assert spark.table("gold_fact_sales").count() == audit[("gold", "fact_sales")][1]


def test_reports_read_a_stored_warehouse(spark):
    from starforge.jobs import reports
    folder = tempfile.mkdtemp(prefix="wh-")
    loads.refresh_warehouse(spark, SOURCE, TableStore(spark, folder), AS_OF)
    for name in ["monthly_sales_by_country", "margin_by_product_line", "product_sales_ranking",
                 "orphan_reasons", "customer_purchase_episodes"]:
        job = getattr(reports, name)
        stored, built = job(spark, SOURCE, warehouse_dir=folder), job(spark, SOURCE)
        assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0, name
    fact_dir = TableStore(spark, folder).table_dir("gold", "fact_sales")
    version = TableStore(spark, folder).current_version("gold", "fact_sales")
    assert any(p.startswith("order_year=") for p in os.listdir(os.path.join(fact_dir, version)))


def test_tasks_do_not_sort_rows_by_folder(spark, monkeypatch):
    """Rows of many folders in one task are written as they come, and the session keeps its setting."""
    from pyspark.sql import DataFrameWriter
    from starforge.sources.sinks import OPEN_FOLDERS_CONF, Append
    store, seen, parquet = _store(spark), [], DataFrameWriter.parquet

    def watched(self, path, *args, **options):
        seen.append(int(spark.conf.get(OPEN_FOLDERS_CONF)))
        return parquet(self, path, *args, **options)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(OPEN_FOLDERS_CONF)
    rows = spark.range(0, 1000, 1, 1).withColumn("year", F.when(F.col("id") % 40 > 0, F.col("id") % 40))
    assert store.write("gold", "by_year", rows, ["year"]) == 1000
    assert Append(store, "gold", "added").add("gold", "added", rows, ["year"]).count() == 1000
    assert store.read("gold", "by_year").where("year = 7").count() == store.read("gold", "by_year").where("year is null").count() == 25
    assert len(seen) == 2 and min(seen) > 1 and spark.conf.get(OPEN_FOLDERS_CONF) == before
