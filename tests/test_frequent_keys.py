"""Rows of very frequent keys are dealt over many tasks, with the rows of a plain join."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import joins, windows
from starforge.plans import checks, gold, reports

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
         "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")


@pytest.fixture
def large_lookups(spark, monkeypatch):
    """Bounds so low that small tables are joined like large ones, and no merging of small tasks."""
    monkeypatch.setattr(joins, "FREQUENT_ROWS", 50)
    monkeypatch.setattr(gold, "KEY_MAP_BROADCAST_MAX_ROWS", 0)
    off = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in off}
    for name, value in off.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def lines(spark):
    """Customer 1 has 400 of 500 lines, 50 have no customer."""
    return spark.range(500).select(
        F.concat(F.lit("o"), F.col("id")).alias("sls_ord_num"), F.lit("p").alias("sls_prd_key"),
        F.when(F.col("id") < 400, 1).when(F.col("id") < 450, F.col("id")).cast("bigint").alias("sls_cust_id"),
        *[F.lit("2024-01-01").cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.lit(1).alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")])


def test_lines_of_a_frequent_customer_go_to_many_tasks(spark, large_lookups):
    customers = spark.createDataFrame([(1, 1), (2, 1), (3, 449)], "customer_key bigint, customer_id bigint")
    products = spark.createDataFrame([(1, "P ")], "product_key bigint, product_number string")
    fact = gold.fact_lines(lines(spark).withColumn("sls_prd_key", F.col("sls_ord_num")), products, customers)
    rows = fact.where("sls_cust_id = 1")
    assert {r["customer_key"]: r["count"] for r in fact.groupBy("customer_key").count().collect()} == {
        1: 400, 2: 400, 3: 1, None: 99}
    looked_up = joins.look_up(lines(spark), F.col("sls_cust_id"), customers, F.col("customer_id"), 0)
    tasks = looked_up.where("sls_cust_id = 1").select(F.spark_partition_id()).distinct().count()
    assert rows.count() == 800 and tasks > 4


def test_orphans_do_not_carry_every_fact_through_wide_joins(spark):
    key = "customer_key bigint, customer_id bigint"
    fact = spark.createDataFrame([("a", 1, 1), ("b", None, 1), ("c", 1, 7)], "order_number string, product_key bigint, customer_key bigint")
    for c in checks.FACT_SALES_COLUMNS[3:]:
        fact = fact.withColumn(c, F.lit(None).cast("int"))
    fill = lambda df, names: df.select("*", *[F.lit("x").alias(c) for c in names if c not in df.columns])
    customers = fill(spark.createDataFrame([(1, 10)], key), checks.DIM_CUSTOMERS_COLUMNS)
    products = fill(spark.createDataFrame([(1, 20)], "product_key bigint, product_id bigint"), checks.DIM_PRODUCTS_COLUMNS)
    found = {r.order_number: (r.customer_id, r.product_id) for r in checks.dq_fact_orphans(fact, customers, products).collect()}
    assert found == {"b": (10, None), "c": (None, 20)}


def test_an_order_is_shuffled_once_and_counts_what_differs(spark):
    made = [("o", "a", 1), ("o", "a", 2), ("o", "b", None), ("o", None, 2), (None, None, None)]
    sales = spark.createDataFrame([(*r, None, None, None, 1, 1, 1) for r in made], SALES)
    summary = reports.order_summary(sales)
    assert {(r.sls_ord_num, r.lines, r.distinct_products, r.customers) for r in summary.collect()} == {("o", 4, 2, 2), (None, 1, 0, 0)}
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.split("Initial Plan")[-1].count("Exchange") == 1


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_join_gets_more_tasks_the_more_rows_there_are(spark, large_lookups, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_A_TASK", 10)
    many = spark.range(1000).select(F.col("id").alias("customer"))
    known = spark.range(0, 1000, 2).select(F.col("id").alias("known"))
    found = joins.look_up(many, many["customer"], known, known["known"], 0)
    assert found.count() == 1000 and found.where("known is null").count() == 500 and largest_task(found) < 50


def test_customers_are_joined_in_more_tasks_the_more_there_are(spark, large_lookups, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_A_TASK", 10)
    number = lambda prefix: F.concat(F.lit(prefix), F.col("id"))
    customers = spark.range(1000).select(
        F.col("id").alias("cst_id"), number("cx").alias("cst_key"),
        *[F.lit("n/a").alias(c) for c in ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")],
        F.lit(None).cast("date").alias("cst_create_date"))
    demographics = spark.range(500).select(number("CX").alias("cid"), F.lit(None).cast("date").alias("bdate"), F.lit("Male").alias("gen"))
    locations = spark.range(250).select(F.concat(number("CX"), F.lit(" ")).alias("cid"), F.lit("France").alias("cntry"))
    rows = gold.customer_rows(customers, demographics, locations)
    assert (rows.count(), rows.where("gender = 'Male'").count(), rows.where("country = 'France'").count()) == (1000, 500, 250)
    assert largest_task(rows) < 50


def deals_rows_out(df):
    return "RepartitionByExpression" in df._jdf.queryExecution().analyzed().toString()


def test_facts_with_known_keys_are_not_dealt_out_to_find_orphans(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEY_MAP_BROADCAST_MAX_ROWS", 1)
    keyed = lambda key, names: spark.range(1, 4).select(F.col("id").alias(key), *[F.lit("x").alias(c) for c in names[1:]])
    customers = keyed("customer_key", checks.DIM_CUSTOMERS_COLUMNS)
    products = keyed("product_key", checks.DIM_PRODUCTS_COLUMNS)
    fact = spark.createDataFrame([("a", 1, 1), ("b", 3, 3), ("c", 3, 4), ("d", None, 2), ("e", None, None)],
                                 "order_number string, product_key bigint, customer_key bigint")
    fact = fact.select("*", *[F.lit(None).cast("int").alias(c) for c in checks.FACT_SALES_COLUMNS[3:]])
    found = checks.dq_fact_orphans(fact, customers, products)
    assert {(r.order_number, r.dim_customer_key, r.dim_product_key) for r in found.collect()} == {
        ("c", None, 3), ("d", 2, None), ("e", None, None)}
    assert not deals_rows_out(found)


def test_rows_of_a_large_file_are_dealt_out_before_the_newest_is_picked(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_A_TASK", 10)
    versions = spark.range(0, 1000, 1, 1).select(
        (F.col("id") % 100).alias("customer"), F.date_add(F.lit("2024-01-01"), F.col("id").cast("int")).alias("day"),
        F.concat(F.lit("v"), F.col("id")).alias("name"))
    newest = windows.latest_per_key(versions, ["customer"], "day")
    assert {(r.customer, r.name) for r in newest.collect()} == {(i, f"v{900 + i}") for i in range(100)}
    assert deals_rows_out(newest)
