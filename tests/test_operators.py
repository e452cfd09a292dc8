"""Edge cases of the column functions and operators, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge import functions as SF
from starforge.operators import aggregates as A
from starforge.operators import cleanse as C
from starforge.operators import windows as W
from starforge.plans import silver
from tests.conftest import AS_OF

REPAIRS = [  # amount, quantity, price, as written, documented, new price
    (50, 2, 25, 50, 50, 25), (None, 2, 25, 50, 50, 25), (-50, 2, 25, 50, 50, 25),
    (40, 2, 25, 50, 50, 25), (7, 2, None, 7, 7, 3), (-7, 2, None, None, None, -3),
    (40, 2, -25, 50, 50, 20), (50, 2, 0, 0, 0, 25), (50, 0, None, 50, 50, None),
    (9, 2, 1, 9, 2, 1), (50, None, 25, None, 50, 25), (50000, 1, 50000, 50000, 50000, 50000),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "sls_sales int, sls_quantity int, sls_price int")
    got = df.select(SF.repaired_amount().alias("a"), SF.repaired_amount(rule="documented").alias("d"),
                    SF.repaired_price().alias("p")).collect()
    assert [tuple(r) for r in got] == [r[3:] for r in REPAIRS]


def _one(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr).collect()]


def test_code_decoding(spark):
    assert _one(spark, [" m", "S ", "x", "", None], "string",
                SF.decode("v", silver.MARITAL_STATUS)) == ["Married", "Single", "n/a", "n/a", "n/a"]
    assert _one(spark, ["f", "Female"], "string", SF.decode("v", silver.CRM_GENDER)) == ["Female", "n/a"]
    assert _one(spark, ["Female", " f", "male", "", None], "string",
                SF.map_synonyms("v", silver.ERP_GENDER)) == ["Female", "Female", "Male", "n/a", "n/a"]
    assert _one(spark, [" de ", "USA", " ", None, " Germany ", "United  States"], "string",
                SF.standardize("v", silver.COUNTRY_ALIASES)) == [
        "GERMANY", "United States", "n/a", "n/a", "Germany", "United  States"]


def test_key_rules(spark):
    df = spark.createDataFrame([("AA-BB-X-1",), ("AA-BB",)], "k string")
    assert [tuple(r) for r in C.split_composite_key(df, "k").select("cat_id", "k").collect()] == [
        ("AA_BB", "X-1"), ("AA_BB", "")]
    assert _one(spark, ["NASK1", "nasK1", "K1", "NASNAS1"], "string", SF.strip_prefix("v", "NAS")) == [
        "K1", "K1", "K1", "NAS1"]
    df = spark.createDataFrame([("K-0-1",)], "cid string")
    assert C.strip_key_separator(df, "cid").first().cid == "K01"


def test_integer_dates(spark):
    values = [20200229, 20600101, 0, 2020013, None, 20200231, -1234567]
    assert _one(spark, values, "int", SF.int_to_date("v")) == [
        dt.date(2020, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None]
    df = spark.createDataFrame([(20200231,)], "d int")
    with pytest.raises(Exception):
        C.parse_int_dates(df, ["d"], strict=True).collect()


def test_integer_dates_are_not_parsed_from_text(spark):
    values = [20241231, 20241301, 20240001, 20240100, 20240132, 19000229, 10000101, 99991231, 100000101, -20240101]
    assert _one(spark, values, "int", SF.int_to_date("v")) == [
        dt.date(2024, 12, 31), None, None, None, None, None, dt.date(1000, 1, 1), dt.date(9999, 12, 31), None, None]
    plan = spark.range(1).select(SF.int_to_date("id"))._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan


def test_future_dates_and_survivorship(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1915, 6, 1),)],
                               "b date")
    assert [r.b for r in C.null_future_dates(df, "b", AS_OF).collect()] == [
        None, dt.date(2025, 1, 1), dt.date(1915, 6, 1)]
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r.g for r in C.prefer_source(df, "g", "a", "b").collect()] == ["Male", "Female", "n/a"]


def test_latest_per_key(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2021, 1, 1), "b"), (1, None, "c"),
            (2, None, "z"), (3, dt.date(2020, 1, 1), "y"), (3, dt.date(2020, 1, 1), "x"),
            (3, dt.date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "id int, d date, v string")
    got = {r.id: (r.d, r.v) for r in W.latest_per_key(df, ["id"], "d").collect()}
    assert got == {1: (dt.date(2021, 1, 1), "b"), 2: (None, "z"), 3: (dt.date(2020, 1, 1), None)}


def test_close_validity(spark):
    rows = [("AA-BB-X", 1, dt.datetime(2019, 1, 1)), ("aa-bb-x ", 2, dt.datetime(2020, 3, 1)),
            ("CC-DD-X", 3, dt.datetime(2019, 1, 1))]
    df = spark.createDataFrame(rows, "k string, id int, s timestamp_ntz")
    out = W.close_validity(df, [SF.fold("k")], "s", "e", ["id"])
    assert {r.id: r.e for r in out.collect()} == {1: dt.date(2020, 2, 29), 2: None, 3: None}


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_dense_key_matches_plain_window(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"),
                                     F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).alias("c"))
    df = df.repartition(parts)
    order = ["a", "b", "c"]
    got = sorted(tuple(r) for r in W.assign_dense_key(df, "k", order, partitions=parts).collect())
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = sorted(tuple(r) for r in df.select(F.row_number().over(w).alias("k"), *order).collect())
    assert got == want
    assert [r[0] for r in got] == list(range(1, 5001))


def test_running_sum_and_rank_match_windows(spark):
    df = spark.range(0, 2000).select((F.col("id") % 5).alias("g"),
                                     ((F.col("id") * 37) % 101).alias("v"), F.col("id"))
    run = W.global_running_sum(df, "v", [F.col("v").desc(), F.col("id").asc()], "r", position="p",
                               partitions=6)
    w = Window.orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.select("id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("r"),
                     F.row_number().over(w).alias("p"))
    assert sorted(tuple(r) for r in run.select("id", "r", "p").collect()) == sorted(
        tuple(r) for r in want.collect())
    ranked = W.rank_within(df, ["g"], "v", "rk", tiebreak=["id"])
    want = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).alias("rk"))
    assert sorted(tuple(r) for r in ranked.select("id", "rk").collect()) == sorted(
        tuple(r) for r in want.collect())


def test_folded_distinct_keeps_smallest_spelling(spark):
    df = spark.createDataFrame([("a", "X "), ("A", "x"), (" a", "x"), (None, None), (None, None)],
                               "p string, q string")
    got = sorted((tuple(r) for r in A.distinct_rows(df, folded=True).collect()),
                 key=lambda t: tuple("" if v is None else v for v in t))
    assert got == [(None, None), (" a", "x"), ("A", "x")]
