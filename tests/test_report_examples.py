"""Reports on a few made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.plans import checks, reports

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_price int"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_abc_classes_cut_at_80_and_95_percent(spark):
    amounts = {"a": [50, 30], "b": [10], "c": [6], "d": [4], "e": [0], "f": [None]}
    sales = spark.createDataFrame([("o", p, 1, None, a, a) for p, all_ in amounts.items() for a in all_], SALES)
    got = {r.sls_prd_key: (r.revenue, r.cumulative_share, r["class"]) for r in reports.abc_product_classes(sales).collect()}
    assert got == {"a": (80, 0.8, "A"), "b": (10, 0.9, "B"), "c": (6, 0.96, "B"), "d": (4, 1.0, "C"),
                   "e": (0, None, "C"), "f": (None, None, "C")}


def test_retention_counts_customers_by_months_since_their_first_order(spark):
    sales = spark.createDataFrame(
        [("1", "p", 1, day("2024-01-31"), 5, 5), ("2", "p", 1, day("2024-02-01"), 5, 5), ("3", "p", 1, day("2024-02-20"), 5, 5),
         ("4", "p", 2, day("2024-01-10"), 5, 5), ("5", "p", 3, day("2024-02-10"), 5, 5), ("6", "p", 3, None, 5, 5),
         ("7", "p", None, day("2024-01-01"), 5, 5)], SALES)
    assert rows(reports.cohort_retention(sales)) == {
        (day("2024-01-01"), 0, 2, 2, 1.0), (day("2024-01-01"), 1, 1, 2, 0.5), (day("2024-02-01"), 0, 1, 1, 1.0)}


def test_episodes_end_after_more_than_thirty_days(spark):
    sales = spark.createDataFrame(
        [("1", "p", 1, day("2024-01-01"), 5, 5), ("1", "q", 1, day("2024-01-01"), 7, 7), ("2", "p", 1, day("2024-01-31"), 1, 1),
         ("3", "p", 1, day("2024-03-02"), 2, 2), ("4", "p", 2, day("2024-01-01"), None, 5)], SALES)
    assert rows(reports.customer_purchase_episodes(sales)) == {
        (1, 1, day("2024-01-01"), day("2024-01-31"), 2, 13), (1, 2, day("2024-03-02"), day("2024-03-02"), 1, 2),
        (2, 1, day("2024-01-01"), day("2024-01-01"), 1, None)}


def test_outliers_lie_outside_the_fences_of_their_product(spark):
    # quartiles of 1..8 and 100 are 3 and 7, so the fences are -3 and 13
    prices = [*range(1, 9), 100]
    sales = spark.createDataFrame([(str(x), "p", 1, None, x, x) for x in prices] + [("few", "q", 1, None, 9, 9)], SALES)
    assert rows(reports.amount_outliers(sales, min_lines=9)) == {("100", "p", 100, 3.0, 7.0)}
    assert rows(reports.amount_outliers(sales, min_lines=10)) == set()


def test_top_customers_break_ties_by_key(spark):
    fact = spark.createDataFrame([("1", 1, 5), ("2", 1, 5), ("3", 2, 10), ("4", 3, 1), ("5", 4, 7), ("6", None, 99)],
                                 "order_number string, customer_key long, sales_amount int")
    fact = fact.select("*", F.lit(1).alias("quantity"), F.lit(day("2024-01-01")).alias("order_date"))
    customers = spark.createDataFrame([(1, 11, "Germany"), (2, 12, "Germany"), (3, 13, "Germany"), (4, 14, "France")],
                                      "customer_key long, customer_id long, country string")
    assert rows(reports.top_customers_per_country(fact, customers, n=2)) == {
        ("Germany", 1, 1, 11, 10), ("Germany", 2, 2, 12, 10), ("France", 1, 4, 14, 7)}


@pytest.mark.parametrize("check,column", [(checks.dq_customer_key_spaces, "cst_key"), (checks.dq_product_name_spaces, "prd_nm")])
def test_padding_checks_show_padded_values(spark, check, column):
    assert rows(check(spark.createDataFrame([(" a",), ("a",), (None,)], f"{column} string"))) == {(" a",)}
