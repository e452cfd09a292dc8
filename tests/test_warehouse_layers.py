"""Silver and gold tables against reference SQL over the same raw tables."""

import pytest

from starforge.jobs import warehouse as J
from starforge.plans import gold_sql, silver_sql
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    ("silver_customers", J.silver_customers, silver_sql.SILVER_CUSTOMERS),
    ("silver_products", J.silver_products, silver_sql.SILVER_PRODUCTS),
    ("silver_sales", J.silver_sales, silver_sql.SILVER_SALES),
    ("silver_demographics", J.silver_demographics, silver_sql.SILVER_DEMOGRAPHICS),
    ("silver_locations", J.silver_locations, silver_sql.SILVER_LOCATIONS),
    ("silver_categories", J.silver_categories, silver_sql.SILVER_CATEGORIES),
    ("dim_customers", J.dim_customers, gold_sql.DIM_CUSTOMERS),
    ("dim_products", J.dim_products, gold_sql.DIM_PRODUCTS),
    ("fact_sales", J.fact_sales, gold_sql.FACT_SALES),
    ("revenue_by_category_year", J.revenue_by_category_year, gold_sql.REVENUE_BY_CATEGORY_YEAR),
    ("sales_cost_at_order", J.sales_cost_at_order, gold_sql.SALES_COST_AT_ORDER),
    ("product_cost_at_order", J.product_cost_at_order, gold_sql.PRODUCT_COST_AT_ORDER),
    ("customer_master_records", J.customer_master_records, gold_sql.CUSTOMER_MASTER_RECORDS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    source = odd_dir() if folder == "odd" else sf_dir("0.01")
    assert_same_rows(job(spark, source), duck(source), sql)
