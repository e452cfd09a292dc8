"""Quality checks against reference SQL, and violation checks seen to fire."""

import pytest
from pyspark.sql import functions as F

from starforge.jobs import checks as J
from starforge.plans import checks, checks_sql
from starforge.plans.warehouse import Warehouse
from tests.conftest import AS_OF, odd_dir, sf_dir
from tests.oracle import assert_same_rows, duck

NAMES = ["dq_customer_id", "dq_customer_key_spaces", "dq_marital_domain", "dq_product_id",
         "dq_product_name_spaces", "dq_product_cost", "dq_product_line_domain",
         "dq_product_date_order", "dq_raw_due_date", "dq_sales_date_order",
         "dq_sales_consistency", "dq_birthdate_range", "dq_gender_domain", "dq_country_domain",
         "dq_category_spaces", "dq_maintenance_domain", "dq_customer_surrogate",
         "dq_product_surrogate", "dq_fact_orphans", "dq_customer_fanout",
         "dq_product_number_fanout", "dq_unmatched_categories", "dq_duplicate_sales_lines"]
ORDERED = {"dq_sales_consistency", "dq_country_domain"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_check_matches_reference_sql(spark, folder, name):
    source = odd_dir() if folder == "odd" else sf_dir("0.01")
    sql = getattr(checks_sql, name.upper())
    assert_same_rows(getattr(J, name)(spark, source), duck(source), sql, ordered=name in ORDERED)


def test_checks_fire_on_seeded_defects(spark):
    wh = Warehouse(spark, sf_dir("0.01"), AS_OF)
    # pointed at raw customers, the id check sees repeats and NULL ids
    assert checks.dq_customer_id(wh.raw("crm_cust_info")).count() > 0
    # raw product end dates usually precede the start
    raw_prod = wh.raw("crm_prd_info").withColumns({
        "prd_start_dt": F.col("prd_start_dt").cast("date"),
        "prd_end_dt": F.col("prd_end_dt").cast("date")})
    assert checks.dq_product_date_order(raw_prod).count() > 0
    # a second copy of every row whose key is divisible by 10
    doubled = wh.products.unionByName(wh.products.where(F.col("prd_id") % 10 == 0))
    assert checks.dq_product_id(doubled).count() > 0
    dim_c = wh.dim_customers
    assert checks.dq_customer_surrogate(
        dim_c.unionByName(dim_c.where(F.col("customer_key") % 10 == 0))).count() > 0
    dim_p = wh.dim_products
    assert checks.dq_product_surrogate(
        dim_p.unionByName(dim_p.where(F.col("product_key") % 10 == 0))).count() > 0
    for name in ["dq_raw_due_date", "dq_sales_date_order", "dq_sales_consistency",
                 "dq_birthdate_range", "dq_fact_orphans", "dq_product_cost"]:
        assert getattr(J, name)(spark, sf_dir("0.01")).count() > 0, name


def test_padding_sides(spark):
    # made-up values for the padding rule
    df = spark.createDataFrame([(" a",), ("a ",), (None,), ("\ta",)], "v string")
    assert [r.v for r in checks.padded_values(df, "v").collect()] == [" a"]
    assert sorted(r.v for r in checks.padded_values(df, "v", side="both").collect()) == [" a", "a "]
