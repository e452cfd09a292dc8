"""Reports against reference SQL, and approximate reports against exact values."""

import pytest

from starforge.jobs import reports as J
from starforge.plans import reports_sql
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same_rows, duck

NAMES = ["margin_by_product_line", "monthly_sales_by_country", "customer_sales_summary",
         "top_customers_per_country", "product_sales_ranking", "category_yoy_growth",
         "sales_by_age_band_gender", "orphan_reasons", "layer_reconciliation", "order_summary",
         "revenue_running_total", "fulfilment_lead_times", "late_shipments",
         "new_vs_returning_customers", "cohort_retention", "customer_purchase_episodes",
         "product_cost_history", "amount_outliers", "abc_product_classes",
         "product_pair_affinity", "product_copurchase_components", "column_profile",
         "width_violations", "silver_width_violations", "country_mapping_profile", "sales_repair_audit",
         "gender_source_conflicts"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, folder, name):
    source = odd_dir() if folder == "odd" else sf_dir("0.01")
    sql = getattr(reports_sql, name.upper())
    assert_same_rows(getattr(J, name)(spark, source), duck(source), sql)


EXACT_MONTHLY_CUSTOMERS = reports_sql.over_gold("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(DISTINCT sls_cust_id) AS n
FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1""")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder):
    source = odd_dir() if folder == "odd" else sf_dir("0.01")
    exact = dict(duck(source).execute(EXACT_MONTHLY_CUSTOMERS).fetchall())
    got = {r.month: r.customers for r in J.approx_distinct_customers_monthly(spark, source).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


ORDER_AMOUNTS = reports_sql.ORDER_SUMMARY


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, folder):
    source = odd_dir() if folder == "odd" else sf_dir("0.01")
    rows = duck(source).execute(f"""
        SELECT year(order_date) AS y, list(amount ORDER BY amount) FROM ({ORDER_AMOUNTS})
        WHERE order_date IS NOT NULL AND amount > 0 GROUP BY 1""").fetchall()
    exact = {int(y): vals for y, vals in rows}
    got = J.approx_order_value_quantiles(spark, source).collect()
    assert {r.order_year for r in got} == set(exact)
    for r in got:
        vals = exact[r.order_year]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vals[max(0, int((q - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, int((q + 0.01) * len(vals)))]
            assert lo <= v <= hi, (r.order_year, q, v, lo, hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_products_covers_heavy_hitters(spark, folder):
    source = odd_dir() if folder == "odd" else sf_dir("0.01")
    con = duck(source)
    counts = dict(con.execute("SELECT sls_prd_key, count(*) FROM crm_sales_details GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.sls_prd_key: r.est_lines for r in J.approx_top_products(spark, source).collect()}
    assert len(got) == min(20, len(counts))
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    for key, n in counts.items():
        if n > twentieth + 0.001 * total:
            assert key in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total
