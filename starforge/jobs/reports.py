"""Report jobs over the warehouse built from one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import EXTRACT_CUTOFF
from starforge.plans import approx, baskets, matching, ml, profiling, reports
from starforge.plans.loads import StoredWarehouse
from starforge.plans.warehouse import Warehouse
from starforge.sources.sinks import TableStore, stored
from starforge.schemas import RAW_TABLES


def _wh(spark: SparkSession, source_dir: str, as_of: str, warehouse_dir: str | None = None) -> Warehouse:
    """The warehouse of one run: built from ``source_dir``, or, when
    ``warehouse_dir`` holds a materialized warehouse, read from it (repeated
    reports then reuse the stored layers instead of rebuilding them)."""
    if warehouse_dir:
        return StoredWarehouse(TableStore(spark, warehouse_dir), as_of)
    return Warehouse(spark, source_dir, as_of)


def margin_by_product_line(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Revenue, cost of goods and margin per product line and order year."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.margin_by_product_line(wh.fact_with(product_cols=("product_line", "cost")),
                                          wh.dim_products)


def monthly_sales_by_country(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Revenue, orders and customers per customer country and order month."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.monthly_sales_by_country(wh.fact_with(customer_cols=("country",)), wh.dim_customers)


def customer_sales_summary(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Per-customer orders, lines, quantity, revenue, dates and average order value."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.customer_sales_summary(wh.fact_sales, wh.dim_customers)


def top_customers_per_country(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                              warehouse_dir: str | None = None) -> DataFrame:
    """The ten customers with the highest revenue in each country."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.top_customers_per_country(wh.fact_sales, wh.dim_customers)


def product_sales_ranking(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Current products ranked by revenue within their category."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.product_sales_ranking(wh.fact_sales, wh.dim_products)


def category_yoy_growth(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Year-over-year revenue growth per product category."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    by_year = reports.revenue_by_category_year(wh.fact_with(product_cols=("category",)), wh.dim_products)
    return reports.category_yoy_growth(by_year)


def sales_by_age_band_gender(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Revenue and customers by age band at order time and gender."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.sales_by_age_band_gender(wh.fact_with(customer_cols=("gender", "birthdate")),
                                            wh.dim_customers)


def orphan_reasons(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Facts without a dimension match, by reason and order year."""
    return reports.orphan_reasons(_wh(spark, source_dir, as_of, warehouse_dir).fact_lines)


def layer_reconciliation(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Row counts and totals of order lines across raw, silver and gold."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return reports.layer_reconciliation(wh.raw("crm_sales_details"), wh.sales, wh.fact_sales)


def order_summary(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                  warehouse_dir: str | None = None) -> DataFrame:
    """One row per order for basket analysis."""
    return reports.order_summary(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def revenue_running_total(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Monthly revenue with running total and change."""
    return reports.revenue_running_total(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def fulfilment_lead_times(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.fulfilment_lead_times(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def late_shipments(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Order lines shipped after their due date."""
    return reports.late_shipments(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def new_vs_returning_customers(spark: SparkSession, source_dir: str,
                               as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """New and returning ordering customers per month."""
    return reports.new_vs_returning_customers(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def cohort_retention(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Retention of first-order cohorts over later months."""
    return reports.cohort_retention(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def customer_purchase_episodes(spark: SparkSession, source_dir: str,
                               as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """Buying episodes per customer separated by gaps of more than 30 days."""
    return reports.customer_purchase_episodes(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def product_cost_history(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Cost changes between consecutive product versions."""
    return reports.product_cost_history(_wh(spark, source_dir, as_of, warehouse_dir).products)


def amount_outliers(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Order lines whose price is outside their product's interquartile fences."""
    return reports.amount_outliers(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def abc_product_classes(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Pareto (ABC) classes of products by revenue share."""
    return reports.abc_product_classes(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def product_pair_affinity(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    return baskets.product_pair_affinity(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def product_copurchase_components(spark: SparkSession, source_dir: str,
                                  as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """Communities of products connected by frequent co-purchase."""
    return baskets.product_copurchase_components(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str,
                                      as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx.approx_distinct_customers_monthly(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str,
                                 as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """Approximate order-value percentiles per order year."""
    sales = _wh(spark, source_dir, as_of, warehouse_dir).sales
    return approx.approx_order_value_quantiles(reports.order_summary(sales))


def approx_top_products(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                        warehouse_dir: str | None = None) -> DataFrame:
    """The 20 products with the most order lines."""
    return approx.approx_top_products(_wh(spark, source_dir, as_of, warehouse_dir).sales)


def column_profile(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Profile of every column of the six raw tables."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return profiling.column_profile({t: wh.raw(t) for t in RAW_TABLES})


def width_violations(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Raw text values longer than their declared column width."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return profiling.width_violations({t: wh.raw(t) for t in RAW_TABLES})


def silver_width_violations(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Cleaned text values longer than their declared column width."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return profiling.width_violations({t: wh.silver(t) for t in RAW_TABLES})


def country_mapping_profile(spark: SparkSession, source_dir: str,
                            as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """Raw country spellings with their standard value and counts."""
    return profiling.country_mapping_profile(_wh(spark, source_dir, as_of, warehouse_dir).raw("erp_loc_a101"))


def sales_repair_audit(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Lines changed by each sales cleaning rule, per order year."""
    return profiling.sales_repair_audit(_wh(spark, source_dir, as_of, warehouse_dir).raw("crm_sales_details"))


def gender_source_conflicts(spark: SparkSession, source_dir: str,
                            as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """Customers whose CRM and ERP genders disagree."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return profiling.gender_source_conflicts(wh.customers, wh.demographics)


def customer_segments_kmeans(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Behavioural customer segments from recency, frequency and monetary value."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return ml.customer_segments(wh.sales, wh.customers, as_of)


def monthly_demand_forecast(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Next months' ordered quantity per product category."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    series = stored(ml.monthly_category_quantity(wh.sales, wh.products, wh.categories), "monthly-quantity")
    return ml.monthly_demand_forecast(series)


def late_shipment_model(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Held-out predictions of shipping after the due date."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return ml.late_shipment_model(ml.shipment_examples(wh.sales, wh.products, wh.customers))


def customer_identity_matching(spark: SparkSession, source_dir: str,
                               as_of: str = EXTRACT_CUTOFF,
        warehouse_dir: str | None = None) -> DataFrame:
    """CRM customers proposed for ERP records the standard key rules leave unmatched."""
    wh = _wh(spark, source_dir, as_of, warehouse_dir)
    return matching.customer_identity_matching(wh.customers, wh.demographics, wh.locations)
