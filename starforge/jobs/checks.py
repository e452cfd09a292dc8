"""Quality-check jobs: each runs one check on its default input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import EXTRACT_CUTOFF
from starforge.plans import checks
from starforge.plans.warehouse import Warehouse


def dq_customer_id(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_customer_id`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_customer_id(wh.customers)


def dq_customer_key_spaces(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_customer_key_spaces`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_customer_key_spaces(wh.customers)


def dq_marital_domain(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_marital_domain`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_marital_domain(wh.customers)


def dq_product_id(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_id`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_id(wh.products)


def dq_product_name_spaces(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_name_spaces`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_name_spaces(wh.products)


def dq_product_cost(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_cost`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_cost(wh.products)


def dq_product_line_domain(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_line_domain`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_line_domain(wh.products)


def dq_product_date_order(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_date_order`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_date_order(wh.products)


def dq_raw_due_date(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_raw_due_date`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_raw_due_date(wh.raw("crm_sales_details"))


def dq_sales_date_order(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_sales_date_order`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_sales_date_order(wh.sales)


def dq_sales_consistency(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_sales_consistency`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_sales_consistency(wh.sales)


def dq_birthdate_range(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_birthdate_range`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_birthdate_range(wh.demographics, wh.as_of)


def dq_gender_domain(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_gender_domain`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_gender_domain(wh.demographics)


def dq_country_domain(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_country_domain`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_country_domain(wh.locations)


def dq_category_spaces(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_category_spaces`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_category_spaces(wh.categories)


def dq_maintenance_domain(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_maintenance_domain`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_maintenance_domain(wh.categories)


def dq_customer_surrogate(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_customer_surrogate`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_customer_surrogate(wh.dim_customers)


def dq_product_surrogate(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_surrogate`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_surrogate(wh.dim_products)


def dq_fact_orphans(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_fact_orphans`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.fact_orphans_by_key(wh.fact_sales, wh.dim_customers, wh.dim_products)


def dq_customer_fanout(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_customer_fanout`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_customer_fanout(wh.dim_customers)


def dq_product_number_fanout(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_product_number_fanout`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_product_number_fanout(wh.dim_products)


def dq_unmatched_categories(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_unmatched_categories`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_unmatched_categories(wh.products, wh.categories)


def dq_duplicate_sales_lines(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Run ``dq_duplicate_sales_lines`` over the tables of ``source_dir``."""
    wh = Warehouse(spark, source_dir, as_of)
    return checks.dq_duplicate_sales_lines(wh.raw("crm_sales_details"))
