"""Jobs that return one layer table (silver or gold) or a gold report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import EXTRACT_CUTOFF
from starforge.plans import gold, reports
from starforge.plans.warehouse import Warehouse


def silver_customers(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned CRM customers, one current row per customer id."""
    return Warehouse(spark, source_dir, as_of).customers


def silver_products(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned CRM product versions with rebuilt validity."""
    return Warehouse(spark, source_dir, as_of).products


def silver_sales(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned CRM order lines with parsed dates and repaired amounts."""
    return Warehouse(spark, source_dir, as_of).sales


def silver_demographics(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned ERP demographics aligned with the CRM customer number."""
    return Warehouse(spark, source_dir, as_of).demographics


def silver_locations(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Cleaned ERP locations with standard country names."""
    return Warehouse(spark, source_dir, as_of).locations


def silver_categories(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Distinct ERP category rows."""
    return Warehouse(spark, source_dir, as_of).categories


def dim_customers(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Gold customer dimension."""
    return Warehouse(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Gold product dimension of current versions."""
    return Warehouse(spark, source_dir, as_of).dim_products


def fact_sales(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Gold sales fact with surrogate keys."""
    return Warehouse(spark, source_dir, as_of).fact_sales


def revenue_by_category_year(spark: SparkSession, source_dir: str,
                             as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Revenue, quantity and lines per product category and order year."""
    wh = Warehouse(spark, source_dir, as_of)
    return reports.revenue_by_category_year(wh.fact_with(product_cols=("category",)), wh.dim_products)


def sales_cost_at_order(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Order lines with the cost of the product version valid on the order date."""
    wh = Warehouse(spark, source_dir, as_of)
    return gold.sales_cost_at_order(wh.sales, wh.products)


def product_cost_at_order(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """Cost of goods per product and year at the cost valid on each order date."""
    wh = Warehouse(spark, source_dir, as_of)
    return gold.product_cost_at_order(wh.sales, wh.products)


def customer_master_records(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_CUTOFF) -> DataFrame:
    """One record per customer number over all sources, showing where they disagree."""
    wh = Warehouse(spark, source_dir, as_of)
    return gold.customer_master_records(wh.customers, wh.demographics, wh.locations)
