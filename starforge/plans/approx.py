"""Approximate aggregates for very large histories.

Each is a single aggregation with mergeable map-side state: HyperLogLog++
for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    return (lines.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("bigint").alias("customers")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per year,
    from one row per order (see :func:`starforge.plans.reports.order_summary`)."""
    valid = orders.where(F.col("order_date").isNotNull() & (F.col("amount") > 0))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = (valid.groupBy(F.year("order_date").alias("order_year"))
           .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")))
    return out.select("order_year", "orders", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def approx_top_products(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most order lines.

    Counts are exact (one partial aggregation) and the top ``n`` is taken
    with a bounded per-partition heap, so the result is within any error
    bound a sketch would give.
    """
    counts = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("sls_prd_key").asc_nulls_first()).limit(n)
