"""Basket analyses: product pairs bought together and co-purchase communities.

Pairs are counted only among products that are themselves in at least the
minimum number of orders (a pair can never be more frequent than either of
its products), over distinct (order, product) rows.  Each order then emits
the pairs of its own frequent products; adaptive execution splits an
unusually large order across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.components import connected_components

MIN_ORDERS = 20


def order_products(sales: DataFrame) -> DataFrame:
    """Distinct (order number, product number) of the order lines."""
    return (sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
            .select("sls_ord_num", "sls_prd_key").distinct())


def product_orders(basket: DataFrame) -> DataFrame:
    """Orders per product."""
    return basket.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("orders"))


def product_pairs(basket: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Unordered product pairs (``product_a < product_b``) in at least
    ``min_orders`` orders, with the number of orders holding both."""
    frequent = product_orders(basket).where(F.col("orders") >= min_orders).select("sls_prd_key")
    kept = basket.join(frequent, "sls_prd_key", "left_semi")
    a = kept.select(F.col("sls_ord_num").alias("_o"), F.col("sls_prd_key").alias("product_a"))
    b = kept.select(F.col("sls_ord_num").alias("_o2"), F.col("sls_prd_key").alias("product_b"))
    pairs = a.join(b, (a["_o"] == b["_o2"]) & (a["product_a"] < b["product_b"]))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
            .where(F.col("together") >= min_orders))


def product_pair_affinity(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Support, confidence and lift of product pairs bought together."""
    basket = order_products(sales)
    n = sales.where(F.col("sls_ord_num").isNotNull()).agg(
        F.countDistinct("sls_ord_num").cast("double")).scalar()
    per_product = product_orders(basket)
    pa = per_product.select(F.col("sls_prd_key").alias("_a"), F.col("orders").alias("_na"))
    pb = per_product.select(F.col("sls_prd_key").alias("_b"), F.col("orders").alias("_nb"))
    pairs = product_pairs(basket, min_orders)
    joined = (pairs.join(pa, pairs["product_a"] == pa["_a"])
              .join(pb, pairs["product_b"] == pb["_b"]))
    together = F.col("together").cast("double")
    return joined.select(
        "product_a", "product_b", F.col("together").cast("bigint").alias("together"),
        (together / n).alias("support"),
        (together / F.col("_na")).cast("double").alias("confidence_ab"),
        (together * n / (F.col("_na").cast("double") * F.col("_nb").cast("double"))).alias("lift"))


def product_copurchase_components(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Communities of products linked by frequent co-purchase."""
    pairs = product_pairs(order_products(sales), min_orders)
    labels = connected_components(pairs, "product_a", "product_b")
    sizes = labels.groupBy(F.col("component").alias("_c")).agg(
        F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, labels["component"] == sizes["_c"])
            .select(F.col("node").alias("sls_prd_key"), "component", "component_size"))
