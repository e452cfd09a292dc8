"""Reporting over the gold star schema and the silver sales table.

Aggregations use built-in aggregates (partial aggregation before every
shuffle).  Orderings over a whole table use the distributed positions and
running sums of :mod:`starforge.operators.windows`; per-group windows run only
on pre-aggregated inputs whose groups are bounded by the calendar (a
customer's distinct order days or months), never on raw lines of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import look_up
from starforge.operators.windows import global_running_sum, rank_within, top_n_per_group

AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65+"
ABC_LIMITS = (0.80, 0.95)


def sum64(c: str | Column) -> Column:
    """64-bit sum with NULLs ignored (NULL when there is nothing to add)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("bigint")).cast("bigint")


def sum64_or_zero(c: str | Column) -> Column:
    """64-bit sum with NULLs ignored, 0 when there is nothing to add."""
    return F.coalesce(sum64(c), F.lit(0)).cast("bigint")


def count_rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _with_dimension(fact: DataFrame, dim: DataFrame, key: str, cols: list[str], how: str) -> DataFrame:
    """Attach dimension attributes by surrogate key.

    A fact that already carries the attributes (see
    :meth:`starforge.plans.warehouse.Warehouse.fact_with`) needs no join:
    its attributes came from the row that gave it its key, so an inner
    join only drops rows without a key.
    """
    if all(c in fact.columns for c in cols):
        return fact.where(F.col(key).isNotNull()) if how == "inner" else fact
    d = dim.select(F.col(key).alias("_dk"), *cols)
    joined = look_up(fact, fact[key], d, d["_dk"])
    return (joined.where(F.col("_dk").isNotNull()) if how == "inner" else joined).drop("_dk")


def _with_product(fact: DataFrame, products: DataFrame, cols: list[str], how: str) -> DataFrame:
    return _with_dimension(fact, products, "product_key", cols, how)


def _with_customer(fact: DataFrame, customers: DataFrame, cols: list[str], how: str) -> DataFrame:
    return _with_dimension(fact, customers, "customer_key", cols, how)


# --- gold reports ---------------------------------------------------------------------------

def revenue_by_category_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per product category and order year.

    Facts without a product key, or whose product has no category, count
    under a NULL category.
    """
    joined = _with_product(fact, products, ["category"], "left")
    return (joined.groupBy("category", F.year("order_date").alias("order_year"))
            .agg(sum64_or_zero("sales_amount").alias("revenue"),
                 sum64_or_zero("quantity").alias("quantity"),
                 count_rows().alias("lines")))


def margin_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods (quantity x current cost) and margin per product
    line and order year, over facts with a product."""
    joined = _with_product(fact, products, ["product_line", "cost"], "inner")
    out = (joined.groupBy("product_line", F.year("order_date").alias("order_year"))
           .agg(sum64("sales_amount").alias("revenue"),
                sum64(F.col("quantity").cast("bigint") * F.col("cost").cast("bigint")).alias("cost")))
    return out.withColumn("margin", F.col("revenue") - F.col("cost"))


def agg_sales_monthly(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly lines, quantity and revenue per product and customer country."""
    return monthly_totals(_with_customer(fact, customers, ["country"], "left"))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """The monthly aggregate of facts that carry their customer's country."""
    return (fact.groupBy(month_of("order_date").alias("month"), "product_key", "country")
            .agg(count_rows().alias("lines"),
                 sum64_or_zero("quantity").alias("quantity"),
                 sum64_or_zero("sales_amount").alias("revenue")))


def monthly_sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders, distinct customers and lines per customer
    country and order month."""
    joined = _with_customer(fact, customers, ["country"], "left")
    return (joined.groupBy("country", month_of("order_date").alias("month"))
            .agg(sum64_or_zero("sales_amount").alias("revenue"),
                 F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers"),
                 count_rows().alias("lines")))


def _customer_totals(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
            .agg(F.countDistinct("order_number").alias("orders"),
                 count_rows().alias("lines"),
                 sum64_or_zero("quantity").alias("quantity"),
                 sum64_or_zero("sales_amount").alias("revenue"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def customer_sales_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: orders, lines, quantity, revenue, first and last order
    date and average order value.  Aggregated before the dimension join."""
    totals = _customer_totals(fact)
    joined = _with_customer(totals, customers, ["customer_id"], "left")
    return joined.select(
        "customer_key", "customer_id", "orders", "lines", "quantity", "revenue",
        "first_order", "last_order",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double"))
         .alias("avg_order_value"))


def top_customers_per_country(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue in each country (revenue
    descending, then customer key)."""
    totals = _with_customer(_customer_totals(fact).select("customer_key", "revenue"),
                            customers, ["customer_id", "country"], "left")
    ranked = top_n_per_group(totals, ["country"],
                             [F.col("revenue").desc(), F.col("customer_key").asc()], n)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "customer_key",
                         "customer_id", "revenue")


def product_sales_ranking(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by revenue within their category (ties share a rank)."""
    totals = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
              .agg(sum64("sales_amount").alias("revenue"), sum64("quantity").alias("quantity")))
    joined = _with_product(totals, products, ["category", "product_number"], "inner")
    ranked = rank_within(joined, ["category"], "revenue", "category_rank", tiebreak=["product_key"])
    return ranked.select("product_key", "category", "product_number", "revenue", "quantity",
                         "category_rank")


def category_yoy_growth(by_year: DataFrame) -> DataFrame:
    """Year-over-year revenue growth per category from the category-year report."""
    cur = by_year.where(F.col("order_year").isNotNull()).select("category", "order_year", "revenue")
    prior = cur.select(F.col("category").alias("_pc"), (F.col("order_year") + 1).alias("_py"),
                       F.col("revenue").alias("prior_revenue"))
    joined = cur.join(prior, cur["category"].eqNullSafe(prior["_pc"])
                      & (cur["order_year"] == prior["_py"]), "left")
    growth = F.when(F.col("prior_revenue") != 0,
                    (F.col("revenue") - F.col("prior_revenue")).cast("double")
                    / F.col("prior_revenue").cast("double"))
    return joined.select("category", "order_year", "revenue", "prior_revenue",
                         growth.alias("growth"))


def _whole_years(birth: Column, at: Column) -> Column:
    before_birthday = ((F.month(at) < F.month(birth))
                       | ((F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth))))
    return F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, at: Column) -> Column:
    """Age band at a date: whole years completed; 'unknown' without dates or
    for a negative age."""
    age = _whole_years(birth, at)
    out = F.when(birth.isNull() | at.isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BAND))


def sales_by_age_band_gender(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, customers and lines by age band at order time and gender."""
    joined = _with_customer(fact, customers, ["gender", "birthdate"], "inner")
    return (joined.groupBy(age_band(F.col("birthdate"), F.col("order_date")).alias("age_band"),
                           "gender")
            .agg(sum64("sales_amount").alias("revenue"),
                 F.countDistinct("customer_key").alias("customers"),
                 count_rows().alias("lines")))


def orphan_reasons(lines: DataFrame) -> DataFrame:
    """Fact rows without a dimension match by reason and order year.

    ``lines`` are fact rows that keep the silver natural keys.  A line with
    two reasons counts under each.
    """
    reasons = F.array_compact(F.array(
        F.when(F.col("sls_cust_id").isNull(), F.lit("customer_null")),
        F.when(F.col("sls_cust_id").isNotNull() & F.col("customer_key").isNull(),
               F.lit("customer_unknown")),
        F.when(F.col("product_key").isNull(), F.lit("product_unknown"))))
    flagged = lines.select(F.explode(reasons).alias("reason"),
                           F.year("sls_order_dt").alias("order_year"), "sls_sales")
    return (flagged.groupBy("reason", "order_year")
            .agg(count_rows().alias("lines"), sum64_or_zero("sls_sales").alias("amount")))


def layer_reconciliation(raw_sales: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and totals of order lines in the raw, silver and gold layers."""
    def totals(df, layer, amount, qty, unmatched):
        aggs = [F.lit(layer).alias("layer"), count_rows().alias("rows"),
                sum64(amount).alias("amount"), sum64(qty).alias("quantity"),
                F.count_if(F.col(amount).isNull()).cast("bigint").alias("null_amounts")]
        if unmatched:
            aggs += [F.count_if(F.col("product_key").isNull()).cast("bigint").alias("unmatched_product"),
                     F.count_if(F.col("customer_key").isNull()).cast("bigint").alias("unmatched_customer")]
        else:
            aggs += [F.lit(None).cast("bigint").alias("unmatched_product"),
                     F.lit(None).cast("bigint").alias("unmatched_customer")]
        return df.agg(*aggs)
    return (totals(raw_sales, "bronze", "sls_sales", "sls_quantity", False)
            .unionByName(totals(sales, "silver", "sls_sales", "sls_quantity", False))
            .unionByName(totals(fact, "gold", "sales_amount", "quantity", True)))


# --- silver sales reports -------------------------------------------------------------------

def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number: lines, distinct products, items, amount,
    first order date and distinct customers.

    Each line is shuffled once, to the task of its order.  The highest rank among
    products (and customers) is the number of different ones."""
    products, customers = (Window.partitionBy("sls_ord_num").orderBy(F.col(c).asc_nulls_last())
                           for c in ("sls_prd_key", "sls_cust_id"))
    ranked = (sales.repartition("sls_ord_num")
              .withColumn("_product", F.when(F.col("sls_prd_key").isNotNull(), F.dense_rank().over(products)))
              .withColumn("_customer", F.when(F.col("sls_cust_id").isNotNull(), F.dense_rank().over(customers))))
    different = lambda rank: F.coalesce(F.max(rank), F.lit(0)).cast("bigint")
    return (ranked.groupBy("sls_ord_num")
            .agg(count_rows().alias("lines"),
                 different("_product").alias("distinct_products"),
                 sum64("sls_quantity").alias("items"),
                 sum64("sls_sales").alias("amount"),
                 F.min("sls_order_dt").alias("order_date"),
                 different("_customer").alias("customers")))


def revenue_running_total(sales: DataFrame) -> DataFrame:
    """Monthly revenue, running total and change from the previous month.

    The window runs over the monthly aggregate, one row per calendar month.
    """
    monthly = (sales.where(F.col("sls_order_dt").isNotNull())
               .groupBy(month_of("sls_order_dt").alias("month"))
               .agg(sum64("sls_sales").alias("revenue")))
    w = Window.orderBy("month")
    return monthly.select(
        "month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .cast("bigint").alias("running_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).alias("change"))


def fulfilment_lead_times(sales: DataFrame) -> DataFrame:
    """Days from order to shipment per order month."""
    both = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    lead = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return (both.groupBy(month_of("sls_order_dt").alias("month"))
            .agg(count_rows().alias("lines"),
                 F.avg(lead).cast("double").alias("avg_lead_days"),
                 F.min(lead).cast("int").alias("min_lead_days"),
                 F.max(lead).cast("int").alias("max_lead_days"),
                 F.count_if(late).cast("bigint").alias("late_lines"),
                 F.count_if(lead < 0).cast("bigint").alias("negative_lines")))


def late_shipments(sales: DataFrame) -> DataFrame:
    """Order lines shipped after their due date, with the days late."""
    late = sales.where(F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return late.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                       "sls_ship_dt", "sls_due_dt",
                       F.datediff("sls_ship_dt", "sls_due_dt").cast("int").alias("days_late"))


def _customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, order month) with the customer's first month.

    The window runs per customer over distinct months only, so its groups
    are bounded by the length of the history.
    """
    months = (sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
              .select("sls_cust_id", month_of("sls_order_dt").alias("month")).distinct())
    return months.withColumn("cohort", F.min("month").over(Window.partitionBy("sls_cust_id")))


def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per month: ordering customers, new ones and returning ones."""
    cm = _customer_months(sales)
    return (cm.groupBy("month")
            .agg(count_rows().alias("active"),
                 F.count_if(F.col("month") == F.col("cohort")).cast("bigint").alias("new_customers"))
            .withColumn("returning", F.col("active") - F.col("new_customers")))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-order cohort ordering again N months later."""
    cm = _customer_months(sales)
    since = (F.months_between("month", "cohort")).cast("int")
    counts = cm.groupBy("cohort", since.alias("months_since")).agg(count_rows().alias("customers"))
    sizes = (counts.where(F.col("months_since") == 0)
             .select(F.col("cohort").alias("_c"), F.col("customers").alias("cohort_size")))
    joined = counts.join(sizes, counts["cohort"] == sizes["_c"], "left").drop("_c")
    return joined.select("cohort", "months_since", "customers", "cohort_size",
                         (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"))


def customer_purchase_episodes(sales: DataFrame, gap_days: int = 30) -> DataFrame:
    """Buying episodes per customer: distinct order days separated by more
    than ``gap_days`` start a new episode.

    The window runs per customer over distinct order days only (bounded by
    the calendar); lines are then attached by (customer, day).
    """
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    days = lines.select("sls_cust_id", "sls_order_dt").distinct()
    w = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    gap = F.datediff(F.col("sls_order_dt"), F.lag("sls_order_dt").over(w))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    episodes = starts.withColumn(
        "episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int")).drop("_start")
    tagged = lines.join(episodes, ["sls_cust_id", "sls_order_dt"])
    return (tagged.groupBy("sls_cust_id", "episode")
            .agg(F.min("sls_order_dt").alias("start_date"),
                 F.max("sls_order_dt").alias("end_date"),
                 F.countDistinct("sls_ord_num").alias("orders"),
                 sum64("sls_sales").alias("revenue")))


def product_cost_history(prod: DataFrame) -> DataFrame:
    """Cost changes between consecutive versions of each product number."""
    dated = prod.where(F.col("prd_start_dt").isNotNull())
    w = Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_id", "prd_cost")
    with_prev = dated.select("prd_key", "prd_id", "prd_start_dt",
                             F.lag("prd_cost").over(w).alias("previous_cost"),
                             F.col("prd_cost").alias("cost"),
                             F.row_number().over(w).alias("_n"))
    return (with_prev.where(F.col("_n") > 1)
            .select("prd_key", "prd_id", "prd_start_dt", "previous_cost", "cost",
                    (F.col("cost") - F.col("previous_cost")).alias("change")))


def amount_outliers(sales: DataFrame, min_lines: int = 20, k: float = 1.5) -> DataFrame:
    """Lines whose unit price lies outside the interquartile fences of their
    product (products with at least ``min_lines`` priced lines).

    Exact percentiles aggregate a value-count map per product, which is
    compact because prices repeat; the per-product fences are then joined
    back to the lines.
    """
    priced = sales.where(F.col("sls_price").isNotNull())
    stats = (priced.groupBy(F.col("sls_prd_key").alias("_key"))
             .agg(count_rows().alias("_n"),
                  F.percentile(F.col("sls_price").cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
                   .alias("_q"))
             .where(F.col("_n") >= min_lines)
             .select("_key", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))
    joined = priced.join(stats, priced["sls_prd_key"].eqNullSafe(stats["_key"]))
    iqr = F.col("q3") - F.col("q1")
    outside = ((F.col("sls_price") < F.col("q1") - k * iqr) | (F.col("sls_price") > F.col("q3") + k * iqr))
    return joined.where(outside).select("sls_ord_num", "sls_prd_key", "sls_price", "q1", "q3")


def abc_product_classes(sales: DataFrame, limits: tuple[float, float] = ABC_LIMITS) -> DataFrame:
    """Pareto classes of products by revenue share (A to 80%, B to 95%).

    The running share needs one global order over all products; it is
    computed with distributed running sums, and the total as a scalar
    subquery.
    """
    revenue = sales.groupBy("sls_prd_key").agg(sum64("sls_sales").alias("revenue"))
    positive = revenue.where(F.col("revenue") > 0)
    total = positive.agg(F.sum("revenue").cast("double")).scalar()
    running = global_running_sum(positive, "revenue",
                                 [F.col("revenue").desc(), F.col("sls_prd_key").asc_nulls_first()],
                                 "_running")
    share = F.col("_running").cast("double") / total
    before = (F.col("_running") - F.col("revenue")).cast("double") / total
    a, b = limits
    cls = F.when(before < a, F.lit("A")).when(before < b, F.lit("B")).otherwise(F.lit("C"))
    ranked = running.select("sls_prd_key", "revenue", share.alias("cumulative_share"), cls.alias("class"))
    rest = (revenue.where(~F.coalesce(F.col("revenue") > 0, F.lit(False)))
            .select("sls_prd_key", "revenue", F.lit(None).cast("double").alias("cumulative_share"),
                    F.lit("C").alias("class")))
    return ranked.unionByName(rest)
