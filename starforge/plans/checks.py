"""Data-quality checks over silver and gold tables.

A *violation* check returns the offending rows and should return nothing on
correct data; a *profile* lists values for a person to read.  A predicate
that evaluates to NULL flags nothing.  Each check is one general helper
(key uniqueness, padding, value domain, range, cross-column rule,
referential integrity) bound to its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import fold, leading_padded
from starforge.operators.aggregates import key_violations, ordered_report, value_domain
from starforge.operators.joins import KEY_MAP_BROADCAST_MAX_ROWS, look_up
from starforge.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS
from starforge.sources.sinks import stored

BIRTHDATE_FLOOR = "1924-01-01"
DUE_DATE_RANGE = (19000101, 20500101)
LINES_A_TASK = 500_000


def padded_values(df: DataFrame, col: str, side: str = "leading") -> DataFrame:
    """Values of ``col`` padded with spaces (see :func:`leading_padded`)."""
    return df.where(leading_padded(col, side)).select(col)


def dq_customer_id(cust: DataFrame) -> DataFrame:
    return key_violations(cust, ["cst_id"], flag_null=True)


def dq_customer_key_spaces(cust: DataFrame, side: str = "leading") -> DataFrame:
    return padded_values(cust, "cst_key", side)


def dq_marital_domain(cust: DataFrame) -> DataFrame:
    return value_domain(cust, "cst_marital_status")


def dq_product_id(prod: DataFrame) -> DataFrame:
    return key_violations(prod, ["prd_id"], flag_null=True)


def dq_product_name_spaces(prod: DataFrame, side: str = "leading") -> DataFrame:
    return padded_values(prod, "prd_nm", side)


def dq_product_cost(prod: DataFrame) -> DataFrame:
    return prod.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def dq_product_line_domain(prod: DataFrame) -> DataFrame:
    return value_domain(prod, "prd_line")


def dq_product_date_order(prod: DataFrame) -> DataFrame:
    return prod.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def dq_raw_due_date(raw_sales: DataFrame) -> DataFrame:
    """On raw sales: due dates that are not plausible ``yyyyMMdd`` integers
    (0 is shown as NULL)."""
    due = F.col("sls_due_dt")
    lo, hi = DUE_DATE_RANGE
    bad = (due <= 0) | (F.length(due.cast("string")) != 8) | (due > hi) | (due < lo)
    return raw_sales.where(bad).select(F.nullif(due, F.lit(0)).alias("due_date"))


def dq_sales_date_order(sales: DataFrame) -> DataFrame:
    o = F.col("sls_order_dt")
    return sales.where((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt")))


def dq_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) that break amount = quantity x price
    or hold a missing or non-positive value, sorted with NULLs first."""
    s, q, p = (F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price"))
    bad = F.coalesce(s.cast("bigint") != q.cast("bigint") * p.cast("bigint"), F.lit(False))
    for c in (s, q, p):
        bad = bad | c.isNull() | F.coalesce(c <= 0, F.lit(False))
    flagged = sales.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct()
    return ordered_report(flagged, ["sls_sales", "sls_quantity", "sls_price"])


def dq_birthdate_range(demo: DataFrame, as_of: str) -> DataFrame:
    b = F.col("bdate")
    bad = (b < F.to_date(F.lit(BIRTHDATE_FLOOR))) | (b.cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz"))
    return demo.where(bad).select("bdate").distinct()


def dq_gender_domain(demo: DataFrame) -> DataFrame:
    return value_domain(demo, "gen")


def dq_country_domain(loc: DataFrame) -> DataFrame:
    return ordered_report(value_domain(loc, "cntry"), ["cntry"])


def dq_category_spaces(cat: DataFrame, side: str = "leading") -> DataFrame:
    return cat.where(leading_padded("cat", side) | leading_padded("subcat", side)
                     | leading_padded("maintenance", side))


def dq_maintenance_domain(cat: DataFrame) -> DataFrame:
    return value_domain(cat, "maintenance")


def dq_customer_surrogate(dim: DataFrame) -> DataFrame:
    return key_violations(dim, ["customer_key"], flag_null=False)


def dq_product_surrogate(dim: DataFrame) -> DataFrame:
    return key_violations(dim, ["product_key"], flag_null=False)


def dq_fact_orphans(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts missing their customer or product row, with all 30 columns; the
    side that matched carries its values.  A NULL fact key never matches.

    Each different key of the facts is looked for once.  The keys that a dimension lacks are
    few as a rule, so the facts stay where they are; only orphans get the other columns."""
    orphan = F.lit(False)
    for dim, key in ((customers, "customer_key"), (products, "product_key")):
        lost = f"_lost_{key}"
        used = fact.where(F.col(key).isNotNull()).select(F.col(key).alias(lost)).distinct()
        missing = stored(used.join(dim.select(key), F.col(lost) == F.col(key), "left_anti"), "missing-keys")
        fact = look_up(fact, fact[key], missing, missing[lost], KEY_MAP_BROADCAST_MAX_ROWS)
        orphan = orphan | F.col(key).isNull() | F.col(lost).isNotNull()
    return with_both_dimensions(fact.where(orphan), customers, products)


def with_both_dimensions(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with the columns of their customer and product, NULL where there is none."""
    c = customers.select(F.col("customer_key").alias("dim_customer_key"),
                         *DIM_CUSTOMERS_COLUMNS[1:])
    p = products.select(F.col("product_key").alias("dim_product_key"),
                        *DIM_PRODUCTS_COLUMNS[1:])
    joined = look_up(fact, fact["customer_key"], c, c["dim_customer_key"])
    joined = look_up(joined, joined["product_key"], p, p["dim_product_key"])
    return joined.select(*FACT_SALES_COLUMNS, "dim_customer_key",
                                       *DIM_CUSTOMERS_COLUMNS[1:], "dim_product_key",
                                       *DIM_PRODUCTS_COLUMNS[1:])


def dq_customer_fanout(dim: DataFrame) -> DataFrame:
    """Customer ids held by more than one dimension row (ERP rows repeat)."""
    return (dim.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def dq_product_number_fanout(dim: DataFrame) -> DataFrame:
    """Product numbers (ignoring case and trailing spaces) held by more than
    one current product row; shows the smallest spelling."""
    return (dim.where(F.col("product_number").isNotNull())
            .groupBy(fold("product_number").alias("_k"))
            .agg(F.min("product_number").alias("product_number"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1).select("product_number", "rows"))


def dq_unmatched_categories(prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Category ids used by products with no row in the category list, with
    the number of versions and of current versions holding them."""
    ids = cat.select(fold("id").alias("_id")).distinct()
    unmatched = prod.join(ids, fold(prod["cat_id"]) == ids["_id"], "left_anti")
    return unmatched.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("prd_end_dt").isNull(), F.lit(1))).alias("current"))


def dq_duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines delivered more than once with identical values.

    Few lines repeat, so counting them before the shuffle would only fill memory with
    whole lines.  They are dealt out first, a bounded number to a task."""
    cols = raw_sales.columns
    tasks = 1 + raw_sales.count() // LINES_A_TASK
    return (raw_sales.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


PROFILE_CHECKS = {"dq_marital_domain", "dq_product_line_domain", "dq_gender_domain",
                  "dq_country_domain", "dq_maintenance_domain"}


def default_checks(wh) -> dict[str, DataFrame]:
    """The nineteen silver and gold checks on their default inputs, in order."""
    return {
        "dq_customer_id": dq_customer_id(wh.customers),
        "dq_customer_key_spaces": dq_customer_key_spaces(wh.customers),
        "dq_marital_domain": dq_marital_domain(wh.customers),
        "dq_product_id": dq_product_id(wh.products),
        "dq_product_name_spaces": dq_product_name_spaces(wh.products),
        "dq_product_cost": dq_product_cost(wh.products),
        "dq_product_line_domain": dq_product_line_domain(wh.products),
        "dq_product_date_order": dq_product_date_order(wh.products),
        "dq_raw_due_date": dq_raw_due_date(wh.raw("crm_sales_details")),
        "dq_sales_date_order": dq_sales_date_order(wh.sales),
        "dq_sales_consistency": dq_sales_consistency(wh.sales),
        "dq_birthdate_range": dq_birthdate_range(wh.demographics, wh.as_of),
        "dq_gender_domain": dq_gender_domain(wh.demographics),
        "dq_country_domain": dq_country_domain(wh.locations),
        "dq_category_spaces": dq_category_spaces(wh.categories),
        "dq_maintenance_domain": dq_maintenance_domain(wh.categories),
        "dq_customer_surrogate": dq_customer_surrogate(wh.dim_customers),
        "dq_product_surrogate": dq_product_surrogate(wh.dim_products),
        "dq_fact_orphans": dq_fact_orphans(wh.fact_sales, wh.dim_customers, wh.dim_products),
    }


def fact_orphans_by_key(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`dq_fact_orphans` over a fact whose keys were just looked up in the same
    dimensions: a missing match is a NULL key, so no other fact needs a join."""
    return with_both_dimensions(fact.where("customer_key is null or product_key is null"), customers, products)
