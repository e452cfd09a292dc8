"""Gold layer: the customer and product dimensions and the sales fact.

Surrogate keys are dense 1..N numbers assigned after the joins, with a
distributed numbering (see :func:`starforge.operators.windows.assign_dense_key`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import fold
from starforge.operators.joins import (BROADCAST_MAX_ROWS, KEY_MAP_BROADCAST_MAX_ROWS, broadcast_if_small, look_up,
                                       tasks_for)
from starforge.operators.windows import assign_dense_key
from starforge.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS


def customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birthdate, gender and country.

    Keys match ignoring case and trailing spaces; each match combination
    gives a row (a repeated ERP key multiplies the customer), a miss gives
    NULL ERP columns.  Gender is the CRM value unless it is ``n/a``, then the
    ERP value, then ``n/a``.

    All three are dealt out by that key once, to more tasks the more rows there are.
    """
    tasks = tasks_for(cust, max(df.count() for df in (cust, demo, loc)))
    by_key = lambda df, key: df.withColumn(f"_{key}", fold(key)).repartition(tasks, f"_{key}")
    c = by_key(cust, "cst_key")
    d = by_key(demo.select(F.col("cid").alias("demo_cid"), "bdate", "gen"), "demo_cid")
    lo = by_key(loc.select(F.col("cid").alias("loc_cid"), "cntry"), "loc_cid")
    joined = (c.join(d, c["_cst_key"] == d["_demo_cid"], "left")
              .join(lo, c["_cst_key"] == lo["_loc_cid"], "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != F.lit("n/a"), F.col("cst_gndr"))
         .otherwise(F.coalesce(F.col("gen"), F.lit("n/a"))).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Ten-column customer dimension numbered by customer id, ties by the
    other columns ascending with NULLs first."""
    rows = customer_rows(cust, demo, loc)
    return assign_dense_key(rows, "customer_key", DIM_CUSTOMERS_COLUMNS[1:])


def product_rows(prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions with their category (left join on the
    category id, ignoring case and trailing spaces).  The category list is a
    small fixed table, broadcast after a row-count check."""
    current = prod.where(F.col("prd_end_dt").isNull())
    c = broadcast_if_small(cat.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance"))
    joined = current.join(c, fold(current["cat_id"]) == fold(c["_cat_id"]), "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Eleven-column product dimension numbered by start date, then product
    number, then the other columns, ascending with NULLs first."""
    rows = product_rows(prod, cat)
    order = ["start_date", "product_number"] + [c for c in DIM_PRODUCTS_COLUMNS[1:]
                                                if c not in ("start_date", "product_number")]
    return assign_dense_key(rows, "product_key", order).select(*DIM_PRODUCTS_COLUMNS)


def fact_lines(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_cols: tuple[str, ...] = (), customer_cols: tuple[str, ...] = ()) -> DataFrame:
    """Silver sales with their surrogate keys looked up, natural keys kept.

    Natural keys are swapped for surrogate keys by left joins: the current
    product row whatever the order date (product numbers ignoring case and
    trailing spaces) and the customer by id.  Unmatched lines keep a NULL
    key; repeated dimension keys multiply lines.  Each dimension's key map
    is broadcast when its row count is proven small, so the fact is never
    shuffled for it; a larger dimension is joined by shuffle, with the lines of
    frequent customers and products dealt over many tasks.

    ``product_cols`` and ``customer_cols`` carry dimension attributes along
    the same joins: a fact row's key comes from exactly one dimension row,
    so this equals joining the fact to the dimension on its key afterwards,
    without a second pass over the fact.
    """
    p_bound = KEY_MAP_BROADCAST_MAX_ROWS if not product_cols else BROADCAST_MAX_ROWS
    c_bound = KEY_MAP_BROADCAST_MAX_ROWS if not customer_cols else BROADCAST_MAX_ROWS
    p = products.select(F.col("product_key"), F.col("product_number").alias("_pnum"), *product_cols)
    c = customers.select(F.col("customer_key"), F.col("customer_id").alias("_cid"), *customer_cols)
    # customers first: if lines have to be shuffled for them, they do not carry product attributes yet
    lines = look_up(sales, sales["sls_cust_id"], c, c["_cid"], c_bound)
    return (look_up(lines, fold(lines["sls_prd_key"]), p, fold(p["_pnum"]), p_bound)
            .drop("_pnum", "_cid"))


def fact_columns(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The nine fact columns of :func:`fact_lines` output (and ``extra``)."""
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"), *extra).select(*FACT_SALES_COLUMNS, *extra)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Nine-column fact at order-line grain (see :func:`fact_lines`)."""
    return fact_columns(fact_lines(sales, products, customers))


def with_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with ``version``, the product version valid on the order date.

    An as-of join that gives exactly one row per line: the versions of a product
    number (ignoring case and trailing spaces; few, so they fit in one array) are
    joined to its lines, and the order date picks among those valid on that day
    (start to end inclusive, a missing start or end being open).  A number held under
    two categories can have several; the one that started last is taken, then the one
    with the highest id.  Lines without a valid version keep a NULL.
    """
    v = broadcast_if_small(products.groupBy(fold("prd_key").alias("_vkey")).agg(F.collect_set(F.struct(
        F.col("prd_start_dt").alias("start"), F.col("prd_id").alias("id"), F.col("prd_cost").alias("cost"),
        F.col("prd_end_dt").alias("end"))).alias("_versions")), KEY_MAP_BROADCAST_MAX_ROWS)
    ordered = F.col("sls_order_dt")
    valid = F.filter("_versions", lambda x: ordered.isNotNull() & (x["start"].isNull() | (ordered >= x["start"]))
                     & (x["end"].isNull() | (ordered <= x["end"])))
    return (sales.join(v, fold(sales["sls_prd_key"]) == v["_vkey"], "left")
            .select(*[sales[c] for c in sales.columns], F.array_max(valid).alias("version")))


def _cost_of_goods() -> Column:
    return F.col("sls_quantity").cast("bigint") * F.col("version.cost").cast("bigint")


def sales_cost_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the cost of the version valid on the order date."""
    return with_version_at_order(sales, products).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"), F.col("version.id").alias("version_id"),
        F.col("version.start").alias("version_start"), F.col("version.end").alias("version_end"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        F.col("version.cost").alias("unit_cost"), _cost_of_goods().alias("cost_of_goods"))


def product_cost_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cost of goods per product and order year at the cost valid on each order
    date, with the number of lines that have no such cost."""
    return (with_version_at_order(sales, products)
            .groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("version").isNull()).alias("uncosted_lines"),
                 F.coalesce(F.sum(_cost_of_goods()), F.lit(0)).alias("cost_of_goods")))


def customer_master_records(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """One record per customer number of any source, with where it is known.

    An attribute has a value if all rows of its source agree on it, ignoring case;
    differing values leave it NULL and count as a conflict.  Smallest and largest
    value tell both, so a number repeated many times needs no more memory.
    """
    known = lambda c: F.when(F.upper(c) != "N/A", F.col(c))
    number = lambda c: F.upper(F.trim(F.col(c))).alias("customer_number")
    rows = (cust.select(number("cst_key"), F.lit(True).alias("in_crm"), known("cst_gndr").alias("cst_gndr"))
            .unionByName(demo.select(number("cid"), F.lit(True).alias("in_demographics"), "bdate",
                                     known("gen").alias("gen")), allowMissingColumns=True)
            .unionByName(loc.select(number("cid"), F.lit(True).alias("in_locations"), known("cntry").alias("cntry")),
                         allowMissingColumns=True))
    sources, values = ["in_crm", "in_demographics", "in_locations"], ["bdate", "cntry", "cst_gndr", "gen"]
    compared = lambda c: F.col(c) if c == "bdate" else F.upper(c)
    found = rows.where("customer_number is not null").groupBy("customer_number").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in sources],
        *[F.min(c).alias(c) for c in values],
        *[F.coalesce(F.min(compared(c)) != F.max(compared(c)), F.lit(False)).alias(f"{c}_differs") for c in values])
    agreed = lambda c: F.when(~F.col(f"{c}_differs"), F.col(c))
    return found.select(
        "customer_number", *sources, agreed("bdate").alias("birthdate"), agreed("cntry").alias("country"),
        F.when(F.col("cst_gndr").isNull(), agreed("gen")).otherwise(agreed("cst_gndr")).alias("gender"),
        sum(F.col(f"{c}_differs").cast("int") for c in values).alias("conflicts"))
