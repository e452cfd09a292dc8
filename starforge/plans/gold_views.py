"""The star schema as named views that show the cleaned tables of the moment.

Views cannot store anything, so the surrogate keys are numbered when a view is read.
They equal the keys of :mod:`starforge.plans.gold`.  One window over all rows would put
them into one task.  Instead, rows are numbered within ranges of the leading order
columns, and a small table of range sizes says how many rows come before each range.
"""

from __future__ import annotations

from starforge.operators.joins import KEY_MAP_BROADCAST_MAX_ROWS, has_at_most
from starforge.schemas import RAW_TABLES
from starforge.sources.sinks import TableStore, publish_view

CUSTOMERS_IN_RANGE = 100_000
PRODUCT_PREFIX = 4  # products that start on one day are split by the first letters of their number


def _numbered(rows: str, key: str, ranges: dict[str, str], order: list[str], columns: list[str]) -> str:
    """``rows`` with a dense number in ``order``; ``ranges`` are expressions that never
    fall along that order."""
    names = ", ".join(ranges)
    placed = ", ".join(f"{expression} AS {name}" for name, expression in ranges.items())
    first = lambda names: ", ".join(f"{name} ASC NULLS FIRST" for name in names)
    same = " AND ".join(f"r.{name} <=> s.{name}" for name in ranges)
    return f"""
WITH listed AS ({rows}),
  placed AS (SELECT *, {placed} FROM listed),
  sizes AS (SELECT {names}, count(*) AS n FROM placed GROUP BY {names}),
  starts AS (SELECT {names}, sum(n) OVER (ORDER BY {first(ranges)}) - n AS before FROM sizes)
SELECT s.before + row_number() OVER (PARTITION BY {", ".join(f"r.{name}" for name in ranges)}
    ORDER BY {first(f"r.{name}" for name in order)}) AS {key}, {", ".join(f"r.{name}" for name in columns)}
FROM placed r JOIN starts s ON {same}"""


_CUSTOMERS = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
  c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
  CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
  d.bdate AS birthdate, c.cst_create_date AS create_date
FROM {silver}crm_cust_info c
LEFT JOIN {silver}erp_cust_az12 d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN {silver}erp_loc_a101 l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))"""

_PRODUCTS = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
  p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
  p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM {silver}crm_prd_info p
LEFT JOIN {silver}erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL"""

_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country", "marital_status",
                     "gender", "birthdate", "create_date"]
_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category", "subcategory",
                    "maintenance", "cost", "product_line", "start_date"]

GOLD_VIEWS = {
    "dim_customers": _numbered(_CUSTOMERS, "customer_key", {"id_range": f"customer_id DIV {CUSTOMERS_IN_RANGE}"},
                               _CUSTOMER_COLUMNS, _CUSTOMER_COLUMNS),
    "dim_products": _numbered(_PRODUCTS, "product_key",
                              {"day": "start_date", "letters": f"left(product_number, {PRODUCT_PREFIX})"},
                              ["start_date", "product_number", *[c for c in _PRODUCT_COLUMNS
                                                                 if c not in ("start_date", "product_number")]],
                              _PRODUCT_COLUMNS),
    "fact_sales": """
SELECT /*+ {joins} */ s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
  s.sls_quantity AS quantity, s.sls_price AS price
FROM {silver}crm_sales_details s
LEFT JOIN {gold}dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN {gold}dim_customers c ON s.sls_cust_id = c.customer_id""",
}


def show_silver(store: TableStore, name: str) -> None:
    """Let the lasting name of a cleaned table, ``silver_<name>``, show its newest version."""
    publish_view(store, "silver", name, f"{store.views}silver_{name}")


def publish_gold_views(store: TableStore, names: tuple[str, ...] = tuple(GOLD_VIEWS)) -> None:
    """Create or replace the views ``gold_<name>`` over the cleaned tables of ``store``.

    Every session of the catalog can read them, and with a metastore they outlast the
    application.  They name the cleaned tables, not their files, so a later load of a
    cleaned table needs no new publishing.

    The fact view finds customers without sorting the order lines, and each task gets a
    copy of the products if these are few, so that lines are not shuffled for them.
    """
    if "dim_customers" in names:
        for table in RAW_TABLES:
            show_silver(store, table)
    joins = "SHUFFLE_HASH(c)"
    if "fact_sales" in names and has_at_most(store.spark.table(f"{store.views}silver_crm_prd_info"),
                                             KEY_MAP_BROADCAST_MAX_ROWS):
        joins += ", BROADCAST(p)"
    for name in names:
        text = GOLD_VIEWS[name].format(silver=f"{store.views}silver_", gold=f"{store.views}gold_", joins=joins)
        store.spark.sql(f"CREATE OR REPLACE VIEW {store.views}gold_{name} AS {text}")
