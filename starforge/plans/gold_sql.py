"""Reference SQL (DuckDB dialect) for the gold tables and gold reports."""

from starforge.plans.silver_sql import SILVER_PARTS
from starforge.plans.sqltext import with_ctes

_DIM_CUSTOMERS_BODY = """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
    first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
    gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key, *
FROM (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS first_name,
    ci.cst_lastname AS last_name, la.cntry AS country, ci.cst_marital_status AS marital_status,
    CASE WHEN ci.cst_gndr <> 'n/a' THEN ci.cst_gndr ELSE coalesce(ca.gen, 'n/a') END AS gender,
    ca.bdate AS birthdate, ci.cst_create_date AS create_date
  FROM silver_customers ci
  LEFT JOIN silver_demographics ca ON upper(rtrim(ci.cst_key)) = upper(rtrim(ca.cid))
  LEFT JOIN silver_locations la ON upper(rtrim(ci.cst_key)) = upper(rtrim(la.cid)))
"""

_DIM_PRODUCTS_BODY = """
SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
    product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
    subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST)
    AS product_key,
  product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
  product_line, start_date
FROM (
  SELECT pn.prd_id AS product_id, pn.prd_key AS product_number, pn.prd_nm AS product_name,
    pn.cat_id AS category_id, pc.cat AS category, pc.subcat AS subcategory, pc.maintenance,
    pn.prd_cost AS cost, pn.prd_line AS product_line, pn.prd_start_dt AS start_date
  FROM silver_products pn
  LEFT JOIN silver_categories pc ON upper(rtrim(pn.cat_id)) = upper(rtrim(pc.id))
  WHERE pn.prd_end_dt IS NULL)
"""

FACT_SALES_BODY = """
SELECT sd.sls_ord_num AS order_number, pr.product_key, cu.customer_key,
  sd.sls_order_dt AS order_date, sd.sls_ship_dt AS shipping_date, sd.sls_due_dt AS due_date,
  sd.sls_sales AS sales_amount, sd.sls_quantity AS quantity, sd.sls_price AS price
FROM silver_sales sd
LEFT JOIN dim_products pr ON upper(rtrim(sd.sls_prd_key)) = upper(rtrim(pr.product_number))
LEFT JOIN dim_customers cu ON sd.sls_cust_id = cu.customer_id
"""

GOLD_PARTS = SILVER_PARTS + (
    ("dim_customers", _DIM_CUSTOMERS_BODY),
    ("dim_products", _DIM_PRODUCTS_BODY),
    ("fact_sales", FACT_SALES_BODY),
)


def over_gold(select: str, *extra: tuple[str, str]) -> str:
    """A query over the silver and gold tables (and ``extra`` named parts)."""
    return with_ctes(*GOLD_PARTS, *extra, select=select)


DIM_CUSTOMERS = over_gold("SELECT * FROM dim_customers")
DIM_PRODUCTS = over_gold("SELECT * FROM dim_products")
FACT_SALES = over_gold("SELECT * FROM fact_sales")

REVENUE_BY_CATEGORY_YEAR = over_gold("""
SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
  CAST(count(*) AS BIGINT) AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2
""")

_LINE_VERSION = ("line_version", """
SELECT s.*, p.prd_id, p.prd_start_dt, p.prd_end_dt, p.prd_cost, p.prd_key IS NOT NULL AS costed
FROM (SELECT *, row_number() OVER () AS line FROM silver_sales) s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.prd_key)) AND s.sls_order_dt IS NOT NULL
 AND (p.prd_start_dt IS NULL OR s.sls_order_dt >= p.prd_start_dt)
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
QUALIFY row_number() OVER (PARTITION BY s.line ORDER BY p.prd_start_dt DESC NULLS LAST,
  p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST, p.prd_end_dt DESC NULLS LAST) = 1""")

SALES_COST_AT_ORDER = over_gold("""
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
  prd_id AS version_id, prd_start_dt AS version_start, prd_end_dt AS version_end,
  sls_quantity AS quantity, sls_sales AS sales_amount, prd_cost AS unit_cost,
  CAST(sls_quantity AS BIGINT) * prd_cost AS cost_of_goods
FROM line_version""", _LINE_VERSION)

PRODUCT_COST_AT_ORDER = over_gold("""
SELECT sls_prd_key, CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
  count(*) FILTER (NOT costed) AS uncosted_lines,
  CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost), 0) AS BIGINT) AS cost_of_goods
FROM line_version GROUP BY 1, 2""", _LINE_VERSION)

_MASTER_VALUES = ("master_values", """
SELECT upper(trim(cst_key)) AS customer_number, 'cst_gndr' AS kind, cst_gndr AS value FROM silver_customers
UNION ALL SELECT upper(trim(cid)), 'gen', gen FROM silver_demographics
UNION ALL SELECT upper(trim(cid)), 'bdate', CAST(bdate AS VARCHAR) FROM silver_demographics
UNION ALL SELECT upper(trim(cid)), 'cntry', cntry FROM silver_locations""")

_MASTER_AGREED = ("master_agreed", """
SELECT customer_number, kind, count(DISTINCT upper(value)) FILTER (upper(value) <> 'N/A') AS n,
  min(value) FILTER (upper(value) <> 'N/A') AS value
FROM master_values WHERE customer_number IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_MASTER_RECORDS = over_gold("""
SELECT customer_number, bool_or(kind = 'cst_gndr') AS in_crm, bool_or(kind = 'gen') AS in_demographics,
  bool_or(kind = 'cntry') AS in_locations,
  CAST(max(value) FILTER (kind = 'bdate' AND n = 1) AS DATE) AS birthdate,
  max(value) FILTER (kind = 'cntry' AND n = 1) AS country,
  CASE WHEN coalesce(max(n) FILTER (kind = 'cst_gndr'), 0) > 0 THEN max(value) FILTER (kind = 'cst_gndr' AND n = 1)
    ELSE max(value) FILTER (kind = 'gen' AND n = 1) END AS gender,
  CAST(count(*) FILTER (n > 1) AS INTEGER) AS conflicts
FROM master_agreed GROUP BY 1""", _MASTER_VALUES, _MASTER_AGREED)
