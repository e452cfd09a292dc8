"""Reference SQL (DuckDB dialect) for delivered-file ingestion, increments,
customer merges and history, and the streaming results."""

from starforge.plans import checks_sql
from starforge.plans.gold_sql import FACT_SALES_BODY, over_gold
from starforge.plans.loads import CHECK_NAMES
from starforge.plans.silver_sql import REPAIRED_AMOUNT, SILVER_CUSTOMERS, SILVER_SALES, int_date
from starforge.plans.sqltext import with_ctes

_INT_TYPES = {3: "BIGINT", 4: "INTEGER", 5: "INTEGER", 6: "INTEGER", 7: "INTEGER", 8: "INTEGER",
              9: "INTEGER"}
_NAMES = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
          "sls_sales", "sls_quantity", "sls_price"]
_VALID = " AND ".join(
    ["len(f) = 9"] + [f"(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') "
                      f"AND try_cast(f[{i}] AS {t}) IS NOT NULL))" for i, t in _INT_TYPES.items()])
_TYPED = ", ".join(
    f"CAST(nullif(f[{i + 1}], '') AS {_INT_TYPES.get(i + 1, 'VARCHAR')}) AS {n}"
    for i, n in enumerate(_NAMES))

_LINES = (
    ("texts", """SELECT file_name, line_no, line,
                   CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
                 FROM sales_extract_lines"""),
    ("classified", f"""SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
                         WHEN {_VALID} THEN 'valid' ELSE 'malformed' END AS kind
                       FROM (SELECT *, string_split(text, ',') AS f FROM texts)"""),
    ("valid_lines", f"SELECT file_name, line_no, {_TYPED} FROM classified WHERE kind = 'valid'"),
    ("firsts", f"""SELECT *, min(file_name) OVER (PARTITION BY {', '.join(_NAMES)}) AS first_file
                   FROM valid_lines"""),
    ("kept", "SELECT * FROM firsts WHERE file_name = first_file"),
    ("kept_clean", SILVER_SALES.replace("SELECT sls_ord_num,", "SELECT file_name, sls_ord_num,", 1)
     .replace("FROM crm_sales_details", "FROM kept")),
)

INGEST_SALES_EXTRACTS = with_ctes(*_LINES, select="SELECT * FROM valid_lines")

_SALES_OUT = ", ".join(_NAMES[:3] + ["sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
                                     "sls_quantity", "sls_price"])

APPEND_SALES_INCREMENT = over_gold(f"""
SELECT CAST(NULL AS VARCHAR) AS source_file, {_SALES_OUT} FROM silver_sales
UNION ALL
SELECT file_name, {_SALES_OUT} FROM kept_clean""", *_LINES)

STREAM_SALES_INGEST = APPEND_SALES_INCREMENT

STREAM_DAILY_REVENUE = with_ctes(*_LINES, select="""
SELECT sls_order_dt AS order_date, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
  CAST(count(DISTINCT sls_ord_num) AS BIGINT) AS orders
FROM kept_clean WHERE sls_order_dt IS NOT NULL GROUP BY 1""")

STREAM_QUALITY_MONITOR = with_ctes(*_LINES, select=f"""
SELECT c.file_name, c.data_lines, c.malformed, coalesce(v.redelivered, 0) AS redelivered,
  coalesce(v.bad_order_date, 0) AS bad_order_date, coalesce(v.amount_repaired, 0) AS amount_repaired
FROM (SELECT file_name,
        CAST(count(*) FILTER (WHERE kind IN ('valid', 'malformed')) AS BIGINT) AS data_lines,
        CAST(count(*) FILTER (WHERE kind = 'malformed') AS BIGINT) AS malformed
      FROM classified GROUP BY 1) c
LEFT JOIN (SELECT file_name,
        CAST(count(*) FILTER (WHERE file_name <> first_file) AS BIGINT) AS redelivered,
        CAST(count(*) FILTER (WHERE ({int_date('sls_order_dt')}) IS NULL) AS BIGINT) AS bad_order_date,
        CAST(count(*) FILTER (WHERE sls_sales IS DISTINCT FROM ({REPAIRED_AMOUNT})) AS BIGINT)
          AS amount_repaired
      FROM firsts GROUP BY 1) v ON c.file_name = v.file_name""")

_CUSTOMER_OUT = ("cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, "
                 "cst_create_date")

MERGE_CUSTOMERS_SCD1 = f"SELECT {_CUSTOMER_OUT} FROM ({SILVER_CUSTOMERS})"
STREAM_CUSTOMER_LATEST = MERGE_CUSTOMERS_SCD1

CUSTOMER_HISTORY_SCD2 = """
SELECT cst_id, cst_create_date AS valid_from,
  lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
  lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current,
  cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
  CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key NULLS FIRST,
        cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
        cst_gndr NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL)
WHERE rn = 1"""

MATERIALIZE_GOLD = over_gold("""
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_keys FROM dim_customers
UNION ALL
SELECT 'dim_products', CAST(count(*) AS BIGINT), CAST(count(DISTINCT product_key) AS BIGINT)
FROM dim_products
UNION ALL
SELECT 'fact_sales', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE customer_key IS NOT NULL AND product_key IS NOT NULL) AS BIGINT)
FROM fact_sales""")

_PROFILES = {"dq_marital_domain", "dq_product_line_domain", "dq_gender_domain", "dq_country_domain",
             "dq_maintenance_domain"}


def _check_count(name: str) -> str:
    kind = "profile" if name in _PROFILES else "violation"
    body = getattr(checks_sql, name.upper())
    return (f"SELECT '{name}' AS check_name, '{kind}' AS kind, CAST(count(*) AS BIGINT) AS violations, "
            f"{'true' if kind == 'profile' else 'count(*) = 0'} AS passed FROM ({body})")


RUN_QUALITY_CHECKS = "\nUNION ALL\n".join(_check_count(n) for n in CHECK_NAMES)

SALES_CUSTOMER_VERSION = with_ctes(
    ("silver_sales", SILVER_SALES), ("history", CUSTOMER_HISTORY_SCD2), select="""
SELECT s.sls_ord_num AS order_number, s.sls_cust_id AS customer_id, s.sls_order_dt AS order_date,
  h.valid_from, h.valid_to, h.cst_marital_status AS marital_status_at_order,
  h.cst_gndr AS gender_at_order, s.sls_sales AS sales_amount
FROM silver_sales s LEFT JOIN history h
  ON s.sls_cust_id = h.cst_id AND s.sls_order_dt >= h.valid_from
 AND s.sls_order_dt <= coalesce(h.valid_to, DATE '9999-12-31')""")


# The fact over the extract and all delivered lines, with the file each line came in.
_ALL_FACT = (
    *_LINES,
    ("all_sales", f"""SELECT CAST(NULL AS VARCHAR) AS source_file, {_SALES_OUT} FROM silver_sales
                      UNION ALL SELECT file_name, {_SALES_OUT} FROM kept_clean"""),
    ("all_fact", FACT_SALES_BODY.replace("SELECT", "SELECT sd.source_file,", 1).replace("silver_sales", "all_sales")),
)

PUBLISH_GOLD_VIEWS = over_gold("""
SELECT stage, view_name, CAST(rows AS BIGINT) AS rows, CAST(amount AS BIGINT) AS amount FROM (
  SELECT 'dim_customers' AS view_name, count(*) AS rows, NULL AS amount FROM dim_customers
  UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products)
CROSS JOIN (VALUES ('published'), ('refreshed')) AS stages(stage)
UNION ALL SELECT 'published', 'fact_sales', count(*), CAST(sum(sales_amount) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'refreshed', 'fact_sales', count(*), CAST(sum(sales_amount) AS BIGINT) FROM all_fact""", *_ALL_FACT)

_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"

AGG_SALES_MONTHLY_INCREMENTAL = over_gold(f"""
SELECT {_MONTH} AS month, f.product_key, c.country, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  bool_or(coalesce({_MONTH}, DATE '0001-01-01') IN (
    SELECT coalesce({_MONTH}, DATE '0001-01-01') FROM all_fact WHERE source_file IS NOT NULL)) AS refreshed
FROM all_fact f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3""", *_ALL_FACT)

DAILY_SALES_DELIVERY = over_gold("""
SELECT file_name, data_lines, rejected, coalesce(redelivered, 0) AS redelivered, coalesce(appended, 0) AS appended,
  coalesce(fact_rows, 0) AS fact_rows, coalesce(revenue, 0) AS revenue
FROM (SELECT file_name, count(*) FILTER (kind IN ('valid', 'malformed')) AS data_lines,
        count(*) FILTER (kind = 'malformed') AS rejected FROM classified GROUP BY 1)
LEFT JOIN (SELECT file_name, count(*) FILTER (file_name <> first_file) AS redelivered,
             count(*) FILTER (file_name = first_file) AS appended FROM firsts GROUP BY 1) USING (file_name)
LEFT JOIN (SELECT source_file AS file_name, count(*) AS fact_rows, CAST(sum(sales_amount) AS BIGINT) AS revenue
           FROM all_fact GROUP BY 1) USING (file_name)""", *_ALL_FACT)

REPROCESS_QUARANTINED_LINES = with_ctes(
    *_LINES[:2],
    ("mended", """SELECT file_name, line_no, list_transform(
                    list_concat(f[1:9], list_filter(f[10:], lambda x: x <> '')), lambda x, i:
                    CASE WHEN i BETWEEN 4 AND 6 AND regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_cast(x AS DATE) IS NOT NULL THEN replace(x, '-', '')
                         WHEN i BETWEEN 3 AND 9 AND upper(x) = 'N/A' THEN '' ELSE x END) AS f
                  FROM classified WHERE kind = 'malformed'"""),
    ("repaired", f"SELECT file_name, line_no, {_TYPED} FROM mended WHERE {_VALID}"),
    select=f"""SELECT m.file_name, CAST(m.line_no AS INTEGER) AS line_no, r.file_name IS NOT NULL AS repaired,
                 {', '.join(_NAMES)}
               FROM mended m LEFT JOIN repaired r ON m.file_name = r.file_name AND m.line_no = r.line_no""")
