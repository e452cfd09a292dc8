"""Reference SQL (DuckDB dialect) for the reports, over the raw tables."""

from starforge.plans.gold_sql import REVENUE_BY_CATEGORY_YEAR as _RBCY
from starforge.plans.gold_sql import over_gold
from starforge.plans.silver_sql import REPAIRED_AMOUNT, REPAIRED_PRICE, STANDARD_COUNTRY, int_date
from starforge.schemas import BRONZE, declared_width, text_columns

_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

MARGIN_BY_PRODUCT_LINE = over_gold("""
SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year,
  CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
  CAST(sum(CAST(f.quantity AS BIGINT) * p.cost) AS BIGINT) AS cost,
  CAST(sum(f.sales_amount) AS BIGINT) - CAST(sum(CAST(f.quantity AS BIGINT) * p.cost) AS BIGINT) AS margin
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2""")

AGG_SALES_MONTHLY = over_gold(f"""
SELECT {_MONTH.format('f.order_date')} AS month, f.product_key, c.country,
  CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3""")

MONTHLY_SALES_BY_COUNTRY = over_gold(f"""
SELECT c.country, {_MONTH.format('f.order_date')} AS month,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
  CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders,
  CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2""")

_CUSTOMER_TOTALS = ("customer_totals", """
SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
  CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
  min(order_date) AS first_order, max(order_date) AS last_order
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key""")

CUSTOMER_SALES_SUMMARY = over_gold("""
SELECT t.customer_key, c.customer_id, t.orders, t.lines, t.quantity, t.revenue, t.first_order,
  t.last_order, CASE WHEN t.orders = 0 THEN NULL ELSE t.revenue / t.orders END AS avg_order_value
FROM customer_totals t LEFT JOIN dim_customers c ON t.customer_key = c.customer_key""",
                                   _CUSTOMER_TOTALS)

TOP_CUSTOMERS_PER_COUNTRY = over_gold("""
SELECT country, CAST(rnk AS INTEGER) AS rank, customer_key, customer_id, revenue FROM (
  SELECT c.country, t.customer_key, c.customer_id, t.revenue,
    row_number() OVER (PARTITION BY c.country ORDER BY t.revenue DESC, t.customer_key ASC) AS rnk
  FROM customer_totals t LEFT JOIN dim_customers c ON t.customer_key = c.customer_key)
WHERE rnk <= 10""", _CUSTOMER_TOTALS)

PRODUCT_SALES_RANKING = over_gold("""
SELECT t.product_key, p.category, p.product_number, t.revenue, t.quantity,
  CAST(rank() OVER (PARTITION BY p.category ORDER BY t.revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue,
        CAST(sum(quantity) AS BIGINT) AS quantity
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) t
JOIN dim_products p ON t.product_key = p.product_key""")

CATEGORY_YOY_GROWTH = f"""
WITH r AS ({_RBCY})
SELECT a.category, a.order_year, a.revenue, b.revenue AS prior_revenue,
  CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
       ELSE CAST(a.revenue - b.revenue AS DOUBLE) / b.revenue END AS growth
FROM r a LEFT JOIN r b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
WHERE a.order_year IS NOT NULL"""

SALES_BY_AGE_BAND_GENDER = over_gold("""
SELECT CASE WHEN birthdate IS NULL OR order_date IS NULL OR age < 0 THEN 'unknown'
    WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
    WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  gender, CAST(sum(sales_amount) AS BIGINT) AS revenue,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT f.*, c.gender, c.birthdate,
        year(f.order_date) - year(c.birthdate)
        - CASE WHEN month(f.order_date) < month(c.birthdate)
                 OR (month(f.order_date) = month(c.birthdate) AND day(f.order_date) < day(c.birthdate))
               THEN 1 ELSE 0 END AS age
      FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key)
GROUP BY 1, 2""")

_FACT_LINES = ("fact_lines", """
SELECT sd.*, pr.product_key, cu.customer_key
FROM silver_sales sd
LEFT JOIN dim_products pr ON upper(rtrim(sd.sls_prd_key)) = upper(rtrim(pr.product_number))
LEFT JOIN dim_customers cu ON sd.sls_cust_id = cu.customer_id""")

ORPHAN_REASONS = over_gold("""
SELECT reason, order_year, CAST(count(*) AS BIGINT) AS lines,
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS amount
FROM (
  SELECT 'customer_null' AS reason, CAST(year(sls_order_dt) AS INTEGER) AS order_year, sls_sales
  FROM fact_lines WHERE sls_cust_id IS NULL
  UNION ALL
  SELECT 'customer_unknown', CAST(year(sls_order_dt) AS INTEGER), sls_sales
  FROM fact_lines WHERE sls_cust_id IS NOT NULL AND customer_key IS NULL
  UNION ALL
  SELECT 'product_unknown', CAST(year(sls_order_dt) AS INTEGER), sls_sales
  FROM fact_lines WHERE product_key IS NULL)
GROUP BY 1, 2""", _FACT_LINES)

LAYER_RECONCILIATION = over_gold("""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows, CAST(sum(sls_sales) AS BIGINT) AS amount,
  CAST(sum(sls_quantity) AS BIGINT) AS quantity,
  CAST(count(*) FILTER (WHERE sls_sales IS NULL) AS BIGINT) AS null_amounts,
  CAST(NULL AS BIGINT) AS unmatched_product, CAST(NULL AS BIGINT) AS unmatched_customer
FROM crm_sales_details
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT), CAST(sum(sls_sales) AS BIGINT),
  CAST(sum(sls_quantity) AS BIGINT), CAST(count(*) FILTER (WHERE sls_sales IS NULL) AS BIGINT),
  NULL, NULL
FROM silver_sales
UNION ALL
SELECT 'gold', CAST(count(*) AS BIGINT), CAST(sum(sales_amount) AS BIGINT), CAST(sum(quantity) AS BIGINT),
  CAST(count(*) FILTER (WHERE sales_amount IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT)
FROM fact_sales""")

ORDER_SUMMARY = over_gold("""
SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT sls_prd_key) AS BIGINT) AS distinct_products,
  CAST(sum(sls_quantity) AS BIGINT) AS items, CAST(sum(sls_sales) AS BIGINT) AS amount,
  min(sls_order_dt) AS order_date, CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS customers
FROM silver_sales GROUP BY sls_ord_num""")

REVENUE_RUNNING_TOTAL = over_gold(f"""
SELECT month, revenue,
  CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS running_revenue,
  revenue - lag(revenue) OVER (ORDER BY month) AS change
FROM (SELECT {_MONTH.format('sls_order_dt')} AS month, CAST(sum(sls_sales) AS BIGINT) AS revenue
      FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1)""")

FULFILMENT_LEAD_TIMES = over_gold(f"""
SELECT {_MONTH.format('sls_order_dt')} AS month, CAST(count(*) AS BIGINT) AS lines,
  avg(sls_ship_dt - sls_order_dt) AS avg_lead_days,
  CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_lead_days,
  CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_lead_days,
  CAST(count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS BIGINT) AS late_lines,
  CAST(count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS BIGINT) AS negative_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1""")

LATE_SHIPMENTS = over_gold("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
  CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM silver_sales WHERE sls_ship_dt > sls_due_dt""")

_CUSTOMER_MONTHS = (
    ("cm", f"""SELECT DISTINCT sls_cust_id, {_MONTH.format('sls_order_dt')} AS m FROM silver_sales
               WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL"""),
    ("firsts", "SELECT sls_cust_id, min(m) AS cohort FROM cm GROUP BY 1"),
)

NEW_VS_RETURNING_CUSTOMERS = over_gold("""
SELECT m AS month, CAST(count(*) AS BIGINT) AS active,
  CAST(count(*) FILTER (WHERE m = cohort) AS BIGINT) AS new_customers,
  CAST(count(*) FILTER (WHERE m <> cohort) AS BIGINT) AS returning
FROM cm JOIN firsts USING (sls_cust_id) GROUP BY m""", *_CUSTOMER_MONTHS)

COHORT_RETENTION = over_gold("""
SELECT x.cohort, x.months_since, x.customers, s.cohort_size,
  CAST(x.customers AS DOUBLE) / s.cohort_size AS retention
FROM (SELECT cohort, CAST((year(m) * 12 + month(m)) - (year(cohort) * 12 + month(cohort)) AS INTEGER)
        AS months_since, CAST(count(*) AS BIGINT) AS customers
      FROM cm JOIN firsts USING (sls_cust_id) GROUP BY 1, 2) x
JOIN (SELECT cohort, CAST(count(*) AS BIGINT) AS cohort_size FROM firsts GROUP BY 1) s
  ON x.cohort = s.cohort""", *_CUSTOMER_MONTHS)

CUSTOMER_PURCHASE_EPISODES = over_gold("""
SELECT l.sls_cust_id, e.episode, min(l.sls_order_dt) AS start_date, max(l.sls_order_dt) AS end_date,
  CAST(count(DISTINCT l.sls_ord_num) AS BIGINT) AS orders, CAST(sum(l.sls_sales) AS BIGINT) AS revenue
FROM lines l JOIN ep e ON l.sls_cust_id = e.sls_cust_id AND l.sls_order_dt = e.sls_order_dt
GROUP BY 1, 2""",
    ("lines", "SELECT * FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL"),
    ("days", "SELECT DISTINCT sls_cust_id, sls_order_dt FROM lines"),
    ("flags", """SELECT *, CASE WHEN lag(sls_order_dt) OVER w IS NULL
                     OR sls_order_dt - lag(sls_order_dt) OVER w > 30 THEN 1 ELSE 0 END AS s
                 FROM days WINDOW w AS (PARTITION BY sls_cust_id ORDER BY sls_order_dt)"""),
    ("ep", """SELECT sls_cust_id, sls_order_dt, CAST(sum(s) OVER (PARTITION BY sls_cust_id
                ORDER BY sls_order_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode
              FROM flags"""))

PRODUCT_COST_HISTORY = over_gold("""
SELECT prd_key, prd_id, prd_start_dt, previous_cost, cost, cost - previous_cost AS change FROM (
  SELECT prd_key, prd_id, prd_start_dt, lag(prd_cost) OVER w AS previous_cost, prd_cost AS cost,
    row_number() OVER w AS n
  FROM silver_products WHERE prd_start_dt IS NOT NULL
  WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_cost))
WHERE n > 1""")

AMOUNT_OUTLIERS = over_gold("""
SELECT p.sls_ord_num, p.sls_prd_key, p.sls_price, st.q1, st.q3
FROM priced p JOIN st ON p.sls_prd_key IS NOT DISTINCT FROM st.k
WHERE p.sls_price < st.q1 - 1.5 * (st.q3 - st.q1) OR p.sls_price > st.q3 + 1.5 * (st.q3 - st.q1)""",
    ("priced", "SELECT * FROM silver_sales WHERE sls_price IS NOT NULL"),
    ("st", """SELECT sls_prd_key AS k, quantile_cont(sls_price, 0.25) AS q1,
                quantile_cont(sls_price, 0.75) AS q3
              FROM priced GROUP BY sls_prd_key HAVING count(*) >= 20"""))

ABC_PRODUCT_CLASSES = over_gold("""
SELECT sls_prd_key, revenue, run / total AS cumulative_share,
  CASE WHEN (run - revenue) / total < 0.8 THEN 'A' WHEN (run - revenue) / total < 0.95 THEN 'B'
       ELSE 'C' END AS class
FROM pos
UNION ALL
SELECT sls_prd_key, revenue, NULL, 'C' FROM r WHERE revenue IS NULL OR revenue <= 0""",
    ("r", "SELECT sls_prd_key, CAST(sum(sls_sales) AS BIGINT) AS revenue FROM silver_sales GROUP BY 1"),
    ("pos", """SELECT *, CAST(sum(revenue) OVER (ORDER BY revenue DESC, sls_prd_key ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS run,
               CAST(sum(revenue) OVER () AS DOUBLE) AS total
               FROM r WHERE revenue > 0"""))

_BASKET = (
    ("basket", """SELECT DISTINCT sls_ord_num, sls_prd_key FROM silver_sales
                  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL"""),
    ("po", "SELECT sls_prd_key, count(*) AS n FROM basket GROUP BY 1"),
    ("pairs", """SELECT x.sls_prd_key AS a, y.sls_prd_key AS b, count(*) AS together
                 FROM basket x JOIN basket y ON x.sls_ord_num = y.sls_ord_num AND x.sls_prd_key < y.sls_prd_key
                 GROUP BY 1, 2 HAVING count(*) >= 20"""),
)

PRODUCT_PAIR_AFFINITY = over_gold("""
SELECT p.a AS product_a, p.b AS product_b, CAST(p.together AS BIGINT) AS together,
  p.together / n.n AS support, CAST(p.together AS DOUBLE) / pa.n AS confidence_ab,
  p.together * n.n / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM pairs p JOIN po pa ON pa.sls_prd_key = p.a JOIN po pb ON pb.sls_prd_key = p.b
CROSS JOIN (SELECT CAST(count(DISTINCT sls_ord_num) AS DOUBLE) AS n FROM silver_sales) n""", *_BASKET)

PRODUCT_COPURCHASE_COMPONENTS = "WITH RECURSIVE" + over_gold("""
SELECT node AS sls_prd_key, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT)
  AS component_size
FROM (SELECT node, min(start) AS component FROM reach GROUP BY node)""",
    *_BASKET,
    ("edges", "SELECT a, b FROM pairs UNION SELECT b, a FROM pairs"),
    ("reach", """SELECT a AS node, a AS start FROM edges
                 UNION SELECT e.b, r.start FROM reach r JOIN edges e ON e.a = r.node"""))[len("WITH"):]


def _profile_select(table: str) -> str:
    parts = []
    for f in BRONZE[table].fields:
        c = f.name
        typ = f.dataType.typeName()
        text = typ == "string"
        if typ == "date":
            lo, hi = f"strftime(min({c}), '%Y-%m-%d')", f"strftime(max({c}), '%Y-%m-%d')"
        elif typ.startswith("timestamp"):
            lo, hi = (f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')",
                      f"strftime(max({c}), '%Y-%m-%d %H:%M:%S')")
        else:
            lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
        blanks = f"count(*) FILTER (WHERE trim({c}) = '')" if text else "0"
        lens = (f"CAST(min(length({c})) AS INTEGER) AS min_length, "
                f"CAST(max(length({c})) AS INTEGER) AS max_length" if text
                else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, {lo} AS min_value, "
            f"{hi} AS max_value, {lens} FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE = "\nUNION ALL\n".join(_profile_select(t) for t in BRONZE)


def _width_select(table: str, c: str, source: str) -> str:
    w = declared_width(table, c)
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, {w} AS width, "
            f"CAST(length({c}) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS occurrences "
            f"FROM {source} WHERE length({c}) > {w} GROUP BY {c}")


WIDTH_VIOLATIONS = "\nUNION ALL\n".join(_width_select(t, c, t) for t in BRONZE for c in text_columns(t))

_SILVER = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
           "erp_cust_az12": "silver_demographics", "erp_loc_a101": "silver_locations",
           "erp_px_cat_g1v2": "silver_categories"}

SILVER_WIDTH_VIOLATIONS = over_gold("\nUNION ALL\n".join(
    _width_select(t, c, _SILVER[t]) for t in BRONZE for c in text_columns(t) + ["cat_id"] * (t == "crm_prd_info")))

COUNTRY_MAPPING_PROFILE = f"""
SELECT cntry AS raw_value, {STANDARD_COUNTRY} AS standard_value, CAST(count(*) AS BIGINT) AS rows
FROM erp_loc_a101 GROUP BY cntry"""

_REPAIR_FLAGS = f"""
SELECT CAST(year({int_date('sls_order_dt')}) AS INTEGER) AS order_year,
  sls_order_dt IS NOT NULL AND ({int_date('sls_order_dt')}) IS NULL AS order_date_nulled,
  sls_ship_dt IS NOT NULL AND ({int_date('sls_ship_dt')}) IS NULL AS ship_date_nulled,
  sls_due_dt IS NOT NULL AND ({int_date('sls_due_dt')}) IS NULL AS due_date_nulled,
  sls_sales IS DISTINCT FROM ({REPAIRED_AMOUNT}) AS amount_replaced,
  sls_price IS DISTINCT FROM ({REPAIRED_PRICE}) AS price_replaced
FROM crm_sales_details"""

SALES_REPAIR_AUDIT = f"WITH x AS ({_REPAIR_FLAGS})\n" + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, order_year, CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS lines "
    f"FROM x GROUP BY order_year"
    for r in ["order_date_nulled", "ship_date_nulled", "due_date_nulled", "amount_replaced",
              "price_replaced"]) + "\n) WHERE lines > 0"

GENDER_SOURCE_CONFLICTS = over_gold("""
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender, c.cst_gndr AS kept_gender
FROM silver_customers c JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
WHERE c.cst_gndr IN ('Male', 'Female') AND d.gen IN ('Male', 'Female') AND c.cst_gndr <> d.gen""")
