"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from starforge.plans.gold_sql import over_gold

DQ_CUSTOMER_ID = over_gold("""
SELECT cst_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM silver_customers
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL""")

DQ_CUSTOMER_KEY_SPACES = over_gold(
    "SELECT cst_key FROM silver_customers WHERE rtrim(cst_key) <> trim(cst_key)")

DQ_MARITAL_DOMAIN = over_gold("SELECT DISTINCT cst_marital_status FROM silver_customers")

DQ_PRODUCT_ID = over_gold("""
SELECT prd_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM silver_products
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL""")

DQ_PRODUCT_NAME_SPACES = over_gold(
    "SELECT prd_nm FROM silver_products WHERE rtrim(prd_nm) <> trim(prd_nm)")

DQ_PRODUCT_COST = over_gold(
    "SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL")

DQ_PRODUCT_LINE_DOMAIN = over_gold("SELECT DISTINCT prd_line FROM silver_products")

DQ_PRODUCT_DATE_ORDER = over_gold(
    "SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt")

DQ_RAW_DUE_DATE = """
SELECT nullif(sls_due_dt, 0) AS due_date FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"""

DQ_SALES_DATE_ORDER = over_gold("""
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""")

DQ_SALES_CONSISTENCY = over_gold("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST""")

DQ_BIRTHDATE_RANGE = over_gold("""
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR CAST(bdate AS TIMESTAMP) > TIMESTAMP '2025-01-01 00:00:00'""")

DQ_GENDER_DOMAIN = over_gold("SELECT DISTINCT gen FROM silver_demographics")

DQ_COUNTRY_DOMAIN = over_gold(
    "SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry NULLS FIRST")

DQ_CATEGORY_SPACES = over_gold("""
SELECT * FROM silver_categories
WHERE rtrim(cat) <> trim(cat) OR rtrim(subcat) <> trim(subcat)
   OR rtrim(maintenance) <> trim(maintenance)""")

DQ_MAINTENANCE_DOMAIN = over_gold("SELECT DISTINCT maintenance FROM silver_categories")

DQ_CUSTOMER_SURROGATE = over_gold("""
SELECT customer_key, CAST(count(*) AS BIGINT) AS duplicate_count FROM dim_customers
WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1""")

DQ_PRODUCT_SURROGATE = over_gold("""
SELECT product_key, CAST(count(*) AS BIGINT) AS duplicate_count FROM dim_products
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1""")

DQ_FACT_ORPHANS = over_gold("""
SELECT f.*, c.customer_key AS dim_customer_key, c.customer_id, c.customer_number, c.first_name,
  c.last_name, c.country, c.marital_status, c.gender, c.birthdate, c.create_date,
  p.product_key AS dim_product_key, p.product_id, p.product_number, p.product_name, p.category_id,
  p.category, p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL""")

DQ_CUSTOMER_FANOUT = over_gold("""
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM dim_customers
GROUP BY customer_id HAVING count(*) > 1""")

DQ_PRODUCT_NUMBER_FANOUT = over_gold("""
SELECT min(product_number) AS product_number, CAST(count(*) AS BIGINT) AS rows FROM dim_products
WHERE product_number IS NOT NULL GROUP BY upper(rtrim(product_number)) HAVING count(*) > 1""")

DQ_UNMATCHED_CATEGORIES = over_gold("""
SELECT cat_id, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(*) FILTER (WHERE prd_end_dt IS NULL) AS BIGINT) AS current
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))
GROUP BY cat_id""")

DQ_DUPLICATE_SALES_LINES = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
  sls_quantity, sls_price, CAST(count(*) AS BIGINT) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"""
