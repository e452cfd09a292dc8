"""Reference SQL (DuckDB dialect) for the silver tables, over the raw tables
registered under their own names, for the standard run time."""

from starforge.plans.sqltext import AS_OF_SQL

SILVER_CUSTOMERS = f"""
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
  CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
  cst_create_date, {AS_OF_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS = f"""
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  substring(prd_key, 7) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
    WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
       ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
         prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
         prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
  {AS_OF_SQL} AS dwh_create_date
FROM crm_prd_info
"""


def int_date(c: str) -> str:
    return (f"CASE WHEN {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


REPAIRED_AMOUNT = """CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
         OR CAST(sls_sales AS BIGINT) <> CAST(sls_sales AS BIGINT) * abs(CAST(sls_price AS BIGINT))
       THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
       ELSE sls_sales END AS INTEGER)"""

REPAIRED_PRICE = """CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
       THEN CAST(trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) AS BIGINT)
       ELSE sls_price END AS INTEGER)"""

SILVER_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  {int_date('sls_order_dt')} AS sls_order_dt,
  {int_date('sls_ship_dt')} AS sls_ship_dt,
  {int_date('sls_due_dt')} AS sls_due_dt,
  {REPAIRED_AMOUNT} AS sls_sales,
  sls_quantity,
  {REPAIRED_PRICE} AS sls_price,
  {AS_OF_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
  CASE WHEN CAST(bdate AS TIMESTAMP) > {AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
  CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
  {AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

STANDARD_COUNTRY = """CASE WHEN upper(trim(cntry)) = 'DE' THEN 'GERMANY'
       WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
       ELSE trim(cntry) END"""

SILVER_LOCATIONS = f"""
SELECT replace(cid, '-', '') AS cid,
  {STANDARD_COUNTRY} AS cntry,
  {AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES = f"""
SELECT id, cat, subcat, maintenance, {AS_OF_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY upper(rtrim(id)), upper(rtrim(cat)), upper(rtrim(subcat)), upper(rtrim(maintenance))
      ORDER BY id, cat, subcat, maintenance) AS rn
  FROM erp_px_cat_g1v2)
WHERE rn = 1
"""

SILVER_PARTS = (
    ("silver_customers", SILVER_CUSTOMERS),
    ("silver_products", SILVER_PRODUCTS),
    ("silver_sales", SILVER_SALES),
    ("silver_demographics", SILVER_DEMOGRAPHICS),
    ("silver_locations", SILVER_LOCATIONS),
    ("silver_categories", SILVER_CATEGORIES),
)
