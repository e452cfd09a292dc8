"""Declared schemas of the raw (bronze), cleaned (silver) and gold tables.

Types are fixed and declared, never inferred.  Text columns carry a declared
width (50 characters, 6 for the ERP gender); Parquet has no width, so widths
are checked by :func:`starforge.plans.profiling.width_violations` instead.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE, ..."`` to a nullable StructType (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(T.StructField(name, _TYPES[typ.upper()], True))
    return T.StructType(fields)


# Raw tables, in load order, with their columns in file order.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

RAW_TABLES = tuple(BRONZE)

# Declared text widths; every other text column of the raw tables holds 50.
DEFAULT_WIDTH = 50
WIDTHS = {("erp_cust_az12", "gen"): 6}

SILVER_COLUMNS = {
    "crm_cust_info": ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                      "cst_marital_status", "cst_gndr", "cst_create_date", "dwh_create_date"],
    "crm_prd_info": ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                     "prd_start_dt", "prd_end_dt", "dwh_create_date"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                          "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity",
                          "sls_price", "dwh_create_date"],
    "erp_cust_az12": ["cid", "bdate", "gen", "dwh_create_date"],
    "erp_loc_a101": ["cid", "cntry", "dwh_create_date"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance", "dwh_create_date"],
}

DIM_CUSTOMERS_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name",
                         "last_name", "country", "marital_status", "gender", "birthdate",
                         "create_date"]
DIM_PRODUCTS_COLUMNS = ["product_key", "product_id", "product_number", "product_name",
                        "category_id", "category", "subcategory", "maintenance", "cost",
                        "product_line", "start_date"]
FACT_SALES_COLUMNS = ["order_number", "product_key", "customer_key", "order_date",
                      "shipping_date", "due_date", "sales_amount", "quantity", "price"]

SALES_FIELDS = BRONZE["crm_sales_details"].fieldNames()

AUDIT_SCHEMA = _schema(
    "layer STRING, table_name STRING, status STRING, rows BIGINT, seconds DOUBLE")


def declared_width(table: str, column: str) -> int:
    return WIDTHS.get((table, column), DEFAULT_WIDTH)


def text_columns(table: str) -> list[str]:
    return [f.name for f in BRONZE[table].fields if isinstance(f.dataType, T.StringType)]
