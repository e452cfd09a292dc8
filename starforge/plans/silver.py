"""Silver layer: one cleaning step per raw table.

Each step reads exactly one raw table, so the six steps are independent.
Only customers (newest row per id), products (validity window per key) and
categories (distinct rows) shuffle; sales, demographics and locations are
single projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import fold
from starforge.operators import aggregates as A
from starforge.operators import cleanse as C
from starforge.operators import windows as W
from starforge.schemas import SILVER_COLUMNS

# Code tables of the source systems.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"Female": ["F", "Female"], "Male": ["M", "Male"]}
COUNTRY_ALIASES = {"GERMANY": ["DE"], "United States": ["US", "USA"]}
ERP_CUSTOMER_PREFIX = "NAS"


def clean_customer_rows(raw: DataFrame) -> DataFrame:
    """Per-row customer cleaning: trimmed names, decoded marital status and gender."""
    out = C.trim_columns(raw, ["cst_firstname", "cst_lastname"])
    out = C.decode_codes(out, "cst_marital_status", MARITAL_STATUS)
    return C.decode_codes(out, "cst_gndr", CRM_GENDER)


def silver_customers(raw: DataFrame, as_of: str) -> DataFrame:
    """One current row per non-NULL customer id.

    The newest version by ``cst_create_date`` wins (NULL dates lose; ties by
    the other raw columns ascending, NULLs first); names are trimmed,
    marital status and gender decoded; ``cst_key`` is kept as is.
    """
    latest = W.latest_per_key(C.drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date")
    out = C.stamp_load_time(clean_customer_rows(latest), as_of)
    return out.select(*SILVER_COLUMNS["crm_cust_info"])


def silver_products(raw: DataFrame, as_of: str) -> DataFrame:
    """Every product version with split key, filled cost, decoded line and a
    rebuilt end date.

    Versions are grouped by the raw (unsplit) key, compared ignoring case and
    trailing spaces, ordered by start (NULL first) then ``prd_id``, and any
    remaining tie by the other raw columns (so the result does not depend on
    input order); each ends the day before the next starts.  The source end
    date is discarded.
    """
    out = W.close_validity(raw, [fold("prd_key")], "prd_start_dt", "prd_end_dt",
                           tiebreak=["prd_id"])
    out = C.split_composite_key(out, "prd_key", "cat_id")
    out = C.fill_missing(out, {"prd_cost": 0})
    out = C.decode_codes(out, "prd_line", PRODUCT_LINE)
    out = out.withColumn("prd_start_dt", F.col("prd_start_dt").cast("date"))
    out = C.stamp_load_time(out, as_of)
    return out.select(*SILVER_COLUMNS["crm_prd_info"])


def silver_sales(raw: DataFrame, as_of: str, rule: str = "as_written") -> DataFrame:
    """Every order line, with three parsed dates and repaired amount and price.

    No row is dropped and there is no shuffle: one projection.
    """
    out = C.parse_int_dates(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    out = C.repair_sales(out, rule=rule)
    out = C.stamp_load_time(out, as_of)
    return out.select(*SILVER_COLUMNS["crm_sales_details"])


def silver_demographics(raw: DataFrame, as_of: str) -> DataFrame:
    """ERP customers with the ``NAS`` prefix removed once, future birthdates
    nulled and gender spellings unified."""
    out = C.strip_key_prefix(raw, "cid", ERP_CUSTOMER_PREFIX)
    out = C.null_future_dates(out, "bdate", as_of)
    out = C.unify_synonyms(out, "gen", ERP_GENDER)
    return C.stamp_load_time(out, as_of).select(*SILVER_COLUMNS["erp_cust_az12"])


def silver_locations(raw: DataFrame, as_of: str) -> DataFrame:
    """ERP locations with dashes removed from the key and standard countries."""
    out = C.strip_key_separator(raw, "cid", "-")
    out = C.standardize_values(out, "cntry", COUNTRY_ALIASES)
    return C.stamp_load_time(out, as_of).select(*SILVER_COLUMNS["erp_loc_a101"])


def silver_categories(raw: DataFrame, as_of: str) -> DataFrame:
    """Distinct category rows, equal ignoring case and trailing spaces; the
    smallest spelling of each group is kept, values unchanged."""
    out = A.distinct_rows(raw, ["id", "cat", "subcat", "maintenance"], folded=True)
    return C.stamp_load_time(out, as_of).select(*SILVER_COLUMNS["erp_px_cat_g1v2"])


SILVER_STEPS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
