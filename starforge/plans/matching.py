"""Fuzzy matching of ERP customer records to CRM customers.

The cleaning rules align ERP numbers with CRM numbers by removing one
``NAS`` prefix and every dash, and the join ignores case and trailing
spaces.  Records malformed beyond that (a doubled prefix, a leading space
on the CRM side, other punctuation) stay unmatched.  This job proposes a
CRM customer for each of them:

1. candidates are blocked on the numeric core of the number (its digits as
   an integer), an equi-join, so no pair of records is compared unless they
   share that core;
2. candidates are scored by the edit distance between the normalized
   numbers (letters and digits only, upper case, leading ``NAS`` runs
   removed) and, for demographics, by gender agreement;
3. the best candidate per ERP record wins (smallest distance, then agreeing
   attributes, then smallest customer id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import fold

MAX_DISTANCE = 3


def normalized_number(c: str | Column) -> Column:
    """Letters and digits only, upper case, any run of leading ``NAS`` removed."""
    col = F.col(c) if isinstance(c, str) else c
    letters = F.regexp_replace(F.upper(col), r"[^A-Z0-9]", "")
    return F.regexp_replace(letters, r"^(NAS)+", "")


def numeric_core(c: str | Column) -> Column:
    """All digits of a customer number as one integer, whatever stands between
    them (NULL without digits)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[^0-9]", "").try_cast("bigint")


def unmatched(erp: DataFrame, cust: DataFrame) -> DataFrame:
    """ERP records whose number matches no CRM number under the standard rule."""
    keys = cust.select(fold("cst_key").alias("_k")).distinct()
    return erp.join(keys, fold(erp["cid"]) == keys["_k"], "left_anti")


def match_records(erp: DataFrame, cust: DataFrame, source: str,
                  erp_gender: str | None = None, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Best CRM candidate for each unmatched ERP record of one source table."""
    orphans = unmatched(erp, cust).select(
        F.lit(source).alias("source_table"), F.col("cid").alias("erp_cid"),
        (F.col(erp_gender) if erp_gender else F.lit(None).cast("string")).alias("_erp_gender"),
        normalized_number("cid").alias("_en"), numeric_core("cid").alias("_core"))
    crm = cust.select("cst_id", "cst_key", F.col("cst_gndr").alias("_crm_gender"),
                      normalized_number("cst_key").alias("_cn"),
                      numeric_core("cst_key").alias("_ccore"))
    pairs = orphans.join(crm, orphans["_core"] == crm["_ccore"], "left")
    distance = F.levenshtein(F.col("_en"), F.col("_cn"))
    agrees = (F.col("_erp_gender").isin("Male", "Female") & (F.col("_erp_gender") == F.col("_crm_gender")))
    scored = pairs.select(
        "source_table", "erp_cid", "cst_id", "cst_key", distance.alias("key_distance"),
        F.coalesce(agrees, F.lit(False)).alias("attributes_agree"))
    candidate = F.col("cst_id").isNotNull() & (F.col("key_distance") <= max_distance)
    ranked = scored.withColumn("_ok", candidate)
    best = ranked.groupBy("source_table", "erp_cid").agg(F.min(F.struct(
        (~F.col("_ok")).alias("_miss"), F.col("key_distance"), (~F.col("attributes_agree")).alias("_dis"),
        F.col("cst_id"), F.col("cst_key"), F.col("attributes_agree"))).alias("_b"))
    ok = ~F.col("_b._miss")
    return best.select(
        "source_table", "erp_cid",
        F.when(ok, F.col("_b.cst_id")).alias("cst_id"),
        F.when(ok, F.col("_b.cst_key")).alias("cst_key"),
        F.when(ok, F.col("_b.key_distance")).cast("int").alias("key_distance"),
        F.when(ok, F.col("_b.attributes_agree")).alias("attributes_agree"),
        ok.alias("matched"))


def customer_identity_matching(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Proposed CRM customer for every ERP demographics or location record
    that the standard key rules leave unmatched."""
    return (match_records(demo, cust, "erp_cust_az12", erp_gender="gen")
            .unionByName(match_records(loc, cust, "erp_loc_a101")))
