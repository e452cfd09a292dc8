"""Profiles of the raw tables and of what the cleaning rules changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import functions as SF
from starforge.functions import fold
from starforge.plans.silver import COUNTRY_ALIASES
from starforge.schemas import declared_width


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _profile_one(table: str, df: DataFrame) -> DataFrame:
    plain, distinct, plain_rows, distinct_rows = [], [], [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        text = isinstance(field.dataType, T.StringType)
        plain += [
            F.count(c).alias(f"n{i}"),
            (F.count_if(F.trim(c) == F.lit("")) if text else F.lit(0)).cast("bigint").alias(f"b{i}"),
            _as_text(F.min(c), field.dataType).alias(f"lo{i}"),
            _as_text(F.max(c), field.dataType).alias(f"hi{i}"),
            (F.min(F.length(c)) if text else F.lit(None)).cast("int").alias(f"ml{i}"),
            (F.max(F.length(c)) if text else F.lit(None)).cast("int").alias(f"xl{i}"),
        ]
        distinct.append(F.countDistinct(c).alias(f"d{i}"))
        plain_rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"n{i}")).alias("nulls"), F.col(f"b{i}").alias("blanks"),
            F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
            F.col(f"ml{i}").alias("min_length"), F.col(f"xl{i}").alias("max_length")))
        distinct_rows.append(F.struct(F.lit(field.name).alias("_column"),
                                      F.col(f"d{i}").cast("bigint").alias("distinct_values")))
    # Two passes: plain aggregates, and the distinct counts (which Spark plans
    # by expanding each row once per column); mixing both in one aggregation
    # carries every plain aggregate through the expansion.
    stats = (df.agg(F.count(F.lit(1)).cast("bigint").alias("_rows"), *plain)
             .select(F.explode(F.array(*plain_rows)).alias("p")).select("p.*"))
    counts = (df.agg(*distinct).select(F.explode(F.array(*distinct_rows)).alias("p"))
              .select("p.*"))
    joined = stats.join(counts, stats["column_name"] == counts["_column"])
    return joined.select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                         "distinct_values", "min_value", "max_value", "min_length", "max_length")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, NULLs, blanks, distinct values,
    smallest and largest value as text, shortest and longest text.

    Each table is profiled with two aggregations over all its columns; the
    single result rows are then turned into one row per column.
    """
    out = None
    for table, df in tables.items():
        part = _profile_one(table, df)
        out = part if out is None else out.unionByName(part)
    return out


def width_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct raw text values longer than their column's declared width.
    Each table is read once; only values that are too long leave the scan."""
    out = None
    for table, df in tables.items():
        too_long = [F.when(F.length(f.name) > declared_width(table, f.name), F.struct(
            F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"),
            F.lit(declared_width(table, f.name)).cast("int").alias("width")))
            for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        part = (df.select(F.explode(F.array_compact(F.array(*too_long))).alias("v")).select("v.*")
                .groupBy("column_name", "value", "width").agg(F.count(F.lit(1)).alias("occurrences")))
        part = part.select(F.lit(table).alias("table_name"), "column_name", "value", "width",
                           F.length("value").cast("int").alias("length"), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def country_mapping_profile(raw_locations: DataFrame) -> DataFrame:
    """How each raw country spelling maps to its standard value, with counts."""
    counts = raw_locations.groupBy(F.col("cntry").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value",
                         SF.standardize("raw_value", COUNTRY_ALIASES).alias("standard_value"), "rows")


REPAIR_RULES = ["order_date_nulled", "ship_date_nulled", "due_date_nulled",
                "amount_replaced", "price_replaced"]


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """Order lines changed by each silver cleaning rule, per order year.

    Raw and cleaned values are computed side by side in one projection (the
    cleaning is row-wise, so no join is needed), summed per year, and the
    small result is turned into one row per (rule, year).
    """
    order = SF.int_to_date("sls_order_dt")
    flags = {
        "order_date_nulled": F.col("sls_order_dt").isNotNull() & order.isNull(),
        "ship_date_nulled": F.col("sls_ship_dt").isNotNull() & SF.int_to_date("sls_ship_dt").isNull(),
        "due_date_nulled": F.col("sls_due_dt").isNotNull() & SF.int_to_date("sls_due_dt").isNull(),
        "amount_replaced": ~F.col("sls_sales").eqNullSafe(SF.repaired_amount()),
        "price_replaced": ~F.col("sls_price").eqNullSafe(SF.repaired_price()),
    }
    per_year = raw_sales.groupBy(F.year(order).alias("order_year")).agg(
        *[F.count_if(cond).cast("bigint").alias(rule) for rule, cond in flags.items()])
    long = per_year.select("order_year", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("lines")) for rule in REPAIR_RULES
    ])).alias("r"))
    return long.select("r.rule", "order_year", "r.lines").where(F.col("lines") > 0)


GENDERS = ["Male", "Female"]


def gender_source_conflicts(cust: DataFrame, demo: DataFrame) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and differ; the
    dimension keeps the CRM value."""
    d = demo.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = cust.join(d, fold(cust["cst_key"]) == fold(d["_cid"]))
    conflict = (F.col("cst_gndr").isin(GENDERS) & F.col("erp_gender").isin(GENDERS)
                & (F.col("cst_gndr") != F.col("erp_gender")))
    return joined.where(conflict).select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"),
                                         "erp_gender", F.col("cst_gndr").alias("kept_gender"))
