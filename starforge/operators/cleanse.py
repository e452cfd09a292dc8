"""Projection, filter and cleansing operators (``DataFrame -> DataFrame``).

They take column names and know nothing about sales; the code tables live in
:mod:`starforge.plans.silver`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import functions as SF


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Pick, order and rename columns: ``{source: target}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows whose business key is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep only open-ended versions (NULL end)."""
    return df.where(F.col(end).isNull())


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip outer spaces (tabs stay); NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str],
                 default: str = "n/a") -> DataFrame:
    """Map a trimmed, upper-cased code to its label; else ``default``."""
    return df.withColumn(col, SF.decode(col, mapping, default))


def unify_synonyms(df: DataFrame, col: str, groups: Mapping[str, Iterable[str]],
                   default: str = "n/a") -> DataFrame:
    """Map several spellings to one label; else ``default``."""
    return df.withColumn(col, SF.map_synonyms(col, groups, default))


def standardize_values(df: DataFrame, col: str, aliases: Mapping[str, Iterable[str]],
                       blank: str = "n/a") -> DataFrame:
    """Known spellings to a standard value, blank to ``blank``, rest trimmed."""
    return df.withColumn(col, SF.standardize(col, aliases, blank))


def split_composite_key(df: DataFrame, col: str, category_col: str = "cat_id",
                        width: int = 5, rest_from: int = 7) -> DataFrame:
    """Characters ``1..width`` (``-`` turned into ``_``) become ``category_col``;
    characters from ``rest_from`` on replace ``col`` (empty when shorter)."""
    raw = F.col(col)
    return df.withColumns({
        category_col: F.replace(F.substring(raw, 1, width), F.lit("-"), F.lit("_")),
        col: F.substring(raw, rest_from, 1 << 30),
    })


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (any case) if present."""
    return df.withColumn(col, SF.strip_prefix(col, prefix))


def strip_key_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Remove every ``sep`` from a key."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(sep), F.lit("")))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by defaults, keeping the column type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def timestamps_to_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """``yyyyMMdd`` integers to dates (see :func:`starforge.functions.int_to_date`).

    With ``strict=True`` a non-zero value of length 8 that is no real day
    raises instead of becoming NULL.
    """
    out = {}
    for c in cols:
        parsed = SF.int_to_date(c)
        if strict:
            bad = (F.col(c) != 0) & (F.length(F.col(c).cast("string")) == 8) & parsed.isNull()
            parsed = F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {c}: "),
                                                        F.col(c).cast("string")))).otherwise(parsed)
        out[c] = parsed
    return df.withColumns(out)


def null_future_dates(df: DataFrame, col: str, as_of: str) -> DataFrame:
    """A date after ``as_of`` becomes NULL; there is no lower bound."""
    return df.withColumn(col, F.when(~SF.is_after(col, as_of), F.col(col)))


def repair_amount(df: DataFrame, amount: str = "sls_sales", qty: str = "sls_quantity",
                  price: str = "sls_price", rule: str = "as_written") -> DataFrame:
    """Replace the line amount by quantity x |price| when it is missing, not
    positive or inconsistent (see :func:`starforge.functions.repaired_amount`).
    To repair price as well, use :func:`repair_sales`: both read the raw row."""
    return df.withColumn(amount, SF.repaired_amount(amount, qty, price, rule))


def repair_price(df: DataFrame, amount: str = "sls_sales", qty: str = "sls_quantity",
                 price: str = "sls_price") -> DataFrame:
    """Derive a missing or non-positive unit price from the raw amount."""
    return df.withColumn(price, SF.repaired_price(amount, qty, price))


def repair_sales(df: DataFrame, amount: str = "sls_sales", qty: str = "sls_quantity",
                 price: str = "sls_price", rule: str = "as_written") -> DataFrame:
    """Repair amount and price together from the raw row (one projection)."""
    return df.withColumns({
        amount: SF.repaired_amount(amount, qty, price, rule),
        price: SF.repaired_price(amount, qty, price),
    })


def prefer_source(df: DataFrame, out: str, primary: str, fallback: str,
                  unknown: str = "n/a") -> DataFrame:
    """Survivorship: ``primary`` unless it is ``unknown`` or NULL, then
    ``fallback``, then ``unknown``."""
    return df.withColumn(out, F.coalesce(F.nullif(F.col(primary), F.lit(unknown)),
                                         F.col(fallback), F.lit(unknown)))


def stamp_load_time(df: DataFrame, as_of: str, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load timestamp to every row."""
    return df.withColumn(col, F.lit(as_of).cast("timestamp_ntz"))
