"""Aggregation and sort operators used by the cleaning steps and the checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import fold


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None, folded: bool = False) -> DataFrame:
    """Remove whole-row duplicates.

    With ``folded=True`` rows are equal when every column is equal ignoring
    case and trailing spaces (NULL equal to NULL); each such group keeps its
    smallest row by exact character order.  Aggregates partially map-side.
    """
    cols = list(cols or df.columns)
    if not folded:
        return df.select(*cols).distinct()
    keys = [fold(F.col(c)).alias(f"_k{i}") if df.schema[c].dataType.typeName() == "string"
            else F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]
    best = (df.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_row"))
            .groupBy(*[f"_k{i}" for i in range(len(cols))])
            .agg(F.min("_row").alias("_row")))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def key_violations(df: DataFrame, keys: Sequence[str], flag_null: bool = True,
                   count_name: str = "duplicate_count") -> DataFrame:
    """Keys seen more than once (and, with ``flag_null``, the NULL key even
    once), with the number of rows holding them."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    repeated = F.col(count_name) > 1
    if flag_null:
        any_null = None
        for k in keys:
            c = F.col(k).isNull()
            any_null = c if any_null is None else any_null | c
        return counted.where(repeated | any_null)
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    return counted.where(repeated & not_null)


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(col).distinct()


def ordered_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort on the given columns, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
