"""Join operators.

All joins of the warehouse are left outer equi-joins.  Text keys are matched
ignoring case and trailing spaces (see :func:`starforge.functions.fold`).  A
side is broadcast only after its row count has been checked against a bound;
otherwise the planner keeps a shuffle join.  :func:`look_up` then deals the rows
of very frequent keys over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import fold

BROADCAST_MAX_ROWS = 200_000
"""Row bound for broadcasting a lookup table with several columns."""

KEY_MAP_BROADCAST_MAX_ROWS = 1_000_000
"""Row bound for broadcasting a two-column key map (about 50 MB at most)."""

FREQUENT_ROWS = 500_000
"""A key with more rows than this is joined in several tasks."""

ROWS_A_TASK = 500_000
"""About the number of rows that a task of a shuffled join gets, however large the tables are."""

SPREAD = 64
"""Number of parts that the rows of a frequent key are dealt into."""

KEY_BUCKETS = 1 << 16
"""Keys are counted in so many buckets when looking for frequent ones."""


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Every task counts its own
    rows; none are gathered in one task."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven below the bound."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def tasks_for(df: DataFrame, rows: int) -> int:
    """Number of tasks for ``rows`` rows: ``spark.sql.shuffle.partitions``, more if these got
    more than ``ROWS_A_TASK`` rows each."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows // ROWS_A_TASK)


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def frequent_buckets(df: DataFrame, key: Column) -> tuple[int, list[int]]:
    """The number of rows, and the buckets of ``key`` with more than ``FREQUENT_ROWS`` of
    them, NULL left out.  A value in so many rows is always in one of these buckets."""
    counted = df.groupBy(F.when(key.isNotNull(), _bucket(key)).alias("bucket")).count()
    found = counted.agg(F.sum("count"), F.collect_list(F.when(F.col("count") > FREQUENT_ROWS, F.col("bucket")))).first()
    return found[0] or 0, found[1]


def look_up(df: DataFrame, key: Column, lookup: DataFrame, lookup_key: Column,
            max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join of ``df`` to ``lookup`` on equal keys.

    A lookup of at most ``max_rows`` rows is broadcast.  With a larger one both sides are
    shuffled, to more tasks the more rows there are.  One task would get all rows of a key,
    so rows of frequent keys are dealt into ``SPREAD`` parts, each of which meets its own
    copy of the few lookup rows of that key.  Rows without a key are dealt out as well.
    Each task keeps its lookup rows in a hash table, so the rows of ``df`` are not sorted.
    """
    known = lookup.count()
    if known <= max_rows:
        return df.join(F.broadcast(lookup), key == lookup_key, "left")
    rows, frequent = frequent_buckets(df, key)
    tasks = tasks_for(df, max(rows, known))
    part = F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.lit(SPREAD)).cast("int")
    dealt = F.when(key.isNull() | _bucket(key).isin(frequent), part).otherwise(0)
    copies = F.when(_bucket(lookup_key).isin(frequent), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    # Key and part are one column, so that the join keeps to the tasks that rows are dealt to here.
    left = df.select("*", F.struct(key.alias("key"), dealt.alias("part")).alias("_lu_left"))
    right = (lookup.where(lookup_key.isNotNull()).select("*", F.explode(copies).alias("_lu_copy"))
             .withColumn("_lu_right", F.struct(lookup_key.alias("key"), F.col("_lu_copy").alias("part"))))
    return (left.repartition(tasks, "_lu_left")
            .join(right.hint("shuffle_hash"), F.col("_lu_left") == F.col("_lu_right"), "left")
            .drop("_lu_left", "_lu_right", "_lu_copy"))


def folded_equals(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> Column:
    """Join condition: text keys equal ignoring case and trailing spaces."""
    return fold(left[left_col]) == fold(right[right_col])


def enrich_left(df: DataFrame, lookups: Sequence[tuple[DataFrame, Column]],
                small: Sequence[bool] | None = None) -> DataFrame:
    """Chain left joins that add attributes from other systems.

    ``lookups`` holds ``(other, condition)`` pairs.  A miss gives NULLs; a
    repeated lookup key multiplies rows.  Lookups flagged in ``small`` are
    broadcast after a size check.
    """
    out = df
    for i, (other, cond) in enumerate(lookups):
        if small is not None and small[i]:
            other = broadcast_if_small(other)
        out = out.join(other, cond, "left")
    return out


def lookup_surrogate_keys(fact: DataFrame, dims: Sequence[tuple[DataFrame, Column]]) -> DataFrame:
    """Swap natural keys for dimension keys; unmatched facts stay with a NULL key."""
    return enrich_left(fact, dims)


def find_orphans(fact: DataFrame, dims: Sequence[tuple[DataFrame, Column, str]]) -> DataFrame:
    """Facts that miss at least one dimension, with the columns of any that matched.

    ``dims`` holds ``(dimension, condition, marker)`` where ``marker`` is a
    never-NULL column of the dimension used to detect the miss.
    """
    out = fact
    missing = None
    for dim, cond, marker in dims:
        out = out.join(dim, cond, "left")
        m = dim[marker].isNull()
        missing = m if missing is None else missing | m
    return out.where(missing)
