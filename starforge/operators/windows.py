"""Ordering operators: newest row per key, validity intervals, dense keys,
global running sums and top-N per group.

Global orderings never move the data into one partition: rows are
range-partitioned on the full ordering, frozen with a reliable checkpoint
(range bounds are sampled and could change between evaluations), numbered
inside each partition, and shifted by per-partition offsets.  The offsets
table has one row per partition, so its size is bounded by the partition
count and it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators import joins
from starforge.session import checkpoint_dir

_POS = "_sf_pos"
_PART = "_sf_part"
_IDX_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _asc(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def newest_row(columns: Sequence[str], dtypes: dict[str, str], keys: Sequence[str], order: str,
               tiebreak: Sequence[str] | None = None) -> tuple[Column, list[Column]]:
    """An aggregate picking the newest row of a group, and the columns that
    unpack it (in ``columns`` order, keys taken from the group).

    NULL ``order`` values lose; ties go to the smallest row by ``tiebreak``
    (default: the remaining columns in table order), ascending with NULLs
    first.  It is a ``min`` over a struct, so it aggregates partially before
    the shuffle and also runs as a streaming aggregation.
    """
    if tiebreak is None:
        tiebreak = [c for c in columns if c not in keys and c != order]
    as_number = (F.unix_date(F.col(order).cast("date")) if dtypes[order] == "date"
                 else F.unix_micros(F.col(order).cast("timestamp")))
    ordering = [F.col(order).isNull().alias("_null"), (-as_number).alias("_neg")]
    payload = [F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)]
    rest = [c for c in columns if c not in keys and c not in tiebreak]
    payload += [F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)]
    agg = F.min(F.struct(*ordering, *payload)).alias("_best")
    sel = {c: F.col(c) for c in keys}
    sel.update({c: F.col(f"_best._t{i}") for i, c in enumerate(tiebreak)})
    sel.update({c: F.col(f"_best._r{i}") for i, c in enumerate(rest)})
    return agg, [sel[c].alias(c) for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep the newest whole row per key (see :func:`newest_row`).

    Unlike a ``row_number`` window, a key holding a large share of the rows
    is reduced map-side instead of landing whole in one task.  That sorts the rows
    of a task in memory, so those of a large table are first dealt out, about
    ``joins.ROWS_A_TASK`` to a task at the most, however large its files are.
    """
    agg, unpack = newest_row(df.columns, dict(df.dtypes), keys, order, tiebreak)
    rows = df.count()
    if rows > joins.ROWS_A_TASK:
        df = df.repartition(joins.tasks_for(df, rows), *df.columns)
    return df.groupBy(*keys).agg(agg).select(*unpack)


def close_validity(df: DataFrame, partition: Sequence[Column], start: str, end: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """End each version the day before the next version of its key starts;
    the last version stays open (NULL).  Any source end date is replaced.

    Versions are ordered by ``start`` ascending with NULLs first, ties by
    ``tiebreak`` (then the other columns).  Instead of a window per key,
    which would put every version of a hot key in one task, rows get global
    positions in (key, start, tiebreak) order (see :func:`assign_dense_key`)
    and each row is joined to the row at the next position when that row
    has the same key: an equi-join on unique positions, free of skew.
    """
    cols = df.columns
    keys = [f"_vk{i}" for i in range(len(partition))]
    keyed = df.select("*", *[p.alias(k) for p, k in zip(partition, keys)])
    rest = [c for c in cols if c not in (start, *tiebreak)]
    order = ([F.col(k).asc_nulls_first() for k in keys] + [F.col(start).asc_nulls_first()]
             + [F.col(t).asc_nulls_first() for t in tiebreak] + [F.col(c).asc_nulls_first() for c in rest])
    pos = assign_dense_key(keyed, "_vpos", order)
    nxt = pos.select(*[F.col(k).alias(f"_n{k}") for k in keys], (F.col("_vpos") - 1).alias("_npos"),
                     F.col(start).alias("_nstart"))
    cond = pos["_vpos"] == nxt["_npos"]
    for k in keys:
        cond = cond & pos[k].eqNullSafe(nxt[f"_n{k}"])
    joined = pos.join(nxt, cond, "left")
    closed = F.date_sub(F.col("_nstart").cast("date"), 1).alias(end)
    out_cols = [closed if c == end else F.col(c) for c in cols]
    if end not in cols:
        out_cols.append(closed)
    return joined.select(*out_cols)


def _frozen_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_POS, F.monotonically_increasing_id()))
    return ranged.checkpoint(eager=True)


def _part_and_index(pos: str = _POS) -> tuple[Column, Column]:
    return (F.shiftright(F.col(pos), _IDX_BITS),
            F.col(pos).bitwiseAND(F.lit((1 << _IDX_BITS) - 1)))


def assign_dense_key(df: DataFrame, name: str, order: Sequence[str | Column],
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order`` (ascending, NULLs first for names).

    The ordering should cover every column so that only identical rows tie.
    Keys equal those of ``row_number() OVER (ORDER BY ...)`` without a
    single-partition exchange.  The key column is placed first.
    """
    cols = df.columns
    frozen = _frozen_ranges(df, _asc(order), partitions)
    part, idx = _part_and_index()
    sizes = frozen.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_sf_n"))
    # one row per partition: a bounded table, numbered in a single small window
    offsets = sizes.select(
        _PART, (F.sum("_sf_n").over(Window.orderBy(_PART)) - F.col("_sf_n")).alias("_sf_off"))
    keyed = (frozen.withColumn(_PART, part)
             .join(F.broadcast(offsets), _PART)
             .withColumn(name, (F.col("_sf_off") + idx + 1).cast("bigint")))
    return keyed.select(name, *cols)


assign_surrogate_key = assign_dense_key


def global_running_sum(df: DataFrame, value: str, order: Sequence[str | Column],
                       name: str, position: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add the running total of ``value`` over a global ``order`` (and
    optionally the 1-based ``position``), without a single-partition window.

    NULL values add nothing.
    """
    cols = df.columns
    frozen = _frozen_ranges(df, _asc(order), partitions)
    part, idx = _part_and_index()
    v = F.coalesce(F.col(value).cast("bigint"), F.lit(0))
    sizes = frozen.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_sf_n"),
                                                  F.sum(v).alias("_sf_s"))
    w_all = Window.orderBy(_PART)
    offsets = sizes.select(
        _PART,
        (F.sum("_sf_n").over(w_all) - F.col("_sf_n")).alias("_sf_off"),
        (F.sum("_sf_s").over(w_all) - F.col("_sf_s")).alias("_sf_soff"))
    # Within one range partition the running sum needs the partition's own
    # order: a window clustered by the partition index (each range partition
    # stays whole and balanced).
    w_local = (Window.partitionBy(_PART).orderBy(_POS)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (frozen.withColumn(_PART, part)
           .join(F.broadcast(offsets), _PART)
           .withColumn(name, F.col("_sf_soff") + F.sum(v).over(w_local)))
    extra = [name]
    if position:
        out = out.withColumn(position, (F.col("_sf_off") + idx + 1).cast("bigint"))
        extra.append(position)
    return out.select(*cols, *extra)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """First ``n`` rows per group in ``order``, numbered 1..n.

    ``row_number() <= n`` is planned with a group limit on both sides of the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def rank_within(df: DataFrame, group: Sequence[str], value: str, name: str,
                tiebreak: Sequence[str] = ()) -> DataFrame:
    """``rank()`` of ``value`` descending (NULLs last) within each group:
    1 + the number of rows of the group with a strictly higher value, so
    ties share a rank.

    Computed from global positions (see :func:`assign_dense_key`) and two
    aggregates instead of one window per group, so a group holding most of
    the rows is still spread over many tasks.  NULL groups form one group.
    """
    order = ([F.col(g).asc_nulls_first() for g in group] + [F.col(value).desc_nulls_last()]
             + [F.col(t).asc_nulls_first() for t in tiebreak])
    pos = assign_dense_key(df, "_sf_rpos", order)
    g_first = pos.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group]).agg(
        F.min("_sf_rpos").alias("_sf_g0"))
    v_first = pos.groupBy(*[F.col(g).alias(f"_v_{g}") for g in group],
                          F.col(value).alias("_v_value")).agg(F.min("_sf_rpos").alias("_sf_v0"))
    out = pos.join(g_first, [pos[g].eqNullSafe(g_first[f"_g_{g}"]) for g in group])
    out = out.join(v_first, [out[g].eqNullSafe(v_first[f"_v_{g}"]) for g in group]
                   + [out[value].eqNullSafe(v_first["_v_value"])])
    return out.select(*df.columns, (F.col("_sf_v0") - F.col("_sf_g0") + 1).cast("int").alias(name))
