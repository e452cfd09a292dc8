"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int,
                  low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a block for one query by MaxScore: ids and scores.

    A term is a component of the query; its posting gives every vector a
    non-negative impact (distance from the component's worst value in the
    block), bounded by ``high - low``.  The terms whose bounds together cannot
    reach the k-th best score known are non-essential: they are probed one by
    one, and only for vectors that can still get in.
    """
    worst = np.where(query >= 0, low, high)
    base = int(query @ worst)
    bounds = np.abs(query) * (high - low)
    terms = np.argsort(bounds, kind="stable")
    if len(ids) > k:
        lead = terms[-max(len(terms) // 8, 1):]
        guess = vectors[:, lead] @ query[lead]
        seeds = np.argpartition(-guess, k)[:k + 1]
        seeds = seeds[ids[seeds] != query_id][:k]
        floor = int((vectors[seeds] @ query).min()) - base if len(seeds) == k else -1
    else:
        floor = -1
    reach = np.cumsum(bounds[terms])
    optional = int(np.searchsorted(reach, floor, side="left")) if floor > 0 else 0
    essential, rest = terms[optional:], terms[:optional]

    part = (vectors[:, essential] - worst[essential]) @ query[essential]
    alive = np.flatnonzero((part + (reach[optional - 1] if optional else 0) >= floor) & (ids != query_id))
    part = part[alive]
    for n in range(len(rest) - 1, -1, -1):
        term = rest[n]
        part = part + (vectors[alive, term] - worst[term]) * query[term]
        if n % 4 == 0:
            able = part + (reach[n - 1] if n else 0) >= floor
            alive, part = alive[able], part[able]
    top = np.lexsort((ids[alive], -part))[:k]
    return ids[alive][top], part[top] + base


def _search(k: int):
    def blocks(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            width = max(queries["vector"].map(len).max(), rows["vector"].map(len).max())
            wanted, vectors = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
            ids, low, high = rows["vec_id"].to_numpy(), vectors.min(axis=0), vectors.max(axis=0)
            for query_id, query in zip(queries["vec_id"], wanted):
                best, scores = best_in_block(ids, vectors, query_id, query, k, low, high)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(best)
                found["score"].append(scores)
        return pd.DataFrame({c: np.concatenate(v) if v else np.empty(0, np.int64) for c, v in found.items()})
    return blocks


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in whole steps of 1/1024, without vectors that
    are null or hold a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
            .where(F.col("vec_id").isNotNull() & F.col("e").isNotNull() & F.forall("e", finite))
            .select("vec_id", F.transform("e", lambda x: F.floor(x * SCALE)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 8192,
          block_queries: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Both inputs hold ``vec_id`` and ``vector`` (whole numbers; a shorter vector
    is filled with zeros).  A query does not find its own ``vec_id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer candidates gets them all.

    Queries and vectors are dealt into blocks of bounded size.  Each pair of
    blocks is searched in one task (see :func:`best_in_block`) and sends ``k``
    rows per query to the merge, so neither side is ever broadcast.  Scores are
    64-bit, for components up to about 2**24 steps.
    """
    rows = max(-(-vectors.count() // block_rows), 1)
    columns = max(-(-queries.count() // block_queries), 1)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("col", block(columns)).withColumn("row", every(rows))
    right = vectors.withColumn("row", block(rows)).withColumn("col", every(columns))
    found = (left.groupBy("row", "col").cogroup(right.groupBy("row", "col"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
