"""Mix the documents of several sources to target weights, in words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import WORD, text_or_empty
from starforge.operators.windows import assign_dense_key
from starforge.session import checkpoint_dir


def _fill(size: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``spare`` documents of each size to take for the largest sum up to
    ``budget``: bounded-knapsack dynamic programming."""
    # by_item[s]: the item that first reached the sum s; items are bundles of 1, 2, 4, ... documents.
    by_item, items = np.full(budget + 1, -1, dtype=np.int64), []
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    for i in range(len(size))[::-1]:
        rest, bundle = min(int(spare[i]), budget // int(size[i])), 1
        while rest > 0 and not reached[budget]:
            n = min(bundle, rest)
            words = n * int(size[i])
            new = np.zeros_like(reached)
            new[words:] = reached[:budget + 1 - words]
            new &= ~reached
            by_item[new] = len(items)
            items.append((i, n, words))
            reached |= new
            rest, bundle = rest - n, bundle * 2
    take, at = np.zeros(len(size), dtype=np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        i, n, words = items[by_item[at]]
        take[i] += n
        at -= words
    return take


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = 20_000) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    close to ``budget`` as they can without passing it.

    Every length gives the same share of its documents, for all of the budget but the
    words of about eight documents.  Fractions are carried on to the next length, so
    that rare lengths get their turn.  Dynamic programming over the remaining documents
    fits the rest; it looks at most ``exact_words`` far, and a few long documents fill
    what is beyond.  A small budget that cannot be met exactly this way is fitted by
    dynamic programming alone.
    """
    order = np.argsort(-lengths, kind="stable")
    size, count = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    total = int((size * count).sum())
    budget = min(int(budget), total)
    shared = max(budget - 8 * total // max(int(count.sum()), 1), 0)
    up_to = [int(c) * shared // max(total, 1) for c in np.cumsum(count)]
    take = np.minimum(np.diff(np.array([0, *up_to], dtype=np.int64)), count)
    left = budget - int((take * size).sum())
    for i in np.flatnonzero(take) if left < 0 else ():
        back = min(int(take[i]), -(left // int(size[i])))
        take[i], left = take[i] - back, left + back * int(size[i])
        if left >= 0:
            break
    for i, length in enumerate(size) if left > exact_words else ():
        more = min(int(count[i] - take[i]), max(left - exact_words, 0) // int(length))
        take[i], left = take[i] + more, left - more * int(length)
    take = take + _fill(size, count - take, left)
    if int((take * size).sum()) < budget <= exact_words:
        take = _fill(size, count, budget)
    result = np.empty_like(take)
    result[order] = take
    return result


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    budget = int(round(rows["budget"].iloc[0]))
    rows["picked"] = fit_budget(rows["size"].to_numpy(), rows["documents"].to_numpy(), budget)
    return rows[["place", "size", "picked"]]


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` of all words.  No target passes ``max_repeats`` times
    its source; what is over goes to the other sources by weight.
    """
    placed = assign_dense_key(sizes, "place", [F.col("source").asc_nulls_last()])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = placed.withColumn("weight", turn[((F.col("place") - 1) % len(weights)).cast("int")]).checkpoint()
    most = F.col("source_size") * float(max_repeats)
    words = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("weight") * per_weight >= most
        row = weighed.agg(F.count(F.when(full, 1)), F.sum(F.when(full, most)),
                          F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, per_weight = row[0], (total_share * words - (row[1] or 0.0)) / row[2]
    return weighed.withColumn("target", F.least(most, F.col("weight") * per_weight))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often each document enters a mix with the given source weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    input row: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of the
    source and ``taken``, the words that the mix takes (a multiple of the size,
    at most ``max_repeats`` times).

    Whole repeats of a source come first.  For the rest of its target, documents
    are counted by exact length, a knapsack decides how many of each length to
    take, and a seeded hash of the id decides which ones.  The positions of the
    documents of a length come from one distributed sort, so a source or length
    with most of the rows is spread over many tasks.

    Null and empty texts have size 0 and are not taken.  Null is a source of its
    own.  Reruns agree; rows that repeat an id and length are interchangeable.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size"))
    sized = sized.checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, total_share, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("repeats", repeats)
               .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
               .withColumnRenamed("source", "of_source").checkpoint())

    same: Column = F.col("source").eqNullSafe(F.col("of_source"))
    lengths = sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    picked = (lengths.join(targets.select("of_source", "place", "budget"), same)
              .select("place", "size", "documents", "budget")
              .groupBy("place").applyInPandas(_fit_source, "place long, size long, picked long")
              .select(F.col("place").alias("p_place"), F.col("size").alias("p_size"), "picked"))

    ordered = assign_dense_key(
        sized.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))), "position",
        [F.col("source").asc_nulls_first(), "size", "draw", "doc_id"]).checkpoint()
    starts = (ordered.groupBy(F.col("source").alias("l_source"), F.col("size").alias("l_size"))
              .agg(F.min("position").alias("start")))
    cuts = (starts.join(targets, F.col("l_source").eqNullSafe(F.col("of_source")))
            .join(picked, (F.col("place") == F.col("p_place")) & (F.col("l_size") == F.col("p_size")), "left"))
    extra = F.when(F.col("position") < F.col("start") + F.coalesce("picked", F.lit(0)), 1).otherwise(0)
    return (ordered.join(cuts, F.col("source").eqNullSafe(F.col("l_source")) & (F.col("size") == F.col("l_size")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("repeats") + extra)).cast("long").alias("taken")))
