"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang each larger neighbour of a node on the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("node").alias("next"), F.col("next").alias("node")))
    smallest = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    return (both.join(smallest, "node").where(F.col("next") > F.col("node"))
            .select(F.col("next").alias("node"), F.col("least").alias("next")).distinct())


def _below_smallest(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("next").alias("least"))
    others = (links.join(smallest, "node").where(F.col("next") > F.col("least"))
              .select(F.col("next").alias("node"), F.col("least").alias("next")))
    return others.unionByName(smallest.select("node", F.col("least").alias("next"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Nodes that any chain of links connects: ``node`` and ``component``, the
    smallest node that it reaches.

    Only nodes with a link to another node are returned; links with a null end
    are ignored.  Two kinds of star are built in turn until nothing changes.
    Each turn shortens chains by a factor, so even a graph that is one long chain
    needs few turns.  Every turn is an aggregation and a join on nodes and is
    frozen by a checkpoint.
    """
    checkpoint_dir(links.sparkSession)
    state, before = (links.where(F.col(left) != F.col(right))
                     .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("next"))
                     .distinct().checkpoint()), None
    while True:
        state = _below_smallest(_to_smallest(state)).checkpoint()
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "next").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("next").alias("node")).distinct()
    return (state.select("node", F.col("next").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
