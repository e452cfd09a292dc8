"""Near copies: documents whose sets of word shingles are much alike."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import row_key, small_batches, stored
from starforge.operators.components import connected_components
from starforge.session import checkpoint_dir

SKETCH_BITS = 20
_SKETCH_PARTS = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[[9, 10, 11, 12, 13, 32]] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, in which A-Z
    count as a-z; a text with fewer words is one run."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    letters = _LETTERS[data]
    inside = letters != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    letters = letters[starts[0]:]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(letters)) - np.repeat(starts - starts[0], lengths)
    weights = _mixed(np.cumprod(np.full(lengths.max(), _ODD)))
    hashed = _mixed(np.add.reduceat(letters * weights[place], starts - starts[0]))
    runs = max(len(hashed) - words + 1, 1)
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(min(words, len(hashed))):
        total = total * _ODD + hashed[k:k + runs]
    return np.unique(_mixed(total))


def _set_id(hashes: np.ndarray) -> int:
    """One 64-bit name for a set of hashes."""
    return int(_mixed(np.array([_mixed(hashes).sum() + np.uint64(len(hashes))])).view(np.int64)[0])


def _each(function: Callable[[pd.DataFrame], Iterator[pd.DataFrame]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                yield from function(batch.iloc[at:at + 512])
    return run


def _sketch(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold shingles of each bucket, over all documents.  Each
    task sends one array of fixed size; they are added up in two steps."""
    size = (1 << SKETCH_BITS) // _SKETCH_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingle_set(text, words) >> np.uint64(64 - SKETCH_BITS), 1)
        if counts.any():
            yield pd.DataFrame({"part": range(_SKETCH_PARTS), "slice": np.random.default_rng().integers(64),
                                "counts": [c.tobytes() for c in counts.reshape(_SKETCH_PARTS, size)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype=np.int64) for c in rows["counts"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})

    rows = (docs.select("text").mapInPandas(count, "part int, slice int, counts binary")
            .groupBy("part", "slice").applyInPandas(add, "part int, counts binary")
            .groupBy("part").applyInPandas(add, "part int, counts binary"))
    with small_batches(docs.sparkSession):
        rows = rows.collect()
    out = np.zeros((_SKETCH_PARTS, size), dtype=np.int64)
    for part, counts in rows:
        out[part] = np.frombuffer(counts, dtype=np.int64)
    return np.minimum(out.reshape(-1), 2**31 - 1).astype(np.int32)


def _overlap_needed(a: Column, b: Column, percent: int) -> Column:
    """Shared shingles that two sets of these sizes need to be linked."""
    return F.ceil((a + b) * percent / (100 + percent))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose sets are alike enough, compared in full."""
    def compare(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        alike, last, left = [], None, None
        for name, a, b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if name != last:
                last, left = name, shingle_set(a, words)
            right = shingle_set(b, words)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            alike.append(100 * shared >= percent * (len(left) + len(right) - shared))
        yield batch.loc[alike, ["a", "b"]]

    named = lambda side: texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}"))
    return (pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInPandas(_each(compare), "a long, b long"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent``
    or more: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  ``docs`` needs ``doc_id`` (a number) and ``text``.  ``row_key``
    names the row (see ``common.row_key``), and ``kept`` marks the one of each
    component that has the smallest id.

    Prefix filter: with all shingles in one order, rare ones first, two sets that
    are alike enough share a shingle among the first quarter of each.  Documents
    with equal sets are one member, and members with an equal prefix and size one
    group, which enters the candidate search once.

    Large families of near copies are joined first, by comparing each member with
    one hub per shared minimum, its least changed member.  The full search then pairs only groups that are
    not connected yet and share a shingle early enough to have all others that they
    need, expands them to members and compares those in full.  No pair is left out but those
    already connected, so the components are exact.

    Null, empty and blank texts have no shingles and link with nothing.  Rows that
    repeat an id are documents of their own with the same id.  A null id counts as
    larger than any other.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row_key", row_key())
    common = _sketch(docs, words)

    def prefix(hashes: np.ndarray) -> np.ndarray:
        keep = len(hashes) - -(-percent * len(hashes) // 100) + 1
        order = np.lexsort((hashes, common[hashes >> np.uint64(64 - SKETCH_BITS)]))
        return hashes[order[:keep]]

    def describe(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = []
        for text in batch["text"]:
            hashes = shingle_set(text, words)
            if len(hashes):
                rows.append((len(hashes), _set_id(hashes), _set_id(prefix(hashes)) ^ len(hashes),
                             int(hashes[:1].view(np.int64)[0]), int(_mixed(hashes).min().astype(np.int64))))
            else:
                rows.append((0, 0, 0, 0, 0))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "group_id", "least", "other_least"], dtype=np.int64)
        for column in ("doc_id", "no_id", "row_key"):
            out[column] = batch[column].array
        yield out

    def prefixes(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sets = [s for s in (shingle_set(t, words) for t in batch["text"]) if len(s)]
        first = [prefix(s) for s in sets]
        if sets:
            yield pd.DataFrame({"group_id": [_set_id(p) ^ len(s) for p, s in zip(first, sets)],
                                "size": [len(s) for s in sets], "shingles": [p.view(np.int64) for p in first]})

    # A column of numbers with nulls would reach pandas as floats, which round large ids.
    whole_ids = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"),
                            "row_key", "text")
    described = stored(
        whole_ids.mapInPandas(_each(describe), "n_shingles long, set_id long, group_id long, least long, "
                                               "other_least long, doc_id long, no_id boolean, row_key long")
        .withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))), "shingle-sets")
    members = stored(described.where("n_shingles > 0").groupBy("set_id", "group_id", "least", "other_least")
                     .agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("size")), "members")
    # Copies become one row here, before all postings of a shingle meet in one task.
    found = (docs.mapInPandas(_each(prefixes), "group_id long, size int, shingles array<long>").distinct()
             .select("group_id", "size", F.posexplode("shingles").alias("place", "shingle")))
    same = Window.partitionBy("shingle")
    shared = (found.withColumn("low", F.min("group_id").over(same)).withColumn("high", F.max("group_id").over(same))
              .where("low < high").select("shingle", "group_id", "size", "place"))
    index = stored(shared, "shared-shingles")

    mixed = members.groupBy("group_id").count().where("count > 1").select("group_id")
    wanted = members.join(index.select("group_id").unionByName(mixed).distinct(), "group_id", "left_semi")
    texts = docs.join(wanted.select("row_key", "set_id"), "row_key").select("set_id", "text")
    # Each set is named by one row, so only rows that repeat both id and text can bring it twice.
    repeated = described.groupBy("row_key").count().where("count > 1").take(1)
    texts = stored(texts.dropDuplicates(["set_id"]) if repeated else texts, "candidate-texts")

    # A family's least changed member has the fewest shingles of its own, so most of its prefix is shared.
    shared_by = index.groupBy("group_id").agg(F.count(F.lit(1)).alias("shared"))
    keyed = (wanted.join(shared_by, "group_id", "left")
             .withColumn("central", F.coalesce("shared", F.lit(0)) / F.col("size"))
             .select("set_id", "central", F.explode(F.array("least", "other_least", "group_id")).alias("key")))
    hubs = keyed.groupBy("key").agg(F.max(F.struct("central", "set_id"))["set_id"].alias("a"))
    near_hub = (keyed.join(hubs, "key").where("a != set_id").select("a", F.col("set_id").alias("b")).distinct())
    links = stored(_verified(near_hub, texts, words, percent), "links")
    joined = connected_components(links, "a", "b")

    placed = (wanted.join(joined, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "group_id", "size", F.coalesce("component", "set_id").alias("part")))
    placed = stored(placed, "placed-members")
    parts = placed.select("group_id", "part").distinct()
    side = lambda df, name: df.select([F.col(c).alias(c if c == "shingle" else f"{c}_{name}") for c in df.columns])
    postings_by_part = index.join(parts, "group_id")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    needed = _overlap_needed(size_a, size_b, percent)
    # The first shingle that two alike sets share stands early enough in both to leave room for the others.
    pairs = (side(postings_by_part, "a").join(side(postings_by_part, "b"), "shingle")
             .where((F.col("group_id_a") < F.col("group_id_b")) & (F.col("part_a") != F.col("part_b"))
                    & (F.col("place_a") <= size_a - needed) & (F.col("place_b") <= size_b - needed))
             .select("group_id_a", "part_a", "group_id_b", "part_b").distinct())
    inside = (side(parts, "a").join(side(parts, "b"), F.col("group_id_a") == F.col("group_id_b"))
              .where("part_a < part_b").select("group_id_a", "part_a", "group_id_b", "part_b"))
    member = lambda name: placed.select(F.col("group_id").alias(f"group_id_{name}"), F.col("part").alias(f"part_{name}"),
                                        F.col("set_id").alias(name))
    expanded = (pairs.unionByName(inside).join(member("a"), ["group_id_a", "part_a"])
                .join(member("b"), ["group_id_b", "part_b"]).select("a", "b").distinct())
    more = _verified(expanded, texts, words, percent)
    final = connected_components(links.unionByName(more), "a", "b")

    of_set = described.join(final, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "no_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("part"))
    of_set = stored(of_set, "components")
    smallest = (of_set.where("part is not null").groupBy("part")
                .agg(F.min(F.struct("no_id", "doc_id", "row_key")).alias("smallest")))
    return of_set.join(smallest, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest.doc_id", "doc_id").alias("component_id"), "row_key",
        F.coalesce(F.col("row_key") == F.col("smallest.row_key"), F.lit(True)).alias("kept"))
