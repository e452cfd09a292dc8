"""Removal of passages that occur more than once, to the byte.

Strings of ``length`` bytes are compared through the sorted order of text
suffixes.  No order of the whole corpus is ever built: each string is put in
line at an anchor, its smallest hash of ``GRAM`` neighbouring bytes.  Equal
strings have equal anchors at equal places, so only the surroundings of an
anchor that occurs again have to be sorted together.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import stored, text_or_empty

GRAM = 64
CHUNK = 1 << 20
PAD = 0xFF  # in no UTF-8 text
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Anchors:
    """Finds the anchors of texts."""

    def __init__(self, length: int):
        self.length, self.before = length, length - GRAM
        powers = np.full(CHUNK + 4 * length, _ODD, dtype=np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        powers[1:] = _INVERSE
        self.inverses = np.cumprod(powers, dtype=np.uint64)

    def _part(self, data: np.ndarray) -> np.ndarray:
        """Positions in ``data`` with the smallest hash of any string of ``length`` bytes."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * self.powers[:len(data)], dtype=np.uint64)])
        grams = len(data) - GRAM + 1
        hashes = (sums[GRAM:] - sums[:grams]) * self.inverses[:grams]
        width, count = self.before + 1, len(data) - self.length + 1
        rows = -(-grams // width)
        keys = np.full(rows * width, np.iinfo(np.uint64).max)
        keys[:grams] = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(grams, dtype=np.uint64)
        keys = keys.reshape(rows, width)
        up_to = np.minimum.accumulate(keys, axis=1).reshape(-1)
        from_here = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        least = np.minimum(from_here[:count], up_to[width - 1:width - 1 + count])
        found = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return found[np.concatenate([[True], found[1:] != found[:-1]])]

    def of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions, hashes of the anchors, and hashes of their surroundings."""
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
        last = -1
        for start in range(0, max(len(data) - self.length + 1, 0), CHUNK):
            at = start + self._part(data[start:start + CHUNK + self.length - 1])
            at = at[at > last]  # strings on both sides of a chunk's edge can share an anchor
            last = at.max(initial=last)
            first = max(start - self.before, 0)
            piece = data[first:start + CHUNK + 2 * self.length]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[piece] * self.powers[:len(piece)], dtype=np.uint64)])
            hashed = lambda a, b: (sums[b - first] - sums[a - first]) * self.inverses[a - first]
            low, high = np.maximum(at - self.before, 0), np.minimum(at + self.length, len(data))
            edges = ((at - low) * 4096 + high - at).astype(np.uint64)
            found.append((at, hashed(at, at + GRAM), (hashed(low, high) ^ edges) * _ODD))
        return tuple(np.concatenate(x) for x in zip(*found))


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest of ``values[low:high]`` for each pair; every range has an entry."""
    levels, step = [values], 1
    while 2 * step <= len(values):
        last = levels[-1]
        levels.append(np.minimum(last[:-step], last[step:]))
        step *= 2
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    out = np.empty(len(low), dtype=values.dtype)
    for k in range(len(levels)):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(levels[k][low[here]], levels[k][high[here] - (1 << k)])
    return out


def repeated_columns(columns: Iterator[np.ndarray], n: int, width: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each of ``n`` aligned strings starts a run of
    ``length`` symbols that another one has too; the first is ``width`` if none does.

    ``columns`` gives one symbol of every string per round, the last column first.
    Each round puts that symbol before all suffixes: a stable sort by it turns the
    old order into the new one (the symbols read in that order are the transform's
    next column), and the common prefix of two neighbours grows by one on the least
    prefix that lay between them before.
    """
    order, common = np.arange(n), np.zeros(n, dtype=np.int32)
    first, last = np.full(n, width), np.full(n, -1)
    for column, symbols in zip(range(width - 1, -1, -1), columns):
        transformed = symbols[order]
        moved = np.argsort(transformed, kind="stable")
        sorted_symbols = transformed[moved]
        same = np.flatnonzero((sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] != PAD)) + 1
        grown = np.zeros(n, dtype=np.int32)
        if len(same):
            grown[same] = 1 + _range_minima(common, moved[same - 1] + 1, moved[same] + 1)
        order, common = order[moved], grown
        long = np.flatnonzero(common >= length)
        rows = np.concatenate([order[long], order[long - 1]])
        first[rows] = column
        last[rows] = np.maximum(last[rows], column)
    return first, last


def _sort_surroundings(length: int):
    """Strings of a partition, written column by column to a file of the task."""
    before, width = length - GRAM, 2 * length - GRAM

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = []
        with tempfile.TemporaryFile() as rows, tempfile.TemporaryFile() as by_column:
            for batch in batches:
                block = np.full((len(batch), width), PAD, dtype=np.uint8)
                for i, (text, lead) in enumerate(zip(batch["around"], batch["lead"])):
                    block[i, before - lead:before - lead + len(text)] = np.frombuffer(text, dtype=np.uint8)
                rows.write(block.tobytes())
                places.append(batch[["text_key", "at", "alone"]])
            n = sum(map(len, places))
            if not n:
                return
            rows.flush()
            by_column.truncate(n * width)
            strings = np.memmap(rows, dtype=np.uint8, mode="r", shape=(n, width))
            turned = np.memmap(by_column, dtype=np.uint8, mode="r+", shape=(width, n))
            for start in range(0, n, 8192):
                turned[:, start:start + 8192] = strings[start:start + 8192].T
            first, last = repeated_columns((turned[c] for c in range(width - 1, -1, -1)), n, width, length)
            del strings, turned
        found = pd.concat(places, ignore_index=True)
        found["start"], found["end"] = found["at"] - before + first, found["at"] - before + last + length
        yield found.loc[found["alone"].to_numpy() & (last >= 0), ["text_key", "start", "end"]]
    return run


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start more than once
    anywhere in ``docs``: ``text_key``, ``start``, ``end`` (exclusive).  Ranges of a
    text overlap and may reach over its ends.  ``docs`` has ``text_key`` and ``text``.
    """
    before = length - GRAM

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                found = [anchors.of(np.frombuffer(t.encode(), dtype=np.uint8)) for t in part["text"]]
                at, anchor, around = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "around": around.view(np.int64),
                                    "text_key": np.repeat(part["text_key"].to_numpy(), [len(f[0]) for f in found]),
                                    "at": at})

    found = docs.mapInPandas(find, "anchor long, around long, text_key long, at long").repartition("anchor")
    equal, aligned = Window.partitionBy("anchor", "around"), Window.partitionBy("anchor")
    places = stored(
        found.withColumn("equal", F.count(F.lit(1)).over(equal))
        .withColumn("first", F.min(F.struct("text_key", "at")).over(equal) == F.struct("text_key", "at"))
        .withColumn("aligned", F.count(F.lit(1)).over(aligned)).where("aligned > 1"), "repeated-anchors")

    # Equal surroundings repeat as a whole.  Different ones of an anchor are sorted, one of each kind.
    whole = places.where("equal > 1").select("text_key", (F.col("at") - before).alias("start"),
                                             (F.col("at") + length).alias("end"))
    kinds = (places.where("first and aligned > equal").groupBy("text_key")
             .agg(F.collect_list(F.struct("anchor", "at", (F.col("equal") == 1).alias("alone"))).alias("kinds")))
    lead = F.least(F.col("kind.at"), F.lit(before))
    around = F.substring(F.col("bytes"), (F.col("kind.at") - lead + 1).cast("int"), (lead + length).cast("int"))
    surroundings = (docs.join(kinds, "text_key")
                    .select("text_key", F.col("text").cast("binary").alias("bytes"), F.explode("kinds").alias("kind"))
                    .select("text_key", "kind.*", lead.cast("int").alias("lead"), around.alias("around")))
    partly = surroundings.repartition("anchor").mapInPandas(_sort_surroundings(length), "text_key long, start long, end long")
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts
    elsewhere, in the same or another text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the removed runs as ``start`` and ``end`` in
    bytes) and ``kept``, the other bytes in order.  Strings are judged on the texts
    as given, and each occurrence goes, the first one too.

    Null is an empty text, and shorter texts than ``length`` stay whole.  Rows that
    repeat id and text are copies of each other.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn("text_key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(texts.select("text_key", "text"), length)
    by_text = ranges.groupBy("text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first:first + 500]
                spans, kept, sizes = [], [], []
                for text, starts, ends in zip(part["text"], part["starts"], part["ends"]):
                    raw = text.encode()
                    runs: list[list[int]] = []
                    for start, end in sorted(zip(starts, ends)) if starts is not None else ():
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], min(end, len(raw)))
                        else:
                            runs.append([max(start, 0), min(end, len(raw))])
                    edges = [0, *(x for run in runs for x in run), len(raw)]
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    spans.append([{"start": a, "end": b} for a, b in runs])
                    sizes.append(len(raw))
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": sizes, "spans": spans, "kept": kept})

    return (texts.join(by_text, "text_key", "left").select("doc_id", "text", "starts", "ends")
            .mapInPandas(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))
