"""Stretches of a text in which a phrase repeats over and over, found and collapsed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_REPEATS = 4
MIN_WORDS = 6
SHORT_PERIODS = 8
WORDS_AT_ONCE = 1 << 20


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])


def _minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the least of some ``width`` positions in a row."""
    edge = np.zeros(width - 1, dtype=np.uint64)
    highest = ~_window_minima(~np.concatenate([edge, _window_minima(grams, width), edge]), width)
    return np.flatnonzero(highest == grams)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are the same in both."""
    at, step, most = 0, 64, min(len(a), len(b))
    while at < most:
        end = min(at + step, most)
        differs = np.flatnonzero(a[at:end] != b[at:end])
        if len(differs):
            return at + int(differs[0])
        at, step = end, step * 2
    return most


def _lag_scan(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of one short ``period``: every word is compared with the one a period before."""
    same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    length = edges[:, 1] - edges[:, 0] + period
    return np.stack([edges[:, 0], length, np.full(len(edges), period)], axis=1)[length >= MIN_REPEATS * period]


def _seeded_runs(words: np.ndarray, grams: np.ndarray, scale: int) -> list[tuple[int, int, int]]:
    """Runs with a period from ``scale`` to twice that.

    ``grams`` names the words of ``2 * scale`` places from each position on.  Inside
    such a run equal ones are whole periods apart, and the minimizers of windows of
    ``scale`` positions repeat with the period, so that neighbours of equal value are
    one period apart.  Each such pair is a seed, extended as far as the words agree.
    """
    at = _minimizers(grams, scale)
    at = at[np.argsort(grams[at], kind="stable")]
    apart = np.diff(at)
    seeds = np.flatnonzero((grams[at[1:]] == grams[at[:-1]]) & (apart >= scale) & (apart < 2 * scale))
    runs, known = [], {}
    for start, period in sorted(zip(at[seeds].tolist(), apart[seeds].tolist())):
        if start < known.get(period, 0):
            continue
        after = _agreeing(words[start:], words[start + period:])
        before = _agreeing(words[:start][::-1], words[:start + period][::-1])
        known[period] = start + after
        if before + after + period >= MIN_REPEATS * period:
            runs.append((start - before, before + after + period, period))
    return runs


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of the texts in ``words`` as rows of start, length and smallest period,
    by start, then period.

    ``words`` holds a whole number of at least 0 for each word.  The texts stand one
    after the other, longest first, with ``lengths`` words each and a number of their
    own below 0 behind each, which no run can pass.
    """
    found = [_lag_scan(words, period) for period in range(1, SHORT_PERIODS)]
    ends = np.cumsum(lengths + 1)
    grams, wide, scale = _mixed(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1, SHORT_PERIODS
    while (long_enough := int((lengths >= MIN_REPEATS * scale).sum())):
        words = words[:ends[long_enough - 1]]
        while wide < 2 * scale:
            pairs = len(words) - 2 * wide + 1
            grams = _mixed(grams[:pairs] * np.uint64(0x94D049BB133111EB) + grams[wide:wide + pairs])
            wide *= 2
        grams = grams[:len(words) - wide + 1]
        found.append(np.array(_seeded_runs(words, grams, scale), dtype=np.int64).reshape(-1, 3))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= MIN_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch found under several periods has the smallest; the others are its multiples.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    flat = np.empty(int(lengths.sum()), dtype=object)
    flat[:] = [word for i in order for word in texts[i]]
    words = np.empty(len(flat) + len(order), dtype=np.int64)
    is_end = np.zeros(len(words), dtype=bool)
    is_end[starts + lengths] = True
    words[~is_end] = pd.factorize(flat)[0]
    words[is_end] = -1 - np.arange(len(order))

    runs = find_runs(words, lengths)
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    drop = np.cumsum(drop) > 0
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(order) + 1))
    rows = []
    for n, i in enumerate(order):
        own, kept = runs[bounds[n]:bounds[n + 1]], texts[i]
        if len(own):
            gone = drop[starts[n]:starts[n] + lengths[n]]
            kept = [word for word, out in zip(kept, gone.tolist()) if not out]
        rows.append((ids[i], len(texts[i]), [{"start": s - int(starts[n]), "length": l, "period": p}
                                             for s, l, p in own.tolist()], b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole ``text`` and leave one period of each.

    A run is a stretch of words that repeats its first ``period`` words at least four
    times in all, is at least six words long and cannot be extended.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length``
    and smallest ``period``, in words, by start and period) and ``collapsed``, the
    words outside of runs and the first period of each run, joined by single spaces.

    Words are split at ASCII white space.  Null and empty texts have no words.  Texts
    are put together up to about a million words; a longer one is searched alone, with
    memory in proportion to its length.  Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids.append(None if pd.isna(doc_id) else doc_id)
                texts.append((text or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield _collapsed(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield _collapsed(ids, texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
