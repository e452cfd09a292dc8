"""SentencePiece encoding and decoding of texts, many words at a time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.pieces import PieceTable, Vocabulary, marked, split_words, written

REMEMBERED_LETTERS = 4_000_000
LONG_WORD = 256
LETTERS_AT_ONCE = 100_000
DOCUMENTS_AT_ONCE = 1024


def cut_words(letters: str, n: int, table: PieceTable) -> np.ndarray:
    """Piece ids of ``n`` words of equal length, one row each, filled up with -1.

    Viterbi over character positions: all words advance together, substring
    hashes are looked up among the sorted piece hashes, and the best way to each
    position is kept as a back pointer.  On a tie the longer last piece wins.
    """
    v, length = table.v, len(letters) // n
    codes = np.frombuffer(letters.encode("utf-32-le"), dtype=np.uint32).reshape(n, length).astype(np.uint64)
    hashes = table.prefix_hashes(codes)
    last = np.full((n, length + 1), -1, dtype=np.int64)
    best = np.full((n, length + 1), -np.inf)
    best[:, 0] = 0.0
    start_of = np.zeros((n, length + 1), dtype=np.int64)
    rows = np.arange(n)
    for end in range(1, length + 1):
        first = max(end - table.longest, 0)
        row, start, piece = table.hits(hashes[:, end:end + 1] - hashes[:, first:end] * table.powers[end - first:0:-1])
        start += first
        alone = np.ones(n, dtype=bool)
        alone[row[start == end - 1]] = False
        other = np.flatnonzero(alone)
        row, start = np.concatenate([row, other]), np.concatenate([start, np.full(len(other), end - 1)])
        piece = np.concatenate([piece, np.full(len(other), v.unknown)])
        gain = best[row, start]
        if v.merges:
            inner = np.flatnonzero((start > 0) & (gain == 0))
            fits = table.may_follow(last[row[inner], start[inner]], piece[inner])
            gain[inner[~fits]] = -np.inf
        else:
            gain += v.scores[piece]
        score = np.full((n, end - first), -np.inf)
        ids = np.zeros((n, end - first), dtype=np.int64)
        score[row, start - first], ids[row, start - first] = gain, piece
        k = score.argmax(axis=1)
        best[:, end], last[:, end], start_of[:, end] = score[rows, k], ids[rows, k], k + first
    if not np.isfinite(best[:, length]).all():
        raise ValueError("a word cannot be built from the merges of this vocabulary")
    steps, at = [], np.full(n, length)
    while at.any():
        steps.append(np.where(at > 0, last[rows, at], -1))
        at = start_of[rows, at]
    return np.stack(steps[::-1], axis=1)


def cut_long_word(letters: str, table: PieceTable) -> np.ndarray:
    """What :func:`cut_words` gives for one word, for a word too long to share its steps
    with others.

    Here the pieces of a whole stretch, and which of them may stand side by side, are
    looked up at once; only the way through them is followed letter by letter.
    """
    v, length, reach = table.v, len(letters), table.longest
    codes = np.frombuffer(letters.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    last, start_of, best = [-1] * (length + 1), [0] * (length + 1), [0.0] + [-np.inf] * length
    for low in range(0, length, LETTERS_AT_ONCE):
        high, before = min(low + LETTERS_AT_ONCE, length), max(low - reach, 0)
        start, end, piece = table.pieces_in(codes[before:high + reach])
        start, end = start + before, end + before
        if not v.merges:
            here = np.flatnonzero((end > low) & (end <= high))
            here = here[np.argsort(end[here], kind="stable")]
            for s, e, i, score in zip(*(x.tolist() for x in (start[here], end[here], piece[here], v.scores[piece[here]]))):
                if best[s] + score > best[e]:
                    best[e], last[e], start_of[e] = best[s] + score, i, s
            continue
        if low == 0:
            for e, i in zip(end[start == 0].tolist(), piece[start == 0].tolist()):
                last[e] = i
        first = np.flatnonzero((end >= max(low, 1)) & (end < high))
        first = first[np.argsort(end[first], kind="stable")]
        begin, stop = np.searchsorted(start, end[first]), np.searchsorted(start, end[first], side="right")
        sizes = stop - begin
        second = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        first = np.repeat(first, sizes)
        fits = table.may_follow(piece[first], piece[second])
        first, second = first[fits], second[fits]
        for s, a, i, e in zip(*(x.tolist() for x in (start[second], piece[first], piece[second], end[second]))):
            if last[s] == a:
                last[e], start_of[e] = i, s
    if last[length] < 0:
        raise ValueError("a word cannot be built from the merges of this vocabulary")
    out, at = [], length
    while at:
        out.append(last[at])
        at = start_of[at]
    return np.array([out[::-1]])


class Encoder:
    """Encodes texts; remembers the ids of words up to a bounded number of letters."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.table = vocabulary, PieceTable(vocabulary)
        self.as_bytes, self.known, self.letters = vocabulary.as_bytes(), {}, 0

    def _learn(self, words: set[str]) -> None:
        alike = defaultdict(list)
        for word in words:
            alike[len(word), word[:1] == "\n"].append(word)
        for (length, line), group in alike.items():
            step = max(200_000 // (length + 1), 1) if length < LONG_WORD else 1
            for at in range(0, len(group), step):
                some = group[at:at + step]
                letters = "".join(some) if line else " " + " ".join(some)
                cut = (cut_words(marked(letters), len(some), self.table) if length < LONG_WORD
                       else cut_long_word(marked(letters), self.table))
                known = (cut >= 0) & (cut != self.v.unknown).all(axis=1, keepdims=True)
                flat, ends = cut[known].astype(np.int32).tobytes(), (np.cumsum(known.sum(axis=1)) * 4).tolist()
                self.known.update(zip(some, map(flat.__getitem__, map(slice, [0, *ends], ends))))
                for i in np.flatnonzero(~known.any(axis=1)).tolist():
                    self.known[some[i]] = self._with_bytes(written(some[i]), cut[i][cut[i] >= 0].tolist())

    def _with_bytes(self, word: str, ids: list[int]) -> bytes:
        out, at = [], 0
        for i in ids:
            if i == self.v.unknown:
                out += [self.v.bytes_at[b] for b in word[at].encode()]
                at += 1
            else:
                out.append(i)
                at += len(self.v.text[i])
        return np.array(out, dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [split_words(t) for t in texts]
        new = set().union(*words).difference(self.known)
        self.letters += sum(map(len, new))
        if self.letters > REMEMBERED_LETTERS:
            self.known.clear()
            new = set(chain.from_iterable(words))
            self.letters = sum(map(len, new))
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype=np.int32) for w in words]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        return b"".join(map(self.as_bytes.__getitem__, ids)).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` to ``token_ids``: one row per input row with ``doc_id``,
    ``n_tokens``, ``token_ids`` and ``round_trip``, whether decoding the ids gives
    the very same text.

    A space is put before the text, as the model expects, and taken off again by
    decoding.  Characters without a piece become their UTF-8 bytes.  Null and
    empty texts have no tokens.  The vocabulary, of fixed size, goes to every task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = encoder.encode(texts)
                same = [encoder.decode(i) == t for i, t in zip(ids, texts)]
                counts = np.array([len(i) for i in ids], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                flat = np.concatenate(ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(offsets, flat), pa.array(same)],
                    names=["doc_id", "n_tokens", "token_ids", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, token_ids array<int>, round_trip boolean")


def decode_tokens(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Turn ``token_ids`` back into ``text``: ``doc_id`` and ``text``.  Null ids
    give an empty text; ids that do not form whole characters give U+FFFD there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [encoder.decode(ids or []) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")
