"""The vocabulary of a SentencePiece model, and which pieces may follow which.

A unigram model cuts a word where the sum of its pieces' scores is largest.  A
merge model (BPE) joins neighbouring pieces, best score first.  Its result can
still be found left to right: two pieces may stand side by side exactly if no
merge would have crossed the border between them while they were being built.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import numpy as np
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"  # stands for a space inside pieces
UNIGRAM, MERGES = 1, 2
ORDINARY, SINGLE_BYTE = (1, 4), 6
NEVER = np.int64(2**62)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_COST = 10.0


def default_model(folder: str | None = None) -> str:
    """The merge model of the tokenizer folder (``TOKENIZER_DIR`` if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Vocabulary:
    """Arrays by piece id.  The last slot, ``unknown``, is any character without
    a piece; it is written as its UTF-8 bytes."""

    text: list[str]
    scores: np.ndarray
    usable: np.ndarray
    merges: bool
    bytes_at: list[int]
    made: np.ndarray = field(default=None)   # when a merge makes the piece; 0: a character
    left: np.ndarray = field(default=None)   # the two pieces of that merge
    right: np.ndarray = field(default=None)

    @property
    def unknown(self) -> int:
        return len(self.text)

    @property
    def ids(self) -> dict[str, int]:
        return {self.text[i]: int(i) for i in np.flatnonzero(self.usable)}

    def as_bytes(self) -> list[bytes]:
        """What each piece decodes to."""
        out = [t.replace(MARK, " ").encode() if u else b"" for t, u in zip(self.text, self.usable)]
        for value, i in enumerate(self.bytes_at):
            out[i] = bytes([value])
        return out


_SPACED_OUT = re.compile(r" ( *[^ \n]*)|(\n[^ \n]*)")


def split_words(text: str) -> list[str]:
    """Cut a text, with a space before it, where no piece reaches over.

    A word stands for a space and itself, and one that begins with a line end
    for itself alone (see :func:`written`).
    """
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [spaced or line for spaced, line in _SPACED_OUT.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


def written(word: str) -> str:
    """The characters that a word of :func:`split_words` stands for."""
    return word if word.startswith("\n") else " " + word


def marked(text: str) -> str:
    """Written words in the letters of the pieces.  A mark that the text itself
    holds is no space; it has no piece of its own."""
    return text.replace(MARK, "\0").replace(" ", MARK)


def _merge(symbols: list[int], text: list[str], ids: dict[str, int], scores: np.ndarray) -> tuple[list[int], tuple]:
    """Join neighbours, best score first and leftmost on a tie; also the last two joined."""
    last = (-1, -1)
    while len(symbols) > 1:
        joined = [ids.get(text[a] + text[b], -1) for a, b in zip(symbols, symbols[1:])]
        at = max((k for k, j in enumerate(joined) if j >= 0), key=lambda k: (scores[joined[k]], -k), default=None)
        if at is None:
            break
        last = (symbols[at], symbols[at + 1])
        symbols = [*symbols[:at], joined[at], *symbols[at + 2:]]
    return symbols, last


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    text = [p.piece for p in model.pieces]
    usable = np.array([p.type in ORDINARY for p in model.pieces])
    scores = np.array([p.score for p in model.pieces], dtype=np.float64)
    byte_pieces = [i for i, p in enumerate(model.pieces) if p.type == SINGLE_BYTE]
    if len(byte_pieces) != 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    if any("\n" in t or MARK in t.lstrip(MARK) for t, u in zip(text, usable) if u):
        raise ValueError(f"{path} has pieces that reach over words")
    unknown = scores[usable].min() - _UNKNOWN_COST
    v = Vocabulary(text, np.append(scores, unknown), usable, model.trainer_spec.model_type == MERGES, byte_pieces)
    if v.merges:
        ids = v.ids
        _, order = np.unique(-scores, return_inverse=True)
        v.made = np.append(order + 1, 0).astype(np.int64)
        v.left = v.right = np.full(len(text) + 1, -1)
        v.right = v.right.copy()
        for piece, i in ids.items():
            if len(piece) == 1:
                v.made[i] = 0
            elif all(c in ids for c in piece):
                whole, v_last = _merge([ids[c] for c in piece], text, ids, scores)
                v.left[i], v.right[i] = v_last
                v.usable[i] = whole == [i]
            else:
                v.usable[i] = False
    return v


class PieceTable:
    """Pieces found by the hash of a substring, for many substrings at once."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.longest = max(len(t) for t in v.ids)
        self.powers = np.cumprod(np.full(self.longest * 2 + 1, _BASE), dtype=np.uint64)
        self.powers = np.concatenate([[np.uint64(1)], self.powers])
        self.length = np.array([min(len(t), self.longest) for t in v.text] + [1])
        self.hashes = np.array([self._hash(t) if u else 0 for t, u in zip(v.text, v.usable)] + [1], dtype=np.uint64)
        found = np.flatnonzero(v.usable)
        order = np.argsort(self.hashes[found], kind="stable")
        self.keys, self.owners = self.hashes[found][order], found[order]
        self.seen = np.zeros(1 << 20, dtype=bool)  # leading bits of the keys, to pass over most misses
        self.seen[self.keys >> np.uint64(44)] = True
        self.pairs = np.full(1 << 20, -1, dtype=np.int64)  # pairs asked for lately, with the answer in the last bit

    def _hash(self, text: str) -> np.uint64:
        return self.prefix_hashes(np.array([[ord(c) for c in text]], dtype=np.uint64))[0, -1]

    @staticmethod
    def prefix_hashes(codes: np.ndarray) -> np.ndarray:
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(7)
        return out

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the hashes are those of pieces, one index for each dimension, and which pieces."""
        likely = np.nonzero(self.seen[hashes >> np.uint64(44)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return *(i[found] for i in likely), self.owners[at[found]]

    def pieces_in(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces within a row of characters, by start: where each starts, where it ends, which it is."""
        window, found = np.zeros(len(codes) + 1, dtype=np.uint64), []
        for size in range(1, min(self.longest, len(codes)) + 1):
            window = window[:-1] * _BASE + codes[size - 1:] + np.uint64(7)
            start, piece = self.hits(window)
            found.append((start, start + size, piece))
            if size == 1:
                other = np.setdiff1d(np.arange(len(codes)), start)
                found.append((other, other + 1, np.full(len(other), self.v.unknown)))
        start, end, piece = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], piece[order]

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each ``first`` and ``second`` side by side."""
        pair = (first * len(self.hashes) + second) * 2
        slot = (pair.astype(np.uint64) * _BASE) >> np.uint64(44)
        answer = self.pairs[slot]
        new = np.flatnonzero(answer >> 1 != pair >> 1)
        if len(new):
            answer[new] = pair[new] + self._side_by_side(first[new], second[new])
            self.pairs[slot[new]] = answer[new]
        return (answer & 1).astype(bool)

    def _side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merges of both pieces are undone, latest first.  At each step the
        pieces at the border must have had no better merge with each other than
        the one undone."""
        v, ok, live, limit = self.v, np.ones(len(a), dtype=bool), np.arange(len(a)), np.full(len(a), NEVER)
        while len(live):
            at, joined = self.hits(self.hashes[a] * self.powers[self.length[b]] + self.hashes[b])
            crossed = np.zeros(len(live), dtype=bool)
            crossed[at] = v.made[joined] < limit[at]
            ok[live[crossed]] = False
            when_a, when_b = v.made[a], v.made[b]
            go = ~crossed & (when_a + when_b > 0)
            undo_a = when_a > when_b
            limit = np.where(undo_a, when_a, when_b + 1)[go]
            a, b = np.where(undo_a, v.right[a], a)[go], np.where(undo_a, b, v.left[b])[go]
            live = live[go]
        return ok
