"""Token counts of texts without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from starforge.llm.pieces import Vocabulary, marked, split_words, written

REMEMBERED_WORDS = 400_000
REMEMBERED_BORDERS = 2_000_000


class TokenCounter:
    """Counts the pieces of words; remembers a bounded number of them."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.ids, self.known, self.borders = vocabulary, vocabulary.ids, {}, {}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, (i, len(piece)))
        self.matcher.make_automaton()
        self.scores = vocabulary.scores.tolist()
        if vocabulary.merges:
            self.made, self.left, self.right = (x.tolist() for x in (vocabulary.made, vocabulary.left, vocabulary.right))

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether merging leaves the two pieces side by side: undo their merges,
        latest first, and look for a better merge across the border."""
        text, made, limit = self.v.text, self.made, float("inf")
        while self.v.unknown not in (first, second):
            joined = self.ids.get(text[first] + text[second])
            if joined is not None and made[joined] < limit:
                return False
            if made[first] > made[second]:
                limit, first = made[first], self.right[first]
            elif made[second]:
                limit, second = made[second] + 1, self.left[second]
            else:
                return True
        return True

    def _count_merged(self, word: str) -> int:
        """At each position exactly one piece may end after what stands before it."""
        last, count, borders, follow = [-1] + [None] * len(word), [0] * (len(word) + 1), self.borders, len(self.scores)
        for end, (piece, length) in self.matcher.iter(word):
            before = last[end + 1 - length]
            if last[end + 1] is not None or before is None:
                continue
            if before >= 0:
                key = before * follow + piece
                fits = borders.get(key)
                if fits is None:
                    fits = borders[key] = self._may_follow(before, piece)
                if not fits:
                    continue
            last[end + 1], count[end + 1] = piece, count[end + 1 - length] + 1
        if len(borders) > REMEMBERED_BORDERS:
            borders.clear()
        if last[-1] is None:
            raise ValueError("a word cannot be built from the merges of this vocabulary")
        return count[-1]

    def _count_scored(self, word: str) -> int:
        """Pieces that end at a position come longest first; only a better score
        replaces the one found."""
        best, count = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        for end, (piece, length) in self.matcher.iter(word):
            score = best[end + 1 - length] + self.scores[piece]
            if score > best[end + 1]:
                best[end + 1], count[end + 1] = score, count[end + 1 - length] + 1
        return count[-1]

    def count_word(self, word: str) -> int:
        """Tokens of one word.  A character without a piece of its own stands in no
        piece, splits the word there and counts one token for each of its bytes."""
        total, start, letters = 0, 0, marked(written(word))
        for at, char in enumerate(letters):
            if char not in self.ids:
                total += len(written(word)[at].encode()) + (self._part(letters[start:at]) if at > start else 0)
                start = at + 1
        return total + (self._part(letters[start:]) if start < len(letters) else 0)

    def _part(self, part: str) -> int:
        return self._count_merged(part) if self.v.merges else self._count_scored(part)

    def count(self, text: str | None) -> int:
        total = 0
        for word in split_words(text or ""):
            n = self.known.get(word)
            if n is None:
                if len(self.known) >= REMEMBERED_WORDS:
                    self.known.clear()
                n = self.known[word] = self.count_word(word)
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the number of tokens that encoding ``text``
    gives, for each input row.  Null and empty texts have none."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_tokens long")
