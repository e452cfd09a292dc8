"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir

UNKNOWN = "und"
BACKOFF_WEIGHT = 0.4
REMEMBERED_WORDS = 400_000
_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies by language (columns in the order of ``languages``)."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray
    longest: int


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at the most, chosen by a hash of ``doc_id``."""
    share = min(most / max(rows.count(), 1), 1.0)
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def _fair_quota(sizes: list[int], most: int) -> float:
    """The largest number of rows for each language with which all take ``most`` at the most."""
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > most:
            return most / (len(sizes) - i)
        most -= size
    return float("inf")


def sample_by_language(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at the most, shared out by ``lang``: rare languages stay
    whole, and each one keeps a row at least."""
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 30)))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.min("draw").alias("least")).collect()
    quota = _fair_quota([r["size"] for r in sizes], most)
    limits = [(r["lang"], max(int(min(quota / r["size"], 1.0) * (1 << 30)), r["least"])) for r in sizes]
    limits = rows.sparkSession.createDataFrame(limits, "lang string, up_to long")
    return rows.join(F.broadcast(limits), "lang").where("draw <= up_to").drop("draw", "up_to")


def most_frequent(counts: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows of ``counts`` (``key``, ``lang``, ``n``) with the highest share of their
    language, so that no language crowds out another.

    Rows are counted by steps of their share, which are few.  That tells the last step with
    room for all of its rows; only the next one has to be sorted.
    """
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    ranked = counts.join(totals, "lang").withColumn("step", F.floor(-F.log2(F.col("n") / F.col("total")) * 64))
    last, room = -1, most
    for row in sorted(ranked.groupBy("step").count().collect()):
        if row["count"] > room:
            border = ranked.where(F.col("step") == row["step"]).orderBy(key, "lang").limit(room)
            return ranked.where(F.col("step") <= last).unionByName(border).drop("step", "total")
        last, room = row["step"], room - row["count"]
    return counts


def _log_frequencies(counts: DataFrame, key: str, most: int, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The most frequent entries as a row number by key and a smoothed table."""
    rows = most_frequent(counts, key, most).select(key, "lang", "n").toArrow()
    keys = rows[key].combine_chunks().dictionary_encode()
    table = np.full((len(keys.dictionary), len(languages)), 0.5)
    column = pc.index_in(rows["lang"], pa.array(languages, rows["lang"].type)).to_numpy()
    np.add.at(table, (keys.indices.to_numpy(), column), rows["n"].to_numpy())
    return ({k: i for i, k in enumerate(keys.dictionary.to_pylist())},
            np.log(table / np.maximum(table.sum(axis=0), 1.0)).astype(np.float32))


def learn_languages(labelled: DataFrame, documents: int = 20_000, words: int = 200_000, grams: int = 200_000,
                    longest: int = 5) -> LanguageModel:
    """Learn word and n-gram frequencies from rows with ``doc_id``, ``text`` and ``lang``.

    The model is fitted on at most about ``documents`` rows and keeps the most
    frequent ``words`` and ``grams`` (counted by language), so that its size is
    bounded however large the table is.  Both are shared out by language, so that
    a rare one stays in the model.
    """
    checkpoint_dir(labelled.sparkSession)
    with_letters = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample_by_language(with_letters.select("doc_id", "text", "lang"), documents)
    counts = (sample.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"),
                            "lang")
              .groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    around = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda size: F.when(
        F.length("bounded") >= size, F.transform(
            F.sequence(F.lit(1), F.length("bounded") - size + 1), lambda at: F.substring(F.col("bounded"), at, size)),
    ).otherwise(F.array().cast("array<string>"))))
    gram_counts = (counts.withColumn("bounded", around).select(F.explode(parts).alias("gram"), "lang", "n")
                   .groupBy("gram", "lang").agg(F.sum("n").alias("n")).checkpoint())
    word_rows, word_scores = _log_frequencies(counts, "word", words, languages)
    gram_rows, gram_scores = _log_frequencies(gram_counts, "gram", grams, languages)
    return LanguageModel(languages, word_rows, word_scores, gram_rows, gram_scores, longest)


class _Scores(dict):
    """Row of each word in ``table``.  An unseen word gets the mean score of its
    longest n-grams that are known, at a lower weight, and is remembered."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.first = model, len(model.words)
        self.table = np.zeros((self.first + REMEMBERED_WORDS, len(model.languages)))
        self.table[:self.first] = model.word_scores

    def __missing__(self, word: str) -> int:
        row = len(self)
        bounded, known = f"^{word}$", self.model.grams
        for size in range(min(self.model.longest, len(bounded)), 0, -1):
            grams = [known[g] for g in (bounded[i:i + size] for i in range(len(bounded) - size + 1)) if g in known]
            if grams:
                self.table[row] = BACKOFF_WEIGHT * self.model.gram_scores[grams].mean(axis=0)
                break
        else:
            self.table[row] = 0.0
        self[word] = row
        return row

    def of(self, words: list[str]) -> np.ndarray:
        total = np.zeros(self.table.shape[1])
        for at in range(0, len(words), REMEMBERED_WORDS // 4):
            part = words[at:at + REMEMBERED_WORDS // 4]
            if len(self) + len(part) > len(self.table):
                self.clear()
                self.update(self.model.words)
            total += self.table[list(map(self.__getitem__, part))].sum(axis=0)
        return total


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole ``text``: ``doc_id``, ``lang_pred`` and
    ``score``, the share of the likelihood that the predicted language has.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model has no language.  On a tie the first language in
    alphabetical order is taken.  Each input row gives one row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model)
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = _LETTERS.findall(text.lower()) if text and model.languages else []
                if words:
                    total = scores.of(words)
                    share = np.exp(total - total.max())
                    best = int(share.argmax())
                    found.append((model.languages[best], float(share[best] / share.sum())))
                else:
                    found.append((UNKNOWN, 0.0))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")
