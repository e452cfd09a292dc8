"""Periodic runs against a search that compares every word with every later one."""

import random

import numpy as np
import pytest

from starforge.llm import jobs, periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def random_text(draw):
    different, words = draw.choice([1, 2, 3, 50]), []
    while len(words) < draw.choice([0, 5, 60, 300]):
        phrase = [draw.randrange(different) for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33]))]
        words += (phrase * 8)[:int(len(phrase) * draw.choice([1, 1, draw.uniform(2.5, 7)]))]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(400):
        texts = sorted((random_text(draw) for _ in range(draw.randint(1, 4))), key=len, reverse=True)
        flat, want = [], []
        for i, words in enumerate(texts):
            want += [(start + len(flat), length, period) for start, length, period in every_run(words)]
            flat += [*words, -1 - i]
        got = periodic_runs.find_runs(np.array(flat), np.array([len(t) for t in texts]))
        assert [tuple(r) for r in got.tolist()] == want


@pytest.mark.parametrize("at_once", [1, 50, periodic_runs.WORDS_AT_ONCE])
def test_collapsed_texts_of_odd_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", at_once)
    texts = ["so " * 7 + "it goes", "a b " * 4 + "a c", "a b " * 3, None, "", " \n", "é x y\tz " * 300 + "end", "no no no no no"]
    rows = [(i if i else None, t, "other") for i, t in enumerate(texts)] + [(1, texts[1], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()),
                 key=lambda r: r[0] or 0)
    second = (1, [(0, 9, 2)], "a b c")
    assert got == [(None, [(0, 7, 1)], "so it goes"), second, second, (2, [], "a b a b a b"), (3, [], ""), (4, [], ""),
                   (5, [], ""), (6, [(0, 1200, 4)], "é x y z end"), (7, [], "no no no no no")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_longest_run_of_a_document(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "x " * 8 + "- " + "y " * 8), (2, "nothing")], "doc_id long, text string")
    first, second = jobs.repeated_phrases(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 0, 8, 2, 4000)
    assert tuple(second)[1:6] == (0, None, None, None, None) and second.runs_sha256.startswith("e3b0c442")
