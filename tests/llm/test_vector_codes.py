"""Codes of vectors against plain k-means that compares every part with every entry."""

import numpy as np
import pytest

from starforge.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(table, parts, entries, rounds):
    width = table.shape[1] // parts
    cut = table.reshape(len(table), parts, width)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if turn == rounds:
            return codes, distances.min(axis=2).sum(axis=1), books
        for p in range(parts):
            for k in set(codes[:, p]):
                books[p, k] = cut[codes[:, p] == k, p].sum(axis=0) // (codes[:, p] == k).sum()


@pytest.mark.parametrize("steps", [3, 4096])
def test_codes_equal_plain_k_means(spark, steps, monkeypatch):
    """With three steps most distances tie; small blocks make many tasks."""
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 500)
    table = np.random.default_rng(4).integers(-steps, steps + 1, (700, 12))
    table[500:600] = table[:100]
    rows = [(i, (v / 4096).tolist(), i % 3 or None, "x") for i, v in enumerate(table)]
    rows += [(900, None, 1, ""), (901, [float("nan")] * 12, 1, ""), (902, [None, 1.0], 2, ""), (903, [float("inf")], 2, "")]
    codes, books = vector_codes.learn_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, 9, 6)
    want, errors, entries = plain_codes(table, 4, 9, 6)
    got = {r.vec_id: r for r in vector_codes.with_label_error(codes).collect()}
    assert (books.entries == entries).all() and len(got) == 700
    assert all(list(got[i].code) == want[i].tolist() and got[i].error == errors[i] for i in range(700))
    assert {got[i].label_error for i in range(0, 700, 3)} == {errors[::3].sum()}


def test_bounds_save_comparisons():
    draw = np.random.default_rng(1)
    table = draw.integers(0, 5, (2000, 4)) + 1000 * draw.integers(0, 4, (2000, 1))
    table[:4] = [[i * 1000] * 4 for i in range(4)]
    books = vector_codes.Codebooks([table[:4][None].copy()])
    state = {name: np.full((2000, 1), unset, dtype=t) for name, t, unset in vector_codes._STATE}
    assert vector_codes.assign(table, state, books)[1] == 2000
    books.rounds.append(books.entries + 2)
    change, compared = vector_codes.assign(table, state, books)
    assert compared == 0 and not change.any()


def test_few_and_no_vectors(spark):
    rows = [(7, [1.0, 2.0, 3.0], None, ""), (3, [0.5], 1, ""), (None, [0.5], 1, "")]
    codes, books = vector_codes.learn_codes(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert books.entries.shape == (2, 3, 2)
    assert {(r.vec_id, r.error) for r in codes.collect()} == {(7, 0), (3, 0), (None, 0)}
    codes, books = vector_codes.learn_codes(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.entries.size == 0 and vector_codes.with_label_error(codes).count() == 0
