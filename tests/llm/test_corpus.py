"""Corpus operators against brute force on small made-up texts, odd rows included."""

import dataclasses
import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import (
    common, credentials, encoding, exact_dedup, language, mixing, near_dedup, pieces, quality, repeated_passages,
    token_counts, vector_search)
from starforge.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, size string"


def _texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeést") for _ in range(draw.randint(2, 7)))
    prose = [" ".join(word() for _ in range(n)) for n in (60, 90, 120, 3000, 40)]
    near = prose[1].split(" ")
    near[50] = "changed"
    return [*prose, prose[0], prose[0].replace(" ", "\n \t", 3), " ".join(near), prose[2][:350] + " other end",
            "one two", "One  TWO", "", None, " \n ", "日本 ▁ \U0001f600 x", "a" * 450]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], True, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(pieces.default_model())


def test_exact_copies(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs.union(docs.where("doc_id = 3"))).collect()}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in _texts()]
    for i, text in enumerate(normal):
        assert got[i].keep_id == normal.index(text)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.exact_copies(docs.union(docs.where("doc_id = 3"))).where("kept").collect()
    assert len(kept) == len(set(normal))
    assert exact_dedup.exact_copies(empty).count() == 0


def test_near_copies(docs, empty):
    sets = []
    for text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    smallest = {x: label.index(x) for x in label}
    got = {r.doc_id: r for r in near_dedup.near_copies(docs).collect()}
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(sets))] == [smallest[x] for x in label]
    assert near_dedup.near_copies(empty).count() == 0


def test_words_of_the_same_letters_differ(spark):
    codes = [f"{n:05d}" for n in range(100_000)]
    assert len(near_dedup.shingle_set(" ".join(codes), 1)) == len(codes)
    rows = spark.createDataFrame([(0, "order 1221"), (1, "order 2112"), (2, "Order  1221")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(rows).collect()} == {0: 0, 1: 1, 2: 0}


def test_documents_with_null_or_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    near, other = text.replace("word59", "changed"), " ".join(f"thing{i}" for i in range(50))
    rows = [(None, text), (None, near), (7, other), (7, near + " more"), (2**60 + 1, other + " end"), (None, "one of its own")]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id long, text string, lang string, source string")
    got = {(r.doc_id, r.n_shingles): r.component_id for r in near_dedup.near_copies(docs).collect()}
    assert got == {(None, 56): 7, (7, 46): 7, (7, 57): 7, (2**60 + 1, 47): 7, (None, 1): None}
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert {r.text for r in kept.collect()} == {other, near + " more", "one of its own"}
    assert corpus_pipeline.without_copies(spark, docs.union(docs), "").count() == len(rows)
    assert corpus_pipeline.recognised_language(spark, docs, "").count() == len(rows)


def test_copies_collapse_before_shingles_are_grouped(empty, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().analyzed().toString()
        return stored(df, name)

    monkeypatch.setattr(near_dedup, "stored", noted)
    near_dedup.near_copies(empty)
    assert "Distinct" in plans["shared-shingles"].split("Window", 1)[1].replace("Deduplicate", "Distinct")


def test_repeated_passages(docs, empty):
    raw = [(t or "").encode() for t in _texts()]
    seen = {}
    for text in raw:
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] = seen.get(text[k:k + 200], 0) + 1
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    for i, text in enumerate(raw):
        covered = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 199):
            covered[k:k + 200] |= seen[text[k:k + 200]] > 1
        assert bytes(got[i].kept) == bytes(b for b, c in zip(text, covered) if not c)
        assert sum(s.end - s.start for s in got[i].spans) == covered.sum()
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_long_texts_keep_what_occurs_once(spark):
    draw = np.random.default_rng(5)
    text = draw.integers(97, 123, 5 * repeated_passages.CHUNK // 2, dtype=np.uint8)
    again = text.copy()
    edge = repeated_passages.CHUNK
    again[2 * edge - 150:2 * edge + 150] = again[edge - 150:edge + 150]
    for raw, spans in ((text, []), (again, [(edge - 150, edge + 150), (2 * edge - 150, 2 * edge + 150)])):
        rows = spark.createDataFrame([(0, raw.tobytes().decode())], "doc_id long, text string")
        assert [tuple(s) for s in repeated_passages.remove_repeats(rows).first().spans] == spans


def test_linked_credentials(spark):
    # Made-up credentials.
    access, secret = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = [f"é {access} and {secret} at https://api.example.org/v1", f"only {secret} at https://api.example.org",
             access + " " + "x " * 400 + secret, "API_KEY: 'abcdef' token=abc secret:token:abcdefgh", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in credentials.credentials_by_document(rows).collect()}
    assert got[0] == "access:2:22,secret:27:67,endpoint:71:97"
    assert got[1] == ""
    assert got[2] == "access:0:20"
    assert got[3] == "assign:0:16"
    assert got[4] == got[5] == ""


def test_source_mix(docs, empty):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(_texts())
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_budget_is_met_exactly_when_a_sum_exists():
    lengths, counts = np.array([1, 7, 11, 400]), np.array([20, 9, 8, 3])
    for budget in (0, 7, 18, 400, 425, 1371):
        take = mixing.fit_budget(lengths, counts, budget, exact_words=500)
        assert (take <= counts).all() and (take >= 0).all() and int(take @ lengths) == budget
    assert int(mixing.fit_budget(lengths[1:3], counts[1:3], 10) @ lengths[1:3]) == 7


@pytest.mark.parametrize("documents", [3_000, 200_000])
def test_documents_of_every_length_are_taken_alike(documents):
    words = np.clip(np.random.default_rng(1).lognormal(5.5, 1, documents), 1, 20_000).astype(int)
    lengths, counts = np.unique(words, return_counts=True)
    budget = int(words.sum() * 0.55)
    take = mixing.fit_budget(lengths, counts, budget)
    assert int(take @ lengths) == budget
    cuts = np.searchsorted(lengths, np.quantile(words, [0.25, 0.5, 0.75]))
    shares = [t.sum() / c.sum() for t, c in zip(np.split(take, cuts), np.split(counts, cuts))]
    assert shares[1:] == pytest.approx([0.55] * 3, abs=0.02) and 0.5 < shares[0] < 0.8


def test_targets_and_limits_by_hand(spark):
    """Weights 5, 2, 1, 5 over 4 x 100 words and 600 to share: a and null would get more than twice their words."""
    rows = [(i, "w " * 10, source) for i, source in enumerate(["a"] * 10 + ["b"] * 10 + ["c"] * 10 + [None] * 10)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted({r.target for r in mix.collect()}) == pytest.approx([200 / 3, 400 / 3, 200.0])


def test_only_the_most_frequent_entries_are_kept(spark):
    rows = [(f"w{i:03d}", lang, 1 + i % 7) for i in range(300) for lang in ("de", "en")] + [("rare", "nl", 1)]
    counts = spark.createDataFrame(rows, "word string, lang string, n long")
    kept = language.most_frequent(counts, "word", 100).collect()
    assert len(kept) == 100 and ("rare", "nl", 1) in {(r.word, r.lang, r.n) for r in kept}
    assert min(r.n for r in kept if r.lang == "de") == 6
    assert language.most_frequent(counts, "word", 1000).count() == 601


@pytest.mark.parametrize("kind", [pieces.MERGES, pieces.UNIGRAM])
def test_tokens_equal_the_library(kind, tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = pieces.sentencepiece_model_pb2.ModelProto()
    with open(pieces.default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = kind
    if kind == pieces.UNIGRAM:
        for piece in model.pieces:
            piece.score = max(piece.score, -40000.0)
    path = str(tmp_path / "model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    vocabulary, library = pieces.load_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t[:2000] for t in _texts() if t and "▁" not in t] + ["  two  spaces ", "(x)=1;\n\n\ty,z... e.g."]
    encoder, counter = encoding.Encoder(vocabulary), token_counts.TokenCounter(vocabulary)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert counter.count(text) == len(ids)


@pytest.mark.parametrize("merges", [True, False])
def test_long_words_are_cut_like_short_ones(vocabulary, monkeypatch, merges):
    """A vocabulary without merges is made up by taking the best sum of the same scores."""
    if not merges:
        vocabulary = dataclasses.replace(vocabulary, merges=False)
    monkeypatch.setattr(encoding, "LETTERS_AT_ONCE", 50)
    table, draw = pieces.PieceTable(vocabulary), np.random.default_rng(3)
    for letters in ("etaoinshr", "ab1-É漢\U0001f600", "a", "="):
        word = pieces.marked(" " + "".join(draw.choice(list(letters), 700)))
        assert encoding.cut_long_word(word, table).tolist() == encoding.cut_words(word, 1, table).tolist()


def test_round_trip(docs, empty, vocabulary):
    tokens = encoding.encode_texts(docs, vocabulary)
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in tokens.collect())
    assert {r.doc_id: r.text for r in encoding.decode_tokens(tokens, vocabulary).collect()} == {
        i: t or "" for i, t in enumerate(_texts())}
    assert encoding.encode_texts(empty, vocabulary).count() == token_counts.count_tokens(empty, vocabulary).count() == 0


def test_language_of_held_out_texts(spark, empty):
    draw = random.Random(1)
    words = {"en": "the and house water reading".split(), "de": "und das haus wasser lesen".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=9)), lang) for i, lang in enumerate(["en", "de"] * 20)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(0, "waters and houses"), (1, "WASSER und häuser"), (2, "12 !"), (3, None)],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_language(tests, model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.identify_language(tests, language.learn_languages(empty))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_rare_languages_stay_in_a_bounded_model(spark):
    rows = [(i, f"the water and house number{i % 300}", "en") for i in range(3000)]
    rows += [(3000, "das wasser und haus", "de"), (3001, "het huis en het boek", "nl")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert 20 < language.sample_by_language(labelled, 50).count() < 90
    model = language.learn_languages(labelled, documents=50, words=12, grams=60)
    assert model.languages == ["de", "en", "nl"] and len(model.words) <= 12 and len(model.grams) <= 60
    found = language.identify_language(labelled.where("doc_id >= 2999"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {2999: "en", 3000: "de", 3001: "nl"}


def test_quality_gradients_and_held_out_labels(spark, empty):
    draw = np.random.default_rng(0)
    x, starts, y = draw.normal(size=(9, 4)), np.array([0, 2, 5]), np.array([1.0, 0.0, 1.0])
    model, weight = quality.train(x, starts, y, steps=3, size=5, attention=3), np.ones(3)
    loss = lambda: -np.mean(np.log(np.where(y == 1, p := model.forward(x, starts)["p"], 1 - p)))
    for name, gradient in model.gradients(x, starts, y, weight).items():
        at = (0,) * gradient.ndim
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert gradient[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
        model.weights[name][at] += 1e-5
    good = [(i, f"Some plain sentence number {i}, with words and more words.", 1) for i in range(40)]
    bad = [(i + 40, f"BUY {i}!!! $$$ ### NOW!!! *** {i}", 0) for i in range(40)]
    model = quality.learn_quality(spark.createDataFrame(good + bad, "doc_id long, text string, quality int"))
    tests = spark.createDataFrame([(0, "Another quiet sentence, with a few words."), (1, "SELL!!! ### $$$ ***"), (2, None)],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in quality.score_quality(tests, model).collect()}
    assert (found[0].predicted, found[1].predicted) == (1, 0) and 0 <= found[2].score <= 1


def test_top_k(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.integers(-3, 4, 6) / 4]) for i in range(300)]
    rows = spark.createDataFrame([*vectors, (300, None), (301, [float("nan")] * 6), (302, [None, 1.0])],
                                 "vec_id long, embedding array<float>")
    ready = vector_search.quantised(rows)
    got = vector_search.top_k(ready, ready.where("vec_id % 50 = 0"), k=10, block_rows=70, block_queries=2).collect()
    table = np.array([[int(np.floor(x * 1024)) for x in v] for _, v in vectors])
    want = {(q, rank + 1, int(i), int(table[q] @ table[i])) for q in range(0, 300, 50)
            for rank, i in enumerate([i for i in np.lexsort((np.arange(300), -(table @ table[q]))) if i != q][:10])}
    assert set(map(tuple, got)) == want


def test_pipeline_keeps_clean_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, source)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.count() > 150


def test_pipeline_leaves_other_columns_alone(spark, tmp_path):
    """Names that the stages use themselves, as columns of the documents; then an empty table."""
    base = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    names = ["row_key", "row", "times", "_times", "_key", "kept", "draw", "taken"]
    docs = base.selectExpr("*", *[f"concat('{name}', doc_id) AS {name}" for name in names])
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == [*base.columns, *names], name
    assert docs.where(" OR ".join(f"{name} != concat('{name}', doc_id)" for name in names)).count() == 0 < docs.count()
    base.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = [r["size"] for r in stored(texts.mapInPandas(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) == 30_000_000 and max(found) <= 1.1 * common.BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
