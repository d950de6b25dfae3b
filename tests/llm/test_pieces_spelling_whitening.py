"""SentencePiece ids, spelling variants and whitening against plain versions on small built tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orderwatch.llm import pieces, spelling, whitening

TEXTS = [
    "The bank paid  two fines.", "", None, " ", "  ", "a ", "▁ marked ▁▁word", "line\nbreak\t\ttab", "é 漢字 \U0001f600 a\x00b", "The bank paid  two fines.",
    "x" * 50_000, " " * 50_000, "word " * 20_000,
]
CLASHING = "doc_id long, text string, id string, ids string, word string, n string"


def test_ids_and_texts_are_those_of_the_library(spark, monkeypatch):
    monkeypatch.setattr(pieces, "BATCH_CHARS", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    docs = spark.createDataFrame([(i % 12 or None, t, "x", None, "y", "z") for i, t in enumerate(TEXTS)], CLASHING).repartition(3)
    ids = pieces.encode(docs)
    assert ids.columns == ["doc_id", "ids"]
    found = Counter((r.doc_id, tuple(r.ids), r.back) for r in ids.withColumn("back", pieces.decode(ids, F.col("ids"))).collect())
    expected = [(i % 12 or None, tuple(library.encode(t or ""))) for i, t in enumerate(TEXTS)]
    assert found == Counter((i, own, library.decode(list(own))) for i, own in expected)
    assert pieces.encode(docs.limit(0)).count() == 0


def test_table_is_emptied_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_WORDS", 2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = pieces.WordTable(file.read())
    for text, held in (("one two three four", 4), ("five one", 2), ("one two three four", 5)):
        assert table.encode([text])[0].tolist() == table.processor.encode(text)
        assert len(table.places) == held


def test_new_words_are_segmented_together():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = pieces.WordTable(file.read())
    library, given = table.processor, []

    class Counting:
        def encode(self, texts, **options):
            given.extend(texts)
            return library.encode(texts, **options)

    table.processor = Counting()
    text = " ".join(f"w{i}é" for i in range(1000)) + "  two ▁▁marks "
    assert table.encode([text])[0].tolist() == library.encode(text)
    assert len(given) < 30


def _variants(texts: list, lead: float) -> dict:
    """Every word's count, number of near words, form and root, by comparing all words."""
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        found[word] = (n, len(others), others[0] if others and counts[others[0]] >= lead * n else None)

    def root(word: str) -> str:
        return root(found[word][2]) if found[word][2] else word

    return {w: (*row, root(w)) for w, row in found.items()}


@pytest.mark.parametrize("most_blocks", [1 << 24, 30])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, most_blocks):
    """Made-up words with typing errors put in."""
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(4, 8))) for _ in range(40)] + ["aabbb", "ÉCOLE", "école", "École", "naïveté"]
    for word in list(words):
        for _ in range(4):
            i = rng.randrange(len(word))
            words.append(word[:i] + rng.choice(["", "b", "é", word[i] * 2]) + word[i + 1 :])
    texts = [" ".join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    texts += [None, "", "1 2 3", "chain " * 3 + "chainn " * 6 + "chainnn " * 12 + "chainnnn " * 30]
    docs = spark.createDataFrame([(1, t, "x", None, "y", "z") for t in texts], CLASHING).repartition(3)
    found = spelling.spelling_variants(docs).collect()
    expected = _variants(texts, 2)
    assert {r.word: (r.n, r.n_near, r.form, r.root) for r in found} == expected and len(found) == len(expected)
    assert all(r.form_n == (expected[r.form][0] if r.form else None) for r in found)
    assert expected["chain"][3] == "chainnnn" and sum(r[2] is not None for r in expected.values()) > 20


def test_no_words_give_no_variants(spark):
    for rows in ([], [(None,), ("one two",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0


def _whitened(spark, vectors: list, **options):
    rows = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = whitening.fit(rows.repartition(3), **options)
    found = rows.select("vec_id", whitening.whiten(rows, model).alias("whitened"))
    return model, {r.vec_id: r.whitened for r in found.collect()}, whitening.identity_error(found)


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e5
    odd = [None, [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] * 12, []]
    model, found, error = _whitened(spark, [*x, *odd], components=5)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    expected = (x - x.mean(0)) @ vectors / np.sqrt(values)
    got = np.array([found[i] for i in range(300)])
    assert model.n == 300 and np.allclose(model.deviations**2, values) and np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(model.explained, values / np.trace(np.cov(x.T, bias=True))) and error < 1e-9
    assert all(found[i] is None for i in range(300, 305))


def test_components_with_equal_deviations_are_all_found(spark):
    """Pairs of opposite vectors along the axes: three axes share the greatest deviation."""
    lengths = [5, 5, 5, 3, 2, 1] + [0.1] * 30
    x = [sign * n * row for n, row in zip(lengths, np.eye(36)) for sign in (1, -1)]
    model, _, error = _whitened(spark, x, components=5)
    assert np.allclose(model.deviations, np.array([5, 5, 5, 3, 2]) * np.sqrt(2 / 72)) and error < 1e-9


def test_whitening_of_equal_few_and_no_vectors(spark):
    for vectors, count in (([], 0), ([None], 0), ([[1, 2, 3]] * 4, 0), ([[1, 2, 3], [1, 4, 3]], 1), ([[1, 2], [2, 1, 5], [0, 0, 0]], 2)):
        model, found, error = _whitened(spark, vectors)
        assert len(model.deviations) == count and error < 1e-9
        assert all(v is None or len(v) == count for v in found.values())
