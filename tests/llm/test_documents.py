"""Document operators against plain Python on small built tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderwatch.llm import language, mixing, neardup, packing, quality, sharding, token_counts
from orderwatch.llm.common import spread_join
from orderwatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size string, id string, _id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list:
    """Made-up texts: copies, edited copies, very short, empty, null and very long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioubcdfglmnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(10, 200))) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        for edits in (0, 1, 2, 4, 8):
            copy = list(words)
            for i in rng.sample(range(len(copy)), min(edits, len(copy))):
                copy[i] = "X" + copy[i]
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[1].replace(" ", "\n"), "one", "One", "two three four", "", "  \n\t ", None, None]
    texts += ["a b c d e " * 4 + "f g h i j k", "line one\nline one\n\nline two | # * $", "café   naïve \U0001f600 é"]
    texts.append(" ".join(rng.choices(vocabulary, k=30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", None, "x", None, "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _groups(texts: list, width: int, percent: int) -> tuple[dict, dict]:
    sets = {}
    for i, text in enumerate(texts):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_all_pairs(docs, width):
    found = neardup.near_duplicates(docs, width=width).toPandas()
    groups, sizes = _groups(_texts(), width, 80)
    assert dict(zip(found.doc_id, found.component_id)) == groups
    assert dict(zip(found.doc_id, found.n_shingles)) == sizes
    assert (found.kept == (found.doc_id == found.component_id)).all()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_only_hot_keys_are_dealt_over_tasks(spark):
    one = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "k long, v string")
    even = spark.range(5000).select((F.col("id") % 60).alias("k"), "id")
    hot = even.withColumn("k", F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 6 > 0, F.col("k")))
    for many, slots in ((even, False), (hot, True)):
        for how in ("inner", "left"):
            found = spread_join(many, one, "k", "id", how)
            assert ("_slot" in found._jdf.queryExecution().analyzed().toString()) == slots
            plain = many.join(one, "k", how)
            assert found.columns == plain.columns and sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_statistics_match_plain_python(docs, spark):
    trusted = docs.where("doc_id < 40").select("doc_id")
    found = {r.doc_id: r for r in quality.score_quality(docs, trusted).collect()}
    for i, text in enumerate(_texts()):
        text, row = text or "", found[i]
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    kept = {r.doc_id for r in quality.keep_good(docs, trusted).collect()}
    assert kept == {i for i, r in found.items() if r.kept} and kept


def test_word_windows_are_hashed_once(docs):
    scored = quality.score_quality(docs, docs.where("doc_id < 40").select("doc_id"))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("arrays_zip(") == 1


def test_likelihood_parts_clean_from_junk(spark):
    rng = random.Random(5)
    words = ["river", "stone", "walks", "under", "green", "light", "often", "house", "small", "bread"]
    words += [a + b for a in words for b in words]
    rows = [(i, " ".join(w + ("###" if i % 5 == 0 else "") for w in rng.choices(words, k=40))) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.score_quality(table, table.where("doc_id % 5 = 1").select("doc_id")).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in found)
    none = quality.score_quality(table, table.where("false").select("doc_id"))
    assert none.where("abs(score) > 1e-9 or not kept").count() == 0


def _level(sizes: list, weights: list, most: int) -> list:
    """Targets by repeated resharing."""
    targets, free = {}, set(range(len(sizes)))
    while free:
        left = sum(sizes) - sum(targets.values())
        over = [i for i in free if left * weights[i] / sum(weights[j] for j in free) > most * sizes[i]]
        if not over:
            total = sum(weights[j] for j in free)
            return [targets.get(i, left * weights[i] / total) for i in range(len(sizes))]
        targets |= {i: most * sizes[i] for i in over}
        free -= set(over)
    return [targets[i] for i in range(len(sizes))]


def test_targets_are_reshared_until_none_is_above(spark):
    sizes = [1000, 3, 40, 500, 7, 90, 0]
    rows = [(f"a{i}", n) for i, n in enumerate(sizes[:-1])] + [(None, sizes[-1])]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long"), (1, 2, 3), 3).collect()
    by = {r.source: r.target for r in found}
    expected = _level(sizes, [1, 2, 3, 1, 2, 3, 1], 3)
    assert [by[r[0]] for r in rows] == pytest.approx(expected)


def test_mix_comes_near_its_targets_and_repeats(docs):
    mixed = mixing.mix(docs, mixing.quality_weight(F.col("text")))
    found = mixed.toPandas()
    texts = _texts()
    assert dict(zip(found.doc_id, found["size"])) == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert (found.taken == found.copies * found["size"]).all() and (found.copies <= 3).all()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, largest = defaultdict(int), defaultdict(int)
    for r in found.itertuples():
        taken[source[r.doc_id]] += r.taken
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r.size)
    target = {source[r.doc_id]: r.target for r in found.itertuples()}
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    again = mixing.mix(docs.repartition(3), mixing.quality_weight(F.col("text"))).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(found.doc_id, found.taken))


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_and_its_inverse(total):
    numbers = np.arange(total)
    places = sharding.permute(numbers, total, 5)
    assert sorted(places) == list(numbers)
    assert (sharding.permute(places, total, 5, inverse=True) == numbers).all()


def test_shards_are_even_and_can_be_computed(docs):
    rows = docs.select("doc_id", F.lit(1).alias("shard"))
    found = sharding.assign_shards(rows, 7, "doc_id").toPandas()
    counts = found.groupby("shard")["slot"].agg(["size", "max", "nunique"])
    assert counts["size"].max() - counts["size"].min() <= 1
    assert (counts["max"] + 1 == counts["size"]).all() and (counts["nunique"] == counts["size"]).all()
    for r in found.head(20).itertuples():
        assert sharding.locate(r.row_number, len(found), 7, 0) == (r.shard, r.slot)
        assert sharding.number_at(r.shard, r.slot, len(found), 7, 0) == r.row_number


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, window=512).orderBy("doc_id", "start").collect()
    held = defaultdict(list)
    for r in rows:
        assert r.start == len(held[r.doc_id]) and r.length * 4 == len(r.ids)
        held[r.doc_id] += np.frombuffer(bytes(r.ids), np.uint32).tolist()
    for i, text in enumerate(_texts()):
        assert held[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    lengths = []
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 512 and sum(n < 512 for n in lengths) <= 1


def test_new_words_of_letters_are_encoded_in_short_texts():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    library, given = tokens.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    tokens.tokenizer = Counting()
    text = " ".join(a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz")
    assert tokens.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(len(t.split()) for t in given) <= 100


def test_words_that_repeat_are_looked_up_once():
    import os

    class Counting(dict):
        asked = 0

        def get(self, *found):
            self.asked += 1
            return super().get(*found)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    tokens.codes = Counting()
    texts = ["one two, three two."] * 50
    assert [x.tolist() for x in tokens.encode(texts)] == [tokens.tokenizer.encode(t).ids for t in texts]
    assert tokens.codes.asked <= 5


def test_marks_after_letters_that_decompose_have_the_tokens_of_the_whole_word():
    """Made-up words; the first one's last letter becomes a letter and a sign, which joins the marks after it."""
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    texts = ["a\u0958. b", "\u00e9t\u00e9, \u0416!"]
    assert [x.tolist() for x in tokens.encode(texts)] == [tokens.tokenizer.encode(t).ids for t in texts]


def test_related_documents_meet_across_shards(spark, monkeypatch):
    """Made-up texts on 40 topics, far more than one shard holds."""
    monkeypatch.setattr(packing, "SHARD_BYTES", 10_000)
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioubcdfglmnrst", k=6)) for _ in range(600)]
    texts = [" ".join(rng.choices(words[:200], k=20) + rng.choices(words[200 + i % 40 * 10 :][:10], k=20)) for i in range(1600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    windows = defaultdict(list)
    for r in packing.pack(docs, window=512).collect():
        windows[r.sequence_id].append(r.doc_id % 40)
    assert len({s >> 32 for s in windows}) > 20
    alike = sum(max(Counter(topics).values()) for topics in windows.values())
    assert alike / sum(map(len, windows.values())) > 0.6


def test_neighbours_share_words():
    first = [np.array(x, np.uint32) for x in ([1, 2, 3, 4], [50, 51, 52], [1, 2, 3], [60, 61], [70, 71], [80, 81])]
    windows = packing.fill_windows(first, 7)
    assert [i for i, _, _ in windows[0]] == [0, 2]


def test_line_tokens_add_up(docs):
    found = {r.doc_id: r.t for r in docs.select("doc_id", token_counts.count_tokens(docs, F.col("text")).alias("t")).collect()}
    for i, text in enumerate(_texts()):
        assert sum(found[i].line_tokens) == found[i].n_tokens
        assert len(found[i].line_tokens) == len((text or "").splitlines() if text and "\x0b" not in text else [])


def test_tokens_that_cross_a_boundary_go_where_most_of_them_lies():
    assert token_counts.attribute(np.array([3, 7, 9]), np.array([4, 9])).tolist() == [1, 2]
    assert token_counts.attribute(np.array([2, 4]), np.array([1, 4])).tolist() == [1, 1]
    assert token_counts.attribute(np.array([10]), np.array([1, 2, 9, 10])).tolist() == [0, 0, 1, 0]


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held))
    rows = docs.where(held).select("lang", language.identify(F.col("text"), docs, model).alias("found")).collect()
    right = [r.found.lang_pred == r.lang for r in rows if r.lang]
    assert sum(right) / len(right) > 0.98
    assert sum(r.found.accepted for r in rows) / len(rows) > 0.98


def test_rare_languages_are_learnt_beside_a_very_frequent_one(spark):
    """Made-up table with more documents of one language than 2^23."""
    rare = F.col("id") % 30_000 == 0
    docs = spark.range(9_000_000).select(
        F.col("id").alias("doc_id"), F.when(rare, "le chat noir").otherwise("the old house").alias("text"), F.when(rare, "fr").otherwise("en").alias("lang")
    )
    model = language.train(docs, most=400)
    assert [language.predict(t, model)[0] for t in ("le chat noir", "the old house")] == ["fr", "en"]


def test_language_of_odd_texts(spark, sf01):
    model = language.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    for text in (None, "", "  ", "123 !! €"):
        assert language.predict(text, model) == ("und", 0.0, False)
    assert not language.predict("Привет как дела сегодня " * 5, model)[2]
    empty = language.train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert language.predict("some text", empty) == ("und", 0.0, False)


def test_stages_on_odd_and_empty_tables(docs, spark, sf01):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, sf01).columns == table.columns
            stage(spark, table, sf01).count()
        corpus_pipeline.pack_sequences(spark, table, sf01).count()


def test_pipeline_keeps_one_document_of_each_group(docs, spark, sf01):
    groups, _ = _groups(_texts(), 5, 80)
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf01).collect()}
    assert kept == set(groups.values())


def test_pipeline_keeps_one_row_of_copies_with_equal_or_no_ids(spark, sf01):
    """Made-up rows, some loaded twice."""
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (2, None), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, sf01).collect()
    assert Counter(map(tuple, kept)) == {rows[0]: 1, rows[2]: 1, rows[4]: 2}
