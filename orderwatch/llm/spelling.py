"""Spelling variants: words that differ by one letter, grouped under the usual spelling.

The one-letter edits of a word are far more than the words there are.  They are made
inside tasks and looked up in Bloom filters of the vocabulary, one for each word length,
which are small enough to send to every task.  Only edits that a filter may hold are
shuffled, to an exact join with the vocabulary that removes what the filters let through
by mistake.  Each pair of near words is made once: the longer word deletes a letter, or
of two equally long ones a letter is replaced by a later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.common import stored

#: A word is a maximal run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Filter bits for each word, and how many of them a word sets (all in one block of 64).
BITS, SET_BITS = 20, 4
#: A filter is put together in segments of this many blocks.
SEGMENT = 8192
#: Filters sent to the tasks at once, in blocks of 8 bytes; a larger vocabulary takes several rounds.
MOST_BLOCKS = 1 << 24


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _letter(codes: np.ndarray) -> np.ndarray:
    """A 64-bit value for each code point."""
    return _mix(_mix(codes.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, 0xD1342543DE82EF95, np.uint64))


def _codes(words: pd.Series, length: int) -> np.ndarray:
    """Code points of words that all have ``length`` of them, a row for each word."""
    return np.array(words.tolist(), f"<U{length}").view(np.uint32).reshape(len(words), length)


def word_hashes(words: pd.Series, length: int) -> np.ndarray:
    return (_letter(_codes(words, length)) * _powers(length)).sum(1, dtype=np.uint64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash and the bits it sets there."""
    hashes = _mix(hashes)
    bits = np.zeros_like(hashes)
    for i in range(SET_BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _round_of(hashes: np.ndarray, rounds: int) -> np.ndarray:
    return _mix(hashes ^ np.uint64(0xA0761D6478BD642F)) % np.uint64(rounds)


def _placed(batches: Iterator[pd.DataFrame], blocks: dict[int, int], rounds: int, turn: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for length, own in batch.groupby("length"):
            hashes = word_hashes(own["word"], length)
            if rounds > 1:
                hashes = hashes[_round_of(hashes, rounds) == turn]
            place, bits = _places(hashes, blocks[length])
            yield pd.DataFrame({
                "length": length, "segment": (place // SEGMENT).astype(np.int64), "at": (place % SEGMENT).astype(np.int64), "bits": bits.view(np.int64)
            })


def _segment(rows: pd.DataFrame) -> pd.DataFrame:
    held = np.zeros(SEGMENT, np.uint64)
    np.bitwise_or.at(held, rows["at"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
    return pd.DataFrame({"length": [rows["length"].iat[0]], "segment": [rows["segment"].iat[0]], "held": [held.tobytes()]})


def _filters(words: DataFrame, blocks: dict[int, int], rounds: int, turn: int) -> dict[int, np.ndarray]:
    """A filter for each word length, of the words whose turn it is."""
    placed = words.select("word", "length").mapInPandas(
        partial(_placed, blocks=blocks, rounds=rounds, turn=turn), "length int, segment long, at long, bits long"
    )
    filters = {length: np.zeros(-(-n // SEGMENT) * SEGMENT, np.uint64) for length, n in blocks.items()}
    for row in placed.groupBy("length", "segment").applyInPandas(_segment, "length int, segment long, held binary").toLocalIterator():
        filters[row["length"]][row["segment"] * SEGMENT :][:SEGMENT] = np.frombuffer(row["held"], np.uint64)
    return {length: held[: blocks[length]] for length, held in filters.items()}


class Neighbours:
    """Finds one-letter edits of words that the filters may hold."""

    def __init__(self, filters: dict[int, np.ndarray], alphabet: list[str], rounds: int, turn: int) -> None:
        self.filters, self.rounds, self.turn = filters, rounds, turn
        self.alphabet = np.array([ord(c) for c in alphabet], np.uint32)

    def held(self, hashes: np.ndarray, length: int) -> np.ndarray:
        place, bits = _places(hashes, len(self.filters[length]))
        found = self.filters[length][place.astype(np.int64)] & bits == bits
        return found & (_round_of(hashes, self.rounds) == self.turn) if self.rounds > 1 else found

    def edits(self, words: pd.Series, length: int) -> tuple[list[int], list[str]]:
        """Rows of the words and the edit of each that may be a word."""
        codes, powers = _codes(words, length), _powers(length)
        values = _letter(codes)
        terms = values * powers
        whole = terms.sum(1, dtype=np.uint64)
        letters = _letter(self.alphabet)
        rows, made = [], []
        before = np.zeros(len(words), np.uint64)
        after = (values[:, 1:] * powers[:-1]).sum(1, dtype=np.uint64)
        for i in range(length):
            changed = whole[:, None] + (letters[None, :] - values[:, i : i + 1]) * powers[i]
            hit = self.held(changed, length) & (self.alphabet[None, :] > codes[:, i : i + 1])
            for row, letter in zip(*np.nonzero(hit)):
                word = words.iat[row]
                rows.append(row)
                made.append(word[:i] + chr(self.alphabet[letter]) + word[i + 1 :])
            if length - 1 in self.filters:
                hit = self.held(before + after, length - 1)
                if i:  # deleting either of two equal letters gives the same word
                    hit &= codes[:, i] != codes[:, i - 1]
                for row in np.flatnonzero(hit):
                    word = words.iat[row]
                    rows.append(row)
                    made.append(word[:i] + word[i + 1 :])
            before += terms[:, i]
            if i + 1 < length:
                after -= values[:, i + 1] * powers[i]
        return rows, made


def _probed(batches: Iterator[pd.DataFrame], finder) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for length, own in batch.groupby("length"):
            rows, made = finder.value.edits(own["word"], length)
            words = own["word"].to_numpy(object)
            yield pd.DataFrame({
                "a": pd.Series(words[rows], dtype=object), "n_a": own["n"].to_numpy()[rows], "b": pd.Series(made, dtype=object)
            })


def _lower(word: Column) -> Column:
    """``word`` with only A-Z lower-cased."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, UPPER.lower()))


def vocabulary(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: the words of all texts, with A-Z lower-cased, that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("_word"))
    words = words.where(F.length("_word") >= least_length).select(_lower(F.col("_word")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: every two words of ``word, n, length`` that are one inserted, deleted
    or replaced letter apart, each pair once.  ``words`` should be a stored table."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    alphabet = sorted(r[0] for r in words.select(F.explode(F.split("word", ""))).distinct().collect())
    rounds = max(1, -(-sum(sizes.values()) * BITS // 64 // MOST_BLOCKS))
    blocks = {length: n * BITS // 64 // rounds + 1 for length, n in sizes.items()}
    pairs = None
    for turn in range(rounds):
        finder = Neighbours(_filters(words, blocks, rounds, turn), alphabet, rounds, turn)
        shared = words.sparkSession.sparkContext.broadcast(finder)
        probed = words.mapInPandas(partial(_probed, finder=shared), "a string, n_a long, b string")
        found = probed.join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.select("a", "n_a", "b", "n_b")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word that has a form: the last one when forms are followed.

    Each step doubles the stretch followed.  A form is more frequent than its word, so
    there are no circles, and the number of steps grows with the logarithm of the longest chain.
    """
    state = stored(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(state.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        state = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return state


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3, lead: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words are maximal runs of Latin letters with A-Z lower-cased, at least ``least_length``
    long and ``least_count`` times in all texts (``n``).  Two words are near if one inserted,
    deleted or replaced letter turns one into the other; ``n_near`` counts a word's near words.
    Its ``form`` is the most frequent of them, of equally frequent ones the first in
    code-point order, if that is at least ``lead`` times as frequent as the word; ``form_n``
    is the form's count.  ``root`` is where the forms lead in the end, the word itself if it
    has none.  ``lead`` must be above 1.

    Null and empty texts have no words; no words give no rows.  Only the text column is read.
    """
    words = stored(vocabulary(docs, text_col, least_length, least_count).withColumn("length", F.length("word")), "vocabulary")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    best = near_pairs(words).select(both.alias("_p")).select("_p.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    )
    leads = -F.col("_best.less") >= F.lit(lead) * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("_best.near")).alias("form"), F.when(leads, -F.col("_best.less")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
