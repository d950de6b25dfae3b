"""Packing documents into token windows with related neighbours.

Documents are ordered by their rarest terms and cut into shards, so those that share
such terms meet in one BM25 index over token ids, however many shards there are.  Term
rarities come from all documents.  A seed document opens a window, the index returns
its best unused neighbours, and they fill the window in that order.  The last one is
cut where the window ends, and its rest opens the next window.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import chain, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwatch.llm.common import stored

#: Bytes of text for each shard; its tokens and index take about ten times that in memory.
SHARD_BYTES = 2_000_000
#: Terms that place a document among the others.
ROUTE_TERMS = 4
#: Documents drawn for each shard to find where shards begin.
DRAWN = 20
#: Words whose tokens a worker remembers before it starts anew.
KNOWN_WORDS = 1_000_000
#: New words of letters are encoded this many at a time, as one text.
WORDS_AT_ONCE = 100
#: Bytes of text that are looked up together.
TEXT_BYTES = 8_000_000
#: Marks between a letter and white space are tokens of their own.  The letters are those of
#: Latin and Cyrillic that stay letters when the vocabulary normalizes them.
LAST_MARKS = (
    r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{400}-\x{481}])"
    r"([.,;:!?#$%&*|]+)(\s|\z)"
)
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _all_letters(text: str) -> bool:
    """Whether the text is all letters and stays so in lower case, which adds marks to a few."""
    return text.isalpha() and text.lower().isalpha()


class WordTokens:
    """Token ids of texts, looked up word by word.

    The vocabulary never joins characters across white space, so a text's ids are those
    of its words in turn, and each different word is encoded once.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.words = self.tokens = 0
        self.starts, self.lengths, self.ids = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(1024, np.uint32)

    def _store(self, words: list[str], lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Remember new words and return their codes; the arrays double when they are full, so little is copied."""
        self.codes.update(zip(words, range(self.words, self.words + len(words))))
        while self.words + len(words) > len(self.starts):
            self.starts, self.lengths = (np.concatenate((x, np.zeros_like(x))) for x in (self.starts, self.lengths))
        while self.tokens + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        new = slice(self.words, self.words + len(words))
        self.starts[new], self.lengths[new] = self.tokens + np.cumsum(lengths) - lengths, lengths
        self.ids[self.tokens : self.tokens + len(ids)] = ids
        self.words, self.tokens = new.stop, self.tokens + len(ids)
        return np.arange(new.start, new.stop)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each new word, and all ids in turn."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that are all letters: in a joined text, each has one token that ends a word."""
        joined = [" ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)), np.uint32)
        ends = np.flatnonzero(self.last[ids])
        return (np.diff(ends, prepend=-1), ids) if len(ends) == len(words) else self._encode_each(words)

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        """Codes of different words; new ones are encoded first."""
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(codes < 0)
        letters = np.fromiter(map(_all_letters, words[unknown]), bool, len(unknown))
        for new, encode in ((unknown[letters], self._encode_letters), (unknown[~letters], self._encode_each)):
            if len(new):
                found = words[new].tolist()
                codes[new] = self._store(found, *encode(found))
        return codes

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in turn."""
        if len(self.codes) > KNOWN_WORDS:
            self._forget()
        # The vocabulary is lower case, but for its special tokens, which start with "<|".
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, pattern=LAST_MARKS, replacement=r"\1 \2\3"))
        words = split.flatten().dictionary_encode()
        codes = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[codes] - ends + lengths, lengths) + np.arange(int(lengths.sum()))]
        return np.diff(np.append(0, ends)[split.offsets.to_numpy()]), ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        lengths, ids = self.encode_column(pa.array(texts, pa.string()))
        return np.split(ids, np.cumsum(lengths)[:-1])


@lru_cache(1)
def _words_of(definition: str) -> WordTokens:
    return WordTokens(definition)


def _pieces(batches: Iterator[pa.RecordBatch], definition, window: int, end: int, width: str) -> Iterator[pa.RecordBatch]:
    """Each document's tokens and its end token, cut into windows; the last piece may be shorter."""
    tokens = _words_of(definition.value)
    for batch in batches:
        texts = batch["text"].fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, last in pairwise(bounds):
            sizes, ids = tokens.encode_column(texts[first:last])
            ids = np.insert(ids, np.cumsum(sizes), end).astype(width)
            sizes += 1
            cuts = -(-sizes // window)
            owners = np.repeat(np.arange(len(sizes)), cuts)
            starts = window * (np.arange(len(owners)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
            lengths = np.minimum(window, sizes[owners] - starts).astype(np.int32)
            # Pieces follow each other in ``ids`` without gaps, so they need no copies.
            places = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(owners), [None, pa.py_buffer(places), pa.py_buffer(ids)])
            columns = [batch["id"][first:last].take(pa.array(owners)), pa.array(starts), pa.array(sizes[owners]), pa.array(lengths), held]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "doc_tokens", "length", "ids"])


@dataclass
class Corpus:
    """How many documents hold each term, how many there are, and their mean length."""

    found: np.ndarray
    documents: int
    mean: float

    @cached_property
    def rarity(self) -> np.ndarray:
        # Terms in over half of the documents tell nothing and have no weight.
        return np.maximum(np.log((self.documents - self.found + 0.5) / (self.found + 0.5)), 0)

    @cached_property
    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """All terms, the rarest first, and the rank of each term among them."""
        by_rarity = np.argsort(self.found, kind="stable")
        ranks = np.empty(len(by_rarity), np.min_scalar_type(len(by_rarity)))
        ranks[by_rarity] = np.arange(len(by_rarity))
        return by_rarity, ranks

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> Corpus:
        found = np.bincount(np.concatenate([np.unique(d) for d in documents]))
        return cls(found, len(documents), float(np.mean([len(d) for d in documents])))

    def route(self, document: np.ndarray, least: int) -> bytes:
        """The rarest terms of a document that at least ``least`` documents hold, as a sort key."""
        by_rarity, ranks = self.ranked
        own = np.unique(ranks[document])
        first = np.searchsorted(own, np.searchsorted(self.found, least, sorter=by_rarity))
        return by_rarity[own[first : first + ROUTE_TERMS]].astype(">u4").tobytes().ljust(4 * ROUTE_TERMS, b"\0")


def _term_counts(batches: Iterator[pd.DataFrame], width: str, terms: int) -> Iterator[pd.DataFrame]:
    found = np.zeros(terms, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            found[np.unique(np.frombuffer(ids, width))] += 1
    held = np.flatnonzero(found)
    yield pd.DataFrame({"term": held, "found": found[held]})


def _keys(rows: pd.DataFrame, corpus, width: str, least: int) -> list[bytes]:
    """Routes of documents; the hash at their end parts those with the same terms, such as copies."""
    return [
        corpus.value.route(np.frombuffer(ids, width), least) + (mark + (1 << 63)).to_bytes(8, "big")
        for ids, mark in zip(rows["ids"], rows["mark"].tolist())
    ]


def _drawn_keys(batches: Iterator[pd.DataFrame], corpus, width: str, least: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"route": _keys(batch, corpus, width, least), "length": batch["length"]})


def _sharded(batches: Iterator[pd.DataFrame], corpus, width: str, least: int, starts, window: int) -> Iterator[pd.DataFrame]:
    """Full windows go anywhere, as they need no neighbours; the others to the shard that holds their key."""
    for batch in batches:
        shard = batch["mark"].to_numpy() % (len(starts.value) + 1)
        part = (batch["length"] < window).to_numpy()
        shard[part] = [bisect_right(starts.value, key) for key in _keys(batch[part], corpus, width, least)]
        yield batch.drop(columns="mark").assign(shard=shard)


class Bm25:
    """An inverted index from token ids to the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus) -> None:
        self.terms = [np.unique(d, return_counts=True) for d in documents]
        owners = np.repeat(np.arange(len(documents)), [len(t) for t, _ in self.terms])
        terms = np.concatenate([t for t, _ in self.terms])
        counts = np.concatenate([c for _, c in self.terms])
        sizes = np.array([len(d) for d in documents])
        order = np.argsort(terms, kind="stable")
        self.known, at = np.unique(terms[order], return_index=True)
        self.bounds = np.append(at, len(terms))
        found = np.diff(self.bounds)
        rarity = corpus.rarity[self.known]
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * sizes[owners] / corpus.mean)
        self.owners = owners[order]
        self.weights = (counts * (SATURATION + 1) / (counts + norm))[order] * np.repeat(rarity, found)
        self.telling = rarity > 0

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document for the terms of one of them."""
        places = np.searchsorted(self.known, self.terms[document][0])
        places = places[self.telling[places]]
        lengths = self.bounds[places + 1] - self.bounds[places]
        ends = np.cumsum(lengths)
        postings = np.repeat(self.bounds[places] - ends + lengths, lengths) + np.arange(int(lengths.sum()))
        return np.bincount(self.owners[postings], self.weights[postings], minlength=len(self.terms))


def fill_windows(documents: list[np.ndarray], window: int, corpus: Corpus | None = None) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(document, from, to)`` that hold every token once; only the last may be short.

    Terms are as rare as in ``corpus``, by default ``documents`` themselves.
    """
    index, unused = Bm25(documents, corpus or Corpus.of(documents)), np.ones(len(documents), bool)
    longest = iter(np.argsort([-len(d) for d in documents], kind="stable"))
    windows, rest = [], None
    while rest or unused.any():
        if rest is None:
            seed = int(next(i for i in longest if unused[i]))
            rest, unused[seed] = (seed, 0), False
        seed, start = rest
        row, free, rest = [(seed, start, len(documents[seed]))], window - len(documents[seed]) + start, None
        scores = np.where(unused, index.scores(seed), -1.0)
        for i in np.argsort(-scores, kind="stable"):
            if not free or not unused[i]:
                break
            take = min(free, len(documents[i]))
            row.append((int(i), 0, take))
            free, unused[i] = free - take, False
            if take < len(documents[i]):
                rest = (int(i), take)
        windows.append(row)
    return windows


def _pack_shard(rows: pd.DataFrame, window: int, width: str, corpus) -> pd.DataFrame:
    rows = rows.sort_values(["id", "start"], kind="stable", ignore_index=True)
    ids = [np.frombuffer(b, width) for b in rows["ids"]]
    full = [i for i, x in enumerate(ids) if len(x) == window]
    part = [i for i, x in enumerate(ids) if len(x) < window]
    windows = [[(i, 0, window)] for i in full]
    if part:
        windows += [[(part[i], a, b) for i, a, b in row] for row in fill_windows([ids[i] for i in part], window, corpus.value)]
    first, out = int(rows["shard"].iloc[0]) << 32, []
    for number, row in enumerate(windows):
        offset = 0
        for i, a, b in row:
            out.append((rows["id"].iat[i], rows["start"].iat[i] + a, b - a, ids[i][a:b].astype(np.uint32).tobytes(), rows["doc_tokens"].iat[i], first + number, offset))
            offset += b - a
    return pd.DataFrame(out, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, window: int = 4096, end: int = 2
) -> DataFrame:
    """``id, start, length, ids, doc_tokens, sequence_id, offset`` for every piece of a document.

    A document is its token ids and the id ``end``; every one of them lies in exactly
    one piece.  ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence.  ``ids`` holds little-endian unsigned 32-bit ids.  Every
    sequence is full but for one per shard.

    Null and empty texts are just the end id.  Rows that repeat an id are packed one by
    one.  An empty table gives no rows.  ``tokenizer`` is a definition file whose
    pre-tokenizer splits at white space, by default ``word_bpe_49k.json`` in the folder
    named by ``TOKENIZER_DIR``; it is read once and sent to the tasks.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    context = docs.sparkSession.sparkContext
    terms = max(end, *Tokenizer.from_str(text).get_vocab().values()) + 1
    width = "<u2" if terms <= 1 << 16 else "<u4"
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    shards = 1 + int(size // SHARD_BYTES)
    fields = f"id {kind}, start long, doc_tokens long, length int, ids binary"
    pieces = stored(
        texts.mapInArrow(partial(_pieces, definition=context.broadcast(text), window=window, end=end, width=width), fields), "pieces"
    )
    # A document's last piece looks for neighbours; those before it are full windows.
    last = pieces.where(F.col("length") < window)
    documents, mean = last.agg(F.count(F.lit(1)), F.avg("length")).first()
    found = np.zeros(terms, np.int64)
    counts = last.select("ids").mapInPandas(partial(_term_counts, width=width, terms=terms), "term long, found long")
    for term, count in counts.groupBy("term").agg(F.sum("found")).collect():
        found[term] = count
    corpus = context.broadcast(Corpus(found, documents, mean or 1.0))

    # A term that fewer documents hold than a shard has room for would leave its neighbours to chance.
    routing = {"corpus": corpus, "width": width, "least": max(2, documents // shards)}
    mark = F.xxhash64("id", "start", "ids").alias("mark")
    starts = []
    if shards > 1:
        drawn = last.select("length", "ids", mark).where(F.pmod("mark", F.lit(max(1, documents // (shards * DRAWN)))) == 0)
        keys = drawn.mapInPandas(partial(_drawn_keys, **routing), "route binary, length int").collect()
        keys = sorted((bytes(k), n) for k, n in keys)
        ends = np.cumsum([n for _, n in keys])
        starts = [keys[i][0] for i in np.searchsorted(ends, ends[-1] * np.arange(1, shards) / shards)] if keys else []
    dealt = pieces.select("*", mark).mapInPandas(
        partial(_sharded, starts=context.broadcast(starts), window=window, **routing), f"{fields}, shard int"
    )
    return dealt.drop("length").groupBy("shard").applyInPandas(
        lambda rows: _pack_shard(rows, window, width, corpus),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)
