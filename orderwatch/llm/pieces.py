"""SentencePiece ids of whole texts, with each distinct marked word segmented once.

A marked word is a run of white-space markers and the characters up to the next marker.
Where no piece of a model holds a marker after another character, no piece crosses from
one marked word into the next, so the ids of a text are the ids of its marked words in
order.  Each task keeps a table of the marked words it has met, segments only new ones,
and joins their ids back by position.  Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: A task's table is emptied when it holds this many words or this many ids.
MOST_WORDS, MOST_IDS = 400_000, 3_000_000
#: New words are segmented this many at a time, as one text.
WORDS_AT_ONCE = 64
#: Texts are encoded together up to about this many characters.
BATCH_CHARS = 1_000_000


def marked_words(text: str | None) -> list[str]:
    """The marked words of a text, each without its first marker; other markers are spaces."""
    if not text:
        return []
    text = " " + text.replace(MARKER, " ")  # the same to a model
    return [w[1:] for w in MARKED_WORD.findall(text)] if "  " in text else text[1:].split(" ")


class WordTable:
    """The marked words met so far and the ids of each."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.opens = np.array([piece.startswith(MARKER) for piece in pieces])
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.processor.normalize("a  ﬁ ") != f"{MARKER}a{MARKER * 2}ﬁ{MARKER}":
            raise ValueError("the model has pieces that cross white space, or changes texts before it splits them")
        self.alone = self.processor.piece_to_id(MARKER)
        self.clear()

    def clear(self) -> None:
        self.places, self.ids, self.ends = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, words: list[str]) -> None:
        if len(self.places) > MOST_WORDS or len(self.ids) > MOST_IDS:
            self.clear()
        new = set(words).difference(self.places)
        # A word with one marker has one piece that starts with a marker, so such words are told apart in a joined text.
        plain = [w for w in new if w and w[0] != " "]
        joined = [" ".join(plain[i : i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)]
        # The model puts a marker before each text, which stands for the first one here.
        ids = np.fromiter(chain.from_iterable(self.processor.encode(joined, num_threads=1)), np.int32)
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) == len(plain):
            self._store(plain, np.diff(starts, append=len(ids)), ids)
            new.difference_update(plain)
        rest = list(new)
        found = [ids or [self.alone] for ids in self.processor.encode(rest, num_threads=1)]
        self._store(rest, np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.int32))

    def _store(self, words: list[str], lengths: np.ndarray, ids: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids end."""
        parts = list(map(marked_words, texts))
        words = list(chain.from_iterable(parts))
        self.add(words)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        ends, ids = self.ends, self.ids
        lengths = ends[places + 1] - ends[places]
        after = np.concatenate(([0], np.cumsum(lengths)))
        joined = ids[np.repeat(ends[places] - after[:-1], lengths) + np.arange(after[-1])]
        return joined, after[np.cumsum([len(p) for p in parts], dtype=np.int64)]


@lru_cache(1)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def _encoded(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    table = _table(model.value)
    for batch in batches:
        texts = batch["text"]
        sizes = np.cumsum(texts.cast(pa.large_string()).fill_null("").to_pandas().str.len().to_numpy(np.int64))
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_CHARS, "right"))
            stop = max(stop, start + 1)
            ids, ends = table.encode(texts[start:stop].to_pylist())
            offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch["id"][start:stop], lists], ["id", "ids"])
            start = stop


def _model(model: str | None) -> bytes:
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """``id, ids``: the model's ids of every text, without begin or end ids.

    The ids are those that the library gives for the whole text.  Null and empty texts
    have none.  Rows that repeat an id stay rows of their own; other columns of ``docs``
    are not read.  ``model`` is a SentencePiece model file, by default
    ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``; it is read once and
    sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_model(model))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_encoded, model=shared), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(docs: DataFrame, ids: Column, model: str | None = None) -> Column:
    """The text that the model gives back for a column of ids of ``docs``; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(_model(model))

    @F.pandas_udf("string")
    def decoded(lists: pd.Series) -> pd.Series:
        processor = _table(shared.value).processor
        return pd.Series([processor.decode(own.tolist()) if own is not None and len(own) else "" for own in lists], dtype=object)

    return decoded(ids)
