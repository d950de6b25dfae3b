"""Token counts per section from one encoding of the whole document.

Encoding sections on their own gives other tokens than the document has.  Here a
document is encoded once; the byte spans of its tokens are then matched with the spans
of its sections.  A token that crosses a boundary counts for the section that holds
most of its bytes, the earlier one if they hold equally many.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's byte pairs were split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern can't take in one go, as it looks ahead from every character.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding, one that takes a whole text for a word, and the number of bytes of each token."""
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(pairs.values()) + 1, np.int64)
    for token, rank in pairs.items():
        lengths[rank] = len(token)
    make = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=pairs, special_tokens={})
    return make(PATTERN), make("(?s:.+)"), lengths


def token_ends(text: str, ranks: bytes) -> np.ndarray:
    """Byte offset at which each token of the text ends."""
    encoding, word, lengths = _encoding(ranks)
    tokens, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # The last character before other text goes with that text.
        end = space.end() - (space.end() < len(text))
        tokens += encoding.encode_ordinary(text[at : space.start()]) + word.encode_ordinary(text[space.start() : end])
        at = end
    tokens += encoding.encode_ordinary(text[at:])
    return np.cumsum(lengths[np.asarray(tokens, np.int64)])


def attribute(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens per section, for sections that follow each other and end at ``bounds``.

    Both are ascending byte offsets that end at the text's length.
    """
    if not len(ends):
        return np.zeros(len(bounds), np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(bounds, starts, "right")
    last = np.searchsorted(bounds, ends, "left")
    owner = first.copy()
    for i in np.flatnonzero(first != last):  # few tokens cross a boundary
        edges = np.concatenate(([starts[i]], bounds[first[i] : last[i]], [ends[i]]))
        owner[i] = first[i] + int(np.diff(edges).argmax())
    return np.bincount(owner, minlength=len(bounds))


def _line_bounds(text: str) -> np.ndarray:
    """Ends of the text's lines in bytes; a line holds its line feed."""
    data = np.frombuffer(text.encode(), np.uint8)
    bounds = np.flatnonzero(data == 10) + 1
    return bounds if len(bounds) and bounds[-1] == len(data) else np.append(bounds, len(data))


def count_tokens(docs: DataFrame, text: Column, vocabulary: str | None = None) -> Column:
    """``struct<n_tokens, line_tokens>``: tokens of each text and of each of its lines.

    ``line_tokens`` adds up to ``n_tokens``.  Null and empty texts have no tokens and no
    lines.  ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder named by ``TOKENIZER_DIR``; it is read once and sent to the tasks.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, line_tokens array<long>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        lines = [attribute(token_ends(t, ranks.value), _line_bounds(t)) if t else np.zeros(0, np.int64) for t in texts]
        return pd.DataFrame({"n_tokens": [int(x.sum()) for x in lines], "line_tokens": lines})

    return counted(text)
