"""Text column helpers, all built-in expressions (no Python on executors).

Java regular expressions differ from the prose rules in two ways that matter
here: ``\\s`` is ASCII unless the pattern has the ``(?U)`` flag, and ``trim``
only removes the space character.  These helpers fix both.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four separator controls that str.isspace accepts.
WS = r"[\s\x1c-\x1f]"
# Matches whose offsets are summed up together.
BLOCK = 256
# Characters in a piece of a text's index.
CHUNK = 1000


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+$", "")


def split_ws(col: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty tokens (like ``str.split()``)."""
    return F.filter(F.split(col, rf"(?U){WS}+", -1), lambda t: t != F.lit(""))


def literal_pattern(text: str, ignore_case: bool = False) -> str:
    """A Java regex matching ``text`` literally, optionally in any case."""
    flags = "(?iu)" if ignore_case else ""
    return flags + re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def regex_mentions(text: Column, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, left to right, as
    ``array<struct<mention, start, end>>`` with 0-based, end-exclusive code-point
    offsets.  ``pattern`` must not match the empty string.

    The offsets are running sums over the lengths of the matches and of the pieces
    between them.  ``length`` counts code points, unlike ``regexp_instr``.  The sums run
    inside blocks of ``BLOCK`` matches and then over the blocks, as extending one array
    match by match would copy all earlier matches each time.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = bound(
        matches, lambda found: F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("m"))
    )
    items = "array<struct<mention:string,start:int,end:int>>"

    def extend(acc, x):
        start = acc["pos"] + F.length(x["gap"])
        end = start + F.length(x["m"])
        item = F.struct(x["m"].alias("mention"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("pos"), F.concat(acc["out"], F.array(item)).alias("out"))

    def in_blocks(found):
        empty = F.struct(F.lit(0).alias("pos"), F.array().cast(items).alias("out"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int"))
        return F.transform(numbers, lambda b: F.aggregate(F.slice(found, b * BLOCK + 1, F.lit(BLOCK)), empty, extend))

    def joined(blocks):
        start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("out"))
        step = lambda acc, b: F.struct((acc["pos"] + b["pos"]).alias("pos"), F.concat(acc["out"], F.array(acc["pos"])).alias("out"))
        moved = lambda m, by: F.struct(m["mention"], (m["start"] + by).alias("start"), (m["end"] + by).alias("end"))
        shifted = lambda b, by: F.transform(b["out"], lambda m: moved(m, by))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, start, step)["out"], shifted))

    return bound(bound(pairs, in_blocks), joined).cast(items)


def count_at_most(values: Column, limit: Column) -> Column:
    """How many of ``values``, an ascending array, are at most ``limit``, by binary search.

    ``values`` should be a plain column or bound.
    """
    halvings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def halve(acc, _):
        middle = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        below = (acc["lo"] < acc["hi"]) & (F.get(values, middle) <= limit)
        return F.struct(
            F.when(below, middle + 1).otherwise(acc["lo"]).alias("lo"), F.when(below, acc["hi"]).otherwise(F.least(middle, acc["hi"])).alias("hi")
        )

    return F.aggregate(halvings, F.struct(F.lit(0).alias("lo"), F.size(values).alias("hi")), halve)["lo"]


def text_chunks(text: Column) -> Column:
    """The text in pieces of ``CHUNK`` characters, so that :func:`context` finds a place without
    reading the text from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def context(chunks: Column, start: Column, end: Column, width: int) -> Column:
    """Text from ``width`` characters before ``start`` to ``width`` after ``end``, clipped.

    ``chunks`` are the :func:`text_chunks` of the text, as a plain column.
    """
    lo = F.greatest(F.lit(0), start - F.lit(width))
    hi = end + F.lit(width)
    first = F.floor(lo / CHUNK).cast("int")
    near = F.slice(chunks, first + 1, F.floor(hi / CHUNK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), lo - first * CHUNK + 1, hi - lo)


def contains_whole_word(text: Column, words) -> Column:
    """True when ``text`` holds one of ``words`` as a whole word, in any case."""
    alt = "|".join(re.escape(w) for w in words)
    return text.rlike(rf"(?iU)\b(?:{alt})\b")
