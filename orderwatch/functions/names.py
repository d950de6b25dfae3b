"""Short forms of institution names, used to recognise an institution in prose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwatch.config import NAME_SUFFIXES
from orderwatch.functions.text import split_ws


def clean_name(name: Column, suffixes=NAME_SUFFIXES) -> Column:
    """Commas deleted, split on white space, suffix tokens dropped, single spaces."""
    drop = F.array(*[F.lit(s) for s in suffixes])
    tokens = split_ws(F.regexp_replace(name, ",", ""))
    return F.array_join(F.filter(tokens, lambda t: ~F.array_contains(drop, t)), " ")


def name_variants(name: Column, suffixes=NAME_SUFFIXES) -> Column:
    """Sorted distinct variants of a name.

    Always the name itself and its first white-space token (punctuation kept).
    Without ``;`` add the cleaned name.  With ``;`` add each ``;`` piece as it
    stands, each piece cleaned, and the cleaned pieces joined by ``"; "``.  A
    name without any token (empty or white space only) has no variants.
    """
    tokens = split_ws(name)
    pieces = F.split(name, ";", -1)
    cleaned = F.transform(pieces, lambda p: clean_name(p, suffixes))
    with_semicolon = F.concat(
        F.array(name, F.get(tokens, 0)),
        pieces,
        cleaned,
        F.array(F.array_join(cleaned, "; ")),
    )
    without = F.array(name, F.get(tokens, 0), clean_name(name, suffixes))
    variants = F.when(name.contains(";"), with_semicolon).otherwise(without)
    return F.when(name.isNull(), F.lit(None)).when(
        F.size(tokens) == 0, F.array().cast("array<string>")
    ).otherwise(F.array_sort(F.array_distinct(variants)))


def name_forms(name: Column, suffixes=NAME_SUFFIXES) -> Column:
    """Lower-cased cleaned forms of a name: the whole name and each ``;`` piece,
    empty forms dropped.  Two names sharing a form refer to the same firm."""
    parts = F.concat(F.array(name), F.split(name, ";", -1))
    forms = F.transform(parts, lambda p: F.lower(clean_name(p, suffixes)))
    return F.array_distinct(F.filter(forms, lambda f: f != F.lit("")))
