"""Attribute dollar amounts in a text to an institution as penalty or redress.

For each amount, the nearest remedy phrase anywhere in the same text decides its
category; the amount counts only if, within a window around it, the phrase and
one short form of the institution's name also appear.  The last qualifying
amount of each category wins.

All of it runs inside the row with built-in array functions: no shuffle and no
Python worker.  Arrays that lambdas read for every amount are computed in a
step of their own (:func:`computed_once`) so the optimizer cannot fold them into
the per-amount lambda and recompute them.

The time for a text grows with its length: of each phrase only the last occurrence
before an amount and the first after it can be nearest, and both are found by binary
search; an amount's context is cut from the pieces of the text around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.config import (
    ATTRIBUTION_WIDTH,
    MONEY_PATTERN,
    PENALTY_WORDS,
    REDRESS_WORDS,
    REMEDY_PHRASES,
)
from orderwatch.functions.money import money_mentions
from orderwatch.functions.names import name_variants
from orderwatch.functions.text import bound, context, count_at_most, literal_pattern, regex_mentions, text_chunks

PHRASE_TYPE = "array<struct<phrase:string,rank:int,start:int,end:int>>"


def computed_once(df: DataFrame) -> DataFrame:
    """A plan step after which the current columns are plain values.

    A one-element ``explode`` is a generator node, which the optimizer does not
    merge into the projections above it, so expensive columns are evaluated once
    per row however often later lambdas read them.
    """
    cols = df.columns
    return df.select(F.explode(F.array(F.struct(*cols))).alias("_row")).select("_row.*")


def _spans(text: Column, phrases) -> list[Column]:
    """For each phrase its occurrences in any case, in order."""
    return [regex_mentions(text, literal_pattern(phrase, ignore_case=True)) for phrase in phrases]


def phrase_mentions(text: Column, phrases=REMEDY_PHRASES) -> Column:
    """Occurrences of each phrase, searched separately in any case, with rank (1-based)."""
    def tag(phrase, rank):
        return lambda m: F.struct(
            F.lit(phrase.lower()).alias("phrase"), F.lit(rank).alias("rank"),
            m["start"].alias("start"), m["end"].alias("end"),
        )

    tagged = [F.transform(own, tag(p, rank)) for rank, (p, own) in enumerate(zip(phrases, _spans(text, phrases)), start=1)]
    return F.concat(*tagged).cast(PHRASE_TYPE)


def span_distance(m_start: Column, m_end: Column, p_start: Column, p_end: Column) -> Column:
    """Gap from an amount to a phrase; a phrase starting exactly at the amount's
    end gets a negative distance."""
    return F.when(p_start > m_end, p_start - m_end).otherwise(m_start - p_end)


def _contains_any(phrase: Column, words) -> Column:
    return F.exists(F.array(*[F.lit(w) for w in words]), lambda w: phrase.contains(w))


def _category(phrase: Column) -> Column:
    """Penalty if the phrase holds a penalty word, else redress if it holds a redress word."""
    return F.when(_contains_any(phrase, PENALTY_WORDS), F.lit("penalty")).when(
        _contains_any(phrase, REDRESS_WORDS), F.lit("redress")
    )


def with_candidates(
    df: DataFrame,
    text: str = "description",
    name: str = "institution",
    phrases=REMEDY_PHRASES,
    width: int = ATTRIBUTION_WIDTH,
    pattern: str = MONEY_PATTERN,
) -> DataFrame:
    """Add ``candidates``: per amount its offsets, nearest phrase, context and tests.

    Each element is ``struct<idx, mention, start, end, phrase, rank, distance,
    context, phrase_ok, name_ok, category>``.
    """
    spans = F.array(*_spans(F.col(text), phrases))
    base = computed_once(
        df.withColumn("_ms", money_mentions(F.col(text), pattern))
        .withColumn("_ps", F.when(F.col(text).isNotNull(), spans))
        .withColumn("_vs", name_variants(F.col(name)))
        .withColumn("_chunks", text_chunks(F.col(text)))
    )
    base = computed_once(base.withColumn("_starts", F.transform("_ps", lambda own: own["start"])))

    def nearest(m):
        def options(rank, phrase):
            own, starts = F.get("_ps", F.lit(rank - 1)), F.get("_starts", F.lit(rank - 1))
            option = lambda p: F.when(p.isNotNull(), F.struct(
                span_distance(m["start"], m["end"], p["start"], p["end"]).alias("distance"),
                F.lit(rank).alias("rank"), p["start"].alias("pstart"), F.lit(phrase.lower()).alias("phrase"),
            ))
            return bound(count_at_most(starts, m["end"]), lambda n: F.array(option(F.get(own, n - 1)), option(F.get(own, n))))

        return F.array_min(F.concat(*[options(rank, phrase) for rank, phrase in enumerate(phrases, start=1)]))

    located = computed_once(
        base.withColumn(
            "_near",
            F.transform(
                F.col("_ms"),
                lambda m, i: F.struct(
                    (i + 1).alias("idx"), m["mention"].alias("mention"), m["start"].alias("start"),
                    m["end"].alias("end"), nearest(m).alias("n"),
                ),
            ),
        )
    )

    def finish(c):
        ctx = F.lower(context(F.col("_chunks"), c["start"], c["end"], width))
        phrase = c["n"]["phrase"]
        return F.struct(
            c["idx"].alias("idx"), c["mention"].alias("mention"), c["start"].alias("start"),
            c["end"].alias("end"), phrase.alias("phrase"), c["n"]["rank"].alias("rank"),
            c["n"]["distance"].alias("distance"), ctx.alias("context"),
            F.coalesce(ctx.contains(F.lower(phrase)), F.lit(False)).alias("phrase_ok"),
            F.coalesce(F.exists(F.col("_vs"), lambda v: ctx.contains(F.lower(v))), F.lit(False)).alias("name_ok"),
            _category(phrase).alias("category"),
        )

    return located.withColumn("candidates", F.transform(F.col("_near"), finish)).drop(
        "_ms", "_ps", "_starts", "_vs", "_chunks", "_near"
    )


def last_qualifying(candidates: Column, category: str) -> Column:
    """Text of the last amount of ``category`` whose phrase and name tests pass."""
    hits = F.filter(
        candidates,
        lambda c: (c["category"] == category) & c["phrase_ok"] & c["name_ok"],
    )
    return F.try_element_at(hits, F.lit(-1))["mention"]


def attribute_amounts(df: DataFrame, text: str = "description", name: str = "institution", **kw) -> DataFrame:
    """Add ``penalty`` and ``redress``: the amounts the text ties to the institution."""
    out = with_candidates(df, text, name, **kw)
    return out.withColumn("penalty", last_qualifying(F.col("candidates"), "penalty")).withColumn(
        "redress", last_qualifying(F.col("candidates"), "redress")
    ).drop("candidates")
