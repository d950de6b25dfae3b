"""The reserve board's press releases: title, body, and the penalty they state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.config import ATTACHMENT_CHECK, PENALTY_KEYWORDS, PRESS_BODY_WIDTH, RESERVE_BOARD
from orderwatch.functions.money import format_amount, money_mentions, parse_amount
from orderwatch.functions.text import contains_whole_word, context, text_chunks
from orderwatch.operators.attribution import computed_once
from orderwatch.operators.extract import Field, extract_fields

PRESS_TITLE = Field("press_title", (".title",), "rendered")
PRESS_PARAGRAPHS = Field("paragraphs", ("div.col-xs-12.col-sm-8.col-md-8 p",), "rendered", many=True)


def press_fields(snapshots: DataFrame) -> DataFrame:
    """``press_title`` (null when the page has no title element) and ``paragraphs``."""
    keep = [c for c in snapshots.columns if c != "html"]
    return extract_fields(snapshots, [PRESS_TITLE, PRESS_PARAGRAPHS], keep=keep)


def drop_boilerplate(paragraphs: Column, stock=RESERVE_BOARD.stock_sentences) -> Column:
    """Paragraphs without any that contain a stock sentence (case-sensitive)."""
    sentences = F.array(*[F.lit(s) for s in stock])
    return F.filter(paragraphs, lambda p: ~F.exists(sentences, lambda s: p.contains(s)))


def join_paragraphs(paragraphs: Column) -> Column:
    """Kept paragraphs joined by newlines; none gives ``''``."""
    return F.array_join(paragraphs, "\n")


def first_penalty_amount(text: Column, chunks: Column | None = None, width: int = PRESS_BODY_WIDTH, keywords=PENALTY_KEYWORDS) -> Column:
    """Text of the first amount whose context holds a whole penalty word.

    The context is the whole text.  With ``chunks``, the text's ``text_chunks``, it is
    ``width`` characters either side of the amount, clipped to the text, with word edges
    tested inside the slice.  Both should be plain columns (see ``computed_once``).
    """
    mentions = money_mentions(text)
    if chunks is not None:
        hits = F.filter(
            mentions, lambda m: contains_whole_word(context(chunks, m["start"], m["end"], width), keywords)
        )
        return F.get(hits, 0)["mention"]
    return F.when(contains_whole_word(text, keywords), F.get(mentions, 0)["mention"])


def is_penalty_action(action: Column) -> Column:
    """The action names a civil money penalty, in any case; null is false."""
    return F.coalesce(F.lower(action).contains("civil money penalty"), F.lit(False))


def with_penalty_amounts(df: DataFrame, title: str = "press_title", body: str = "description") -> DataFrame:
    """Add ``title_amount`` (context: the whole title) and ``body_amount`` (context:
    100 characters either side)."""
    base = computed_once(df.withColumn("_chunks", text_chunks(F.col(body))))
    return base.withColumn("title_amount", first_penalty_amount(F.col(title))).withColumn(
        "body_amount", first_penalty_amount(F.col(body), F.col("_chunks"))
    ).drop("_chunks")


def penalty_with_fallback(action: Column, title_amount: Column, body_amount: Column) -> Column:
    """For penalty actions: the title's amount, else the body's, displayed; else the
    review flag.  Other actions give null."""
    found = F.coalesce(title_amount, body_amount)
    return F.when(
        is_penalty_action(action),
        F.coalesce(format_amount(parse_amount(found)), F.lit(ATTACHMENT_CHECK)),
    )
