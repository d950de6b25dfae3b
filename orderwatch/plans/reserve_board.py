"""The reserve board's report: in-scope register rows enriched from press releases.

Plan: scope the register first; reduce to latest snapshots only the press pages
some in-scope row links to (a semi-join before the snapshot shuffle); parse each
page once; join the few extracted fields back to the register rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import CUTOFF_DATE, DESCRIPTION_NOT_FOUND, RESERVE_BOARD, TITLE_NOT_FOUND
from orderwatch.operators.press import (
    drop_boilerplate,
    join_paragraphs,
    penalty_with_fallback,
    press_fields,
    with_penalty_amounts,
)
from orderwatch.operators.register import in_scope_register
from orderwatch.sources.pages import is_press_url, latest_snapshots

REPORT_COLUMNS = (
    "row_no", "effective_date", "banking_organization", "action", "url", "termination_date",
    "press_title", "description", "civil_money_penalty", "issues",
)


def press_snapshots(fetches: DataFrame, site=RESERVE_BOARD) -> DataFrame:
    return latest_snapshots(fetches.where(is_press_url(site=site)))


def press_texts(snapshots: DataFrame, site=RESERVE_BOARD) -> DataFrame:
    """``url, press_title, paragraphs, kept, description`` per press page; the
    title is null when the page has none, ``description`` joins the paragraphs
    left after dropping stock sentences."""
    parsed = press_fields(snapshots)
    kept = drop_boilerplate(F.col("paragraphs"), site.stock_sentences)
    return parsed.select(
        "url", "press_title", "paragraphs", kept.alias("kept"), join_paragraphs(kept).alias("description")
    )


def register_press_rows(register: DataFrame, fetches: DataFrame, cutoff: str = CUTOFF_DATE, site=RESERVE_BOARD) -> DataFrame:
    """In-scope register rows with press title and body (null when no page), the
    amounts found in them, and the penalty column."""
    rows = in_scope_register(register, cutoff, site)
    wanted = rows.select("url").where(F.col("url").isNotNull()).distinct()
    pages = latest_snapshots(fetches.where(is_press_url(site=site)).join(wanted, "url", "left_semi"))
    texts = press_texts(pages, site).select("url", "press_title", "description", F.lit(True).alias("_found"))
    joined = rows.join(texts, "url", "left")
    amounts = with_penalty_amounts(joined)
    return amounts.withColumn(
        "civil_money_penalty",
        penalty_with_fallback(F.col("action"), F.col("title_amount"), F.col("body_amount")),
    ).withColumn(
        "issues",
        F.when(F.col("_found").isNull(), F.array(F.lit("page_missing"))).otherwise(
            F.array().cast("array<string>")
        ),
    )


def reserve_board_report(register: DataFrame, fetches: DataFrame, cutoff: str = CUTOFF_DATE, site=RESERVE_BOARD) -> DataFrame:
    """One row per in-scope register row; sentinels stand in for a missing page."""
    rows = register_press_rows(register, fetches, cutoff, site)
    missing = F.col("_found").isNull()
    return rows.withColumn(
        "press_title",
        F.when(missing, F.lit(TITLE_NOT_FOUND)).otherwise(F.coalesce("press_title", F.lit(TITLE_NOT_FOUND))),
    ).withColumn(
        "description", F.when(missing, F.lit(DESCRIPTION_NOT_FOUND)).otherwise(F.col("description"))
    ).select(*REPORT_COLUMNS)
