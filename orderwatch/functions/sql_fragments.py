"""Pieces of plain SQL (DuckDB dialect) that state the same rules as the column
functions, used to write independent SQL versions of the tabular jobs."""

from __future__ import annotations

from orderwatch.config import CUTOFF_DATE, NA_TOKENS


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def na(col: str) -> str:
    """The value, or NULL when it equals a missing-value token."""
    tokens = ", ".join(quote(t) for t in NA_TOKENS)
    return f"(CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END)"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def mdy(col: str) -> str:
    """Month/day/four-digit-year text as a DATE; anything else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)"
    )


def amount(col: str) -> str:
    """Export amount text as DECIMAL(38,5); empty or unreadable NULL."""
    cleaned = f"replace(replace({strip(col)}, '$', ''), ',', '')"
    return f"(CASE WHEN {cleaned} <> '' THEN TRY_CAST({cleaned} AS DECIMAL(38,5)) END)"


def is_individual(col: str, types=("individual", "institution-affiliated party")) -> str:
    listed = ", ".join(quote(t) for t in types)
    return f"coalesce(lower({strip(col)}) IN ({listed}), false)"


CUTOFF = f"DATE {quote(CUTOFF_DATE)}"
