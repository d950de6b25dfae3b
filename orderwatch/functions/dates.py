"""Date text of registers, exports and order pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwatch.config import MONTHS


def parse_mdy(text: Column) -> Column:
    """Month/day/year with one- or two-digit month and day and a four-digit year,
    the whole text, and a real calendar date; otherwise null."""
    shape = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shape, F.try_to_date(text, "M/d/yyyy"))


def parse_display_date(text: Column) -> Column:
    """Display dates like ``MAR 01, 2023``: upper-case English month, two-digit
    day, comma, four-digit year; otherwise null."""
    shape = r"^(" + "|".join(MONTHS) + r") ([0-9]{2}), ([0-9]{4})$"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(text, shape, 1))
    iso = F.concat_ws(
        "-", F.regexp_extract(text, shape, 3), F.lpad(month.cast("string"), 2, "0"), F.regexp_extract(text, shape, 2)
    )
    return F.when(text.rlike(shape), F.try_to_date(iso, "yyyy-MM-dd"))


def iso_date_part(text: Column) -> Column:
    """The calendar date written at the start of an ISO date-time text, no zone shift."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
