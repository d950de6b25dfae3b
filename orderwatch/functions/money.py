"""Dollar amounts in prose: find them, read their exact value, and display them."""

from __future__ import annotations

import sys
import unicodedata
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwatch.config import MONEY_PATTERN
from orderwatch.functions.text import regex_mentions, strip_ws

AMOUNT_TYPE = "decimal(38,5)"
DISPLAY_PATTERN = "#,##0.###"

# Every Unicode decimal digit and its value, so amounts written in any script
# read the same as ASCII ones (the money pattern's \d accepts them all).
_DIGITS = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
_NON_ASCII_DIGITS = "".join(d for d in _DIGITS if not "0" <= d <= "9")
_ASCII_VALUES = "".join(str(unicodedata.digit(d)) for d in _NON_ASCII_DIGITS)

_SCALES = (("thousand", 10**3), ("million", 10**6), ("billion", 10**9))


def money_mentions(text: Column, pattern: str = MONEY_PATTERN) -> Column:
    """``array<struct<mention, start, end>>`` of every dollar amount in ``text``."""
    return regex_mentions(text, "(?U)" + pattern)


def ascii_digits(col: Column) -> Column:
    return F.translate(col, _NON_ASCII_DIGITS, _ASCII_VALUES)


def parse_amount(text: Column) -> Column:
    """Exact value of an amount such as ``$1.2 billion``, ``$5million`` or ``2,500,000``.

    ``$`` and ``,`` are removed, the leading number is read exactly and multiplied
    by the scale word that ends the text, after any white space.  Text of another
    shape gives null.
    """
    s = ascii_digits(F.regexp_replace(strip_ws(text), "[$,]", ""))
    shape = r"(?U)^([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(thousand|million|billion)?$"
    number = F.regexp_extract(s, shape, 1)
    word = F.regexp_extract(s, shape, 2)
    value = F.when(number != "", number).try_cast(AMOUNT_TYPE)
    scale = F.lit(1)
    for name, factor in _SCALES:
        scale = F.when(word == name, F.lit(Decimal(factor))).otherwise(scale)
    return F.try_multiply(value, scale).cast(AMOUNT_TYPE)


def format_amount(amount: Column) -> Column:
    """Display text: thousands separators, at most three decimals (half to even),
    trailing zeros and a bare point removed.  ``2500000`` gives ``2,500,000``."""
    return F.call_function("format_number", amount.cast(AMOUNT_TYPE), F.lit(DISPLAY_PATTERN))


def parse_amount_text(text: Column) -> Column:
    """An export's amount cell (``$25,000``, `` 25,000.00 ``, ``0``) as a decimal;
    empty, null or unreadable gives null."""
    s = F.regexp_replace(strip_ws(text), "[$,]", "")
    return F.when(s != "", s).try_cast(AMOUNT_TYPE)
