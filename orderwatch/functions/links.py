"""Resolve links against a site root (RFC 3986 reference resolution).

Most links are absolute or plain root-relative paths; those are resolved with
built-in expressions.  The rest (relative paths, dot segments, protocol-relative
links, queries, odd spacing) go to a vectorised pandas UDF over the standard
library's ``urljoin``, so the exact rules apply without a per-row Python call
on the common path.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*://[^\s]*$"
_PLAIN_PATH = r"^/[^/\s\\]([^\s\\]*)$"
_DOT_SEGMENT = r"(^|/)\.\.?(/|$|\?|#)"


@F.pandas_udf(T.StringType())
def _urljoin_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series(
        [None if h is None else urljoin(b, h) for b, h in zip(base, href)], dtype=object
    )


def resolve_link(href: Column, base: str) -> Column:
    """``href`` resolved against ``base``; null stays null."""
    plain = href.rlike(_PLAIN_PATH) & ~href.rlike(_DOT_SEGMENT)
    absolute = href.rlike(_ABSOLUTE)
    root = base.rstrip("/")
    # A Python UDF is evaluated for every row, so hand it only the links that need
    # it; the others arrive as nulls and cost next to nothing.
    rare = F.when(~(absolute | plain), href)
    return (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(absolute, href)
        .when(plain, F.concat(F.lit(root), href))
        .otherwise(_urljoin_udf(F.lit(base), rare))
    )


def complete_root_relative(url: Column, base: str) -> Column:
    """Resolve only values starting with ``/`` (including ``//host`` links); any
    other value, and null, is unchanged."""
    return F.when(url.startswith("/"), resolve_link(url, base)).otherwise(url)
