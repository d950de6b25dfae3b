"""Watching the stored pages: failures, layout drift, status changes, page changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.detail import RAW_FIELDS, detail_labels_expr
from orderwatch.operators.extract import Field, extract_fields
from orderwatch.session import materialize
from orderwatch.sources.pages import is_detail_url, is_press_url, is_successful, page_kind

LAYOUT_PROBES = (
    Field("has_entry", ("article.o-post-preview",), "exists"),
    Field("has_heading", ("div.o-item-introduction h1",), "exists"),
    Field("has_lead", ("p:nth-child(1)",), "exists"),
    Field("has_title", (".title",), "exists"),
)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL (user info and port removed)."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def fetch_failure_report(fetches: DataFrame) -> DataFrame:
    failed = ~F.coalesce(is_successful(), F.lit(False))
    return fetches.groupBy(url_host(F.col("url")).alias("host"), utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"), F.count_if(failed).cast("bigint").alias("failures")
    )


def layout_change_monitor(fetches: DataFrame) -> DataFrame:
    """Per page kind and UTC month: successful fetches, and those lacking the
    element their extraction depends on.  Every successful fetch is parsed."""
    ok = fetches.where(is_successful()).withColumn("kind", page_kind()).where(F.col("kind").isNotNull())
    probed = extract_fields(ok.select("kind", "fetched_at", "html"), LAYOUT_PROBES, keep=["kind", "fetched_at"])
    missing = (
        F.when(F.col("kind") == "listing", ~F.col("has_entry"))
        .when(F.col("kind") == "detail", ~(F.col("has_heading") & F.col("has_lead")))
        .otherwise(~F.col("has_title"))
    )
    return probed.groupBy("kind", F.trunc(utc_date(F.col("fetched_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"), F.count_if(missing).cast("bigint").alias("missing")
    )


def layout_change_alerts(monthly: DataFrame, months: int = 3, jump: float = 0.2) -> DataFrame:
    """``kind, month, pages, missing, share, prior_share``: months in which the
    share of fetches lacking their key element rose by at least ``jump`` over
    the pooled share of the kind's previous ``months`` months with fetches.

    ``monthly`` is :func:`layout_change_monitor` output: one row per page kind
    and month, so the window per kind spans months, not fetches.  ``pages`` tells
    how many fetches an alert rests on; months with few are reported too.
    """
    prior = Window.partitionBy("kind").orderBy("month").rowsBetween(-months, -1)
    share = F.col("missing") / F.col("pages")
    prior_share = F.sum("missing").over(prior) / F.sum("pages").over(prior)
    return (
        monthly.select("kind", "month", "pages", "missing", share.alias("share"), prior_share.alias("prior_share"))
        .where(F.col("prior_share").isNotNull())
        .where(F.col("share") - F.col("prior_share") >= jump)
    )


def status_changes(fetches: DataFrame) -> DataFrame:
    """Consecutive successful fetches of a detail page whose shown status differs.

    Each successful fetch is parsed for its status.  Pairs are found per URL and
    UTC day with a window, and across day boundaries from each day's first and
    last fetch, so a URL fetched very often is still spread over many tasks.
    """
    ok = fetches.where(is_detail_url() & is_successful())
    parsed = extract_fields(
        ok.select("url", "fetched_at", "page_key", "html"),
        [RAW_FIELDS["h4_texts"], RAW_FIELDS["status_raw"]],
        keep=["url", "fetched_at", "page_key"],
    )
    labelled = F.array_contains(detail_labels_expr(), F.lit("Status"))
    # The statuses feed both the within-day and the across-day pairs; checkpoint
    # them so each fetch is parsed once.
    rows = materialize(parsed.select(
        "url", "fetched_at", "page_key",
        F.when(labelled, F.array_join("status_raw", ", ")).alias("status"),
        utc_date(F.col("fetched_at")).alias("_day"),
    ))
    order = Window.partitionBy("url", "_day").orderBy("fetched_at", "page_key")
    within = rows.select(
        "url",
        F.lag("fetched_at").over(order).alias("from_fetched_at"),
        F.lag("page_key").over(order).alias("_prev_key"),
        F.col("fetched_at").alias("to_fetched_at"),
        F.lag("status").over(order).alias("old_status"),
        F.col("status").alias("new_status"),
    ).where(F.col("_prev_key").isNotNull()).drop("_prev_key")
    days = rows.groupBy("url", "_day").agg(
        F.min(F.struct("fetched_at", "page_key", "status")).alias("first"),
        F.max(F.struct("fetched_at", "page_key", "status")).alias("last"),
    )
    by_day = Window.partitionBy("url").orderBy("_day")
    across = days.select("url", "first", F.lag("last").over(by_day).alias("prev")).where(
        F.col("prev").isNotNull()
    ).select(
        "url",
        F.col("prev.fetched_at").alias("from_fetched_at"),
        F.col("first.fetched_at").alias("to_fetched_at"),
        F.col("prev.status").alias("old_status"),
        F.col("first.status").alias("new_status"),
    )
    pairs = within.unionByName(across)
    return pairs.where(~F.col("old_status").eqNullSafe(F.col("new_status")))


def report_changes(fetches: DataFrame, t1="2024-01-01", t2="2024-12-31") -> DataFrame:
    """Detail and press pages added, removed or changed between instants ``t1 < t2``.

    The state of a URL at ``t`` is its last fetch at or before ``t``; it is present
    when that fetch succeeded.  HTML is compared by SHA-256 digest and length, so
    page bodies never cross the shuffle.
    """
    t1, t2 = (F.lit(_instant(t)).cast("timestamp") for t in (t1, t2))
    pages = fetches.where(is_detail_url() | is_press_url())
    state = F.struct(
        "fetched_at", "page_key",
        F.coalesce(is_successful(), F.lit(False)).alias("ok"),
        F.sha2(F.col("html"), 256).alias("digest"), F.length("html").alias("size"),
    )
    at = pages.groupBy("url").agg(
        F.max(F.when(F.col("fetched_at") <= t1, state)).alias("s1"),
        F.max(F.when(F.col("fetched_at") <= t2, state)).alias("s2"),
    )
    p1 = F.coalesce(F.col("s1.ok"), F.lit(False))
    p2 = F.coalesce(F.col("s2.ok"), F.lit(False))
    same = (F.col("s1.digest") == F.col("s2.digest")) & (F.col("s1.size") == F.col("s2.size"))
    change = (
        F.when(p2 & ~p1, F.lit("added"))
        .when(p1 & ~p2, F.lit("removed"))
        .when(p1 & p2 & ~same, F.lit("changed"))
    )
    return at.select("url", change.alias("change")).where(F.col("change").isNotNull())


def run_changes(old: DataFrame, new: DataFrame, key: str, columns) -> DataFrame:
    """``key, change, changed_fields``: rows of a report added, removed or
    changed between two runs.

    A key may repeat within a run (a link listed twice), so each run is reduced
    per key to its row count, a fingerprint (the sum of 64-bit hashes of each
    row's JSON, which keeps the null positions) and its least row; the two
    sides then join one row against one row.  A key is ``changed`` when its
    count or fingerprint differs, and ``changed_fields`` lists the columns in
    which the least rows differ.
    """
    def side(df):
        row = F.struct(*[F.col(c) for c in columns])
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(F.to_json(row)).cast("decimal(38,0)")).alias("h"),
            F.min(row).alias("r"),
        )

    a, b = side(old).alias("a"), side(new).alias("b")
    joined = a.join(b, key, "full_outer")
    fields = F.filter(
        F.array(*[F.when(~F.col(f"a.r.{c}").eqNullSafe(F.col(f"b.r.{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("a.n").isNull(), F.lit("added"))
        .when(F.col("b.n").isNull(), F.lit("removed"))
        .when((F.col("a.n") != F.col("b.n")) | (F.col("a.h") != F.col("b.h")), F.lit("changed"))
    )
    return joined.select(
        key, change.alias("change"),
        F.when(change == "changed", fields).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    ).where(F.col("change").isNotNull())


def as_of(fetches: DataFrame, t) -> DataFrame:
    """The fetches made at or before instant ``t``."""
    return fetches.where(F.col("fetched_at") <= F.lit(_instant(t)).cast("timestamp"))


def _instant(t) -> str:
    """An instant as UTC text; a bare date means its midnight."""
    if isinstance(t, dt.datetime):
        return t.strftime("%Y-%m-%d %H:%M:%S") + "+00:00"
    if isinstance(t, dt.date):
        return t.isoformat() + " 00:00:00+00:00"
    text = str(t)
    return text if ("+" in text[10:] or text.endswith("Z")) else (text + (" 00:00:00" if len(text) == 10 else "") + "+00:00")


# Plain SQL versions over ``web_pages``.
FETCH_FAILURE_REPORT_SQL = """
SELECT lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host,
       CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS fetches,
       CAST(count_if(http_status IS NULL OR http_status <> 200 OR html IS NULL) AS BIGINT) AS failures
FROM web_pages GROUP BY 1, 2
"""

_DETAIL = "https://www.consumer-bureau.example/enforcement/actions/"
_PRESS = "https://www.reserve-board.example/newsevents/pressreleases/"


def _state_at(instant: str) -> str:
    return f"""
  SELECT url, coalesce(http_status = 200 AND html IS NOT NULL, false) AS ok, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_key DESC) AS rn
    FROM pages WHERE fetched_at <= TIMESTAMPTZ '{instant}'
  ) WHERE rn = 1"""


REPORT_CHANGES_SQL = f"""
WITH pages AS (
  SELECT * FROM web_pages
  WHERE (starts_with(url, '{_DETAIL}') AND length(url) > {len(_DETAIL)}
         AND substr(url, {len(_DETAIL) + 1}, 1) NOT IN ('?', '#', '/'))
     OR (starts_with(url, '{_PRESS}') AND length(url) > {len(_PRESS)})
), s1 AS ({_state_at("2024-01-01 00:00:00+00")}
), s2 AS ({_state_at("2024-12-31 00:00:00+00")}
)
SELECT url, change FROM (
  SELECT coalesce(s1.url, s2.url) AS url,
         CASE WHEN coalesce(s2.ok, false) AND NOT coalesce(s1.ok, false) THEN 'added'
              WHEN coalesce(s1.ok, false) AND NOT coalesce(s2.ok, false) THEN 'removed'
              WHEN s1.ok AND s2.ok AND s1.html <> s2.html THEN 'changed' END AS change
  FROM s1 FULL OUTER JOIN s2 ON s1.url = s2.url
) WHERE change IS NOT NULL
"""
