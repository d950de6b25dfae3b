"""Stored page fetches: scans, page kinds and the latest snapshot per URL.

Every fetch of a URL is a row ``(page_key, url, fetched_at, http_status, html)``.
A fetch is successful when its status is 200 and it has HTML.  The latest
snapshot of a URL is its successful fetch with the greatest ``fetched_at``, ties
to the greatest ``page_key``.

The reduction to snapshots finds the winning fetch of each URL on narrow columns and
fetches its HTML afterwards.  A Bloom filter of the winning page keys, a small table of
bits, drops the HTML of old snapshots where it is read, so it is neither shuffled nor
sorted.  The aggregation's partial step runs before its shuffle, so a URL fetched millions
of times (the first listing page) leaves each map task as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import CONSUMER_BUREAU, RESERVE_BOARD

FETCH_COLUMNS = ("page_key", "url", "fetched_at", "http_status", "html")
#: Rows of a Bloom filter table, at most; each has 64 bits, of which a key sets three in one row.
FILTER_ROWS = 1 << 21


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("page_key"), F.lit(buckets)).cast("int").alias("bucket")


def write_page_store(fetches: DataFrame, store: str, buckets: int = 64) -> None:
    """Add the HTML of ``fetches`` to a store of packed pages.

    A page goes to a bucket by its key.  Each call adds one file to every bucket it has pages
    for, with many pages in the order of their keys, so readers open a few files whatever the
    number of pages.  Take about one bucket for every gigabyte of HTML that a call adds.
    """
    pages = fetches.where(F.col("html").isNotNull()).select("page_key", "html", _bucket(buckets))
    dealt = pages.repartition("bucket").sortWithinPartitions("bucket", "page_key")
    dealt.write.mode("append").partitionBy("bucket").parquet(store)


def read_page_store(spark: SparkSession, store: str, manifest: DataFrame, buckets: int = 64) -> DataFrame:
    """The fetches of ``manifest`` with their HTML from a store of packed pages.

    ``manifest`` gives each fetch's ``page_key, url, fetched_at, http_status``; a fetch
    without a stored page has null HTML.  ``buckets`` is the number the store was written with.
    Buckets that hold none of the fetches aren't read.
    """
    pages = spark.read.schema("page_key long, html string, bucket int").parquet(store)
    meta = manifest.select("page_key", "url", "fetched_at", "http_status", _bucket(buckets))
    return meta.join(pages, ["bucket", "page_key"], "left").select(*FETCH_COLUMNS)


def is_successful() -> Column:
    """Status 200 and HTML present."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def successful(fetches: DataFrame) -> DataFrame:
    return fetches.where(is_successful())


def _filter_row(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS)).cast("int")


def _filter_bits(key: Column) -> Column:
    """Three bits of 64 that stand for ``key``."""
    h = F.xxhash64(F.lit(1), key)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(h, 8 * i), F.lit(64)).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2))


def maybe_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and few others, without a shuffle of ``rows``.

    The keys are put into a Bloom filter that is sent to every task.  It has at most
    ``FILTER_ROWS`` rows however many keys there are; above some ten million keys it lets
    more and more other rows through, so join with ``keys`` afterwards.
    """
    held = keys.groupBy(_filter_row(F.col(key)).alias("_row")).agg(F.bit_or(_filter_bits(F.col(key))).alias("_bits"))
    wanted = _filter_bits(F.col(key))
    return (
        rows.withColumn("_row", _filter_row(F.col(key))).join(F.broadcast(held), "_row")
        .where(F.col("_bits").bitwiseAND(wanted) == wanted).drop("_row", "_bits")
    )


def latest_snapshots(fetches: DataFrame, count_fetches: bool = False) -> DataFrame:
    """One row per URL with a successful fetch: ``url, page_key, fetched_at, html``.

    With ``count_fetches`` also ``fetches``: every row of that URL, failed ones
    included.  Page keys are unique.
    """
    ok = fetches.where(is_successful())
    winners = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_key")).alias("s")).select("url", "s.page_key", "s.fetched_at")
    pages = maybe_in(ok.select("url", "page_key", "html"), winners, "page_key")
    if count_fetches:
        winners = winners.join(fetches.groupBy("url").agg(F.count(F.lit(1)).alias("fetches")), "url")
    # The narrow side is hashed, so that HTML isn't sorted.
    found = pages.join(winners.hint("shuffle_hash"), ["url", "page_key"])
    return found.select("url", "page_key", "fetched_at", "html", *(["fetches"] if count_fetches else []))


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that are not successful, with the reason."""
    return fetches.where(~F.coalesce(is_successful(), F.lit(False))).withColumn(
        "reason",
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .otherwise(F.lit("no_html")),
    )


# -- page kinds -----------------------------------------------------------

def is_listing_url(url: Column = None, site=CONSUMER_BUREAU) -> Column:
    """The bare listing URL, with or without a ``?page=`` query."""
    u = F.col("url") if url is None else url
    return (u == site.listing_url) | u.startswith(site.listing_url + "?page=")


def is_detail_url(url: Column = None, site=CONSUMER_BUREAU) -> Column:
    """An order page: the listing path followed by a further path segment."""
    u = F.col("url") if url is None else url
    rest = F.substr(u, F.lit(len(site.listing_url) + 1))
    return u.startswith(site.listing_url) & (F.length(rest) > 0) & ~rest.startswith("?") & ~rest.startswith("#") & ~rest.startswith("/")


def is_press_url(url: Column = None, site=RESERVE_BOARD) -> Column:
    u = F.col("url") if url is None else url
    return u.startswith(site.press_prefix) & (F.length(u) > len(site.press_prefix))


def page_kind(url: Column = None) -> Column:
    return (
        F.when(is_listing_url(url), F.lit("listing"))
        .when((F.col("url") if url is None else url).startswith(CONSUMER_BUREAU.listing_url), F.lit("detail"))
        .when(is_press_url(url), F.lit("press"))
    )


# Latest successful snapshot per URL with its fetch count, in plain SQL.
PAGE_SNAPSHOT_INGEST_SQL = """
WITH ranked AS (
  SELECT url, page_key, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_key DESC) AS rn
  FROM web_pages WHERE http_status = 200 AND html IS NOT NULL
), counts AS (
  SELECT url, CAST(count(*) AS BIGINT) AS fetches FROM web_pages GROUP BY url
)
SELECT r.url, r.page_key, r.fetched_at, r.html, c.fetches
FROM ranked r JOIN counts c ON r.url = c.url WHERE r.rn = 1
"""
