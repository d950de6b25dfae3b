"""Order links as they first appear on the listing, tracked over a stream of fetches.

Every successful fetch of a listing page counts, not only the latest.  The stream parses
listing fetches and appends the links that each one shows to a Parquet table.  The
result reduces that narrow table per link, so late rows still move ``first_seen``
earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.config import CONSUMER_BUREAU
from orderwatch.functions.links import resolve_link
from orderwatch.operators.extract import Field, Records, extract_fields
from orderwatch.session import work_dir
from orderwatch.sources.pages import is_listing_url, is_successful
from orderwatch.streaming.page_refresh import append_stream, fetch_stream

SHOWN_SCHEMA = "page_key bigint, fetched_at timestamp, link string"
ENTRY_LINKS = Records(
    "entries", "article.o-post-preview", (Field("href", ("h3.o-post-preview__title", "a"), "attr:href"),)
)


def shown_links(fetches: DataFrame, site=CONSUMER_BUREAU) -> DataFrame:
    """``page_key, fetched_at, link`` for every entry of every successful listing fetch."""
    ok = fetches.where(is_listing_url(site=site) & is_successful())
    parsed = extract_fields(ok.select("page_key", "fetched_at", "html"), [ENTRY_LINKS], keep=["page_key", "fetched_at"])
    hrefs = parsed.select("page_key", "fetched_at", F.explode(F.array_distinct(F.col("entries.href"))).alias("href"))
    return hrefs.select("page_key", "fetched_at", resolve_link(F.col("href"), site.root).alias("link")).where(F.col("link").isNotNull())


def link_sightings(shown: DataFrame) -> DataFrame:
    """``link, first_seen, sightings``: the earliest fetch that shows a link and how many do."""
    return shown.groupBy("link").agg(F.min("fetched_at").alias("first_seen"), F.count_distinct("page_key").alias("sightings"))


def new_links_stream(spark: SparkSession, source_path: str, table: str, checkpoint: str, schema) -> DataFrame:
    """Consume all fetch files available under ``source_path`` and return the links seen so far."""
    append_stream(shown_links(fetch_stream(spark, source_path, schema)), table, checkpoint).awaitTermination()
    return link_sightings(spark.read.schema(SHOWN_SCHEMA).parquet(table))


def new_links_stream_job(spark: SparkSession, base: str) -> DataFrame:
    table = f"{base.rstrip('/')}/web_pages.parquet"
    schema = spark.read.parquet(table).schema
    # A glob, so the stream reads the table whether it is one file or a folder.
    source = f"{base.rstrip('/')}/web_pages[.]parquet"
    root = work_dir(spark, "new_links")
    return new_links_stream(spark, source, f"{root}/table", f"{root}/checkpoint", schema)
