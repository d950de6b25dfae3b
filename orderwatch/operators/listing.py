"""The consumer bureau's paginated order listing.

The listing announces its page count on the bare listing URL; pages
``?page=1 .. count`` are read in order, stopping before the first page without
entries, and entries are taken in page and document order until the first one
dated at or before the cutoff (a take-while, not a filter: newer entries after
an old one are not read).

Each page finds its own candidate stop inside its row; the listing's stop is an
aggregate with one row per listing, joined back by broadcast, so no task has to
walk a whole listing's entries in order.  Ordinals come from a window over the
pages of a listing, which is small next to its entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.config import CONSUMER_BUREAU, LISTING_CUTOFF
from orderwatch.functions.links import resolve_link
from orderwatch.operators.extract import Field, Records, extract_fields
from orderwatch.session import materialize
from orderwatch.sources.pages import is_listing_url, latest_snapshots

PAGE_COUNT = Field("page_count_text", ("input#m-pagination__current-page-0",), "attr:max")
ENTRIES = Records(
    "entries",
    "article.o-post-preview",
    (
        Field("date_raw", ("span.datetime", "time"), "attr:datetime"),
        Field("href", ("h3.o-post-preview__title", "a"), "attr:href"),
        Field("title", ("h3.o-post-preview__title", "a"), "plain"),
    ),
)


def parse_listing_pages(fetches: DataFrame, site=CONSUMER_BUREAU) -> DataFrame:
    """Latest snapshot of every listing URL with its page count text and entries."""
    snaps = latest_snapshots(fetches.where(is_listing_url(site=site)))
    return extract_fields(snaps, [PAGE_COUNT, ENTRIES], keep=["url", "page_key", "fetched_at"])


def page_count_value(text):
    """The announced count as an integer, 1 when absent or not an integer."""
    clean = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(F.when(clean.rlike(r"^[+-]?[0-9]+$"), clean.try_cast("int")), F.lit(1))


def listing_page_count(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", page_count_value(F.col("page_count_text")).alias("page_count"))


def listing_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry: ``url, pos, date_raw, href, title`` (pos from 1)."""
    return parsed.select("url", F.posexplode("entries").alias("p", "e")).select(
        "url",
        (F.col("p") + 1).cast("int").alias("pos"),
        "e.date_raw",
        "e.href",
        "e.title",
    )


def listing_page_urls(parsed: DataFrame, site=CONSUMER_BUREAU) -> DataFrame:
    """``listing, page_no, url`` for pages 1 to the bare listing's count (1 if it has
    no snapshot, and at least 1)."""
    # A global aggregate has one row even when the bare page was never stored.
    counts = parsed.agg(
        F.max(
            F.when(F.col("url") == site.listing_url, page_count_value(F.col("page_count_text")))
        ).alias("n")
    ).select(
        F.lit(site.listing_url).alias("listing"),
        F.greatest(F.coalesce("n", F.lit(1)), F.lit(1)).alias("n"),
    )
    return counts.select(
        "listing", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page_no")
    ).select(
        "listing",
        F.col("page_no").cast("int").alias("page_no"),
        F.concat(F.col("listing"), F.lit("?page="), F.col("page_no").cast("string")).alias("url"),
    )


def listing_pages(page_urls: DataFrame, parsed: DataFrame) -> DataFrame:
    """Pages 1..count with their entries (null without a snapshot) and entry count."""
    return page_urls.join(parsed.select("url", "entries"), "url", "left").withColumn(
        "n_entries", F.size(F.coalesce("entries", F.array().cast(ENTRIES.spark_type()))).cast("int")
    )


def _dated_entries():
    """Each page's entries with their position, undated ones left out."""
    indexed = F.transform(
        F.coalesce(F.col("entries"), F.array().cast(ENTRIES.spark_type())),
        lambda e, i: F.struct((i + 1).cast("int").alias("pos"), e["date_raw"].alias("date_raw"), e["href"].alias("href")),
    )
    return F.filter(indexed, lambda x: x["date_raw"].isNotNull())


def scope_listing(pages: DataFrame, cutoff: str = LISTING_CUTOFF) -> DataFrame:
    """Per page: ``kept`` entries (in order) and ``offset``, the number of kept
    entries on earlier pages; ``stop_page`` is the first page without entries.

    Reading stops before the first page without entries, and at the first dated
    entry at or before the cutoff.  Each page's candidate stop is found inside
    its row; the listing's stop is the least of them, one aggregate row per
    listing joined back by broadcast.  Offsets come from a window over the
    pages (not the entries) of a listing.
    """
    dated = _dated_entries()
    first_old = F.get(F.filter(dated, lambda x: x["date_raw"] <= F.lit(cutoff)), 0)["pos"]
    per_page = pages.withColumn("_dated", dated).withColumn(
        "_stop",
        F.when(F.col("n_entries") == 0, F.struct(F.col("page_no"), F.lit(0).alias("pos"))).when(
            first_old.isNotNull(), F.struct(F.col("page_no"), first_old.alias("pos"))
        ),
    )
    stops = per_page.groupBy("listing").agg(
        F.min("_stop").alias("stop"),
        F.min(F.when(F.col("n_entries") == 0, F.col("page_no"))).alias("stop_page"),
    )
    with_stop = per_page.join(F.broadcast(stops), "listing")
    kept = F.filter(
        "_dated",
        lambda x: F.col("stop").isNull() | (F.struct(F.col("page_no"), x["pos"]) < F.col("stop")),
    )
    scoped = with_stop.withColumn("kept", kept).drop("_dated", "_stop", "stop")
    # Only page numbers and counts are put in order; the entries stay where they are.
    before = Window.partitionBy("listing").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scoped.select("listing", "page_no", F.size("kept").alias("_n")).select(
        "listing", "page_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("int").alias("offset")
    )
    return scoped.join(offsets, ["listing", "page_no"])


def take_until_empty_page(scoped: DataFrame) -> DataFrame:
    """Pages before the first page without entries (all pages if none is empty)."""
    return scoped.where(F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page")))


def take_until_cutoff(scoped: DataFrame) -> DataFrame:
    """``listing, page_no, pos, date_raw, href, ordinal`` of the kept entries."""
    return scoped.select("listing", "page_no", "offset", F.posexplode("kept").alias("i", "e")).select(
        "listing", "page_no", "e.pos", "e.date_raw", "e.href",
        (F.col("offset") + F.col("i") + 1).cast("int").alias("ordinal"),
    )


def scoped_listing(parsed: DataFrame, site=CONSUMER_BUREAU, cutoff: str = LISTING_CUTOFF) -> DataFrame:
    return scope_listing(listing_pages(listing_page_urls(parsed, site), parsed), cutoff)


def order_links(fetches: DataFrame, site=CONSUMER_BUREAU, cutoff: str = LISTING_CUTOFF, parsed=None) -> DataFrame:
    """``ordinal, link, page_no, pos, date_raw``: in-scope order links in listing order."""
    # Parsed listing pages feed two branches (the page count and the pages); compute them once.
    parsed = materialize(parse_listing_pages(fetches, site)) if parsed is None else parsed
    entries = take_until_cutoff(scoped_listing(parsed, site, cutoff))
    return entries.select(
        "ordinal", resolve_link(F.col("href"), site.root).alias("link"), "page_no", "pos", "date_raw"
    )
