"""Stored pages: the packed store and the latest snapshot of each URL."""

import datetime
import os
import random

from pyspark.sql import functions as F

from orderwatch.sources import pages

FETCH = "page_key long, url string, fetched_at timestamp, http_status int, html string"


def _fetches() -> list:
    """Made-up fetches: failures, equal times, and one URL with most of the rows."""
    rng = random.Random(8)
    start = datetime.datetime(2024, 1, 1)
    return [
        (key, rng.choice(["hot"] * 9 + [f"u{i}" for i in range(40)]), start + datetime.timedelta(days=rng.randrange(20)),
         rng.choice([200, 200, 200, 404, None]), rng.choice([None, f"<p>é {key}</p>", f"{key}\r\n"]))
        for key in rng.sample(range(10**9), 800)
    ]


def test_latest_snapshots_match_plain_python(spark, monkeypatch):
    rows = _fetches()
    best, counts = {}, {}
    for key, url, at, status, html in rows:
        counts[url] = counts.get(url, 0) + 1
        if status == 200 and html is not None:
            best[url] = max(best.get(url, (at, -1, "")), (at, key, html))
    want = {(url, key, at, html, counts[url]) for url, (at, key, html) in best.items()}
    fetches = spark.createDataFrame(rows, FETCH).repartition(5)
    for size in (pages.FILTER_ROWS, 1):  # a filter with one row lets many others through
        monkeypatch.setattr(pages, "FILTER_ROWS", size)
        assert {tuple(r) for r in pages.latest_snapshots(fetches, count_fetches=True).collect()} == want
        assert {tuple(r) for r in pages.latest_snapshots(fetches).collect()} == {r[:4] for r in want}
    assert pages.latest_snapshots(fetches.limit(0)).count() == 0


def test_filter_drops_nearly_all_other_rows(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "k")
    left = pages.maybe_in(rows, rows.where("k % 50 = 0"), "k")
    assert left.where("k % 50 = 0").count() == 2000 and left.count() < 2100


def test_packed_pages_are_read_back_from_few_files(spark, scratch):
    fetches = spark.createDataFrame(_fetches(), FETCH)
    store = os.path.join(scratch, "store")
    pages.write_page_store(fetches.where("page_key % 2 = 0"), store, 4)
    pages.write_page_store(fetches.where("page_key % 2 = 1"), store, 4)
    files = [f for _, _, names in os.walk(store) for f in names if f.endswith(".parquet")]
    assert len(files) <= 8
    found = pages.read_page_store(spark, store, fetches.drop("html"), 4)
    assert sorted(found.collect(), key=str) == sorted(fetches.select(*pages.FETCH_COLUMNS).collect(), key=str)
    one = pages.read_page_store(spark, store, fetches.drop("html").where(F.col("page_key") == _fetches()[0][0]), 4)
    assert one.count() == 1


def test_page_kinds(spark):
    listing, press = "https://www.consumer-bureau.example/enforcement/actions/", "https://www.reserve-board.example/newsevents/pressreleases/"
    kinds = {listing: "listing", listing + "?page=2": "listing", listing + "acme/": "detail", listing + "?sort=x": "detail", press + "a.htm": "press", "https://x.example/": None}
    rows = spark.createDataFrame([(u,) for u in kinds], "url string")
    assert {r.url: r.kind for r in rows.withColumn("kind", pages.page_kind()).collect()} == kinds
