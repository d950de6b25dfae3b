"""The take-while over listing pages: page count, empty pages and the cutoff."""

import datetime as dt

import pytest

from orderwatch.config import ConsumerBureauSite
from orderwatch.operators.listing import order_links

NEW = "2023-03-01T00:00:00"
OLD = "2021-06-01T00:00:00"


def entry(slug, date=NEW, with_time=True):
    stamp = f'<time datetime="{date}">X</time>' if with_time else ""
    return (
        f'<article class="o-post-preview"><span class="datetime">{stamp}</span>'
        f'<h3 class="o-post-preview__title"><a href="/enforcement/actions/{slug}/">{slug}</a></h3></article>'
    )


def page(entries, count=None):
    head = f'<input id="m-pagination__current-page-0" max="{count}">' if count is not None else ""
    return f"<html><body><main>{head}{''.join(entries)}</main></body></html>"


CASES = {
    "LS1": ([[entry("a"), entry("b")], [entry("c")]], 2, ["a", "b", "c"]),
    "LS2": ([[entry("a"), entry("old", OLD), entry("b")], [entry("c")]], 2, ["a"]),
    "LS3": ([[entry("a"), entry("x", "2022-01-01T00:00:00"), entry("b")]], 1, ["a"]),
    "LS4": ([[entry("a"), entry("x", "2022-01-01T00:00:00-05:00"), entry("b")]], 1, ["a", "x", "b"]),
    "LS5": ([[entry("a"), entry("x", with_time=False), entry("b")]], 1, ["a", "b"]),
    "LS6": ([[entry("a")], [], [entry("c")]], 3, ["a"]),
    "LS7": ([[entry("a")], [entry("b")]], None, ["a"]),
    "LS8": ([[entry("a")], [entry("a")]], 2, ["a", "a"]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_listing_cases(spark, case):
    pages, count, want = CASES[case]
    site = ConsumerBureauSite(root=f"https://{case.lower()}.example")
    t = dt.datetime(2024, 1, 1)
    rows = [(1, site.listing_url, t, 200, page([], count))]
    for n, entries in enumerate(pages, start=1):
        rows.append((n + 1, f"{site.listing_url}?page={n}", t, 200, page(entries, count)))
    fetches = spark.createDataFrame(rows, "page_key bigint, url string, fetched_at timestamp, http_status int, html string")
    got = order_links(fetches, site).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in got] == list(range(1, len(want) + 1))
    assert [r["link"] for r in got] == [f"{site.root}/enforcement/actions/{s}/" for s in want]
