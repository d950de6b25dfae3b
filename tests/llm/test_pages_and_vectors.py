"""Page archives, visible text and near-duplicate vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
import zstandard

from orderwatch.llm import vectors, warc
from orderwatch.llm.html_text import visible_text


def _pages() -> list:
    """Made-up pages with equal, short, empty and null payloads."""
    shared = "<p>" + "shared text " * 20 + "</p>"
    rows = [(i, f"http://a.example/{i}", f"<html>{'page %d ' % i * 30}é</html>") for i in range(60)]
    rows += [(100, None, shared), (90, "http://b.example/\r\nX: 1", shared), (95, "u", shared), (101, "u", "short"), (102, "u", "short")]
    return rows + [(103, "u", None), (104, "u", ""), (105, "u", "x" * 3_000_000)]


def test_archives_give_back_every_page(spark, scratch):
    rows = _pages()
    table = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string").repartition(3)
    warc.write_archives(table, f"{scratch}/a", "2024-01-01T00:00:00Z")
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        assert row.problem is None
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page in (95, 100)
        assert (row.record_type, row.refers_to) == (("revisit", "90") if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload


def test_archives_are_plain_zstandard_with_a_leading_dictionary(spark, scratch):
    table = spark.createDataFrame(_pages(), "page_id long, url string, html string").coalesce(1)
    warc.write_archives(table, f"{scratch}/b", "2024-01-01T00:00:00Z")
    contents = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/b").collect() if r.length]
    assert contents and all(int.from_bytes(c[:4], "little") == warc.DICTIONARY_FRAME for c in contents)


def test_damaged_records_are_reported(spark):
    good = b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: d\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert warc.parse_record(good)["problem"] is None
    assert "length" in warc.parse_record(good.replace(b"Length: 2", b"Length: 3"))["problem"]
    assert "missing" in warc.parse_record(good.replace(b"WARC-Date: d\r\n", b""))["problem"]
    assert warc.parse_record(b"junk")["problem"] == "no WARC header"
    frame = zstandard.ZstdCompressor().compress(good)
    found = warc._unpack(frame + frame[:-5])
    assert next(found) == good
    with pytest.raises(zstandard.ZstdError):
        next(found)


def test_archives_of_an_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/c", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch}/c").count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, None),
        ("", ""),
        ("<p>one<p>two<br>three<br><br>four", "one\n\ntwo\nthree\n\nfour"),
        ("a <b>b</b>c  d<i> e</i>", "a bc d e"),
        ("<ul><li>one<li>two<ul><li>in</ul></ul>end", "- one\n- two\n  - in\n\nend"),
        ("<ol start=3><li>x</li><li>y</li></ol>", "3. x\n4. y"),
        ("<table><tr><td>a<td>bbb<tr><td>cccc<td>d</table>", "a     bbb\ncccc  d"),
        ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
        ("<div hidden>x</div><div style='display: none'>y</div>z<script>var t='</p>'</script>", "z"),
        ("<head><title>t</title></head><body>rate < 5 &amp; &eacute;<![if IE]>!</body>", "rate < 5 & é!"),
        ("</p></td>stray<div>x</span>y</div>", "stray\nxy"),
        ("<head><meta charset=utf-8><title>t</title>\nplain <b>text</b>", "plain text"),
        ("<head><title>t</title><ul><li>x</ul>", "- x"),
        ("<head><title>t</title><table><tr><td>x</table>", "x"),
        ("<table><tr><form><td>a</td><td>b</td></form></tr></table>", "a  b"),
        ("<table><form><tr><td>a<td>b</form></table>", "a  b"),
        ("<table><tbody><td>a</td><td>b</td></tbody></table>", "a  b"),
        ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
        ("<table><tbody>one<tr>two<td>a</td><div>three</div></tr></tbody></table>", "one\ntwo\nthree\na"),
        ("<table><caption>c<colgroup><col><thead><tr><th>h<tbody><tr><td>a<tfoot><tr><td>f</table>", "c\nh\na\nf"),
        ("<table><tr><noscript><td>x</td></noscript><td>a</table>", "a"),
    ],
)
def test_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("tag", ["main", "section", "header", "nav", "h2", "a"])
def test_any_visible_element_ends_an_open_head(tag):
    assert visible_text(f"<head><title>t</title><style>s</style><{tag}>x</{tag}> y").split() == ["x", "y"]


def test_deeply_nested_and_long_pages():
    assert visible_text("<div>" * 5000 + "x" + "</div>" * 5000) == "x"
    assert len(visible_text("<p>word " * 50_000).split()) == 50_000


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=32)
        rows += [(centre + rng.normal(size=32) * s).tolist() for s in rng.uniform(0, 0.4, 60)]
    rows += [rows[0], rows[0], [0.0] * 32, None, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0], []]
    labels = [None if i % 50 == 3 else i % 2 for i in range(len(rows))]
    table = spark.createDataFrame(
        [(i, v, label, "x") for i, (v, label) in enumerate(zip(rows, labels))], "vec_id long, embedding array<float>, label int, links string"
    )
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    unit = {}
    for r in table.collect():
        v = np.array([np.nan if x is None else x for x in r.embedding or []], float)
        if r.label is not None and len(v) and np.isfinite(v).all() and v.any():
            unit[r.vec_id] = (r.label, v / np.linalg.norm(v))
    root, links = {i: i for i in range(len(rows))}, dict.fromkeys(range(len(rows)), 0)

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, (label, v) in unit.items():
        for j, (other, w) in unit.items():
            if j < i and label == other and len(v) == len(w) and v @ w >= 0.98:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert {i: r.n_links for i, r in found.items()} == links
    assert {i: r.component_id for i, r in found.items()} == {i: find(i) for i in root}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_deep_forest_finds_nearly_all_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 8)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 64))
    # Besides pairs at the limit there is a dense group, which no split may multiply.
    data = np.concatenate((base, base + rng.normal(size=base.shape) * 0.17, base[:1] + rng.normal(size=(900, 64)) * 0.01))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(data)], "id long, group string, vector array<double>")
    found = {r.id: set(r.places) for r in vectors.leaves(table, 0.98).groupBy("id").agg(F.collect_set("place").alias("places")).collect()}
    assert set(found) == set(range(len(data)))
    assert np.mean([len(x) for x in found.values()]) < 10
    pairs = np.argwhere(np.triu(data[:3000] @ data[:3000].T >= 0.98, 1))
    assert len(pairs) > 500
    assert np.mean([bool(found[i] & found[j]) for i, j in pairs]) >= 0.99
