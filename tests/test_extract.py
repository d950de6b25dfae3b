"""Memory of the field extraction, and what it hands on."""

from __future__ import annotations

import gc
import tracemalloc

import pyarrow as pa

from orderwatch.functions.html import Node
from orderwatch.operators.extract import Field, _extracted

COUNT = (Field("n", ("p",), "count"),)


def _batch(pages):
    return pa.RecordBatch.from_pydict({"url": [f"u{i}" for i in range(len(pages))], "html": pages})


def test_parsed_pages_leave_no_elements_behind():
    gc.collect()
    gc.disable()
    try:
        assert [part["n"].to_pylist() for part in _extracted([_batch(["<div><p>a</p></div>"] * 20)], COUNT, "html", ["url"])] == [[1] * 20]
        assert not [x for x in gc.get_objects() if isinstance(x, Node)]
    finally:
        gc.enable()


def test_pages_of_a_batch_are_read_one_at_a_time():
    batch = _batch(["<p>" + "x" * 100_000] * 200)
    tracemalloc.start()
    found = [n for part in _extracted([batch], COUNT, "html", ["url"]) for n in part["n"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [1] * 200
    assert peak < 4_000_000  # the batch holds 20 MB


def test_fields_of_a_large_batch_are_handed_on_in_parts():
    parts = list(_extracted([_batch(["<p>a"] * 250)], COUNT, "html", ["url"]))
    assert [p.num_rows for p in parts] == [100, 100, 50]
    assert [u for p in parts for u in p["url"].to_pylist()] == [f"u{i}" for i in range(250)]
