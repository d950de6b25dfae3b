"""Distributed field extraction from stored pages.

A page's fields are declared as :class:`Field` and :class:`Records` specifications
and all of them are read in one parse per page, inside a ``mapInArrow`` task, so
a page table is parsed once however many fields a report needs.  Everything
after extraction (label gating, slicing, joining lists) is done with built-in
column expressions.

A ``Field`` walks a path of selectors: every selector but the last narrows the
scope to its first match, the last one yields every match (``many=True``) or the
first.  ``value`` says what to read from a matched element: ``glued`` text,
``plain`` text, ``rendered`` text, ``attr:<name>``, ``count`` of matches or
whether one ``exists``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderwatch.functions import html as H

#: Pages whose fields are handed on together.
PAGES_AT_ONCE = 100


@dataclass(frozen=True)
class Field:
    name: str
    path: tuple
    value: str = "glued"
    many: bool = False

    def spark_type(self):
        if self.value == "count":
            return T.IntegerType()
        if self.value == "exists":
            return T.BooleanType()
        return T.ArrayType(T.StringType()) if self.many else T.StringType()

    def arrow_type(self):
        if self.value == "count":
            return pa.int32()
        if self.value == "exists":
            return pa.bool_()
        return pa.list_(pa.string()) if self.many else pa.string()


@dataclass(frozen=True)
class Records:
    """One struct per element matching ``selector``; ``fields`` are read inside it."""

    name: str
    selector: str
    fields: tuple = field(default_factory=tuple)

    def spark_type(self):
        return T.ArrayType(
            T.StructType([T.StructField(f.name, f.spark_type()) for f in self.fields])
        )

    def arrow_type(self):
        return pa.list_(pa.struct([pa.field(f.name, f.arrow_type()) for f in self.fields]))


def _read(node, value):
    if value == "glued":
        return H.glued_text(node)
    if value == "plain":
        return H.plain_text(node)
    if value == "rendered":
        return H.rendered_text(node)
    if value.startswith("attr:"):
        return node.attrs.get(value[5:])
    raise ValueError(f"unknown value kind {value!r}")


class _Compiled:
    def __init__(self, specs):
        self.specs = specs
        self.paths = {}
        for spec in specs:
            subs = spec.fields if isinstance(spec, Records) else (spec,)
            if isinstance(spec, Records):
                self.paths[spec.selector] = H.compile_selector(spec.selector)
            for f in subs:
                for sel in f.path:
                    self.paths[sel] = H.compile_selector(sel)

    def field(self, scope, f):
        for sel in f.path[:-1]:
            hit = H.select(scope, self.paths[sel], first=True)
            if not hit:
                return self._empty(f)
            scope = hit[0]
        last = self.paths[f.path[-1]]
        if f.value == "exists":
            return bool(H.select(scope, last, first=True))
        if f.value == "count":
            return len(H.select(scope, last))
        if f.many:
            return [_read(n, f.value) for n in H.select(scope, last)]
        hit = H.select(scope, last, first=True)
        return _read(hit[0], f.value) if hit else None

    @staticmethod
    def _empty(f):
        if f.value == "exists":
            return False
        if f.value == "count":
            return 0
        return [] if f.many else None

    def row(self, html):
        if html is None:
            return [None] * len(self.specs)
        root = H.parse(html)
        out = []
        for spec in self.specs:
            if isinstance(spec, Records):
                out.append(
                    [
                        {f.name: self.field(node, f) for f in spec.fields}
                        for node in H.select(root, self.paths[spec.selector])
                    ]
                )
            else:
                out.append(self.field(root, spec))
        H.release(root)
        return out


def _extracted(batches, specs, html_col, keep):
    """Fields of each page.  Only one page at a time is a Python string, so memory doesn't
    grow with the number of pages that Spark sends together."""
    compiled = _Compiled(specs)
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            rows = [compiled.row(h.as_py()) for h in part.column(html_col)]
            arrays = [part.column(c) for c in keep]
            arrays += [pa.array([r[i] for r in rows], type=s.arrow_type()) for i, s in enumerate(specs)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *(s.name for s in specs)])


def extract_fields(pages: DataFrame, specs, html_col: str = "html", keep=None) -> DataFrame:
    """Add one column per specification, reading each page's HTML once.

    ``keep`` lists the columns carried through (default: all but the HTML).  The
    HTML column itself is dropped from the output.
    """
    specs = tuple(specs)
    keep = [c for c in (keep or pages.columns) if c != html_col]
    src = pages.select(*keep, html_col)
    out_schema = T.StructType(
        [src.schema[c] for c in keep] + [T.StructField(s.name, s.spark_type()) for s in specs]
    )
    return src.mapInArrow(partial(_extracted, specs=specs, html_col=html_col, keep=keep), out_schema)
