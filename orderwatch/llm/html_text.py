"""Visible text of web pages, laid out as a browser would space it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title object audio video canvas datalist iframe desc metadata".split())
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks set apart by an empty line.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: Elements that stand in a line, apart from the text around them.
APART = set("option select svg text textarea".split())
#: A start tag closes these open elements, up to the nearest one of the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
#: All that a head can hold; any other tag, or text, ends it.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Where the parts of a table belong; what is still open within it ends where they start.
PARENTS = {
    "td": {"tr"}, "th": {"tr"}, "tr": {"tbody", "thead", "tfoot"},
    "tbody": set(), "thead": set(), "tfoot": set(), "caption": set(), "colgroup": set(),
}
#: Table parts inside these don't belong to the table around them.
SEALED = set("iframe noscript svg template textarea title".split())
#: Deeper elements become children of the one at this depth.
DEEPEST = 150
#: Cells longer than this don't widen their column.
WIDEST = 40
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Node:
    tag: str
    attrs: dict = field(default_factory=dict)
    children: list = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the element tree, adding the end tags that HTML lets authors leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open = [self.root]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _close(self, tags: set[str], until: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in until:
                break
            if self.open[depth].tag in tags:
                del self.open[depth:]

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def _enter_table(self, tag: str) -> None:
        """Go back to where the table part ``tag`` belongs, with a new row for a cell outside of rows."""
        table = next((d for d in range(len(self.open) - 1, 0, -1) if self.open[d].tag == "table" or self.open[d].tag in SEALED), 0)
        if self.open[table].tag != "table":
            return
        depth = next((d for d in range(len(self.open) - 1, table, -1) if self.open[d].tag in PARENTS[tag]), table)
        if depth == table and tag in ("td", "th"):
            self.handle_starttag("tr", [])
        else:
            del self.open[depth + 1 :]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "table", "button"})
        if tag not in IN_HEAD:
            self._end_head()
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        if tag in PARENTS:
            self._enter_table(tag)
        node = Node(tag, dict(reversed(attrs)))
        self.open[min(len(self.open), DEEPEST) - 1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        self.open[min(len(self.open), DEEPEST) - 1].children.append(data)


class Page:
    """Text so far, with white space collapsed and line breaks owed before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.lead = ""

    def add(self, text: str, keep: bool = False) -> None:
        words = text if keep else " ".join(text.split())
        if not words:
            self.space |= bool(text)
            return
        if self.breaks or not self.parts:
            self.parts.append("\n" * (self.breaks if self.parts else 0) + self.lead)
            self.lead = " " * len(self.lead)
        elif self.space or (not keep and text[0].isspace()):
            self.parts.append(" ")
        self.parts.append(words)
        self.breaks, self.space = 0, not keep and text[-1].isspace()

    def end_block(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def text(self) -> str:
        return "".join(self.parts)


def _visible(node: Node) -> bool:
    return node.tag not in HIDDEN and "hidden" not in node.attrs and not INVISIBLE.search(node.attrs.get("style") or "")


def _rows_in(node: Node) -> Iterator[Node]:
    """The visible rows of a table in document order; rows may lie in row groups."""
    for child in node.children:
        if isinstance(child, Node) and _visible(child):
            if child.tag == "tr":
                yield child
            elif child.tag in ("tbody", "thead", "tfoot"):
                yield from _rows_in(child)


def _span(cell: Node, name: str) -> int:
    value = (cell.attrs.get(name) or "").strip()
    return min(max(int(value), 1), 1000) if value.isascii() and value.isdecimal() else 1


def _table_rows(table: Node) -> list[list[tuple[int, int, list[str]]]]:
    """The cells of each row: first column, number of columns, and lines of text."""
    rows: list = []
    taken: dict[int, int] = {}  # columns that cells of earlier rows reach into, and for how many rows
    for tr in _rows_in(table):
        row, column, reach = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in tr.children:
            if isinstance(cell, Node) and cell.tag in ("td", "th") and _visible(cell):
                while column in taken:
                    column += 1
                width, height = _span(cell, "colspan"), _span(cell, "rowspan")
                row.append((column, width, _text_of(cell).split("\n")))
                if height > 1:
                    reach |= dict.fromkeys(range(column, column + width), height - 1)
                column += width
        rows.append(row)
        taken = reach
    return rows


def _text_of(node: Node) -> str:
    page = Page()
    _emit(node, page, False)
    return page.text()


def _emit_outside_cells(node: Node, page: Page) -> None:
    """Captions, and what is misplaced between rows or cells; browsers show it before the table, even for hidden rows."""
    for child in node.children:
        if isinstance(child, str):
            page.add(child)
        elif child.tag in ("tr", "tbody", "thead", "tfoot"):
            page.end_block(1)
            _emit_outside_cells(child, page)
            page.end_block(1)
        elif not (node.tag == "tr" and child.tag in ("td", "th")) and _visible(child):
            if child.tag in BLOCKS:
                page.end_block(1)
            if child.tag == "table":
                _emit_table(child, page)
            else:
                _emit(child, page, False)
            page.end_block(1)


def _emit_table(table: Node, page: Page) -> None:
    _emit_outside_cells(table, page)
    page.end_block(1)
    rows = _table_rows(table)
    widths: dict[int, int] = {}
    for row in rows:
        for column, span, lines in row:
            if span == 1:
                widths[column] = max([widths.get(column, 0), *(len(line) for line in lines if len(line) <= WIDEST)])
    columns = max((column + span for row in rows for column, span, _ in row), default=0)
    starts = [0, *accumulate(widths.get(c, 0) + 2 for c in range(columns))]
    for row in rows:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for column, _, lines in row:
                if k < len(lines) and lines[k]:
                    line = (line and line + "  ").ljust(starts[column]) + lines[k]
            if line:
                page.add(line, keep=True)
                page.end_block(1)


def _parts_shown(node: Node) -> list:
    """The children that a browser shows: of a drop-down list the chosen option, of a drawing its texts."""
    if node.tag == "select":
        options = list(_within(node, "option"))
        if "multiple" in node.attrs or _span(node, "size") > 1:
            return options
        return [o for o in options if "selected" in o.attrs][-1:] or [o for o in options if "disabled" not in o.attrs][:1]
    return list(_within(node, "text")) if node.tag == "svg" else node.children


def _within(node: Node, tag: str) -> Iterator[Node]:
    for child in node.children:
        if isinstance(child, Node) and _visible(child):
            if child.tag == tag:
                yield child
            else:
                yield from _within(child, tag)


def _emit(node: Node, page: Page, keep: bool) -> None:
    number = int(node.attrs["start"]) if node.tag == "ol" and (node.attrs.get("start") or "").isdecimal() else 1
    for child in _parts_shown(node):
        if isinstance(child, str):
            page.add(child, keep)
        elif child.tag == "br":
            page.breaks, page.space = page.breaks + 1, False
        elif _visible(child):
            edge = 2 if child.tag in SPACED else 1 if child.tag in BLOCKS else 0
            if edge and child.tag in ("ul", "ol") and node.tag == "li":
                edge = 1
            if edge:
                page.end_block(edge)
            page.space |= child.tag in APART
            before = page.lead
            if child.tag == "li":
                page.lead = before + (f"{number}. " if node.tag == "ol" else "- ")
                number += 1
            if child.tag == "table":
                _emit_table(child, page)
            else:
                _emit(child, page, keep or child.tag == "pre")
            page.lead = before if child.tag == "li" else page.lead
            page.space |= child.tag in APART
            if edge:
                page.end_block(edge)


def visible_text(html: str | None) -> str | None:
    """All visible text of a page; null for null, empty if nothing is visible.

    Blocks start on lines of their own, paragraphs and lists are set apart by an empty
    line, list items carry their marks, and the cells of a table's rows are aligned.
    Unclosed and stray tags are repaired; elements nested very deeply are flattened.
    """
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return _text_of(builder.root)


def page_text(html: Column) -> Column:
    """Column form of :func:`visible_text`, run on Arrow batches."""

    @F.pandas_udf("string")
    def rendered(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text)

    return rendered(html)
