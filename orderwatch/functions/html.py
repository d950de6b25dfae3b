"""Parse a stored page the way a browser repairs it, and read elements by CSS selector.

This is the per-row helper behind the page extraction job: it runs inside Spark
tasks on one page at a time.  The tree follows the browser's repair rules that
matter for stored enforcement pages: a ``p`` is closed by the next block
element, an ``li`` by the next ``li``, a block's end tag closes what is still
open inside it, a stray ``</p>`` opens an empty paragraph, end tags that match
nothing are ignored, the first of repeated attributes counts, and script, style
and comment content never becomes text.  Entities are decoded once.

Selectors support type, ``.class``, ``#id``, ``[attr]``, ``:nth-child(n)``
and the descendant and child combinators, which is what the sites' layouts need.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset({"script", "style", "template", "noscript"})
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu
    nav ol p pre section summary table ul dd dt listing xmp plaintext""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPE_BOUNDARY = frozenset(
    "html table td th caption marquee object applet template button".split()
)
LIST_SCOPE_BOUNDARY = SCOPE_BOUNDARY | {"ol", "ul"}
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
TABLE_SCOPE_BOUNDARY = frozenset({"html", "table", "template"})
SPECIAL = CLOSES_P | SCOPE_BOUNDARY | frozenset(
    "body head frameset iframe img input select textarea tr tbody thead tfoot".split()
)
BLOCK = CLOSES_P | frozenset({"tr", "td", "th", "body", "html"})


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "index", "n_elements", "hidden", "pre", "end", "lookup")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []
        self.index = 0
        self.n_elements = 0
        self.hidden = False
        self.pre = 0
        self.end = 0
        self.lookup = None

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    # -- tree helpers -------------------------------------------------
    def _append(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, attrs, parent)
        parent.n_elements += 1
        node.index = parent.n_elements
        style = (attrs.get("style") or "").replace(" ", "").lower()
        node.hidden = parent.hidden or "hidden" in attrs or "display:none" in style
        parent.children.append(node)
        return node

    def _close(self, tags, boundary):
        """Close the innermost open element of ``tags`` and all inside it, unless
        an element of ``boundary`` lies between; says whether one was closed."""
        for pos in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[pos].tag
            if tag in tags:
                del self.stack[pos:]
                return True
            if tag in boundary:
                return False
        return False

    # -- parser callbacks ---------------------------------------------
    def handle_starttag(self, tag, attrs):
        attrs = {k: v or "" for k, v in reversed(attrs)}
        if tag in CLOSES_P:
            self._close({"p"}, SCOPE_BOUNDARY)
        if tag == "li":
            self._close({"li"}, LIST_SCOPE_BOUNDARY)
        if tag in ("dd", "dt"):
            self._close({"dd", "dt"}, SCOPE_BOUNDARY)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        node = self._append(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br" or (tag == "p" and not self._close({"p"}, SCOPE_BOUNDARY)):
            self._append(tag, {})
        elif tag in VOID or tag in ("p", "html", "body", "head"):
            return
        elif tag == "li":
            self._close({"li"}, LIST_SCOPE_BOUNDARY)
        elif tag in HEADINGS:
            self._close(HEADINGS, SCOPE_BOUNDARY)
        elif tag in TABLE_PARTS:
            self._close({tag}, TABLE_SCOPE_BOUNDARY)
        elif tag in CLOSES_P:
            self._close({tag}, SCOPE_BOUNDARY)
        else:
            self._close({tag}, SPECIAL)

    def handle_data(self, data):
        """Text arrives in pieces around a stray ``<``; pieces in a row are one text."""
        current = self.stack[-1]
        if current.tag in RAW_TEXT:
            return
        if current.children and isinstance(current.children[-1], list):
            current.children[-1].append(data)
        else:
            current.children.append([data])

    def handle_comment(self, data):
        self.stack[-1].children.append("")


def parse(html: str) -> Node:
    """Build the repaired element tree of one page, indexed for selection."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root
    _index(root)
    return root


def release(root: Node) -> None:
    """Take a tree apart that is no longer needed.

    Elements and their parents point at each other; without the way up, their memory is free
    as soon as the root is dropped, instead of when Python next looks for such cycles.
    """
    for node in root.lookup[2]:
        node.parent = None


def _index(root: Node) -> None:
    """Number elements in document order (``pre``; ``end`` is the last number in
    the subtree) and list them by tag and by class, so a selector only visits
    the elements that can match its last step."""
    by_tag, by_class, order = {}, {}, []
    todo = [root]
    while todo:
        node = todo.pop()
        node.children = ["".join(c) if isinstance(c, list) else c for c in node.children]
        if node is not root:
            node.pre = len(order)
            order.append(node)
            by_tag.setdefault(node.tag, []).append(node)
            for c in set(node.classes()):
                by_class.setdefault(c, []).append(node)
        todo.extend(reversed(node.elements()))
    for node in reversed(order):
        node.end = node.pre
        for child in reversed(node.children):
            if isinstance(child, Node):
                node.end = child.end
                break
    root.pre, root.end = -1, len(order) - 1
    root.lookup = (by_tag, by_class, order)


# -- selectors ---------------------------------------------------------

_COMPOUND = re.compile(
    r"([a-zA-Z][a-zA-Z0-9-]*|\*)|\.([\w-]+)|#([\w-]+)|\[([\w-]+)\]|:nth-child\((\d+)\)"
)


def _parse_compound(text):
    tag, classes, ident, attrs, nth = None, [], None, [], None
    pos = 0
    while pos < len(text):
        m = _COMPOUND.match(text, pos)
        if not m:
            raise ValueError(f"unsupported selector: {text!r}")
        if m.group(1):
            tag = None if m.group(1) == "*" else m.group(1).lower()
        elif m.group(2):
            classes.append(m.group(2))
        elif m.group(3):
            ident = m.group(3)
        elif m.group(4):
            attrs.append(m.group(4).lower())
        else:
            nth = int(m.group(5))
        pos = m.end()
    return tag, tuple(classes), ident, tuple(attrs), nth


def compile_selector(selector: str):
    """Turn ``'div.a > p:nth-child(1) span'`` into (combinator, compound) steps."""
    tokens = selector.replace(">", " > ").split()
    steps, combinator = [], " "
    for tok in tokens:
        if tok == ">":
            combinator = ">"
            continue
        steps.append((combinator, _parse_compound(tok)))
        combinator = " "
    if not steps:
        raise ValueError("empty selector")
    return tuple(steps)


def _matches_compound(node, compound):
    tag, classes, ident, attrs, nth = compound
    if tag is not None and node.tag != tag:
        return False
    if classes:
        have = node.classes()
        if any(c not in have for c in classes):
            return False
    if ident is not None and node.attrs.get("id") != ident:
        return False
    if any(a not in node.attrs for a in attrs):
        return False
    if nth is not None and node.index != nth:
        return False
    return True


def _matches(node, steps, i):
    if not _matches_compound(node, steps[i][1]):
        return False
    if i == 0:
        return True
    combinator = steps[i][0]
    parent = node.parent
    if combinator == ">":
        return parent is not None and parent.tag != "#document" and _matches(parent, steps, i - 1)
    while parent is not None and parent.tag != "#document":
        if _matches(parent, steps, i - 1):
            return True
        parent = parent.parent
    return False


def iter_elements(scope: Node):
    """Descendant elements of ``scope`` in document order."""
    todo = list(reversed(scope.elements()))
    while todo:
        node = todo.pop()
        yield node
        todo.extend(reversed(node.elements()))


def _root_of(node: Node) -> Node:
    while node.parent is not None:
        node = node.parent
    return node


def select(scope: Node, steps, first=False):
    """Descendants of ``scope`` matching a compiled selector, in document order."""
    last = len(steps) - 1
    root = _root_of(scope)
    if root.lookup is None:
        _index(root)
    by_tag, by_class, order = root.lookup
    tag, classes = steps[last][1][0], steps[last][1][1]
    if classes:
        candidates = by_class.get(classes[0], [])
    elif tag is not None:
        candidates = by_tag.get(tag, [])
    else:
        candidates = order
    lo, hi = scope.pre, scope.end
    found = []
    for node in candidates:
        if node.pre <= lo:
            continue
        if node.pre > hi:
            break
        if _matches(node, steps, last):
            if first:
                return [node]
            found.append(node)
    return found


# -- text of an element --------------------------------------------------

def _texts(node):
    todo = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            yield item
        else:
            todo.extend(reversed(item.children))


def glued_text(node: Node) -> str:
    """Every text node stripped of edge white space, empties dropped, joined with nothing."""
    return "".join(s for s in (t.strip() for t in _texts(node)) if s)


def plain_text(node: Node) -> str:
    """All text joined as it stands, edge white space stripped."""
    return "".join(_texts(node)).strip()


_BLOCK_EDGE = object()


def rendered_text(node: Node) -> str:
    """Text as a browser shows it: hidden parts left out, white space runs collapsed
    to one space, lines trimmed.  Every ``br`` ends a line; a block's edge ends the
    line only if it has text."""
    lines, line, todo = [], [], [node]

    def end_line(keep_empty):
        text = " ".join("".join(line).split())
        line.clear()
        if text or keep_empty:
            lines.append(text)

    while todo:
        item = todo.pop()
        if item is _BLOCK_EDGE:
            end_line(False)
        elif isinstance(item, str):
            line.append(item)
        elif item.hidden:
            continue
        elif item.tag == "br":
            end_line(True)
        else:
            edge = [_BLOCK_EDGE] if item.tag in BLOCK and item is not node else []
            todo += [*edge, *reversed(item.children), *edge]
    end_line(False)
    return "\n".join(lines).strip("\n")
