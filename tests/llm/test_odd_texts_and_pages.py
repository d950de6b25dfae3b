"""Template texts, very long white space and whole built pages."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from orderwatch.llm import neardup, packing, token_counts
from orderwatch.llm.html_text import visible_text


def test_texts_that_fill_one_template_are_compared_with_few_others(spark):
    """Made-up texts of 100 words, 85 of them the same in all, so that no two are close enough."""
    template = [f"t{i}" for i in range(85)]
    rows = [(i, " ".join(template + [f"w{i}x{k}" for k in range(15)])) for i in range(3000)]
    rows += [(5000 + i, rows[i][1].replace(f"w{i}x3", "changed")) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    met = []
    plain = neardup._open_pairs
    try:
        neardup._open_pairs = lambda *args: met.append(plain(*args)) or met[-1]
        found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    finally:
        neardup._open_pairs = plain
    assert met[0].count() < 100
    assert found == {i: i - 5000 if i >= 5000 else i for i, _ in rows}


def test_tokens_of_each_line_match_a_plain_loop():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding = token_counts._encoding(ranks)[0]
    text = "A line of text.\n\n  spaces   here \nnaïve café\t\tends \U0001f600\n" * 3 + "last"
    owners, at = [0] * (text.count("\n") + 1), 0
    line_of = [text.encode()[:k].count(b"\n") for k in range(len(text.encode()))]
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        lines = line_of[at : at + size]
        owners[max(dict.fromkeys(lines), key=lines.count)] += 1
        at += size
    assert token_counts.attribute(token_counts.token_ends(text, ranks), token_counts._line_bounds(text)).tolist() == owners


def test_tokens_of_very_long_runs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding = token_counts._encoding(ranks)[0]
    for run in (" ", "\n", " \n\t", "　", "x"):
        for before, after in (("", ""), ("a ", ""), ("", "b"), ("a", " b  c"), ("a", "\x1cb")):
            text = before + run * 12_000 + after
            lengths = [len(encoding.decode_single_token_bytes(t)) for t in encoding.encode_ordinary(text)]
            assert token_counts.token_ends(text, ranks).tolist() == np.cumsum(lengths).tolist()
        assert token_counts.token_ends(run * 1_000_000 + "end", ranks)[-1] == len((run * 1_000_000 + "end").encode())


class _Builder:
    """Made-up pages whose visible words are known in their order."""

    def __init__(self, seed: int) -> None:
        self.rng, self.seen, self.count = random.Random(seed), [], 0

    def word(self, shown: bool) -> str:
        self.count += 1
        if shown:
            self.seen.append(f"t{self.count}")
        return f"t{self.count}"

    def inline(self, shown: bool) -> str:
        w = lambda: self.word(shown)
        kind = self.rng.randrange(7)
        if kind == 0:
            return f"<b>{w()}</b> {w()}"
        if kind == 1:
            return f"<select><option>{self.word(False)}<option selected>{w()}</select>"
        if kind == 2:
            return f"<select><option>{w()}</option><option>{self.word(False)}</select>"
        if kind == 3:
            return f"<textarea>{w()}</textarea>"
        if kind == 4:
            return f"<svg><title>{self.word(False)}</title><g><text>{w()}</text><text>{w()}</text></g></svg>"
        if kind == 5:
            return f"<span hidden>{self.word(False)}</span>"
        return w()

    def block(self, depth: int, shown: bool = True) -> str:
        kind = self.rng.randrange(7 if depth else 2)
        inner = lambda: "".join(self.block(depth - 1, shown) for _ in range(self.rng.randint(1, 3)))
        if kind == 0:
            return f"<p>{self.inline(shown)}"
        if kind == 1:
            return f"<h2>{self.inline(shown)}</h2>"
        if kind == 2:
            return f"<div>{inner()}</div>"
        if kind == 3:
            return "<ul>" + "".join(f"<li>{inner()}" for _ in range(2)) + "</ul>"
        if kind == 4:
            return f"<div style='display:none'>{self.block(depth - 1, False)}</div>"
        cell = lambda: f"<td colspan={self.rng.randint(1, 3)} rowspan={self.rng.randint(1, 2)}>{self.inline(shown)}"
        row = lambda: "<tr>" + "".join(cell() for _ in range(self.rng.randint(1, 4)))
        return f"<table><thead>{row()}</thead>{row()}{row()}<tfoot>{row()}</table>"


def test_every_visible_word_of_built_pages_once_and_in_order():
    for seed in range(300):
        page = _Builder(seed)
        html = "<title>x</title>" + "".join(page.block(4) for _ in range(4))
        assert re.findall(r"t\d+", visible_text(html)) == page.seen, html


def test_cells_stand_in_their_columns():
    html = "<table><thead><tr><th>H</th><th>I</th></tr></thead><tr><td colspan=2>a</td><td>b</td></tr><tr><td rowspan=2>c<td>d<td>e<tr><td>f<td>g</table>"
    assert visible_text(html) == "H  I\na     b\nc  d  e\n   f  g"


def test_tokens_looked_up_by_word_equal_those_of_whole_texts():
    """Made-up texts with letters that change their class or length in lower case, and marks after them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokens(file.read())
    texts = [
        "İstanbul, İİ. Σίσυφος ΟΔΟΣ. naïve, été, ́, 'll don't foo's. ß! ﬁ. ١٢ x1. <|endoftext|> Ab ŉ. 한국어. i̇.",
        "", " \n\t ", "a b c, ͅ. ᾳ.", "Élan, élan. ÉLAN! naïve...", "one, two; three 3.5% a#b",
    ]
    plain = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in words.encode(texts)] == [x.ids for x in plain]
    assert [x.tolist() for x in words.encode(texts)] == [x.ids for x in plain]
