"""Dollar amounts: mentions with offsets, exact values and display text."""

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from orderwatch.config import MONEY_PATTERN
from orderwatch.functions.money import format_amount, money_mentions, parse_amount, parse_amount_text

MENTION_CASES = [
    ("$1,250,000.", ["$1,250,000"]),
    ("$5000", ["$500"]),
    ("$5 Million", ["$5"]),
    ("$5million", ["$5million"]),
    ("$2 trillion", ["$2"]),
    ("$1,23", ["$1"]),
    ("$1.234567", ["$1.23456"]),
    ("$ 5 or $.50 or $$$", []),
    ("été \U0001f600 $7 million then $8", ["$7 million", "$8"]),
]

DISPLAY_CASES = [
    ("$2.5 million", "2,500,000"),
    ("$1.2 billion", "1,200,000,000"),
    ("$750 thousand", "750,000"),
    ("$1,234.50", "1,234.5"),
    ("$1.23456", "1.235"),
    ("$0", "0"),
    ("2,500,000", "2,500,000"),
    ("$5million", "5,000,000"),
    ("$0.0005", "0"),
    ("$0.0015", "0.002"),
    ("$0.0025", "0.002"),
]


def mentions(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = df.select("id", "t", money_mentions(F.col("t")).alias("m")).orderBy("id").collect()
    return rows


def test_mention_cases(spark):
    rows = mentions(spark, [t for t, _ in MENTION_CASES])
    for row, (text, want) in zip(rows, MENTION_CASES):
        assert [m["mention"] for m in row["m"]] == want, text
        for m in row["m"]:
            assert text[m["start"]:m["end"]] == m["mention"]


def test_null_text_has_no_mentions(spark):
    row = spark.createDataFrame([(None,)], "t string").select(money_mentions(F.col("t")).alias("m")).first()
    assert not row["m"]


PIECES = ["$", "1", "5", ",", ".", " ", "million", "é", "\U0001f600", "x", "\xa0", "000", "\n", "thousand"]


def test_offsets_match_python_finditer(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(300)]
    for row, text in zip(mentions(spark, texts), texts):
        want = [(m.group(), m.start(), m.end()) for m in re.finditer(MONEY_PATTERN, text)]
        assert [(m["mention"], m["start"], m["end"]) for m in row["m"]] == want, repr(text)


def test_parse_and_format(spark):
    df = spark.createDataFrame([(t,) for t, _ in DISPLAY_CASES], "t string")
    out = df.select(format_amount(parse_amount(F.col("t"))).alias("d")).collect()
    assert [r["d"] for r in out] == [d for _, d in DISPLAY_CASES]


def test_formatting_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _ in DISPLAY_CASES], "t string")
    once = df.select(format_amount(parse_amount(F.col("t"))).alias("d"))
    twice = once.select("d", format_amount(parse_amount(F.col("d"))).alias("again")).collect()
    assert all(r["d"] == r["again"] for r in twice)


def test_exact_values(spark):
    df = spark.createDataFrame([("$1.2 billion",), ("$0",), ("$1,234.56789",)], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [Decimal("1200000000.00000"), Decimal("0E-5"), Decimal("1234.56789")]


def test_export_amount_cells(spark):
    cells = ["$25,000", "25000", "25,000.00", " $25,000 ", "$0", "0", "0.00", "", None, "n/a"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(parse_amount_text(F.col("t"))).collect()]
    assert got[:4] == [Decimal("25000")] * 4
    assert got[4:7] == [Decimal("0")] * 3
    assert got[7:] == [None, None, None]
