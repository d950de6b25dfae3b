"""Penalty and redress attributed from prose, against the worked cases and a
plain Python statement of the same rules."""

import random
import re

from pyspark.sql import functions as F

from orderwatch import jobs
from orderwatch.config import NAME_SUFFIXES, REMEDY_PHRASES
from orderwatch.functions.money import money_mentions
from orderwatch.operators.attribution import attribute_amounts, with_candidates
from orderwatch.config import MONEY_PATTERN

NAME = "Acme Bank, N.A."
CASES = [
    ("Acme must pay $3 million in redress and a $1.5 million civil money penalty.", "$1.5 million", "$3 million"),
    ("Acme paid a $2 million penalty and later a $1 million penalty.", "$1 million", None),
    ("Birch paid a $1 million penalty.", None, None),
    ("Acme: penalty $5 refund", None, "$5"),
    ("Acme was fined $5 million.", None, None),
    ("Acme REFUNDED $40.", None, "$40"),
    ("Acme owes a penalty of $2 million and redress of $9 million.", "$2 million", "$9 million"),
    ("Acme owes a penalty of $2 million, redress of $9 million.", None, "$9 million"),
    ("Acme refund$5penalty", "$5", None),
    ("Acme" + " " * 296 + "$5 penalty", "$5", None),
    ("Acme" + " " * 297 + "$5 penalty", None, None),
    ("Acme $5" + " " * 293 + "penalty", "$5", None),
    ("Acme $5" + " " * 294 + "penalty", None, None),
]


def test_worked_cases(spark):
    df = spark.createDataFrame([(i, t, NAME) for i, (t, _, _) in enumerate(CASES)], "id int, description string, institution string")
    got = attribute_amounts(df).orderBy("id").collect()
    for row, (text, penalty, redress) in zip(got, CASES):
        assert (row["penalty"], row["redress"]) == (penalty, redress), text.strip()[:60]


def python_variants(name):
    if not name or not name.split():
        return set()
    out = {name, name.split()[0]}

    def clean(s):
        return " ".join(p for p in s.replace(",", "").split() if p not in NAME_SUFFIXES)

    if ";" in name:
        pieces = name.split(";")
        out.update(pieces)
        cleaned = [clean(p) for p in pieces]
        out.update(cleaned)
        out.add("; ".join(cleaned))
    else:
        out.add(clean(name))
    return out


def python_attribution(text, name):
    """The attribution rules written out directly, one amount at a time."""
    if text is None:
        return None, None
    variants = python_variants(name)
    phrases = [(p, r, m.start(), m.end()) for r, p in enumerate(REMEDY_PHRASES, 1)
               for m in re.finditer(re.escape(p), text, re.IGNORECASE)]
    result = {}
    for m in re.finditer(MONEY_PATTERN, text):
        best = None
        for p, r, s, e in phrases:
            d = s - m.end() if s > m.end() else m.start() - e
            if best is None or d < best[0]:
                best = (d, p)
        if best is None:
            continue
        phrase = best[1]
        ctx = text[max(0, m.start() - 300): m.end() + 300].lower()
        if phrase not in ctx or not any(v.lower() in ctx for v in variants):
            continue
        if any(w in phrase for w in ("penalty", "civil", "penalties")):
            result["penalty"] = m.group()
        elif any(w in phrase for w in ("redress", "refund")):
            result["redress"] = m.group()
    return result.get("penalty"), result.get("redress")


def test_matches_plain_python_on_stored_pages(spark, sf01):
    spark_rows = jobs.attribute_amounts(spark, sf01).collect()
    texts = {r["url"]: (r["description"], r["institution"]) for r in jobs._descriptions(spark, sf01).collect()}
    assert spark_rows and any(r["penalty"] for r in spark_rows) and any(r["redress"] for r in spark_rows)
    for row in spark_rows:
        assert (row["penalty"], row["redress"]) == python_attribution(*texts[row["url"]]), row["url"]


def test_nearest_phrase_matches_plain_python(spark, sf01):
    rows = jobs._candidates(spark, sf01).collect()
    texts = {r["url"]: r["description"] for r in jobs._descriptions(spark, sf01).collect()}
    for row in rows:
        text = texts[row["url"]]
        m = list(re.finditer(MONEY_PATTERN, text))[row["idx"] - 1]
        assert text[row["start"]:row["end"]] == m.group()
        options = [((s - m.end()) if s > m.end() else (m.start() - e), r, s, p)
                   for r, p in enumerate(REMEDY_PHRASES, 1)
                   for s, e in ((x.start(), x.end()) for x in re.finditer(re.escape(p), text, re.IGNORECASE))]
        want = min(options) if options else (None, None, None, None)
        assert (row["distance"], row["rank"], row["phrase"]) == (want[0], want[1], want[3])


def test_attribution_stays_inside_the_row(spark):
    df = spark.createDataFrame([(1, "Acme paid a $1 penalty.", NAME)], "id int, description string, institution string")
    plan = with_candidates(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_long_texts_match_plain_python(spark):
    """A made-up text of about a megabyte with 5,000 amounts, and characters outside the basic plane."""
    rng = random.Random(4)
    words = ["paid", "Acme", "penalty", "refund", "the", "\U0001f600", "é", "loan", "REDRESS", "civil money penalty"]
    parts = []
    for i in range(5000):
        parts += rng.choices(words, weights=[9, 1, 1, 1, 30, 9, 9, 9, 1, 1], k=45) + [f"${i % 900 + 1},000"]
    long = " ".join(parts)
    far = "penalty " + "x " * 5000 + "$1 " + "y " * 5000 + "$2 refund"
    texts = [long, far, "", None, "no amounts, one penalty", "$7 and no phrase"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, description string").withColumn("institution", F.lit(NAME))
    for row in with_candidates(df).collect():
        text = texts[row["id"]]
        if text is None:
            assert row["candidates"] is None
            continue
        spans = sorted((m.start(), m.end(), r, p) for r, p in enumerate(REMEDY_PHRASES, 1) for m in re.finditer(p, text, re.IGNORECASE))
        amounts = list(re.finditer(MONEY_PATTERN, text))
        assert [(c["idx"], c["mention"], c["start"]) for c in row["candidates"]] == [(i, m[0], m.start()) for i, m in enumerate(amounts, 1)]
        for c, m in list(zip(row["candidates"], amounts))[:: max(1, len(amounts) // 300)]:
            near = min(((s - m.end()) if s > m.end() else (m.start() - e), r, s, p) for s, e, r, p in spans) if spans else (None,) * 4
            assert (c["distance"], c["rank"], c["phrase"]) == (near[0], near[1], near[3])
            assert c["context"] == text[max(0, m.start() - 300) : m.end() + 300].lower()


def test_a_hundred_thousand_amounts_in_one_text(spark):
    df = spark.createDataFrame([("$1 é " * 100_000,)], "text string")
    last = df.select(F.element_at(money_mentions(F.col("text")), -1).alias("m")).first()["m"]
    assert (last["mention"], last["start"], last["end"]) == ("$1", 499_995, 499_997)
