"""Short forms of institution names."""

from pyspark.sql import functions as F

from orderwatch.functions.names import name_forms, name_variants

CASES = [
    ("Acme Bank, N.A.", ["Acme", "Acme Bank"]),
    ("Acme, Inc.", ["Acme,", "Acme"]),
    ("Acme Corp.; Birch LLC", ["Acme", "Acme Corp.", " Birch LLC", "Birch", "Acme; Birch"]),
    ("The Cedar Co., et al.", ["The", "The Cedar"]),
    ("Acme inc", ["Acme"]),
    ("Acme;", ["Acme", "", "Acme; "]),
]


def test_variants(spark):
    df = spark.createDataFrame([(n,) for n, _ in CASES], "n string")
    got = [r[0] for r in df.select(name_variants(F.col("n"))).collect()]
    for (name, extra), variants in zip(CASES, got):
        assert variants == sorted(set([name] + extra)), name


def test_empty_and_blank_names_have_no_variants(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,)], "n string")
    got = [r[0] for r in df.select(name_variants(F.col("n"))).collect()]
    assert got == [[], [], None]


def test_forms(spark):
    df = spark.createDataFrame([("Acme Corp.; Birch LLC",), ("ACME, Inc.",)], "n string")
    got = [r[0] for r in df.select(name_forms(F.col("n"))).collect()]
    assert sorted(got[0]) == ["acme", "acme corp.; birch", "birch"]
    assert got[1] == ["acme"]
