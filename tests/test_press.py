"""Press-release penalty: title first, then body within 100 characters, else review."""

from pyspark.sql import functions as F

from orderwatch.operators.press import drop_boilerplate, penalty_with_fallback, with_penalty_amounts

CASES = [
    ("Civil Money Penalty", "Board fines Acme $2.5 million", "A $9 million penalty.", "2,500,000"),
    ("Civil Money Penalty", "Acme, a $40 billion bank, fined $1 million", "See order.", "40,000,000,000"),
    ("Order and CIVIL MONEY PENALTY", "Board acts", "A penalty of $750 thousand.", "750,000"),
    ("Civil Money Penalty", "Board acts", "Acme refined a $5 million plan.", "Attachment check needed"),
    ("Written Agreement", "Board fines Acme $5", "See order.", None),
    (None, "Board fines Acme $5", "See order.", None),
    ("Civil Money Penalty", "Board acts", "$5" + " " * 93 + "penalty", "5"),
    ("Civil Money Penalty", "Board acts", "$5" + " " * 94 + "penalty", "Attachment check needed"),
    ("Civil Money Penalty", "Board acts", "$5" + " " * 96 + "finest", "5"),
    ("Civil Money Penalty", None, None, "Attachment check needed"),
]


def test_penalty_cases(spark):
    df = spark.createDataFrame(
        [(i, a, t, b) for i, (a, t, b, _) in enumerate(CASES)],
        "id int, action string, press_title string, description string",
    )
    out = with_penalty_amounts(df).select(
        "id", penalty_with_fallback(F.col("action"), F.col("title_amount"), F.col("body_amount")).alias("p")
    )
    got = [r["p"] for r in out.orderBy("id").collect()]
    assert got == [want for *_, want in CASES]


def test_stock_sentences_are_dropped_case_sensitively(spark):
    stock = ("Further enforcement actions are listed in the public register here.",)
    df = spark.createDataFrame(
        [(["Keep me.", "x Further enforcement actions are listed in the public register here. y",
           "further enforcement actions are listed in the public register here."],)],
        "ps array<string>",
    )
    [row] = df.select(drop_boilerplate(F.col("ps"), stock).alias("k")).collect()
    assert row["k"] == ["Keep me.", "further enforcement actions are listed in the public register here."]
