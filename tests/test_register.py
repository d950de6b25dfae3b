"""The register read from a CSV download: tokens, dates, scope and links."""

import csv
import os

from orderwatch.config import ReserveBoardSite
from orderwatch.operators.register import in_scope_register, parse_register_dates
from orderwatch.sources.register import scan_register

CASES = [
    ("RG1", "01/01/2022", "Acme", "/p/1.htm", "https://agency.example/p/1.htm"),
    ("RG2", "12/31/2021", "Acme", "/p/2.htm", "dropped"),
    ("RG3", "1/5/2022", "Acme", "p/3.htm", "p/3.htm"),
    ("RG4", "2022-01-05", "Acme", "/p/4.htm", "dropped"),
    ("RG5", "02/30/2022", "Acme", "/p/5.htm", "dropped"),
    ("RG6", "03/01/2022", "N/A", "/p/6.htm", "dropped"),
    ("RG7", "03/01/2022", "Acme", "//other.example/x", "https://other.example/x"),
    ("RG8", "03/01/2022", "Acme", "/p/../8.htm", "https://agency.example/8.htm"),
    ("RG9", "03/01/2022", "Acme", None, None),
]


def write_register(path):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["Effective Date", "Banking Organization", "Individual", "Individual Affiliation",
                    "Name", "Action", "URL", "Note", "row_no"])
        for i, (_, date, org, url, _) in enumerate(CASES, start=1):
            # Made-up register rows for the test; the note spans two lines on purpose.
            w.writerow([date, org, "", "", "", "Civil Money Penalty", "" if url is None else url, "line one\nline \"two\"", i])


def test_register_cases(spark, scratch):
    path = os.path.join(scratch, "register.csv")
    write_register(path)
    register = scan_register(spark, path)
    assert register.count() == len(CASES)
    assert register.where("row_no = 1").first()["note"] == 'line one\nline "two"'
    kept = {r["row_no"]: r["url"] for r in in_scope_register(register, site=ReserveBoardSite(root="https://agency.example")).collect()}
    for i, (case, *_, want) in enumerate(CASES, start=1):
        if want == "dropped":
            assert i not in kept, case
        else:
            assert kept[i] == want, case


def test_dates_need_four_digit_years_and_real_days(spark):
    df = spark.createDataFrame(
        [(1, "1/5/22"), (2, "02/30/2023"), (3, "2/28/2023"), (4, " 2/28/2023"), (5, "N/A")],
        "row_no bigint, effective_date string",
    )
    got = {r["row_no"]: r["effective_date"] for r in parse_register_dates(df).collect()}
    assert got[3].isoformat() == "2023-02-28"
    assert [got[k] for k in (1, 2, 4, 5)] == [None] * 4


def test_quarantine_keeps_the_date_as_written(spark):
    from orderwatch.operators.register import register_ingest
    from orderwatch.sources.register import REGISTER_COLUMNS

    dates = ["1/2/2024", "N/A", "", None, "2/30/2024"]
    rows = [(i, d, "N/A", *["x"] * 6, "3/4/2024") for i, d in enumerate(dates)]
    schema = "row_no long, " + ", ".join(f"{c} string" for c in REGISTER_COLUMNS[1:])
    good, quarantine = register_ingest(spark.createDataFrame(rows, schema))
    (row,) = good.collect()
    assert good.columns == list(REGISTER_COLUMNS)
    assert (row["row_no"], str(row["effective_date"]), row["banking_organization"], str(row["termination_date"])) == (0, "2024-01-02", None, "2024-03-04")
    missing, bad = "missing_effective_date", "unparsable_effective_date"
    assert sorted(map(tuple, quarantine.collect())) == [(1, "N/A", missing), (2, "", missing), (3, None, missing), (4, "2/30/2024", bad)]
