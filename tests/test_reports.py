"""Dated reports: a rerun replaces its own run date only, and reads back unchanged."""

import os


def test_run_changes_matches_brute_force(spark):
    from collections import Counter

    from orderwatch.plans.monitoring import run_changes

    schema = "link string, a string, b array<string>"
    old_rows = [
        ("l1", "x", ["p"]), ("l2", "y", None), ("l3", None, ["q"]), ("l4", "z", []),
        ("l5", "d", ["r"]), ("l5", "d", ["r"]), ("l6", "x", None),
    ]
    new_rows = [
        ("l1", "x", ["p"]), ("l2", "y2", None), ("l3", "q", None), ("l7", "n", []),
        ("l5", "d", ["r"]), ("l6", None, ["x"]),
    ]
    got = {
        r["link"]: (r["change"], r["changed_fields"])
        for r in run_changes(spark.createDataFrame(old_rows, schema), spark.createDataFrame(new_rows, schema), "link", ["a", "b"]).collect()
    }

    def runs(rows):
        out = {}
        for link, a, b in rows:
            out.setdefault(link, Counter())[(a, tuple(b) if b is not None else None)] += 1
        return out

    old, new = runs(old_rows), runs(new_rows)
    want = {}
    for link in old.keys() | new.keys():
        if link not in old:
            want[link] = ("added", [])
        elif link not in new:
            want[link] = ("removed", [])
        elif old[link] != new[link]:
            o, n = min(old[link], key=repr), min(new[link], key=repr)
            want[link] = ("changed", [c for c, i in (("a", 0), ("b", 1)) if o[i] != n[i]])
    assert got == want
    # A row counted twice in one run and once in the other has changed.
    assert got["l5"] == ("changed", [])
    # Swapping which field is null is a change, not a hash collision.
    assert got["l6"][0] == "changed"


def test_layout_change_alerts_match_brute_force(spark):
    import datetime as dt

    from orderwatch.plans.monitoring import layout_change_alerts

    rows = [
        ("detail", dt.date(2023, 1, 1), 10, 0), ("detail", dt.date(2023, 2, 1), 10, 1),
        ("detail", dt.date(2023, 4, 1), 10, 6), ("detail", dt.date(2023, 5, 1), 4, 4),
        ("detail", dt.date(2023, 6, 1), 20, 20), ("press", dt.date(2023, 1, 1), 8, 8),
        ("press", dt.date(2023, 2, 1), 8, 0), ("listing", dt.date(2023, 3, 1), 50, 50),
    ]
    monthly = spark.createDataFrame(rows, "kind string, month date, pages bigint, missing bigint")
    got = {(r["kind"], r["month"]) for r in layout_change_alerts(monthly, months=2, jump=0.3).collect()}
    want = set()
    for kind in {r[0] for r in rows}:
        series = sorted(r for r in rows if r[0] == kind)
        for i, (_, month, pages, missing) in enumerate(series):
            before = series[max(0, i - 2):i]
            if not before:
                continue
            prior = sum(r[3] for r in before) / sum(r[2] for r in before)
            if missing / pages - prior >= 0.3:
                want.add((kind, month))
    # April jumps from 0.05 to 0.6; May, with few fetches, from 0.35 to 1; June's rise over
    # the pooled April-May share (10 of 14) is below the threshold.
    assert got == want == {("detail", dt.date(2023, 4, 1)), ("detail", dt.date(2023, 5, 1))}


def test_reserve_board_report_survives_csv(spark, sf001, scratch):
    from orderwatch import jobs

    back = jobs.report_csv_run(spark, sf001, out_base=os.path.join(scratch, "csv"))
    report = jobs.reserve_board_report(spark, sf001)
    want = {r["row_no"]: {**r.asDict(), "issues": ", ".join(r["issues"]), "run_date": "20241231"} for r in report.collect()}
    assert want and {r["row_no"]: r.asDict() for r in back.collect()} == want


def test_chosen_fields_equal_the_full_report(spark, sf001):
    import pytest

    from orderwatch.plans import consumer_bureau as CB

    fetches = spark.read.parquet(os.path.join(sf001, "web_pages.parquet"))
    full = CB.consumer_bureau_report(fetches).orderBy("ordinal").collect()
    for fields in ((), ("civil_money_penalty",), ("redress_amount", "court"), ("products", "initial_filing_date"), CB.OPTIONAL_FIELDS):
        got = CB.select_fields(fetches, fields).orderBy("ordinal")
        assert got.columns == ["ordinal", "link", "institution", *[f for f in CB.OPTIONAL_FIELDS if f in fields]]
        assert [tuple(r) for r in got.collect()] == [tuple(r[c] for c in got.columns) for r in full]
    with pytest.raises(ValueError, match="colour"):
        CB.select_fields(fetches, ["colour"])
