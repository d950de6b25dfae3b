"""Review jobs across regulators: product types, the penalty cross-check and the
review queue, on small built rows checked against plain Python."""

import datetime as dt
from decimal import Decimal

from orderwatch import jobs
from orderwatch.plans import review as V

D = dt.date

FRB_SCHEMA = (
    "row_no long, effective_date date, banking_organization string, action string, "
    "press_title string, description string, civil_money_penalty string, issues array<string>"
)
FDIC_SCOPE_SCHEMA = "docket_number string, respondent string, issued_date date, order_type string, penalty decimal(38,5)"
OCC_SCOPE_SCHEMA = "docket_number string, institution string, start_date date, action_type string, penalty decimal(38,5)"


def _frb(spark, rows):
    return spark.createDataFrame(rows, FRB_SCHEMA)


def test_product_types_of_the_three_regulators(spark):
    frb = _frb(spark, [
        (1, D(2023, 1, 5), "Acme Bank", "Civil Money Penalty", "Acme fined over MORTGAGE servicing", "Body text", "$5", []),
        (2, D(2023, 2, 1), "Beta Corp.", "Cease and Desist", None, None, None, ["page_missing"]),
    ])
    fdic = spark.createDataFrame([
        ("F-1", "Gamma Bank", D(2022, 3, 1), "Credit card consent order", Decimal(10)),
        ("F-1", "Gamma Bank, N.A.", D(2022, 3, 1), "Deposit restitution", Decimal(10)),
        ("F-2", "Delta", D(2022, 3, 1), None, None),
    ], FDIC_SCOPE_SCHEMA)
    occ = spark.createDataFrame([("O-1", "Eps", D(2022, 1, 1), "Flood insurance penalty", Decimal(1))], OCC_SCOPE_SCHEMA)
    terms = spark.createDataFrame(
        [("mortgage", "Mortgages"), ("credit card", "Credit cards"), ("deposit", "Deposits"), ("flood", "Insurance")],
        "term string, product string",
    )
    got = {(r["regulator"], r["source_id"]): (r["institution"], r["products"])
           for r in V.press_product_types(frb, fdic, occ, terms).collect()}
    assert got == {
        ("FRB", "1"): ("Acme Bank", ["Mortgages"]),
        ("FRB", "2"): ("Beta Corp.", []),
        # A docket exported twice is one order with both rows' products.
        ("FDIC", "F-1"): ("Gamma Bank", ["Credit cards", "Deposits"]),
        ("FDIC", "F-2"): ("Delta", []),
        ("OCC", "O-1"): ("Eps", ["Insurance"]),
    }


def test_penalty_cross_check_matches_brute_force(spark):
    frb_rows = [
        (1, D(2023, 1, 5), "Acme Bank, N.A.", "Civil Money Penalty", "t", "b", "5,000,000", []),
        (2, D(2023, 1, 20), "ACME BANK", "Civil Money Penalty", "t", "b", "1,000", []),
        (3, D(2023, 2, 2), "Acme Bank", "Civil Money Penalty", "t", "b", "Attachment check needed", []),
        (4, D(2023, 3, 9), "Beta LLC", "Civil Money Penalty", "t", "b", "250", []),
        (5, D(2023, 4, 1), "  ", "Civil Money Penalty", "t", "b", "7", []),
        (6, D(2023, 5, 1), "Zeta Bank", "Civil Money Penalty", "t", "b", "9", []),
    ]
    fdic_rows = [
        ("F-1", "Acme Bank", D(2023, 1, 31), "CMP", Decimal(5_001_000)),
        ("F-2", "Beta, LLC", D(2023, 3, 1), "CMP", Decimal(100)),
        ("F-3", "Acme Bank", D(2023, 2, 10), "CMP", Decimal(0)),
    ]
    occ_rows = [("O-1", "beta", D(2023, 3, 30), "CMP", Decimal(100)), ("O-2", "Zeta Bank", D(2023, 6, 1), "CMP", Decimal(9))]
    out = V.penalty_vs_register_amounts(
        _frb(spark, frb_rows),
        spark.createDataFrame(fdic_rows, FDIC_SCOPE_SCHEMA),
        spark.createDataFrame(occ_rows, OCC_SCOPE_SCHEMA),
    )
    got = {(r["institution_key"], r["month"]): (r["press_orders"], r["press_penalty"], r["export_orders"],
                                                 r["export_penalty"], r["regulators"], r["agrees"], r["difference"])
           for r in out.collect()}

    suffixes = {"Inc.", "LLC", "N.A.", "et", "al.", "Corp.", "Co.", "Ltd."}

    def key(name):
        return " ".join(t for t in name.replace(",", "").split() if t not in suffixes).lower()

    def month(d):
        return d.replace(day=1)

    press, stated = {}, {}
    for _, d, name, _, _, _, cmp, _ in frb_rows:
        try:
            amount = Decimal(cmp.replace(",", ""))
        except Exception:
            continue
        if key(name) and amount > 0:
            n, s = press.get((key(name), month(d)), (0, Decimal(0)))
            press[(key(name), month(d))] = (n + 1, s + amount)
    for reg, rows in (("FDIC", fdic_rows), ("OCC", occ_rows)):
        for _, name, d, _, amount in rows:
            if amount > 0:
                n, s, regs = stated.get((key(name), month(d)), (0, Decimal(0), set()))
                stated[(key(name), month(d))] = (n + 1, s + amount, regs | {reg})
    want = {
        k: (press[k][0], press[k][1], stated[k][0], stated[k][1], sorted(stated[k][2]),
            press[k][1] == stated[k][1], press[k][1] - stated[k][1])
        for k in press.keys() & stated.keys()
    }
    assert got == want
    # Two press rows sum to the one export amount; the other firm's totals differ.
    assert got[("acme bank", D(2023, 1, 1))][5] is True
    assert got[("beta", D(2023, 3, 1))][5:] == (False, Decimal(50))
    assert {k[0] for k in got} == {"acme bank", "beta"}


def test_penalty_cross_check_counts_an_amended_docket_once(spark):
    frb = _frb(spark, [(1, D(2023, 1, 5), "Acme Bank", "Civil Money Penalty", "t", "b", "90", [])])
    fdic = spark.createDataFrame([("F-1", "Acme Bank", D(2023, 1, 9), "CMP", Decimal(a)) for a in (50, 90)], FDIC_SCOPE_SCHEMA)
    row = V.penalty_vs_register_amounts(frb, fdic, spark.createDataFrame([], OCC_SCOPE_SCHEMA)).first()
    assert (row["export_orders"], row["export_penalty"], row["agrees"]) == (1, Decimal(90), True)


def test_review_queue_reasons_and_order(spark):
    cfpb = spark.createDataFrame([
        ("https://x/a", "Acme", "1,000", ["page_missing"], "2023-01-01T00:00:00"),
        ("https://x/b", "Beta", "5,000", [], "not a date"),
        ("https://x/c", "Gamma", "9", [], "2023-02-01T00:00:00"),
        ("https://x/d", None, None, ["no_institution", "no_description"], None),
    ], "link string, institution string, civil_money_penalty string, issues array<string>, date_raw string")
    frb = _frb(spark, [
        (1, D(2023, 1, 5), "Acme Bank", "Civil Money Penalty", "t", "b", "Attachment check needed", []),
        (2, D(2023, 1, 6), "Beta Bank", "Cease and Desist", None, None, None, ["page_missing"]),
        (3, D(2023, 1, 7), "Fine Bank", "Civil Money Penalty", "t", "b", "20", []),
    ])
    register = spark.createDataFrame([
        (1, "1/5/2023", "Acme Bank"), (7, "2/30/2023", "Odd Date Bank"), (8, "2/30/2023", None), (9, None, "Blank"),
    ], "row_no long, effective_date string, banking_organization string")
    fdic = spark.createDataFrame([
        ("F-1", "Gamma", "Bank", "13/45/2023", "$100"),
        ("F-2", "Delta", "Bank", "1/2/2023", "twelve"),
        ("F-3", "Person", "Individual", "99/99/9999", "$1"),
        ("F-4", "Old", "Bank", "1/2/2019", "junk"),
        ("F-5", "Fine", "Bank", "1/2/2023", "$3"),
    ], "docket_number string, respondent string, respondent_type string, issued_date string, cmp_amount string")
    occ = spark.createDataFrame([
        ("O-1", "Eps", "Bank", "2023-01-01", " "),
    ], "docket_number string, institution string, party_type string, start_date string, amount string")
    rows = V.remediation_queue(cfpb, frb, register, fdic, occ).collect()
    got = [(r["regulator"], r["source_id"], r["penalty"], r["reasons"]) for r in rows]
    assert got == [
        ("CFPB", "https://x/b", Decimal("5000.00000"), ["unparsable_date"]),
        ("CFPB", "https://x/a", Decimal("1000.00000"), ["page_missing"]),
        ("FDIC", "F-1", Decimal("100.00000"), ["unparsable_date"]),
        ("CFPB", "https://x/d", None, ["no_description", "no_institution"]),
        ("FDIC", "F-2", None, ["unparsable_amount"]),
        ("FRB", "1", None, ["attachment_check"]),
        ("FRB", "2", None, ["page_missing"]),
        ("FRB", "7", None, ["unparsable_date"]),
        ("OCC", "O-1", None, ["unparsable_date"]),
    ]


def test_review_jobs_run_on_the_tables(spark, sf01):
    queue = jobs.remediation_queue(spark, sf01).collect()
    assert queue and all(r["reasons"] for r in queue)
    penalties = [r["penalty"] for r in queue if r["penalty"] is not None]
    assert penalties == sorted(penalties, reverse=True)
    types = jobs.press_product_types(spark, sf01)
    assert types.count() == types.select("regulator", "source_id").distinct().count()
    assert set(jobs.penalty_vs_register_amounts(spark, sf01).columns) >= {"institution_key", "month", "agrees"}


def test_reason_counts_count_each_reason_once_per_order(spark):
    queue = spark.createDataFrame([
        ("FRB", "1", ["attachment_check", "page_missing"]),
        ("FRB", "2", ["page_missing"]),
        ("FRB", "2", ["page_missing"]),
        ("OCC", "9", ["unparsable_date"]),
    ], "regulator string, source_id string, reasons array<string>")
    got = {(r["regulator"], r["reason"]): r["orders"] for r in V.review_reason_counts(queue).collect()}
    assert got == {("FRB", "attachment_check"): 1, ("FRB", "page_missing"): 3, ("OCC", "unparsable_date"): 1}


def test_remediation_by_product_counts_each_product_of_an_order(spark):
    actions = spark.createDataFrame([
        ("CFPB", "a", Decimal(5), None),
        ("CFPB", "b", None, Decimal(2)),
        ("CFPB", "c", Decimal(0), None),
        ("FDIC", "F-1", Decimal(7), None),
        ("FDIC", "F-1", Decimal(1), None),
        ("OCC", "O-1", None, None),
    ], "regulator string, source_id string, penalty decimal(38,5), redress decimal(38,5)")
    products = spark.createDataFrame([
        ("CFPB", "a", ["Mortgages", "Cards"]),
        ("CFPB", "b", ["Mortgages"]),
        ("CFPB", "c", []),
        ("FDIC", "F-1", ["Deposits"]),
        ("FDIC", "F-1", ["Deposits", "Cards"]),
    ], "regulator string, source_id string, products array<string>")
    got = {(r["regulator"], r["product"]): (r["orders"], r["possible_remediation"], r["total_penalty"], r["total_redress"])
           for r in V.remediation_by_product(actions, products).collect()}
    assert got == {
        ("CFPB", "Mortgages"): (2, 2, Decimal(5), Decimal(2)),
        ("CFPB", "Cards"): (1, 1, Decimal(5), None),
        ("CFPB", "Unclassified"): (1, 0, None, None),
        # Both export rows of one docket carry its merged products.
        ("FDIC", "Deposits"): (2, 2, Decimal(8), None),
        ("FDIC", "Cards"): (2, 2, Decimal(8), None),
        ("OCC", "Unclassified"): (1, 0, None, None),
    }


def test_remediation_by_product_agrees_with_the_summary(spark, sf01):
    by_product = jobs.remediation_by_product(spark, sf01)
    unclassified = {r["regulator"]: r["orders"] for r in by_product.where("product = 'Unclassified'").collect()}
    summary = {r["regulator"]: r["orders"] for r in jobs.regulator_summary(spark, sf01).collect()}
    assert set(unclassified) <= set(summary)
    for regulator, n in unclassified.items():
        assert n <= summary[regulator]
