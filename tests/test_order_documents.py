"""Order documents: their texts, the orders they belong to, and what they state.

All documents, orders and amounts are made up for the tests.
"""

from decimal import Decimal

from orderwatch.plans import documents as D

READINGS = "text_key long, document_url string, linked_from string, page_no int, text string"
LINKS = "regulator string, source_id string, institution string, document_url string"


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_text_takes_the_latest_readable_page_in_page_order(spark):
    rows = _readings(spark, [
        (1, "a", None, 10, "last"),
        (2, "a", None, 2, "old"),
        (3, "a", None, 2, "new  \n page"),
        (4, "a", None, 2, None),
        (5, "b", None, 1, None),
        (6, "c", None, 1, ""),
    ])
    assert {tuple(r) for r in D.document_texts(rows).collect()} == {("a", "new page last"), ("c", "")}


def test_orders_meet_their_documents(spark):
    register = spark.createDataFrame(
        [(1, "Acme Bank", "http://x/1"), (2, "Beta Bank", None), (3, None, "http://x/none")],
        "row_no long, banking_organization string, url string",
    )
    fdic = spark.createDataFrame([("F1", "Gamma", "f"), ("F1", "Gamma", "f"), ("F2", "Gamma", None)], "docket_number string, respondent string, file_url string")
    occ = spark.createDataFrame([("O1", "Delta", ["o1", "o2"]), ("O2", "Delta", [])], "docket_number string, institution string, document_urls array<string>")
    readings = _readings(spark, [(1, "r", "http://x/1", 1, "t"), (2, "r", "http://x/1", 2, "t"), (3, "s", None, 1, "t")])
    got = sorted((tuple(r) for r in D.order_documents(register, fdic, occ, readings).collect()), key=str)
    assert got == sorted([
        ("FRB", "1", "Acme Bank", "r"), ("FRB", "2", "Beta Bank", None), ("FRB", "3", None, None),
        ("FDIC", "F1", "Gamma", "f"), ("FDIC", "F2", "Gamma", None),
        ("OCC", "O1", "Delta", "o1"), ("OCC", "O1", "Delta", "o2"), ("OCC", "O2", "Delta", None),
    ], key=str)


def test_product_types_over_all_documents_of_an_order(spark):
    links = spark.createDataFrame(
        [("OCC", "1", "A", "a"), ("OCC", "1", "A", "b"), ("OCC", "1", "Other", "b"), ("OCC", "2", "B", "gone"), ("OCC", "3", "C", None), ("FRB", "1", "D", "b")], LINKS
    )
    readings = _readings(spark, [(1, "a", None, 1, "on Credit"), (2, "a", None, 2, "CARDS and loans"), (3, "b", None, 1, "a loan"), (4, "gone", None, 1, None)])
    terms = spark.createDataFrame([(" credit card ", "Cards"), ("loan", "Loans"), ("LOAN", "Credit"), ("", "None"), ("a", None)], "term string, product string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in D.order_text_product_types(links, readings, terms).collect()}
    assert got == {
        ("OCC", "1"): (2, ["Cards", "Credit", "Loans"]), ("OCC", "2"): (0, []), ("OCC", "3"): (0, []),
        ("FRB", "1"): (1, ["Credit", "Loans"]),
    }


def test_amounts_tied_to_the_institution(spark):
    text = "Acme Bank shall pay a civil money penalty of $5,000." + " x" * 400 + " Acme Bank shall pay a civil money penalty of $7,000."
    links = spark.createDataFrame(
        [("OCC", "1", "Acme Bank", "a"), ("OCC", "2", "Zeta Trust", "a"), ("OCC", "3", " ", "a"), ("OCC", "4", None, "a"), ("OCC", "5", "Acme Bank", "unread")], LINKS
    )
    got = {r["source_id"]: (r["institution"], r["penalty"], r["redress"]) for r in D.order_text_amounts(links, _readings(spark, [(1, "a", None, 1, text)])).collect()}
    assert got == {"1": ("Acme Bank", Decimal(7000), None), "2": ("Zeta Trust", None, None), "3": (" ", None, None), "4": (None, None, None)}


def test_first_attachment_with_a_penalty_settles_an_order(spark):
    flag = "Attachment check needed"
    report = spark.createDataFrame(
        [(1, "u", flag), (2, "u", flag), (3, None, flag), (4, "v", flag), (5, "u", "9"), (6, "w", flag)], "row_no long, url string, civil_money_penalty string"
    )
    readings = _readings(spark, [
        (1, "a", "u", 1, "It holds $3 in assets."),
        (2, "b", "u", 1, "It holds $4 in assets." + " x" * 100 + " A penalty of"),
        (3, "b", "u", 2, "$1,500,000 is due."),
        (4, "c", "u", 1, "A penalty of $8."),
        (5, "d", "v", 1, None),
    ])
    got = {r[0]: tuple(r)[1:] for r in D.attachment_penalties(report, readings).collect()}
    settled = (3, "b", got[1][2])
    assert got == {1: settled, 2: settled, 3: (0, None, flag), 4: (1, None, flag), 6: (0, None, flag)}
    assert got[1][2].strip("$") == "1,500,000"
