"""Product types: dictionary matching, tag counts and the learned classifier."""

import random

from pyspark.sql import functions as F

from orderwatch import jobs
from orderwatch.plans import products as P


def test_dictionary_matching(spark):
    details = spark.createDataFrame(
        [("u1", "Concerns AUTO loan servicing."), ("u2", None), ("u3", "nothing here")],
        "url string, description string",
    )
    terms = spark.createDataFrame(
        [("auto loan", "Auto loans"), ("  Auto Loan ", "Auto loans"), ("", "Junk"), ("servicing", None),
         ("loan", "Loans"), ("loan", "Credit")],
        "term string, product string",
    )
    got = {r["url"]: r["products"] for r in P.summarize_product_types(details, terms).collect()}
    assert got == {"u1": ["Auto loans", "Credit", "Loans"], "u2": [], "u3": []}


def test_classifier_quality_on_held_out_pages(spark, sf01):
    details = jobs._details(spark, sf01, ("description", "products"))
    labelled = P.labelled_pages(details)
    train = labelled.where(F.pmod(F.hash("url"), F.lit(2)) == 0)
    test = labelled.where(F.pmod(F.hash("url"), F.lit(2)) == 1)
    featurizer, models = P.train_product_models(train)
    scored = P.score_products(featurizer, models, test.select("url", "description"))
    truth = {(r["url"], p) for r in test.collect() for p in r["labels"]}
    predicted = {(r["url"], r["product"]) for r in scored.where("predicted").collect()}
    tp = len(truth & predicted)
    f1 = 2 * tp / (len(truth) + len(predicted))
    assert f1 >= 0.5, f1


def test_terms_of_a_rare_product_are_found_among_many_frequent_ones(spark):
    """Made-up pages: 300,000 different words fill more pages than the rare product has."""
    filler = F.transform(F.sequence(F.lit(0), F.lit(299)), lambda i: F.concat(F.lit("w"), (F.col("id") % 1000 * 300 + i).cast("string")))
    rare = F.col("id") >= 3998
    pages = spark.range(4000).select(
        F.when(rare, F.array(F.lit("payday"), F.lit("payday loan"))).otherwise(filler).alias("_terms"),
        F.when(rare, F.array(F.lit("rare"))).otherwise(F.array(F.lit("common"))).alias("labels"),
    )
    assert P.telling_terms(pages, 2)["rare"] == ["payday", "payday loan"]


def test_classifier_output_shape(spark, sf01):
    out = jobs.product_type_classifier(spark, sf01)
    rows = out.collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["predicted"] == (r["probability"] >= 0.5) for r in rows)
    unlabelled = jobs._details(spark, sf01, ("products",)).where("products is null").count()
    assert len({r["url"] for r in rows}) == unlabelled


def test_dictionary_matches_brute_force(spark):
    texts = [
        ("u1", "Home loan and HOME LOANS; credit-card fees"),
        ("u2", None),
        ("u3", "ok"),
        ("u4", "Überziehung: a fee on ÜBERZIEHUNG"),
        ("u5", "loanloan"),
        ("u6", ""),
    ]
    terms = [
        ("home loan", "Mortgages"), ("loan", "Loans"), ("credit-card", "Cards"), ("ok", "Short"),
        ("o", "Letter"), ("überziehung", "Overdraft"), ("fee", "Fees"), ("anlo", "Inner"), ("zzz", "None"),
    ]
    details = spark.createDataFrame(texts, "url string, description string")
    dictionary = spark.createDataFrame(terms, "term string, product string")
    want = {
        url: sorted({p for t, p in terms if t in text.lower()}) if text is not None else []
        for url, text in texts
    }
    got = {r["url"]: r["products"] for r in P.summarize_product_types(details, dictionary).collect()}
    assert got == want
    none = P.summarize_product_types(details, dictionary.limit(0)).collect()
    assert {r["url"]: r["products"] for r in none} == {url: [] for url, _ in texts}


def test_terms_are_found_wherever_chunks_of_a_text_meet(spark):
    lead = [*range(980, 1004), 1990, 1999, 2000, 5000]
    texts = spark.createDataFrame(
        [(f"{n}", "é" * (n - 1) + "😀" + "Student Loan" + "é" * (n % 3)) for n in lead] + [("none", "é" * 3000), ("empty", ""), ("null", None)],
        "url string, description string",
    )
    terms = spark.createDataFrame([("student loan", "Loans"), ("n", "One letter")], "term string, product string")
    got = {tuple(r) for r in P.match_terms(texts, terms).distinct().collect()}
    assert got == {(f"{n}", p) for n in lead for p in ("Loans", "One letter")}


def test_terms_across_chunks_and_in_large_dictionaries(spark, monkeypatch):
    """Made-up texts and terms, looked up through a broadcast dictionary and without one."""
    monkeypatch.setattr(P, "CHUNK", 40)
    rng = random.Random(6)
    texts = [(i % 9 or None, "".join(rng.choices("abé \U0001f600", k=rng.choice([0, 3, 39, 40, 41, 500])))) for i in range(60)] + [(5, None)]
    terms = [("".join(rng.choices("abé \U0001f600", k=rng.randint(1, 9))), f"p{i % 30}") for i in range(120)]
    rows, dictionary = spark.createDataFrame(texts, "id int, text string"), spark.createDataFrame(terms, "term string, product string")
    want = {(i, p) for i, text in texts for t, p in terms if t.strip() and t.strip() in (text or "")}
    for limit in (P.SMALL_DICTIONARY, 0):
        monkeypatch.setattr(P, "SMALL_DICTIONARY", limit)
        assert {tuple(r) for r in P.match_terms(rows, dictionary, "text", "id").collect()} == want


def test_texts_meet_the_dictionary_before_anything_is_shuffled(spark):
    texts = spark.createDataFrame([("u", "an auto loan")], "url string, description string")
    terms = spark.createDataFrame([("loan", "Loans")], "term string, product string")
    plan = P.match_terms(texts, terms)._jdf.queryExecution().executedPlan().toString()
    grouped = plan[plan.index("hashpartitioning(_id", plan.index("collect_set(")):]
    assert "BroadcastHashJoin [_g" in grouped and "hashpartitioning" not in grouped[1:].split("BroadcastHashJoin [_g")[0]


def test_pages_without_descriptions_teach_the_shares_of_products(spark):
    details = spark.createDataFrame(
        [("a", None, ["Loans"]), ("b", "", ["Loans", "Cards"]), ("c", None, []), ("d", "text", None), ("e", None, None)],
        "url string, description string, products array<string>",
    )
    found = {(r.url, r["product"]): (round(r.probability, 3), r.predicted) for r in P.product_type_classifier(details).collect()}
    assert found == {(u, p): v for u in "de" for p, v in (("Loans", (0.667, True)), ("Cards", (0.333, False)))}
    assert P.product_type_classifier(details.where("products is null")).count() == 0
