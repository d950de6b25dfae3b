"""Cross-regulator table summaries: alias groups against a plain union-find."""

from orderwatch.plans import union as U

SUFFIXES = {"Inc.", "LLC", "N.A.", "et", "al.", "Corp.", "Co.", "Ltd."}


def _forms(name):
    parts = [name] + name.split(";")
    forms = {" ".join(t for t in p.replace(",", "").split() if t not in SUFFIXES).lower() for p in parts}
    return forms - {""}


def _groups(names):
    parent = {n: n for n in names}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    by_form = {}
    for n in names:
        for f in _forms(n):
            by_form.setdefault(f, []).append(n)
    for members in by_form.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {n: find(n) for n in names}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {n: (r, sizes[r]) for n, r in roots.items()}


def test_alias_groups_match_union_find(spark):
    institutions = [
        "Acme Bank, N.A.", "ACME BANK", "acme bank Inc.",
        # A chain: each name shares one piece with the next, so labels need
        # several rounds to travel its length.
        "Zed Co.; Yak LLC", "Yak; Xen Corp.", "Xen; Wolf Ltd.", "Wolf",
        "Solo Trust", "  Solo Trust  ", None, "", "   ", "Inc.", "et al.",
    ]
    rows = [("CFPB", str(i), n, None, None, None) for i, n in enumerate(institutions)]
    rows += [("OCC", "x", "Acme Bank, N.A.", None, None, None)]
    actions = spark.createDataFrame(
        rows, "regulator string, source_id string, institution string, action_date date, "
              "penalty decimal(38,5), redress decimal(38,5)",
    )
    got = {r["name"]: (r["group_name"], r["group_size"]) for r in U.institution_alias_groups(actions).collect()}
    names = sorted({n.strip() for n in institutions if n and n.strip()})
    assert got == _groups(names)
    assert got["Wolf"][0] == got["Zed Co.; Yak LLC"][0]


def test_long_chain_converges_in_few_rounds(spark, monkeypatch):
    # Each name shares one piece with the next: a chain of 32 names whose least
    # name sits at one end.
    institutions = [f"Firm {i:02d}; Firm {i + 1:02d}" for i in range(32)]
    actions = spark.createDataFrame(
        [("OCC", str(i), n, None, None, None) for i, n in enumerate(institutions)],
        "regulator string, source_id string, institution string, action_date date, "
        "penalty decimal(38,5), redress decimal(38,5)",
    )
    rounds = []
    real = U.materialize

    def counting(df):
        rounds.append(1)
        return real(df)

    monkeypatch.setattr(U, "materialize", counting)
    got = {r["name"]: (r["group_name"], r["group_size"]) for r in U.institution_alias_groups(actions).collect()}
    assert got == _groups(institutions)
    assert len(set(g for g, _ in got.values())) == 1
    # Two setup materializations plus one per round; plain propagation would
    # need about one round per link of the chain.
    assert len(rounds) - 2 <= 10, len(rounds)


def test_repeat_offenders_match_brute_force(spark):
    import datetime as dt
    from decimal import Decimal

    rows = [
        ("CFPB", "a", "Acme Bank, N.A.", dt.date(2022, 5, 1), Decimal(10), None),
        ("OCC", "b", "ACME BANK", dt.date(2023, 1, 1), Decimal(0), None),
        ("FRB", "c", " Acme Bank ", None, None, None),
        ("FDIC", "d", "Solo Trust", dt.date(2022, 2, 2), Decimal(5), None),
        ("FDIC", "e", "Duo LLC", dt.date(2022, 2, 2), Decimal(1), None),
        ("FDIC", "e", "Duo LLC", dt.date(2022, 3, 2), Decimal(2), None),
        ("OCC", "f", None, dt.date(2022, 3, 2), Decimal(2), None),
        ("OCC", "g", None, dt.date(2022, 3, 3), Decimal(2), None),
    ]
    actions = spark.createDataFrame(
        rows, "regulator string, source_id string, institution string, action_date date, "
              "penalty decimal(38,5), redress decimal(38,5)",
    )
    out = U.repeat_offenders(actions, U.institution_alias_groups(actions))
    got = {r["group_name"]: (r["orders"], r["regulators"], r["names"], r["total_penalty"], r["first_action"], r["last_action"])
           for r in out.collect()}
    groups = _groups(sorted({n.strip() for _, _, n, *_ in rows if n and n.strip()}))
    orders = {}
    for row in rows:  # an amended docket is one order, with its greatest penalty
        kept = orders.setdefault(row[:2], row)
        if (row[4] or 0) > (kept[4] or 0):
            orders[row[:2]] = row
    by_group = {}
    for reg, _, name, day, penalty, _ in orders.values():
        if not name or not name.strip():
            continue
        g = groups[name.strip()][0]
        by_group.setdefault(g, []).append((reg, name.strip(), day, penalty))
    want = {}
    for g, items in by_group.items():
        if len(items) > 1:
            days = [d for _, _, d, _ in items if d is not None]
            positive = [p for *_, p in items if p is not None and p > 0]
            want[g] = (len(items), sorted({r for r, *_ in items}), len({n for _, n, _, _ in items}),
                       sum(positive) if positive else None, min(days), max(days))
    assert got == want
    assert got["ACME BANK"][:3] == (3, ["CFPB", "FRB", "OCC"], 3)
    assert "Duo LLC" not in got


def test_repeated_links_and_amended_dockets_are_one_order(spark):
    rows = [
        ("CFPB", "link", "Acme", None, 4.0), ("CFPB", "link", "Acme", None, 4.0), ("FDIC", "docket", "Acme", None, 1.0),
        ("FDIC", "docket", "Acme", None, 9.0), ("FDIC", None, "Acme", None, 2.0), ("OCC", "link", "Acme", None, None),
    ]
    actions = spark.createDataFrame(rows, "regulator string, source_id string, institution string, action_date date, penalty double")
    got = sorted((r.regulator, r.source_id or "", r.penalty or 0) for r in U.distinct_orders(actions).collect())
    assert got == [("CFPB", "link", 4.0), ("FDIC", "", 2.0), ("FDIC", "docket", 9.0), ("OCC", "link", 0)]


def test_penalty_history_matches_brute_force(spark):
    import datetime as dt
    from decimal import Decimal

    d = dt.date
    rows = [
        ("CFPB", "a", "Acme Bank, N.A.", d(2022, 5, 1), Decimal(10), None),
        ("OCC", "b", "ACME BANK", d(2022, 5, 1), Decimal(0), None),
        ("FRB", "c", " Acme Bank ", d(2023, 1, 1), Decimal(5), None),
        ("FRB", "d", "Acme Bank", None, Decimal(7), None),
        ("FDIC", "e", "Solo Trust", d(2022, 2, 2), None, None),
        ("FDIC", "f", "Acme Bank", d(2022, 4, 1), Decimal(-3), None),
        ("OCC", "g", None, d(2022, 3, 2), Decimal(2), None),
    ]
    actions = spark.createDataFrame(
        rows, "regulator string, source_id string, institution string, action_date date, "
              "penalty decimal(38,5), redress decimal(38,5)",
    )
    out = U.penalty_history(actions, U.institution_alias_groups(actions))
    got = {r["source_id"]: (r["group_name"], r["orders_to_date"], r["penalty_to_date"]) for r in out.collect()}
    groups = _groups(sorted({n.strip() for _, _, n, *_ in rows if n and n.strip()}))
    dated = [(g, day, p, sid) for _, sid, n, day, p, _ in rows
             if n and n.strip() and day is not None for g in [groups[n.strip()][0]]]
    want = {}
    for g, day, _, sid in dated:
        before = [(x, p) for x, dd, p, _ in dated if x == g and dd <= day]
        total = sum((p for _, p in before if p is not None and p > 0), Decimal(0))
        want[sid] = (g, len(before), total)
    assert got == want
    assert got["b"][1:] == (3, Decimal(10))


def test_registry_matches_need_another_regulators_export(spark):
    rows = [
        ("CFPB", "c1", "Acme Bank"), ("FDIC", "f1", "ACME BANK, N.A."), ("FRB", "1", " Acme Bank "),
        ("FDIC", "f2", "Solo Trust"), ("FDIC", "f2", "Solo Trust"), ("CFPB", "c2", "Lone LLC"), ("FRB", "2", "lone"),
        ("OCC", "o1", "Both"), ("FDIC", "f3", "both"), ("FRB", "3", None), ("FRB", "4", "  "),
    ]
    actions = spark.createDataFrame([(*r, None, None) for r in rows], "regulator string, source_id string, institution string, action_date date, penalty decimal(38,5)")
    found = U.institution_registry_matches(actions, U.institution_alias_groups(actions)).collect()
    # The only export that names Acme is the deposit insurer's own.
    assert sorted(r["source_id"] for r in found) == ["2", "c2", "f1", "f2", "f2"]
