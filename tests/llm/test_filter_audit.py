"""The audit of filter orders against applying every order to every document."""

from __future__ import annotations

import re
from itertools import permutations

from opsreports.llm.filter_audit import adjacent_swaps, audit_orders, filter_failures


def failed(row, rows) -> set[str]:
    doc_id, text, _ = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
    return {name for name, fails in tests.items() if fails}


def expected(rows, good, toxic):
    sets = [(r[0], r[2] or "", failed(r, rows)) for r in rows]
    out = {}
    for part in {p for _, p, _ in sets}:
        docs = [(i, f) for i, p, f in sets if p == part]
        removed = {}
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed[order, step] = name, len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (order, step), (name, _) in removed.items():
            out[part, "".join(order), step].append(sum(n for other, n in removed.values() if other == name))
    return out


def test_swaps_meet_every_order_once():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        swaps = list(adjacent_swaps(n))
        for i in swaps:
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n))) and len(swaps) == len(seen) - 1


def test_audit_equals_applying_every_order(spark):
    various = " ".join(f"w{i}" for i in range(120))
    rows = [(1, various, "en"), (2, various, "en"), (3, various, "de"), (4, "a b " * 80, "en"), (5, "SHOUT " * 130, None),
            (6, various + " 100%", ""), (7, None, "en"), (8, "", "en"), (9, "few | words", "de"), (9, "few | words", "de"),
            (10, "few | words", None), (None, various, "en"), (11, "X " + various.upper(), "en"), (12, "\n" * 500, "en")]
    docs = spark.createDataFrame([(*r, 3, True) for r in rows], "doc_id long, text string, lang string, part int, digest boolean")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, None), (4, 0, 1), (4, 1, 0), (9, None, 1), (None, 1, 1), (77, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = audit_orders(filter_failures(docs), labels).collect()
    found = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
             for r in got}
    assert len(found) == len(got) == 3 * 120 * 5
    assert found == expected(rows, good={1, 2, 4}, toxic={4, 9})
    assert audit_orders(filter_failures(docs.where("false")), labels).count() == 0
