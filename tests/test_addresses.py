"""Respelled addresses against comparing all pairs."""

from __future__ import annotations

import random
import re

from opsreports.plans.addresses import respelled_addresses


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_comparing_all_addresses(spark):
    r = random.Random(8)
    stems = ["12 ELM AVE", "14 ELM AVE", "12 ELM STREET APT 7", "7 RUE D'ÉTÉ", "MAIN", "A", "", "ELM", "12 OAK AVE", "1", "12"]
    addresses = set(stems)
    for stem in stems * 12:  # made-up misspellings
        for _ in range(r.randint(1, 3)):
            i = r.randrange(len(stem) + 1)
            stem = r.choice([stem[:i] + stem[i + 1:], stem[:i] + r.choice("EXÉ1 ") + stem[i:], stem[:i] + r.choice("AX") + stem[i + 1:]])
        addresses.add(stem)
    rows = [(t, a, n) for t in ("A", "B") for n, a in enumerate(sorted(addresses)) if t == "A" or n % 3] + [("A", "ELM", 1), ("A", None, 2)]
    accounts = {}
    for t, a, n in rows:
        accounts.setdefault((t, a), set()).add(n)
    digits = {a: re.sub("[^0-9]", "", a) for a in addresses}
    expected = {(t, a, b, distance(a, b), len(accounts[t, a] | accounts[t, b])) for t, a in accounts for u, b in accounts
                if t == u and a is not None and b is not None and a < b and digits[a] == digits[b] and distance(a, b) <= 2}
    got = [tuple(x) for x in respelled_addresses(spark.createDataFrame(rows, "tenant string, address string, account_id long")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100
