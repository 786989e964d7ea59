"""The NULL-spreading lookup: NULL keys never match, every fact row survives once."""

from __future__ import annotations

from opsreports.operators.lookups import lookup


def test_null_keys_never_match_even_salt_like_keys(spark):
    facts = spark.createDataFrame([(1, 10), (2, None), (3, None), (4, 99)], "id long, order_id long")
    # Made-up dimension rows, including negative keys shaped like the salt of NULL rows.
    dim = spark.createDataFrame([(10, "R01"), (-1, "bad"), (-2, "bad"), (-4096, "bad")], "order_id long, route string")
    got = {r.id: (r.order_id, r.route) for r in lookup(facts, dim, "order_id").collect()}
    assert got == {1: (10, "R01"), 2: (None, None), 3: (None, None), 4: (99, None)}


def test_string_keys_and_broadcast_off(spark):
    facts = spark.createDataFrame([("a", "S1"), ("b", None), ("c", "S9")], "id string, code string")
    # Made-up codes, including one shaped like the salt given to NULL codes.
    dim = spark.createDataFrame([("S1", "sup1"), ("\u00001", "bad")], "code string, supplier string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        got = sorted(tuple(r) for r in lookup(facts, dim, "code").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [("a", "S1", "sup1"), ("b", None, None), ("c", "S9", None)]


def test_two_keys_must_both_match(spark):
    facts = spark.createDataFrame([(1, 10, 5), (2, 10, None), (3, None, 5), (4, 10, 6)], "id long, account long, plan long")
    dim = spark.createDataFrame([(10, 5, "a"), (10, 5, "b"), (10, None, "c"), (None, 5, "d")], "account long, plan long, name string")
    got = sorted((r.id, r.account, r.plan, r.name or "") for r in lookup(facts, dim, "account", "plan").collect())
    assert got == [(1, 10, 5, "a"), (1, 10, 5, "b"), (2, 10, None, ""), (3, None, 5, ""), (4, 10, 6, "")]
