"""Approximate reports stay within their stated error bounds against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from opsreports.plans import sales, subscribers, tenure
from opsreports.sources import Tables, distinct_rows


def _within(rows, exact_col, est_col):
    errs = []
    for r in rows:
        exact, est = r[exact_col], r[est_col]
        if exact == 0:
            assert est == 0
            continue
        errs.append(abs(est - exact) / exact)
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_route_customers_estimate(spark, sf001):
    t = Tables(spark, sf001)
    est = sales.approx_route_customers(t.sales_moves, t.sales_orders)
    moves = distinct_rows(t.sales_moves.select("move_id", "txn_ts", "order_id", "customer_id"), "sales_moves")
    exact = (sales.with_route(moves, t.sales_orders, "route_code")
             .groupBy("route_code", sales.month_start("txn_ts").alias("month"))
             .agg(F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = est.join(exact, [est.route_code.eqNullSafe(exact.route_code), est.month == exact.month]).collect()
    assert len(rows) == est.count() == exact.count()
    assert all(r.lines == r.n for r in rows)
    _within(rows, "exact", "est_customers")


def test_distinct_addresses_estimate(spark, sf001):
    t = Tables(spark, sf001)
    est = subscribers.approx_distinct_addresses_per_agent(t.set_headers, t.set_lines)
    lines = subscribers.latest_set_lines(t.set_headers, t.set_lines, "agent_id", "address1",
                                         where=F.col("agent_id").isNotNull())
    exact = lines.groupBy("tenant", "agent_id").agg(F.count_distinct("address1").alias("exact"))
    rows = est.join(exact, ["tenant", "agent_id"]).collect()
    assert len(rows) == est.count()
    _within(rows, "exact", "est_addresses")


def test_tenure_quantiles_are_ranked_values(spark, sf001):
    t = Tables(spark, sf001)
    q = {r.tenant: r for r in tenure.approx_tenure_quantiles(t.set_headers, t.set_lines).collect()}
    rows = tenure.tenure_lines(t.set_headers, t.set_lines, None).select("tenant", "loa").collect()
    for tenant, r in q.items():
        values = sorted(x.loa for x in rows if x.tenant == tenant)
        n = len(values)
        assert r.lines == n and r.max_loa == values[-1]
        for p, v in ((0.5, r.p50_loa), (0.9, r.p90_loa)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.agent_login: r.est_attempts for r in subscribers.heavy_hitter_logins(t.order_attempts).collect()}
    rows = distinct_rows(t.order_attempts.where(F.col("agent_login").isNotNull()).select("attempt_id", "agent_login"),
                         "order_attempts")
    exact = {r.agent_login: r.n for r in rows.groupBy("agent_login").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    assert all(login in got for login, n in exact.items() if n >= 0.01 * total)
    assert all(exact[login] >= 0.009 * total and abs(est - exact[login]) <= 0.001 * total for login, est in got.items())
