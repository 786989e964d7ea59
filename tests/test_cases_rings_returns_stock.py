"""Hand-worked cases of rings, matched credits, returned sets, schedules and survival."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from opsreports.operators.components import connected_groups
from opsreports.plans import returns, rings, stock, submissions, tenure
from tests.frames import frame

HEADER = {"set_id": 1, "tenant": "ASSIST", "set_type": "REPORTING", "set_status": "COMPLETED",
          "activity_month": "2024-01-01", "created_ts": "2024-01-31 00:00:00"}


def line(number, account, **more):
    return {"set_line_id": number, "set_id": 1, "tenant": "ASSIST", "activity_month": "2024-01-01", "account_id": account,
            "activated_ts": "2024-01-02 00:00:00"} | more


def test_a_long_chain_and_a_wide_star_are_one_group_each(spark):
    chain = [(i, f"c{i // 2}") for i in range(1, 300)] + [(i, f"d{(i + 1) // 2}") for i in range(1, 300)]
    star = [(i, "one handset") for i in range(1000, 4000)]
    shares = spark.createDataFrame(chain + star + [(5000, "alone"), (None, "one handset"), (6000, None)], "member long, shared string")
    got = {r.member: r.group for r in connected_groups(shares).collect()}
    assert got == {i: 1 for i in range(1, 300)} | {i: 1000 for i in range(1000, 4000)}
    assert connected_groups(shares.where("member > 4999")).count() == 0


def test_rings_chain_handsets_and_addresses(spark):
    lines = frame(spark, "set_lines", [
        line(1, 10, agent_id=1, address1=" 12  elm st", zip="00001"), line(2, 20, agent_id=2, address1="12 Elm St", zip="00001"),
        line(3, 30, agent_id=None), line(4, 40, agent_id=2, address1="12 Elm St", zip="00002"),
        line(5, 50, agent_id=3, address1="12 ELM ST", zip=None)])
    phones = frame(spark, "phone_lines", [{"phone_line_id": i, "account_id": a, "imei": m} for i, (a, m) in enumerate(
        [(20, 7), (30, 7), (40, 8), (99, 8), (99, 9), (50, 9), (50, None), (40, None)])])
    got = {tuple(r) for r in rings.enrollment_rings(frame(spark, "set_headers", [HEADER]), lines, phones).collect()}
    assert got == {(a, 10, 3, 2) for a in (10, 20, 30)}  # account 99 is in no set, so it links nobody


def test_credits_take_the_latest_earlier_sale(spark):
    def move(number, kind, when, value=1, customer=1, code="A"):
        return {"move_id": number, "doc_type": kind, "txn_ts": f"{when} 00:00:00", "invoice_value": value,
                "customer_id": customer, "stock_code": code}
    moves = frame(spark, "sales_moves", [
        move(1, "I", "2023-01-05", 10), move(2, "I", "2023-01-05", 20), move(9, "C", "2023-01-05"), move(3, "I", "2023-03-01", 30),
        move(10, "C", "2023-02-20"), move(11, "C", "2023-03-31"), move(11, "C", "2023-03-31"), move(12, "C", "2023-01-04"),
        move(13, "C", "2023-06-01", customer=None), move(14, "C", "2023-06-01", code="a"), move(15, "D", "2023-06-01"),
        move(4, "I", "2023-06-01", 40, code=None), move(16, "C", "2023-06-01", code=None)])
    got = {r.move_id: (r.sale_move_id, r.sale_value and int(r.sale_value), r.days_to_return)
           for r in returns.credits_matched_to_sales(moves).collect()}
    none = (None, None, None)
    assert got == {9: (2, 20, 0), 10: (2, 20, 46), 11: (3, 30, 30), 12: none, 13: none, 14: none, 16: none}


def test_returned_sets_equal_a_plain_count(spark, odd):
    from opsreports.sources import read_table
    moves = read_table(spark, odd, "sales_moves")
    baskets = {}
    for r in moves.where("doc_type = 'C'").collect():
        if r.order_id is not None and r.stock_code is not None:
            baskets.setdefault(r.order_id, set()).add(r.stock_code)
    counts = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= 2}
    got = returns.goods_returned_together(moves, min_share=0.0001, min_baskets=2).collect()
    assert {tuple(r.stock_codes): r.baskets for r in got} == expected and expected
    for r in got:
        lift = r.baskets / len(baskets)
        for code in r.stock_codes:
            lift /= counts[code,] / len(baskets)
        assert r.lift == pytest.approx(lift)
    assert returns.goods_returned_together(moves.where("false")).count() == 0


def test_dashboard_customers_equal_a_plain_count_at_every_level(spark, monkeypatch):
    monkeypatch.setattr(returns, "LINES_PER_TASK", 20)
    routes, classes = {1: "A", 2: "B", 3: None, 4: ""}, {"s1": "x", "s2": "y", "s3": None}
    orders = frame(spark, "sales_orders", [{"order_id": k, "route_code": v} for k, v in routes.items()])
    stock_master = frame(spark, "stock_master", [{"stock_code": k, "product_class": v} for k, v in classes.items()])
    lines = [{"move_id": i, "txn_ts": f"2023-0{1 + i * i % 3}-1{i % 7}T10:00:00", "order_id": [1, 2, 3, 4, 9, None][i * 7 % 11 % 6],
              "stock_code": ["s1", "s2", "s3", None][i * 5 % 13 % 4], "customer_id": [None, 1, 1, 1, 2, 3, 4, 5][i * 3 % 17 % 8],
              "doc_type": "IC"[i % 2], "invoice_value": i} for i in range(150)]
    served, sales = {}, Counter()
    for r in lines:
        values = (dt.date(2023, int(r["txn_ts"][5:7]), 1), routes.get(r["order_id"]), classes.get(r["stock_code"]))
        for n in range(4):
            for out in combinations(range(3), n):
                key = tuple(None if k in out else v for k, v in enumerate(values)) + tuple(k in out for k in range(3))
                served.setdefault(key, set()).add(r["customer_id"])
                sales[key] += r["invoice_value"]
    got = returns.sales_dashboard_totals(frame(spark, "sales_moves", lines + lines[:40]), orders, stock_master)
    rows = got.collect()
    assert len(rows) == len(served)
    assert {tuple(r)[:6]: (r.customers, r.net_sales) for r in rows} == {k: (len(v - {None}), sales[k]) for k, v in served.items()}


def test_open_bins_are_dealt_evenly_to_the_days_left(spark):
    bins = frame(spark, "bins", [{"bin_code": f"B{i:03d}", "warehouse": "01", "bin_level": "Remove from Grid"} for i in range(100)]
                 + [{"bin_code": "X", "warehouse": "02", "bin_level": "Remove from Grid"}])
    counts = frame(spark, "count_history", [{"count_id": 1, "bin_code": "B000", "counted_ts": "2023-10-02 09:00:00"},
                                            {"count_id": 2, "bin_code": "B001", "counted_ts": "2023-09-30 09:00:00"},
                                            {"count_id": 3, "bin_code": "B002", "counted_ts": "2023-12-14 00:00:00"}])

    def dealt(as_of):
        rows = sorted(stock.count_schedule(bins, counts, as_of=as_of).collect())
        assert [r.bin_code for r in rows] == [f"B{i:03d}" for i in range(1, 100)]
        return [r.count_date for r in rows]

    assert dealt("2023-12-07") == [dt.date(2023, 12, 7)] * 25 + [dt.date(2023, 12, 8)] * 25 + [dt.date(2023, 12, 11)] * 25 \
        + [dt.date(2023, 12, 12)] * 24
    assert set(dealt("2023-12-14")) == {None}
    few = stock.count_schedule(bins.where("bin_code < 'B004'"), counts, as_of="2023-12-07")
    assert [r.count_date.day for r in sorted(few.collect())] == [7, 8, 11]


def test_survival_counts_live_lines_for_the_days_they_lasted(spark):
    live, gone = {"cancel_date": "1969-12-31"}, {"agent_id": 5, "line_type": "LIFELINE", "agent_class": "REP"}
    rows = [line(i, i, **gone | more) for i, more in enumerate([
        {"cancel_date": "2024-01-04"}, {"cancel_date": "2024-01-04"}, {"cancel_date": "2024-01-12"},
        live | {"denied_ts": "2024-01-12 10:00:00"}, live, {"cancel_date": None}, {"cancel_date": "2024-02-20"},
        live | {"activated_ts": "2024-01-25 12:00:00"}, {"cancel_date": "2024-01-01"}, {"cancel_date": "2024-01-04", "agent_id": 2446}])]
    got = tenure.tenure_survival_curve(frame(spark, "set_headers", [HEADER]), frame(spark, "set_lines", rows + rows[:2])).collect()
    assert [tuple(r)[:5] for r in sorted(got)] == [("ASSIST", "REP", 2, 8, 2), ("ASSIST", "REP", 10, 5, 2)]
    assert [r.survival for r in sorted(got)] == pytest.approx([6 / 8, 6 / 8 * 3 / 5])


def test_a_later_revision_takes_an_account_off_the_worklist(spark):
    month = "2023-05-01"
    header = HEADER | {"set_type": "SUBMISSION", "activity_month": month}
    lines = frame(spark, "set_lines", [line(i, a, line_type="LIFELINE", error_code=e) for i, a, e in
                                       [(1, 1, "x"), (2, 2, "x"), (3, 2, None), (4, 3, "z"), (5, 4, "z")]])
    answer = {"tenant": "ASSIST", "activity_month": month, "revision": "0", "passed_edits": "N", "file_type": "UsacWireless2"}
    answers = frame(spark, "response_lines", [answer | {"response_line_id": i, "account_id": a} | more for i, (a, more) in enumerate(
        [(1, {}), (1, {"revision": "1", "passed_edits": "Y"}), (2, {}), (3, {"file_type": "other", "passed_edits": "Y"}),
         (4, {"passed_edits": None})])])
    responses = frame(spark, "responses", [{"response_id": 1, "tenant": "ASSIST", "activity_month": month, "revision": "0"}])
    got = submissions.unpassed_submissions(frame(spark, "set_headers", [header]), lines, responses, answers)
    assert {(r.account_id, r.outcome, r.error_code) for r in got.collect()} == {
        (2, "FAILED", None), (3, "NOT_ANSWERED", "z"), (4, "FAILED", "z")}
    assert submissions.unpassed_submissions(frame(spark, "set_headers", [header]), lines, responses.where("false"), answers).count() == 0
