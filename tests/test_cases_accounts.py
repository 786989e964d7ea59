"""Hand-worked cases of the enrollment funnel, repeated enrollments and the subscriber history."""

from __future__ import annotations

import datetime as dt
import random

from opsreports.plans import funnel, history, rings
from opsreports.sources import stored_period
from tests.frames import frame


def header(number, created="2024-01-31 00:00:00", kind="REPORTING", tenant="ASSIST", status="COMPLETED"):
    return {"set_id": number, "tenant": tenant, "set_type": kind, "set_status": status, "activity_month": "2024-01-01",
            "created_ts": created}


def line(number, account, set_id=1, **more):
    return {"set_line_id": number, "set_id": set_id, "tenant": "ASSIST", "activity_month": "2024-01-01", "account_id": account,
            "line_type": "LIFELINE", "activated_ts": "2024-01-02 00:00:00"} | more


def test_a_funnel_stage_counts_only_accounts_that_passed_all_before(spark):
    accounts = frame(spark, "subscriber_accounts", [
        {"account_id": a, "company_id": c, "agent_id": g, "created_ts": "2024-01-05 10:00:00"}
        for a, c, g in [(1, 1, 12), (2, 1, 11), (3, 1, 10), (4, 1, None), (5, 1, 99), (6, 6, 12), (7, 3, 12)]])
    agents = frame(spark, "agents", [{"agent_id": 10}, {"agent_id": 11, "parent_id": 10}, {"agent_id": 12, "parent_id": 11}])
    orders = frame(spark, "order_states", [
        {"order_ref": i, "account_id": a, "last_status": s} for i, (a, s) in enumerate(
            [(1, "Auditor Cancelled"), (1, "Approved"), (1, "Approved"), (2, "Auditor Cancelled"), (3, None), (5, "approved"), (6, "x")])])
    headers = frame(spark, "set_headers", [header(1), header(2, kind="SUBMISSION"), header(3, kind="SUBMISSION", status="FAILED"),
                                           header(4, kind="SUBMISSION", tenant="ENTOUCH")])
    lines = frame(spark, "set_lines", [
        line(1, 1, 2), line(2, 1, 1, customer_status="ACTIVE"), line(3, 2, 2), line(4, 2, 1, customer_status="ACTIVE"),
        line(5, 3, 2), line(6, 3, 1, customer_status="PENDING"), line(7, 5, 3), line(8, 6, 2), line(9, 5, 2, line_type="lifeline")])
    answers = frame(spark, "response_lines", [
        {"response_line_id": a, "account_id": a, "tenant": "ASSIST", "passed_edits": "Y", "file_type": "UsacWireless2"}
        for a in (1, 2, 3, 6)])
    got = {tuple(r)[:1] + tuple(r)[2:] for r in funnel.enrollment_funnel(accounts, agents, orders, headers, lines, answers).collect()}
    assert got == {("ASSIST", 10, 3, 3, 2, 2, 2, 1), ("ASSIST", None, 2, 1, 1, 0, 0, 0),
                   ("ENTOUCH", 10, 1, 1, 1, 0, 0, 0)}  # account 6 was submitted and passed under the other tenant only


def test_an_account_follows_the_last_one_that_had_ended_on_its_handset(spark):
    live, denied = {"cancel_date": None}, {"cancel_date": "1969-12-31", "denied_ts": "2023-04-10 15:00:00"}
    lines = frame(spark, "set_lines", [
        line(1, 1, agent_id=7, activated_ts="2023-01-01 09:00:00", cancel_date="2023-02-01"),
        line(2, 2, agent_id=8, activated_ts="2023-02-01 00:00:00", **denied),  # begins on the day account 1 ends
        line(3, 3, agent_id=9, activated_ts="2023-04-10 08:00:00", **live),    # begins before the hour of that denial
        line(4, 4, agent_id=9, activated_ts="2023-04-10 08:00:00", cancel_date="2023-04-10"),  # as early as account 3
        line(5, 5, agent_id=None, activated_ts="2023-12-01 00:00:00", **live),
        line(6, 6, activated_ts="2023-12-01 00:00:00", line_type="ACP", **live),
        line(7, 7, activated_ts="2024-01-01 00:00:00", **live), line(8, 8, activated_ts="2024-01-05 00:00:00", **live)])
    phones = frame(spark, "phone_lines", [{"phone_line_id": i, "account_id": a, "imei": m} for i, (a, m) in enumerate(
        [(1, 70), (2, 70), (2, 70), (3, 70), (4, 70), (5, 70), (6, 70), (7, None), (8, 71), (3, 71), (1, 71)])])
    got = {tuple(r) for r in rings.handset_reenrollments(frame(spark, "set_headers", [header(1)]), lines, phones).collect()}
    assert got == {(2, 8, 1, 7, 0), (3, 9, 2, 8, 0), (4, 9, 2, 8, 0), (5, None, 4, 9, 235), (8, None, 1, 7, 338)}


def test_a_handset_shared_by_thousands_equals_a_plain_search(spark):
    rng = random.Random(5)
    start = dt.datetime(2023, 1, 1)
    rows = []
    for account in range(1, 2001):
        begun = start + dt.timedelta(hours=rng.randrange(24 * 300))
        ended = rng.choice([None, (begun + dt.timedelta(days=rng.randrange(-2, 90))).date()])
        rows.append((account, begun, ended))
    lines = frame(spark, "set_lines", [line(a, a, activated_ts=b, cancel_date=e) for a, b, e in rows])
    phones = frame(spark, "phone_lines", [{"phone_line_id": a, "account_id": a, "imei": 1} for a, _, _ in rows])
    got = {r.account_id: (r.earlier_account_id, r.days_between) for r in rings.handset_reenrollments(
        frame(spark, "set_headers", [header(1)]), lines, phones).collect()}
    expected = {}
    for account, begun, _ in rows:
        earlier = [(e, a) for a, b, e in rows if e is not None and b < begun and e <= begun.date()]
        if earlier:
            expected[account] = (max(earlier)[1], (begun.date() - max(earlier)[0]).days)
    assert got == expected


def test_sets_may_join_the_history_in_any_order_and_twice(spark, table):
    rng = random.Random(3)
    headers = [header(n, f"2023-{m:02}-01 00:00:00") for n, m in [(1, 1), (2, 3), (3, 2), (4, 3), (5, 5)]]
    headers += [header(6, "2023-01-15 00:00:00", tenant="ENTOUCH"), header(7, "2023-06-01 00:00:00", status="FAILED")]
    rows = [line(100 * s + a, a, s, agent_id=rng.choice([None, 1]), customer_status=rng.choice(["ACTIVE", "PENDING"]))
            for s in range(1, 8) for a in range(12) if rng.random() < 0.8]
    rows += [line(5000, 3, 2, agent_id=4), rows[0]]  # a newer line of the same account and set, and a copy
    lines = frame(spark, "set_lines", rows)

    def all_rows(df):
        return sorted(map(repr, df.select(*history.ACCOUNT, "version", *history.STATE, "valid_from", "valid_to", "seen").collect()))

    anew = history.versions(history.states(lines, history.completed_sets(frame(spark, "set_headers", headers))))
    known = []
    for arriving in ([headers[1], headers[4]], [headers[2]], [headers[0], headers[3], headers[5]], headers):
        known += [h for h in arriving if h not in known]
        history.update_history(table, frame(spark, "set_headers", known), lines)
    assert all_rows(spark.table(table)) == all_rows(anew)
    again = frame(spark, "set_headers", [headers[2]])
    history.add_set(table, lines, history.completed_sets(again), again.first())
    assert all_rows(spark.table(table)) == all_rows(anew)
    day = dt.datetime(2023, 2, 10)
    held = {r.account_id: r.customer_status for r in stored_period(spark, table, {"tenant": "ASSIST"}).where(history.as_of(day)).collect()}
    expected = {r["account_id"]: r["customer_status"] for r in sorted(
        (r for r in rows if r["set_id"] in (1, 3)), key=lambda r: (r["set_id"], r["set_line_id"]))}
    assert held == expected
