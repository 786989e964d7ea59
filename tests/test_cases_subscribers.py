"""Hand-worked cases for the hierarchy, scorecard, cohort and tenure reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from opsreports.operators.hierarchy import agent_downline_size, agent_hierarchy, agent_root_master
from opsreports.plans import cohorts, scorecard, tenure
from tests.frames import Fake, frame

AS_OF = dt.date(2024, 1, 31)
HEADERS = [{"set_id": 1, "tenant": "ASSIST", "set_type": "REPORTING", "set_status": "COMPLETED",
            "activity_month": "2024-01-01", "created_ts": "2024-01-31 02:00:00"},
           {"set_id": 2, "tenant": "ASSIST", "set_type": "REPORTING", "set_status": "PROCESSING",
            "activity_month": "2024-02-01", "created_ts": "2024-02-01 02:00:00"}]


def _agents(spark, no_last_name_for=()):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 99}
    return frame(spark, "agents", [
        {"agent_id": a, "parent_id": p, "first_name": f"F{a}", "last_name": None if a in no_last_name_for else f"L{a}",
         "status": "ACTIVE", "created_ts": "2023-01-01 00:00:00"} for a, p in parents.items()])


def test_two_level_hierarchy(spark):
    h = {r.agent_id: r for r in agent_hierarchy(_agents(spark)).collect()}
    assert {a: (r.manager_id, r.master_id) for a, r in h.items()} == {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (3, 2),
                                                                      5: (5, 5)}
    h = {r.agent_id: r for r in agent_hierarchy(_agents(spark, no_last_name_for=(2,))).collect()}
    assert h[3].manager_id == 2 and h[3].manager_name == "F3 L3" and h[3].agent_name == "F3 L3"


def test_any_depth_hierarchy_with_loops(spark):
    # 1 <- 2 <- 3, a loop 4 -> 5 -> 6 -> 4 with 7 hanging below 6, 8 points to itself, 9 to an unknown id.
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 6, 6: 4, 7: 6, 8: 8, 9: 42}
    agents = frame(spark, "agents", [{"agent_id": a, "parent_id": p, "status": "ACTIVE",
                                      "created_ts": "2023-01-01 00:00:00"} for a, p in parents.items()])
    root = {r.agent_id: (r.root_id, r.depth, r.dangling, r.in_loop) for r in agent_root_master(agents).collect()}
    assert root == {1: (1, 0, False, False), 2: (1, 1, False, False), 3: (1, 2, False, False),
                    4: (4, 0, False, True), 5: (4, 2, False, True), 6: (4, 1, False, True), 7: (4, 2, False, True),
                    8: (8, 0, False, False), 9: (9, 0, True, False)}
    down = {r.agent_id: (r.direct_reports, r.downline) for r in agent_downline_size(agents).collect()}
    assert down == {1: (1, 2), 2: (1, 1), 3: (0, 0), 4: (1, 3), 5: (1, 3), 6: (2, 3), 7: (0, 0), 8: (0, 0),
                    9: (0, 0)}


def _line(i, ts, **kw):
    row = {"set_line_id": i, "set_id": 1, "tenant": "ASSIST", "activity_month": "2024-01-01", "account_id": 100 + i,
           "agent_id": 7, "line_type": "LIFELINE", "activated_ts": ts, "customer_status": "ACTIVE"}
    row.update(kw)
    return row


def test_period_edges_and_usage(spark):
    lines = [_line(1, "2024-01-23 00:00:00"), _line(2, "2024-01-30 00:00:00"), _line(3, "2024-01-30 00:00:01"),
             _line(4, "2024-01-01 23:59:00"), _line(5, "2024-01-01 23:59:00"),
             _line(6, "2024-01-01 23:59:00", set_id=2)]
    accounts = [{"account_id": 104, "created_ts": "2024-01-01 00:00:00", "last_call_ts": "2024-01-03 00:01:00",
                 "last_data_ts": "2024-01-02 00:00:00", "last_text_ts": "2024-01-02 00:00:00"},
                {"account_id": 105, "created_ts": "2024-01-01 00:00:00", "last_call_ts": "2024-01-20 00:00:00",
                 "last_data_ts": "2024-01-02 00:00:00", "last_text_ts": None}]
    t = Fake(spark, set_headers=HEADERS, set_lines=lines, subscriber_accounts=accounts)
    agg = scorecard.line_aggregates(t.set_headers, t.set_lines, t.subscriber_accounts,
                                    scorecard.reporting_period(AS_OF)).first()
    assert agg.week_lines == 2
    assert (agg.p90s_lines, agg.p90s_used2, agg.p90s_used8) == (3, 1, 0)


def test_after_hours_rules(spark):
    cases = ["2024-01-28 15:59:59", "2024-01-28 16:00:00", "2024-01-29 03:00:00", "2024-01-30 02:00:00",
             "2024-01-30 03:00:00", "2024-01-30 05:00:00", "2024-01-30 14:00:00"]
    expected = {"CA": [1, 0, 1, 0, 0, 1, 0], "TX": [0, 0, 1, 1, 1, 1, 0], None: [0] * 7}
    rows, n = [], 0
    for state, flags in expected.items():
        for i, ts in enumerate(cases):
            n += 1
            rows.append({"attempt_id": n, "agent_login": f"{state}-{i}", "agent": "a", "order_ts": ts,
                         "order_date": ts[:10], "status": "Submitted", "state": state})
    attempts = scorecard.period_attempts(frame(spark, "order_attempts", rows), scorecard.reporting_period(AS_OF))
    got = {r.agent_login: r.after_hours_orders for r in scorecard.login_attempt_counts(attempts).collect()}
    for state, flags in expected.items():
        assert [got[f"{state}-{i}"] for i in range(7)] == flags, state


def test_velocity_buckets(spark):
    def burst(login, times):
        return [{"attempt_id": hash((login, t)) & 0xFFFFFFF, "agent_login": login, "agent": login,
                 "order_ts": f"2024-01-25 {t}", "order_date": "2024-01-25", "status": "Submitted"} for t in times]
    rows = (burst("six", ["10:00:00", "10:01:00", "10:02:00", "10:03:00", "10:04:00", "10:09:59"])
            + burst("five", ["10:00:00", "10:01:00", "10:02:00", "10:03:00", "10:04:00"])
            + burst("split", ["10:07:00", "10:08:00", "10:09:59", "10:10:00", "10:11:00", "10:12:00"]))
    attempts = scorecard.period_attempts(frame(spark, "order_attempts", rows), scorecard.reporting_period(AS_OF))
    got = {r.agent_login: r.attempts_above_velocity for r in scorecard.velocity_by_login(attempts).collect()}
    assert got == {"six": 1, "five": 0, "split": 0}


def test_idle_agent_metrics(spark):
    t = Fake(spark, set_headers=HEADERS,
             subscriber_accounts=[{"account_id": 1, "company_id": 1, "agent_id": 5, "created_ts": "2024-01-10 00:00:00"}],
             order_states=[{"order_ref": 1, "account_id": 1, "agent_login": "idle", "company_code": "AST",
                            "order_date": "2023-06-01"}],
             agents=[{"agent_id": 5, "status": "ACTIVE", "created_ts": "2023-01-01 00:00:00"}])
    r = scorecard.agent_scorecard(t, AS_OF).first().asDict()
    nulls = ["total_dmd_failures", "dmd_failure_order_pct", "usage_past_day2_past_90day_pct",
             "usage_past_day8_past_90day_pct", "attempts_above_velocity"]
    zeros = ["total_enrollments", "address_to_sub_ratio", "cancelled_order_pct", "enrollments_per_day_avg",
             "active_past_90day_pct", "usage_past_day2_total", "usage_past_day8_total", "enroll_past_90day_total",
             "after_hours_orders", "transfer_out_30d_pct", "transfer_out_60d_pct"]
    assert all(r[c] is None for c in nulls), r
    assert all(r[c] == 0 for c in zeros), r
    assert r["tenant"] == "ASSIST" and r["agent_login"] == "idle" and r["run_ts"] == dt.datetime(2024, 1, 31)


def test_cohort_counts_and_rates(spark):
    sub = {"tenant": "ENTOUCH", "set_type": "SUBMISSION", "set_status": "COMPLETED", "activity_month": "2023-11-01",
           "created_ts": "2023-12-04 00:00:00"}
    headers = [dict(sub, set_id=10)]
    agents = [{"agent_id": 5, "status": "ACTIVE", "agent_class": "A", "created_ts": "2023-01-01 00:00:00"}]
    base = {"set_id": 10, "tenant": "ENTOUCH", "activity_month": "2023-11-01", "agent_id": 5, "line_type": "LIFELINE",
            "activated_ts": "2023-11-05 10:00:00", "state": "TX", "tribal_flag": "N"}
    lines = [dict(base, set_line_id=i, account_id=i, error_code=code) for i, code in enumerate(["", "", "X002", None])]
    lines.append(dict(base, set_line_id=9, account_id=9, error_code="", agent_id=None))  # a cohort with a NULL master
    t = Fake(spark, set_headers=headers, set_lines=lines, agents=agents)
    cohort = cohorts.submission_cohorts(t.set_headers, t.set_lines, t.agents, as_of=AS_OF)
    assert {r.master_id: r.total_submissions for r in cohort.collect()} == {None: 1, 5: 2}
    responses = spark.createDataFrame(
        [(1, "ENTOUCH", "0", dt.date(2023, 12, 1)), (2, "ENTOUCH", "0", dt.date(2024, 1, 1)),
         (3, "ENTOUCH", "0", dt.date(2023, 11, 1)), (4, "ENTOUCH", "1", dt.date(2023, 12, 1))],
        "response_id long, tenant string, revision string, activity_month date")
    passed = spark.createDataFrame(
        [(dt.date(2023, 12, 1), dt.date(2023, 11, 1), "N", "TX", 5, 2), (dt.date(2024, 1, 1), dt.date(2023, 11, 1), "N", "TX", 5, 1)],
        "response_month date, activation_month date, tribal_flag string, state string, master_id long, total_passed long")
    rates = cohorts.cohort_active_rate(cohorts.cohort_active_counts(cohort, responses, passed, as_of=AS_OF)).collect()
    five = {r.response_id: (r.total_passed, r.active_rate) for r in rates if r.master_id == 5}
    assert five == {1: (2, Decimal("1.0000")), 2: (1, Decimal("0.5000")), 3: (None, Decimal("0.0000"))}
    assert all(r.total_passed is None for r in rates if r.master_id is None)


def test_tenure_cases(spark):
    cases = [("2024-01-16", None, 15, Decimal("0.5000")), ("1969-12-31", "2024-01-07 10:00:00", 6, Decimal("0.2000")),
             ("1969-12-31", None, 30, Decimal("1.0000")), (None, "2024-01-07 10:00:00", 30, Decimal("1.0000")),
             ("2024-01-01", None, 0, None)]
    lines = [_line(i, "2024-01-01 08:00:00", cancel_date=c, denied_ts=d) for i, (c, d, _, _) in enumerate(cases)]
    t = Fake(spark, set_headers=HEADERS, set_lines=lines)
    got = {r.set_line_id: (r.loa, r.normalized_loa) for r in tenure.line_tenure(t.set_headers, t.set_lines).collect()}
    assert got == {i: (loa, norm) for i, (_, _, loa, norm) in enumerate(cases) if loa > 0}


def test_handsets_come_from_phone_lines_and_device_units(spark):
    t = Fake(spark, set_lines=[dict(set_line_id=i, account_id=a, plan_id=p) for i, a, p in
                               [(1, 10, 7), (2, 11, 7), (3, 12, 9), (4, 10, None), (5, 13, 8)]],
             phone_lines=[dict(phone_line_id=i, account_id=a, plan_id=p, imei=m) for i, a, p, m in
                          [(100, 10, 7, 900), (101, 10, 7, 901), (102, 12, 8, 900), (103, 13, 8, None), (104, 11, 7, 999)]],
             device_units=[dict(imei=900, device_type="Phone", device_maker="Acme ", device_model="A1"),
                           dict(imei=901, device_type="Tablet")])
    rows = tenure.device_enrichment(t.set_lines.select("set_line_id", "account_id", "plan_id"), t.phone_lines, t.device_units)
    got = {(r.set_line_id, r.phone_line_id): (r.imei, r.device_type, r.device_maker, r.device_model) for r in rows.collect()}
    nothing = (None,) * 4
    assert got == {(1, 100): (900, "Phone", "Acme ", "A1"), (1, 101): (901, "Tablet", None, None),
                   (2, 104): (999, None, None, None), (3, None): nothing, (4, None): nothing, (5, 103): nothing}
