"""Options that depart from the standard rules: whole last days, bins counted once, and text compared without case."""

from __future__ import annotations

import datetime as dt

from opsreports.plans import scorecard, warehouse
from opsreports.sources import Tables, fold_case
from tests.frames import frame

HEADER = {"set_id": 1, "tenant": "ASSIST", "set_type": "REPORTING", "set_status": "COMPLETED",
          "activity_month": "2024-01-01", "created_ts": "2024-01-31 00:00:00"}


def enrolled(number, when, address="1 Elm St"):
    return {"set_line_id": number, "set_id": 1, "tenant": "ASSIST", "activity_month": "2024-01-01", "account_id": number,
            "agent_id": 5, "line_type": "LIFELINE", "activated_ts": when, "address1": address}


def test_windows_may_take_in_the_whole_last_day(spark):
    period = scorecard.reporting_period(dt.date(2024, 1, 31))
    lines = frame(spark, "set_lines", [enrolled(1, "2024-01-30 00:00:00"), enrolled(2, "2024-01-30 17:00:00"),
                                       enrolled(3, "2024-01-31 00:00:00")])
    counted = {}
    for whole in (False, True):
        rules = scorecard.ScorecardRules(through_end_of_day=whole)
        got = scorecard.line_aggregates(frame(spark, "set_headers", [HEADER]), lines, None, period, rules, ("week",))
        counted[whole] = got.first().week_lines
    assert counted == {False: 1, True: 2}


def test_a_recounted_bin_may_count_once(spark):
    bins = frame(spark, "bins", [{"bin_code": b, "warehouse": "01", "bin_level": "Remove from Grid"} for b in "ABC"])
    counts = frame(spark, "count_history", [
        {"count_id": i, "bin_code": b, "counted_ts": f"{day} 08:00:00", "captured_qty": 2, "wms_qty": 1, "unit_cost": 3}
        for i, (b, day) in enumerate([("A", "2023-10-02"), ("A", "2023-10-03"), ("B", "2023-10-03"), ("A", "2023-11-09")])])
    each, once = (warehouse.cycle_count_progress(bins, counts, distinct_bins=d).first() for d in (False, True))
    assert (each.bins_counted, each.bins_not_counted) == (4, -1)
    assert (once.bins_counted, once.bins_not_counted) == (2, 1)
    assert each.value_counted == once.value_counted == 12


def test_folded_text_ignores_case_and_blanks_at_the_end(spark, sf0001):
    period = scorecard.reporting_period(dt.date(2024, 1, 31))
    lines = frame(spark, "set_lines", [enrolled(1, "2024-01-29 00:00:00"), enrolled(2, "2024-01-29 00:00:00", "1 ELM ST "),
                                       enrolled(3, "2024-01-29 00:00:00", "1  Elm St")])
    headers = frame(spark, "set_headers", [HEADER])
    exact, folded = (scorecard.address_to_sub_ratio(scorecard.line_aggregates(h, l, None, period, groups=("week",))).first()
                     for h, l in ((headers, lines), (headers, fold_case(lines))))
    assert (exact.lines, exact.addresses) == (3, 3) and (folded.lines, folded.addresses) == (3, 2)
    exact, folded = ([r.agent_login for r in scorecard.agent_scorecard(Tables(spark, sf0001, folded=f))
                      .select("agent_login").distinct().collect()] for f in (False, True))
    assert len(folded) == len({login.rstrip(" ").lower() for login in exact}) > 0
