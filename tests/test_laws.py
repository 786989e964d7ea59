"""Laws the reports must keep, checked on the odd tables and on generated dates."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsreports.functions import sundays_between, working_days_remaining
from opsreports.plans import sales, scorecard, subscribers, warehouse
from opsreports.sources import Tables, distinct_rows


def test_net_sales_is_invoices_plus_credits_plus_other(spark, odd):
    t = Tables(spark, odd)
    per_route = sales.daily_route_sales(t.sales_moves, t.sales_orders, years=range(2000, 2030))
    total = per_route.agg(F.sum("net_sales"), F.sum("gross_sales"), F.sum("returns")).first()
    moves = distinct_rows(t.sales_moves.select("move_id", "doc_type", "invoice_value"), "sales_moves")
    other = moves.where(~F.coalesce(F.col("doc_type").isin("I", "C"), F.lit(False))).agg(F.sum("invoice_value")).first()[0]
    assert total[0] == total[1] + total[2] + (other or 0)


def test_invoices_column_sums_to_invoice_total(spark, odd):
    t = Tables(spark, odd)
    got = sales.customer_returns(t.sales_moves, t.trade_customers).agg(F.sum("invoices")).first()[0]
    moves = distinct_rows(t.sales_moves.select("move_id", "doc_type", "invoice_value", "txn_ts"), "sales_moves")
    want = (moves.where((F.col("doc_type") == "I") & (F.to_date("txn_ts").between("2023-01-01", "2023-12-31")))
            .agg(F.sum("invoice_value")).first()[0])
    assert got == want


def test_campaign_totals_agree(spark, odd):
    t = Tables(spark, odd)
    progress = warehouse.cycle_count_progress(t.bins, t.count_history).first()
    variance = warehouse.cycle_count_variance(t.bins, t.count_history)
    sums = variance.agg(F.sum("bins_counted"), F.sum("wms_value"), F.sum("net_adjustment")).first()
    assert (progress.bins_counted, progress.value_counted, progress.net_adjustments) == tuple(sums)
    recount = warehouse.bin_recount_frequency(t.bins, t.count_history).agg(F.sum("count_days")).first()[0]
    assert recount == progress.bins_counted
    daily = (warehouse.daily_count_summary(t.bins, t.count_history)
             .where(F.col("count_date").between("2023-10-01", "2023-12-31"))
             .select("count_date", "bins_counted", "wms_value", "net_adjustment"))
    v = variance.select("count_date", "bins_counted", "wms_value", "net_adjustment")
    assert daily.exceptAll(v).count() == 0 and v.exceptAll(daily).count() == 0


def test_usage_after_eight_days_never_exceeds_two_days(spark, odd):
    agg = scorecard.line_aggregates(*[Tables(spark, odd).__getattr__(n) for n in
                                      ("set_headers", "set_lines", "subscriber_accounts")],
                                    scorecard.reporting_period(dt.date(2024, 1, 31)))
    assert agg.where(F.col("p90s_used8") > F.col("p90s_used2")).count() == 0


def test_downline_at_least_direct_reports(spark, odd):
    d = subscribers.agent_downline_size(Tables(spark, odd).agents)
    assert d.where(F.col("downline") < F.col("direct_reports")).count() == 0
    assert d.where((F.col("direct_reports") == 0) & (F.col("downline") != 0)).count() == 0


def test_shared_addresses_ignore_case_and_spacing_and_threshold_only_removes(spark, odd):
    t = Tables(spark, odd)
    low = subscribers.shared_address_lines(t.set_headers, t.set_lines, 2)
    high = subscribers.shared_address_lines(t.set_headers, t.set_lines, 5)
    assert high.exceptAll(low).count() == 0
    df = spark.createDataFrame([("  12  Main\tSt ",), ("12 main st",), ("12 MAIN ST ",)], "address1 string")
    assert {r.a for r in df.select(subscribers.normalized_address().alias("a")).collect()} == {"12 MAIN ST"}


def test_partition_count_changes_nothing(spark, odd):
    t = Tables(spark, odd)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = scorecard.agent_scorecard(t).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = scorecard.agent_scorecard(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, one)) == sorted(map(str, many))


def _sundays(a: dt.date, b: dt.date) -> int:
    lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
    return sign * sum(1 for i in range(1, (hi - lo).days + 1) if (lo + dt.timedelta(days=i)).weekday() == 6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2020, 1, 1), dt.date(2026, 12, 31)),
                          st.dates(dt.date(2020, 1, 1), dt.date(2026, 12, 31))), min_size=1, max_size=40))
def test_week_boundaries_match_a_day_by_day_count(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(sundays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    assert got == [_sundays(a, b) for a, b in pairs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(dt.date(2023, 9, 1), dt.date(2024, 1, 31)), min_size=1, max_size=30))
def test_days_remaining_formula(spark, days):
    deadline = dt.date(2023, 12, 15)
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.n for r in df.select(working_days_remaining(F.col("d"), deadline, 3).alias("n")).collect()]
    want = [(deadline - d).days + 1 - 2 * _sundays(d, deadline) - (1 if d.weekday() >= 5 else 0) - 3 for d in days]
    assert got == want


def test_join_strategy_changes_nothing(spark, odd):
    from tests.jobs import job
    names = ["route_returns", "vendor_returns", "team_enrollments", "agent_scorecard"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        default = {n: sorted(map(str, job(n)(spark, odd).collect())) for n in names}
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = {n: sorted(map(str, job(n)(spark, odd).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert default == shuffled


def test_scorecard_trend_repeats_this_weeks_scorecard(spark, odd):
    t = Tables(spark, odd)
    trend = scorecard.agent_scorecard_trend(t)
    card = scorecard.agent_scorecard(t)
    cols = ["tenant", "agent_login", "agent_id"] + scorecard.TREND_METRICS
    assert trend.select(*cols).exceptAll(card.select(*cols)).count() == 0
    assert card.select(*cols).exceptAll(trend.select(*cols)).count() == 0
    bad = trend.where(F.col("prev_total_enrollments").isNotNull()
                      & (F.col("total_enrollments_change") != F.col("total_enrollments") - F.col("prev_total_enrollments")))
    assert bad.count() == 0
