"""Stored tables: period replacement, key merges, sales-line upserts and the validated set-line load."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsreports.plans import loads, scorecard
from opsreports.sources import SchemaMismatch, merge_period, read_table, replace_period, sinks
from tests.frames import frame


def _card(spark, start, n):
    return spark.createDataFrame([(dt.date(2024, 1, start), dt.date(2024, 1, start + 7), f"login{i}", i) for i in range(n)],
                                 "period_start date, period_end date, agent_login string, total bigint")


def test_replace_period_keeps_other_periods_and_clears_on_empty(spark, table):
    p1 = {"period_start": dt.date(2024, 1, 1), "period_end": dt.date(2024, 1, 8)}
    p2 = {"period_start": dt.date(2024, 1, 8), "period_end": dt.date(2024, 1, 15)}
    replace_period(_card(spark, 1, 3), table, p1)
    replace_period(_card(spark, 8, 2), table, p2)
    replace_period(_card(spark, 8, 2), table, p2)  # a rerun replaces, never duplicates
    assert spark.table(table).count() == 5
    assert replace_period(_card(spark, 8, 0), table, p2).count() == 0  # an empty result clears its period
    assert spark.table(table).count() == 3 and spark.table(table).where(F.col("period_start") == p2["period_start"]).count() == 0


def test_scorecard_store_rerun_is_idempotent(spark, sf0001, table):
    first = scorecard.agent_scorecard_job(spark, sf0001, target=table).count()
    again = scorecard.agent_scorecard_job(spark, sf0001, target=table).count()
    assert first == again == spark.table(table).count() > 0
    other = scorecard.agent_scorecard_job(spark, sf0001, as_of=dt.date(2024, 1, 24), target=table).count()
    assert spark.table(table).count() == first + other


def test_metric_history_covers_all_stored_periods(spark, sf0001, table):
    scorecard.agent_scorecard_job(spark, sf0001, as_of=dt.date(2023, 11, 1), target=table)  # stored before the history's first run
    history = scorecard.scorecard_metric_history_job(spark, sf0001, weeks=2, target=table)
    before = {tuple(r) for r in history.collect()}
    assert len(before) == 16 * spark.table(table).count()
    assert sorted(r.period_end for r in history.select("period_end").distinct().collect()) == [
        dt.date(2023, 10, 31), dt.date(2024, 1, 23), dt.date(2024, 1, 30)]
    week = {"period_start": dt.date(2024, 1, 16), "period_end": dt.date(2024, 1, 23)}
    replace_period(spark.table(table).where(F.col("period_end") == week["period_end"]).limit(1), table, week)
    spark.catalog.refreshTable(table)
    after = {tuple(r) for r in scorecard.scorecard_metric_history(spark.table(table)).collect()}
    assert {r for r in after if r[1] != week["period_end"]} == {r for r in before if r[1] != week["period_end"]}
    assert len({r for r in after if r[1] == week["period_end"]}) == 16


def test_metric_ranks_share_places_and_skip_nulls(spark):
    columns = ", ".join(f"{m} decimal(18,4)" for m in scorecard.METRICS)
    first, rest = scorecard.METRICS[0], [None] * (len(scorecard.METRICS) - 1)
    day = dt.date(2024, 1, 1)
    rows = [(day, day, t, str(i), i, v and Decimal(v), *rest) for i, (t, v) in enumerate(
        [("A", "5"), ("A", "9"), ("A", "9"), ("A", None), ("B", "1"), (None, "2"), (None, "3"), ("A", "1")])]
    stored = spark.createDataFrame(rows, f"period_start date, period_end date, tenant string, agent_login string, agent_id long, {columns}")
    got = scorecard.scorecard_metric_history(stored).where(F.col("metric") == first).collect()
    assert {r.agent_id: r.metric_rank for r in got} == {0: 2, 1: 1, 2: 1, 3: None, 4: 1, 5: 2, 6: 1, 7: 3}


def test_merging_is_order_free_and_idempotent(spark, table):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2), (None, "n", 2)], "k long, v string, m int")
    for name, order in ((table, (1, 2, 1)), (f"{table}_b", (2, 1, 2))):
        for m in order:
            merge_period(df.where(F.col("m") == m), name, ["k"], {"m": m})
    got = [sorted(map(tuple, spark.table(name).select("k", "v").collect()), key=str) for name in (table, f"{table}_b")]
    assert got[0] == got[1] and len(got[0]) == 4
    merge_period(spark.createDataFrame([(None, "N", 2), (4, "d", 2)], df.schema), table, ["k"], {"m": 2})
    assert sorted((r.v for r in spark.table(table).collect())) == ["N", "a", "b", "c", "d"]


def test_a_merge_cut_off_in_mid_write_changes_nothing(spark, table):
    schema = "k long, v string, m int"
    merge_period(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], schema), table, ["k"], {"m": 1})
    # The second row of this batch can't be worked out, so its write fails after it began.
    lost = spark.createDataFrame([(2, "B", 1), (3, "x", 1)], schema).repartition(2, "k").withColumn(
        "v", F.when(F.col("v") == "x", F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        merge_period(lost, table, ["k"], {"m": 1})
    spark.catalog.refreshTable(table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a", 1), (2, "b", 1)]
    merge_period(spark.createDataFrame([(2, "B", 1)], schema), table, ["k"], {"m": 1})
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a", 1), (2, "B", 1)]


def test_a_table_can_leave_the_catalog_and_keep_its_rows(spark):
    table = sinks.create_own_table(spark, "own", T.StructType.fromDDL("k long, m int"), ["m"])
    replace_period(spark.createDataFrame([(1, 5), (2, 5)], "k long, m int"), table, {"m": 5})
    assert sorted(map(tuple, sinks.detach(spark, table).collect())) == [(1, 5), (2, 5)]
    assert not spark.catalog.tableExists(table)


def test_append_rows_adds_and_full_refresh_replaces(spark, scratch):
    target, rows = os.path.join(scratch, "rows"), spark.range(3)
    sinks.append_rows(rows, target)
    sinks.append_rows(rows, target)
    assert spark.read.parquet(target).count() == 6
    assert sinks.full_refresh(rows, target).count() == 3


def test_sales_upsert_by_period_batches(spark, odd, table):
    moves = read_table(spark, odd, "sales_moves")
    periods = sorted(tuple(r) for r in moves.select("txn_year", "txn_month").distinct().collect())[:4]
    backward = f"{table}_backward"

    def upsert(name, y, m):
        loads.upsert_sales_moves(moves.where((F.col("txn_year") == y) & (F.col("txn_month") == m)), name, (y, m))

    for y, m in periods:
        upsert(table, y, m)
    for y, m in [*reversed(periods), periods[0]]:
        upsert(backward, y, m)
    a, b = (loads.read_clean_sales_moves(spark, name) for name in (table, backward))
    expected = moves.join(spark.createDataFrame(periods, "txn_year int, txn_month int"),
                          ["txn_year", "txn_month"]).select(*a.columns).distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == expected.count() == a.select("move_id").distinct().count()
    assert a.exceptAll(expected).count() == 0


def test_set_line_load_quarantines_and_reruns(spark, odd, scratch):
    lines = read_table(spark, odd, "set_lines")
    headers = read_table(spark, odd, "set_headers")
    accounts = read_table(spark, odd, "subscriber_accounts")
    good, bad = loads.validate_set_lines(lines, headers, accounts)
    ids = lines.select("set_line_id").distinct()
    assert good.count() + bad.count() == ids.count()
    assert good.select("set_line_id").union(bad.select("set_line_id")).distinct().count() == ids.count()
    assert set(r.rule for r in bad.select("rule").distinct().collect()) <= set(loads.RULES)
    target, quarantine = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    n1 = loads.load_set_lines(lines, headers, accounts, target, quarantine).count()
    n2 = loads.load_set_lines(lines, headers, accounts, target, quarantine).count()
    assert n1 == n2 == good.count()
    assert os.path.isdir(os.path.join(target, "tenant=ASSIST"))


def test_load_fails_on_missing_or_retyped_column(spark, scratch):
    folder = os.path.join(scratch, "bad_tables")
    spark.createDataFrame([(1, "x")], "set_line_id long, tenant string").write.parquet(
        os.path.join(folder, "set_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "set_lines")
    spark.createDataFrame([(1, 2, "x")], "count_id string, bin_code long, zone string").write.parquet(
        os.path.join(folder, "count_history.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "count_history")


def test_invalid_zip_and_header_mismatch_rules(spark):
    headers = frame(spark, "set_headers", [{"set_id": 1, "tenant": "ASSIST", "set_type": "REPORTING",
                                            "set_status": "COMPLETED", "activity_month": "2024-01-01",
                                            "created_ts": "2024-01-31 00:00:00"}])
    accounts = frame(spark, "subscriber_accounts", [{"account_id": 5, "created_ts": "2024-01-01 00:00:00"}])
    base = {"set_id": 1, "tenant": "ASSIST", "activity_month": "2024-01-01", "account_id": 5,
            "activated_ts": "2024-01-02 00:00:00"}
    lines = frame(spark, "set_lines", [
        dict(base, set_line_id=1, zip="73301"), dict(base, set_line_id=2, zip="7330"),
        dict(base, set_line_id=3, zip="7330a"), dict(base, set_line_id=4, zip="٧٣٣٠١"),
        dict(base, set_line_id=5, set_id=9), dict(base, set_line_id=6, tenant="ENTOUCH", zip="bad"),
        dict(base, set_line_id=7, account_id=6, zip="bad"), dict(base, set_line_id=8, zip=None)])
    good, bad = loads.validate_set_lines(lines, headers, accounts)
    assert sorted(r.set_line_id for r in good.collect()) == [1, 8]
    assert {r.set_line_id: r.rule for r in bad.collect()} == {2: "bad_zip", 3: "bad_zip", 4: "bad_zip",
                                                              5: "unknown_set", 6: "header_mismatch",
                                                              7: "unknown_account"}


def test_update_from_and_fill_missing(spark):
    from opsreports.operators.relational import fill_missing, update_from
    target = spark.createDataFrame([(1, "A", 5), (2, "A", 6), (3, "B", 7), (4, "A", None)], "k long, t string, v long")
    source = spark.createDataFrame([(1, 50), (3, 70)], "k long, v long")
    got = {r.k: r.v for r in update_from(target, source, ["k"], ["v"], F.col("t") == "A").collect()}
    assert got == {1: 50, 2: None, 3: 7, 4: None}
    filled = {r.k: r.v for r in fill_missing(target, ["v"]).collect()}
    assert filled[4] == 0 and filled[1] == 5


def test_register_views(spark, sf0001):
    from opsreports.sources import register_views
    names = register_views(spark, sf0001, ["bins", "count_history"])
    assert names == ["bins", "count_history"]
    assert spark.sql("SELECT COUNT(*) FROM bins b JOIN count_history c USING (bin_code)").first()[0] > 0


SALES_JOBS = ["customer_returns", "route_returns", "vendor_returns", "daily_route_sales", "return_rate_by_customer",
              "return_rate_by_route", "return_rate_by_vendor", "top_returning_customers", "salesperson_returns",
              "stock_code_returns", "route_monthly_margin", "customer_monthly_return_trend", "route_return_hotspots",
              "approx_route_customers", "credits_matched_to_sales", "sales_dashboard_totals"]


def test_sales_reports_on_the_clean_table_equal_the_raw_feed(spark, odd, table):
    from tests.jobs import job
    clean = table
    loads.sales_moves_upsert_job(spark, odd, target=clean)
    for name in SALES_JOBS:
        raw = job(name)(spark, odd)
        merged = job(name)(spark, odd, clean_table=clean)
        assert raw.exceptAll(merged).count() == 0 and merged.exceptAll(raw).count() == 0, name

    def exchanges(df):
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").count("Exchange hashpartitioning")

    # One shuffle fewer: no de-duplication exchange when the lines are already unique.
    assert exchanges(job("customer_returns")(spark, odd, clean_table=clean)) == \
        exchanges(job("customer_returns")(spark, odd)) - 1


def test_cohort_table_is_replaced_whole(spark, sf0001, scratch):
    from opsreports.plans import cohorts
    target = os.path.join(scratch, "cohorts")
    first = cohorts.submission_cohorts_job(spark, sf0001, target=target).count()
    again = cohorts.submission_cohorts_job(spark, sf0001, target=target).count()
    assert first == again == spark.read.parquet(target).count() > 0


def test_sales_lines_are_merged_period_by_period(spark, sf0001, table, monkeypatch):
    merged, merge = [], loads.merge_period

    def noted(batch, name, keys, period):
        merged.append(tuple(period.values()))
        assert [tuple(r) for r in batch.select(*loads.PERIOD).distinct().collect()] == merged[-1:]
        return merge(batch, name, keys, period)

    monkeypatch.setattr(loads, "merge_period", noted)
    moves = read_table(spark, sf0001, "sales_moves")
    for _ in range(2):  # the second time every line replaces itself
        got = loads.sales_moves_upsert_job(spark, sf0001, target=table)
        assert got.count() == moves.select("move_id").distinct().count() and got.exceptAll(moves.distinct()).count() == 0
    periods = [tuple(r) for r in moves.select(*loads.PERIOD).distinct().orderBy(*loads.PERIOD).collect()]
    assert merged == periods * 2
