"""Plan shape: no Python evaluation or cartesian products, filters pushed to the scan, columns pruned."""

from __future__ import annotations

import re

import pytest

from opsreports.plans import cohorts, scorecard
from opsreports.sources import Tables
from tests.jobs import job

BATCH_REPORTS = [
    "customer_returns", "route_returns", "vendor_returns", "daily_route_sales", "return_rate_by_customer",
    "return_rate_by_route", "return_rate_by_vendor", "top_returning_customers", "salesperson_returns",
    "stock_code_returns", "route_monthly_margin", "customer_monthly_return_trend", "approx_route_customers",
    "cycle_count_by_bin", "cycle_count_progress", "cycle_count_variance", "bin_stock_valuation",
    "daily_count_summary", "bins_not_counted", "bin_recount_frequency", "counter_accuracy", "wms_erp_mismatch",
    "zone_net_adjustments", "agent_hierarchy", "latest_reporting_sets", "agent_roster", "agent_scorecard",
    "daily_enrollments_by_tenant", "state_active_rates", "dmd_failures_by_state", "submission_error_summary",
    "attempts_per_bucket", "local_hour_attempt_profile", "login_agent_map", "team_enrollments", "usage_lag_profile",
    "shared_address_lines", "reporting_set_changes", "accounts_with_multiple_orders",
    "approx_distinct_addresses_per_agent", "heavy_hitter_logins", "submission_cohorts", "line_tenure",
    "master_tenure_summary", "approx_tenure_quantiles", "campaign_forecast", "route_return_hotspots",
    "dmd_override_effect", "agent_scorecard_trend", "bin_count_gaps", "credits_matched_to_sales", "sales_dashboard_totals"]


# Reports whose jobs return stored rows: the plan that makes the rows is that of the report itself.
STORED = {"agent_scorecard": lambda t: scorecard.agent_scorecard(t),
          "submission_cohorts": lambda t: cohorts.submission_cohorts(t.set_headers, t.set_lines, t.agents)}


def report(spark, data_dir, name):
    return STORED[name](Tables(spark, data_dir)) if name in STORED else job(name)(spark, data_dir)


def plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    text = plan(spark, report(spark, sf0001, name))
    assert "Scan parquet" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def _scan_blocks(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_dashboard_lines_are_not_repeated_for_every_level(spark, sf0001):
    nodes = re.split(r"\n\(\d+\) ", plan(spark, job("sales_dashboard_totals")(spark, sf0001)))
    repeating = [n for n in nodes if n.startswith("Expand")]
    assert repeating and not any("customer_id" in n for n in repeating)


def test_date_range_reaches_the_scan_and_columns_are_pruned(spark, sf0001):
    text = plan(spark, job("customer_returns")(spark, sf0001))
    scan = _scan_blocks(text, "sales_moves")
    assert len(scan) == 1
    assert "GreaterThanOrEqual(txn_ts" in scan[0] and "LessThan(txn_ts" in scan[0]
    schema = re.search(r"ReadSchema: (.*)", scan[0]).group(1)
    assert "stock_code" not in schema and "cost_value" not in schema and "order_id" not in schema


def test_count_year_reaches_the_scan(spark, sf0001):
    scan = _scan_blocks(plan(spark, job("cycle_count_by_bin")(spark, sf0001)), "count_history")
    assert scan and all("GreaterThanOrEqual(counted_ts" in s for s in scan)


def test_scorecard_reads_the_set_lines_once(spark, sf0001):
    text = plan(spark, report(spark, sf0001, "agent_scorecard"))
    assert len(_scan_blocks(text, "set_lines")) == 1
    assert len(_scan_blocks(text, "order_attempts")) <= 2


def test_latest_set_ids_reach_the_scan(spark, sf0001):
    scan = _scan_blocks(plan(spark, job("total_enrollments")(spark, sf0001)), "set_lines")
    assert scan and "In(set_id" in scan[0]
