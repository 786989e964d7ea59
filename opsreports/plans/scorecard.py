"""Weekly sales-agent scorecard: roster, sixteen quality metrics and a run stamp.

The scorecard covers an eight-day period ending the day before the run date
(start S = as_of - 8 days, end E = as_of - 1 day), so weekly runs overlap by
one day.  Its roster lists each tenant, order login and enrolling agent of
recently created accounts, with the agent's hierarchy.  Metrics come from
four sources:

* **lines** of each tenant's newest completed reporting set, per (tenant,
  agent): enrollments, address sharing, daily pace, active share, usage after
  activation, and transfers out;
* **order states**, per (tenant, login): the share of cancelled orders;
* **order attempts**, per login over both tenants: DMD check failures and
  their share, and after-hours attempts;
* **attempt velocity**, per login: ten-minute buckets with too many attempts.

Each source is scanned once and reduced by a single conditional aggregate
that evaluates every metric window at the same time, instead of one scan per
metric.  The four results are joined to the roster; metrics never add up
across roster rows.  Every time window compares a timestamp with midnights,
so a later time on the last day falls out of the window, unless the rules say
``through_end_of_day``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import (count_if, from_midnight_to_midnight, greatest_strict, local_time, on_dates, ratio4,
                                  ten_minute_bucket, tenant_of_code, tenant_of_company)
from opsreports.functions.exprs import as_date, date_lit, ts_lit
from opsreports.operators.hierarchy import agent_hierarchy
from opsreports.operators.reporting_sets import latest_set_lines
from opsreports.sources import Tables, create_own_table, detach, distinct_rows, replace_period

AS_OF = dt.date(2024, 1, 31)


@dataclass(frozen=True)
class ScorecardRules:
    """Business constants of the scorecard."""

    # House accounts left off the roster.
    house_agents: tuple = (2446, 3181)
    # Self-service order logins, left out of the after-hours count.
    self_service_logins: tuple = ("astselfenroll", "hhvEcommBQ")
    # Program statuses that mean the line transferred to another provider.
    transfer_codes: tuple = ("SETGEN_BROADBAND_TRANSFER", "SETGEN_NLAD_TRANSFER", "SETGEN_XEROX_TRANSFER")
    # Last statuses of a cancelled order.
    cancel_statuses: tuple = ("Auditor Cancelled", "Cancel for Inactivity")
    dmd_failure: str = "DMD Failure"
    line_type: str = "LIFELINE"
    active_status: str = "ACTIVE"
    velocity_threshold: int = 5
    local_zone: str = "America/Chicago"
    roster_lookback_days: int = 90
    # Whether windows on timestamps take in the whole last day, not just its first moment.
    through_end_of_day: bool = False

    def between(self, ts: str, start: dt.date, end: dt.date) -> Column:
        """``ts`` lies in the window from ``start`` to ``end``."""
        return (on_dates if self.through_end_of_day else from_midnight_to_midnight)(ts, start, end)


@dataclass(frozen=True)
class Period:
    """The scorecard period of a run date and the metric windows hung off it."""

    as_of: dt.date

    @property
    def start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=8)

    @property
    def end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    def windows(self) -> dict[str, tuple[dt.date, dt.date]]:
        s, e = self.start, self.end
        day = dt.timedelta(days=1)
        return {
            "week": (s, e),
            "past90_end": (e - 90 * day, e),
            "past90_start": (s - 90 * day, s),
            "past30": (s - 30 * day, s),
            "past60": (s - 60 * day, s),
        }


def reporting_period(as_of) -> Period:
    return Period(as_date(as_of))


# ---------------------------------------------------------------- line metrics


LINE_GROUPS = ("week", "past90_end", "past90_start", "past30", "past60")


def line_aggregates(headers: DataFrame, lines: DataFrame, accounts: DataFrame | None, period: Period,
                    rules: ScorecardRules = ScorecardRules(), groups=LINE_GROUPS) -> DataFrame:
    """Per (tenant, agent_id): the line counts behind the line metrics of the chosen windows.

    One scan of the latest sets, filtered to the union of the windows, and one
    aggregate.  The usage counts need each line's account; only then is the
    account table joined (it is unique by account).
    """
    wins = period.windows()
    lo = min(wins[g][0] for g in groups)
    hi = max(wins[g][1] for g in groups)
    cols = ["agent_id", "account_id", "line_type", "activated_ts", "customer_status", "program_status",
            "address1"]
    base = latest_set_lines(headers, lines, *cols,
                            where=F.col("agent_id").isNotNull() & rules.between("activated_ts", lo, hi))
    if "past90_start" in groups and accounts is not None:
        usage = accounts.select("account_id", greatest_strict("last_call_ts", "last_data_ts", "last_text_ts")
                                .alias("last_use"))
        base = base.join(usage, "account_id", "left")
    else:
        base = base.withColumn("last_use", F.lit(None).cast("timestamp_ntz"))

    lifeline = F.col("line_type") == rules.line_type

    def inside(name: str) -> Column:
        a, b = wins[name]
        return rules.between("activated_ts", a, b)

    def used_after(days: int) -> Column:
        return F.col("last_use").isNotNull() & (
            F.datediff(F.to_date("last_use"), F.to_date("activated_ts")) >= days)

    aggs: list[Column] = []
    if "week" in groups:
        week = lifeline & inside("week")
        aggs += [count_if(week).alias("week_lines"),
                 F.count_distinct(F.when(week, F.col("address1"))).alias("week_addresses"),
                 F.count_distinct(F.when(week, F.to_date("activated_ts"))).alias("week_days")]
    if "past90_end" in groups:
        p90e = lifeline & inside("past90_end")
        aggs += [count_if(p90e).alias("p90e_lines"),
                 count_if(p90e & (F.col("customer_status") == rules.active_status)).alias("p90e_active")]
    if "past90_start" in groups:
        p90s = lifeline & inside("past90_start")
        aggs += [count_if(p90s).alias("p90s_lines"),
                 count_if(p90s & used_after(2)).alias("p90s_used2"),
                 count_if(p90s & used_after(8)).alias("p90s_used8")]
    transfer = F.col("program_status").isin(*rules.transfer_codes)
    for name, short in (("past30", "p30"), ("past60", "p60")):
        if name in groups:
            aggs += [count_if(inside(name)).alias(f"{short}_lines"),
                     count_if(inside(name) & transfer).alias(f"{short}_transfer")]
    return base.groupBy("tenant", "agent_id").agg(*aggs)


def total_enrollments(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("week_lines") > 0).select("tenant", "agent_id",
                                                     F.col("week_lines").alias("total_enrollments"))


def address_to_sub_ratio(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("week_lines") > 0).select(
        "tenant", "agent_id", F.col("week_lines").alias("lines"), F.col("week_addresses").alias("addresses"),
        ratio4(F.col("week_lines"), F.col("week_addresses")).alias("address_to_sub_ratio"))


def enrollments_per_day_avg(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("week_lines") > 0).select(
        "tenant", "agent_id", F.col("week_lines").alias("lines"), F.col("week_days").alias("active_days"),
        ratio4(F.col("week_lines"), F.col("week_days")).alias("enrollments_per_day_avg"))


def active_past_90day_pct(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("p90e_lines") > 0).select(
        "tenant", "agent_id", F.col("p90e_lines").alias("lines"), F.col("p90e_active").alias("active"),
        ratio4(F.col("p90e_active"), F.col("p90e_lines")).alias("active_past_90day_pct"))


def enroll_past_90day_total(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("p90s_lines") > 0).select(
        "tenant", "agent_id", F.col("p90s_lines").alias("enroll_past_90day_total"))


def usage_past_total(agg: DataFrame, days: int) -> DataFrame:
    return agg.where(F.col("p90s_lines") > 0).select(
        "tenant", "agent_id", F.col(f"p90s_used{days}").alias(f"usage_past_day{days}_total"))


def usage_past_pct(agg: DataFrame, days: int) -> DataFrame:
    return agg.where(F.col("p90s_lines") > 0).select(
        "tenant", "agent_id", F.col(f"p90s_used{days}").alias(f"usage_past_day{days}_total"),
        F.col("p90s_lines").alias("enroll_past_90day_total"),
        ratio4(F.col(f"p90s_used{days}"), F.col("p90s_lines")).alias(f"usage_past_day{days}_past_90day_pct"))


def transfer_out_pct(agg: DataFrame, days: int) -> DataFrame:
    short = f"p{days}"
    return agg.where(F.col(f"{short}_lines") > 0).select(
        "tenant", "agent_id",
        ratio4(F.col(f"{short}_transfer"), F.col(f"{short}_lines")).alias(f"transfer_out_{days}d_pct"))


# ---------------------------------------------------------------- order metrics


def cancelled_orders(order_states: DataFrame, period: Period, rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """Per (tenant, login): orders of the period and those whose last status is a cancellation."""
    rows = order_states.where((F.col("order_date") >= date_lit(period.start))
                              & (F.col("order_date") <= date_lit(period.end))
                              & F.col("agent_login").isNotNull())
    rows = distinct_rows(rows.select("order_ref", "agent_login", "company_code", "last_status"), "order_states")
    return (rows.withColumn("tenant", tenant_of_code("company_code"))
            .where(F.col("tenant").isNotNull())
            .groupBy("tenant", "agent_login")
            .agg(F.count(F.lit(1)).alias("orders"),
                 count_if(F.col("last_status").isin(*rules.cancel_statuses)).alias("cancelled"))
            .withColumn("cancelled_order_pct", ratio4(F.col("cancelled"), F.col("orders"))))


def period_attempts(attempts: DataFrame, period: Period) -> DataFrame:
    rows = attempts.where((F.col("order_date") >= date_lit(period.start))
                          & (F.col("order_date") <= date_lit(period.end)))
    return distinct_rows(rows.select("attempt_id", "agent_login", "agent", "order_ts", "status", "state"),
                         "order_attempts")


def after_hours(rules: ScorecardRules = ScorecardRules()) -> Column:
    """True when an attempt falls outside the allowed local selling hours.

    Local time is the UTC order time in Central time for every state.  In
    California the allowed hours are 10-21 on Sundays and 8-23 otherwise;
    elsewhere 8-20.  A NULL state or time is never after hours.
    """
    local = local_time("order_ts", rules.local_zone)
    hour = F.hour(local)
    sunday = F.dayofweek(local) == 1
    ca = F.col("state") == "CA"
    return ((ca & sunday & ((hour >= 21) | (hour < 10)))
            | (ca & ~sunday & ((hour >= 23) | (hour < 8)))
            | (F.col("state").isNotNull() & ~ca & ((hour >= 20) | (hour < 8))))


def login_attempt_counts(rows: DataFrame, rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """Per login: attempts, DMD failures, attempts subject to the hours rule, and after-hours attempts."""
    kept = ~F.col("agent_login").isin(*rules.self_service_logins)
    return (rows.where(F.col("agent_login").isNotNull())
            .groupBy("agent_login")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 count_if(F.col("status") == rules.dmd_failure).alias("total_dmd_failures"),
                 count_if(kept).alias("hours_checked"),
                 count_if(kept & after_hours(rules)).alias("after_hours_orders")))


def velocity_by_login(rows: DataFrame, rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """Per login: ten-minute buckets in which one agent made more than the threshold of attempts.

    Rows are grouped by (bucket, agent) with partial aggregation, so the
    busiest self-service channels are pre-counted map-side.  A bucket's login
    is the smallest non-NULL login among its rows.
    """
    buckets = (rows.withColumn("bucket", ten_minute_bucket("order_ts"))
               .groupBy("bucket", "agent")
               .agg(F.count(F.lit(1)).alias("n"), F.min("agent_login").alias("agent_login")))
    return (buckets.where(F.col("agent_login").isNotNull())
            .groupBy("agent_login")
            .agg(count_if(F.col("n") > rules.velocity_threshold).alias("attempts_above_velocity")))


# ---------------------------------------------------------------- roster and scorecard


def agent_roster(accounts: DataFrame, order_states: DataFrame, agents: DataFrame, period: Period,
                 rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """Distinct (tenant, order login, agent with hierarchy) of accounts created around the period."""
    lookback = period.start - dt.timedelta(days=rules.roster_lookback_days)
    recent = (accounts.where(rules.between("created_ts", lookback, period.end)
                             & F.col("agent_id").isNotNull() & ~F.col("agent_id").isin(*rules.house_agents))
              .select("account_id", "company_id", F.col("agent_id").alias("account_agent")))
    logins = order_states.where(F.col("agent_login").isNotNull()).select("account_id", "agent_login")
    pairs = (recent.join(logins, "account_id")
             .select(tenant_of_company("company_id").alias("tenant"), "agent_login", "account_agent")
             .distinct())
    h = agent_hierarchy(agents)
    return (pairs.join(h, pairs["account_agent"] == h["agent_id"], "left")
            .select(date_lit(period.start).alias("period_start"), date_lit(period.end).alias("period_end"),
                    "tenant", "agent_login", "rep_created_ts", "representative_id", "agent_id", "rep_status",
                    F.col("agent_name").alias("rep_name"), "manager_id", "manager_name", "master_id",
                    "master_name")
            .distinct())


SCORECARD_COLUMNS = [
    "period_start", "period_end", "tenant", "agent_login", "rep_created_ts", "representative_id", "agent_id",
    "rep_status", "rep_name", "manager_id", "manager_name", "master_id", "master_name", "total_enrollments",
    "address_to_sub_ratio", "cancelled_order_pct", "enrollments_per_day_avg", "active_past_90day_pct",
    "usage_past_day2_total", "usage_past_day8_total", "enroll_past_90day_total", "total_dmd_failures",
    "dmd_failure_order_pct", "after_hours_orders", "transfer_out_30d_pct", "transfer_out_60d_pct",
    "usage_past_day2_past_90day_pct", "usage_past_day8_past_90day_pct", "attempts_above_velocity", "run_ts"]


def agent_scorecard(t: Tables, as_of=AS_OF, run_ts: dt.datetime | None = None,
                    rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """The scorecard rows of one period: roster, sixteen metrics and the run stamp.

    Metrics with no matching row are 0, except the DMD failure count and
    share and the velocity count, which stay NULL.  The two usage shares
    divide the filled usage totals by the filled 90-day enrollments.
    """
    period = reporting_period(as_of)
    if run_ts is None:
        run_ts = dt.datetime.combine(period.as_of, dt.time())
    roster = agent_roster(t.subscriber_accounts, t.order_states, t.agents, period, rules)
    lines = line_aggregates(t.set_headers, t.set_lines, t.subscriber_accounts, period, rules)
    cancels = cancelled_orders(t.order_states, period, rules).select("tenant", "agent_login", "cancelled_order_pct")
    attempts = period_attempts(t.order_attempts, period)
    logins = login_attempt_counts(attempts, rules)
    velocity = velocity_by_login(attempts, rules)
    joined = (roster.join(lines, ["tenant", "agent_id"], "left")
              .join(cancels, ["tenant", "agent_login"], "left")
              .join(logins, "agent_login", "left")
              .join(velocity, "agent_login", "left"))
    zero_rate = F.lit(0).cast("decimal(18,4)")

    def filled(c: Column) -> Column:
        return F.coalesce(c, F.lit(0).cast("long"))

    enroll90 = filled(F.col("p90s_lines"))
    used2, used8 = filled(F.col("p90s_used2")), filled(F.col("p90s_used8"))
    metrics = {
        "total_enrollments": filled(F.col("week_lines")),
        "address_to_sub_ratio": F.coalesce(ratio4(F.col("week_lines"), F.col("week_addresses")), zero_rate),
        "cancelled_order_pct": F.coalesce(F.col("cancelled_order_pct"), zero_rate),
        "enrollments_per_day_avg": F.coalesce(ratio4(F.col("week_lines"), F.col("week_days")), zero_rate),
        "active_past_90day_pct": F.coalesce(ratio4(F.col("p90e_active"), F.col("p90e_lines")), zero_rate),
        "usage_past_day2_total": used2,
        "usage_past_day8_total": used8,
        "enroll_past_90day_total": enroll90,
        "total_dmd_failures": F.col("total_dmd_failures"),
        "dmd_failure_order_pct": ratio4(F.col("total_dmd_failures"), F.col("attempts")),
        "after_hours_orders": filled(F.col("after_hours_orders")),
        "transfer_out_30d_pct": F.coalesce(ratio4(F.col("p30_transfer"), F.col("p30_lines")), zero_rate),
        "transfer_out_60d_pct": F.coalesce(ratio4(F.col("p60_transfer"), F.col("p60_lines")), zero_rate),
        "usage_past_day2_past_90day_pct": ratio4(used2, enroll90),
        "usage_past_day8_past_90day_pct": ratio4(used8, enroll90),
        "attempts_above_velocity": F.col("attempts_above_velocity"),
        "run_ts": ts_lit(run_ts),
    }
    return joined.select(*[metrics[c].alias(c) if c in metrics else F.col(c) for c in SCORECARD_COLUMNS])


TREND_METRICS = ["total_enrollments", "cancelled_order_pct", "active_past_90day_pct", "after_hours_orders",
                 "attempts_above_velocity"]


def agent_scorecard_trend(t: Tables, as_of=AS_OF, metrics=TREND_METRICS,
                          rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """Per roster row of this week: chosen metrics this week, the week before, and the change.

    The previous week is the scorecard of ``as_of - 7 days``; rows match on
    (tenant, login, agent), NULLs matching NULLs.  A row absent last week has
    NULL previous values.
    """
    now = agent_scorecard(t, as_of, rules=rules).alias("n")
    before = agent_scorecard(t, as_date(as_of) - dt.timedelta(days=7), rules=rules).alias("b")
    keys = ["tenant", "agent_login", "agent_id"]
    cond = [F.col(f"n.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    cols = [F.col(f"n.{c}").alias(c) for c in ["period_start", "period_end", *keys, "rep_name", "master_name"]]
    for m in metrics:
        cols += [F.col(f"n.{m}").alias(m), F.col(f"b.{m}").alias(f"prev_{m}"),
                 (F.col(f"n.{m}") - F.col(f"b.{m}")).alias(f"{m}_change")]
    return now.join(before, cond, "left").select(*cols)


PERIOD = ["period_start", "period_end"]
METRICS = SCORECARD_COLUMNS[SCORECARD_COLUMNS.index("total_enrollments"):-1]


def store_scorecard(scorecard: DataFrame, target: str, as_of=AS_OF) -> DataFrame:
    """Write one period of the catalog table ``target``; other periods are kept.

    The table is partitioned by (period_start, period_end).  A rerun replaces
    its own period, and an empty result clears it.  Returns the stored rows.
    """
    period = reporting_period(as_of)
    # Files of a period are written in report order: tenant, master, manager and rep, NULLs first.
    ordered = scorecard.sortWithinPartitions(*[F.asc_nulls_first(c) for c in
                                               ("tenant", "master_id", "manager_id", "agent_id")])
    stored = replace_period(ordered, target, dict(zip(PERIOD, (period.start, period.end))))
    return stored.select(*SCORECARD_COLUMNS)


def scorecard_metric_history(stored: DataFrame) -> DataFrame:
    """One row per stored scorecard row and metric, with the row's rank within its tenant and period.

    ``metric_rank`` is 1 for the largest value; equal values share a rank, and the next
    smaller one follows without a gap.  A NULL value has none.  Each rank compares rows of
    one period only, so a period that is added or run again changes no other's ranks.
    """
    keys = [*PERIOD, "tenant", "agent_login", "agent_id"]
    values = stored.select(*keys, *[F.col(m).cast("decimal(18,4)").alias(m) for m in METRICS])
    order = Window.partitionBy(*PERIOD, "tenant", "metric").orderBy(F.desc_nulls_last("value"))
    return (values.unpivot(keys, METRICS, "metric", "value")
            .withColumn("metric_rank", F.when(F.col("value").isNotNull(), F.dense_rank().over(order)).cast("long")))


# ---------------------------------------------------------------- jobs over a data folder


def agent_roster_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return agent_roster(t.subscriber_accounts, t.order_states, t.agents, reporting_period(as_of))


def _lines(spark, data_dir, as_of, groups, usage=False) -> DataFrame:
    t = Tables(spark, data_dir)
    return line_aggregates(t.set_headers, t.set_lines, t.subscriber_accounts if usage else None,
                           reporting_period(as_of), ScorecardRules(), groups)


def total_enrollments_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return total_enrollments(_lines(spark, data_dir, as_of, ("week",)))


def address_to_sub_ratio_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return address_to_sub_ratio(_lines(spark, data_dir, as_of, ("week",)))


def enrollments_per_day_avg_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return enrollments_per_day_avg(_lines(spark, data_dir, as_of, ("week",)))


def active_past_90day_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return active_past_90day_pct(_lines(spark, data_dir, as_of, ("past90_end",)))


def enroll_past_90day_total_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return enroll_past_90day_total(_lines(spark, data_dir, as_of, ("past90_start",)))


def usage_past_day2_total_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return usage_past_total(_lines(spark, data_dir, as_of, ("past90_start",), usage=True), 2)


def usage_past_day8_total_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return usage_past_total(_lines(spark, data_dir, as_of, ("past90_start",), usage=True), 8)


def usage_past_day2_past_90day_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return usage_past_pct(_lines(spark, data_dir, as_of, ("past90_start",), usage=True), 2)


def usage_past_day8_past_90day_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return usage_past_pct(_lines(spark, data_dir, as_of, ("past90_start",), usage=True), 8)


def transfer_out_30d_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return transfer_out_pct(_lines(spark, data_dir, as_of, ("past30",)), 30)


def transfer_out_60d_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return transfer_out_pct(_lines(spark, data_dir, as_of, ("past60",)), 60)


def cancelled_order_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return cancelled_orders(Tables(spark, data_dir).order_states, reporting_period(as_of))


def total_dmd_failures_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    rows = period_attempts(Tables(spark, data_dir).order_attempts, reporting_period(as_of))
    return login_attempt_counts(rows).select("agent_login", "attempts", "total_dmd_failures")


def dmd_failure_order_pct_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    rows = period_attempts(Tables(spark, data_dir).order_attempts, reporting_period(as_of))
    return login_attempt_counts(rows).select(
        "agent_login", ratio4(F.col("total_dmd_failures"), F.col("attempts")).alias("dmd_failure_order_pct"))


def after_hours_orders_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    rows = period_attempts(Tables(spark, data_dir).order_attempts, reporting_period(as_of))
    return (login_attempt_counts(rows).where(F.col("hours_checked") > 0)
            .select("agent_login", "after_hours_orders"))


def attempts_above_velocity_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    rows = period_attempts(Tables(spark, data_dir).order_attempts, reporting_period(as_of))
    return velocity_by_login(rows)


def agent_scorecard_trend_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return agent_scorecard_trend(Tables(spark, data_dir), as_of)


def agent_scorecard_job(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts: dt.datetime | None = None,
                        target: str | None = None) -> DataFrame:
    """Compute the scorecard of one period, store it in the catalog table ``target`` and return it.

    Without ``target`` the table is the run's own.
    """
    card = agent_scorecard(Tables(spark, data_dir), as_of, run_ts)
    table = target or create_own_table(spark, "agent_scorecard", card.schema, PERIOD)
    stored = store_scorecard(card, table, as_of)
    return stored if target else detach(spark, table).select(*SCORECARD_COLUMNS)


def scorecard_metric_history_job(spark: SparkSession, data_dir: str, as_of=AS_OF, weeks: int = 13,
                                 target: str | None = None) -> DataFrame:
    """Store the scorecards of the ``weeks`` weekly run dates up to ``as_of`` and return the history of all stored metrics.

    ``target`` is the scorecard's catalog table; periods that it already holds from
    other run dates are part of the history.  Without it the table is the run's own.
    """
    t = Tables(spark, data_dir)
    dates = [as_date(as_of) - dt.timedelta(weeks=w) for w in reversed(range(weeks))]
    table = target or create_own_table(spark, "agent_scorecard", agent_scorecard(t, dates[0]).schema, PERIOD)
    # Each run replaces its own period only, so several can run at a time.
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda date: store_scorecard(agent_scorecard(t, date), table, date), dates))
    return scorecard_metric_history(spark.table(table) if target else detach(spark, table))
