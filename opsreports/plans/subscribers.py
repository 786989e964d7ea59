"""Subscriber analytics around the scorecard: hierarchy, reporting sets, enrollments, orders and attempts.

Each report reads the subscriber tables (``agents``, ``subscriber_accounts``,
``set_headers``, ``set_lines``, ``order_states``, ``order_attempts``), drops
re-sent copies on their copy key after filtering and projecting, and reduces
with one aggregate.  Line reports read the newest completed reporting set of
each tenant (see :mod:`opsreports.operators.reporting_sets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import count_if, greatest_strict, local_time, month_start, ratio4, ten_minute_bucket
from opsreports.operators.hierarchy import agent_downline_size, agent_hierarchy, agent_root_master
from opsreports.operators.reporting_sets import (completed, latest_reporting_sets, latest_set_lines,
                                                 only_sets)
from opsreports.operators.lookups import lookup
from opsreports.sources import Tables, distinct_rows

LIFELINE = "LIFELINE"
ACTIVE = "ACTIVE"
DMD_FAILURE = "DMD Failure"
# Last statuses of a cancelled order.
CANCEL_STATUSES = ("Auditor Cancelled", "Cancel for Inactivity")


def _is(col: str, value: str):
    return F.col(col) == value


def latest_lifeline_lines(headers: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    return latest_set_lines(headers, lines, *columns, "line_type").where(_is("line_type", LIFELINE))


def daily_enrollments_by_tenant(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lifeline enrollments per tenant and activation day in the latest sets, with agents and accounts."""
    rows = latest_lifeline_lines(headers, lines, "activated_ts", "agent_id", "account_id")
    return (rows.groupBy("tenant", F.to_date("activated_ts").alias("activation_date"))
            .agg(F.count(F.lit(1)).alias("enrollments"), F.count_distinct("agent_id").alias("agents"),
                 F.count_distinct("account_id").alias("accounts")))


def state_active_rates(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Active and tribal share of lifeline lines per tenant and state in the latest sets."""
    rows = latest_lifeline_lines(headers, lines, "state", "customer_status", "tribal_flag")
    return (rows.groupBy("tenant", "state")
            .agg(F.count(F.lit(1)).alias("lines"), count_if(_is("customer_status", ACTIVE)).alias("active"),
                 count_if(_is("tribal_flag", "Y")).alias("tribal"))
            .withColumn("active_rate", ratio4(F.col("active"), F.col("lines")))
            .withColumn("tribal_share", ratio4(F.col("tribal"), F.col("lines"))))


def dmd_failures_by_state(attempts: DataFrame) -> DataFrame:
    """Attempts, DMD check failures and overrides per company, state and month of all attempts."""
    rows = distinct_rows(attempts.select("attempt_id", "company_code", "state", "order_date", "status",
                                         "dmd_override"), "order_attempts")
    return (rows.groupBy("company_code", "state", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("attempts"), count_if(_is("status", DMD_FAILURE)).alias("failures"),
                 count_if(_is("dmd_override", "Y")).alias("overridden"))
            .withColumn("failure_rate", ratio4(F.col("failures"), F.col("attempts"))))


def submission_error_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per submission set and error code, with lifeline and in-month counts."""
    sets = headers.where(_is("set_type", "SUBMISSION")).select(
        "set_id", "tenant", F.col("activity_month").alias("set_month"), "set_status")
    rows = distinct_rows(only_sets(lines, sets).select("set_line_id", "set_id", "error_code", "line_type",
                                                       "activated_ts")
                         .join(F.broadcast(sets.select("set_id")), "set_id", "left_semi"), "set_lines")
    return (rows.join(F.broadcast(sets), "set_id")
            .groupBy("set_id", "error_code", "tenant", "set_month", "set_status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 count_if(_is("line_type", LIFELINE)).alias("lifeline_lines"),
                 count_if(month_start("activated_ts") == F.col("set_month")).alias("in_month_lines"))
            .select("set_id", "error_code", "tenant", F.col("set_month").alias("activity_month"), "set_status",
                    "lines", "lifeline_lines", "in_month_lines"))


def attempts_per_bucket(attempts: DataFrame) -> DataFrame:
    """Attempts per agent and clock-aligned ten-minute bucket, the base of the velocity checks."""
    rows = distinct_rows(attempts.where(F.col("order_ts").isNotNull())
                         .select("attempt_id", "agent", "agent_login", "order_ts"), "order_attempts")
    return (rows.groupBy("agent", ten_minute_bucket("order_ts").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("agent_login").alias("logins"),
                 F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts")))


def local_hour_attempt_profile(attempts: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Attempts and failures per company, local weekday (1 = Sunday) and local hour in Central time."""
    rows = distinct_rows(attempts.where(F.col("order_ts").isNotNull())
                         .select("attempt_id", "company_code", "order_ts", "status", "state"), "order_attempts")
    local = local_time("order_ts", zone)
    return (rows.groupBy("company_code", F.dayofweek(local).alias("local_weekday"),
                         F.hour(local).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("attempts"), count_if(_is("status", DMD_FAILURE)).alias("failures"),
                 count_if(_is("state", "CA")).alias("ca_attempts")))


def login_agent_map(order_states: DataFrame, accounts: DataFrame) -> DataFrame:
    """Agents behind each order login, through the accounts its orders belong to.

    ``main_agent_id`` is the agent found on the most distinct accounts of the
    login, ties to the smaller id; it is picked with a ``max`` over
    (accounts, -agent_id) per login, so no window or sort is needed.
    """
    orders = distinct_rows(order_states.where(F.col("agent_login").isNotNull())
                           .select("order_ref", "agent_login", "account_id"), "order_states")
    matched = orders.join(accounts.select("account_id", "agent_id", F.lit(True).alias("matched")),
                          "account_id", "left")
    per_login = (matched.groupBy("agent_login")
                 .agg(F.count_distinct("account_id").alias("accounts"),
                      F.count_distinct("agent_id").alias("agents"),
                      count_if(F.col("matched").isNull()).alias("unmatched_orders")))
    per_agent = (matched.where(F.col("agent_id").isNotNull())
                 .groupBy("agent_login", "agent_id").agg(F.count_distinct("account_id").alias("n")))
    main = (per_agent.groupBy("agent_login")
            .agg(F.max(F.struct(F.col("n"), (-F.col("agent_id")).alias("neg_id"))).alias("best"))
            .select("agent_login", (-F.col("best.neg_id")).alias("main_agent_id")))
    return (per_login.join(main, "agent_login", "left")
            .select("agent_login", "accounts", "agents", "main_agent_id", "unmatched_orders"))


def team_enrollments(headers: DataFrame, lines: DataFrame, agents: DataFrame) -> DataFrame:
    """Lifeline enrollments rolled up to master and manager per tenant and activation month."""
    rows = latest_lifeline_lines(headers, lines, "agent_id", "activated_ts", "customer_status")
    h = agent_hierarchy(agents).select("agent_id", "master_id", "manager_id")
    return (lookup(rows, h, "agent_id")
            .groupBy("tenant", "master_id", "manager_id", month_start("activated_ts").alias("activation_month"))
            .agg(F.count(F.lit(1)).alias("enrollments"), F.count_distinct("agent_id").alias("reps"),
                 count_if(_is("customer_status", ACTIVE)).alias("active")))


def usage_band(lag):
    return (F.when(lag.isNull(), "none").when(lag < 0, "negative").when(lag <= 1, "0-1")
            .when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+"))


def usage_lag_profile(headers: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days from activation to latest use of lifeline lines per tenant, in fixed bands."""
    rows = latest_lifeline_lines(headers, lines, "account_id", "activated_ts")
    usage = accounts.select("account_id",
                            greatest_strict("last_call_ts", "last_data_ts", "last_text_ts").alias("last_use"))
    lag = F.datediff(F.to_date("last_use"), F.to_date("activated_ts"))
    counts = (rows.join(usage, "account_id", "left")
              .groupBy("tenant", usage_band(lag).alias("band")).agg(F.count(F.lit(1)).alias("lines")))
    tenant_total = F.sum("lines").over(Window.partitionBy("tenant"))
    return counts.select("tenant", "band", "lines", ratio4(F.col("lines"), tenant_total).alias("share"))


def normalized_address(col: str = "address1"):
    """Trimmed, inner white space runs made one blank, upper-cased (Unicode white space and case)."""
    c = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.upper(F.regexp_replace(c, r"(?U)\s+", " "))


def shared_address_lines(headers: DataFrame, lines: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Normalized addresses shared by at least ``min_accounts`` accounts in a tenant's latest set."""
    rows = latest_set_lines(headers, lines, "address1", "account_id", "agent_id", "state",
                            where=F.col("address1").isNotNull())
    return (rows.groupBy("tenant", normalized_address().alias("address"))
            .agg(F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("agent_id").alias("agents"), F.count_distinct("state").alias("states"))
            .where(F.col("accounts") >= int(min_accounts)))


def reporting_set_changes(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts added, dropped or changed in status between each tenant's two newest completed reporting sets.

    An account's status in a set is that of its row with the highest
    ``set_line_id``, picked by a ``max`` over (set_line_id, status).
    """
    order = Window.partitionBy("tenant").orderBy(F.col("set_id").desc())
    pair = (completed(headers, "REPORTING").select("tenant", "set_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2))
    two = pair.groupBy("tenant").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2).select("tenant")
    pair = pair.join(two, "tenant", "left_semi")
    status = (only_sets(lines, pair)
              .select("tenant", "set_id", "account_id", "set_line_id", "customer_status")
              .join(F.broadcast(pair), ["tenant", "set_id"])
              .groupBy("tenant", "rank", "account_id")
              .agg(F.max(F.struct("set_line_id", "customer_status")).alias("last")))
    new = status.where(F.col("rank") == 1).select("tenant", "account_id",
                                                  F.lit(True).alias("in_new"),
                                                  F.col("last.customer_status").alias("new_status"))
    old = status.where(F.col("rank") == 2).select("tenant", "account_id",
                                                  F.lit(True).alias("in_old"),
                                                  F.col("last.customer_status").alias("old_status"))
    both = new.join(old, ["tenant", "account_id"], "full_outer")
    change = (F.when(F.col("in_old").isNull(), "ADDED").when(F.col("in_new").isNull(), "DROPPED")
              .when(~F.col("old_status").eqNullSafe(F.col("new_status")), "STATUS_CHANGED"))
    return (both.select("tenant", "account_id", change.alias("change"), "old_status", "new_status")
            .where(F.col("change").isNotNull()))


def accounts_with_multiple_orders(order_states: DataFrame) -> DataFrame:
    """Accounts with two or more enrollment orders, with logins, order dates and cancellations."""
    rows = distinct_rows(order_states.select("order_ref", "account_id", "agent_login", "order_date", "last_status"),
                         "order_states")
    return (rows.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("agent_login").alias("logins"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 count_if(F.col("last_status").isin(*CANCEL_STATUSES)).alias("cancelled"))
            .where(F.col("orders") >= 2))


def approx_distinct_addresses_per_agent(headers: DataFrame, lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and approximate distinct addresses (HyperLogLog++) per tenant and agent in the latest sets."""
    rows = latest_set_lines(headers, lines, "agent_id", "address1", where=F.col("agent_id").isNotNull())
    return (rows.groupBy("tenant", "agent_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("address1", rsd).cast("double").alias("est_addresses")))


def heavy_hitter_logins(attempts: DataFrame, share: float = 0.01) -> DataFrame:
    """Logins placing at least ``share`` of all attempts, with their attempt counts.

    Counts per login come from a partially aggregated group-by, so even the
    busiest login is pre-counted map-side; the total is a scalar subquery.
    The counts are exact, which is within any approximation bound.
    """
    rows = distinct_rows(attempts.where(F.col("agent_login").isNotNull()).select("attempt_id", "agent_login"),
                         "order_attempts")
    counts = rows.groupBy("agent_login").agg(F.count(F.lit(1)).alias("est_attempts"))
    total = counts.agg(F.sum("est_attempts")).scalar()
    return counts.where(F.col("est_attempts") >= F.lit(float(share)) * total)


def dmd_override_effect(attempts: DataFrame) -> DataFrame:
    """Per login and month: DMD failure share of attempts with and without an override flag."""
    rows = distinct_rows(attempts.where(F.col("agent_login").isNotNull())
                         .select("attempt_id", "agent_login", "order_date", "status", "dmd_override"),
                         "order_attempts")
    over = _is("dmd_override", "Y")
    fail = _is("status", DMD_FAILURE)
    counts = (rows.groupBy("agent_login", month_start("order_date").alias("month"))
              .agg(count_if(over).alias("overridden"), count_if(over & fail).alias("overridden_failures"),
                   count_if(~F.coalesce(over, F.lit(False))).alias("plain"),
                   count_if(~F.coalesce(over, F.lit(False)) & fail).alias("plain_failures")))
    return counts.select("agent_login", "month", "overridden", "plain",
                         ratio4(F.col("overridden_failures"), F.col("overridden")).alias("overridden_failure_rate"),
                         ratio4(F.col("plain_failures"), F.col("plain")).alias("plain_failure_rate"))


# ---------------------------------------------------------------- jobs over a data folder


def agent_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsreports.operators.hierarchy import HIERARCHY_COLUMNS
    return agent_hierarchy(Tables(spark, data_dir).agents).select(*HIERARCHY_COLUMNS)


def agent_root_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_root_master(Tables(spark, data_dir).agents)


def agent_downline_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_downline_size(Tables(spark, data_dir).agents)


def latest_reporting_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return latest_reporting_sets(t.set_headers, t.set_lines)


def daily_enrollments_by_tenant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_enrollments_by_tenant(t.set_headers, t.set_lines)


def state_active_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state_active_rates(t.set_headers, t.set_lines)


def dmd_failures_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dmd_failures_by_state(Tables(spark, data_dir).order_attempts)


def submission_error_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return submission_error_summary(t.set_headers, t.set_lines)


def attempts_per_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts_per_bucket(Tables(spark, data_dir).order_attempts)


def local_hour_attempt_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_hour_attempt_profile(Tables(spark, data_dir).order_attempts)


def login_agent_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return login_agent_map(t.order_states, t.subscriber_accounts)


def team_enrollments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return team_enrollments(t.set_headers, t.set_lines, t.agents)


def usage_lag_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage_lag_profile(t.set_headers, t.set_lines, t.subscriber_accounts)


def shared_address_lines_job(spark: SparkSession, data_dir: str, min_accounts: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return shared_address_lines(t.set_headers, t.set_lines, min_accounts)


def reporting_set_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reporting_set_changes(t.set_headers, t.set_lines)


def accounts_with_multiple_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts_with_multiple_orders(Tables(spark, data_dir).order_states)


def approx_distinct_addresses_per_agent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_distinct_addresses_per_agent(t.set_headers, t.set_lines)


def dmd_override_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dmd_override_effect(Tables(spark, data_dir).order_attempts)


def heavy_hitter_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_logins(Tables(spark, data_dir).order_attempts)
