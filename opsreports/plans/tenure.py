"""Line tenure: how long recent lifeline lines stayed in service, with hierarchy and handset details.

Tenure (``loa``) is the number of days from a line's activation date to its
end date.  The end is the denial date when the cancel date holds the sentinel
1969-12-31 ("not cancelled"), otherwise the cancel date; an end that is then
NULL becomes the run date, so a NULL cancel date ignores any denial.
Normalized tenure divides ``loa`` by the days from activation to the run
date: 1 for a live line, above 1 for a future cancel date, NULL when the
line was activated on the run date.  Lines with ``loa`` of 0 or less drop out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import month_start, ratio4
from opsreports.functions.exprs import date_lit, ts_lit
from opsreports.operators.hierarchy import agent_hierarchy
from opsreports.operators.lookups import lookup
from opsreports.operators.reporting_sets import latest_set_lines
from opsreports.sources import Tables, distinct_rows

AS_OF = dt.date(2024, 1, 31)
SINCE = dt.date(2023, 7, 1)
TENANT = "ASSIST"
# House account left out of tenure reports.
EXCLUDED_AGENTS = (2446,)
NOT_CANCELLED = dt.date(1969, 12, 31)


def end_date() -> Column:
    """The day a line left service (see the module docstring); NULL for a live one."""
    return F.when(F.col("cancel_date") == date_lit(NOT_CANCELLED), F.to_date("denied_ts")).otherwise(F.col("cancel_date"))


def tenure_days(as_of) -> Column:
    """Days from the activation date to the end date, or to the run date for a live line."""
    return F.datediff(F.coalesce(end_date(), date_lit(as_of)), F.to_date("activated_ts"))


def days_since_activation(as_of) -> Column:
    return F.datediff(date_lit(as_of), F.to_date("activated_ts"))


def tenure_lines(headers: DataFrame, lines: DataFrame, tenant: str | None = TENANT, as_of=AS_OF, since=SINCE,
                 excluded_agents=EXCLUDED_AGENTS, *columns: str) -> DataFrame:
    """Recent lifeline lines of the latest set with ``loa`` and ``normalized_loa``; ``loa > 0`` only.

    ``tenant`` None keeps every tenant.
    """
    cond = (F.col("line_type") == "LIFELINE") & (F.col("activated_ts") >= ts_lit(since)) \
        & F.col("agent_id").isNotNull() & ~F.col("agent_id").isin(*excluded_agents)
    if tenant is not None:
        cond = cond & (F.col("tenant") == tenant)
    rows = latest_set_lines(headers, lines, "account_id", "agent_id", "line_type", "activated_ts", "cancel_date",
                            "denied_ts", *columns, where=cond)
    return (rows.withColumn("loa", tenure_days(as_of).cast("int"))
            .withColumn("since_activation", days_since_activation(as_of))
            .withColumn("normalized_loa", ratio4(F.col("loa"), F.col("since_activation")))
            .withColumn("activation_month", month_start("activated_ts"))
            .where(F.col("loa") > 0))


def line_tenure(headers: DataFrame, lines: DataFrame, tenant: str | None = TENANT, as_of=AS_OF, since=SINCE,
                excluded_agents=EXCLUDED_AGENTS) -> DataFrame:
    """Tenure and normalized tenure per recent lifeline line of one tenant."""
    return tenure_lines(headers, lines, tenant, as_of, since, excluded_agents).select(
        "set_line_id", "account_id", "agent_id", "activation_month", "loa", "normalized_loa")


def master_tenure_summary(headers: DataFrame, lines: DataFrame, agents: DataFrame, tenant: str | None = TENANT,
                          as_of=AS_OF, since=SINCE, excluded_agents=EXCLUDED_AGENTS) -> DataFrame:
    """Mean tenure, mean normalized tenure and cancelled share per master agent and activation month."""
    rows = tenure_lines(headers, lines, tenant, as_of, since, excluded_agents)
    masters = agent_hierarchy(agents).select("agent_id", "master_id")
    return (rows.join(masters, "agent_id", "left")
            .groupBy("master_id", "activation_month")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg("loa").cast("double").alias("mean_loa"),
                 F.avg(F.col("normalized_loa").cast("double")).alias("mean_normalized_loa"),
                 F.avg((F.col("loa") < F.col("since_activation")).cast("int")).cast("double")
                 .alias("cancelled_share")))


def approx_tenure_quantiles(headers: DataFrame, lines: DataFrame, as_of=AS_OF, since=SINCE,
                            excluded_agents=EXCLUDED_AGENTS, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of tenure per tenant, with exact count and maximum.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them, so its rank error is at most ``n / accuracy`` and it returns a value
    that occurs in the data.
    """
    rows = tenure_lines(headers, lines, None, as_of, since, excluded_agents)
    q = F.percentile_approx("loa", [0.5, 0.9], accuracy)
    return (rows.groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"), F.max("loa").alias("max_loa"))
            .select("tenant", "lines", F.col("q")[0].cast("int").alias("p50_loa"),
                    F.col("q")[1].cast("int").alias("p90_loa"), F.col("max_loa").cast("int").alias("max_loa")))


# ---------------------------------------------------------------- handsets


def tenure_survival_curve(headers: DataFrame, lines: DataFrame, as_of=AS_OF, excluded_agents=EXCLUDED_AGENTS) -> DataFrame:
    """Share of lifeline lines still in service after each number of days, per tenant and agent class.

    This is the Kaplan-Meier estimate: a line that is live on the run date counts as at
    risk for the days it has been in service and says nothing about later ones, where an
    average of tenures would take it for one that ended.  One row per day on which a line
    ended.  The lines are counted per group and day first, so the running figures go over
    as many rows as there are days.
    """
    rows = latest_set_lines(headers, lines, "agent_id", "agent_class", "line_type", "activated_ts", "cancel_date", "denied_ts",
                            where=(F.col("line_type") == "LIFELINE") & F.col("agent_id").isNotNull()
                            & ~F.col("agent_id").isin(*excluded_agents))
    ended = F.coalesce(end_date() <= date_lit(as_of), F.lit(False))
    last = F.when(ended, end_date()).otherwise(date_lit(as_of))
    group = ["tenant", "agent_class"]
    days = (rows.select(*group, ended.alias("has_ended"), F.datediff(last, F.to_date("activated_ts")).alias("day"))
            .where(F.col("day") >= 0).groupBy(*group, "day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("has_ended").alias("ended")))
    at_risk = F.sum("lines").over(Window.partitionBy(*group).orderBy(F.desc("day")))
    so_far = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("at_risk", at_risk).where(F.col("ended") > 0)
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
            .select(*group, "day", "at_risk", "ended", "survival"))


DEVICE_COLUMNS = ["device_type", "device_maker", "device_model"]


def device_enrichment(lines: DataFrame, phone_lines: DataFrame, device_units: DataFrame) -> DataFrame:
    """Attach phone line, IMEI and handset type, maker and model to subscriber lines.

    Path: phone line on account and plan, then device unit on the phone line's
    IMEI.  A missing link leaves NULL in everything behind it.  A line whose
    account has several phone lines on its plan repeats once per phone line.
    Handsets are looked up first, as there are fewer phone lines than
    subscriber lines: an account is in many sets.
    """
    phones = phone_lines.select("phone_line_id", "account_id", "plan_id", "imei")
    return lookup(lines, lookup(phones, device_units.select("imei", *DEVICE_COLUMNS), "imei"), "account_id", "plan_id")


def account_tenure(headers: DataFrame, lines: DataFrame, agents: DataFrame, attempts: DataFrame,
                   phone_lines: DataFrame, device_units: DataFrame, tenant: str = TENANT, as_of=AS_OF, since=SINCE,
                   excluded_agents=EXCLUDED_AGENTS) -> DataFrame:
    """Per recent lifeline line of one tenant: hierarchy, tenure, location, error, handset and override flag.

    Hierarchy columns are NULL when the line's agent is unknown.  Handsets are
    those of :func:`device_enrichment`.  The override flag comes from the
    account's order attempts (``N`` when there are none), so an account with
    several attempts repeats its row once per attempt.
    """
    rows = tenure_lines(headers, lines, tenant, as_of, since, excluded_agents, "agent_class", "tribal_flag", "city",
                        "state", "zip", "error_code", "plan_id")
    h = agent_hierarchy(agents).select("agent_id", "agent_name", "rep_status", "manager_id", "manager_name",
                                       "manager_status", "master_id", "master_name", "master_status")
    rows = device_enrichment(rows.join(h, "agent_id", "left"), phone_lines, device_units)
    overrides = distinct_rows(attempts.where(F.col("account_id").isNotNull())
                              .select("attempt_id", "account_id", "dmd_override"), "order_attempts")
    overrides = overrides.select("account_id", "dmd_override")
    rows = rows.join(overrides, "account_id", "left")
    return rows.select(
        "master_id", "master_name", "manager_id", "manager_name", "agent_id", F.col("agent_name").alias("rep_name"),
        "agent_class", "rep_status", "manager_status", "master_status", "activation_month", "loa", "normalized_loa",
        "tribal_flag", "city", "state", "zip", "account_id", "error_code", *DEVICE_COLUMNS,
        F.coalesce("dmd_override", F.lit("N")).alias("dmd_override_flag"))


# ---------------------------------------------------------------- jobs over a data folder


def line_tenure_job(spark: SparkSession, data_dir: str, tenant: str = TENANT, as_of=AS_OF, since=SINCE) -> DataFrame:
    t = Tables(spark, data_dir)
    return line_tenure(t.set_headers, t.set_lines, tenant, as_of, since)


def master_tenure_summary_job(spark: SparkSession, data_dir: str, tenant: str = TENANT, as_of=AS_OF,
                              since=SINCE) -> DataFrame:
    t = Tables(spark, data_dir)
    return master_tenure_summary(t.set_headers, t.set_lines, t.agents, tenant, as_of, since)


def approx_tenure_quantiles_job(spark: SparkSession, data_dir: str, as_of=AS_OF, since=SINCE) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_tenure_quantiles(t.set_headers, t.set_lines, as_of, since)


def tenure_survival_curve_job(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return tenure_survival_curve(t.set_headers, t.set_lines, as_of)


def device_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lines = distinct_rows(t.set_lines.select("set_line_id", "account_id", "plan_id"), "set_lines")
    return device_enrichment(lines, t.phone_lines, t.device_units).select(
        "set_line_id", "account_id", "phone_line_id", "imei", *DEVICE_COLUMNS)


def account_tenure_job(spark: SparkSession, data_dir: str, tenant: str = TENANT, as_of=AS_OF,
                       since=SINCE) -> DataFrame:
    t = Tables(spark, data_dir)
    return account_tenure(t.set_headers, t.set_lines, t.agents, t.order_attempts, t.phone_lines, t.device_units, tenant,
                          as_of, since)
