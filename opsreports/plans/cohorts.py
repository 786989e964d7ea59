"""Enrollment cohorts and their retention in the program's monthly validation responses.

A *cohort* is the set of lifeline lines of one completed monthly
``SUBMISSION`` set that were activated in the set's own month, grouped by
tribal flag, state and master agent.  Each monthly program *response* lists
the lines that still passed validation; counting those per activation month
gives the cohort's surviving lines in that response month.

* :func:`submission_cohorts` counts submissions per cohort over the last
  months of one tenant (two completed sets for one month give two cohorts).
* :func:`passed_counts` counts passed response lines per response month,
  activation month, tribal flag, state and master, where the master comes
  from the account's current agent.
* :func:`cohort_active_counts` pairs every response of the window with every
  cohort and attaches the passed count beside the submissions.
* :func:`cohort_active_rate` divides the two.

Row-by-row loops over headers become one semi-join to the (broadcast) set
headers and one grouped aggregate; pairing responses with cohorts joins the
cohorts to the responses of their tenant, at most one per month of the
window, so the pairing grows linearly with the cohorts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.functions import month_start, ratio4
from opsreports.functions.exprs import as_date, date_lit
from opsreports.operators.hierarchy import agent_hierarchy
from opsreports.operators.reporting_sets import completed, only_sets
from opsreports.operators.lookups import lookup
from opsreports.sources import Tables, distinct_rows, full_refresh, new_folder

TENANT = "ENTOUCH"
AS_OF = dt.date(2024, 1, 31)
MONTHS = 18
# Error code of lines the program rejects outright; they are not submissions.
REJECTED_CODE = "X002"
# Company id of the tenant's accounts, used to find an account's current agent.
TENANT_COMPANY = {"ASSIST": 1, "ENTOUCH": 6}
PASSED_FILE_TYPE = "UsacWireless2"


def window_start(as_of, months: int) -> dt.date:
    """The run date moved back ``months`` calendar months (end of month clamped)."""
    d = as_date(as_of)
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(y, m, day)
        except ValueError:
            continue
    raise ValueError(as_of)


def submission_cohorts(headers: DataFrame, lines: DataFrame, agents: DataFrame, tenant: str = TENANT,
                       as_of=AS_OF, months: int = MONTHS) -> DataFrame:
    """Lifeline lines activated in their submission month, per set, month, tribal flag, state and master.

    A line counts when its error code is neither NULL nor the rejected code
    (an empty code counts).  Agent class and master name are not part of the
    key; the smallest value of the group is reported.
    """
    sets = (completed(headers, "SUBMISSION")
            .where((F.col("tenant") == tenant) & (F.col("activity_month") >= date_lit(window_start(as_of, months))))
            .select("set_id"))
    rows = (only_sets(lines, sets)
            .where((F.col("line_type") == "LIFELINE") & F.col("error_code").isNotNull()
                   & (F.col("error_code") != REJECTED_CODE))
            .select("set_line_id", "set_id", "activity_month", "activated_ts", "tribal_flag", "state", "agent_id",
                    "agent_class")
            .join(F.broadcast(sets), "set_id", "left_semi")
            .where(month_start("activated_ts") == F.col("activity_month")))
    rows = distinct_rows(rows, "set_lines")
    masters = agent_hierarchy(agents).select("agent_id", "master_id", "master_name")
    return (lookup(rows, masters, "agent_id")
            .groupBy("set_id", "activity_month", "tribal_flag", "state", "master_id")
            .agg(F.min("master_name").alias("master_name"), F.min("agent_class").alias("agent_class"),
                 F.count(F.lit(1)).alias("total_submissions"))
            .select("set_id", "activity_month", "tribal_flag", "state", "master_id", "master_name", "agent_class",
                    "total_submissions"))


def store_cohorts(cohorts: DataFrame, target: str) -> DataFrame:
    """Replace the cohort table at ``target`` whole and return its rows."""
    return full_refresh(cohorts, target)


def passed_counts(response_lines: DataFrame, accounts: DataFrame, agents: DataFrame,
                  tenant: str = TENANT) -> DataFrame:
    """Passed response lines per response month, activation month, tribal flag, state and master.

    Only the tenant's first-revision lines (``'0'``) that passed the edits in
    the wireless file type count.  The master is that of the account's
    current agent among the tenant's accounts; agent class is reported as the
    smallest value of the group.
    """
    company = TENANT_COMPANY[tenant]
    rows = response_lines.where((F.col("tenant") == tenant) & (F.col("revision") == "0")
                                & (F.col("passed_edits") == "Y") & (F.col("file_type") == PASSED_FILE_TYPE))
    owners = accounts.where(F.col("company_id") == company).select("account_id", "agent_id")
    h = agent_hierarchy(agents).select("agent_id", "agent_class", "master_id", "master_name")
    return (rows.select(F.col("activity_month").alias("response_month"), "account_id",
                        month_start("activation_date").alias("activation_month"), "tribal_flag", "state")
            .join(owners, "account_id", "left")
            .transform(lambda df: lookup(df, h, "agent_id"))
            .groupBy("response_month", "activation_month", "tribal_flag", "state", "master_id")
            .agg(F.min("agent_class").alias("agent_class"), F.min("master_name").alias("master_name"),
                 F.count(F.lit(1)).alias("total_passed")))


def cohort_active_counts(cohorts: DataFrame, responses: DataFrame, passed: DataFrame, tenant: str = TENANT,
                         as_of=AS_OF, months: int = MONTHS) -> DataFrame:
    """Every first-revision response of the window paired with every cohort, passed beside submitted.

    ``cohort_month`` is the cohort's submission month and ``response_month``
    the response's.  ``total_passed`` is NULL when no passed line matches the
    cohort's month, tribal flag, state and master (a NULL in any of them never
    matches).  The responses side holds at most one row per month of the
    window for the tenant, a bounded table that is broadcast.
    """
    picked = (responses.where((F.col("tenant") == tenant) & (F.col("revision") == "0")
                              & (F.col("activity_month") >= date_lit(window_start(as_of, months))))
              .select("response_id", F.col("activity_month").alias("response_month"), "tenant"))
    pairs = cohorts.withColumn("tenant", F.lit(tenant)).join(F.broadcast(picked), "tenant")
    p = passed.select("response_month", F.col("activation_month").alias("cohort_month"), "tribal_flag", "state",
                      "master_id", "total_passed")
    return (pairs.withColumnRenamed("activity_month", "cohort_month")
            .join(p, ["response_month", "cohort_month", "tribal_flag", "state", "master_id"], "left")
            .select("response_id", "response_month", "set_id", "cohort_month", "tribal_flag", "state",
                    "agent_class", "master_id", "master_name", "total_passed", "total_submissions"))


def cohort_active_rate(active_counts: DataFrame) -> DataFrame:
    """Passed ÷ submitted per cohort and response month (a missing passed count is 0)."""
    return active_counts.withColumn(
        "active_rate", ratio4(F.coalesce(F.col("total_passed"), F.lit(0)), F.col("total_submissions")))


def retention_curve(active_counts: DataFrame) -> DataFrame:
    """Passed share of the submitted lines by months since submission, over all cohorts.

    Responses before a cohort's month are left out; a cohort without passed
    lines in a response counts 0 passed.
    """
    since = F.months_between("response_month", "cohort_month").cast("int")
    rows = active_counts.where(F.col("response_month") >= F.col("cohort_month")).withColumn("months_since", since)
    return (rows.groupBy("months_since")
            .agg(F.count(F.lit(1)).alias("cohorts"), F.sum("total_submissions").alias("submitted"),
                 F.sum(F.coalesce("total_passed", F.lit(0))).alias("passed"))
            .withColumn("retention", ratio4(F.col("passed"), F.col("submitted"))))


# ---------------------------------------------------------------- jobs over a data folder


def submission_cohorts_job(spark: SparkSession, data_dir: str, tenant: str = TENANT, as_of=AS_OF,
                           months: int = MONTHS, target: str | None = None) -> DataFrame:
    """Replace the cohort table at ``target`` (a new folder by default) and return its rows."""
    t = Tables(spark, data_dir)
    cohorts = submission_cohorts(t.set_headers, t.set_lines, t.agents, tenant, as_of, months)
    return store_cohorts(cohorts, target or new_folder(spark, "submission_cohorts"))


def _response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program's response lines, each once although some were sent again."""
    return spark.read.parquet(f"{data_dir}/response_lines.parquet").select(
        "response_line_id", "tenant", "activity_month", "account_id", "revision", "passed_edits", "file_type",
        "activation_date", "tribal_flag", "state").distinct()


def passed_counts_job(spark: SparkSession, data_dir: str, tenant: str = TENANT) -> DataFrame:
    """Lines that passed the program's monthly validation, per month, activation month, place and master."""
    t = Tables(spark, data_dir)
    return passed_counts(_response_lines(spark, data_dir), t.subscriber_accounts, t.agents, tenant).select(
        "response_month", "activation_month", "tribal_flag", "state", "master_id", "total_passed")


def cohort_active_counts_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Pair every response with every cohort, replace the table at ``target`` (a new folder by default), return it."""
    t = Tables(spark, data_dir)
    counts = cohort_active_counts(submission_cohorts(t.set_headers, t.set_lines, t.agents),
                                  spark.read.parquet(f"{data_dir}/responses.parquet"), passed_counts_job(spark, data_dir))
    return store_cohorts(counts, target or new_folder(spark, "cohort_active_counts"))


def cohort_active_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed share of every cohort's submissions in every response."""
    return cohort_active_rate(cohort_active_counts_job(spark, data_dir))


def cohort_retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed share of submissions by months since submission."""
    return retention_curve(cohort_active_counts_job(spark, data_dir))
