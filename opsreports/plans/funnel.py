"""How far subscriber accounts get from order to active service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.functions import month_start, tenant_of_company
from opsreports.operators.hierarchy import agent_hierarchy
from opsreports.operators.reporting_sets import completed, latest_sets, only_sets
from opsreports.plans.cohorts import PASSED_FILE_TYPE
from opsreports.plans.scorecard import ScorecardRules
from opsreports.plans.subscribers import LIFELINE
from opsreports.sources import Tables

STAGES = ["ordered", "kept", "submitted", "passed", "active"]


def enrollment_funnel(accounts: DataFrame, agents: DataFrame, orders: DataFrame, headers: DataFrame, lines: DataFrame,
                      response_lines: DataFrame, rules: ScorecardRules = ScorecardRules()) -> DataFrame:
    """Accounts per tenant, month of creation and master agent, and how many passed each stage and all before it.

    * ``ordered``: the account has an order;
    * ``kept``: one of its orders was not cancelled;
    * ``submitted``: a completed submission of its tenant holds a lifeline line for it;
    * ``passed``: the program passed it, in any month;
    * ``active``: it is active in its tenant's newest completed reporting set.

    ``master_id`` is NULL for accounts without a known agent.  Submissions and reporting
    sets are read in one scan.  Every source is brought down to one row per account
    before the joins, and accounts are counted per agent before masters are looked up, so
    neither repeated rows nor the agents with very many accounts weigh on a join.
    """
    cancelled = F.coalesce(F.col("last_status").isin(*rules.cancel_statuses), F.lit(False))
    ordered = orders.groupBy("account_id").agg(F.lit(True).alias("ordered"), F.bool_or(~cancelled).alias("kept"))

    sets = (completed(headers, "SUBMISSION").select("tenant", "set_id", F.lit(True).alias("submission"))
            .unionByName(latest_sets(headers).withColumn("submission", F.lit(False))))
    in_service = ~F.col("submission") & (F.col("customer_status") == rules.active_status)
    held = (only_sets(lines, sets).where(F.col("line_type") == LIFELINE).select("set_id", "account_id", "customer_status")
            .join(F.broadcast(sets), "set_id")  # a few sets per month
            .groupBy("tenant", "account_id")
            .agg(F.bool_or("submission").alias("submitted"), F.bool_or(in_service).alias("active")))
    passed = (response_lines.where((F.col("passed_edits") == "Y") & (F.col("file_type") == PASSED_FILE_TYPE))
              .groupBy("tenant", "account_id").agg(F.lit(True).alias("passed")))

    reached = (accounts.select("account_id", "agent_id", tenant_of_company("company_id").alias("tenant"),
                               month_start("created_ts").alias("created_month")).where(F.col("tenant").isNotNull())
               .join(ordered, "account_id", "left").join(held, ["tenant", "account_id"], "left")
               .join(passed, ["tenant", "account_id"], "left"))
    so_far, counts = F.lit(True), [F.count(F.lit(1)).alias("accounts")]
    for stage in STAGES:
        so_far = so_far & F.col(stage)
        counts.append(F.count_if(so_far).alias(stage))
    per_agent = reached.groupBy("tenant", "created_month", "agent_id").agg(*counts)
    return (per_agent.join(agent_hierarchy(agents).select("agent_id", "master_id"), "agent_id", "left")
            .groupBy("tenant", "created_month", "master_id")
            .agg(*[F.sum(c).alias(c) for c in ("accounts", *STAGES)]))


def enrollment_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrollment_funnel(t.subscriber_accounts, t.agents, t.order_states, t.set_headers, t.set_lines, t.response_lines)
