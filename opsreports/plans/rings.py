"""Enrollment abuse that spreads over several accounts: rings that share handsets or addresses, and repeated enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import month_start
from opsreports.operators.components import connected_groups
from opsreports.operators.reporting_sets import latest_set_lines
from opsreports.plans.subscribers import LIFELINE, normalized_address
from opsreports.plans.tenure import end_date
from opsreports.sources import Tables


def enrollment_rings(headers: DataFrame, lines: DataFrame, phone_lines: DataFrame) -> DataFrame:
    """Every account of the latest reporting sets that is chained to another, with its ring.

    Two accounts are linked when they use the same handset (``imei``, on any plan)
    or when lines of both have the same address and zip; case and spacing of addresses
    do not matter.  A ring is named by its smallest account and spans both tenants.
    Accounts outside the latest sets link nobody.
    """
    rows = latest_set_lines(headers, lines, "account_id", "agent_id", "address1", "zip")
    accounts = rows.select("account_id").distinct()
    nothing = F.lit(None).cast("string")
    handsets = (phone_lines.where(F.col("imei").isNotNull()).select("account_id", "imei").join(accounts, "account_id", "left_semi")
                .select(F.col("account_id").alias("member"),
                        F.struct("imei", nothing.alias("address"), nothing.alias("zip")).alias("shared")))
    homes = (rows.where(F.col("address1").isNotNull() & F.col("zip").isNotNull())
             .select(F.col("account_id").alias("member"),
                     F.struct(F.lit(None).cast("long").alias("imei"), normalized_address().alias("address"), "zip").alias("shared")))
    rings = connected_groups(handsets.unionByName(homes)).select(
        F.col("member").alias("account_id"), F.col("group").alias("ring_id"))
    sizes = (rows.select("account_id", "agent_id").distinct().join(rings, "account_id")
             .groupBy("ring_id").agg(F.count_distinct("account_id").alias("ring_accounts"),
                                     F.count_distinct("agent_id").alias("ring_agents")))
    return rings.join(sizes, "ring_id").select("account_id", "ring_id", "ring_accounts", "ring_agents")


def handset_reenrollments(headers: DataFrame, lines: DataFrame, phone_lines: DataFrame) -> DataFrame:
    """Accounts enrolled on a handset whose earlier account had left, with the agents of both.

    Lines are the lifeline lines of the latest reporting sets, the newest one per account.
    An earlier account was activated before this one and had ended by the day this one
    began; of several, the one that ended last counts, on ties the highest.

    An account can be followed from a certain moment on: once it has ended, and not at its own
    activation or before.  So these moments and the activations are put in order of time per
    handset and month, and each activation takes the last account that had become free.
    A table with one row per handset and month brings in the months before.  A handset shared by
    thousands is spread over its months this way and never makes pairs.
    """
    rows = latest_set_lines(headers, lines, "account_id", "agent_id", "activated_ts", "cancel_date", "denied_ts",
                            where=F.col("line_type") == LIFELINE)
    newest = F.max_by(F.struct("agent_id", "activated_ts", end_date().alias("ended")), "set_line_id")
    accounts = rows.groupBy("account_id").agg(newest.alias("line")).select("account_id", "line.*")
    used = (phone_lines.where(F.col("imei").isNotNull()).select("account_id", "imei").distinct().join(accounts, "account_id"))

    free_from = F.greatest(F.col("activated_ts") + F.expr("INTERVAL '0.000001' SECOND"), F.col("ended").cast("timestamp_ntz"))
    left = used.where(F.col("ended").isNotNull()).select(
        "imei", free_from.alias("at"), F.struct("ended", "account_id", "agent_id").alias("earlier"))
    begun = used.select("imei", F.col("activated_ts").alias("at"), F.struct("account_id", "agent_id").alias("account"))
    moments = left.unionByName(begun, allowMissingColumns=True).withColumn("month", month_start("at"))
    so_far = (Window.partitionBy("imei", "month").orderBy("at", F.col("account").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    months_before = Window.partitionBy("imei").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    by_month = (moments.groupBy("imei", "month").agg(F.max("earlier").alias("earlier"))
                .select("imei", "month", F.max("earlier").over(months_before).alias("before")))
    matched = (moments.withColumn("earlier", F.max("earlier").over(so_far)).where(F.col("account").isNotNull())
               .join(by_month, ["imei", "month"]).withColumn("earlier", F.greatest("earlier", "before"))
               .where(F.col("earlier").isNotNull()))
    return (matched.groupBy("account").agg(F.max("earlier").alias("earlier"), F.first("at").alias("at"))
            .select("account.*", F.col("earlier.account_id").alias("earlier_account_id"),
                    F.col("earlier.agent_id").alias("earlier_agent_id"),
                    F.datediff(F.to_date("at"), F.col("earlier.ended")).alias("days_between")))


def enrollment_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrollment_rings(t.set_headers, t.set_lines, t.phone_lines)


def handset_reenrollments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return handset_reenrollments(t.set_headers, t.set_lines, t.phone_lines)
