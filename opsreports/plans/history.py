"""One history per subscriber over all completed data sets, kept as a stored table.

A *state* is an account's agent, customer status and program status in one set.  The
history holds a row per *version*: a run of the tenant's sets, in order of creation, in
which the account's state stayed the same.  Each row also lists the sets that showed it.
These lists are all that is needed to put a further set in its place, be it the newest or
an older one that arrives late, without reading the other sets again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import ts_lit
from opsreports.operators.reporting_sets import only_sets
from opsreports.sources import Tables, create_own_table, create_table, detach, replace_period, stored_period

ACCOUNT = ["tenant", "account_id"]
STATE = ["agent_id", "customer_status", "program_status"]


def completed_sets(headers: DataFrame) -> DataFrame:
    """``set_id, tenant, created_ts`` of all completed sets of any type."""
    return headers.where(F.col("set_status") == "COMPLETED").select("set_id", "tenant", "created_ts")


def states(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """The state of every account in each of ``sets``, from its newest line there; ``seen`` lists that set."""
    newest = F.max_by(F.struct(*STATE), "set_line_id")
    return (only_sets(lines, sets).select("set_id", "account_id", "set_line_id", *STATE)
            .join(F.broadcast(sets), "set_id")  # one row per set
            .groupBy(*ACCOUNT, "created_ts", "set_id").agg(newest.alias("state"))
            .select(*ACCOUNT, "state.*", F.array(F.struct("created_ts", "set_id")).alias("seen")))


def versions(runs: DataFrame) -> DataFrame:
    """The history made of ``runs`` (account, state, ``seen``), in which neighbours of the same state become one version."""
    state = F.struct(*STATE)
    in_time = Window.partitionBy(*ACCOUNT).orderBy("seen")
    changed = ~F.lag(state).over(in_time).eqNullSafe(state)
    by_version = Window.partitionBy(*ACCOUNT).orderBy("version")
    # All three steps group by account, so the rows are shuffled once.
    return (runs.withColumn("changed", changed.cast("int"))
            .withColumn("version", F.sum("changed").over(in_time).cast("int"))
            .groupBy(*ACCOUNT, "version", *STATE).agg(F.sort_array(F.flatten(F.collect_list("seen"))).alias("seen"))
            .withColumn("valid_from", F.col("seen")[0]["created_ts"])
            .withColumn("valid_to", F.lead("valid_from").over(by_version)))


def with_set(history: DataFrame, new: DataFrame, created_ts: dt.datetime, set_id: int) -> DataFrame:
    """``history`` with the states ``new`` of one set of its tenant put in their place.

    A version that spans the set's place is divided there first.  The set itself is taken
    out if the history holds it already, so adding it again changes nothing.
    """
    place = F.struct(ts_lit(created_ts).alias("created_ts"), F.lit(set_id).cast("long").alias("set_id"))
    before, after = F.filter("seen", lambda s: s < place), F.filter("seen", lambda s: s > place)
    runs = (history.select(*ACCOUNT, *STATE, F.explode(F.array(before, after)).alias("seen"))
            .where(F.size("seen") > 0))
    return versions(runs.unionByName(new))


def update_history(table: str, headers: DataFrame, lines: DataFrame) -> None:
    """Add every completed set that the catalog table ``table`` lacks.

    A tenant without history gets all its sets but the newest in one pass.  After that sets are
    added one at a time, each in one rewrite of its tenant's part of the table.
    """
    spark = headers.sparkSession
    sets = completed_sets(headers)
    if spark.catalog.tableExists(table):
        known = {r.set_id for r in spark.table(table).select(F.explode("seen.set_id").alias("set_id")).distinct().collect()}
    else:
        known = set()
    by_tenant: dict[str, list] = {}
    for row in sets.orderBy("created_ts", "set_id").collect():  # one row per set
        by_tenant.setdefault(row.tenant, []).append(row)
    for tenant, rows in by_tenant.items():
        if not known & {r.set_id for r in rows}:
            first = sets.where((F.col("tenant") == tenant) & F.col("set_id").isin([r.set_id for r in rows[:-1]]))
            replace_period(versions(states(lines, first)), table, {"tenant": tenant})
            rows = rows[-1:]
        for row in rows:
            if row.set_id not in known:
                add_set(table, lines, sets.where(F.col("set_id") == row.set_id), row)


def add_set(table: str, lines: DataFrame, chosen: DataFrame, row) -> None:
    """Add one completed set to the stored history; ``row`` is its only row in ``chosen``."""
    old = stored_period(lines.sparkSession, table, {"tenant": row.tenant})
    replace_period(with_set(old, states(lines, chosen), row.created_ts, row.set_id), table, {"tenant": row.tenant})


def as_of(moment: dt.datetime | dt.date) -> Column:
    """Filter for a history: the versions that held at ``moment``, one per account known by then."""
    at = ts_lit(moment)
    return (F.col("valid_from") <= at) & F.coalesce(F.col("valid_to") > at, F.lit(True))


def subscriber_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the stored history ``target`` up to date with the completed sets in ``data_dir`` and return it.

    Without ``target`` the table is the run's own.
    """
    t = Tables(spark, data_dir)
    layout = versions(states(t.set_lines, completed_sets(t.set_headers))).schema
    table = target or create_own_table(spark, "subscriber_history", layout, ["tenant"])
    create_table(spark, table, layout, ["tenant"])
    update_history(table, t.set_headers, t.set_lines)
    history = spark.table(table) if target else detach(spark, table)
    return history.select(*ACCOUNT, "version", *STATE, "valid_from", "valid_to", F.size("seen").cast("long").alias("sets"))
