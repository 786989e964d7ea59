"""Sales-agent hierarchy: parent pointers resolved two levels up, or to the true top.

``agents`` holds one row per agent with a ``parent_id`` pointer.  Pointers may
be NULL (a top agent), point to the agent itself, point to an id that does not
exist, or form loops.

* :func:`agent_hierarchy` resolves manager (parent) and master (grandparent)
  with two left self-joins and per-column fallbacks, as every report does.
* :func:`agent_root_master` and :func:`agent_downline_size` work at any depth:
  each round joins a table of pointers that lead a number of steps up with
  itself, which makes them four times as long, so a chain of length d needs about
  log4(d) rounds of joins with one row per agent.  Chains ending at a top are
  resolved first; only agents whose path enters a loop go through the loop pass.
  No (ancestor, descendant) pairs are ever built.  Each round's result (one row
  per agent) is written under the shared checkpoint folder and read back, which
  cuts the lineage; all passes stop as soon as every pointer has arrived.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsreports.functions import full_name
from opsreports.operators.lookups import lookup
from opsreports.session import checkpoint_dir


def agent_hierarchy(agents: DataFrame) -> DataFrame:
    """Each agent with manager and master two levels up, falling back to self.

    ``manager_id`` is the parent's id, else the agent's own; ``master_id`` the
    grandparent's, else ``manager_id``.  Names fall back separately from ids:
    a missing manager name falls back even when the manager exists.
    """
    rep = agents.select("agent_id", "parent_id", full_name("first_name", "last_name").alias("agent_name"),
                        F.col("status").alias("rep_status"), "agent_class", "representative_id",
                        F.col("created_ts").alias("rep_created_ts"))
    man = agents.select(F.col("agent_id").alias("man_id"), F.col("parent_id").alias("man_parent"),
                        full_name("first_name", "last_name").alias("man_name"),
                        F.col("status").alias("man_status"))
    mas = agents.select(F.col("agent_id").alias("mas_id"),
                        full_name("first_name", "last_name").alias("mas_name"),
                        F.col("status").alias("mas_status"))
    joined = (rep.join(man, rep["parent_id"] == man["man_id"], "left")
              .join(mas, F.col("man_parent") == mas["mas_id"], "left"))
    manager_id = F.coalesce("man_id", "agent_id")
    return joined.select(
        "agent_id", "agent_name", "rep_status",
        manager_id.alias("manager_id"),
        F.coalesce("man_name", "agent_name").alias("manager_name"),
        F.coalesce("man_status", "rep_status").alias("manager_status"),
        F.coalesce(F.col("mas_id"), manager_id).alias("master_id"),
        F.coalesce("mas_name", "man_name", "agent_name").alias("master_name"),
        F.coalesce("mas_status", "man_status", "rep_status").alias("master_status"),
        "agent_class", "representative_id", "rep_created_ts")


HIERARCHY_COLUMNS = ["agent_id", "agent_name", "rep_status", "manager_id", "manager_name", "manager_status",
                     "master_id", "master_name", "master_status"]


# Hops of one round.  Each takes every pointer as far as the round's table does, so a round makes pointers
# four times as long, and tables are stored half as often as if they doubled.
_HOPS = 3


def _cut(df: DataFrame) -> DataFrame:
    """Materialize one round as Parquet under the shared checkpoint folder and read it back.

    Each round is one row per agent, so this is one small write; reading it
    back gives the next round a plan of a single scan instead of a lineage
    that grows with every self-join.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "hierarchy", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _pointers(agents: DataFrame) -> DataFrame:
    """One step up: (node, nxt, terminal, dangling).

    A node is terminal when its pointer is NULL, points to itself or points
    to an id that is not in ``agents``; a terminal node steps to itself.
    """
    ids = agents.select(F.col("agent_id").alias("parent_id"), F.lit(True).alias("parent_known"))
    p = agents.select("agent_id", "parent_id").join(ids, "parent_id", "left")
    self_or_null = F.col("parent_id").isNull() | (F.col("parent_id") == F.col("agent_id"))
    terminal = self_or_null | F.col("parent_known").isNull()
    return p.select(F.col("agent_id").alias("node"),
                    F.when(terminal, F.col("agent_id")).otherwise(F.col("parent_id")).alias("nxt"),
                    terminal.alias("terminal"),
                    ((~self_or_null) & F.col("parent_known").isNull()).alias("dangling"))


def _loop_roots(steps: DataFrame, agents: int) -> DataFrame:
    """(node, end, loop_min): where more steps than there are ``agents`` lead, and the smallest id met from there.

    ``end`` is a node on the loop that the path runs into, and so many steps from
    it cover the whole loop.
    """
    cur = steps.select("node", F.col("nxt").alias("anc"), F.col("node").alias("pmin"))
    length = 1
    while length <= agents:
        other = cur.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"), F.col("pmin").alias("pmin2"))
        for _ in range(_HOPS):
            cur = cur.join(other, "anc").select("node", F.col("anc2").alias("anc"), F.least("pmin", "pmin2").alias("pmin"))
        cur = _cut(cur)
        length *= _HOPS + 1
    ends = cur.select(F.col("node").alias("anc"), F.col("pmin").alias("loop_min"))
    return cur.select("node", "anc").join(ends, "anc").select("node", F.col("anc").alias("end"), "loop_min")


def _to_terminals(steps: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(node, anc, depth) of the nodes whose path ends at the terminal top ``anc`` after ``depth`` steps, and
    (node) of all others, whose path runs into a loop; None without any.

    Pointers grow toward the tops, and a node takes part only until it has
    arrived, so that no join has a top that many nodes share as its key.  Depths of
    nodes below a top form a contiguous range: a round in which no node arrives
    proves that none of the others ever will.
    """
    tops = steps.select(F.col("node").alias("nxt"), F.col("terminal").alias("done"))
    cur = steps.join(tops, "nxt").select(
        "node", F.col("nxt").alias("anc"), F.when(F.col("terminal"), 0).otherwise(1).alias("depth"), "done")
    arrived, active = cur.where("done"), cur.where(~F.col("done"))
    while True:
        other = arrived.unionByName(active).select(F.col("node").alias("at"), F.col("anc").alias("anc2"),
                                                   F.col("depth").alias("depth2"), F.col("done").alias("done2"))
        cur = active
        for _ in range(_HOPS):
            cur = lookup(cur.withColumn("at", F.when(~F.col("done"), F.col("anc"))), other, "at").select(
                "node", F.coalesce("anc2", "anc").alias("anc"),
                (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth"), F.coalesce("done2", "done").alias("done"))
        cur = _cut(cur)
        new, left = cur.agg(F.count_if("done"), F.count_if(~F.col("done"))).first()
        arrived, active = arrived.unionByName(cur.where("done")), cur.where(~F.col("done"))
        if not left:
            return arrived.drop("done"), None
        if not new:
            return arrived.drop("done"), active.select("node")


def _loops(steps: DataFrame, unresolved: DataFrame) -> DataFrame:
    """(node, loop_min, on_loop, depth) for the nodes whose path runs into a loop.

    Only those nodes take part, and every node on such a path is one of them.
    ``depth`` is the number of steps to the first arrival at the loop's smallest id:
    with that id as a top, the paths are chains.
    """
    sub = _cut(steps.join(unresolved.select("node"), "node", "left_semi"))
    ends = _loop_roots(sub, sub.count())
    landing = ends.select(F.col("end").alias("node")).distinct().withColumn("on_loop", F.lit(True))
    info = _cut(sub.join(ends, "node").join(landing, "node", "left")
                .select("node", "nxt", "loop_min", F.coalesce("on_loop", F.lit(False)).alias("on_loop")))
    is_root = F.col("node") == F.col("loop_min")
    chains, _ = _to_terminals(info.select("node", F.when(is_root, F.col("node")).otherwise(F.col("nxt")).alias("nxt"),
                                          is_root.alias("terminal")))
    return info.join(chains.select("node", "depth"), "node").select("node", "loop_min", "on_loop", "depth")


def _classify(agents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pointer table, the chains that end at terminal tops, and the loop-bound nodes."""
    steps = _cut(_pointers(agents))
    chains, others = _to_terminals(steps)
    if others is None:
        kind = steps.schema["node"].dataType.simpleString()
        return steps, chains, agents.sparkSession.createDataFrame(
            [], f"node {kind}, loop_min {kind}, on_loop boolean, depth int")
    return steps, chains, _loops(steps, others)


def agent_root_master(agents: DataFrame) -> DataFrame:
    """The true top of each agent's chain at any depth, with depth, dangling and loop flags.

    A path stops at a NULL pointer, a self-pointer or a pointer to an unknown
    id; that agent is the root.  A path that runs into a loop of two or more
    agents takes the loop's smallest id as root.  ``depth`` counts steps to the
    first arrival at the root.
    """
    steps, chains, loops = _classify(agents)
    tops = steps.select(F.col("node").alias("anc"), F.col("dangling"))
    to_tops = (chains.join(tops, "anc")
               .select("node", F.col("anc").alias("root_id"), "depth", "dangling", F.lit(False).alias("in_loop")))
    to_loops = loops.select("node", F.col("loop_min").alias("root_id"), "depth", F.lit(False).alias("dangling"),
                            F.lit(True).alias("in_loop"))
    return (to_tops.unionByName(to_loops)
            .select(F.col("node").alias("agent_id"), "root_id", F.col("depth").cast("int").alias("depth"),
                    "dangling", "in_loop"))


def agent_downline_size(agents: DataFrame) -> DataFrame:
    """Direct reports and the number of distinct agents below each agent, at any depth.

    Agents on a loop are above each other and above every agent whose path
    runs into the loop.  Below the loops the pointers form a forest; there a
    node's downline is summed in rounds: if ``below(a)`` counts the descendants
    within ``n`` steps, those within ``4 * n`` are ``below(a)`` plus the sum of
    ``below(c)`` over the nodes ``c`` exactly ``n``, ``2 * n`` and ``3 * n`` steps under ``a``.
    """
    steps, _, loops = _classify(agents)
    info = (steps.join(loops.select("node", "loop_min", "on_loop"), "node", "left")
            .select("node", "nxt", "terminal", F.col("loop_min").isNotNull().alias("in_loop"),
                    F.coalesce("on_loop", F.lit(False)).alias("on_loop"), "loop_min"))
    direct = (agents.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("agent_id")))
              .groupBy(F.col("parent_id").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports")))

    # Forest below the loops: an exact parent exists unless the node is terminal or on a loop.
    up = F.when(F.col("terminal") | F.col("on_loop"), F.lit(None)).otherwise(F.col("nxt"))
    cur = info.select("node", up.alias("up"))
    child_counts = cur.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(
        F.count(F.lit(1)).alias("add"))
    cur = _cut(cur.join(child_counts, "node", "left").select(
        "node", "up", F.coalesce("add", F.lit(0)).cast("long").alias("below")))
    while not cur.where(F.col("up").isNotNull()).isEmpty():
        jump = cur.select(F.col("node").alias("up"), F.col("up").alias("further"))
        climbed = cur.withColumn("ups", F.array("up"))
        for _ in range(_HOPS):
            climbed = lookup(climbed, jump, "up").select(
                "node", "below", F.col("further").alias("up"), F.array_append("ups", F.col("further")).alias("ups"))
        sums = (climbed.select(F.explode(F.slice("ups", 1, _HOPS)).alias("node"), "below").where(F.col("node").isNotNull())
                .groupBy("node").agg(F.sum("below").alias("add")))
        cur = _cut(climbed.join(sums, "node", "left")
                   .select("node", "up", (F.col("below") + F.coalesce("add", F.lit(0))).alias("below")))

    loop_sizes = (info.where(F.col("in_loop")).groupBy("loop_min")
                  .agg(F.count(F.when(F.col("on_loop"), 1)).alias("loop_size"),
                       F.count(F.when(~F.col("on_loop"), 1)).alias("tail_size")))
    return (info.select("node", "on_loop", "loop_min")
            .join(cur.select("node", "below"), "node")
            .join(loop_sizes, "loop_min", "left")
            .join(direct, "node", "left")
            .select(F.col("node").alias("agent_id"),
                    F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
                    F.when(F.col("on_loop"), F.col("loop_size") - 1 + F.col("tail_size"))
                    .otherwise(F.col("below")).cast("long").alias("downline")))
