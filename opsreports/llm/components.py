"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsreports.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each round gives a node the smallest name among its neighbours' and its own,
    then the name that this name's node has; so names travel twice as far with
    every round.  Only tables move, a hub's links are reduced where they are read.
    """
    links = links.where("a <> b").select("a", "b")
    links = keep(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    names = keep(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                 .select("node", F.least("node", "b").alias("component")), "components")
    while True:
        near = (links.join(names.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = names.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("via"))
        jumped = (nearer.join(names.select(F.col("node").alias("via"), F.col("component").alias("far")), "via")
                  .select("node", "old", F.least("via", "far").alias("component")))
        new = keep(jumped, "components")
        changed = new.where("old <> component").limit(1).count()
        names = new.select("node", "component")
        if not changed:
            return names
