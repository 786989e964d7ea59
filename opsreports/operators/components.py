"""Connected groups of things that share something, however long the chain between them.

Members are given with what they share (a handset, an address), so something shared by
thousands is a star of as many rows and never a list of pairs.  Every member carries
the smallest id it has heard of.  In each round everything shared passes on the
smallest id among its members, both to them and to the members whose ids they
carried until then; then each member takes over the id that its own namesake has.
Both steps together roughly halve the distances, so even long chains take few rounds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsreports.session import checkpoint_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder: the next round's plan starts from it."""
    path = os.path.join(checkpoint_dir(df.sparkSession), "components", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(shares: DataFrame) -> DataFrame:
    """``member, group`` for all members of ``shares`` (``member, shared``) that share something with another.

    Members with a common ``shared`` value belong together, directly or through others;
    the group is the smallest of its members.  NULLs on either side link nothing.
    """
    shares = shares.where(F.col("member").isNotNull() & F.col("shared").isNotNull()).select("member", "shared").distinct()
    # Most addresses and handsets have a single member and can never link any.
    common = shares.groupBy("shared").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    shares = _stored(shares.join(common, "shared", "left_semi"))
    names = shares.select("member").distinct().withColumn("group", F.col("member"))
    while True:
        known = shares.join(names, "member")
        smallest = known.groupBy("shared").agg(F.min("group").alias("near"))
        news = _stored(known.join(smallest, "shared").where(F.col("near") < F.col("group"))
                       .select(F.explode(F.array("member", "group")).alias("member"), "near")
                       .groupBy("member").agg(F.min("near").alias("near")))
        if news.isEmpty():
            return names
        nearer = names.join(news, "member", "left").select("member", F.least("group", "near").alias("group"))
        namesakes = nearer.select(F.col("member").alias("group"), F.col("group").alias("further"))
        names = _stored(nearer.join(namesakes, "group").select("member", F.col("further").alias("group")))
