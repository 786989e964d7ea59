"""Residential addresses that are probably one address spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that may be added, left out or replaced between two spellings.
MOST_CHANGES = 2
PARTS = MOST_CHANGES + 1


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """First place (from 0) and size of one of the three parts of a text of this length; the last ones are the longer."""
    short, longer = F.floor(length / PARTS).cast("int"), PARTS - length % PARTS
    return number * short + F.greatest(number - longer, F.lit(0)), short + (number >= longer).cast("int")


def _key(address: Column, length: Column, number: Column, shift: Column) -> Column:
    """The characters of ``address`` that stand where a text of ``length`` has this part, ``shift`` places on."""
    start, size = _part(length, number)
    inside = (start + shift >= 0) & (start + shift + size <= F.length(address))
    return F.when(inside, F.struct(length.alias("length"), number.alias("number"),
                                   F.substring(address, start + shift + 1, size).alias("characters")))


def respelled_addresses(homes: DataFrame) -> DataFrame:
    """Pairs of addresses of one tenant that at most two changed characters turn into each other.

    ``homes`` has ``tenant``, ``address`` and ``account_id``.  Both addresses must have
    the same digits in the same order, so neighbouring houses never match.  Returns
    ``address_a`` (the smaller), ``address_b``, ``distance`` (1 or 2) and ``accounts``,
    the number of accounts at either address.

    Two changes leave one of three parts of the shorter address as it was, and move it by
    two places at most.  So only addresses that share their digits and such a part are
    compared, and every pair that matches is among them.
    """
    homes = homes.where(F.col("address").isNotNull()).select("tenant", "address", "account_id").distinct()
    address = F.col("address")
    different = homes.select("tenant", "address", F.regexp_replace("address", "[^0-9]", "").alias("digits")).distinct()
    numbers, shifts = F.sequence(F.lit(0), F.lit(PARTS - 1)), F.sequence(F.lit(-MOST_CHANGES), F.lit(MOST_CHANGES))
    own = F.transform(numbers, lambda i: _key(address, F.length(address), i, F.lit(0)))
    lengths = F.sequence(F.greatest(F.length(address) - MOST_CHANGES, F.lit(0)), F.length(address))
    shorter = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(numbers, lambda i: F.transform(
        shifts, lambda s: _key(address, n, i, s))))))
    a = different.select("tenant", "digits", address.alias("short"), F.explode(own).alias("part"))
    b = different.select("tenant", "digits", address.alias("long"), F.explode(F.array_distinct(F.array_compact(shorter))).alias("part"))
    near = F.levenshtein("short", "long", MOST_CHANGES)
    pairs = (a.join(b, ["tenant", "digits", "part"]).where(F.col("short") != F.col("long"))
             .select("tenant", F.least("short", "long").alias("address_a"), F.greatest("short", "long").alias("address_b"),
                     near.alias("distance")).where(F.col("distance") > 0).distinct())
    return (pairs.withColumn("address", F.explode(F.array("address_a", "address_b"))).join(homes, ["tenant", "address"])
            .groupBy("tenant", "address_a", "address_b", "distance").agg(F.count_distinct("account_id").alias("accounts")))
