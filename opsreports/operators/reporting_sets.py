"""Subscriber data sets: headers, the newest completed reporting set per tenant, and its lines.

``set_headers`` is a small fixed-size table (one row per data set sent to or
kept for the program administrator).  ``set_lines`` is large; every line
metric reads only the lines of each tenant's newest completed ``REPORTING``
set.  That selection is a join to at most one header per tenant, so it is
broadcast; when ``set_lines`` is stored partitioned by (tenant, set_id) the
broadcast side also drives dynamic partition pruning of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsreports.sources import distinct_rows


def completed(headers: DataFrame, set_type: str) -> DataFrame:
    return headers.where((F.col("set_type") == set_type) & (F.col("set_status") == "COMPLETED"))


def only_sets(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Set lines whose ``set_id`` is one of ``sets``, as a literal filter the Parquet reader can use.

    ``sets`` comes from the set-header table, which holds one row per data
    set and stays small, so its ids are read once on the driver; the literal
    ``set_id IN (...)`` list then lets the scan skip row groups of other sets.
    """
    ids = [r.set_id for r in sets.select("set_id").distinct().collect()]
    return lines.where(F.col("set_id").isin(ids))


def latest_sets(headers: DataFrame, set_type: str = "REPORTING") -> DataFrame:
    """(tenant, set_id): the highest completed set id of each tenant and type.

    Unfinished or failed sets never count, even with higher ids.
    """
    return completed(headers, set_type).groupBy("tenant").agg(F.max("set_id").alias("set_id"))


def latest_set_lines(headers: DataFrame, lines: DataFrame, *columns: str, where=None,
                     set_type: str = "REPORTING") -> DataFrame:
    """Lines of each tenant's newest completed set, one per ``set_line_id``.

    A line belongs to its tenant's latest set when both its tenant and its
    set id match that header.  ``where`` is applied at the scan.
    """
    latest = latest_sets(headers, set_type)
    lines = only_sets(lines, latest)
    if where is not None:
        lines = lines.where(where)
    keep = list(dict.fromkeys(("set_line_id", "tenant", "set_id") + columns))
    picked = lines.select(*keep).join(F.broadcast(latest), ["tenant", "set_id"], "left_semi")
    return distinct_rows(picked, "set_lines")


def latest_reporting_sets(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """The newest completed reporting set per tenant with its line and account counts."""
    latest = latest_sets(headers).join(headers.select("set_id", "activity_month", "created_ts"), "set_id")
    counts = (only_sets(lines, latest).select("set_id", "set_line_id", "account_id")
              .join(F.broadcast(latest.select("set_id")), "set_id", "left_semi")
              .groupBy("set_id")
              .agg(F.count_distinct("set_line_id").alias("line_count"),
                   F.count_distinct("account_id").alias("accounts")))
    return (latest.join(counts, "set_id", "left")
            .select("tenant", "set_id", "activity_month", "created_ts",
                    F.coalesce("line_count", F.lit(0)).alias("line_count"),
                    F.coalesce("accounts", F.lit(0)).alias("accounts")))
