"""Loads that keep clean copies of the raw feeds: a merged sales-line table and validated set lines.

* :func:`upsert_sales_moves` merges arriving batches of posted sales lines
  into a table keyed by ``move_id`` and partitioned by posting period, so a
  re-sent or late line never counts twice.  Reports that read the clean table
  can skip their own de-duplication shuffle.
* :func:`validate_set_lines` checks subscriber set lines against their set
  header and the account table and splits them into good rows and a
  quarantine that names the first rule each bad row failed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.session import checkpoint_dir
from opsreports.sources import (SCHEMAS, create_own_table, create_table, detach, distinct_rows, full_refresh, merge_period,
                                new_folder, read_table)

PERIOD = ["txn_year", "txn_month"]


def upsert_sales_moves(batch: DataFrame, table: str, period: tuple[int, int]) -> None:
    """Merge sales lines of one posting period, ``(txn_year, txn_month)``, into the clean table ``table``.

    New ``move_id`` values are added and known ones replaced.  Merging a batch
    twice, or batches in another order, gives the same table, because a line and its
    copies are identical and stay in their posting period.
    """
    rows = distinct_rows(batch.select(*SCHEMAS["sales_moves"].fieldNames()), "sales_moves")
    merge_period(rows, table, ["move_id"], dict(zip(PERIOD, period)))


def read_clean_sales_moves(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*SCHEMAS["sales_moves"].fieldNames())


def _new_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "loads", f"{name}-{uuid.uuid4().hex}")


def sales_moves_upsert_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the sales lines of ``data_dir`` into the clean catalog table ``target`` and return it.

    The feed is read once, rid of copies and dealt to posting periods; these are merged one after the
    other in ascending order.  Without ``target`` the table is the run's own.
    """
    schema = SCHEMAS["sales_moves"]
    table = target or create_own_table(spark, "sales_moves", schema, PERIOD)
    create_table(spark, table, schema, PERIOD)
    arrived = _new_folder(spark, "arrived")
    distinct_rows(read_table(spark, data_dir, "sales_moves"), "sales_moves").hint("rebalance", *[F.col(c) for c in PERIOD]).write.partitionBy(*PERIOD) \
        .parquet(arrived)
    batches = spark.read.schema(schema).parquet(arrived)
    for row in batches.select(*PERIOD).distinct().orderBy(*PERIOD).collect():
        period = row.asDict()
        merge_period(batches.where(" AND ".join(f"{c} = {v}" for c, v in period.items())), table, ["move_id"], period)
    return read_clean_sales_moves(spark, table) if target else detach(spark, table).select(*schema.fieldNames())


# ---------------------------------------------------------------- set lines


RULES = ("unknown_set", "header_mismatch", "unknown_account", "bad_zip")
GOOD_COLUMNS = ["set_line_id", "set_id", "tenant", "account_id", "activated_ts", "set_type"]


def validate_set_lines(lines: DataFrame, headers: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split set lines into good rows and quarantined (set_line_id, rule) rows; see :func:`check_set_lines`."""
    return _split(check_set_lines(lines, headers, accounts))


def _split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (checked.where(F.col("rule").isNull()).select(*GOOD_COLUMNS),
            checked.where(F.col("rule").isNotNull()).select("set_line_id", "rule"))


def check_set_lines(lines: DataFrame, headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every set line once, with the first rule it fails, or NULL.

    A row fails, in this order: ``unknown_set`` (no header for its set id),
    ``header_mismatch`` (tenant or activity month differs from the header's),
    ``unknown_account`` (no account row) and ``bad_zip`` (a zip that is not
    exactly five ASCII digits).  A reloaded row is kept once.  The header
    table is small and fixed, so it is broadcast; the account check is a
    shuffle join against the account keys.
    """
    rows = distinct_rows(lines.select("set_line_id", "set_id", "tenant", "activity_month", "account_id",
                                      "activated_ts", "zip"), "set_lines")
    h = headers.select("set_id", F.col("tenant").alias("h_tenant"), F.col("activity_month").alias("h_month"),
                       "set_type", F.lit(True).alias("has_set"))
    a = accounts.select("account_id", F.lit(True).alias("has_account"))
    checked = rows.join(F.broadcast(h), "set_id", "left").join(a, "account_id", "left")
    rule = (F.when(F.col("has_set").isNull(), "unknown_set")
            .when(~F.col("tenant").eqNullSafe(F.col("h_tenant"))
                  | ~F.col("activity_month").eqNullSafe(F.col("h_month")),
                  "header_mismatch")
            .when(F.col("has_account").isNull(), "unknown_account")
            .when(F.col("zip").isNotNull() & ~F.col("zip").rlike(r"^[0-9]{5}\z"), "bad_zip"))
    return checked.select(*GOOD_COLUMNS, rule.alias("rule"))


def load_set_lines(lines: DataFrame, headers: DataFrame, accounts: DataFrame, target: str,
                   quarantine: str) -> DataFrame:
    """Write good rows partitioned by (tenant, set_id) and the quarantine; a rerun replaces both."""
    checked = full_refresh(check_set_lines(lines, headers, accounts), new_folder(lines.sparkSession, "checked_lines"))
    good, bad = _split(checked)
    good.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant", "set_id") \
        .parquet(target)
    full_refresh(bad, quarantine)
    return lines.sparkSession.read.schema(good.schema).parquet(target).select(*GOOD_COLUMNS)


def set_lines_validated_load_job(spark: SparkSession, data_dir: str, target: str | None = None,
                                 quarantine: str | None = None) -> DataFrame:
    """Validate the set lines of ``data_dir``, store good and quarantined rows, return the good rows."""
    base = _new_folder(spark, "set_lines")
    target = target or os.path.join(base, "good")
    quarantine = quarantine or os.path.join(base, "quarantine")
    return load_set_lines(read_table(spark, data_dir, "set_lines"), read_table(spark, data_dir, "set_headers"),
                          read_table(spark, data_dir, "subscriber_accounts"), target, quarantine)
