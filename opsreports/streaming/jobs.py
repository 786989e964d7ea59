"""Continuous versions of the daily boards, on Structured Streaming.

A board holds totals per day.  Its job reads the fact table as a stream of Parquet
files and handles each micro-batch in two steps (:func:`keep_board`): it adds the
batch's rows to a table of all rows so far, partitioned by month, and then works out
the totals of the days that the batch touches anew, from that table.  So the stream
itself keeps no state, however long it runs, and a row counts however late it comes.
Copies are dropped when a day is worked out, also those that arrived batches apart.

A batch that is handled again after a failure adds copies of its rows and works out the
same days, which changes nothing.  The checkpoint folder holds how far the stream has
read, so a stopped job resumes where it left off.

Each ``*_job`` handles the input available at its start and returns the board.  Pass
``target``, a catalog table, and ``checkpoint``, a folder, to keep a board running
across restarts; without ``target`` the board is the run's own.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsreports.functions import count_if, month_start, ratio4, sum_if, ten_minute_bucket
from opsreports.operators.lookups import lookup
from opsreports.plans.warehouse import eligible_bins
from opsreports.sources import (SCHEMAS, append_rows, create_own_table, create_table, detach, new_folder, read_table,
                                replace_period, stored_period)

VELOCITY_THRESHOLD = 5


def stream_source(spark: SparkSession, data_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` in ``data_dir``, with its declared schema.

    The table may be a folder of files (``<name>.parquet/``) or a single
    ``<name>.parquet`` file; a file stream needs a folder, so a single file is
    picked out of ``data_dir`` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = os.path.join(data_dir, f"{name}.parquet")
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def keep_board(spark: SparkSession, rows: DataFrame, day: Column, totals: Callable[[DataFrame], DataFrame], schema: str,
               target: str | None, checkpoint: str | None) -> DataFrame:
    """Bring a board up to date with the stream ``rows`` and return it.

    ``day`` is the date a row belongs to.  ``totals`` makes board rows (``schema``, with
    the date in ``board_day``) from all rows of some days, each row once.
    """
    columns = T.StructType.fromDDL(schema).fieldNames()
    layout = T.StructType.fromDDL(f"{schema}, board_day date, board_year int")
    checkpoint = checkpoint or new_folder(spark, "stream")
    board = target or create_own_table(spark, "board", layout, ["board_year"])
    create_table(spark, board, layout, ["board_year"])
    arrived = os.path.join(checkpoint, "rows")
    stored = T.StructType([*rows.schema.fields, T.StructField("row_day", T.DateType()), T.StructField("row_month", T.DateType())])

    def update(batch: DataFrame, _number: int) -> None:
        batch = batch.withColumn("row_day", day).withColumn("row_month", month_start("row_day"))
        append_rows(batch.hint("rebalance", F.col("row_month")), arrived, ["row_month"])
        years = defaultdict(list)
        for row in batch.select("row_day").distinct().collect():  # at most one row for each day of the calendar
            years[row.row_day.year].append(row.row_day)
        session = batch.sparkSession
        for year, days in years.items():
            touched = session.read.schema(stored).parquet(arrived).where(
                F.col("row_month").isin(sorted({d.replace(day=1) for d in days})) & F.col("row_day").isin(days))
            others = stored_period(session, board, {"board_year": year}).where(~F.col("board_day").isin(days))
            new = totals(touched.drop("row_month").distinct()).select(*columns, "board_day")
            replace_period(new.unionByName(others.select(*new.columns)), board, {"board_year": year})

    (rows.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(checkpoint, "progress"))
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.table(board) if target else detach(spark, board)).select(*columns)


# ---------------------------------------------------------------- route-day sales


def route_day_sales(moves: DataFrame, orders: DataFrame) -> DataFrame:
    """Net, gross and returned sales and lines per route code and posting day (``row_day``)."""
    return (lookup(moves, orders.select("order_id", "route_code"), "order_id")
            .groupBy("route_code", F.col("row_day").alias("txn_date"))
            .agg(F.sum("invoice_value").alias("net_sales"),
                 sum_if(F.col("doc_type") == "I", "invoice_value").alias("gross_sales"),
                 sum_if(F.col("doc_type") == "C", "invoice_value").alias("returns"), F.count(F.lit(1)).alias("lines"))
            .withColumn("board_day", F.col("txn_date")))


def streaming_route_day_sales_job(spark: SparkSession, data_dir: str, target: str | None = None,
                                  checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the route-day sales board up to date with the posted lines in ``data_dir``."""
    moves = stream_source(spark, data_dir, "sales_moves", max_files_per_trigger).select(
        "move_id", "txn_ts", "order_id", "doc_type", "invoice_value")
    orders = read_table(spark, data_dir, "sales_orders")
    return keep_board(spark, moves, F.to_date("txn_ts"), lambda rows: route_day_sales(rows, orders),
                      "route_code string, txn_date date, net_sales decimal(28,2), gross_sales decimal(28,2), "
                      "returns decimal(28,2), lines bigint", target, checkpoint)


# ---------------------------------------------------------------- cycle-count board


def count_progress(counts: DataFrame, bins: DataFrame) -> DataFrame:
    """Eligible bins counted, WMS and counted value and net adjustment per count date (``row_day``)."""
    return (counts.join(eligible_bins(bins).select("bin_code"), "bin_code").groupBy(F.col("row_day").alias("count_date"))
            .agg(F.count_distinct("bin_code").alias("bins_counted"),
                 F.sum(F.col("unit_cost") * F.col("wms_qty")).alias("wms_value"),
                 F.sum(F.col("unit_cost") * F.col("captured_qty")).alias("counted_value"))
            .withColumn("net_adjustment", F.col("counted_value") - F.col("wms_value"))
            .withColumn("board_day", F.col("count_date")))


def streaming_count_progress_job(spark: SparkSession, data_dir: str, target: str | None = None,
                                 checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-day campaign board up to date with the count lines in ``data_dir``."""
    counts = stream_source(spark, data_dir, "count_history", max_files_per_trigger).select(
        "count_id", "bin_code", "counted_ts", "captured_qty", "wms_qty", "unit_cost")
    bins = read_table(spark, data_dir, "bins")
    return keep_board(spark, counts, F.to_date("counted_ts"), lambda rows: count_progress(rows, bins),
                      "count_date date, bins_counted bigint, wms_value decimal(38,4), counted_value decimal(38,4), "
                      "net_adjustment decimal(38,4)", target, checkpoint)


# ---------------------------------------------------------------- login daily failures


def login_daily_failures(attempts: DataFrame) -> DataFrame:
    """Attempts and DMD failures per login and order date (``row_day``)."""
    return (attempts.where(F.col("agent_login").isNotNull()).groupBy("agent_login", F.col("row_day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("attempts"), count_if(F.col("status") == "DMD Failure").alias("failures"))
            .withColumn("failure_pct", ratio4(F.col("failures"), F.col("attempts")))
            .withColumn("board_day", F.col("order_date")))


def streaming_login_daily_failures_job(spark: SparkSession, data_dir: str, target: str | None = None,
                                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the board of each login's daily attempts and failures up to date."""
    attempts = stream_source(spark, data_dir, "order_attempts", max_files_per_trigger).select(
        "attempt_id", "agent_login", "order_date", "status")
    return keep_board(spark, attempts, F.col("order_date"), login_daily_failures,
                      "agent_login string, order_date date, attempts bigint, failures bigint, failure_pct decimal(18,4)",
                      target, checkpoint)


# ---------------------------------------------------------------- velocity alerts


def velocity_alerts(attempts: DataFrame, threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """Every (agent, clock-aligned ten-minute bucket) with more than ``threshold`` attempts, and its smallest login."""
    return (attempts.groupBy("agent", ten_minute_bucket("order_ts").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.min("agent_login").alias("login"))
            .where(F.col("attempts") > int(threshold)).withColumn("board_day", F.to_date("bucket_start")))


def streaming_velocity_buckets_job(spark: SparkSession, data_dir: str, target: str | None = None,
                                   checkpoint: str | None = None, threshold: int = VELOCITY_THRESHOLD,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the board of attempts that come too fast up to date; attempts without a time are left out."""
    attempts = stream_source(spark, data_dir, "order_attempts", max_files_per_trigger).select(
        "attempt_id", "agent", "agent_login", "order_ts").where(F.col("order_ts").isNotNull())
    return keep_board(spark, attempts, F.to_date("order_ts"), lambda rows: velocity_alerts(rows, threshold),
                      "agent string, bucket_start timestamp_ntz, attempts bigint, login string", target, checkpoint)
