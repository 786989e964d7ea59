"""What the cycle counts say about the stock: its position, how long it lasts, and which bins to count when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import in_months_of_year, on_dates
from opsreports.functions.exprs import as_date, date_lit, ts_lit
from opsreports.plans.sales import clean_moves, is_invoice, moves_of
from opsreports.plans.warehouse import CAMPAIGN_MONTHS, DAYS_OFF, DEADLINE, eligible_bins
from opsreports.sources import Tables, full_refresh, new_folder

YEAR = 2023


def latest_positions(bins: DataFrame, counts: DataFrame, year: int = YEAR) -> DataFrame:
    """The latest count in the year of each eligible bin and stock code (NULL is a code of its own).

    The count with the latest time stands, on ties the highest ``count_id``; a recount
    replaces the one before.  The newest row is kept by an aggregate that combines
    before the shuffle, so repeated rows and often counted bins cost no extra one.
    """
    latest = F.max(F.struct("counted_ts", "count_id", "captured_qty", "erp_qty", "unit_cost")).alias("last")
    return (counts.where(in_months_of_year("counted_ts", year, range(1, 13)))
            .join(eligible_bins(bins).select("bin_code"), "bin_code", "left_semi")
            .groupBy("bin_code", "stock_code").agg(latest)
            .select("bin_code", "stock_code", "last.captured_qty", "last.erp_qty", "last.unit_cost"))


def inventory_from_cycle_counts(bins: DataFrame, counts: DataFrame, stock: DataFrame, year: int = YEAR) -> DataFrame:
    """Stock position of a year per stock code from the latest counts, against the ERP.

    Positions without an ERP quantity add to the counted quantity but are not compared.
    """
    gap = F.col("captured_qty") - F.col("erp_qty")
    per_code = latest_positions(bins, counts, year).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("positions"), F.count("erp_qty").alias("compared"), F.count_if(gap == 0).alias("agreeing"),
        F.sum("captured_qty").alias("counted_qty"),
        F.coalesce(F.sum(gap), F.lit(0)).cast("decimal(22,2)").alias("qty_gap"),
        F.coalesce(F.sum(F.col("unit_cost") * gap), F.lit(0)).cast("decimal(38,4)").alias("value_gap"))
    return per_code.join(stock.select("stock_code", "description"), "stock_code", "left").select(
        "stock_code", "description", "positions", "compared", "agreeing", "counted_qty", "qty_gap", "value_gap")


def stock_days_of_cover(bins: DataFrame, counts: DataFrame, stock: DataFrame, moves: DataFrame,
                        as_of=dt.date(YEAR, 12, 31), days: int = 90, unique: bool = False) -> DataFrame:
    """How many days the counted stock of each code lasts at its rate of sale over the last ``days`` days.

    A code that was not counted has no stock figure, and one that was not sold no
    days of cover.
    """
    end = as_date(as_of)
    on_hand = latest_positions(bins, counts, end.year).groupBy("stock_code").agg(F.sum("captured_qty").alias("on_hand"))
    recent = is_invoice() & on_dates("txn_ts", end - dt.timedelta(days=days - 1), end)
    sold = clean_moves(moves, "stock_code", "invoice_qty", where=recent, unique=unique).groupBy("stock_code").agg(
        F.sum("invoice_qty").alias("units_sold"))
    both = on_hand.join(sold, "stock_code", "full_outer").where(F.col("stock_code").isNotNull())
    units = F.coalesce("units_sold", F.lit(0)).cast("decimal(22,2)")
    # Tenths of days, rounded half away from zero by whole-number division.
    stock_left, rate = F.abs(F.col("on_hand")).cast("decimal(24,2)") * F.lit(20 * days), units.cast("decimal(24,2)")
    tenths = F.call_function("div", stock_left + rate, rate * F.lit(2)) * F.when(F.col("on_hand") < 0, -1).otherwise(1)
    return both.join(stock.select("stock_code", "supplier_id"), "stock_code", "left").select(
        "stock_code", "supplier_id", F.col("on_hand").cast("decimal(22,2)").alias("on_hand"), units.alias("units_sold"),
        F.when(units > 0, tenths.cast("decimal(27,0)") * F.expr("0.1BD")).cast("decimal(28,1)").alias("days_of_cover"))


def count_days(as_of, deadline=DEADLINE, days_off: int = DAYS_OFF) -> list[dt.date]:
    """Mondays to Fridays from ``as_of`` to ``deadline``, without the last ``days_off`` of them."""
    first, last = as_date(as_of), as_date(deadline)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    days = [d for d in days if d.weekday() < 5]
    return days[:max(0, len(days) - days_off)]


def count_schedule(bins: DataFrame, counts: DataFrame, as_of=dt.date(YEAR, 10, 16), months=CAMPAIGN_MONTHS,
                   deadline=DEADLINE, days_off: int = DAYS_OFF) -> DataFrame:
    """Every eligible bin still to be counted in the campaign, with the day to count it.

    The open bins go to the days left in order of their codes, in runs that differ by one
    bin at most, the longer ones first; without a day left the date is NULL.

    No task holds all bins.  They are stored in ranges of codes, each range numbers its
    own, and the number of bins in the ranges before it, from a table with one row per
    range, is added.
    """
    year, days = as_date(as_of).year, count_days(as_of, deadline, days_off)
    counted = counts.where(in_months_of_year("counted_ts", year, months) & (F.col("counted_ts") < ts_lit(as_of)))
    ranged = full_refresh(eligible_bins(bins).join(counted.select("bin_code"), "bin_code", "left_anti")
                          .repartitionByRange("bin_code").withColumn("range", F.spark_partition_id()),
                          new_folder(bins.sparkSession, "open_bins"))
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("bins"))
    earlier = F.sum("bins").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("range", F.coalesce(earlier, F.lit(0)).alias("earlier"),
                          F.sum("bins").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding,
                                                                                 Window.unboundedFollowing)).alias("total"))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("range").orderBy("bin_code")) - 1
    if not days:
        return ranged.select("bin_code", "zone", F.lit(None).cast("date").alias("count_date"))
    each, more = F.floor(F.col("total") / len(days)), F.col("total") % len(days)  # so many days get one bin more
    day = (F.when(F.col("place") < more * (each + 1), F.floor(F.col("place") / (each + 1)))
           .otherwise(more + F.floor((F.col("place") - more * (each + 1)) / each)))
    return (ranged.join(F.broadcast(starts), "range").withColumn("place", place)
            .select("bin_code", "zone", F.get(F.array(*map(date_lit, days)), day.cast("int")).alias("count_date")))


# ---------------------------------------------------------------- jobs over a data folder


def inventory_from_cycle_counts_job(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory_from_cycle_counts(t.bins, t.count_history, t.stock_master, year)


def stock_days_of_cover_job(spark: SparkSession, data_dir: str, as_of=dt.date(YEAR, 12, 31), days: int = 90,
                            clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return stock_days_of_cover(t.bins, t.count_history, t.stock_master, moves, as_of, days, unique=unique)


def count_schedule_job(spark: SparkSession, data_dir: str, as_of=dt.date(YEAR, 10, 16), deadline=DEADLINE,
                       days_off: int = DAYS_OFF) -> DataFrame:
    t = Tables(spark, data_dir)
    return count_schedule(t.bins, t.count_history, as_of, deadline=deadline, days_off=days_off)
