"""Warehouse cycle counts: per-bin valuation, campaign progress, daily variance and pace.

Inputs are ``bins`` (one row per bin code) and ``count_history`` (one counted
line; re-sent rows repeat ``count_id``).  *Eligible* bins are the active bins
counted daily: warehouse exactly ``'01'`` and level exactly
``'Remove from Grid'`` (a padded ``'01 '`` or another case does not qualify).
The autumn campaign is a set of months of the run year.

Values are quantity times unit cost.  Sums skip NULL terms and are NULL when
no term is present, as SQL sums are.

Plan shape: the eligible bins are a small dimension, semi-joined to the count
lines before de-duplication, so only in-scope lines are shuffled.  Per-date
figures are computed once and re-aggregated for the campaign totals, instead
of scanning the count history once per figure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import (count_if, in_months_of_year, month_start, percent_text, ratio4,
                                  sum_if, truncating_div, working_days_remaining)
from opsreports.functions.exprs import as_date, date_lit
from opsreports.sources import Tables, distinct_rows

AS_OF = dt.date(2023, 12, 15)
CAMPAIGN_MONTHS = (10, 11, 12)
DEADLINE = dt.date(2023, 12, 15)
SCHEDULED_DAYS = 53
DAYS_OFF = 3

ELIGIBLE_WAREHOUSE = "01"
ELIGIBLE_LEVEL = "Remove from Grid"


def eligible_bins(bins: DataFrame, warehouse: str = ELIGIBLE_WAREHOUSE, level: str = ELIGIBLE_LEVEL) -> DataFrame:
    """Bins of exactly this warehouse and level; by default the active bins of the main warehouse."""
    return (bins.where((F.col("warehouse") == warehouse) & (F.col("bin_level") == level))
            .select("bin_code", "zone"))


def clean_counts(counts: DataFrame, *columns: str, where=None, bins: DataFrame | None = None) -> DataFrame:
    """Count lines in scope, one per ``count_id``; limited to ``bins`` when given."""
    if where is not None:
        counts = counts.where(where)
    keep = list(dict.fromkeys(("count_id", "bin_code") + columns))
    counts = counts.select(*keep)
    if bins is not None:
        counts = counts.join(bins.select("bin_code"), "bin_code", "left_semi")
    return distinct_rows(counts, "count_history")


def value(qty: str) -> F.Column:
    return F.col("unit_cost") * F.col(qty)


def stock_valuation() -> list:
    """Quantity and value (unit cost × quantity) of the counted, WMS and ERP stock."""
    out = []
    for name in ("captured", "wms", "erp"):
        out.append(F.sum(f"{name}_qty").alias(f"{name}_qty"))
        out.append(F.sum(value(f"{name}_qty")).alias(f"{name}_value"))
    return out


def campaign_rows(bins: DataFrame, counts: DataFrame, as_of, months, *columns: str,
                  warehouse: str = ELIGIBLE_WAREHOUSE, level: str = ELIGIBLE_LEVEL) -> DataFrame:
    """Eligible-bin count lines in the campaign months of the run year."""
    year = as_date(as_of).year
    return clean_counts(counts, "counted_ts", *columns, where=in_months_of_year("counted_ts", year, months),
                        bins=eligible_bins(bins, warehouse, level))


def daily_figures(rows: DataFrame) -> DataFrame:
    """Per count date: distinct bins, lines, WMS value and counted value."""
    return (rows.withColumn("count_date", F.to_date("counted_ts"))
            .groupBy("count_date")
            .agg(F.count_distinct("bin_code").alias("bins_counted"),
                 F.count(F.lit(1)).alias("count_lines"),
                 F.sum(value("wms_qty")).alias("wms_value"),
                 F.sum(value("captured_qty")).alias("counted_value")))


# ---------------------------------------------------------------- reports


def cycle_count_by_bin(bins: DataFrame, counts: DataFrame, as_of=AS_OF, quarter: int | None = None,
                       warehouse: str = ELIGIBLE_WAREHOUSE, level: str = ELIGIBLE_LEVEL) -> DataFrame:
    """Counted, WMS and ERP quantity and value per eligible bin and count date of the run year.

    An eligible bin without counts that year keeps one row of NULLs, which a
    quarter filter then drops.  Counts are summed per (bin, date) before the
    eligible bins are joined to them.
    """
    year = as_date(as_of).year
    eligible = eligible_bins(bins, warehouse, level)
    rows = clean_counts(counts, "counted_ts", "captured_qty", "wms_qty", "erp_qty", "unit_cost",
                        where=in_months_of_year("counted_ts", year, range(1, 13)), bins=eligible)
    per_day = (rows.withColumn("count_date", F.to_date("counted_ts"))
               .groupBy("bin_code", "count_date").agg(*stock_valuation()))
    out = (eligible.select("bin_code").join(per_day, "bin_code", "left")
           .select("bin_code", "count_date", "captured_qty", "captured_value", "wms_qty", "wms_value",
                   "erp_qty", "erp_value"))
    if quarter is not None:
        out = out.where(F.quarter("count_date") == int(quarter))
    return out


def cycle_count_progress(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS,
                         scheduled_days: int = SCHEDULED_DAYS, warehouse: str = ELIGIBLE_WAREHOUSE,
                         level: str = ELIGIBLE_LEVEL, distinct_bins: bool = False) -> DataFrame:
    """One row of campaign progress.

    ``bins_counted`` adds the daily distinct bin counts, so a recount counts
    again and ``bins_not_counted`` can go negative; with ``distinct_bins`` a bin
    counts on its first date only.  The per-date figures and
    the eligible bins are stacked into one small frame and reduced by a single
    global aggregate; no join is needed to bring the two totals together.
    """
    rows = campaign_rows(bins, counts, as_of, months, "captured_qty", "wms_qty", "unit_cost",
                         warehouse=warehouse, level=level)
    days = daily_figures(rows)
    if distinct_bins:
        first_dates = (rows.groupBy("bin_code").agg(F.to_date(F.min("counted_ts")).alias("count_date"))
                       .groupBy("count_date").agg(F.count(F.lit(1)).alias("bins_counted")))
        days = days.drop("bins_counted").join(first_dates, "count_date", "left")
    stacked = (days.select(F.lit(False).alias("is_bin"), "bins_counted", "wms_value",
                           (F.col("counted_value") - F.col("wms_value")).alias("net"))
               .unionByName(eligible_bins(bins, warehouse, level).select(
                   F.lit(True).alias("is_bin"), F.lit(None).cast("long").alias("bins_counted"),
                   F.lit(None).cast("decimal(38,4)").alias("wms_value"),
                   F.lit(None).cast("decimal(38,4)").alias("net"))))
    totals = stacked.agg(count_if(F.col("is_bin")).alias("total_bins"),
                         F.sum("bins_counted").alias("bins_counted"),
                         F.sum("wms_value").alias("value_counted"),
                         F.sum("net").alias("net_adjustments"))
    return totals.select(F.lit(int(scheduled_days)).cast("int").alias("scheduled_days"), "total_bins",
                         "bins_counted",
                         (F.col("total_bins") - F.col("bins_counted")).alias("bins_not_counted"),
                         F.col("value_counted").cast("decimal(38,4)").alias("value_counted"),
                         F.col("net_adjustments").cast("decimal(38,4)").alias("net_adjustments"))


def cycle_count_variance(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS,
                         deadline=DEADLINE, days_off: int = DAYS_OFF, warehouse: str = ELIGIBLE_WAREHOUSE,
                         level: str = ELIGIBLE_LEVEL) -> DataFrame:
    """Per campaign date: bins, value, net adjustment, variance text, working days left and pace.

    The eligible-bin total is an uncorrelated scalar subquery, evaluated once
    and folded into every row.
    """
    days = daily_figures(campaign_rows(bins, counts, as_of, months, "captured_qty", "wms_qty", "unit_cost",
                                       warehouse=warehouse, level=level))
    total_bins = eligible_bins(bins, warehouse, level).agg(F.count(F.lit(1))).scalar()
    remaining = working_days_remaining(F.col("count_date"), deadline, days_off)
    net = F.col("counted_value") - F.col("wms_value")
    return (days.select("count_date", "bins_counted", total_bins.alias("total_bins"), "wms_value",
                        net.alias("net_adjustment"), remaining.alias("days_remaining"))
            .select("count_date", "bins_counted", "total_bins", "wms_value", "net_adjustment",
                    percent_text(F.col("net_adjustment"), F.col("wms_value")).alias("daily_variance"),
                    "days_remaining",
                    truncating_div(F.col("total_bins") - F.col("bins_counted"),
                                   F.col("days_remaining")).alias("bins_per_day")))


def bin_stock_valuation(counts: DataFrame) -> DataFrame:
    """Lifetime counted, WMS and ERP quantity and value per bin code in the count history."""
    rows = clean_counts(counts, "counted_ts", "captured_qty", "wms_qty", "erp_qty", "unit_cost")
    return (rows.groupBy("bin_code")
            .agg(F.count(F.lit(1)).alias("count_lines"), *stock_valuation(),
                 F.min("counted_ts").alias("first_counted"), F.max("counted_ts").alias("last_counted"))
            .select("bin_code", "count_lines", "captured_qty", "captured_value", "wms_qty", "wms_value",
                    "erp_qty", "erp_value", "first_counted", "last_counted"))


def daily_count_summary(bins: DataFrame, counts: DataFrame) -> DataFrame:
    """Per count date over all years: eligible bins counted, lines, WMS value and net adjustment."""
    rows = clean_counts(counts, "counted_ts", "captured_qty", "wms_qty", "unit_cost",
                        bins=eligible_bins(bins))
    return (daily_figures(rows)
            .select("count_date", "bins_counted", "count_lines", "wms_value", "counted_value",
                    (F.col("counted_value") - F.col("wms_value")).alias("net_adjustment")))


def bins_not_counted(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    """Eligible bins with no count in the campaign months, with their last earlier count."""
    year = as_date(as_of).year
    first_day = dt.date(year, min(int(m) for m in months), 1)
    eligible = eligible_bins(bins)
    in_campaign = counts.where(in_months_of_year("counted_ts", year, months)).select("bin_code")
    before = (counts.where(F.col("counted_ts") < F.lit(f"{first_day} 00:00:00").cast("timestamp_ntz"))
              .groupBy("bin_code").agg(F.max("counted_ts").alias("last_counted")))
    return (eligible.join(in_campaign, "bin_code", "left_anti")
            .join(before, "bin_code", "left")
            .select("bin_code", "zone", "last_counted"))


def bin_recount_frequency(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    """Dates and lines counted per eligible bin during the campaign."""
    rows = campaign_rows(bins, counts, as_of, months).withColumn("count_date", F.to_date("counted_ts"))
    return (rows.groupBy("bin_code")
            .agg(F.count_distinct("count_date").alias("count_days"), F.count(F.lit(1)).alias("count_lines"),
                 F.min("count_date").alias("first_count_date"), F.max("count_date").alias("last_count_date")))


def counter_accuracy(counts: DataFrame) -> DataFrame:
    """Per counter and month: lines, lines disagreeing with the WMS, and the absolute value of the gaps."""
    rows = clean_counts(counts, "counter_login", "counted_ts", "captured_qty", "wms_qty", "unit_cost")
    valued = F.col("unit_cost").isNotNull() & F.col("wms_qty").isNotNull()
    gap = F.abs(F.col("unit_cost") * (F.col("captured_qty") - F.col("wms_qty")))
    return (rows.withColumn("month", month_start("counted_ts"))
            .groupBy("counter_login", "month")
            .agg(F.count(F.lit(1)).alias("count_lines"),
                 count_if(F.col("wms_qty").isNotNull() & (F.col("captured_qty") != F.col("wms_qty")))
                 .alias("mismatched_lines"),
                 F.coalesce(F.sum(F.when(valued, gap)), F.lit(0)).cast("decimal(38,4)").alias("abs_variance_value"))
            .withColumn("mismatch_rate", ratio4(F.col("mismatched_lines"), F.col("count_lines"))))


def wms_erp_mismatch(bins: DataFrame, counts: DataFrame) -> DataFrame:
    """Per warehouse and month: lines where WMS and ERP on-hand disagree, with the value gap."""
    rows = clean_counts(counts, "counted_ts", "wms_qty", "erp_qty", "unit_cost")
    compared = F.col("wms_qty").isNotNull() & F.col("erp_qty").isNotNull()
    gap = F.col("unit_cost") * (F.col("erp_qty") - F.col("wms_qty"))
    return (rows.join(bins.select("bin_code", "warehouse"), "bin_code", "left")
            .withColumn("month", month_start("counted_ts"))
            .groupBy("warehouse", "month")
            .agg(F.count(F.lit(1)).alias("count_lines"),
                 count_if(compared).alias("compared_lines"),
                 count_if(compared & (F.col("wms_qty") != F.col("erp_qty"))).alias("mismatched_lines"),
                 F.coalesce(F.sum(F.when(compared & F.col("unit_cost").isNotNull(), gap)), F.lit(0))
                 .cast("decimal(38,4)").alias("gap_value")))


def zone_net_adjustments(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    """Campaign stock adjustment value per zone of eligible bins, split into gains and losses."""
    rows = campaign_rows(bins, counts, as_of, months, "captured_qty", "wms_qty", "unit_cost")
    adj = F.col("unit_cost") * (F.col("captured_qty") - F.col("wms_qty"))
    zero = F.lit(0).cast("decimal(38,4)")
    return (rows.join(eligible_bins(bins), "bin_code", "inner")
            .withColumn("adj", adj)
            .groupBy("zone")
            .agg(F.coalesce(F.sum(F.when(F.col("adj") > 0, F.col("adj"))), zero).alias("gains"),
                 F.coalesce(F.sum(F.when(F.col("adj") < 0, F.col("adj"))), zero).alias("losses"),
                 count_if(F.col("adj").isNull()).alias("unvalued_lines"))
            .select("zone", F.col("gains").cast("decimal(38,4)").alias("gains"),
                    F.col("losses").cast("decimal(38,4)").alias("losses"),
                    (F.col("gains") + F.col("losses")).cast("decimal(38,4)").alias("net"), "unvalued_lines"))


def campaign_forecast(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS,
                      deadline=DEADLINE, days_off: int = DAYS_OFF, pace_days: int = 5) -> DataFrame:
    """Per campaign date: eligible bins covered so far, bins left, and when the recent pace would finish.

    A bin is covered on the first campaign date it is counted.  The pace is
    the mean number of newly covered bins over the last ``pace_days`` count
    dates; ``days_to_finish`` divides the bins left by it (rounded up).  The
    running figures are windows over one row per count date, a series bounded
    by the calendar, so they need no partitioning key.
    """
    rows = campaign_rows(bins, counts, as_of, months).withColumn("count_date", F.to_date("counted_ts"))
    first = rows.groupBy("bin_code").agg(F.min("count_date").alias("count_date"))
    dates = rows.select("count_date").distinct()
    new = first.groupBy("count_date").agg(F.count(F.lit(1)).alias("new_bins"))
    total_bins = eligible_bins(bins).agg(F.count(F.lit(1))).scalar()
    upto = Window.orderBy("count_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = Window.orderBy("count_date").rowsBetween(-(int(pace_days) - 1), Window.currentRow)
    daily = (dates.join(new, "count_date", "left")
             .select("count_date", F.coalesce("new_bins", F.lit(0)).alias("new_bins"))
             .withColumn("bins_covered", F.sum("new_bins").over(upto))
             .withColumn("pace", F.avg("new_bins").over(recent)))
    left = total_bins - F.col("bins_covered")
    finish = F.when(F.col("pace") > 0, F.ceil(left / F.col("pace")))
    remaining = working_days_remaining(F.col("count_date"), deadline, days_off)
    return daily.select("count_date", "new_bins", "bins_covered", left.alias("bins_left"),
                        F.round(F.col("pace"), 2).cast("decimal(12,2)").alias("recent_pace"),
                        finish.cast("long").alias("days_to_finish"), remaining.alias("days_remaining"),
                        (F.coalesce(finish <= remaining, F.lit(False)) | (left <= 0)).alias("on_track"))


def bin_count_gaps(bins: DataFrame, counts: DataFrame, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    """Per eligible bin counted in the campaign: the longest gap between consecutive count dates.

    ``longest_gap_days`` is the largest number of calendar days between two
    consecutive dates on which the bin was counted (0 for a bin counted on one
    date only); ``days_since_last`` runs from the last count to the run date.
    The window covers one row per (bin, count date), so a bin contributes at
    most one row per campaign day.
    """
    rows = (campaign_rows(bins, counts, as_of, months)
            .select("bin_code", F.to_date("counted_ts").alias("d")).distinct())
    prev = Window.partitionBy("bin_code").orderBy("d")
    gaps = rows.withColumn("gap", F.datediff("d", F.lag("d").over(prev)))
    return (gaps.groupBy("bin_code")
            .agg(F.count(F.lit(1)).alias("count_days"), F.min("d").alias("first_count_date"),
                 F.max("d").alias("last_count_date"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"))
            .withColumn("days_since_last", F.datediff(date_lit(as_of), F.col("last_count_date"))))


# ---------------------------------------------------------------- jobs over a data folder


def cycle_count_by_bin_job(spark: SparkSession, data_dir: str, as_of=AS_OF, quarter: int | None = None,
                           warehouse: str = ELIGIBLE_WAREHOUSE, level: str = ELIGIBLE_LEVEL) -> DataFrame:
    t = Tables(spark, data_dir)
    return cycle_count_by_bin(t.bins, t.count_history, as_of, quarter, warehouse, level)


def cycle_count_progress_job(spark: SparkSession, data_dir: str, as_of=AS_OF, months=CAMPAIGN_MONTHS,
                             scheduled_days: int = SCHEDULED_DAYS, warehouse: str = ELIGIBLE_WAREHOUSE,
                             level: str = ELIGIBLE_LEVEL) -> DataFrame:
    t = Tables(spark, data_dir)
    return cycle_count_progress(t.bins, t.count_history, as_of, months, scheduled_days, warehouse, level)


def cycle_count_variance_job(spark: SparkSession, data_dir: str, as_of=AS_OF, months=CAMPAIGN_MONTHS,
                             deadline=DEADLINE, days_off: int = DAYS_OFF, warehouse: str = ELIGIBLE_WAREHOUSE,
                             level: str = ELIGIBLE_LEVEL) -> DataFrame:
    t = Tables(spark, data_dir)
    return cycle_count_variance(t.bins, t.count_history, as_of, months, deadline, days_off, warehouse, level)


def bin_stock_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bin_stock_valuation(Tables(spark, data_dir).count_history)


def daily_count_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_count_summary(t.bins, t.count_history)


def bins_not_counted_job(spark: SparkSession, data_dir: str, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    t = Tables(spark, data_dir)
    return bins_not_counted(t.bins, t.count_history, as_of, months)


def bin_recount_frequency_job(spark: SparkSession, data_dir: str, as_of=AS_OF,
                              months=CAMPAIGN_MONTHS) -> DataFrame:
    t = Tables(spark, data_dir)
    return bin_recount_frequency(t.bins, t.count_history, as_of, months)


def counter_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return counter_accuracy(Tables(spark, data_dir).count_history)


def wms_erp_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wms_erp_mismatch(t.bins, t.count_history)


def campaign_forecast_job(spark: SparkSession, data_dir: str, as_of=AS_OF, months=CAMPAIGN_MONTHS,
                          deadline=DEADLINE) -> DataFrame:
    t = Tables(spark, data_dir)
    return campaign_forecast(t.bins, t.count_history, as_of, months, deadline)


def bin_count_gaps_job(spark: SparkSession, data_dir: str, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    t = Tables(spark, data_dir)
    return bin_count_gaps(t.bins, t.count_history, as_of, months)


def zone_net_adjustments_job(spark: SparkSession, data_dir: str, as_of=AS_OF, months=CAMPAIGN_MONTHS) -> DataFrame:
    t = Tables(spark, data_dir)
    return zone_net_adjustments(t.bins, t.count_history, as_of, months)
