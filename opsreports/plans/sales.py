"""Sales postings: invoices, credits and return rates by customer, route, vendor and salesperson.

Input is ``sales_moves`` (one posted document line; re-sent lines repeat their
``move_id``) with the lookups ``trade_customers``, ``sales_orders`` and
``stock_master``.  Document type ``I`` is an invoice and ``C`` a credit; other
or NULL types add 0 to both but still form their group.  Stored signs are
kept; return rates use the absolute value of the summed credits.

Plan shape shared by every report: filter and project at the scan (the date
predicates are ranges on the raw timestamp so Parquet can skip row groups),
drop re-sent copies with one shuffle on ``move_id`` (near-unique, so never
skewed by the hot customer), then aggregate with map-side partial sums.
Lookups that do not feed a grouping key (customer names) are joined after the
aggregate, when the rows are fewest.  Lookups that do feed one (route, supplier)
join the de-duplicated lines on their key; adaptive execution broadcasts a
lookup only when its measured size allows and splits skewed join partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import count_if, in_years, month_start, on_dates, ratio4, sum_if
from opsreports.operators.lookups import lookup
from opsreports.sources import Tables, distinct_rows

START = dt.date(2023, 1, 1)
END = dt.date(2023, 12, 31)
YEARS = (2022, 2023)



def is_invoice():
    return F.col("doc_type") == "I"


def is_credit():
    return F.col("doc_type") == "C"


def clean_moves(moves: DataFrame, *columns: str, where=None, unique: bool = False) -> DataFrame:
    """In-scope sales lines, one per ``move_id``, with only ``columns`` kept.

    ``unique`` says ``moves`` already holds one row per ``move_id`` (the
    merged table of :mod:`opsreports.plans.loads`); the de-duplication
    shuffle is then skipped.
    """
    if where is not None:
        moves = moves.where(where)
    keep = list(dict.fromkeys(("move_id",) + columns))
    moves = moves.select(*keep)
    return moves if unique else distinct_rows(moves, "sales_moves")


def document_split(measure: str, invoice_name: str, credit_name: str) -> list:
    """Invoice and credit totals of one measure; other document types add 0."""
    return [sum_if(is_invoice(), measure).alias(invoice_name), sum_if(is_credit(), measure).alias(credit_name)]


def returned_abs(measure: str, name: str):
    """Absolute value of the summed credit ``measure``."""
    return F.abs(sum_if(is_credit(), measure)).alias(name)


def with_route(lines: DataFrame, orders: DataFrame, column: str) -> DataFrame:
    """Attach ``column`` of the sales order; NULL for NULL or unknown orders."""
    return lookup(lines, orders.select("order_id", column), "order_id")


def with_supplier(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach the supplier of the stock code; NULL for NULL or unknown codes."""
    return lookup(lines, stock.select("stock_code", "supplier_id"), "stock_code")


# ---------------------------------------------------------------- reports


def customer_returns(moves: DataFrame, customers: DataFrame, start=START, end=END,
                     salesperson: str | None = None, unique: bool = False) -> DataFrame:
    """Invoiced and credited value per period, customer, day and salesperson.

    ``salesperson`` filters exactly (case and blanks count) unless it is NULL
    or empty, in which case every line is kept.
    """
    cond = on_dates("txn_ts", start, end)
    if salesperson is not None and salesperson != "":
        cond = cond & (F.col("salesperson") == F.lit(salesperson))
    lines = clean_moves(moves, "txn_year", "txn_month", "customer_id", "txn_ts", "salesperson",
                        "doc_type", "invoice_value", where=cond, unique=unique)
    agg = (lines.withColumn("txn_date", F.to_date("txn_ts"))
           .groupBy("txn_year", "txn_month", "customer_id", "txn_date", "salesperson")
           .agg(*document_split("invoice_value", "invoices", "credits")))
    names = customers.select("customer_id", "name")
    return (agg.join(names, "customer_id", "left")
            .select("txn_year", "txn_month", "customer_id", "name", "txn_date", "salesperson",
                    "invoices", "credits"))


def route_returns(moves: DataFrame, orders: DataFrame, start=START, end=END, unique: bool = False) -> DataFrame:
    """Invoiced and credited value per period, route text and posting time."""
    lines = clean_moves(moves, "txn_year", "txn_month", "txn_ts", "order_id", "doc_type",
                        "invoice_value", where=on_dates("txn_ts", start, end), unique=unique)
    return (with_route(lines, orders, "route_text")
            .groupBy("txn_year", "txn_month", "route_text", "txn_ts")
            .agg(*document_split("invoice_value", "invoices", "credits"))
            .select("txn_year", "txn_month", "route_text", "txn_ts",
                    F.to_date("txn_ts").alias("txn_date"), "invoices", "credits"))


def vendor_returns(moves: DataFrame, stock: DataFrame, start=START, end=END, unique: bool = False) -> DataFrame:
    """Units and value sold and returned per supplier and day.

    Lines are first summed per (stock code, day), which shrinks the join
    input by the number of lines per code and day, then re-summed per
    supplier.  Decimal sums are exact, so the two steps equal one.
    """
    lines = clean_moves(moves, "stock_code", "txn_ts", "doc_type", "invoice_qty", "invoice_value",
                        where=on_dates("txn_ts", start, end), unique=unique)
    per_code = (lines.withColumn("txn_date", F.to_date("txn_ts"))
                .groupBy("stock_code", "txn_date")
                .agg(sum_if(is_invoice(), "invoice_qty").alias("units_sold"),
                     sum_if(is_invoice(), "invoice_value").alias("gross_sales"),
                     sum_if(is_credit(), "invoice_qty").alias("units_returned"),
                     sum_if(is_credit(), "invoice_value").alias("total_returned")))
    return (with_supplier(per_code, stock)
            .groupBy("supplier_id", "txn_date")
            .agg(F.sum("units_sold").cast("decimal(22,2)").alias("units_sold"),
                 F.sum("gross_sales").cast("decimal(28,2)").alias("gross_sales"),
                 F.sum("units_returned").cast("decimal(22,2)").alias("units_returned"),
                 F.sum("total_returned").cast("decimal(28,2)").alias("total_returned")))


def daily_route_sales(moves: DataFrame, orders: DataFrame, years=YEARS, unique: bool = False) -> DataFrame:
    """Net, gross, cost and returns per route code and posting time in the chosen calendar years."""
    lines = clean_moves(moves, "txn_ts", "order_id", "doc_type", "invoice_value", "cost_value",
                        where=in_years("txn_ts", years), unique=unique)
    return (with_route(lines, orders, "route_code")
            .groupBy("route_code", "txn_ts")
            .agg(F.sum("invoice_value").alias("net_sales"),
                 sum_if(is_invoice(), "invoice_value").alias("gross_sales"),
                 F.sum("cost_value").alias("cost"),
                 sum_if(is_credit(), "invoice_value").alias("returns"))
            .select("route_code", "txn_ts", F.to_date("txn_ts").alias("txn_date"), "net_sales",
                    "gross_sales", "cost", "returns"))


def return_rate_by_customer(moves: DataFrame, customers: DataFrame, start=START, end=END,
                            unique: bool = False) -> DataFrame:
    """Share of invoiced value each customer returned over the date range."""
    lines = clean_moves(moves, "customer_id", "doc_type", "invoice_value",
                        where=on_dates("txn_ts", start, end), unique=unique)
    agg = (lines.groupBy("customer_id")
           .agg(sum_if(is_invoice(), "invoice_value").alias("invoiced"),
                returned_abs("invoice_value", "returned")))
    return (agg.join(customers.select("customer_id", "name"), "customer_id", "left")
            .select("customer_id", "name", "invoiced", "returned",
                    ratio4(F.col("returned"), F.col("invoiced")).alias("return_rate")))


def return_rate_by_route(moves: DataFrame, orders: DataFrame, start=START, end=END,
                         unique: bool = False) -> DataFrame:
    """Share of invoiced value returned per delivery route code."""
    lines = clean_moves(moves, "order_id", "doc_type", "invoice_value",
                        where=on_dates("txn_ts", start, end), unique=unique)
    return (with_route(lines, orders, "route_code")
            .groupBy("route_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum_if(is_invoice(), "invoice_value").alias("invoiced"),
                 returned_abs("invoice_value", "returned"))
            .select("route_code", "lines", "invoiced", "returned",
                    ratio4(F.col("returned"), F.col("invoiced")).alias("return_rate")))


def return_rate_by_vendor(moves: DataFrame, stock: DataFrame, start=START, end=END,
                          unique: bool = False) -> DataFrame:
    """Share of sold value returned per supplier, summed per stock code before the lookup."""
    lines = clean_moves(moves, "stock_code", "doc_type", "invoice_qty", "invoice_value",
                        where=on_dates("txn_ts", start, end), unique=unique)
    per_code = (lines.groupBy("stock_code")
                .agg(sum_if(is_invoice(), "invoice_value").alias("gross_sales"),
                     sum_if(is_credit(), "invoice_value").alias("credit_value"),
                     sum_if(is_credit(), "invoice_qty").alias("credit_qty")))
    return (with_supplier(per_code, stock)
            .groupBy("supplier_id")
            .agg(F.sum("gross_sales").cast("decimal(28,2)").alias("gross_sales"),
                 F.abs(F.sum("credit_value")).cast("decimal(28,2)").alias("returned"),
                 F.abs(F.sum("credit_qty")).cast("decimal(22,2)").alias("units_returned"))
            .select("supplier_id", "gross_sales", "returned", "units_returned",
                    ratio4(F.col("returned"), F.col("gross_sales")).alias("return_rate")))


def top_returning_customers(moves: DataFrame, customers: DataFrame, start=START, end=END,
                            k: int = 20, unique: bool = False) -> DataFrame:
    """The ``k`` customers that returned the most value, ties to the smaller id.

    The ranking is a distributed top-k (each task keeps its best ``k``); only
    those ``k`` rows meet in one place to be numbered.
    """
    lines = clean_moves(moves, "customer_id", "doc_type", "invoice_value",
                        where=on_dates("txn_ts", start, end) & F.col("customer_id").isNotNull(), unique=unique)
    agg = (lines.groupBy("customer_id")
           .agg(sum_if(is_invoice(), "invoice_value").alias("invoiced"),
                returned_abs("invoice_value", "returned")))
    top = agg.orderBy(F.col("returned").desc(), F.col("customer_id").asc()).limit(int(k))
    order = Window.orderBy(F.col("returned").desc(), F.col("customer_id").asc())
    return (top.join(customers.select("customer_id", "name"), "customer_id", "left")
            .select(F.row_number().over(order).alias("place"), "customer_id", "name", "invoiced",
                    "returned", ratio4(F.col("returned"), F.col("invoiced")).alias("return_rate")))


def salesperson_returns(moves: DataFrame, start=START, end=END, unique: bool = False) -> DataFrame:
    """Invoiced, returned, return rate and customers served per salesperson as stored."""
    lines = clean_moves(moves, "salesperson", "customer_id", "doc_type", "invoice_value",
                        where=on_dates("txn_ts", start, end), unique=unique)
    return (lines.groupBy("salesperson")
            .agg(sum_if(is_invoice(), "invoice_value").alias("invoiced"),
                 returned_abs("invoice_value", "returned"),
                 F.count_distinct("customer_id").alias("customers"))
            .select("salesperson", "invoiced", "returned",
                    ratio4(F.col("returned"), F.col("invoiced")).alias("return_rate"), "customers"))


def stock_code_returns(moves: DataFrame, unique: bool = False) -> DataFrame:
    """Units sold and returned per stock code and calendar month over all lines."""
    lines = clean_moves(moves, "stock_code", "txn_ts", "doc_type", "invoice_qty", unique=unique)
    return (lines.withColumn("month", month_start("txn_ts"))
            .groupBy("stock_code", "month")
            .agg(sum_if(is_invoice(), "invoice_qty").alias("units_sold"),
                 returned_abs("invoice_qty", "units_returned"))
            .select("stock_code", "month", "units_sold", "units_returned",
                    ratio4(F.col("units_returned"), F.col("units_sold")).alias("unit_return_rate")))


def route_monthly_margin(moves: DataFrame, orders: DataFrame, unique: bool = False) -> DataFrame:
    """Net sales, cost and gross margin per route code and calendar month."""
    lines = clean_moves(moves, "txn_ts", "order_id", "invoice_value", "cost_value", unique=unique)
    return (with_route(lines, orders, "route_code")
            .withColumn("month", month_start("txn_ts"))
            .groupBy("route_code", "month")
            .agg(F.sum("invoice_value").alias("net_sales"),
                 F.coalesce(F.sum("cost_value"), F.lit(0).cast("decimal(28,2)")).alias("cost"),
                 count_if(F.col("cost_value").isNull()).alias("costless_lines"))
            .withColumn("margin", F.col("net_sales") - F.col("cost"))
            .select("route_code", "month", "net_sales", "cost", "margin",
                    ratio4(F.col("margin"), F.col("net_sales")).alias("margin_pct"), "costless_lines"))


def customer_monthly_return_trend(moves: DataFrame, unique: bool = False) -> DataFrame:
    """Per customer and posting period: invoiced, returned, rate and change from the previous period.

    The window runs over one row per (customer, period) after aggregation, so
    even the largest customer contributes only as many rows as it has periods.
    """
    lines = clean_moves(moves, "customer_id", "txn_year", "txn_month", "doc_type", "invoice_value",
                        where=F.col("customer_id").isNotNull(), unique=unique)
    agg = (lines.groupBy("customer_id", "txn_year", "txn_month")
           .agg(sum_if(is_invoice(), "invoice_value").alias("invoiced"),
                returned_abs("invoice_value", "returned"))
           .withColumn("return_rate", ratio4(F.col("returned"), F.col("invoiced"))))
    prev = Window.partitionBy("customer_id").orderBy("txn_year", "txn_month")
    return agg.select("customer_id", "txn_year", "txn_month", "invoiced", "returned", "return_rate",
                      (F.col("return_rate") - F.lag("return_rate").over(prev)).alias("rate_change"))


def approx_route_customers(moves: DataFrame, orders: DataFrame, rsd: float = 0.01, unique: bool = False) -> DataFrame:
    """Lines and approximate distinct customers per route code and month (HyperLogLog++)."""
    lines = clean_moves(moves, "txn_ts", "order_id", "customer_id", unique=unique)
    return (with_route(lines, orders, "route_code")
            .withColumn("month", month_start("txn_ts"))
            .groupBy("route_code", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers")))


def route_return_hotspots(moves: DataFrame, orders: DataFrame, weeks_back: int = 4,
                          unique: bool = False) -> DataFrame:
    """Per route code and week: invoiced and returned value, return share, and a flag for unusual weeks.

    A week (starting Monday) is flagged when its return share exceeds the
    mean share of the route's previous ``weeks_back`` weeks with sales.  The
    window runs over one row per route and week, so even the busiest route
    contributes only as many rows as it has weeks.
    """
    lines = clean_moves(moves, "txn_ts", "order_id", "doc_type", "invoice_value", unique=unique)
    weekly = (with_route(lines, orders, "route_code")
              .groupBy("route_code", F.next_day(F.date_sub(F.to_date("txn_ts"), 7), "Mon").alias("week"))
              .agg(sum_if(is_invoice(), "invoice_value").alias("invoiced"),
                   returned_abs("invoice_value", "returned"))
              .withColumn("return_share", ratio4(F.col("returned"), F.col("invoiced"))))
    before = Window.partitionBy("route_code").orderBy("week").rowsBetween(-int(weeks_back), -1)
    trailing = F.avg("return_share").over(before)
    return weekly.select("route_code", "week", "invoiced", "returned", "return_share",
                         F.round(trailing, 4).cast("decimal(18,4)").alias("trailing_share"),
                         F.coalesce(F.col("return_share") > trailing, F.lit(False)).alias("hotspot"))


# ---------------------------------------------------------------- jobs over a data folder
#
# Every job reads the raw ``sales_moves`` feed of ``data_dir`` and drops re-sent
# copies itself.  With ``clean_table`` (the merged table kept by
# :func:`opsreports.plans.loads.upsert_sales_moves`) it reads that instead and
# skips the de-duplication shuffle, the largest one of every sales report.


def moves_of(t: Tables, clean_table: str | None) -> tuple[DataFrame, bool]:
    """The sales lines to report on and whether they are already one per ``move_id``."""
    if clean_table is None:
        return t.sales_moves, False
    from opsreports.plans.loads import read_clean_sales_moves
    return read_clean_sales_moves(t.spark, clean_table), True


def customer_returns_job(spark: SparkSession, data_dir: str, start=START, end=END,
                         salesperson: str | None = None, clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return customer_returns(moves, t.trade_customers, start, end, salesperson, unique=unique)


def route_returns_job(spark: SparkSession, data_dir: str, start=START, end=END,
                      clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return route_returns(moves, t.sales_orders, start, end, unique=unique)


def vendor_returns_job(spark: SparkSession, data_dir: str, start=START, end=END,
                       clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return vendor_returns(moves, t.stock_master, start, end, unique=unique)


def daily_route_sales_job(spark: SparkSession, data_dir: str, years=YEARS,
                          clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return daily_route_sales(moves, t.sales_orders, years, unique=unique)


def return_rate_by_customer_job(spark: SparkSession, data_dir: str, start=START, end=END,
                                clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return return_rate_by_customer(moves, t.trade_customers, start, end, unique=unique)


def return_rate_by_route_job(spark: SparkSession, data_dir: str, start=START, end=END,
                             clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return return_rate_by_route(moves, t.sales_orders, start, end, unique=unique)


def return_rate_by_vendor_job(spark: SparkSession, data_dir: str, start=START, end=END,
                              clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return return_rate_by_vendor(moves, t.stock_master, start, end, unique=unique)


def top_returning_customers_job(spark: SparkSession, data_dir: str, start=START, end=END, k: int = 20,
                                clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return top_returning_customers(moves, t.trade_customers, start, end, k, unique=unique)


def salesperson_returns_job(spark: SparkSession, data_dir: str, start=START, end=END,
                            clean_table: str | None = None) -> DataFrame:
    moves, unique = moves_of(Tables(spark, data_dir), clean_table)
    return salesperson_returns(moves, start, end, unique=unique)


def stock_code_returns_job(spark: SparkSession, data_dir: str, clean_table: str | None = None) -> DataFrame:
    moves, unique = moves_of(Tables(spark, data_dir), clean_table)
    return stock_code_returns(moves, unique=unique)


def route_monthly_margin_job(spark: SparkSession, data_dir: str, clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return route_monthly_margin(moves, t.sales_orders, unique=unique)


def customer_monthly_return_trend_job(spark: SparkSession, data_dir: str,
                                      clean_table: str | None = None) -> DataFrame:
    moves, unique = moves_of(Tables(spark, data_dir), clean_table)
    return customer_monthly_return_trend(moves, unique=unique)


def route_return_hotspots_job(spark: SparkSession, data_dir: str, weeks_back: int = 4,
                              clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return route_return_hotspots(moves, t.sales_orders, weeks_back, unique=unique)


def approx_route_customers_job(spark: SparkSession, data_dir: str, clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return approx_route_customers(moves, t.sales_orders, unique=unique)
