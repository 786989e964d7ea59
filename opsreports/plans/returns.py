"""Returned goods traced to their sales, and the totals a sales dashboard reads."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.functions import count_if, month_start, sum_if
from opsreports.operators.lookups import lookup
from opsreports.plans.sales import clean_moves, is_credit, is_invoice, moves_of
from opsreports.sources import Tables, full_refresh, new_folder


def credits_matched_to_sales(moves: DataFrame, unique: bool = False) -> DataFrame:
    """Every credited line with the latest sale of the same product to the same customer before it.

    The sale is the invoice line with the latest time not after the credit's, on ties
    the highest ``move_id``; one sale may serve several credits.  Without one the
    sale's columns are NULL, as they are for a credit without customer or product.

    Sales and credits are put in order of time within each customer, product and month.
    A credit that finds no sale in its own month takes the last one of an earlier
    month, from a table with one row per month.  So even a customer and product with
    very many lines are spread over as many tasks as they have months, and no line is
    compared with more than one other.
    """
    key = ["customer_id", "stock_code"]
    lines = clean_moves(moves, *key, "txn_ts", "doc_type", "invoice_value", where=is_invoice() | is_credit(), unique=unique)
    complete = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
    keyed = lines.where(complete).withColumn("month", month_start("txn_ts")).withColumn(
        "sale", F.when(is_invoice(), F.struct("txn_ts", "move_id", "invoice_value")))
    so_far = (Window.partitionBy(*key, "month").orderBy("txn_ts", is_credit(), "move_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (keyed.groupBy(*key, "month").agg(F.max("sale").alias("sale"))
               .select(*key, "month", F.last("sale", ignorenulls=True).over(before).alias("earlier")))
    matched = (keyed.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far)).where(is_credit())
               .join(earlier, [*key, "month"], "left").withColumn("sale", F.coalesce("sale", "earlier")))
    credits = matched.select("move_id", *key, "txn_ts", "invoice_value", "sale").unionByName(
        lines.where(is_credit() & ~complete).select("move_id", *key, "txn_ts", "invoice_value"), allowMissingColumns=True)
    return credits.select("move_id", *key, F.col("invoice_value").alias("credit_value"),
                          F.col("sale.move_id").alias("sale_move_id"), F.col("sale.invoice_value").alias("sale_value"),
                          F.datediff(F.to_date("txn_ts"), F.to_date("sale.txn_ts")).alias("days_to_return"))


LEVELS = {"month": "all_months", "route_code": "all_routes", "product_class": "all_classes"}
LINES_PER_TASK = 250_000


def sales_dashboard_totals(moves: DataFrame, orders: DataFrame, stock: DataFrame, unique: bool = False) -> DataFrame:
    """Sales, cost, returns and customers per month, route and product class, with every subtotal and the grand total.

    In a subtotal the columns left out are NULL and their flag is true; a NULL with a
    false flag is a value of its own.

    Money is summed and customers are counted in the finest level first; only its rows,
    which no longer name customers, are added up to the eight levels.  So that this gives
    each level's customers, a customer counts for a level only in the first of its own rows there.

    The number of tasks follows the number of lines, so that a task's memory does not grow with it.
    """
    tasks = max(moves.sparkSession.sparkContext.defaultParallelism, math.ceil(moves.count() / LINES_PER_TASK))
    columns = ["txn_ts", "order_id", "stock_code", "customer_id", "doc_type", "invoice_value", "cost_value"]
    lines = clean_moves(moves.select("move_id", *columns).repartition(tasks, "move_id"), *columns, unique=unique)
    lines = lookup(lines, orders.select("order_id", "route_code"), "order_id", tasks=tasks)
    lines = lookup(lines, stock.select("stock_code", "product_class"), "stock_code")
    lines = lines.withColumn("month", month_start("txn_ts"))
    money = ["net_sales", "gross_sales", "returns", "cost"]
    sums = lines.groupBy(*LEVELS).agg(
        F.sum("invoice_value").alias("net_sales"), sum_if(is_invoice(), "invoice_value").alias("gross_sales"),
        sum_if(is_credit(), "invoice_value").alias("returns"), F.sum("cost_value").alias("cost"))
    served, firsts = _note_first_of_customer(
        lines.select(*LEVELS, "customer_id").distinct().repartition(tasks, "customer_id"), list(LEVELS))
    served = served.groupBy(*LEVELS).agg(
        *[count_if(F.col("customer_id").isNotNull() & F.col(first)).alias(first) for first in firsts.values()])
    finest = sums.unionByName(served, allowMissingColumns=True)
    return (finest.cube(*LEVELS).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in LEVELS.items()],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in money],
        F.coalesce(*[F.when(F.grouping_id() == level, F.sum(first)) for level, first in firsts.items()], F.lit(0)).alias("customers"))
        .select(*LEVELS, *LEVELS.values(), *money, "customers"))


def _note_first_of_customer(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[int, str]]:
    """``rows`` with a flag per level: is this the customer's first row with its values in the columns the level keeps?

    Also returns the names of the flags by the level's grouping id.  No customer may have
    two rows that are equal in all three ``columns``.  A customer's rows are put in three
    orders, each of which serves the levels that keep the columns it begins with.
    """
    rows, firsts = rows.withColumn("first_0", F.lit(True)), {0: "first_0"}
    for i in range(len(columns)):
        order, flags = columns[i:] + columns[:i], {}
        in_order = Window.partitionBy("customer_id").orderBy(*order)
        first = F.lag("customer_id").over(in_order).isNull()
        for n, column in enumerate(order):
            level = sum(2 ** (len(columns) - 1 - columns.index(c)) for c in order[n:])
            if level not in firsts:
                firsts[level] = f"first_{level}"
                flags[firsts[level]] = first
            first = first | ~F.lag(column).over(in_order).eqNullSafe(F.col(column))
        rows = rows.withColumns(flags)
    return rows, firsts


def goods_returned_together(moves: DataFrame, min_share: float = 0.001, min_baskets: int = 3, unique: bool = False) -> DataFrame:
    """Sets of two or more stock codes that often come back from the same order.

    A basket holds the different codes credited on one order.  ``baskets`` is how many
    hold the whole set: at least ``min_baskets`` and ``min_share`` of all.  ``lift`` says
    how much more often the codes come back together than they would by chance.

    FP-growth finds the sets: it deals the baskets to groups of codes and counts within
    each, so no pairs of codes that are rare together are ever listed.
    """
    lines = clean_moves(moves, "order_id", "stock_code", unique=unique,
                        where=is_credit() & F.col("order_id").isNotNull() & F.col("stock_code").isNotNull())
    baskets = full_refresh(lines.groupBy("order_id").agg(F.collect_set("stock_code").alias("items")).select("items"),
                           new_folder(moves.sparkSession, "return_baskets"))
    total = baskets.count()
    least = max(min_baskets, math.ceil(Fraction(str(min_share)) * total))
    # The share is half a basket short, so that rounding can't ask for one basket more.
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, least))).fit(baskets).freqItemsets
    sets = full_refresh(sets.select(F.sort_array("items").alias("stock_codes"), F.col("freq").alias("baskets")),
                        new_folder(moves.sparkSession, "returned_sets"))
    single = sets.where(F.size("stock_codes") == 1).select(F.col("stock_codes")[0].alias("code"), F.col("baskets").alias("alone"))
    return (sets.where(F.size("stock_codes") > 1).withColumn("code", F.explode("stock_codes")).join(single, "code")
            .groupBy("stock_codes", "baskets").agg(F.product(F.col("alone") / total).alias("chance"))
            .select("stock_codes", "baskets", (F.col("baskets") / total / F.col("chance")).alias("lift")))


# ---------------------------------------------------------------- jobs over a data folder


def credits_matched_to_sales_job(spark: SparkSession, data_dir: str, clean_table: str | None = None) -> DataFrame:
    moves, unique = moves_of(Tables(spark, data_dir), clean_table)
    return credits_matched_to_sales(moves, unique=unique)


def sales_dashboard_totals_job(spark: SparkSession, data_dir: str, clean_table: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    moves, unique = moves_of(t, clean_table)
    return sales_dashboard_totals(moves, t.sales_orders, t.stock_master, unique=unique)


def goods_returned_together_job(spark: SparkSession, data_dir: str, clean_table: str | None = None) -> DataFrame:
    moves, unique = moves_of(Tables(spark, data_dir), clean_table)
    return goods_returned_together(moves, unique=unique)
