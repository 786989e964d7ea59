"""Hand-worked cases for the sales and warehouse reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from opsreports.functions import working_days_remaining
from opsreports.plans import sales, warehouse
from tests.frames import frame

D = dt.date


def _moves(spark):
    base = {"txn_year": 2023, "txn_month": 5, "txn_ts": "2023-05-02 00:00:00", "salesperson": "SP01",
            "order_id": 1, "stock_code": "A", "invoice_qty": 1}
    rows = [dict(base, move_id=1, customer_id=10, doc_type="I", invoice_value=200),
            dict(base, move_id=2, customer_id=10, doc_type="I", invoice_value=100),
            dict(base, move_id=3, customer_id=10, doc_type="C", invoice_value=-30),
            dict(base, move_id=3, customer_id=10, doc_type="C", invoice_value=-30),  # a re-sent copy
            dict(base, move_id=4, customer_id=10, doc_type="D", invoice_value=5),
            dict(base, move_id=5, customer_id=20, doc_type="C", invoice_value=-7),
            dict(base, move_id=6, customer_id=99, doc_type="I", invoice_value=50, salesperson=None)]
    return frame(spark, "sales_moves", rows)


def test_invoices_credits_and_rates(spark):
    moves = _moves(spark)
    customers = frame(spark, "trade_customers", [{"customer_id": 10, "name": "Deli "}, {"customer_id": 20, "name": "Cafe"}])
    cr = {r.customer_id: r for r in sales.customer_returns(moves, customers).collect()}
    assert cr[10].invoices == Decimal("300.00") and cr[10].credits == Decimal("-30.00") and cr[10].name == "Deli "
    assert cr[99].name is None
    rates = {r.customer_id: r for r in sales.return_rate_by_customer(moves, customers).collect()}
    assert rates[10].return_rate == Decimal("0.1000")
    assert rates[20].invoiced == Decimal("0.00") and rates[20].return_rate is None
    orders = frame(spark, "sales_orders", [{"order_id": 1, "order_date": "2023-05-01", "route_code": "R01"}])
    net = sales.daily_route_sales(moves, orders, years=(2023,)).agg(F.sum("net_sales")).first()[0]
    assert net == Decimal("318.00")  # 200 + 100 - 30 + 5 - 7 + 50


def test_empty_or_null_salesperson_keeps_every_line(spark):
    moves = _moves(spark)
    customers = frame(spark, "trade_customers", [])
    everyone = sorted(map(tuple, sales.customer_returns(moves, customers, salesperson=None).collect()))
    assert everyone == sorted(map(tuple, sales.customer_returns(moves, customers, salesperson="").collect()))
    only = sales.customer_returns(moves, customers, salesperson="SP01").collect()
    assert {r.customer_id for r in only} == {10, 20}


def _warehouse(spark):
    bins = frame(spark, "bins", [{"bin_code": b, "warehouse": "01", "bin_level": "Remove from Grid", "zone": "Z"}
                                 for b in ("1", "2", "3")]
                 + [{"bin_code": "4", "warehouse": "01 ", "bin_level": "Remove from Grid"},
                    {"bin_code": "5", "warehouse": "01", "bin_level": "remove from grid"}])
    rows = [(1, "2023-12-11 09:00:00", "1", 2, 9, 10), (2, "2023-12-11 10:00:00", "2", 5, 4, 4),
            (3, "2023-12-12 09:00:00", "1", 2, 12, 10), (4, "2023-12-12 09:00:00", "4", 2, 1, 10)]
    counts = frame(spark, "count_history", [
        {"count_id": i, "counted_ts": ts, "bin_code": b, "unit_cost": c, "captured_qty": q, "wms_qty": w, "erp_qty": w}
        for i, ts, b, c, q, w in rows])
    return bins, counts


def test_cycle_count_reports(spark):
    bins, counts = _warehouse(spark)
    as_of = D(2023, 12, 15)
    by_bin = warehouse.cycle_count_by_bin(bins, counts, as_of).collect()
    assert len(by_bin) == 4 and [r for r in by_bin if r.bin_code == "3"][0].count_date is None
    assert len(warehouse.cycle_count_by_bin(bins, counts, as_of, quarter=4).collect()) == 3
    p = warehouse.cycle_count_progress(bins, counts, as_of).first()
    assert (p.scheduled_days, p.total_bins, p.bins_counted, p.bins_not_counted) == (53, 3, 3, 0)
    assert p.value_counted == Decimal("60") and p.net_adjustments == Decimal("2")
    v = {r.count_date: r for r in warehouse.cycle_count_variance(bins, counts, as_of, deadline=as_of).collect()}
    a, b = v[D(2023, 12, 11)], v[D(2023, 12, 12)]
    assert (a.bins_counted, a.wms_value, a.net_adjustment, a.daily_variance, a.days_remaining, a.bins_per_day) == \
        (2, Decimal("40"), Decimal("-2"), "-5.00%", 2, 0)
    assert (b.bins_counted, b.wms_value, b.net_adjustment, b.daily_variance, b.days_remaining, b.bins_per_day) == \
        (1, Decimal("20"), Decimal("4"), "20.00%", 1, 2)


def test_cycle_counts_of_another_warehouse_and_level(spark):
    bins = frame(spark, "bins", [{"bin_code": b, "warehouse": w, "bin_level": x} for b, w, x in [
        ("1", "01", "Remove from Grid"), ("2", "02", "Remove from Grid"), ("3", "02", "Pick"), ("4", "02", "Pick")]])
    counts = frame(spark, "count_history", [
        {"count_id": i, "counted_ts": "2023-12-11 08:00:00", "bin_code": b, "unit_cost": 1, "captured_qty": i, "wms_qty": 1}
        for i, b in enumerate("1234", 1)])
    other = {"warehouse": "02", "level": "Pick"}
    assert {r.bin_code for r in warehouse.cycle_count_by_bin(bins, counts, **other).collect()} == {"3", "4"}
    p = warehouse.cycle_count_progress(bins, counts, **other).first()
    assert (p.total_bins, p.bins_counted, p.value_counted, p.net_adjustments) == (2, 2, 2, 5)
    v = warehouse.cycle_count_variance(bins, counts, **other).first()
    assert (v.bins_counted, v.total_bins, v.net_adjustment) == (2, 2, 5)
    assert warehouse.cycle_count_progress(bins, counts).first().total_bins == 1


def test_no_campaign_rows_give_nulls(spark):
    bins, _ = _warehouse(spark)
    p = warehouse.cycle_count_progress(bins, frame(spark, "count_history", []), D(2023, 12, 15)).first()
    assert p.total_bins == 3 and p.bins_counted is None and p.bins_not_counted is None
    assert p.value_counted is None and p.net_adjustments is None


def test_working_days_remaining(spark):
    expected = {D(2023, 10, 2): 52, D(2023, 12, 8): 3, D(2023, 12, 9): 1, D(2023, 12, 10): 2, D(2023, 12, 11): 2,
                D(2023, 12, 13): 0, D(2023, 12, 15): -2, D(2023, 12, 18): -3}
    df = spark.createDataFrame([(d,) for d in expected], "d date")
    got = {r.d: r.n for r in df.select("d", working_days_remaining(F.col("d"), D(2023, 12, 15), 3).alias("n")).collect()}
    assert got == expected


def test_zero_divisors_give_null(spark):
    bins, _ = _warehouse(spark)
    counts = frame(spark, "count_history", [
        {"count_id": 1, "counted_ts": "2023-12-13 08:00:00", "bin_code": "1", "unit_cost": 0, "captured_qty": 3,
         "wms_qty": 4}])
    r = warehouse.cycle_count_variance(bins, counts, D(2023, 12, 15), deadline=D(2023, 12, 15)).first()
    assert r.days_remaining == 0 and r.bins_per_day is None and r.daily_variance is None


def test_campaign_forecast_and_count_gaps(spark):
    bins, counts = _warehouse(spark)
    as_of = D(2023, 12, 15)
    f = {r.count_date: r for r in warehouse.campaign_forecast(bins, counts, as_of, deadline=as_of).collect()}
    a, b = f[D(2023, 12, 11)], f[D(2023, 12, 12)]
    assert (a.new_bins, a.bins_covered, a.bins_left, a.recent_pace, a.days_to_finish, a.days_remaining, a.on_track) \
        == (2, 2, 1, Decimal("2.00"), 1, 2, True)
    assert (b.new_bins, b.bins_covered, b.bins_left, b.recent_pace, b.days_to_finish, b.days_remaining, b.on_track) \
        == (0, 2, 1, Decimal("1.00"), 1, 1, True)
    gaps = {r.bin_code: (r.count_days, r.longest_gap_days, r.days_since_last)
            for r in warehouse.bin_count_gaps(bins, counts, as_of).collect()}
    assert gaps == {"1": (2, 1, 3), "2": (1, 0, 4)}
