"""Attempts without a time, sums of any size, stored tables without rows, and where tables may be stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsreports import session
from opsreports.functions import percent_text, ratio4
from opsreports.plans import loads, scorecard
from opsreports.sources import full_refresh, replace_period


def test_attempts_without_a_time_share_a_bucket(spark):
    rows = [(i, "a1", "login", None) for i in range(7)] + [(20 + i, "a2", "other", None) for i in range(5)]
    attempts = spark.createDataFrame(rows, "attempt_id long, agent string, agent_login string, order_ts timestamp_ntz")
    got = {r.agent_login: r.attempts_above_velocity for r in scorecard.velocity_by_login(attempts).collect()}
    assert got == {"login": 1, "other": 0}


def test_ratios_are_exact_for_very_large_sums(spark):
    big = Decimal("12345678901234567890123456.78")
    rows = [(big, big), (big, -2 * big), (Decimal("1.00"), Decimal("20000.00")), (Decimal("-1.00"), Decimal("20000.00")),
            (Decimal("1000000000000000000.05"), Decimal("3.00") * 10**18), (big, Decimal("0.00")), (None, big)]
    df = spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)")
    assert [r[0] for r in df.select(ratio4(F.col("n"), F.col("d"))).collect()] == [
        Decimal("1.0000"), Decimal("-0.5000"), Decimal("0.0001"), Decimal("-0.0001"), Decimal("0.3333"), None, None]
    wide = df.select(F.col("n").cast("decimal(38,4)").alias("n"), F.col("d").cast("decimal(38,4)").alias("d"))
    assert [r[0] for r in wide.select(percent_text(F.col("n"), F.col("d"))).collect()] == [
        "100.00%", "-50.00%", "0.01%", "-0.01%", "33.33%", None, None]


def test_an_empty_first_period_and_file_uris_are_stored(spark, scratch, table):
    empty = spark.createDataFrame([], "agent string, n long")
    day = {"period_start": dt.date(2024, 1, 1)}
    assert replace_period(empty, table, day).count() == 0
    assert replace_period(spark.createDataFrame([("a", 1)], empty.schema), table, day).count() == 1
    assert replace_period(empty, table, day).count() == 0
    assert full_refresh(empty, f"file://{scratch}/whole").count() == 0


def test_zip_codes_end_after_five_digits(spark, sf0001):
    out = loads.set_lines_validated_load_job(spark, sf0001)
    assert dict(out.dtypes)["set_id"] == "bigint"
    zips = spark.createDataFrame([("73301\n",), ("73301",)], "zip string")
    assert [r[0] for r in zips.select(F.col("zip").rlike(r"^[0-9]{5}\z")).collect()] == [False, True]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(Session())
