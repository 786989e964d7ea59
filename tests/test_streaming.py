"""Streaming boards: files arriving in batches, copies across batches, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
import uuid
from importlib import resources

import pyarrow.parquet as pq
import pytest

from opsreports.streaming import jobs
from tests.frames import frame
from tests.oracle import differences, duckdb_rows

SQL_DIR = resources.files("opsreports.plans") / "sql"


def _split(src_dir: str, dst_dir: str, table: str, parts: int, statics: list[str]) -> list[str]:
    """Write ``table`` as ``parts`` files in arrival order under ``dst_dir``; copy the lookups beside it."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in statics:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    staged = os.path.join(dst_dir, "_staged")
    os.makedirs(staged, exist_ok=True)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:04d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    os.makedirs(os.path.join(dst_dir, f"{table}.parquet"), exist_ok=True)
    return files


def _arrive(files: list[str], dst_dir: str, table: str) -> None:
    for path in files:
        shutil.copy(path, os.path.join(dst_dir, f"{table}.parquet", os.path.basename(path)))
        time.sleep(0.01)


CASES = [
    ("streaming_route_day_sales", "sales_moves", ["sales_orders"]),
    ("streaming_count_progress", "count_history", ["bins"]),
    ("streaming_login_daily_failures", "order_attempts", []),
    ("streaming_velocity_buckets", "order_attempts", []),
]


@pytest.mark.parametrize("name,facts,statics", CASES)
def test_restart_resumes_without_loss_or_double_counting(spark, odd, scratch, name, facts, statics):
    data_dir = os.path.join(scratch, "in")
    files = _split(odd, data_dir, facts, 5, statics)
    target, checkpoint = f"{name}_{uuid.uuid4().hex}", os.path.join(scratch, "state")
    run = getattr(jobs, f"{name}_job")
    _arrive(files[:2], data_dir, facts)
    run(spark, data_dir, target=target, checkpoint=checkpoint, max_files_per_trigger=1)
    _arrive(files[2:], data_dir, facts)
    run(spark, data_dir, target=target, checkpoint=checkpoint, max_files_per_trigger=1)
    result = run(spark, data_dir, target=target, checkpoint=checkpoint)  # nothing new: unchanged
    cols, expected = duckdb_rows(odd, (SQL_DIR / f"{name}.sql").read_text())
    only_stream, only_sql = differences([tuple(r) for r in result.select(*cols).collect()], expected)
    assert not only_stream and not only_sql, (only_stream, only_sql)


def test_copies_in_later_batches_count_once(spark, odd, scratch):
    data_dir = os.path.join(scratch, "in")
    files = _split(odd, data_dir, "order_attempts", 2, [])
    # The second batch repeats the whole first batch: every row arrives again later.
    _arrive(files[:1], data_dir, "order_attempts")
    shutil.copy(files[0], os.path.join(data_dir, "order_attempts.parquet", "part-9999.parquet"))
    _arrive(files[1:], data_dir, "order_attempts")
    result = jobs.streaming_login_daily_failures_job(spark, data_dir, max_files_per_trigger=1)
    cols, expected = duckdb_rows(odd, (SQL_DIR / "streaming_login_daily_failures.sql").read_text())
    only_stream, only_sql = differences([tuple(r) for r in result.select(*cols).collect()], expected)
    assert not only_stream and not only_sql


def test_a_very_late_row_still_counts_and_a_repeated_batch_does_not(spark, scratch, table):
    data_dir = os.path.join(scratch, "in")
    day = dt.date(2023, 5, 1)
    row = {"agent_login": "x", "status": "DMD Failure"}
    batches = [[dict(row, attempt_id=1, order_date=day)], [dict(row, attempt_id=2, order_date=dt.date(2024, 1, 9))],
               [dict(row, attempt_id=3, order_date=day), dict(row, attempt_id=1, order_date=day)],
               [dict(row, attempt_id=3, order_date=day)]]
    for batch in batches:
        frame(spark, "order_attempts", batch).write.mode("append").parquet(os.path.join(data_dir, "order_attempts.parquet"))
        got = jobs.streaming_login_daily_failures_job(spark, data_dir, target=table, checkpoint=os.path.join(scratch, "state"))
    assert {(r.order_date, r.attempts, r.failures) for r in got.collect()} == {(day, 2, 2), (dt.date(2024, 1, 9), 1, 1)}
