"""Each report equals its DuckDB SQL statement (``opsreports/plans/sql/<name>.sql``) as a multiset of rows."""

from __future__ import annotations

from importlib import resources

import pytest

from tests.jobs import job
from tests.oracle import compare

SQL_DIR = resources.files("opsreports.plans") / "sql"
NAMES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_its_sql_on_odd_rows(spark, odd, name):
    only_spark, only_sql, rows = compare(job(name)(spark, odd), odd, (SQL_DIR / f"{name}.sql").read_text())
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", NAMES)
def test_matches_its_sql_at_sf0001(spark, sf0001, name):
    only_spark, only_sql, rows = compare(job(name)(spark, sf0001), sf0001, (SQL_DIR / f"{name}.sql").read_text())
    assert not only_spark and not only_sql, (only_spark, only_sql)
