"""Small in-memory input tables with the declared schemas, for hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from opsreports.sources import SCHEMAS


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table ``name`` holding ``rows``; columns not given are NULL."""
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"{name} has no columns {sorted(unknown)}")
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class Fake:
    """Stands in for ``opsreports.sources.Tables`` with in-memory tables."""

    def __init__(self, spark: SparkSession, **tables: list[dict]):
        self._spark = spark
        self._tables = {k: frame(spark, k, v) for k, v in tables.items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = frame(self._spark, name, [])
        return self._tables[name]
