"""Relational helpers for report tables: set columns from a matched source, and fill missing metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_from(target: DataFrame, source: DataFrame, on: list[str], columns: list[str],
                scope: Column | None = None) -> DataFrame:
    """``target`` with ``columns`` set from ``source`` rows matched on ``on``.

    The semantics of an ``UPDATE ... LEFT JOIN ... SET`` over immutable data:
    rows inside ``scope`` (all rows by default) take the source values, and
    NULL when no source row matches; rows outside keep their values.
    ``source`` must be unique on ``on``.
    """
    new = {c: f"__new_{c}" for c in columns}
    src = source.select(*on, *[F.col(c).alias(n) for c, n in new.items()])
    joined = target.join(src, on, "left")
    in_scope = scope if scope is not None else F.lit(True)
    out = joined.select(*[F.when(in_scope, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                          for c in target.columns])
    return out


def fill_missing(df: DataFrame, columns: list[str], value=0) -> DataFrame:
    """Replace NULL with ``value`` in ``columns``, keeping each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in columns})
