"""Declared schemas of the input tables and a schema-checked loader.

Every input is read from ``<data_dir>/<name>.parquet``.  The loader compares
the file's schema with the declaration before any data is read, fails on a
missing or retyped column, and projects the declared columns only, so the
Parquet scan reads just what a report needs after Catalyst prunes further.

Tables whose rows may be re-sent carry a *copy key*: rows equal in that key
are identical copies, and :func:`distinct_rows` keeps one of each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sales_moves": _schema(
        ("move_id", T.LongType()), ("txn_year", T.IntegerType()), ("txn_month", T.IntegerType()),
        ("txn_ts", TS), ("customer_id", T.LongType()), ("salesperson", T.StringType()),
        ("order_id", T.LongType()), ("stock_code", T.StringType()), ("doc_type", T.StringType()),
        ("invoice_qty", QTY), ("invoice_value", MONEY), ("cost_value", MONEY)),
    "sales_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
        ("route_code", T.StringType()), ("route_text", T.StringType())),
    "trade_customers": _schema(
        ("customer_id", T.LongType()), ("name", T.StringType()), ("customer_class", T.StringType()),
        ("salesperson", T.StringType()), ("created_date", T.DateType())),
    "stock_master": _schema(
        ("stock_code", T.StringType()), ("description", T.StringType()),
        ("supplier_id", T.StringType()), ("product_class", T.StringType())),
    "bins": _schema(
        ("bin_code", T.StringType()), ("warehouse", T.StringType()),
        ("bin_level", T.StringType()), ("zone", T.StringType())),
    "count_history": _schema(
        ("count_id", T.LongType()), ("bin_code", T.StringType()), ("stock_code", T.StringType()),
        ("counted_ts", TS), ("captured_qty", QTY), ("wms_qty", QTY), ("erp_qty", QTY),
        ("unit_cost", MONEY), ("counter_login", T.StringType())),
    "agents": _schema(
        ("agent_id", T.LongType()), ("parent_id", T.LongType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("status", T.StringType()), ("agent_class", T.StringType()),
        ("representative_id", T.StringType()), ("created_ts", TS)),
    "subscriber_accounts": _schema(
        ("account_id", T.LongType()), ("company_id", T.IntegerType()), ("agent_id", T.LongType()),
        ("created_ts", TS), ("last_call_ts", TS), ("last_data_ts", TS), ("last_text_ts", TS)),
    "set_headers": _schema(
        ("set_id", T.LongType()), ("tenant", T.StringType()), ("set_type", T.StringType()),
        ("set_status", T.StringType()), ("activity_month", T.DateType()), ("created_ts", TS)),
    "set_lines": _schema(
        ("set_line_id", T.LongType()), ("set_id", T.LongType()), ("tenant", T.StringType()),
        ("activity_month", T.DateType()), ("account_id", T.LongType()), ("agent_id", T.LongType()),
        ("agent_class", T.StringType()), ("line_type", T.StringType()), ("activated_ts", TS),
        ("customer_status", T.StringType()), ("program_status", T.StringType()),
        ("error_code", T.StringType()), ("address1", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("zip", T.StringType()), ("tribal_flag", T.StringType()),
        ("plan_id", T.LongType()), ("cancel_date", T.DateType()), ("denied_ts", TS)),
    "order_states": _schema(
        ("order_ref", T.LongType()), ("account_id", T.LongType()), ("agent_login", T.StringType()),
        ("company_code", T.StringType()), ("order_date", T.DateType()), ("last_status", T.StringType())),
    "order_attempts": _schema(
        ("attempt_id", T.LongType()), ("account_id", T.LongType()), ("agent_login", T.StringType()),
        ("agent", T.StringType()), ("company_code", T.StringType()), ("order_date", T.DateType()),
        ("order_ts", TS), ("status", T.StringType()), ("state", T.StringType()),
        ("dmd_override", T.StringType())),
    "responses": _schema(
        ("response_id", T.LongType()), ("tenant", T.StringType()), ("revision", T.StringType()),
        ("activity_month", T.DateType())),
    "response_lines": _schema(
        ("response_line_id", T.LongType()), ("tenant", T.StringType()), ("activity_month", T.DateType()),
        ("account_id", T.LongType()), ("revision", T.StringType()), ("passed_edits", T.StringType()),
        ("file_type", T.StringType()), ("activation_date", T.DateType()), ("tribal_flag", T.StringType()),
        ("state", T.StringType())),
    "phone_lines": _schema(
        ("phone_line_id", T.LongType()), ("account_id", T.LongType()), ("plan_id", T.LongType()),
        ("imei", T.LongType())),
    "device_units": _schema(
        ("imei", T.LongType()), ("device_type", T.StringType()), ("device_maker", T.StringType()),
        ("device_model", T.StringType())),
}

# Rows equal in this column are identical copies (re-sent or re-loaded).
COPY_KEYS: dict[str, str] = {
    "sales_moves": "move_id",
    "count_history": "count_id",
    "set_lines": "set_line_id",
    "order_states": "order_ref",
    "order_attempts": "attempt_id",
    "response_lines": "response_line_id",
}


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = SCHEMAS.get(name)
    if declared is None:
        return df
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Keep one row per copy key of ``name``.

    Copies are identical in every column, so a ``distinct`` over projected
    columns that include the copy key keeps exactly one row per key.  It runs
    as a hash aggregate with map-side pre-de-duplication (no sort, unlike
    ``dropDuplicates`` with its ``first`` buffers), and it hash-partitions on
    columns that include the near-unique key, so hot customers, bins or
    logins never pile up in one task.  Callers filter and project first so the
    shuffle carries only in-scope rows and needed columns.
    """
    key = COPY_KEYS[name]
    if key not in df.columns:
        raise ValueError(f"{name}: the copy key {key} must be among the projected columns")
    return df.distinct()


def register_views(spark: SparkSession, data_dir: str, names=None) -> list[str]:
    """Register the input tables of ``data_dir`` as temporary views for SQL users; returns their names."""
    registered = []
    for name in names or SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


# Texts that people type, and so spell in upper or lower case as they please.
TYPED_TEXT = ("address1", "city", "agent_login", "agent", "counter_login")


def fold_case(df: DataFrame, columns: tuple[str, ...] = TYPED_TEXT) -> DataFrame:
    """``df`` with ``columns`` compared without regard to upper and lower case or blanks at the end.

    Texts keep their spelling; grouping, joins and comparisons with literals take
    ``'Elm St'`` and ``'ELM ST '`` as equal.  Filters on them no longer reach the Parquet scan.
    """
    return df.withColumns({c: F.collate(c, "UTF8_LCASE_RTRIM") for c in columns if c in df.columns})


class Tables:
    """Lazy access to the input tables of one data folder, typed text folded by :func:`fold_case` if asked."""

    def __init__(self, spark: SparkSession, data_dir: str, folded: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.folded = folded

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = read_table(self.spark, self.data_dir, name)
        return fold_case(table) if self.folded else table
