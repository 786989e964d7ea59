"""Stored report tables: replaced whole, added to, or replaced one period at a time.

:func:`full_refresh` and :func:`append_rows` write plain Parquet folders.  A table
whose periods are replaced one by one lives in Spark's catalog, partitioned by period
(:func:`replace_period`, :func:`merge_period`).  Each write of a period goes to a new
folder, and only when that is complete does the catalog point the period to it.  So a
write that is cut off leaves the period as it was, readers never see half of one, and
running a write again gives the same table.

Folders that a period no longer points to stay where they are, under the table's
location, until the table's owner removes them.  Tables last as long as the catalog:
use a persistent one (a Hive metastore) for tables that other sessions read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsreports.session import checkpoint_dir


def full_refresh(df: DataFrame, target: str) -> DataFrame:
    """Replace the folder ``target`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def append_rows(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Add the rows of ``df`` to the folder ``target``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a stored table, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


def _literal(value) -> str:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (int, str)):
        return str(value) if isinstance(value, int) else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise ValueError(f"a period is named by dates, whole numbers or texts, not by {value!r}")


def create_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: list[str],
                 folder: str | None = None) -> None:
    """Create the catalog table ``table`` if there is none, at ``folder`` or else in Spark's warehouse."""
    if spark.catalog.tableExists(table):
        return
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table.replace('.', '/')}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) LOCATION {_literal(folder)}")


def create_own_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str]) -> str:
    """A table for this run alone, to be given up with :func:`detach`; returns its name."""
    table = f"{name}_{uuid.uuid4().hex}"
    create_table(spark, table, schema, partition_by, new_folder(spark, name))
    return table


def detach(spark: SparkSession, table: str) -> DataFrame:
    """Take ``table`` out of the catalog and return its rows, whose files stay."""
    rows = spark.table(table)
    files = rows.inputFiles()
    spark.sql(f"DROP TABLE {table}")
    return spark.read.schema(rows.schema).parquet(*files) if files else spark.createDataFrame([], rows.schema)


def stored_period(spark: SparkSession, table: str, period: dict) -> DataFrame:
    """The rows of one period of ``table``."""
    rows = spark.table(table)
    for column, value in period.items():
        rows = rows.where(F.col(column) == F.lit(value))
    return rows


def replace_period(df: DataFrame, table: str, period: dict) -> DataFrame:
    """Replace the rows of one period of ``table`` by ``df``; other periods are kept.

    ``period`` maps each partition column to its value, e.g. the period's start and
    end.  An empty ``df`` clears the period.  Returns the stored rows.
    """
    spark = df.sparkSession
    df = df.withColumns({c: F.lit(v) for c, v in period.items()})
    create_table(spark, table, df.schema, list(period))
    location = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location")
    folder = f"{location}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    spec = f"PARTITION ({', '.join(f'`{c}` = {_literal(v)}' for c, v in period.items())})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION {_literal(folder)}")
    spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION {_literal(folder)}")  # for a period that was there before
    spark.catalog.refreshTable(table)
    return stored_period(spark, table, period)


def merge_period(batch: DataFrame, table: str, keys: list[str], period: dict) -> DataFrame:
    """Merge ``batch`` into one period of ``table``: add new keys, replace the rows of existing ones.

    Keys match NULL-safely.  They match within their period, so a key must stay in
    one.  Returns the stored rows.
    """
    spark = batch.sparkSession
    if spark.catalog.tableExists(table):
        old = stored_period(spark, table, period)
        if old.inputFiles():
            arriving = batch.select(*keys).distinct().alias("new")
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
            batch = batch.unionByName(old.alias("old").join(arriving, same, "left_anti").select(*batch.columns))
    return replace_period(batch, table, period)
