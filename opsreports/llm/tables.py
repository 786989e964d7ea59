"""Reading the document table and keeping intermediate tables of the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from opsreports.llm.words import slices
from opsreports.session import checkpoint_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars`` of every document."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and return the stored rows.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and every later read sees the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
              column: str = "text") -> DataFrame:
    """Apply ``fn`` to Arrow batches of ``df``, each with about 2 MB of text at most or one longer text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                out = fn(part)
                if out is not None:
                    yield out
    return df.mapInArrow(run, schema)
