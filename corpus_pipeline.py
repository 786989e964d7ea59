"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and returns those it
keeps, with their columns; the last returns the packed pieces.  Between stages the
documents are stored, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsreports.llm.decontamination import keep_uncontaminated, read_benchmark
from opsreports.llm.packing import pack_documents
from opsreports.llm.repetition import keep_unrepetitive
from opsreports.llm.resampling import keep_drawn, read_labels
from opsreports.llm.similarity import Measure, keep_one_of_each
from opsreports.llm.tables import keep, read_documents


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn by their resemblance to text labelled good."""
    return keep_drawn(docs, read_labels(spark, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that share four fifths of their five-word shingles."""
    return keep_one_of_each(docs, Measure(words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return keep_uncontaminated(docs, read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens; each piece comes with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
