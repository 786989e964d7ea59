"""Choose the documents that look most like text known to be good, by importance resampling.

Two generative models of hashed words and word pairs are counted: one of target
text (documents labelled good) and one of all raw text.  A document's importance
is the ratio of its probabilities under both.  Documents are drawn without
replacement in proportion to it by Gumbel top-k: add Gumbel noise to the logarithm
and take the k largest.  The noise is a function of the document's id, so a
rerun draws the same documents.

How many to draw follows from the labels: as many as have at least the importance
that labelled good documents reach, less a margin for the noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.tables import keep, map_texts, read_documents
from opsreports.llm.words import find_words, mix, slices, text_bytes, window_hashes

FEATURES = 10_000
#: The target model is fitted on a sample of at most so many labelled good documents, four fifths of them
#: to count and one fifth to find the importance that good documents reach.
TARGET_DOCUMENTS = 50_000
#: Pseudo-counts per feature, shared out as in raw text, so that rare words weigh little.
PRIOR = 10.0
#: This share of good documents may fall below the limit before the margin is taken off.
LOST_SHARE = 0.001
MARGIN = 3.0
_BINS = 4096


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The features of a batch and the row of each."""
    words = find_words(text_bytes(batch.column("text")))
    pairs, at = window_hashes(words, 2)
    row = words.text
    return (np.concatenate([words.hashes, pairs]) % np.uint64(FEATURES)).astype(np.int64), np.concatenate([row, row[at]])


def count_features(docs: DataFrame) -> DataFrame:
    """Per feature its count in all of ``docs`` (``text, target``) and in the rows marked ``target``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                feature, row = _features(part)
                chosen = part.column("target").to_numpy(zero_copy_only=False).astype(bool)
                raw += np.bincount(feature, minlength=FEATURES)
                target += np.bincount(feature[chosen[row]], minlength=FEATURES)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(seen), "raw": pa.array(raw[seen]),
                                          "target": pa.array(target[seen])})
    per_task = docs.select("text", "target").mapInArrow(count, "feature long, raw long, target long")
    return per_task.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Logarithm of target over raw probability of every feature; all 0 without target text."""
    raw, target = np.full(FEATURES, 0.5), np.zeros(FEATURES)
    for row in counts.collect():  # FEATURES rows at most
        raw[row.feature] += row.raw
        target[row.feature] = row.target
    if not target.sum():
        return np.zeros(FEATURES)
    raw /= raw.sum()
    smooth = PRIOR * FEATURES
    return np.log((target + smooth * raw) / (target.sum() + smooth)) - np.log(raw)


def _id_numbers(ids: pa.Array) -> np.ndarray:
    """A number for every id: whole numbers stand for themselves, other ids for a hash of their text."""
    if pa.types.is_integer(ids.type):
        return ids.cast(pa.int64()).fill_null(-1).to_numpy().astype(np.uint64)
    return pd.util.hash_array(ids.cast(pa.string()).fill_null("").to_numpy(zero_copy_only=False), categorize=False)


@dataclass
class Sampler:
    """The weights of a fitted model, and the smallest key that was drawn."""

    ratios: np.ndarray
    least_key: float = -np.inf

    def keys(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Log importance of the rows of a batch, and the same with Gumbel noise."""
        feature, row = _features(batch)
        weight = np.bincount(row, weights=self.ratios[feature], minlength=batch.num_rows)
        ids = _id_numbers(batch.column("doc_id"))
        uniform = (mix(ids + np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)).astype(float) + 0.5
        return weight, weight - np.log(-np.log(uniform / 2.0**53))


def kth_largest(keys: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value of a column, found by counting in ever finer ranges."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return float("inf")
    while True:
        inside = keys.where(F.col(column).between(low, high))
        width = (high - low) / _BINS
        if width <= 0 or low + width == low:
            return low
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b.bin):
            if k <= b.n:
                break
            k -= b.n
        if k == 1:
            return b.high
        if k == b.n:
            return b.low
        low, high = b.low, b.high


def draw_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Sampler]:
    """Draw rows of ``docs`` (``doc_id, text``) by importance, with ``labels`` (``doc_id, quality``; 1 is good).

    Returns ``doc_id, log_weight, key`` of the drawn rows, and the sampler that
    tells drawn rows from others.  Null and empty texts have a log weight of 0.
    Without good labelled documents all rows are drawn.  Copies of a row are drawn
    or left together.
    """
    docs = docs.select("doc_id", "text")
    good = (labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
            .select("doc_id", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) != 0).alias("fit")))
    good = keep(good, "good-documents")  # at most TARGET_DOCUMENTS ids
    marked = docs.join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("fit", F.lit(False)).alias("target"))
    sampler = Sampler(log_ratios(count_features(marked)))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        weight, key = sampler.keys(batch)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "log_weight": pa.array(weight), "key": pa.array(key)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = keep(map_texts(docs, weigh, f"doc_id {kind}, log_weight double, key double"), "importance")
    reached = weighed.join(F.broadcast(good.where(~F.col("fit"))), "doc_id").agg(
        F.percentile("log_weight", F.lit(LOST_SHARE))).first()[0]
    if reached is None:
        return weighed, sampler
    size = weighed.where(F.col("log_weight") >= reached - MARGIN).count()
    least = kth_largest(weighed, "key", size)
    return weighed.where(F.col("key") >= least), Sampler(sampler.ratios, least)


def keep_drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; the texts are never shuffled."""
    _, sampler = draw_documents(docs, labels)

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pc.filter(batch, pa.array(sampler.keys(batch)[1] >= sampler.least_key))

    return map_texts(docs, choose, docs.schema)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def draw_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for training, with their log importance and sampling key."""
    return draw_documents(read_documents(spark, data_dir), read_labels(spark, data_dir))[0]
