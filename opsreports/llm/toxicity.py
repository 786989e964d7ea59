"""Score documents for toxicity by how well toxic and ordinary text help to compress them.

Two zstandard dictionaries are built from labelled text: one of the beginnings of
words that are typical of toxic documents, one of those common in ordinary ones.
Each word of a document, with the blanks around it, is a window that is compressed
with either.  How much both save says how toxic the window is; the share of toxic
windows per pair of savings is measured on labelled documents, and only windows
beyond a threshold count.  Their sum gives the document's score through a logistic curve
fitted on the same documents.

A match costs zstandard a few bytes however short it is, so every letter is
written as three bytes; even a short stem then outweighs that cost.  These bytes
depend on the letter's place in the word as well: only beginnings match beginnings,
and neither syllables further on nor a word's own repeats look like savings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.tables import keep, map_texts, read_documents
from opsreports.llm.words import ALPHANUMERIC_ANY_CASE, find_words, slices, text_bytes

#: The model is fitted on at most so many labelled documents of each class.
TRAINING_DOCUMENTS = 10_000
#: Rows whose CRC-32 of the id has this remainder are held out of training.
FOLDS, HELD_OUT = 5, 0
#: Pieces in the dictionaries; a toxic piece is in this share of toxic documents and so many times commoner there.
TOXIC_PIECES, ORDINARY_PIECES = 60, 300
TOXIC_SHARE, TOXIC_RATIO, TOXIC_GAIN = 0.02, 8, 20
#: Windows count whose logarithmic odds exceed this.
THRESHOLD = 1.0

_WIDTH = 3
_WIDE = np.random.default_rng(3).integers(0, 256, (256, _WIDTH), dtype=np.uint8)
_WIDE[0x41:0x5B] = _WIDE[0x61:0x7B]
_PLACES = np.random.default_rng(5).integers(0, 256, (1 << 12, _WIDTH), dtype=np.uint8)
_CELLS = (40, 8)
_CACHE = 400_000
_COMPRESSION = dict(min_match=7, write_content_size=0, write_checksum=0, write_dict_id=0,
                    format=zstandard.FORMAT_ZSTD1_MAGICLESS)


def _widen(word: bytes) -> bytes:
    """Three bytes for each byte of a word, or of a beginning of one, that starts with the blank before it."""
    places = _PLACES[:len(word)] if len(word) <= len(_PLACES) else np.resize(_PLACES, (len(word), _WIDTH))
    return (_WIDE[np.frombuffer(word, np.uint8)] ^ places).tobytes()


def fold(doc_id: str = "doc_id"):
    """The fold of a row, from its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS))


@dataclass
class Compressor:
    """Both dictionaries, and the logarithmic odds of each pair of savings."""

    toxic: list[bytes]
    ordinary: list[bytes]
    odds: np.ndarray = field(default_factory=lambda: np.zeros(_CELLS[0] * _CELLS[1]))
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        self._tools, self._cells = None, {}

    def __getstate__(self):
        return self.__dict__ | {"_tools": None, "_cells": {}}

    def _compressors(self):
        if self._tools is None:
            settings = zstandard.ZstdCompressionParameters.from_level(3, **_COMPRESSION)
            self._tools = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                b"".join(map(_widen, reversed(pieces))).rjust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                for pieces in (self.toxic, self.ordinary)]
        return self._tools

    def cells(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The savings of every window of a batch, as one number, and the row of each."""
        texts = text_bytes(batch.column("text"))
        words = find_words(texts, ALPHANUMERIC_ANY_CASE)
        hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        toxic, ordinary = self._compressors()
        data, known = texts.data.tobytes(), self._cells
        if len(known) > _CACHE:
            known.clear()
        out = np.zeros(len(hashes), np.int64)
        for i, (key, a, b) in enumerate(zip(hashes.tolist(), words.starts[first].tolist(), words.ends[first].tolist())):
            cell = known.get(key)
            if cell is None:
                window = _widen(b" " + data[a:b] + b" ")
                plain = len(window) + 5
                saved = max(plain - len(toxic.compress(window)), 0), max(plain - len(ordinary.compress(window)), 0) // 4
                cell = known[key] = min(saved[0], _CELLS[0] - 1) * _CELLS[1] + min(saved[1], _CELLS[1] - 1)
            out[i] = cell
        return out[back], words.text

    def sums(self, batch: pa.RecordBatch) -> np.ndarray:
        """Per row the odds of its windows beyond the threshold."""
        cell, row = self.cells(batch)
        return np.bincount(row, weights=np.where(self.odds > THRESHOLD, self.odds, 0)[cell], minlength=batch.num_rows)

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.sums(batch) + self.shift, -30, 30)))


def _word_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary rows each beginning of a word occurs."""
    counts: dict[bytes, list[int]] = {}
    lower = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
    for batch in batches:
        for part in slices(batch, "text"):
            texts = text_bytes(part.column("text"))
            words, data = find_words(texts, ALPHANUMERIC_ANY_CASE), texts.data.tobytes().translate(lower)
            for row, toxic in enumerate(part.column("toxic").to_pylist()):
                a, b = words.firsts[row:row + 2]
                found = set()
                for s, e in set(zip(words.starts[a:b].tolist(), words.ends[a:b].tolist())):
                    word = b" " + data[s:e] + b" "
                    found.update(word[:k] for k in range(5, min(len(word), 12) + 1))
                for piece in found:
                    counts.setdefault(piece, [0, 0])[toxic] += 1
    yield pa.RecordBatch.from_pydict({
        "piece": pa.array(counts.keys(), pa.binary()), "toxic": pa.array([c[1] for c in counts.values()], pa.int64()),
        "ordinary": pa.array([c[0] for c in counts.values()], pa.int64())})


def _without_overlap(pieces: list[bytes], most: int) -> list[bytes]:
    chosen: list[bytes] = []
    for piece in pieces:
        if len(chosen) == most:
            break
        if not any(piece in c or c in piece for c in chosen):
            chosen.append(piece)
    return chosen


def _logistic(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through ``positive`` of ``n`` cases at each ``x``."""
    a, b = 1.0, -2.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([((positive - n * p) * x).sum() - 0.01 * a, (positive - n * p).sum() - 0.01 * b])
        curve = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        a, b = a + step[0], b + step[1]
    return float(max(a, 0.0)), float(b)


def fit(docs: DataFrame, labels: DataFrame) -> Compressor | None:
    """Fit the model on labelled rows outside the held-out fold; None without toxic ones.

    Equal texts with the same label count once, as the document with the smallest id.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold() != HELD_OUT)).select(
        "doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
        sample = part if sample is None else sample.unionByName(part)
    sample = keep(sample, "toxicity-sample")  # 2 * TRAINING_DOCUMENTS ids at most
    texts = keep(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull())
                 .groupBy(F.xxhash64("text").alias("copy"), "toxic").agg(F.min(F.struct("doc_id", "text")).alias("first"))
                 .select("first.doc_id", "first.text", "toxic"), "toxicity-texts")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, ordinary = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not ordinary:
        return None
    pieces = keep(texts.select("text", "toxic").mapInArrow(_word_beginnings, "piece binary, toxic long, ordinary long")
                  .groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "toxicity-pieces")
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("ordinary") + 0.5) / (ordinary + 1))
    typical = (pieces.withColumn("gain", F.col("toxic") * F.log(ratio))
               .where((F.col("toxic") >= max(3, TOXIC_SHARE * toxic)) & (F.col("gain") >= min(TOXIC_GAIN, toxic))
                      & (F.col("toxic") / toxic > TOXIC_RATIO * (F.col("ordinary") + 1) / ordinary))
               .orderBy(F.desc("gain"), F.desc(F.length("piece")), "piece").limit(50 * TOXIC_PIECES).collect())
    common = (pieces.where(F.col("ordinary") / ordinary > 0.5 * F.col("toxic") / toxic)
              .orderBy(F.desc(F.col("ordinary") * F.length("piece")), "piece").limit(50 * ORDINARY_PIECES).collect())
    model = Compressor(_without_overlap([bytes(r.piece) for r in typical], TOXIC_PIECES),
                       _without_overlap([bytes(r.piece) for r in common], ORDINARY_PIECES))
    return _calibrate(model, texts.select("text", "toxic"))


def _calibrate(model: Compressor, texts: DataFrame) -> Compressor:
    """Measure the odds of all pairs of savings, then the curve from a document's sum to its score."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(model.odds)), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                cell, row = model.cells(part)
                label = part.column("toxic").to_numpy()[row]
                for k in (0, 1):
                    total[k] += np.bincount(cell[label == k], minlength=len(model.odds))
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(model.odds))), "ordinary": pa.array(total[0]),
                                          "toxic": pa.array(total[1])})
    seen = np.full((2, len(model.odds)), 0.5)
    for r in texts.mapInArrow(windows, "cell long, ordinary long, toxic long").groupBy("cell").agg(
            F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).collect():
        seen[:, r.cell] += r.ordinary, r.toxic
    share = seen.sum(1) / seen.sum()
    smooth = 20 * share[:, None]
    odds = np.log((seen + smooth) / share[:, None])
    model = Compressor(model.toxic, model.ordinary, odds[1] - odds[0])

    def sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.int64()),
                                           "sum": pa.array(np.minimum(np.round(2 * model.sums(batch)), 200).astype(np.int64))})
    by_sum = map_texts(texts, sums, "toxic long, sum long").groupBy("sum").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    x, n, positive = np.array([[r["sum"] / 2, r.n, r.toxic] for r in by_sum], float).T
    model.slope, model.shift = _logistic(x, n, positive)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, toxic``) are learned from outside the held-out fold only.
    A score uses nothing but the text.  Null and empty texts have no toxic window
    and get the score of such texts.  Without labelled toxic rows all scores are 0.
    """
    model = fit(docs, labels)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.scores(batch) if model else np.zeros(batch.num_rows)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores)})

    scored = map_texts(docs.select("doc_id", "text"), score, f"doc_id {kind}, score double")
    return scored.select("doc_id", F.coalesce(fold() == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for all documents."""
    return score_toxicity(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
