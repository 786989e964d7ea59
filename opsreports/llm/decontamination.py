"""Find training documents that hold passages of a benchmark, also where words were replaced.

Spaced seeds: fixed masks pick some of a few neighbouring words and ignore those
between them, so a replaced word spoils only the seeds that look at it.  The seeds
of the benchmark are joined with those of all documents; around every hit the two
texts are laid side by side, and the longest stretch with enough equal words
decides.

The benchmark is a small query set.  It is taken in blocks of a fixed size, each
sent to the tasks and held against all documents, so a benchmark of any size
works and the documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.tables import map_texts, read_documents
from opsreports.llm.words import ALPHANUMERIC_ANY_CASE, Texts, Words, find_words, mix, text_bytes

#: Which of neighbouring words a seed looks at.  Any 13 words with two of them replaced hold a seed.
MASKS = ("11111", "1101011", "110010011", "1011000011")
#: An overlap has at least so many words, or the whole of a shorter item, and so large a share of them equal.
MIN_OVERLAP = 13
MIN_EQUAL = 0.8
#: Benchmark items in a block that is sent to every task, and characters of their texts.
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 20_000_000
#: Hits that are followed up at once.
HITS = 100_000

_MULTIPLIERS = np.random.default_rng(77).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER = (1 << 22) - 1


def _words(texts: Texts) -> Words:
    return find_words(texts, ALPHANUMERIC_ANY_CASE)


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All seeds within a text, and the index of the first word of each."""
    text, found, places = words.text, [], []
    for number, mask in enumerate(MASKS):
        n = len(words.hashes) - len(mask) + 1
        if n <= 0:
            continue
        seed = np.full(n, number, np.uint64)
        for j, used in enumerate(mask):
            if used == "1":
                seed += words.hashes[j:j + n] * _MULTIPLIERS[j]
        at = np.flatnonzero(text[:n] == text[len(mask) - 1:])
        found.append(mix(seed[at]))
        places.append(at)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(places)


@dataclass
class Benchmark:
    """The words of a block of items, and their seeds in order."""

    ids: list
    words: Words
    seeds: np.ndarray
    places: np.ndarray
    known: np.ndarray
    order: np.ndarray  # of the items by their ids

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Benchmark:
        words = _words(text_bytes(pa.array(texts, pa.string())))
        seeds, places = _seeds(words)
        order = np.argsort(seeds, kind="stable")
        known = np.zeros(_FILTER + 1, bool)
        known[(seeds & np.uint64(_FILTER)).astype(np.int64)] = True
        by_id = np.argsort(sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])))
        return cls(ids, words, seeds[order], places[order], known, by_id)


def longest_overlaps(equal: np.ndarray, lengths: np.ndarray, share: float = MIN_EQUAL) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of the longest stretch of which at least ``share`` is true, for many rows at once.

    ``equal`` holds the rows one after the other and ``lengths`` their sizes.
    """
    part = Fraction(share).limit_denominator(1000)
    rows, starts = np.arange(len(lengths)), np.cumsum(lengths + 1) - lengths - 1
    weight = np.zeros(len(equal) + len(lengths), np.int64)
    row = np.repeat(rows, lengths)
    weight[np.arange(len(equal)) + row + 1] = np.where(equal, part.denominator - part.numerator, -part.numerator)
    total = np.cumsum(weight)
    # Sums from a row's beginning; each row lies below the one before, so that minima and searches stay within rows.
    of = np.repeat(rows, lengths + 1)
    total -= total[starts][of] + of * (2 * part.denominator * (int(lengths.max(initial=0)) + 1))
    first = np.searchsorted(-np.minimum.accumulate(total), -total, "left")
    size = np.arange(len(total)) - first
    longest = np.maximum.reduceat(size, starts) if len(rows) else size
    end = np.flatnonzero(size == longest[of])
    end = end[np.searchsorted(of[end], rows, "left")]
    return first[end] - starts, longest


def _side_by_side(words: Words, benchmark: Benchmark, alignments: np.ndarray) -> np.ndarray:
    """(text, item, first word in the text, words, equal words) of the alignments whose overlap counts."""
    text, item, move = alignments.T
    begin, end = benchmark.words.firsts[item], benchmark.words.firsts[item + 1]
    a = np.maximum(begin, words.firsts[text] - move)
    lengths = np.minimum(end, words.firsts[text + 1] - move) - a
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) + np.repeat(a - first, lengths)
    equal = words.hashes[place + np.repeat(move, lengths)] == benchmark.words.hashes[place]
    at, longest = longest_overlaps(equal, lengths)
    counts = np.flatnonzero((longest >= np.minimum(MIN_OVERLAP, end - begin)) & (longest > 0))
    # An overlap is reported from its first equal word to its last.
    before, match = np.concatenate([[0], np.cumsum(equal)]), np.flatnonzero(equal)
    low, high = (before[(first + at + more)[counts]] for more in (0, longest))
    from_, to = match[low], match[high - 1] + 1
    start = (a + move - words.firsts[text] - first)[counts] + from_
    return np.stack([text[counts], item[counts], start, to - from_, high - low], 1)


def find_overlaps(texts: Texts, benchmark: Benchmark) -> np.ndarray:
    """(text, item, first word in the text, words, equal words) of every overlap that counts, the longest of each pair."""
    words = _words(texts)
    seeds, places = _seeds(words)
    maybe = np.flatnonzero(benchmark.known[(seeds & np.uint64(_FILTER)).astype(np.int64)])
    seeds, places = seeds[maybe], places[maybe]
    low, high = np.searchsorted(benchmark.seeds, seeds, "left"), np.searchsorted(benchmark.seeds, seeds, "right")
    n = high - low
    text_of, item_of, found = words.text, benchmark.words.text, [np.zeros((0, 5), np.int64)]
    # A phrase that many items share has as many hits: they are taken in parts of bounded size.
    for part in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n) // HITS)) + 1):
        times = n[part]
        hit = np.arange(times.sum()) + np.repeat(low[part] - np.cumsum(times) + times, times)
        place, item_word = np.repeat(places[part], times), benchmark.places[hit]
        if len(hit):  # the distance between both is equal for all hits of one alignment
            found.append(_side_by_side(words, benchmark, np.unique(
                np.stack([text_of[place], item_of[item_word], place - item_word], 1), axis=0)))
    overlaps = np.concatenate(found)
    overlaps = overlaps[np.lexsort((overlaps[:, 2], -overlaps[:, 3], overlaps[:, 1], overlaps[:, 0]))]
    new = np.ones(len(overlaps), bool)
    new[1:] = (np.diff(overlaps[:, :2], axis=0) != 0).any(1)
    return overlaps[new]


def by_passage(overlaps: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One overlap for each passage of a text, with the first of its items by ``order``, and how many items hold it."""
    passages = overlaps[:, [0, 2, 3, 4]]
    overlaps = overlaps[np.lexsort((order[overlaps[:, 1]], *passages.T[::-1]))]
    passages = overlaps[:, [0, 2, 3, 4]]
    new = np.ones(len(overlaps), bool)
    new[1:] = (np.diff(passages, axis=0) != 0).any(1)
    first = np.flatnonzero(new)
    return overlaps[first], np.diff(np.append(first, len(overlaps)))


def benchmark_blocks(benchmark: DataFrame) -> list[Benchmark]:
    """The items (``item_id, text``) in blocks of at most ``BLOCK_ITEMS`` items, read one after the other."""
    blocks, ids, texts, size = [], [], [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        if len(ids) >= BLOCK_ITEMS or size >= BLOCK_CHARS:
            blocks.append(Benchmark.of(ids, texts))
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    return [*blocks, Benchmark.of(ids, texts)] if ids else blocks


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every passage of a benchmark item in a document: ``doc_id, item_id, first_word, n_words, n_equal, n_items``.

    Items that share the passage are one row with the smallest ``item_id`` among them and
    their number, so a sentence that thousands of items hold gives no thousands of rows
    for each document.  A benchmark of several blocks gives a row for each.

    Texts are compared by their words (ASCII letters folded, digits, and anything
    beyond ASCII); ``first_word`` counts them from 0 in the document.  Null and
    empty texts match nothing, nor do items of fewer than five words.  Repeated
    rows are reported as often as they occur.
    """
    spark = docs.sparkSession
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, n_equal long, n_items long"
    out = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        sent = spark.sparkContext.broadcast(block)

        def search(batch: pa.RecordBatch, sent=sent) -> pa.RecordBatch | None:
            found, items = by_passage(find_overlaps(text_bytes(batch.column("text")), sent.value), sent.value.order)
            if not len(found):
                return None
            text, item, first, n, equal = found.T
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text, pa.int64())),
                "item_id": pa.array([sent.value.ids[i] for i in item]), "first_word": pa.array(first, pa.int64()),
                "n_words": pa.array(n, pa.int64()), "n_equal": pa.array(equal, pa.int64()),
                "n_items": pa.array(items, pa.int64())})

        out = out.unionByName(map_texts(docs.select("doc_id", "text"), search, schema))
    return out


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, with all their columns and without a shuffle."""
    for block in benchmark_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def choose(batch: pa.RecordBatch, sent=sent) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, bool)
            clean[find_overlaps(text_bytes(batch.column("text")), sent.value)[:, 0]] = False
            return pc.filter(batch, pa.array(clean))

        docs = map_texts(docs, choose, docs.schema)
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def contaminated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage's place."""
    return contaminated(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
