"""Score texts by two language models learned from the corpus: words, and subwords in all segmentations.

The subword model takes the pieces of an existing vocabulary.  The vocabulary's own
scores weight the first pass over the training texts, which counts how often each
piece is used, averaged over all segmentations of every word; these counts give
the probabilities that score a text.  A text's probability is the product over its
words, each summed over all its segmentations, and of the end of the text.

The word model is a plain count with one added.  Its vocabulary grows with the
corpus: the commonest words go to all tasks in a table of bounded size, and the
counts of all others reach the documents that hold them by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.lattice import distinct_words, vocabulary, word_probabilities
from opsreports.llm.tables import keep, map_texts, read_documents
from opsreports.llm.words import LOWER_CASE, find_words, slices, text_bytes

#: Rows whose CRC-32 of the id has this remainder are held out of training.
FOLDS, HELD_OUT = 7, 2
#: Words in the table that every task gets.
COMMON_WORDS = 250_000
#: Added to the expected uses of every piece.
SMOOTHING = 0.1
_FLUSH = 1_000_000


def held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT, F.lit(False))


def _count_task(model: str):
    """Counts of one task: per word (``word``, its hash) and per piece (``piece``)."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return keys, np.bincount(back, weights=np.concatenate([p[1] for p in parts]), minlength=len(keys)).astype(np.int64)

    def rows(words=None, pieces=None) -> pa.RecordBatch:
        n = len(words[0]) if words else len(pieces)
        return pa.RecordBatch.from_pydict({
            "word": pa.array(words[0].view(np.int64)) if words else pa.nulls(n, pa.int64()),
            "piece": pa.nulls(n, pa.int32()) if words else pa.array(np.arange(n, dtype=np.int32)),
            "n": pa.array(words[1].astype(float) if words else pieces)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, parts, held = vocabulary(model), [], 0
        uses = np.zeros(vocab.size)
        for batch in batches:
            uses[vocab.end] += batch.num_rows
            for part in slices(batch, "text"):
                texts = text_bytes(part.column("text"))
                words = find_words(texts)
                hashes, first, back = distinct_words(words)
                n = np.bincount(back, minlength=len(hashes))
                uses += word_probabilities(vocab, vocab.given, LOWER_CASE[texts.data], words.starts[first], words.ends[first], n)[1]
                parts.append((hashes, n))
                held += len(hashes)
                if held > _FLUSH:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > _FLUSH // 2:
                        yield rows(words=parts.pop())
                        held = 0
        if parts:
            yield rows(words=merged(parts))
        yield rows(pieces=uses)
    return run


def _common_limit(words: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    level = F.floor(F.log2("n") * 8)
    left = most
    limit = None
    for row in sorted(words.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("n")).collect(),
                      key=lambda r: -r.level):
        if row.words > left:
            break
        left, limit = left - row.words, row.n
    return limit if limit is not None else 1 << 62


def score_texts(docs: DataFrame, model: str, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) by models learned from the rows that are not held out.

    Texts are cut into words at ASCII white space, with A-Z in lower case, and each
    ends with an end token.  Returns ``doc_id, held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` (word model) and ``score`` (subword model), both log10
    probabilities.  Null texts count as empty: an end token only.  Null ids are
    not held out; repeated rows are scored each.  Without training rows every word is
    unknown and the given scores of the vocabulary are used.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out().alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    counted = keep(training.mapInArrow(_count_task(model), "word long, piece int, n double"), "task-counts")
    words = keep(counted.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "word-counts")
    vocab = vocabulary(model)
    uses = np.zeros(vocab.size)
    for row in counted.where(F.col("piece").isNotNull()).groupBy("piece").agg(F.sum("n").alias("n")).collect():
        uses[row.piece] = row.n
    ends = int(round(uses[vocab.end]))
    logs = np.log((uses + SMOOTHING) / (uses + SMOOTHING).sum()) if uses.sum() else vocab.given
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = distinct + (ends > 0), total + ends
    limit = _common_limit(words, common_words)
    table = words.where(F.col("n") >= limit).toArrow()  # common_words rows at most
    keys, known = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((logs, keys[order], known[order]))
    unit = np.log10(total + distinct + 1)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        logs, keys, known = shared.value
        vocab = vocabulary(model)
        texts = text_bytes(batch.column("text"))
        words = find_words(texts)
        hashes, first, back = distinct_words(words)
        log = word_probabilities(vocab, logs, LOWER_CASE[texts.data], words.starts[first], words.ends[first])[0]
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
        count = np.where(found, known[at], 0) if len(keys) else np.zeros(len(hashes))
        row, n = words.text, batch.num_rows
        rest = ~found[back]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[rest], minlength=n))])
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": pa.array(words.counts + 1),
            "n_common": pa.array(np.bincount(row[~rest], minlength=n) + (ends > 0)),
            "base": pa.array(np.bincount(row, weights=np.log10(count + 1)[back], minlength=n) + np.log10(ends + 1)
                             - (words.counts + 1) * unit),
            "score": pa.array((np.bincount(row, weights=log[back], minlength=n) + logs[vocab.end]) / np.log(10)),
            "others": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.hashes[rest].view(np.int64)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = keep(map_texts(docs, score, f"doc_id {kind}, held_out boolean, n_tokens long, n_common long, base double, "
                            "score double, others array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (scored.select("row", F.explode("others").alias("word")).join(words.where(F.col("n") < limit), "word")
              .groupBy("row").agg(F.count("*").alias("n_others"), F.sum(F.log10(F.col("n") + 1)).alias("others_base")))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("others_base", F.lit(0.0))).alias("base_score"), "score")


def score_texts_job(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_documents(spark, data_dir),
                       model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
