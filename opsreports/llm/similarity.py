"""Groups of documents whose word shingles overlap, found exactly by a token-group matrix.

A document is the set of its shingles.  Two documents are linked when the Jaccard
similarity of their sets reaches a limit, and linked documents form components.

1. Equal sets are folded into one; from here on every set occurs once.
2. Shingles are ordered, rare ones first.  Two sets that are similar enough share
   one of their first few, so only those are indexed.
3. Each indexed shingle names a leader, the document that has it furthest in front.
   Documents are compared with the leaders of their shingles only; those that are
   similar form groups.  A family of copies thus costs as many comparisons as
   it has members.
4. The matrix holds the union of the indexed shingles of every group.  A document
   is held against the groups that share a shingle with it, the largest overlap
   that any member could have is bounded, and only groups that may hold a
   similar document are opened and compared member by member.

All bounds are exact: no link is missed and every link is checked on the whole sets.
Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.components import connected_components
from opsreports.llm.tables import keep, map_texts, read_documents
from opsreports.llm.words import Texts, find_words, mix, slices, text_bytes, window_hashes

#: Shingles that come last in the order: in at least so many documents, and the commonest so many of them.
COMMON_DOCUMENTS = 16
COMMON_SHINGLES = 200_000
#: Ids of documents to reread are sent to all tasks up to this number, and joined beyond it.
SENT_IDS = 1_000_000
_PARITIES = 8
#: Parities of the sets that are reread, enough for texts of tens of thousands of words.
_MORE_PARITIES = 256


@dataclass(frozen=True)
class Measure:
    """Shingles of ``words`` words; a link needs ``percent * union <= 100 * intersection``."""

    words: int
    percent: int

    def needed(self, a: Column, b: Column) -> Column:
        """The smallest intersection that links sets of these sizes."""
        return F.ceil((a + b) * self.percent / F.lit(100 + self.percent) - 1e-9)


def shingle_sets(texts: Texts, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and the text of each, texts in order.  A text with fewer words has one, of all its words."""
    words = find_words(texts)
    shingles, at = window_hashes(words, words_each)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < words_each))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for j in range(words_each - 1):
            more = words.counts[short] > j
            whole[more] = mix(whole[more] + words.hashes[words.firsts[short[more]] + j])
        shingles, text = np.concatenate([shingles, mix(whole + np.uint64(1))]), np.concatenate([text, short])
    order = _by_text(shingles, text, len(texts))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def _by_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    order = np.argsort(values)
    small = np.uint16 if n < 1 << 16 else np.int64
    return order[np.argsort(text[order].astype(small), kind="stable")]


def common_shingles(docs: DataFrame, measure: Measure) -> np.ndarray:
    """Shingles of many documents, the commonest last.  Which ones are found only affects speed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, fresh = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merge():
            every, back = np.unique(np.concatenate([keys, *fresh]), return_inverse=True)
            return every, np.bincount(back, weights=np.concatenate([counts, *(np.ones(len(f)) for f in fresh)]),
                                      minlength=len(every)).astype(np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                fresh.append(shingle_sets(text_bytes(part.column("text")), measure.words)[0])
                if sum(map(len, fresh)) > 1_500_000:
                    keys, counts = merge()
                    keys, counts, fresh = keys[counts > 1], counts[counts > 1], []
        if fresh:
            keys, counts = merge()
        top = np.argsort(-counts, kind="stable")[:COMMON_SHINGLES // 4]
        top = top[counts[top] > 2]
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(keys[top].view(np.int64)), "n": pa.array(counts[top])})
    found = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= COMMON_DOCUMENTS).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow())
    return found["shingle"].to_numpy()[::-1].view(np.uint64)


def _describe(docs: DataFrame, measure: Measure) -> DataFrame:
    """Size, fingerprint, parities and first shingles (rare ones first) of every document's set."""
    common = common_shingles(docs, measure)
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        common, rank = shared.value
        shingles, text = shingle_sets(text_bytes(batch.column("text")), measure.words)
        n = np.bincount(text, minlength=batch.num_rows)
        sums = []
        for seed in (0x51, 0xA7):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(seed)))])
            sums.append(np.diff(total[np.concatenate([[0], np.cumsum(n)])]).view(np.int64))
        parity = _parities(shingles, text, batch.num_rows, _PARITIES)
        key = (shingles >> np.uint64(2)).view(np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            known = common[at] == shingles
            key[known] = (1 << 62) + rank[at[known]]
        order = _by_text(key, text, batch.num_rows)
        key, first = key[order], np.concatenate([[0], np.cumsum(n)])
        place = np.arange(len(key)) - first[text]
        indexed = place < (n - -(-n * measure.percent // 100) + 1)[text]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(text[indexed], minlength=batch.num_rows))])
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n": pa.array(n), "sum_a": pa.array(sums[0]), "sum_b": pa.array(sums[1]),
            **{f"parity{i}": pa.array(parity[:, i]) for i in range(_PARITIES)},
            "first": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(key[indexed]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    parities = "".join(f"parity{i} long, " for i in range(_PARITIES))
    return map_texts(docs.select("doc_id", "text"), describe,
                     f"doc_id {kind}, n long, sum_a long, sum_b long, {parities}first array<long>")


def _may_link(measure: Measure, n: Column, place: Column, other: Column, other_place: Column) -> Column:
    """Whether sets whose first common shingle has these places in their orders can be similar enough."""
    return F.least(n - place, other - other_place) >= measure.needed(n, other)


def _parities(shingles: np.ndarray, text: np.ndarray, texts: int, longs: int) -> np.ndarray:
    """For each text, whether an odd number of its shingles fall to each of ``64 * longs`` bits."""
    bits, n = np.unique(text * (64 * longs) + (shingles >> np.uint64(20)).astype(np.int64) % (64 * longs), return_counts=True)
    bits = bits[n % 2 == 1]
    out = np.zeros(texts * longs, np.uint64)
    np.bitwise_or.at(out, bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64))
    return out.view(np.int64).reshape(texts, longs)


def _check(pairs: DataFrame, sets: DataFrame, docs: DataFrame, measure: Measure) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    parities = [f"parity{i}" for i in range(_PARITIES)]
    small = sets.select("doc_id", "n", *parities)
    sides = [small.select(*[F.col(c).alias(f"{side}_{c}") for c in small.columns]) for side in "ab"]
    differ = sum((F.bit_count(F.col(f"a_{p}").bitwiseXOR(F.col(f"b_{p}"))) for p in parities), F.lit(0))
    # Every shingle that only one of two sets has flips one parity.
    near = (pairs.distinct().join(sides[0], F.col("a") == F.col("a_doc_id")).join(sides[1], F.col("b") == F.col("b_doc_id"))
            .where(differ <= F.col("a_n") + F.col("b_n") - 2 * measure.needed(F.col("a_n"), F.col("b_n")))
            .select("a", "b"))
    near = keep(near.distinct(), "near-pairs")
    ids = keep(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-ids")
    wanted = F.broadcast(ids) if ids.count() <= SENT_IDS else ids

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, text = shingle_sets(text_bytes(batch.column("text")), measure.words)
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1))
        parity = _parities(shingles, text, batch.num_rows, _MORE_PARITIES)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n": pa.array(np.diff(offsets)),
            "parity": pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * _MORE_PARITIES, pa.int32()),
                                               pa.array(parity.ravel())),
            "shingles": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    full = keep(map_texts(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), whole,
                          f"doc_id {kind}, n long, parity array<long>, shingles array<long>"), "near-sets")
    # The finer parities of long texts spare most of their sets the exchange.
    a, b = (full.select(F.col("doc_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("parity").alias(f"{x}_parity")) for x in "ab")
    differ = F.aggregate(F.zip_with("a_parity", "b_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    near = keep(near.join(a, "a").join(b, "b").where(differ <= F.col("a_n") + F.col("b_n") - 2 * measure.needed(
        F.col("a_n"), F.col("b_n"))).select("a", "b").distinct(), "nearer-pairs")
    a, b = (full.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return near.join(a, "a").join(b, "b").where(
        100 * both >= measure.percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b").distinct()


def similar_documents(docs: DataFrame, measure: Measure) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Null and empty texts have no shingles and link with nothing.  Rows
    with one id count as one document; a row without an id has no component.
    Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sets = keep(_describe(docs, measure), "shingle-sets")
    usable = sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    same = ["sum_a", "sum_b", "n"]
    folded = keep(usable.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    single = usable.join(folded.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    index = single.select("doc_id", "n", F.posexplode("first").alias("place", "shingle"))
    leaders = (index.groupBy("shingle").agg(F.count("*").alias("documents"), F.min(F.struct("place", "doc_id", "n")).alias("leader"))
               .where("documents > 1").select("shingle", "leader"))
    shared = keep(index.join(leaders, "shingle"), "shared-shingles")

    near_leader = shared.where((F.col("doc_id") != F.col("leader.doc_id")) & _may_link(
        measure, F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place")))
    links = keep(_check(near_leader.select(F.least("doc_id", "leader.doc_id").alias("a"),
                                           F.greatest("doc_id", "leader.doc_id").alias("b")), usable, docs, measure), "leader-links")
    groups = connected_components(links)

    member = keep(shared.drop("leader").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .withColumn("group", F.coalesce("component", "doc_id")).drop("component"), "members")
    matrix = member.groupBy("shingle", "group").agg(F.max(F.col("n") - F.col("place")).alias("most"), F.min("n").alias("smallest"))
    matrix = matrix.select("shingle", F.col("group").alias("other"), "most", "smallest")
    # A smaller group number opens the larger one, so that each pair of groups is looked at once.
    opened = member.join(matrix, "shingle").where(
        (F.col("group") < F.col("other"))
        & (F.least(F.col("n") - F.col("place"), "most") >= measure.needed(F.col("n"), F.greatest(
            F.col("smallest"), F.ceil(F.col("n") * measure.percent / 100 - 1e-9)))))
    inside = member.select("shingle", F.col("group").alias("other"), F.col("doc_id").alias("other_id"),
                           F.col("n").alias("other_n"), F.col("place").alias("other_place"))
    pairs = opened.join(inside, ["shingle", "other"]).where(
        _may_link(measure, F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place")))
    more = _check(pairs.select(F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b")),
                  usable, docs, measure)
    final = connected_components(links.unionByName(more))

    named = (folded.join(final.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select(*same, F.coalesce("component", "first_id").alias("component")))
    return sets.join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, measure: Measure) -> DataFrame:
    """The rows of ``docs`` without those that a component's smallest id makes superfluous.

    Rows without an id stay, and repeated rows of a kept id stay as they are.
    """
    found = similar_documents(docs, measure)
    extra = keep(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "superfluous")
    return docs.join(F.broadcast(extra) if extra.count() <= SENT_IDS else extra, "doc_id", "left_anti").select(*docs.columns)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_documents(spark, data_dir), Measure(words=3, percent=90))
