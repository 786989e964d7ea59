"""How a chain of document filters interacts, in every order in which it could run.

:func:`filter_failures` notes once which filters each document fails.  What an order of
the filters removes at each step depends on these sets of failures alone, so
:func:`audit_orders` counts them per part of the corpus and answers all orders from a
decision diagram over the counts.  The diagram's levels are the filters in their order,
and a path through it is a set of failures.  The path on which every filter passes
meets what each step removes.  Swapping two adjacent levels gives the next order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsreports.llm.tables import keep, read_documents

#: The filters by letter; bit i of a set of failures stands for letter i.
FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["documents", "good", "toxic"]


def filter_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failures`` of every row of ``docs`` (``doc_id, text, lang``); the part is the language.

    A document fails A with under 100 words, B when fewer than four in five words are
    distinct, C when over a tenth of its characters are A-Z, D when it holds one of
    ``#$%&*|`` and E when a row with a smaller id has the same text.  A null text is
    empty, a null language the part ``''``.  A row without an id never fails E, and
    rows that share their id don't make each other fail it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    rows = rows.select("doc_id", "part", "text", F.size("words").alias("words"),
                       F.size(F.array_distinct("words")).alias("distinct"))
    fails = [F.col("words") < 100,
             100 * F.col("distinct") < 80 * F.col("words"),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"),
             F.col("text").rlike(r"[#$%&*|]")]
    mask = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    # The texts are read once; from here on a digest stands for each.
    own = keep(rows.select("doc_id", "part", mask.alias("failures"), F.unhex(F.sha2("text", 256)).alias("digest")), "failures")
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return own.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failures") + F.when(copy, 16).otherwise(0)).alias("failures"))


class Diagram:
    """Counts of documents by their set of failures, as a decision diagram whose levels can be swapped.

    A node has a branch for passing the filter of its level and one for failing it;
    equal nodes exist once.  ``total`` holds the counts of all documents below a node.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.branches: list[tuple[int, int] | None] = []
        self.total: list[tuple[int, ...]] = []
        self._known: dict[tuple, int] = {}
        nothing = (0,) * len(next(iter(counts.values())))
        level = [self._leaf(counts.get(mask, nothing)) for mask in range(1 << filters)]
        while len(level) > 1:  # halves differ in the highest bit that is left, so the first filter comes to the root
            half = len(level) // 2
            level = [self._node(a, b) for a, b in zip(level[:half], level[half:])]
        self.root = level[0]

    def _add(self, key: tuple, branches: tuple[int, int] | None, total: tuple[int, ...]) -> int:
        if key not in self._known:
            self._known[key] = len(self.total)
            self.branches.append(branches)
            self.total.append(total)
        return self._known[key]

    def _leaf(self, total: tuple[int, ...]) -> int:
        return self._add(("leaf", *total), None, total)

    def _node(self, passed: int, failed: int) -> int:
        total = tuple(a + b for a, b in zip(self.total[passed], self.total[failed]))
        return self._add((passed, failed), (passed, failed), total)

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it."""
        done: dict[int, int] = {}

        def swapped(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.branches[node]
                if depth < level:
                    done[node] = self._node(swapped(passed, depth + 1), swapped(failed, depth + 1))
                else:
                    (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
                    done[node] = self._node(self._node(pp, fp), self._node(pf, ff))
            return done[node]

        self.root = swapped(self.root, 0)

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which all filters pass: the counts that each step keeps and removes."""
        node = self.root
        while self.branches[node]:
            node, failed = self.branches[node]
            yield self.total[node], self.total[failed]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to exchange with their right neighbours, one after the other, to meet all orders of ``n`` things once."""
    if n < 2:
        return
    others = adjacent_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1)  # the last thing moves to the front, and the others change places behind it
        swap = next(others, None)
        if swap is None:
            return
        yield swap + 1
        yield from range(n - 1)  # back to the end, and the others change places before it
        swap = next(others, None)
        if swap is None:
            return
        yield swap


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order for one part, from its counts by set of failures (``failures`` and :data:`COUNTS`)."""
    diagram = Diagram({int(r[0]): tuple(map(int, r[1:])) for r in counts[["failures", *COUNTS]].itertuples(index=False)},
                      len(FILTERS))
    order, rows = list(FILTERS), []

    def note() -> None:
        for step, (name, (kept, removed)) in enumerate(zip(order, diagram.steps()), 1):
            rows.append(("".join(order), step, name, kept[0], *removed))

    note()
    for place in adjacent_swaps(len(FILTERS)):
        diagram.swap(place)
        order[place], order[place + 1] = order[place + 1], order[place]
        note()
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    # A filter that runs first removes all it fails, one that runs last those that only it fails.
    fails = out[out.step == 1].groupby("filter").removed.first()
    alone = out[out.step == len(FILTERS)].groupby("filter").removed.first()
    out["redundant"] = out["filter"].map(fails) - out.removed
    out["unique_fails"] = out["filter"].map(alone)
    out["shapley"] = out["filter"].map(out.groupby("filter").removed.sum())
    out["part"] = counts.part.iloc[0]
    return out.drop(columns="filter")


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of every order of the filters does in each part.

    ``failures`` comes from :func:`filter_failures`; ``labels`` (``doc_id, quality,
    toxic``) marks good and toxic documents, and a document with several labels has
    each that any of them gives.  Returns ``part``, ``filter_order``, ``step`` (from 1)
    and counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter but were removed before), ``unique_fails`` (fail its filter
    only), ``good_lost`` and ``toxic_lost`` (removed by it), and ``shapley``, what its
    filter removes summed over all orders.  No documents give no rows.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failures.select("doc_id", "part", "failures").join(marks, "doc_id", "left").groupBy("part", "failures")
              .agg(F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"),
                   F.count_if(F.col("toxic") == 1).alias("toxic")))
    return counts.groupBy("part").applyInPandas(
        _audit_part, "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents."""
    return audit_orders(filter_failures(read_documents(spark, data_dir)), spark.read.parquet(f"{data_dir}/labels.parquet"))
