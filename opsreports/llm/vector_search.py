"""Nearest neighbours by cosine over a sharded graph index.

:func:`build_index` deals the vectors to shards of bounded size, builds a
:mod:`~opsreports.llm.neighbour_graph` over each and stores one row per shard.
:func:`search_index` sends the queries to every shard in blocks of bounded size, keeps
the best few of each task and merges them.  Similarities that rank the result are
computed in double precision from the original vectors.

Many rows may hold the same vector.  It enters the index once, with the smallest ids
of its rows: no other row of it can be among the nearest, since ties go to smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsreports.llm.neighbour_graph import BATCH, Graph, beam_search, build_graph
from opsreports.llm.tables import keep

#: Vectors in a shard, and bytes of them at most.
SHARD_ROWS, SHARD_BYTES = 10_000, 64 << 20
#: Vectors that a search keeps in view in each shard: more find more of the true neighbours and take longer.
SEARCH_BEAM = 128
#: Bytes of query vectors that are sent to all tasks at once.
QUERY_BYTES = 16 << 20


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the rows that take part.

    Left out are rows without an id or a vector, zero vectors, those with a null, NaN
    or infinite component, and vectors of another length than the commonest.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == F.lit(common.n if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, also from components whose squares leave the range of doubles."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the graph over all vectors of the partition."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    vectors = _matrix(table["embedding"].chunk(0))
    ids = table["ids"].chunk(0)
    graph = build_graph(_unit(vectors).astype(np.float32))
    yield pa.RecordBatch.from_pydict({
        "size": pa.array([len(vectors)], pa.int32()), "start": pa.array([graph.start], pa.int32()),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "edges": pa.array([graph.edges.astype(np.int32).tobytes()], pa.binary()),
        "id_counts": pa.array([np.diff(ids.offsets.to_numpy())], pa.list_(pa.int32())),
        "ids": pa.array([ids.flatten().to_numpy()], pa.list_(pa.int64()))})


def build_index(vectors: DataFrame, most: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The stored index of ``vectors`` (``vec_id, embedding``), for searches of up to ``most`` neighbours.

    Every usable row is in it (see :func:`usable`); repeated rows count once.
    """
    rows = usable(vectors)
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    # One more than a search returns: a query's own row is left out of its result.
    different = (rows.withColumn("place", place).where(F.col("place") <= most + 1)
                 .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    different = keep(different, "different-vectors")
    count, width = different.agg(F.count("*"), F.max(F.size("embedding"))).first()
    shards = max(1, -(-count // max(1, min(shard_rows, SHARD_BYTES // (8 * (width or 1))))))
    dealt = different.repartitionById(shards, F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return keep(dealt.mapInArrow(_build_shard, "size int, start int, vectors binary, edges binary, "
                                 "id_counts array<int>, ids array<long>"), "vector-index")


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of each query with the largest score, ties to smaller ids, in this order."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    first = np.searchsorted(query, query, "left")
    top = np.arange(len(query)) - first < k
    return query[top], vec_id[top], score[top]


def _search_shard(graph: Graph, exact: np.ndarray, id_counts: np.ndarray, ids: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, ...]:
    """(place of the query, id, similarity) of the ``k`` best rows of one shard for each query."""
    first = np.cumsum(id_counts) - id_counts
    out = []
    for a in range(0, len(queries), BATCH):
        some = queries[a:a + BATCH]
        near = beam_search(graph, some.astype(np.float32), beam)[0][:, :2 * k + 2]  # room for ties within single precision
        query, place = np.nonzero(near >= 0)
        node = near[query, place]
        score = np.clip(np.einsum("ij,ij->i", some[query], exact[node]), -1, 1)
        times = id_counts[node]
        row = np.repeat(np.arange(len(node)), times)
        vec_id = ids[first[node][row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)]
        other = vec_id != query_ids[a:a + BATCH][query[row]]
        out.append(_best(query[row][other] + a, vec_id[other], score[row][other], k))
    return tuple(np.concatenate(column) for column in zip(*out))


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` rows of the index nearest to each row of ``queries`` (``vec_id, embedding``), as far as searches find them.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine; ties
    go to smaller ids.  A query's own id is no answer to it.  Queries that are not
    :func:`usable` get no rows, and repeated ones are answered once.
    """
    spark = queries.sparkSession
    asked = keep(usable(queries).dropDuplicates(["vec_id"]), "query-vectors")
    count, width = asked.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = max(1, -(-count * 8 * (width or 1) // QUERY_BYTES))
    found = None
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        shared = spark.sparkContext.broadcast((table["vec_id"].to_numpy(), _unit(_matrix(table["embedding"].chunk(0)))))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, vectors = shared.value
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for batch in batches:
                for row in range(batch.num_rows):
                    size, start, stored, edges, id_counts, ids = (batch.column(i)[row] for i in range(6))
                    exact = _unit(np.frombuffer(stored.as_buffer(), np.float64).reshape(size.as_py(), -1))
                    if exact.shape[1] != vectors.shape[1]:
                        continue
                    links = np.frombuffer(edges.as_buffer(), np.int32).reshape(len(exact), -1)
                    graph = Graph(exact.astype(np.float32), links, start.as_py())
                    more = _search_shard(graph, exact, id_counts.values.to_numpy(), ids.values.to_numpy(), query_ids,
                                         vectors, k, beam)
                    best = _best(*(np.concatenate(pair) for pair in zip(best, more)), k)
            if len(best[0]):
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[best[0]], "vec_id": best[1], "score": best[2]})

        part = index.mapInArrow(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five nearest other rows of each embedding whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % every == 0))
