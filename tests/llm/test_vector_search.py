"""Vector search against comparing each query with all rows."""

from __future__ import annotations

import numpy as np
import pytest

from opsreports.llm.vector_search import build_index, search_index

SCHEMA = "vec_id long, embedding array<float>, ids string, score int"


def exact(rows, queries, k):
    """(id, cosine) of the true nearest rows of each query."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in good:
            a = good[q]
            found = [(-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in good.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in found)[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("shard_rows", [10_000, 400])
def test_search_finds_nearly_all_true_neighbours(spark, shard_rows):
    r = np.random.default_rng(4)
    centres = r.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] * (i % 3) + r.normal(size=24)).astype("f4").tolist()) for i in range(1500)]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    queries = range(0, 1500, 50)
    got = found(search_index(build_index(vectors, shard_rows=shard_rows), vectors.where("vec_id % 50 = 0")))
    true = exact(rows, queries, 5)
    assert set(got) == set(true) and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.97 * 5 * len(true)
    scores = {q: {i: np.dot(rows[q][1], rows[i][1]) / np.linalg.norm(rows[q][1]) / np.linalg.norm(rows[i][1]) for i, _ in got[q]}
              for q in got}
    assert all(abs(score - scores[q][i]) < 1e-12 for q, near in got.items() for i, score in near)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 2.0]) for i in range(100, 140)] + [(i, [float(i), 1.0, 0.0]) for i in range(1, 5)]
    rows += [(50, None), (51, [0.0, 0.0, 0.0]), (52, [1.0, None, 1.0]), (53, [1.0, float("nan"), 0.0]),
             (54, [float("inf"), 0.0, 0.0]), (55, []), (56, [1e-30, 2e-30, 2e-30]), (100, [1.0, 2.0, 2.0])]
    vectors = spark.createDataFrame([(*row, None, None) for row in rows] + [(None, [1.0, 0.0, 0.0], "", 1), (57, [1.0, 1.0], "", 1)],
                                    SCHEMA)
    got = found(search_index(build_index(vectors, most=3), vectors, k=3))
    assert set(got) == {*range(100, 140), 1, 2, 3, 4, 56}
    assert [i for i, _ in got[139]] in ([100, 101, 102], [56, 100, 101])  # the tiny copy rounds on its own
    assert 100 not in [i for i, _ in got[100]] and len(got[100]) == 3
    assert [i for i, _ in got[4]][:2] == [3, 2]
    few = vectors.where("vec_id IN (1, 2, 3)")
    assert {q: len(v) for q, v in found(search_index(build_index(few), few)).items()} == {1: 2, 2: 2, 3: 2}
    assert search_index(build_index(vectors.where("false")), vectors).count() == 0
    assert search_index(build_index(few), vectors.where("false")).count() == 0
