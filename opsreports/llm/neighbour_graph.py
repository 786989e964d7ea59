"""A directed graph over unit vectors in which greedy walks find the nearest ones.

Every vector points to a few others.  A search keeps a beam of the nearest vectors
met so far and follows the edges of those it has not visited yet.  The graph is
built by the same search: what it meets on the way to a vector are that vector's
candidate neighbours.  Pruning takes the nearest candidate, drops all others that lie
clearly nearer to it than to the vector, and goes on with what is left.  So the few
edges point in different directions, and some of them reach far.

All functions work on many searches side by side, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Edges of each vector, and the beam of the searches that propose them.
DEGREE, BUILD_BEAM = 32, 64
#: A candidate is dropped when a chosen one is nearer to it by this factor in squared distance.
RELAXED = 1.2
#: Vectors whose searches run side by side, and beam places followed at once.
BATCH, FOLLOWED = 256, 4
_NONE = np.float32(-4)


@dataclass
class Graph:
    """Unit vectors, the edges of each (its own number fills free places) and the vector where searches begin."""

    vectors: np.ndarray
    edges: np.ndarray
    start: int


def beam_search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` vectors nearest to each query that a greedy walk finds, nearest first, and their similarities.

    Free places hold -1.
    """
    vectors, edges = graph.vectors, graph.edges
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1, np.int64)
    near = np.full((n, beam), _NONE, np.float32)
    ids[:, 0] = graph.start
    near[:, 0] = queries @ vectors[graph.start]
    open_ = ids >= 0
    met = np.zeros((n, len(vectors)), bool)
    met[:, graph.start] = True
    active = np.arange(n)
    while len(active):
        # Places are sorted, so the first open ones are the nearest.
        order = np.argsort(~open_[active], axis=1, kind="stable")[:, :FOLLOWED]
        follow = np.take_along_axis(open_[active], order, 1)
        from_ = np.take_along_axis(ids[active], order, 1)
        open_[active[:, None], order] = False
        query, place = np.nonzero(follow)
        to = edges[from_[query, place]]
        pair = np.unique(((active[query] * len(vectors))[:, None] + to).ravel())
        pair = pair[~met.ravel()[pair]]
        met.ravel()[pair] = True
        query, to = np.divmod(pair, len(vectors))
        found = np.einsum("ij,ij->i", queries[query], vectors[to])
        better = found > near[query, -1]
        query, to, found = query[better], to[better], found[better]
        if len(query):
            counts = np.bincount(query, minlength=n)
            changed = np.flatnonzero(counts)
            width = int(counts.max())
            column = np.arange(len(query)) - np.repeat(np.cumsum(counts[changed]) - counts[changed], counts[changed])
            row = np.repeat(np.arange(len(changed)), counts[changed])
            new_ids = np.full((len(changed), width), -1, np.int64)
            new_near = np.full((len(changed), width), _NONE, np.float32)
            new_ids[row, column], new_near[row, column] = to, found
            all_ids = np.concatenate([ids[changed], new_ids], 1)
            all_near = np.concatenate([near[changed], new_near], 1)
            all_open = np.concatenate([open_[changed], new_ids >= 0], 1)
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[changed] = np.take_along_axis(all_ids, best, 1)
            near[changed] = np.take_along_axis(all_near, best, 1)
            open_[changed] = np.take_along_axis(all_open, best, 1)
        active = active[open_[active].any(1)]
    return ids, near


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each node out of its row of candidates (-1 and repeats are free places)."""
    own = nodes[:, None]
    candidates = np.sort(candidates, axis=1)
    free = (candidates < 0) | (candidates == own)
    free[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    points = vectors[candidates]
    far = 2 - 2 * np.einsum("id,ikd->ik", vectors[nodes], points)
    far[free] = np.inf
    between = 2 - 2 * np.matmul(points, points.transpose(0, 2, 1))
    out = np.repeat(own, degree, 1)
    left, rows = far.copy(), np.arange(len(nodes))
    for k in range(degree):
        pick = left.argmin(1)
        some = left[rows, pick] < np.inf
        if not some.any():
            break
        out[some, k] = candidates[rows, pick][some]
        left[RELAXED * between[rows, pick] <= far] = np.inf
        left[rows, pick] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, seed: int = 0) -> Graph:
    """The graph over ``vectors`` (one or more unit vectors, all different).

    Vectors enter in batches that grow with the graph: each is searched for among
    those before it, gets edges to the pruned candidates, and these point back.
    """
    n = len(vectors)
    order = np.random.default_rng(seed).permutation(n)
    start = int((vectors @ vectors.mean(0)).argmax())
    order = np.concatenate([[start], order[order != start]])
    edges = np.repeat(np.arange(n)[:, None], degree, 1)
    graph, done = Graph(vectors, edges, start), 1
    while done < n:
        nodes = order[done:done + min(BATCH, done)]
        done += len(nodes)
        candidates = beam_search(graph, vectors[nodes], beam)[0]
        edges[nodes] = prune(vectors, nodes, candidates, degree)
        # Edges back: free places first; where none is left, the node's edges are pruned anew.
        to, back = edges[nodes].ravel(), np.repeat(nodes, degree)
        real = to != back
        order_ = np.argsort(to[real], kind="stable")
        to, back = to[real][order_], back[real][order_]
        target, first, count = np.unique(to, return_index=True, return_counts=True)
        new = np.full((len(target), int(count.max(initial=0))), -1, np.int64)
        new[np.repeat(np.arange(len(target)), count), np.arange(len(to)) - np.repeat(first, count)] = back
        for a in range(0, len(target), BATCH):
            some = target[a:a + BATCH]
            edges[some] = prune(vectors, some, np.concatenate([edges[some], new[a:a + BATCH]], 1), degree)
    return graph
