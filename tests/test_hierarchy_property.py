"""Any-depth hierarchy against a brute-force walk, on random pointer tables with loops and broken links."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from opsreports.operators.hierarchy import agent_downline_size, agent_root_master
from tests.frames import frame


def walk(parents: dict[int, int | None]):
    """Root, depth, dangling and loop flags, and the set of agents above each agent, by following pointers."""
    result, above = {}, {a: set() for a in parents}
    for a in parents:
        path, cur, dangling, loop = [a], a, False, False
        while True:
            p = parents[cur]
            if p is None or p == cur:
                break
            if p not in parents:
                dangling = True
                break
            if p in path:
                loop = True
                break
            path.append(p)
            cur = p
        if loop:
            cycle = path[path.index(parents[cur]):]
            root = min(cycle)
            depth = path.index(root)
        else:
            root, depth = path[-1], len(path) - 1
        result[a] = (root, depth, dangling, loop)
        for b in path[1:]:
            above[b].add(a)
    direct = {a: sum(1 for x, p in parents.items() if p == a and x != a) for a in parents}
    return result, {a: (direct[a], len(above[a])) for a in parents}


pointers = st.integers(min_value=1, max_value=14).flatmap(
    lambda n: st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=n + 2)), min_size=n, max_size=n))


@settings(max_examples=6, deadline=None)
@given(pointers)
def test_root_and_downline_match_a_walk(spark, targets):
    parents = {i + 1: p for i, p in enumerate(targets)}
    agents = frame(spark, "agents", [{"agent_id": a, "parent_id": p, "status": "ACTIVE",
                                      "created_ts": "2023-01-01 00:00:00"} for a, p in parents.items()])
    roots, downline = walk(parents)
    got = {r.agent_id: (r.root_id, r.depth, r.dangling, r.in_loop) for r in agent_root_master(agents).collect()}
    assert got == roots
    got = {r.agent_id: (r.direct_reports, r.downline) for r in agent_downline_size(agents).collect()}
    assert got == downline
