"""Graph traversals against direct Python computations on small made-up graphs."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from chainlens.operators import graph


def python_depths(nodes, edges):
    kids, indeg = defaultdict(list), defaultdict(int)
    for p, c in edges:
        kids[p].append(c)
        indeg[c] += 1
    depth = {n: 0 for n in nodes}
    q = deque(n for n in nodes if indeg[n] == 0)
    done = set()
    while q:
        v = q.popleft()
        done.add(v)
        for c in kids[v]:
            depth[c] = max(depth[c], depth[v] + 1)
            indeg[c] -= 1
            if indeg[c] == 0:
                q.append(c)
    return {n: (depth[n] if n in done else None) for n in nodes}


# Made-up spend graph: a chain that runs backwards in time once, a diamond,
# and a two-node cycle with a descendant.
NODES = [("a", 10), ("b", 20), ("c", 5), ("d", 40), ("e", 50), ("f", 60), ("x", 30), ("y", 31), ("z", 70), ("lone", 1)]
EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d"), ("d", "e"), ("b", "e"), ("e", "f"), ("x", "y"), ("y", "x"), ("y", "z")]


@pytest.mark.parametrize("buckets", [1, 2, 4])
def test_spend_depth_matches_python(spark, buckets):
    nodes = spark.createDataFrame(NODES, "txid string, time long")
    edges = spark.createDataFrame(EDGES, "parent string, child string")
    want = python_depths([n for n, _ in NODES], EDGES)
    got = {r.txid: r.depth for r in graph.spend_depth(nodes, edges, graph.Rounds(spark), buckets=buckets).collect()}
    assert got == want
    layered = {r.txid: r.depth for r in graph.spend_depth_layers(nodes, edges, graph.Rounds(spark)).collect()}
    assert layered == want


def test_cycle_across_buckets_falls_back_to_layers(spark):
    nodes = spark.createDataFrame([("p", 1), ("q", 100), ("r", 200)], "txid string, time long")
    edges = spark.createDataFrame([("p", "q"), ("q", "r"), ("r", "q")], "parent string, child string")
    got = {r.txid: r.depth for r in graph.spend_depth(nodes, edges, graph.Rounds(spark), buckets=3, max_rounds=3).collect()}
    assert got == {"p": 0, "q": None, "r": None}


def test_address_clusters_match_union_find(spark):
    pairs = [("t1", "A"), ("t1", "B"), ("t2", "B"), ("t2", "C"), ("t3", "D"), ("t4", "E"), ("t4", "D"), ("t5", "F")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_tx = defaultdict(list)
    for t, a in pairs:
        by_tx[t].append(a)
    for addrs in by_tx.values():
        for a in addrs:
            ra, rb = find(a), find(addrs[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for _, a in pairs:
        comp[find(a)].append(a)
    want = {a: (min(set(v)), len(set(v))) for v in comp.values() for a in v}
    df = spark.createDataFrame(pairs, "txid string, addr string")
    got = {r.addr: (r.cluster, r.size) for r in graph.address_clusters(df, graph.Rounds(spark)).collect()}
    assert got == want


def test_taint_counts_fewest_spends(spark):
    edges = spark.createDataFrame([("s", "a"), ("a", "b"), ("s", "b"), ("b", "c"), ("c", "s"), ("u", "v")], "parent string, child string")
    sources = spark.createDataFrame([("s",)], "txid string")
    got = {r.txid: r.hops for r in graph.taint(edges, sources, graph.Rounds(spark)).collect()}
    assert got == {"a": 1, "b": 1, "c": 2}


class Kept(graph.Rounds):
    """Notes the row count and the column types of everything that is stored between rounds."""

    def __init__(self, spark):
        super().__init__(spark)
        self.rows, self.types = [], []

    def keep(self, df, **counts):
        out, got = super().keep(df, **counts)
        self.rows.append(got["rows"])
        self.types.append({t for _, t in df.dtypes})
        return out, got


def test_rounds_of_clustering_shrink(spark):
    n, kept = 300, Kept(spark)
    pairs = spark.createDataFrame([(f"t{k}", f"a{k + j:03}") for k in range(n - 1) for j in (0, 1)], "txid string, addr string")
    found = graph.address_clusters(pairs, kept).collect()
    assert {(r.cluster, r.size) for r in found} == {("a000", n)} and len(found) == n
    assert kept.rows[4] < kept.rows[2] / 1.5


def test_rounds_of_taint_keep_only_numbers(spark):
    kept = Kept(spark)
    edges = spark.createDataFrame([(f"t{k}", f"t{k + 1}") for k in range(4)], "parent string, child string")
    got = {r.txid: r.hops for r in graph.taint(edges, spark.createDataFrame([("t0",)], "txid string"), kept).collect()}
    assert got == {f"t{k}": k for k in range(1, 5)}
    assert all(types == {"bigint"} for types in kept.types[1:])


def test_rounds_of_spend_depth_keep_only_what_buckets_tell_each_other(spark):
    kept, n = Kept(spark), 80
    nodes = spark.createDataFrame([(f"t{k:02}", k) for k in range(n)], "txid string, time long")
    edges = spark.createDataFrame([(f"t{k:02}", f"t{k + 1:02}") for k in range(n - 1)], "parent string, child string")
    got = {r.txid: (r.depth, r.parents) for r in graph.spend_depth(nodes, edges, kept, buckets=4).collect()}
    assert got == {f"t{k:02}": (k, min(k, 1)) for k in range(n)}
    assert len(kept.rows) <= 10 and kept.rows[4:] == [3] * len(kept.rows[4:])
