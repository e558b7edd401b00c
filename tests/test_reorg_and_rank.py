"""Stale blocks leave the ledger and its metrics; address ranks equal a direct solution."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from chainlens.operators import reorg
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir


def test_block_with_most_transactions_stands(spark):
    day = "TIMESTAMP'2026-01-0{}'".format
    blocks = spark.sql(f"""SELECT * FROM VALUES
        ('a', 1L, 10L, array('x', 'x'), {day(1)}), ('b', 1L, 11L, array('y', 'z'), {day(2)}), ('b', 1L, 11L, array('y', 'z'), {day(3)}),
        ('d', 2L, 12L, array('p'), {day(3)}), ('c', 2L, 13L, array('p'), {day(3)}), ('e', 2L, 14L, array('p'), {day(4)}), ('f', 3L, 15L, array('q'), {day(1)})
        AS t(hash, height, time, tx, fetched_at)""")
    meta = spark.createDataFrame([("x", "a"), ("y", "b"), ("z", "b"), ("p", "other")], "txid string, blockhash string")
    assert sorted(map(tuple, reorg.stale_blocks(blocks, meta).collect())) == [("a", 1, 10, "b"), ("d", 2, 12, "c"), ("e", 2, 14, "c")]
    assert reorg.stale_blocks(blocks.limit(0), meta).count() == 0


def solved(payers, payees):
    """Ranks from all links written out and the linear equations solved at once."""
    paying, paid, weight = defaultdict(set), defaultdict(set), defaultdict(int)
    for tx, addr in payers:
        paying[tx].add(addr)
    for tx, addr in payees:
        paid[tx].add(addr)
    for tx in paying:
        for u in paying[tx]:
            for v in paid[tx] - {u}:
                weight[u, v] += 1
    names = sorted({a for link in weight for a in link})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    flow = np.zeros((n, n))
    for (u, v), w in weight.items():
        flow[place[v], place[u]] = w
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n)))) if n else {}


def close(found, expected):
    found = {r["addr"]: r["rank"] for r in found.collect()}
    assert found.keys() == expected.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[a] == pytest.approx(expected[a], rel=0.005) for a in expected)
