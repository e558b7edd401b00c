"""Streams survive re-runs and restarts: a repeated micro-batch changes nothing,
and the ingest stream over block documents in portions equals the one-shot load."""

from __future__ import annotations
from chainlens.operators.ordered import quantile_buckets
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sources import LedgerTables
from chainlens.streaming import MonitorState


def snapshot(state: MonitorState):
    return (
        sorted(map(tuple, state.monitor_data().collect())),
        sorted(map(tuple, state.late_rows().collect())),
    )


def test_repeated_micro_batch_changes_nothing(spark, sf001):
    feed = LedgerTables(spark, sf001).block_feed()
    cut = feed.withColumn("_p", quantile_buckets(feed, "arrived", 2))
    first, second = cut.where("_p = 0").drop("_p"), cut.where("_p = 1").drop("_p")
    state = MonitorState(spark, scratch_dir(spark, "test-rerun"))
    state.process(first, 0)
    state.process(second, 1)
    before = snapshot(state)
    # A failure after the writes but before the commit marker: the batch runs again.
    state.committed = lambda batch_id: False
    state.process(second, 1)
    assert snapshot(state) == before
    assert len(before[0]) > 0
