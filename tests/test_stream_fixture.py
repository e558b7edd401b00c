"""The monitor stream across restarts: duplicates, boundaries, late rows.

Three runs each add one file of messages (made up for the test) and restart
an availableNow query on the same state folder. Every reward is 10.
"""

from __future__ import annotations

import json
import datetime as dt

from chainlens import schemas
from chainlens.session import scratch_dir
from chainlens.streaming.monitor import MonitorState, file_messages, start_monitor

T0 = 1704067200

RUNS = [
    [("a", "A", 0), ("b", "B", 600), ("c", "A", 1200), ("c", "A", 1200), ("d", "C", 1801), ("e", "B", 3600)],
    [("f", "A", 3000), ("g", "Z", 21600)],
    [("h", "B", 100), ("i", "Z", 43200)],
]

EXPECTED = [
    [],
    [(0, 1320, 0.27, 0.60), (3600, 3600, 0.0, 1.0)],
    [(21600, 21600, 0.0, 1.0)],
]


def messages(spark, run, start_offset):
    rows = []
    for k, (h, miner, t) in enumerate(run):
        value = json.dumps({"hash": h, "height": 1, "time": T0 + t, "nTx": 1, "miner": miner, "rewards": 10})
        arrived = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=start_offset + k)
        rows.append(("btc_block", 0, start_offset + k, arrived, value))
    rows.append(("btc_block", 1, start_offset, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "{cut"))
    return spark.createDataFrame(rows, schemas.FEED)


def test_stream_emits_closed_windows_once_across_restarts(spark):
    root = scratch_dir(spark, "stream-fixture")
    state = MonitorState(spark, f"{root}/state")
    offset = 0
    seen = set()
    for i, run in enumerate(RUNS):
        messages(spark, run, offset).coalesce(1).write.parquet(f"{root}/inbox/run-{i}")
        offset += 100
        q = start_monitor(file_messages(spark, f"{root}/inbox/run-*"), state, {"availableNow": True})
        q.awaitTermination()
        rows = state.monitor_data().collect()
        new = sorted(
            (r.window_start - T0, r.time - T0, r.gini_index, r.max_hash_rate)
            for r in rows
            if (r.window_start, r.window_end) not in seen
        )
        assert new == sorted(EXPECTED[i]), i
        seen |= {(r.window_start, r.window_end) for r in rows}
    late = [(r.hash, r.lateness) for r in state.late_rows().collect()]
    assert late == [("h", 14400 - 100)]
    assert spark.read.parquet(state.path("quarantine")).count() == 3


def test_watermarked_monitor_on_the_same_runs(spark):
    from chainlens.streaming.watermarked import start_watermarked_monitor

    root = scratch_dir(spark, "stream-fixture-watermarked")
    offset = 0
    for i, run in enumerate(RUNS):
        messages(spark, run, offset).coalesce(1).write.parquet(f"{root}/inbox/run-{i}")
        offset += 100
        q = start_watermarked_monitor(
            file_messages(spark, f"{root}/inbox/run-*"), f"{root}/out", f"{root}/ckpt", {"availableNow": True}
        )
        q.awaitTermination()
    rows = spark.read.parquet(f"{root}/out").collect()
    got = sorted((r.window_start - T0, r.time - T0, r.gini_index, r.max_hash_rate) for r in rows)
    assert got == sorted(sum(EXPECTED, []))
