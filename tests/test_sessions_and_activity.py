"""Mining sessions from the stream and in one batch, and active addresses from stored sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import activity, feed as feed_ops, sessions
from chainlens.plans import oracle_sql
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sources import LedgerTables
from chainlens.streaming import read_sessions, start_sessions
from tests.oracle import assert_matches

DAY = 86400


def test_sessions_follow_late_blocks_across_restarts(spark, sf0001):
    root, feed = scratch_dir(spark, "test-sessions"), LedgerTables(spark, sf0001).block_feed()
    for part in (1, 0):
        feed.where(F.pmod(F.xxhash64("value"), F.lit(2)) == part).write.mode("append").parquet(f"{root}/in")
        start_sessions(spark.readStream.schema(schemas.FEED).parquet(f"{root}/in"), f"{root}/out", {"availableNow": True}).awaitTermination()
    assert_matches(read_sessions(spark, f"{root}/out").select("miner", "start_time", "end_time", "blocks", "rewards"), oracle_sql("mining_sessions"), sf0001)
    batch = sessions.mining_sessions(feed_ops.first_copies(feed_ops.valid_blocks(LedgerData(spark, sf0001).feed_decoded)))
    assert assert_matches(batch, oracle_sql("mining_sessions"), sf0001) > 10


def test_a_pause_of_the_gap_ends_a_session(spark):
    rows = [("a", 0), ("a", 3599), ("a", 7199), ("a", 7199), ("A", 1), ("b", -10), ("b", 3589), ("b", 7189)]
    blocks = spark.createDataFrame(rows, "miner string, time long").withColumn("rewards", F.lit(1).cast("decimal(16,8)"))
    found = sessions.mining_sessions(blocks).select("miner", "start_time", "end_time", "blocks").collect()
    assert sorted(map(tuple, found)) == [("A", 1, 1, 1), ("a", 0, 3599, 2), ("a", 7199, 7199, 2), ("b", -10, 3589, 2), ("b", 7189, 7189, 1)]


def test_active_addresses_added_by_day_stay_within_two_percent(spark):
    seen = {day: [f"addr{(day * 700 + k) % 9000}" for k in range(3000)] for day in range(40) if day not in (3, 20)}
    rows = [(a, day * DAY + k % DAY) for day, addrs in seen.items() for k, a in enumerate(addrs)] + [("nonstandard", 5)]
    outputs = spark.createDataFrame(rows, "addr string, time long")
    path = f"{scratch_dir(spark, 'test-active')}/days"
    for end in (1, 2, 19, 40):
        activity.add_days(outputs.where(F.col("time") < end * DAY), path)
    found = {(r["day"] - dt.date(1970, 1, 1)).days: r for r in activity.rolling_active(activity.read_days(spark, path)).collect()}
    assert sorted(found) == list(range(40))
    for day, row in found.items():
        for n in (7, 30):
            exact = len({a for d in range(day - n + 1, day + 1) for a in seen.get(d, ())})
            assert abs(row[f"active_{n}d"] - exact) <= 0.02 * exact


def test_no_outputs_give_no_days(spark):
    path = f"{scratch_dir(spark, 'test-active')}/days"
    activity.add_days(spark.createDataFrame([], "addr string, time long"), path)
    assert activity.rolling_active(activity.read_days(spark, path)).count() == 0
