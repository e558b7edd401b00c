"""The live trailing view against a direct computation; job parameters."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from chainlens.operators import feed as feed_ops
from chainlens.plans import loading, stream
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sources import LedgerTables
from chainlens.streaming.trailing import read_live_view, trailing_batch


def half_even(fr: Fraction) -> float:
    q, r = divmod(fr.numerator * 100, fr.denominator)
    if 2 * r > fr.denominator or (2 * r == fr.denominator and q % 2 == 1):
        q += 1
    return q / 100


def metrics(rows):
    per = defaultdict(Fraction)
    for miner, reward, _ in rows:
        per[miner] += Fraction(str(reward))
    xs = sorted((v, m) for m, v in per.items())
    n, s = len(xs), sum(v for v, _ in xs)
    a = sum((i + 1) * v for i, (v, _) in enumerate(xs))
    times = [t for _, _, t in rows]
    gini = None if s == 0 else half_even((2 * a - (n + 1) * s) / (n * s))
    share = None if s == 0 else half_even(xs[-1][0] / s)
    return sum(times) // len(times), gini, share, n, len(rows)


def test_trailing_view_matches_direct_computation(spark, sf001):
    valid = feed_ops.valid_blocks(LedgerData(spark, sf001).feed_decoded)
    firsts = feed_ops.first_copies(valid).select("miner", "rewards", "time", F.unix_seconds("arrived").alias("arr")).collect()
    seen = lambda r: max(r.arr + (-r.arr) % 20, r.time + (-r.time) % 20)
    ticks = {t for r in firsts for t in range(seen(r), r.time + 3600, 20)}
    want = {}
    for t in ticks:
        rows = [(r.miner, r.rewards, r.time) for r in firsts if r.arr + (-r.arr) % 20 <= t and t - 3600 < r.time <= t]
        if rows:
            want[t] = metrics(rows)
    got = {r.window_end: (r.time, r.gini_index, r.max_hash_rate, r.miners, r.blocks) for r in stream.monitor_trailing(spark, sf001).collect()}
    assert got == want


def test_trailing_batch_writes_the_hour_ending_at_as_of(spark, sf001):
    root = scratch_dir(spark, "test-trailing")
    feed = LedgerTables(spark, sf001).block_feed()
    t_max = feed_ops.valid_blocks(LedgerData(spark, sf001).feed_decoded).agg(F.max("time")).first()[0]
    trailing_batch(spark, root, feed, t_max)
    row = spark.read.parquet(f"{root}/live_view").first()
    assert row.window_end == t_max and row.window_start == t_max - 3600 and row.blocks >= 1


def test_pending_heights_respects_cap_and_limit(spark, sf001):
    latest = LedgerTables(spark, sf001).stored_blocks().agg(F.max("height")).first()[0]
    assert [r.height for r in loading.pending_heights(spark, sf001, cap=5).collect()] == list(range(latest + 1, latest + 6))
    assert loading.pending_heights(spark, sf001, limit=latest).count() == 0
    assert loading.pending_heights(spark, sf001, limit=latest + 2).count() == 2


def test_blocks_at_heights_range(spark, sf001):
    docs = LedgerTables(spark, sf001).block_docs()
    lo = docs.agg(F.min("height")).first()[0]
    got = loading.blocks_at_heights(spark, sf001, lo, lo + 9)
    want = docs.where(F.col("height").between(lo, lo + 9)).select("hash").distinct().count()
    assert got.count() == want
    assert got.agg(F.max("height")).first()[0] <= lo + 9
    assert math.isclose(loading.blocks_at_heights(spark, sf001, lo + 5, lo + 4).count(), 0)


def test_two_batches_in_one_tick_both_count(spark, sf001):
    root = scratch_dir(spark, "test-trailing-tick")
    feed = LedgerTables(spark, sf001).block_feed()
    t_max = feed_ops.valid_blocks(LedgerData(spark, sf001).feed_decoded).agg(F.max("time")).first()[0]
    day = 86_400
    odd = F.crc32("value") % 2 == 1
    trailing_batch(spark, f"{root}/parts", feed.where(odd), t_max, day)
    trailing_batch(spark, f"{root}/parts", feed.where(~odd), t_max, day)
    trailing_batch(spark, f"{root}/parts", feed.where(~odd), t_max, day)
    trailing_batch(spark, f"{root}/whole", feed, t_max, day)
    assert spark.read.parquet(f"{root}/parts/live_view").count() == 2
    assert read_live_view(spark, f"{root}/parts").collect() == read_live_view(spark, f"{root}/whole").collect()


def test_trailing_view_stream_uses_the_clock(spark, sf001):
    from chainlens import schemas
    from chainlens.streaming import start_trailing_view

    root = scratch_dir(spark, "test-trailing-stream")
    LedgerTables(spark, sf001).block_feed().write.parquet(f"{root}/in")
    t_max = feed_ops.valid_blocks(LedgerData(spark, sf001).feed_decoded).agg(F.max("time")).first()[0]
    stream = spark.readStream.schema(schemas.FEED).parquet(f"{root}/in")
    q = start_trailing_view(stream, f"{root}/view", clock=lambda: t_max + 20, trigger={"availableNow": True})
    q.awaitTermination()
    row = spark.read.parquet(f"{root}/view/live_view").first()
    assert row.window_end == t_max + 20 - (t_max + 20) % 20
    assert row.window_end - row.window_start == 3600 and row.blocks >= 1
