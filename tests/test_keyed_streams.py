"""Streams with state for each key: any reading order and any restart give the same rows, each once."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import feed as feed_ops
from chainlens.plans import oracle_sql
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sources import LedgerTables
from chainlens.streaming import start_assembly, start_incoming_blocks, start_trailing_view
from chainlens.streaming.assembly import read_assembled
from tests.oracle import assert_matches

ONCE = {"availableNow": True}


def test_blocks_are_assembled_in_any_order_across_restarts(spark, sf0001):
    root, tables = scratch_dir(spark, "test-assembly"), LedgerTables(spark, sf0001)
    folders = {"blocks": (tables.block_docs(), schemas.BLOCK_DOC), "txs": (tables.tx_docs(), schemas.TX_DOC)}
    order = [(name, part) for name in folders for part in range(2)]
    random.Random(1).shuffle(order)
    for name, (docs, _) in folders.items():
        docs.limit(0).write.parquet(f"{root}/{name}")
    for name, part in order:
        docs = folders[name][0]
        docs.where(F.pmod(F.xxhash64("fetched_at", docs.columns[0]), F.lit(2)) == part).write.mode("append").parquet(f"{root}/{name}")
        streams = [spark.readStream.schema(schema).parquet(f"{root}/{n}") for n, (_, schema) in folders.items()]
        start_assembly(*streams, f"{root}/out", ONCE).awaitTermination()
    released = spark.read.parquet(f"{root}/out/rows")
    assert released.exceptAll(released.distinct()).isEmpty()
    assert assert_matches(read_assembled(released), oracle_sql("block_assembly"), sf0001) > 5


def test_incoming_blocks_pass_once_across_restarts(spark, sf0001):
    root, feed = scratch_dir(spark, "test-incoming"), LedgerTables(spark, sf0001).block_feed()
    middle = feed.agg(F.percentile_approx(F.unix_micros("arrived"), 0.5)).first()[0]
    for part in (F.unix_micros("arrived") <= middle, F.unix_micros("arrived") > middle):
        feed.where(part).write.mode("append").parquet(f"{root}/in")
        start_incoming_blocks(spark.readStream.schema(schemas.FEED).parquet(f"{root}/in"), f"{root}/out", ONCE).awaitTermination()
    assert assert_matches(spark.read.parquet(f"{root}/out/rows"), oracle_sql("incoming_blocks"), sf0001) > 10


def test_live_view_ticks_without_messages(spark, sf0001):
    root = scratch_dir(spark, "test-idle-view")
    LedgerTables(spark, sf0001).block_feed().write.parquet(f"{root}/in")
    now = [feed_ops.valid_blocks(LedgerData(spark, sf0001).feed_decoded).agg(F.max("time")).first()[0]]

    def clock() -> int:
        now[0] += 20
        return now[0]

    messages = spark.readStream.schema(schemas.FEED).parquet(f"{root}/in")
    query = start_trailing_view(messages, f"{root}/view", clock=clock, trigger={"processingTime": "1 second"})
    try:
        until = time.time() + 120
        while time.time() < until and query.isActive and len([p for p in query.recentProgress if p["numInputRows"]]) < 3:
            time.sleep(0.5)
    finally:
        query.stop()
    ends = [r[0] for r in spark.read.parquet(f"{root}/view/live_view").select("window_end").distinct().orderBy("window_end").collect()]
    assert len(ends) >= 2 and all(b - a == 20 for a, b in zip(ends, ends[1:]))
