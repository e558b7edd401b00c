"""The monitor over the topic feed: late-data rule, emitted windows and merges.

``monitor_stream`` runs the live stream (``chainlens.streaming.monitor``)
over the exported feed. The other jobs replay the whole feed through the
same operators the stream applies to each micro-batch, so their results are
what the stream emits once it has read every message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import concentration as conc
from chainlens.operators import feed as feed_ops
from chainlens.operators import late
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sinks import append_if_absent, merge_by_key
from chainlens.sources.tables import read_stream
from chainlens.streaming.assembly import ASSEMBLED, read_assembled, start_assembly
from chainlens.streaming.incoming import INCOMING, start_incoming_blocks
from chainlens.streaming.monitor import MonitorState, start_monitor
from chainlens.streaming.sessions import read_sessions, start_sessions

SLIDING_SLIDE = 1200
TRAILING_TICK = 20


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.valid_blocks(LedgerData(spark, data_dir).feed_decoded)


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly concentration rows the monitor stream emits once each window has closed.

    Runs the Structured Streaming monitor over the exported feed as a file
    source, catching up in one availableNow run from a fresh checkpoint, and
    returns the monitor_data table it wrote.
    """
    state = MonitorState(spark, scratch_dir(spark, "monitor-stream"))
    messages = read_stream(spark, LedgerData(spark, data_dir).tables.path("block_feed"), schemas.FEED)
    start_monitor(messages, state, {"availableNow": True}).awaitTermination()
    return state.monitor_data()


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block messages the monitor drops as too late, with how late they were."""
    _, dropped = late.replay(_valid(spark, data_dir))
    return dropped


def feed_monitor_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour windows every twenty minutes over the feed, emitted once closed."""
    emitted, _ = late.replay(_valid(spark, data_dir), slide=SLIDING_SLIDE)
    return emitted


def monitor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """monitor_data after merging windows recomputed with the late messages.

    The stream's emitted rows are stored first. Windows that hold a late
    message, or that the stream had not closed, are recomputed from every
    block received (one per hash) and replace the stored rows by key.
    """
    valid = _valid(spark, data_dir)
    classified = late.classify(valid)
    final_wm = valid.agg((F.max("time") - F.lit(late.DEFAULT_DELAY)).alias("final_wm"))
    placed = late.open_windows(classified).crossJoin(F.broadcast(final_wm))
    emitted = late.final_windows(placed, F.col("final_wm"))

    root = scratch_dir(spark, "monitor-upsert")
    path = f"{root}/monitor_data"
    append_if_absent(spark, emitted, path, schemas.MONITOR_KEYS)

    blocks = feed_ops.first_copies(valid).select(*feed_ops.BLOCK_FIELDS)
    placed_all = conc.assign_windows(blocks, conc.HOUR)
    stored_keys = spark.read.parquet(path).select("window_start")
    changed = (
        conc.assign_windows(classified.where("late"), conc.HOUR)
        .select("window_start")
        .unionByName(placed_all.select("window_start").join(stored_keys, "window_start", "left_anti"))
        .distinct()
    )
    recomputed = conc.window_metrics(
        conc.aggregate_placed(placed_all.join(changed, "window_start", "left_semi"))
    ).select(*conc.MONITOR_COLUMNS)
    merged = merge_by_key(spark, recomputed, path, ["window_start"], root)
    return spark.read.parquet(merged).select(*conc.MONITOR_COLUMNS)


def monitor_trailing(spark: SparkSession, data_dir: str, size: int = conc.HOUR, tick: int = TRAILING_TICK) -> DataFrame:
    """The live view replayed: every 20 seconds, the trailing hour, as long as it holds a block.

    At tick T the view covers blocks received by T (first copies) whose time
    lies in (T - size, T], without waiting for late data. Each block is
    copied to the ticks it is visible at, at most size / tick of them. A tick
    at which nothing arrived is reported like any other.
    """
    valid = _valid(spark, data_dir)
    blocks = feed_ops.first_copies(valid)
    arrived = F.unix_seconds("arrived")
    blocks = blocks.withColumn("arrival_tick", arrived + F.pmod(-arrived, F.lit(tick)))
    t = F.col("time")
    first_tick = F.greatest(F.col("arrival_tick"), t + F.pmod(-t, F.lit(tick)))
    last_tick = t + F.lit(size - 1) - F.pmod(t + F.lit(size - 1), F.lit(tick))
    visible = blocks.where(first_tick <= last_tick).withColumn(
        "as_of", F.explode(F.sequence(first_tick, last_tick, F.lit(tick)))
    )
    placed = visible.select(
        (F.col("as_of") - F.lit(size)).alias("window_start"), F.col("as_of").alias("window_end"), "miner", "rewards", "time"
    )
    return conc.window_metrics(conc.aggregate_placed(placed)).select(*conc.MONITOR_COLUMNS)


def incoming_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block of the topic once, as the live feed passes it on: its first message."""
    root = scratch_dir(spark, "incoming-blocks")
    messages = read_stream(spark, LedgerData(spark, data_dir).tables.path("block_feed"), schemas.FEED)
    start_incoming_blocks(messages, root, {"availableNow": True}).awaitTermination()
    return spark.read.schema(INCOMING).parquet(f"{root}/rows")


def block_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks all of whose transactions have arrived, joined from the streams of both kinds of documents."""
    root = scratch_dir(spark, "block-assembly")
    tables = LedgerData(spark, data_dir).tables
    blocks = read_stream(spark, tables.path("block_docs"), schemas.BLOCK_DOC)
    txs = read_stream(spark, tables.path("tx_docs"), schemas.TX_DOC)
    start_assembly(blocks, txs, root, {"availableNow": True}).awaitTermination()
    return read_assembled(spark.read.schema(ASSEMBLED).parquet(f"{root}/rows"))


def mining_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of blocks that one miner found in quick succession, as the stream over the topic keeps them."""
    root = scratch_dir(spark, "mining-sessions")
    messages = read_stream(spark, LedgerData(spark, data_dir).tables.path("block_feed"), schemas.FEED)
    start_sessions(messages, root, {"availableNow": True}).awaitTermination()
    return read_sessions(spark, root)


JOBS = (
    "mining_sessions",
    "incoming_blocks",
    "block_assembly",
    "monitor_stream",
    "late_feed_rows",
    "feed_monitor_sliding",
    "monitor_upsert",
    "monitor_trailing",
)
