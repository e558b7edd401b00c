"""The live view: on every trigger, the concentration over the hour ending now.

It does not wait for late data. Each micro-batch appends the first copy of
every new block to a block table and then computes the window
(as_of - size, as_of] over all blocks received so far, where ``as_of`` is the
batch's processing time rounded down to the tick. Rows are appended to a
``live_view`` table, one for each state of a tick; ``read_live_view`` gives the
last state of every tick. A clock keeps the view going while no message arrives,
so that blocks leave it in time.
"""

from __future__ import annotations

import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens import schemas
from chainlens.operators import concentration as conc
from chainlens.operators import feed as feed_ops
from chainlens.sinks.tables import append_if_absent, read_table
from chainlens.sources.topics import decode_block_messages


def trailing_batch(
    spark: SparkSession, root: str, batch: DataFrame, as_of: int, size: int = conc.HOUR
) -> None:
    """Apply one micro-batch and write the view at ``as_of`` (epoch seconds)."""
    decoded = decode_block_messages(batch.where(F.col("topic") == "btc_block"))
    blocks_path = f"{root}/blocks"
    append_if_absent(spark, feed_ops.feed_blocks(decoded), blocks_path, ["hash"])
    blocks = read_table(spark, blocks_path, schemas.BTC_BLOCK)
    window = blocks.where((F.col("time") > as_of - size) & (F.col("time") <= as_of)).select(
        F.lit(as_of - size).cast("long").alias("window_start"),
        F.lit(as_of).cast("long").alias("window_end"),
        "miner",
        "rewards",
        "time",
    )
    rows = conc.window_metrics(conc.aggregate_placed(window)).select(*conc.MONITOR_COLUMNS)
    # A tick's blocks only ever grow in number, so their count tells its states apart.
    append_if_absent(spark, rows, f"{root}/live_view", ["window_end", "blocks"])


def read_live_view(spark: SparkSession, root: str) -> DataFrame:
    """One row for each tick, with all blocks received in it by any micro-batch."""
    states = read_table(spark, f"{root}/live_view", schemas.MONITOR_DATA)
    last = F.max_by(F.struct(*conc.MONITOR_COLUMNS), "blocks").alias("last")
    return states.groupBy("window_end").agg(last).select("last.*")


def start_trailing_view(
    messages: DataFrame,
    root: str,
    size: int = conc.HOUR,
    tick: int = 20,
    clock=_time.time,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the live view; by default it triggers every ``tick`` seconds.

    ``clock`` gives the current epoch time at each batch; the view's end is
    that time rounded down to the tick. Spark skips a trigger without new
    input, so a row for each second is read along with the messages.
    """
    spark = messages.sparkSession
    trigger = trigger or {"processingTime": f"{tick} seconds"}
    if "processingTime" in trigger:
        seconds = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        messages = messages.unionByName(seconds.select("timestamp").where("timestamp is not null").drop("timestamp"), allowMissingColumns=True)

    def _apply(batch: DataFrame, batch_id: int) -> None:
        now = int(clock())
        trailing_batch(spark, root, batch, now - now % tick, size)

    return (
        messages.writeStream.foreachBatch(_apply)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
