"""The monitor with Spark's own event-time machinery.

``withWatermark`` + ``dropDuplicatesWithinWatermark`` + two chained windowed
aggregations in append mode: per (window, miner) totals, then per window the
sorted list of those totals, from which the Gini index and top share are
computed exactly. State lives in Spark's state store under the query's
checkpoint, and a window is emitted once the watermark passes its end.

Spark advances the watermark between micro-batches, so within one batch no
message is judged late against another message of the same batch. The
per-message rule of ``chainlens.streaming.monitor`` is stricter; the two
agree whenever late messages arrive in a later micro-batch than the block
that moved the watermark past them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.functions.exact import floor_div, half_even_ratio, sats
from chainlens.operators import concentration as conc
from chainlens.sources.topics import decode_block_messages


def _gini_parts(xs: Column) -> tuple[Column, Column, Column]:
    """n, S and A = sum(i * x_i) of an ascending array of structs with field x."""
    n = F.size(xs)
    zero = F.lit(0).cast("decimal(38,0)")
    s = F.aggregate(xs, zero, lambda acc, e: (acc + e.getField("x")).cast("decimal(38,0)"))
    ranked = F.zip_with(F.sequence(F.lit(1), n), xs, lambda i, e: (e.getField("x") * i).cast("decimal(38,0)"))
    a = F.aggregate(ranked, zero, lambda acc, v: (acc + v).cast("decimal(38,0)"))
    return n, s, a


def watermarked_monitor(messages: DataFrame, size: int = conc.HOUR, delay: int = 7200) -> DataFrame:
    """Streaming monitor rows (MONITOR_DATA columns) from raw topic messages."""
    decoded = decode_block_messages(messages.where(F.col("topic") == "btc_block")).where("valid")
    blocks = (
        decoded.select("hash", "miner", "rewards", "time", F.timestamp_seconds("time").alias("ts"))
        .withWatermark("ts", f"{delay} seconds")
        .dropDuplicatesWithinWatermark(["hash"])
    )
    per_miner = blocks.groupBy(F.window("ts", f"{size} seconds").alias("w"), "miner").agg(
        sats(F.sum("rewards")).alias("x"), F.sum("time").alias("time_sum"), F.count(F.lit(1)).alias("blocks")
    )
    per_window = per_miner.groupBy("w").agg(
        F.sort_array(F.collect_list(F.struct("x", "miner"))).alias("xs"),
        F.sum("time_sum").alias("time_sum"),
        F.sum("blocks").alias("blocks"),
    )
    n, s, a = _gini_parts(F.col("xs"))
    top = F.element_at(F.col("xs"), -1).getField("x")
    num = a * 2 - (n + 1) * s
    return per_window.select(
        F.unix_seconds(F.col("w.start")).alias("window_start"),
        F.unix_seconds(F.col("w.end")).alias("window_end"),
        floor_div("time_sum", "blocks").alias("time"),
        half_even_ratio(num, n * s).alias("gini_index"),
        half_even_ratio(top, s).alias("max_hash_rate"),
        n.cast("long").alias("miners"),
        F.col("blocks").cast("long").alias("blocks"),
    )


def start_watermarked_monitor(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append closed windows to a Parquet folder; the file sink commits exactly once."""
    trigger = trigger or {"processingTime": "20 seconds"}
    return (
        watermarked_monitor(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
