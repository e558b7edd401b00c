"""Block messages from the topic: validation, first copies and the consumer table.

Delivery is at least once, so a block can arrive several times; the first
copy in (arrived, slot, msg_offset) order is the one kept. Copies agree on
their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.timecols import epoch_seconds, utc_day

ARRIVAL_ORDER = ["arrived", "slot", "msg_offset"]
BLOCK_FIELDS = [f.name for f in schemas.BTC_BLOCK.fields]


def valid_blocks(decoded: DataFrame) -> DataFrame:
    """Valid btc_block messages with their position in the feed."""
    return decoded.where("valid").select(*ARRIVAL_ORDER, *BLOCK_FIELDS)


def first_copies(valid: DataFrame) -> DataFrame:
    """The first valid copy of each hash by arrival order, all columns kept.

    A grouped ``min_by`` combines copies map-side, so a hash delivered very
    many times is not gathered in one task.
    """
    others = [c for c in valid.columns if c != "hash"]
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        valid.groupBy("hash")
        .agg(F.min_by(F.struct(*others), order).alias("_m"))
        .select("hash", *[F.col("_m").getField(c).alias(c) for c in others])
    )


def feed_blocks(decoded: DataFrame) -> DataFrame:
    """The consumer's block table: one btc_block row per hash from valid messages."""
    return first_copies(valid_blocks(decoded)).select(*BLOCK_FIELDS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Rejected block messages with their slot, offset, reason and raw value."""
    return decoded.where(F.col("reason").isNotNull()).select("slot", "msg_offset", "arrived", "reason", "value")


def latest_blocks(blocks: DataFrame, k: int = 20) -> DataFrame:
    """The k newest blocks by (height, time, hash) descending, ranked 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most k rows per partition, so nothing unbounded is sorted.
    """
    top = blocks.orderBy(F.col("height").desc(), F.col("time").desc(), F.col("hash").desc()).limit(k)
    w = Window.orderBy(F.col("height").desc(), F.col("time").desc(), F.col("hash").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *BLOCK_FIELDS)


def arrival_lag(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: message count and approximate lag percentiles.

    lag = arrival in whole epoch seconds minus block time; every copy counts.
    ``percentile_approx`` keeps a bounded sketch per day and group, with rank
    error about n / accuracy.
    """
    arrived = epoch_seconds("arrived")
    lagged = valid.select(utc_day(arrived).alias("day"), (arrived - F.col("time")).alias("lag"))
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("p"),
    ).select("day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))
