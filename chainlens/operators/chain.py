"""Chain-shape checks over blocks ordered by height.

Height order is global, so running values (previous block, running maximum,
streak starts) are computed with the quantile-bucket helpers in
``chainlens.operators.ordered`` rather than unpartitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.timecols import utc_day
from chainlens.operators import normalize
from chainlens.operators.ordered import prefix_max_before, previous_values


def one_per_height(blocks: DataFrame) -> DataFrame:
    """At each height, the block with the smallest hash (all columns kept)."""
    others = [c for c in blocks.columns if c != "height"]
    return blocks.groupBy("height").agg(F.min_by(F.struct(*others), F.col("hash")).alias("_b")).select(
        "height", *[F.col("_b").getField(c).alias(c) for c in others]
    )


def block_intervals(block_docs: DataFrame) -> DataFrame:
    """Per chosen block: time minus the time at the previous present height."""
    per = one_per_height(normalize.distinct_blocks(block_docs).select("hash", "height", "time"))
    with_prev = prefix_max_before(per, ["height"], "height", "prev_height")
    prev = per.select(F.col("height").alias("prev_height"), F.col("time").alias("prev_time"))
    return with_prev.join(prev, "prev_height", "left").withColumn("interval", F.col("time") - F.col("prev_time"))


def block_interval_stats(block_docs: DataFrame) -> DataFrame:
    """Per UTC day of block time: blocks and the mean, min, max and negative intervals."""
    return block_intervals(block_docs).groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg("interval").alias("mean_interval"),
        F.min("interval").alias("min_interval"),
        F.max("interval").alias("max_interval"),
        F.count(F.when(F.col("interval") < 0, 1)).alias("negative"),
    )


def block_time_anomalies(block_docs: DataFrame, ahead_by: int = 7200, lookback: int = 11) -> DataFrame:
    """Blocks whose time runs backwards, or far ahead of the recent median."""
    blocks = normalize.distinct_blocks(block_docs).select("hash", "height", "time")
    per_height = blocks.groupBy("height").agg(F.max("time").alias("hmax"))
    running = prefix_max_before(per_height, ["height"], "hmax", "prev_time").select("height", "prev_time")
    backwards = (
        blocks.join(running, "height")
        .where(F.col("time") < F.col("prev_time"))
        .select("hash", F.lit("backwards").alias("kind"), "height", "time", F.col("prev_time").alias("reference"))
    )
    chosen = one_per_height(blocks).select("height", "time")
    recent = previous_values(chosen, "height", "time", lookback, "recent")
    sorted_recent = F.array_sort("recent")
    median = F.element_at(sorted_recent, (F.call_function("div", F.size(sorted_recent) - 1, F.lit(2)) + 1).cast("int"))
    medians = recent.where(F.size("recent") > 0).select("height", median.alias("median"))
    ahead = (
        blocks.join(medians, "height")
        .where(F.col("time") > F.col("median") + F.lit(ahead_by))
        .select("hash", F.lit("ahead").alias("kind"), "height", "time", F.col("median").alias("reference"))
    )
    return backwards.unionByName(ahead)


def height_conflicts(block_docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Blocks at heights claimed by two or more distinct hashes."""
    docs = normalize.distinct_blocks(block_docs).select("hash", "height", "time", F.lit("docs").alias("source"))
    kept = stored.select("hash", "height", "time", F.lit("stored").alias("source")).join(docs.select("hash"), "hash", "left_anti")
    blocks = docs.unionByName(kept)
    counts = blocks.groupBy("height").agg(F.count(F.lit(1)).cast("int").alias("competitors")).where(F.col("competitors") >= 2)
    return blocks.join(counts, "height").select("height", "hash", "time", "source", "competitors")


def miner_streaks(blocks: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive heights mined by one miner, of at least ``min_length``."""
    per = one_per_height(blocks.select("hash", "height", "miner"))
    prev = per.select((F.col("height") + 1).alias("height"), F.col("miner").alias("prev_miner"))
    flagged = per.join(prev, "height", "left").withColumn(
        "start", F.when(F.col("prev_miner").isNull() | (F.col("prev_miner") != F.col("miner")), F.col("height"))
    )
    with_prior = prefix_max_before(flagged, ["height"], "start", "prior_start")
    streak = F.coalesce(F.col("start"), F.col("prior_start"))
    return (
        with_prior.groupBy(streak.alias("start_height"))
        .agg(F.first("miner").alias("miner"), F.max("height").alias("end_height"), F.count(F.lit(1)).cast("int").alias("length"))
        .where(F.col("length") >= min_length)
        .select("miner", "start_height", "end_height", "length")
    )


def block_completeness(block_docs: DataFrame, txs: DataFrame) -> DataFrame:
    """Blocks with fewer delivered transaction documents than their declared count."""
    refs = normalize.block_tx_refs(block_docs).select("blockhash", F.col("tx_id").alias("txid")).distinct()
    docs = txs.select("txid", "blockhash").distinct()
    delivered = refs.join(docs, ["txid", "blockhash"], "left_semi").groupBy("blockhash").agg(
        F.count(F.lit(1)).cast("int").alias("delivered")
    )
    blocks = normalize.distinct_blocks(block_docs).select(F.col("hash").alias("blockhash"), "height", "nTx")
    return (
        blocks.join(delivered, "blockhash", "left")
        .select(F.col("blockhash").alias("hash"), "height", "nTx", F.coalesce("delivered", F.lit(0)).alias("delivered"))
        .where(F.col("delivered") < F.col("nTx"))
        .withColumn("missing", F.col("nTx") - F.col("delivered"))
    )
