"""Runs of blocks that one miner found in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas

GAP = 3600
SESSION = f"miner string, start_time long, end_time long, blocks long, rewards {schemas.TOTAL.simpleString()}"


def short_runs(blocks: DataFrame, gap: int = GAP) -> DataFrame:
    """Each miner's blocks of the same ``gap`` seconds as one run, which they always are.

    This combines rows before the shuffle, so a miner with very many blocks
    gives ``mining_sessions`` at most one row for every ``gap`` seconds.
    """
    part = F.col("time") - F.pmod("time", F.lit(gap))
    return (
        blocks.groupBy("miner", part.alias("part"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("blocks"),
            F.sum("rewards").cast(schemas.TOTAL).alias("rewards"),
        )
        .drop("part")
    )


def join_runs(runs: DataFrame, gap: int = GAP) -> DataFrame:
    """Join each miner's runs that are less than ``gap`` seconds apart, or overlap."""
    before = Window.partitionBy("miner").orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("end_time").over(before)
    first = F.when(reached.isNull() | (F.col("start_time") - reached >= gap), F.col("start_time"))
    upto = Window.partitionBy("miner").orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, 0)
    return (
        runs.withColumn("first", first)
        .withColumn("session", F.max("first").over(upto))
        .groupBy("miner", F.col("session").alias("start_time"))
        .agg(F.max("end_time").alias("end_time"), F.sum("blocks").alias("blocks"), F.sum("rewards").cast(schemas.TOTAL).alias("rewards"))
    )


def mining_sessions(blocks: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions of ``blocks`` (miner, time, rewards; one row per block): a pause of ``gap`` seconds ends one."""
    return join_runs(short_runs(blocks, gap), gap)
