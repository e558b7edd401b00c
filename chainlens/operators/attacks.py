"""Signs that one party controls the chain: a majority of rewards, rival blocks and coins spent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.timecols import floor_to
from chainlens.operators.concentration import HOUR, majority_windows, window_summary, window_totals


def attack_watch(blocks: DataFrame, rivals: DataFrame, doubles: DataFrame, inputs: DataFrame, meta: DataFrame, threshold: float = 0.51) -> DataFrame:
    """One row per hour with any of the three signs.

    ``rivals`` are competing blocks (time), ``doubles`` outputs with several
    spenders (vin_txid, vin_n); such an output counts once in each hour that
    holds one of its spenders.
    """
    start = floor_to("time", HOUR).alias("window_start")
    shares = window_summary(window_totals(blocks))
    majority = majority_windows(shares, threshold).select("window_start", F.lit(True).alias("majority"))
    top = shares.select("window_start", F.when(F.col("total_units") > 0, F.col("top_miner")).alias("top_miner"), F.col("share_exact").alias("top_share"))
    competing = rivals.groupBy(start).agg(F.count(F.lit(1)).alias("rival_blocks"))
    output = ["vin_txid", "vin_n"]
    spenders = inputs.join(doubles.select(*output), output, "left_semi").join(meta.select("txid", "time"), "txid")
    twice = spenders.select(start, *output).distinct().groupBy("window_start").agg(F.count(F.lit(1)).alias("double_spends"))
    signs = majority.join(competing, "window_start", "full").join(twice, "window_start", "full").join(top, "window_start", "left")
    return signs.select(
        "window_start",
        F.coalesce("majority", F.lit(False)).alias("majority"),
        "top_miner",
        "top_share",
        F.coalesce("rival_blocks", F.lit(0)).alias("rival_blocks"),
        F.coalesce("double_spends", F.lit(0)).alias("double_spends"),
    )
