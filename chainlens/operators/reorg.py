"""Blocks that lost their height to a rival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stale_blocks(block_docs: DataFrame, tx_meta: DataFrame) -> DataFrame:
    """(hash, height, time, stands): blocks that don't stand, and the one that does.

    Of several blocks at a height, the one stands that most of its listed
    transactions name as theirs; then the one fetched first, then the one with
    the smallest hash. Only blocks with a rival have their lists looked at.
    """
    contested = block_docs.groupBy("height").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    first = F.min_by(F.struct("height", "time", "tx"), "fetched_at").alias("b")
    rivals = block_docs.join(contested, "height", "left_semi").groupBy("hash").agg(F.min("fetched_at").alias("fetched_at"), first)
    listed = rivals.select("hash", F.explode("b.tx").alias("txid")).distinct()
    owned = tx_meta.select("txid", F.col("blockhash").alias("hash"))
    backed = listed.join(owned, ["txid", "hash"], "left_semi").groupBy("hash").agg(F.count("txid").alias("backed"))
    judged = rivals.join(backed, "hash", "left").select("hash", "b.height", "b.time", "fetched_at", F.coalesce("backed", F.lit(0)).alias("backed"))
    best = judged.groupBy("height").agg(F.min(F.struct(-F.col("backed"), "fetched_at", "hash")).getField("hash").alias("stands"))
    return judged.join(best, "height").where("hash <> stands").select("hash", "height", "time", "stands")
