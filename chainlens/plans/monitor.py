"""Mining-concentration jobs over the loaded block history.

The blocks are the stored block table plus the blocks normalised from the
raw documents, one per hash, with the stored row winning. Windows are
epoch-aligned hours unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.exact import half_even_ratio, sats
from chainlens.functions.timecols import epoch_seconds
from chainlens.operators import concentration as conc
from chainlens.plans.common import LedgerData

SLIDING_SIZE = 3600
SLIDING_SLIDE = 1200


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    return conc.window_metrics(conc.window_totals(blocks))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    return conc.window_summary(conc.window_totals(blocks))


def monitor_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: mean block time, Gini index of miner rewards, top miner's share."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    return conc.monitor_rows(blocks)


def monitor_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly figures over one-hour windows starting every 20 minutes."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    return conc.monitor_rows(blocks, size=SLIDING_SIZE, slide=SLIDING_SLIDE)


def miner_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (hour, miner): exact reward sum, sum of block times and block count."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    return conc.window_totals(blocks).select("window_start", "miner", "reward_sum", "time_sum", "blocks")


def mean_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: floor of the mean block time, weighted by block."""
    return _summary(spark, data_dir).select("window_start", "time")


def gini_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the Gini index of miner reward totals, rounded and exact."""
    return _metrics(spark, data_dir).select("window_start", "gini_index", "gini_exact")


def max_hash_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the top miner's share of rewards, rounded and exact."""
    return _summary(spark, data_dir).select("window_start", "max_hash_rate", "share_exact")


def miner_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: miners numbered 1..n by ascending reward total (ties by name)."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    return conc.rank_miners(conc.window_totals(blocks)).select("window_start", "miner", "reward_sum", "rank")


def top_miner_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the largest miner total and its miner (ties: largest name)."""
    return _summary(spark, data_dir).select("window_start", "top_miner", "top_reward")


def majority_windows(spark: SparkSession, data_dir: str, threshold: float = 0.51) -> DataFrame:
    """Hours in which one miner took more than ``threshold`` of the rewards."""
    return conc.majority_windows(_summary(spark, data_dir), threshold)


def miner_reward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each miner's blocks, exact rewards and rounded share of all rewards."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    per_miner = blocks.groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("rewards").cast(schemas.TOTAL).alias("rewards")
    )
    total = blocks.agg(F.sum(sats("rewards")).alias("total_units"))
    return per_miner.crossJoin(F.broadcast(total)).select(
        "miner", "blocks", "rewards", half_even_ratio(sats("rewards"), "total_units").alias("share")
    )


def monitor_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures with blocks placed by their first fetch time, not block time."""
    d = LedgerData(spark, data_dir)
    first_fetch = d.block_docs.groupBy("hash").agg(epoch_seconds(F.min("fetched_at")).alias("fetched"))
    blocks = d.block_rewards().join(first_fetch, "hash", "inner")
    return conc.monitor_rows(blocks, window_time_col="fetched")


JOBS = (
    "monitor_tumbling",
    "monitor_sliding",
    "miner_window_totals",
    "mean_block_time",
    "gini_index",
    "max_hash_rate",
    "miner_rank",
    "top_miner_reward",
    "majority_windows",
    "miner_reward_share",
    "monitor_by_arrival",
)
