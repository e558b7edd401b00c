"""Ledger analytics: daily summaries, receivers, concentration indices, chain checks, spends."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import activity, attacks, chain, chainstats, coin_age, normalize, spends
from chainlens.operators.ordered import global_rank
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir


log = logging.getLogger(__name__)


def _outputs(d: LedgerData) -> DataFrame:
    return normalize.tx_outputs_timed(d.transactions)


def daily_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: new blocks, miners, rewards, transactions, outputs and value moved."""
    d = LedgerData(spark, data_dir)
    return chainstats.daily_ledger_summary(d.block_rewards(), d.tx_meta(), _outputs(d))


def hourly_tx_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of block time: transactions, ordinary transactions, outputs and value."""
    d = LedgerData(spark, data_dir)
    return chainstats.hourly_tx_volume(d.transactions, _outputs(d))


def address_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: outputs received, exact value and distinct transactions."""
    return chainstats.address_received(LedgerData(spark, data_dir).tx_outputs())


def top_receivers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k addresses that received the most value."""
    return chainstats.top_receivers(chainstats.address_received(LedgerData(spark, data_dir).tx_outputs()), k)


def nonstandard_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the share of outputs that carry no usable address."""
    return chainstats.nonstandard_share(_outputs(LedgerData(spark, data_dir)))


def new_addresses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: addresses first seen and addresses active."""
    return chainstats.new_addresses_daily(_outputs(LedgerData(spark, data_dir)))


def miner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each miner's blocks, rewards, first and last block time, ranked by rewards."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    per = blocks.groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("rewards").cast(schemas.TOTAL).alias("rewards"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return global_rank(per, [("rewards", False), ("miner", True)], "rank")


def herfindahl_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: Herfindahl-Hirschman index of miner reward shares."""
    return chainstats.herfindahl_index(LedgerData(spark, data_dir).monitor_blocks())


def nakamoto_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: fewest miners holding more than half the rewards, and the top share."""
    return chainstats.nakamoto_coefficient(LedgerData(spark, data_dir).monitor_blocks())


def miner_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per miner and day: reward share and change since the miner's previous day."""
    return chainstats.miner_share_change(LedgerData(spark, data_dir).monitor_blocks())


def miner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive heights mined by the same miner."""
    return chain.miner_streaks(LedgerData(spark, data_dir).monitor_blocks())


def block_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: time between consecutive blocks (mean, min, max, negatives)."""
    return chain.block_interval_stats(LedgerData(spark, data_dir).block_docs)


def block_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose time runs backwards or far ahead of the recent median."""
    return chain.block_time_anomalies(LedgerData(spark, data_dir).block_docs)


def height_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights claimed by more than one block, with each competing block."""
    d = LedgerData(spark, data_dir)
    return chain.height_conflicts(d.block_docs, d.stored_blocks)


def block_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks missing some of their transaction documents."""
    d = LedgerData(spark, data_dir)
    return chain.block_completeness(d.block_docs, d.transactions)


def utxo_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs that no input in the data spends."""
    d = LedgerData(spark, data_dir)
    return spends.utxo_set(d.transactions, d.tx_inputs())


def address_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: the value and number of its unspent outputs."""
    d = LedgerData(spark, data_dir)
    return spends.address_balance(spends.utxo_set(d.transactions, d.tx_inputs()))


def dangling_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs naming a transaction or output the data does not contain."""
    d = LedgerData(spark, data_dir)
    return spends.dangling_inputs(d.transactions, d.tx_inputs())


def double_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs spent by more than one transaction."""
    return spends.double_spends(LedgerData(spark, data_dir).tx_inputs())


def tx_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee of each ordinary transaction whose inputs can all be valued."""
    return spends.tx_fees(LedgerData(spark, data_dir).transactions)


def coinbase_maturity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs spending coinbase outputs fewer than 100 blocks after they were mined."""
    d = LedgerData(spark, data_dir)
    return spends.coinbase_maturity_violations(d.block_docs, d.transactions, d.tx_inputs())


def output_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of creation: how long spent outputs lived, and how many stay unspent."""
    d = LedgerData(spark, data_dir)
    inputs = d.tx_inputs()
    return spends.output_lifetime(d.transactions, inputs, spends.utxo_set(d.transactions, inputs))


def approx_distinct_addresses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: outputs and an estimate of distinct receiving addresses."""
    return chainstats.approx_distinct_addresses_daily(_outputs(LedgerData(spark, data_dir)))


def output_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile output values."""
    return chainstats.output_value_quantiles(_outputs(LedgerData(spark, data_dir)))


def heavy_receivers_approx(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Addresses receiving more than ``phi`` of all outputs."""
    return chainstats.heavy_receivers(LedgerData(spark, data_dir).tx_outputs(), phi)


JOBS = (
    "daily_ledger_summary",
    "hourly_tx_volume",
    "address_received",
    "top_receivers",
    "nonstandard_share",
    "new_addresses_daily",
    "miner_leaderboard",
    "herfindahl_index",
    "nakamoto_coefficient",
    "miner_share_change",
    "miner_streaks",
    "block_interval_stats",
    "block_time_anomalies",
    "height_conflicts",
    "block_completeness",
    "utxo_set",
    "address_balance",
    "dangling_inputs",
    "double_spends",
    "tx_fees",
    "coinbase_maturity_violations",
    "output_lifetime",
    "approx_distinct_addresses_daily",
    "output_value_quantiles",
    "heavy_receivers_approx",
)


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped by common-input ownership, transitively."""
    from chainlens.operators import graph

    d = LedgerData(spark, data_dir)
    rounds = graph.Rounds(spark)
    return graph.address_clusters(graph.input_addresses(d.transactions, d.tx_inputs()).checkpoint(), rounds)


def coinbase_taint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions descending from the coinbase outputs of the most prolific miner."""
    from chainlens.operators import graph

    d = LedgerData(spark, data_dir)
    txs = d.transactions
    outs = normalize.all_outputs(txs).select(F.col("txid").alias("vin_txid"), F.col("n").alias("vin_n"))
    named = d.tx_inputs().join(outs, ["vin_txid", "vin_n"], "left_semi")
    edges = named.select(F.col("vin_txid").alias("parent"), F.col("txid").alias("child")).distinct().checkpoint()
    rounds = graph.Rounds(spark)
    return graph.taint(edges, graph.coinbase_sources(d.block_rewards(), txs), rounds)


def spend_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, the longest chain of spends inside the data leading to it."""
    from chainlens.operators import graph

    d = LedgerData(spark, data_dir)
    txs = d.transactions
    rounds = graph.Rounds(spark)
    return graph.spend_depth(txs.select("txid", "time"), graph.spend_edges(txs, d.tx_inputs()), rounds)


JOBS = JOBS + ("address_clusters", "coinbase_taint", "spend_depth")


def miner_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day reward share of each large miner from its past daily shares."""
    from chainlens.operators import models

    return models.share_forecast(LedgerData(spark, data_dir).monitor_blocks())


def miner_share_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the daily share forecast was off on past days, beside repeating the last day; logs both mean errors."""
    from chainlens.operators import models

    rows = models.share_forecast_backtest(LedgerData(spark, data_dir).monitor_blocks()).checkpoint()
    log.info("mean squared error of the forecast and of the last day's share: %s, %s", *rows.agg(F.avg("error"), F.avg("naive_error")).first())
    return rows


def block_reward_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly loaded blocks with an unusual reward or a miner the stored history never saw."""
    from chainlens.operators import models

    d = LedgerData(spark, data_dir)
    return models.reward_anomalies(d.stored_blocks, d.block_rewards())


JOBS = JOBS + ("miner_share_forecast", "miner_share_forecast_backtest", "block_reward_anomalies")


def daily_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: transactions with a known fee, total fees, largest and smallest fee."""
    return spends.daily_fees(LedgerData(spark, data_dir).transactions)


JOBS = JOBS + ("daily_fees",)


def ledger_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value moved by day, script type and miner, with all subtotals."""
    d = LedgerData(spark, data_dir)
    return chainstats.ledger_cube(d.transactions, d.block_rewards())


JOBS = JOBS + ("ledger_cube",)


def active_addresses_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: an estimate of the distinct receiving addresses of the last 7 and 30 days, from stored sketches."""
    path = f"{scratch_dir(spark, 'active-addresses')}/days"
    activity.add_days(_outputs(LedgerData(spark, data_dir)), path)
    return activity.rolling_active(activity.read_days(spark, path))


def coin_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: how much of the unspent value has lain still for how long."""
    d = LedgerData(spark, data_dir)
    return coin_age.coin_age_bands(d.transactions, d.tx_inputs())


def attack_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with signs of a majority attack: one miner above 51 %, rival blocks, or coins spent more than once."""
    d = LedgerData(spark, data_dir)
    inputs = d.tx_inputs()
    rivals = chain.height_conflicts(d.block_docs, d.stored_blocks)
    return attacks.attack_watch(d.monitor_blocks(), rivals, spends.double_spends(inputs), inputs, d.tx_meta())


JOBS = JOBS + ("active_addresses_rolling", "coin_age_bands", "attack_watch")
