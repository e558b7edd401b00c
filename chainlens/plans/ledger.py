"""Normalisation jobs: raw documents -> the four ledger datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import normalize
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sources import raw_docs


def block_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """btc_block rows; miner and reward from the coinbase output with n = 0."""
    return LedgerData(spark, data_dir).block_rewards()


def block_rewards_first_addressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """btc_block rows; miner and reward from the first coinbase output with an address."""
    return LedgerData(spark, data_dir).block_rewards(first_addressed=True)


def tx_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """btc_tx_meta: one row per confirmed transaction, coinbase included."""
    return LedgerData(spark, data_dir).tx_meta()


def tx_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """btc_vin: inputs of ordinary transactions naming the output they spend."""
    return LedgerData(spark, data_dir).tx_inputs()


def tx_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """btc_vout: outputs of ordinary transactions with the credited address."""
    return LedgerData(spark, data_dir).tx_outputs()


def raw_tx_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and summary of every raw JSON transaction document.

    Rejected lines are written unchanged, with file, line number and reason,
    to a quarantine table under the session's checkpoint folder.
    """
    parsed = LedgerData(spark, data_dir).tx_json_parsed
    raw_docs.tx_json_quarantine(parsed).write.mode("append").parquet(f"{scratch_dir(spark, 'quarantine')}/tx_json")
    return raw_docs.raw_tx_parse(parsed)


def raw_block_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block documents, one per hash, with list length, first fetch and copy count."""
    from pyspark.sql import functions as F

    docs = LedgerData(spark, data_dir).block_docs
    return docs.groupBy("hash").agg(
        F.first("height").alias("height"),
        F.first("time").alias("time"),
        F.first("nTx").alias("nTx"),
        F.first(F.size("tx")).cast("int").alias("n_listed"),
        F.min("fetched_at").alias("first_fetched"),
        F.count(F.lit(1)).alias("copies"),
    )


def block_tx_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction listed by a block, with the block's attributes."""
    return normalize.block_tx_refs(LedgerData(spark, data_dir).block_docs)


def coinbase_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct transaction of tx_docs classified as coinbase or ordinary."""
    return normalize.coinbase_split(LedgerData(spark, data_dir).tables.tx_docs())


def tx_with_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed transactions paired with their documents and the listing block."""
    d = LedgerData(spark, data_dir)
    return normalize.tx_with_block(d.block_docs, d.tables.tx_docs())


JOBS = (
    "block_rewards",
    "block_rewards_first_addressed",
    "tx_meta",
    "tx_inputs",
    "tx_outputs",
    "raw_tx_parse",
    "raw_block_scan",
    "block_tx_refs",
    "coinbase_split",
    "tx_with_block",
)
