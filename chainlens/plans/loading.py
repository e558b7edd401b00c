"""Incremental-loading jobs: cursor, pending work, gaps and insert-if-absent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import concentration as conc
from chainlens.operators import loading
from chainlens.plans.common import LedgerData
from chainlens.session import scratch_dir
from chainlens.sinks import append_if_absent, read_table

DEFAULT_LIMIT = 1_000_000_000
DEFAULT_CAP = 10_000


def _max_height(df: DataFrame) -> int | None:
    return df.agg(F.max("height")).first()[0]


def chain_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block or blocks at the largest height of the block documents."""
    return loading.chain_tip(LedgerData(spark, data_dir).block_docs)


def pending_heights(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Heights after the last stored one, up to the tip, ``limit`` and ``cap`` more."""
    d = LedgerData(spark, data_dir)
    return loading.pending_heights(spark, _max_height(d.stored_blocks), _max_height(d.block_docs), limit, cap)


def missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights from the first stored to the last fetched that no block covers."""
    d = LedgerData(spark, data_dir)
    lo = d.stored_blocks.agg(F.min("height")).first()[0]
    hi = _max_height(d.block_docs)
    return loading.missing_heights(spark, lo, hi, d.stored_blocks, d.block_docs)


def blocks_at_heights(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Distinct block documents with lo <= height <= hi (default: all fetched heights)."""
    docs = LedgerData(spark, data_dir).block_docs
    if lo is None or hi is None:
        bounds = docs.agg(F.min("height"), F.max("height")).first()
        lo = bounds[0] if lo is None else lo
        hi = bounds[1] if hi is None else hi
    if lo is None or hi is None:
        return loading.blocks_at_heights(docs, 1, 0)
    return loading.blocks_at_heights(docs, lo, hi)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: last height fetched, distinct transactions and distinct blocks."""
    d = LedgerData(spark, data_dir)
    last = d.block_docs.agg(F.max("height").alias("last_height"))
    num_tx = d.transactions.select("txid").distinct().agg(F.count(F.lit(1)).alias("num_tx"))
    num_blocks = d.block_docs.select("hash").distinct().agg(F.count(F.lit(1)).alias("num_blocks"))
    # Three one-row aggregates side by side.
    return last.crossJoin(F.broadcast(num_tx)).crossJoin(F.broadcast(num_blocks))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block documents collapsed to the first fetch of each hash."""
    return loading.dedup_by_key(LedgerData(spark, data_dir).block_docs, ["hash"], "fetched_at")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly normalised blocks whose hash is not in the stored block table."""
    d = LedgerData(spark, data_dir)
    return loading.insert_if_absent(d.block_rewards(), d.stored_blocks, schemas.LEDGER_KEYS["btc_block"])


def ledger_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block table after appending the new blocks twice, insert-if-absent.

    The table is seeded from the stored block export, then the normalised
    blocks are appended; the second append adds nothing.
    """
    d = LedgerData(spark, data_dir)
    path = f"{scratch_dir(spark, 'block-table')}/btc_block"
    keys = schemas.LEDGER_KEYS["btc_block"]
    append_if_absent(spark, d.stored_blocks, path, keys)
    new = d.block_rewards()
    append_if_absent(spark, new, path, keys)
    append_if_absent(spark, new, path, keys)
    return read_table(spark, path, schemas.BTC_BLOCK)


def monitor_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """monitor_data after writing the hourly rows twice, skipping stored windows."""
    blocks = LedgerData(spark, data_dir).monitor_blocks()
    rows = conc.monitor_rows(blocks).select("window_start", "window_end", "time", "gini_index", "max_hash_rate")
    path = f"{scratch_dir(spark, 'monitor-data')}/monitor_data"
    append_if_absent(spark, rows, path, schemas.MONITOR_KEYS)
    append_if_absent(spark, rows, path, schemas.MONITOR_KEYS)
    return spark.read.parquet(path)


JOBS = (
    "chain_tip",
    "pending_heights",
    "missing_heights",
    "blocks_at_heights",
    "ingest_progress",
    "dedup_by_key",
    "insert_if_absent",
    "ledger_table_sink",
    "monitor_sink",
)
