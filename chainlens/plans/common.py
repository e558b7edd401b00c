"""Shared wiring from the raw tables to the ledger datasets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainlens import schemas
from chainlens.operators import loading, normalize
from chainlens.sources import LedgerTables, parse_tx_json, valid_tx_json
from chainlens.sources.topics import decode_block_messages


class LedgerData:
    """Lazily built DataFrames over one folder of raw ledger tables.

    Nothing here is cached in memory; each property is a logical plan that
    Catalyst prunes and optimises in the context of the job that uses it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = LedgerTables(spark, data_dir)

    @cached_property
    def block_docs(self) -> DataFrame:
        return self.tables.block_docs()

    @cached_property
    def stored_blocks(self) -> DataFrame:
        return self.tables.stored_blocks()

    @cached_property
    def tx_json_parsed(self) -> DataFrame:
        return parse_tx_json(self.tables.tx_json())

    @cached_property
    def transactions(self) -> DataFrame:
        """tx_docs plus valid raw JSON documents; repeats not yet removed."""
        return normalize.transactions(self.tables.tx_docs(), valid_tx_json(self.tx_json_parsed))

    def block_rewards(self, first_addressed: bool = False) -> DataFrame:
        return normalize.block_rewards(self.block_docs, self.transactions, first_addressed)

    def tx_meta(self) -> DataFrame:
        return normalize.tx_meta(self.transactions)

    def tx_inputs(self) -> DataFrame:
        return normalize.tx_inputs(self.transactions)

    def tx_outputs(self) -> DataFrame:
        return normalize.tx_outputs(self.transactions)

    def monitor_blocks(self) -> DataFrame:
        """Stored blocks plus newly normalised ones, one per hash; stored wins."""
        return loading.union_stored_first(self.stored_blocks, self.block_rewards(), schemas.LEDGER_KEYS["btc_block"])

    @cached_property
    def feed_decoded(self) -> DataFrame:
        """btc_block messages of the feed, parsed, with validity and reason."""
        msgs = self.tables.block_feed().where("topic = 'btc_block'")
        return decode_block_messages(msgs)
