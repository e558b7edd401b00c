"""Readers for raw ledger inputs: Parquet tables, JSON text and topic messages."""

from chainlens.sources.tables import LedgerTables
from chainlens.sources.raw_docs import parse_tx_json, raw_tx_parse, tx_json_quarantine, valid_tx_json
from chainlens.sources.topics import decode_block_messages, parse_topic_rows, topic_source

__all__ = [
    "LedgerTables",
    "parse_tx_json",
    "raw_tx_parse",
    "tx_json_quarantine",
    "valid_tx_json",
    "decode_block_messages",
    "parse_topic_rows",
]
