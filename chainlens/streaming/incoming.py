"""The live feed of incoming blocks: each block once, in the micro-batch in which it arrives.

Hashes that were passed on are remembered for good, so that a copy never comes
through, however late it is, and nothing has to wait for a watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from chainlens.operators.feed import valid_blocks
from chainlens.sources.topics import decode_block_messages
from chainlens.streaming.keyed import start_to_folder, with_state

INCOMING = "hash string, height long, time long, nTx int, miner string, rewards decimal(16,8), slot int, msg_offset long, arrived timestamp"
_COLUMNS = [c.split()[0] for c in INCOMING.split(", ")]


class FirstCopy(StatefulProcessor):
    """Passes on a hash's earliest message of the first batch that has one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.passed = handle.getValueState("passed", "batch_had_it boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        copies = pd.concat(rows)
        if not self.passed.exists():
            self.passed.update((True,))
            yield copies.sort_values(["arrived", "slot", "msg_offset"]).head(1)[_COLUMNS]

    def close(self) -> None:
        pass


def incoming_blocks(messages: DataFrame) -> DataFrame:
    """The first valid message of every block among streamed topic messages; anything else gives no row."""
    blocks = valid_blocks(decode_block_messages(messages.where("topic = 'btc_block'"))).select(*_COLUMNS)
    return with_state(blocks, "hash", FirstCopy(), INCOMING)


def start_incoming_blocks(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each block of the topic to ``root``/rows as it arrives; by default new messages are taken at once."""
    return start_to_folder(incoming_blocks(messages), root, trigger or {"processingTime": "0 seconds"})
