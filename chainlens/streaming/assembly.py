"""Complete blocks from the streams of block and transaction documents.

Either document may come first, by any delay. Both streams meet at the block's
hash, where the documents read so far are remembered: a block's transactions are
limited in number, so the state of one hash is small. A block is released once
all ids in its list have a document that names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from chainlens.streaming.keyed import start_to_folder, with_state

ASSEMBLED = "hash string, height long, time long, nTx int, first_fetched timestamp, complete_at timestamp"
_BLOCK = "height long, time long, nTx int, tx array<string>, first_fetched long"
_DOCUMENTS = "txids array<string>, fetched array<long>"


class Assembly(StatefulProcessor):
    """Releases a block when its last transaction arrives, and corrects it if an earlier fetch is read later."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.block = handle.getValueState("block", _BLOCK)
        self.documents = handle.getValueState("documents", _DOCUMENTS)
        self.released = handle.getValueState("released", "first_fetched long, complete_at long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values("fetched")
        block, held = self.block.get(), self.documents.get()
        fetched = dict(zip(*held)) if held else {}
        listing = new[new["tx"].notna()].head(1)
        for height, time, n, tx, first in listing[["height", "time", "nTx", "tx", "fetched"]].itertuples(index=False):
            if block is None or first < block[4]:
                block = (int(height), int(time), int(n), list(tx), int(first))
                self.block.update(block)
        arrived = new[new["txid"].notna()].drop_duplicates("txid")
        earlier = {t: int(at) for t, at in zip(arrived["txid"], arrived["fetched"]) if at < fetched.get(t, at + 1)}
        if earlier:
            fetched |= earlier
            self.documents.update((list(fetched), list(fetched.values())))
        if block is None or not all(t in fetched for t in block[3]):
            return
        times = (block[4], max([block[4], *(fetched[t] for t in block[3])]))
        if self.released.get() != times:
            self.released.update(times)
            first, last = (pd.Timestamp(t, unit="us") for t in times)
            yield pd.DataFrame({"hash": [key[0]], "height": [block[0]], "time": [block[1]], "nTx": [block[2]], "first_fetched": [first], "complete_at": [last]})

    def close(self) -> None:
        pass


def assemble(block_docs: DataFrame, tx_docs: DataFrame) -> DataFrame:
    """Rows of complete blocks from streamed documents; see ``read_assembled`` for the one row of each block."""
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    fetched = F.unix_micros("fetched_at").alias("fetched")
    blocks = block_docs.select("hash", "height", "time", "nTx", "tx", none("string", "txid"), fetched)
    txs = tx_docs.where("blockhash is not null and txid is not null").select(
        F.col("blockhash").alias("hash"), none("long", "height"), none("long", "time"), none("int", "nTx"), none("array<string>", "tx"), "txid", fetched
    )
    return with_state(blocks.union(txs), "hash", Assembly(), ASSEMBLED)


def start_assembly(block_docs: DataFrame, tx_docs: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Write complete blocks under ``root`` as their last transaction arrives."""
    return start_to_folder(assemble(block_docs, tx_docs), root, trigger or {"processingTime": "20 seconds"})


def read_assembled(released: DataFrame) -> DataFrame:
    """One row for each block.

    A block is released once. If an earlier fetch of one of its documents is
    read only after that, another row corrects its times, which then can only
    be smaller; so the result doesn't depend on the order of reading.
    """
    rest = [c.split()[0] for c in ASSEMBLED.split(", ")][1:4]
    return released.groupBy("hash").agg(
        *(F.first(c).alias(c) for c in rest), F.min("first_fetched").alias("first_fetched"), F.min("complete_at").alias("complete_at")
    )
