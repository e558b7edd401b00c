"""The ingest job as a stream: new block documents drive the four-table load.

Block documents arrive as files (or any streaming source of the block
document schema). Each micro-batch takes the blocks it holds, picks their
transactions from the transaction documents by block hash, and appends the
four ledger datasets insert-if-absent, comparing only against the height
buckets the batch touches. Transactions must be available before their
block's document arrives; ``block_completeness`` reports blocks whose
transactions were missing at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.operators import normalize
from chainlens.sinks import ledger


def ingest_batch(spark: SparkSession, blocks: DataFrame, txs: DataFrame, warehouse: str) -> dict[str, int]:
    """Load one batch of block documents and their transactions; returns rows added."""
    bounds = blocks.agg(F.min("height"), F.max("height")).first()
    if bounds[0] is None:
        return {name: 0 for name in ledger.DATASETS}
    hashes = normalize.distinct_blocks(blocks).select(F.col("hash").alias("blockhash"), "height")
    staged = (
        txs.join(hashes, "blockhash", "inner")
        .dropDuplicates(["txid"])
        .withColumn("height_bucket", F.call_function("div", F.col("height"), F.lit(ledger.HEIGHT_BUCKET)))
    )
    lo_b, hi_b = bounds[0] // ledger.HEIGHT_BUCKET, bounds[1] // ledger.HEIGHT_BUCKET
    return ledger.load(spark, ledger.datasets(blocks, staged), warehouse, buckets=(lo_b, hi_b))


def start_ingest(block_docs: DataFrame, txs: DataFrame, warehouse: str, trigger: dict | None = None) -> StreamingQuery:
    """Start loading the four tables from a stream of block documents.

    ``txs`` is a batch DataFrame of transaction documents (txid, blockhash,
    time, vin, vout); Catalyst pushes each batch's block hashes into the join.
    Re-running a batch after a failure adds nothing twice.
    """
    spark = block_docs.sparkSession
    trigger = trigger or {"processingTime": "20 seconds"}

    def _apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch.persist(), txs, warehouse)
        batch.unpersist()

    return (
        block_docs.writeStream.foreachBatch(_apply)
        .option("checkpointLocation", f"{warehouse}/_ingest_checkpoint")
        .trigger(**trigger)
        .start()
    )
