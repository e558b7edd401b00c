"""Mining sessions kept up to date from the live feed.

A micro-batch joins its blocks to the stored sessions of the same miners and
stores those miners' sessions anew, under the batch's number. A miner's latest
batch counts, so sessions that a late block extended or joined are replaced. A
batch that runs again after a failure overwrites only what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.operators.sessions import GAP, SESSION, join_runs, short_runs
from chainlens.sinks.tables import path_exists
from chainlens.streaming.incoming import incoming_blocks
from chainlens.streaming.keyed import rocksdb_state


def _stored(spark: SparkSession, root: str) -> DataFrame:
    schema = f"{SESSION}, batch long"
    path = f"{root}/sessions"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest(stored: DataFrame) -> DataFrame:
    last = stored.groupBy("miner").agg(F.max("batch").alias("batch"))
    return stored.join(last, ["miner", "batch"], "left_semi").drop("batch")


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions as of the last finished micro-batch."""
    return _latest(_stored(spark, root))


def start_sessions(messages: DataFrame, root: str, trigger: dict | None = None, gap: int = GAP) -> StreamingQuery:
    """Keep the sessions of the topic's blocks under ``root``; read them with ``read_sessions``."""

    def update(blocks: DataFrame, batch: int) -> None:
        spark = blocks.sparkSession
        new = short_runs(blocks, gap).checkpoint()
        earlier = _latest(_stored(spark, root).where(F.col("batch") < batch)).join(new, "miner", "left_semi")
        join_runs(earlier.unionByName(new), gap).write.mode("overwrite").parquet(f"{root}/sessions/batch={batch}")

    with rocksdb_state(messages.sparkSession):
        sink = incoming_blocks(messages).writeStream.foreachBatch(update).trigger(**(trigger or {"processingTime": "20 seconds"}))
        return sink.option("checkpointLocation", f"{root}/checkpoint").start()
