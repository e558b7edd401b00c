"""Streams that remember something for every key, without a time limit.

The state lies in Spark's RocksDB state store under the query's checkpoint, so a
restarted query goes on where it stopped and memory doesn't grow with the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_state(rows: DataFrame, key: str, processor: StatefulProcessor, schema: str) -> DataFrame:
    """What ``processor`` makes of the new rows of each key and its state."""
    return rows.groupBy(key).transformWithStateInPandas(processor, schema, "Append", "None")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: the setting is read when a query starts."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER) if before is None else spark.conf.set(_PROVIDER, before)


def start_to_folder(rows: DataFrame, root: str, trigger: dict) -> StreamingQuery:
    """Append ``rows`` as Parquet under ``root``/rows, each once, also when the query restarts."""
    with rocksdb_state(rows.sparkSession):
        sink = rows.writeStream.format("parquet").outputMode("append").trigger(**trigger)
        return sink.option("checkpointLocation", f"{root}/checkpoint").start(f"{root}/rows")
