"""Taking stale blocks back out of the ledger tables and the hourly metrics.

Stored files are left as they are, so that readers at work aren't disturbed.
Only the height buckets that hold a stale row are written anew, to a folder of
their own; a repaired table is its other buckets and these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.timecols import floor_to
from chainlens.operators import concentration as conc
from chainlens.sinks.ledger import by_height
from chainlens.sinks.tables import read_table


def _in_range_of(table: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``table`` between the lowest and the highest height bucket of ``gone``, which the scan can pick out."""
    low, high = gone.agg(F.min("height_bucket"), F.max("height_bucket")).first()
    return table.where(F.col("height_bucket").between(F.lit(low), F.lit(high)))


def _without(spark: SparkSession, table: DataFrame, gone: DataFrame, key: str, path: str) -> DataFrame:
    """``table`` without the rows whose ``key`` is in ``gone``, which also names the height buckets to look in."""
    found = _in_range_of(table, gone).join(gone.select(key, "height_bucket").distinct(), [key, "height_bucket"], "left_semi")
    buckets = found.select("height_bucket").distinct().checkpoint()
    if buckets.isEmpty():
        return table
    concerned = _in_range_of(table, buckets).join(buckets, "height_bucket", "left_semi")
    by_height(concerned.join(gone.select(key), key, "left_anti").select(*table.columns), key).write.parquet(path)
    return table.join(buckets, "height_bucket", "left_anti").select(*table.columns).unionByName(read_table(spark, path, table.schema))


def remove_blocks(spark: SparkSession, tables: dict[str, DataFrame], monitor: DataFrame, stale: DataFrame, target: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The ledger tables without the ``stale`` blocks (hash, height_bucket), and the metrics of the blocks that remain.

    ``tables`` are the four datasets with their height buckets, ``monitor`` the
    hourly metrics over btc_block. A transaction goes if it names a stale block
    as its own, and its inputs and outputs with it. ``target`` is a new folder.
    Only hours that lose a block are computed again; one without any block left
    has no row. Without stale rows everything is returned as it is.
    """
    blocks, meta = tables["btc_block"], tables["btc_tx_meta"]
    gone = _in_range_of(meta, stale).join(stale.select(F.col("hash").alias("blockhash")), "blockhash", "left_semi").select("txid", "height_bucket").checkpoint()
    hours = _in_range_of(blocks, stale).join(stale.select("hash"), "hash", "left_semi").select(floor_to("time", conc.HOUR).alias("window_start")).distinct().checkpoint()
    repaired = {"btc_block": _without(spark, blocks, stale, "hash", f"{target}/btc_block")}
    for name in ("btc_tx_meta", "btc_vin", "btc_vout"):
        repaired[name] = _without(spark, tables[name], gone, "txid", f"{target}/{name}")
    if hours.isEmpty():
        return repaired, monitor
    left = repaired["btc_block"].withColumn("window_start", floor_to("time", conc.HOUR)).join(hours, "window_start", "left_semi").drop("window_start")
    metrics = monitor.join(hours, "window_start", "left_anti").unionByName(conc.monitor_rows(left).select(*monitor.columns))
    metrics.write.parquet(f"{target}/monitor_data")
    return repaired, spark.read.parquet(f"{target}/monitor_data")
