"""Incremental loading: progress, pending work and insert-if-absent.

Height is the cursor of the ledger but not a key (a stale competitor can
share a height), so blocks are keyed by hash. Loads are append-only: a row
whose key is already stored is skipped and the stored row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.ordered import global_rank


def dedup_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``, all columns kept.

    Implemented as a grouped ``min_by`` so repeated keys are combined map-side
    before the shuffle; a key with very many copies does not land whole in one
    task.
    """
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
        .select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])
        .select(*df.columns)
    )


def insert_if_absent(new: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``stored``, one per key.

    Applying the result and running again yields nothing: the operation is
    idempotent. A new row whose key is stored is dropped even if its values
    differ.
    """
    fresh = new.dropDuplicates(keys)
    return fresh.join(stored.select(*keys).distinct(), keys, "left_anti")


def union_stored_first(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The table after an insert-if-absent write: stored rows plus new keys."""
    return stored.unionByName(insert_if_absent(new, stored, keys).select(*stored.columns))


def chain_tip(blocks: DataFrame) -> DataFrame:
    """Blocks at the largest height: height, hash, time (one row per hash)."""
    top = blocks.agg(F.max("height").alias("height"))
    return (
        blocks.select("height", "hash", "time")
        .join(top, "height", "left_semi")
        .dropDuplicates(["hash"])
    )


def height_range(spark: SparkSession, lo: int | None, hi: int | None) -> DataFrame:
    """Heights lo..hi inclusive as a distributed range (empty when lo > hi)."""
    if lo is None or hi is None or lo > hi:
        return spark.range(0).select(F.col("id").alias("height"))
    return spark.range(lo, hi + 1).select(F.col("id").alias("height"))


def pending_heights(
    spark: SparkSession, latest: int | None, tip: int | None, limit: int, cap: int = 10_000
) -> DataFrame:
    """Heights h with latest < h <= min(tip, limit, latest + cap)."""
    if latest is None or tip is None:
        return height_range(spark, None, None)
    return height_range(spark, latest + 1, min(tip, limit, latest + cap))


def batch_ends(blocks: DataFrame, lo: int, hi: int, size: int) -> list[int]:
    """The last height of each batch of ``size`` heights with a block, over lo < height <= hi; the last one is ``hi``."""
    heights = blocks.where((F.col("height") > lo) & (F.col("height") <= hi)).select("height").distinct()
    ends = global_rank(heights, [("height", True)]).where((F.col("rank") % size == 0) & (F.col("height") < hi))
    return [r[0] for r in ends.select("height").orderBy("height").collect()] + [hi]


def missing_heights(spark: SparkSession, lo: int | None, hi: int | None, *present: DataFrame) -> DataFrame:
    """Heights in [lo, hi] that none of the ``present`` frames covers."""
    out = height_range(spark, lo, hi)
    for df in present:
        out = out.join(df.select("height"), "height", "left_anti")
    return out


def blocks_at_heights(block_docs: DataFrame, lo: int, hi: int) -> DataFrame:
    """Distinct blocks with lo <= height <= hi: hash, height, time, nTx.

    A contiguous range is a plain filter, pushed down to the scan.
    """
    return (
        block_docs.where(F.col("height").between(lo, hi))
        .select("hash", "height", "time", "nTx")
        .dropDuplicates(["hash"])
    )


def blocks_in_heights(block_docs: DataFrame, heights: DataFrame) -> DataFrame:
    """Distinct blocks at an arbitrary set of heights (a semi-join)."""
    return (
        block_docs.select("hash", "height", "time", "nTx")
        .join(heights.select("height"), "height", "left_semi")
        .dropDuplicates(["hash"])
    )
