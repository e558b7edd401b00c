"""Loads are idempotent and incremental batches resume without gaps or repeats."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from chainlens.operators import loading
from chainlens.session import scratch_dir


def test_batches_count_heights_that_exist(spark):
    blocks = spark.range(25).select((F.col("id") * 1000).alias("height"))
    assert loading.batch_ends(blocks.union(blocks), 0, 24_000, 10) == [10_000, 20_000, 24_000]
    assert loading.batch_ends(blocks, 0, 20_000, 10) == [10_000, 20_000]
    assert loading.batch_ends(blocks.limit(0), 0, 7, 10) == [7]
