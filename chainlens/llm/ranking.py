"""The first rows of many groups, however large one of them is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is cut into before its first rows are chosen.
PARTS = 64


def first_rows(rows: DataFrame, keys: list[str], order: list[Column], part_by: str, k: int) -> DataFrame:
    """``rows`` with their rank from 1 among those of equal ``keys``, up to ``k``.

    The first rows of each part of a group are chosen before those of the
    group, so that no task gets a whole group. ``part_by`` is a column whose
    values are spread over the parts.
    """
    part = F.pmod(F.xxhash64(part_by), F.lit(PARTS)).alias("part")
    early = F.row_number().over(Window.partitionBy(*keys, part).orderBy(*order))
    few = rows.withColumn("rank", early).where(F.col("rank") <= k).drop("rank")
    return few.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
