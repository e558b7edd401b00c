"""On-demand extraction from the stored datasets, as a history view asks for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every column of the extract with its type.
HISTORY = {
    "dataset": "string",
    "time": "long",
    "height": "long",
    "hash": "string",
    "nTx": "int",
    "miner": "string",
    "rewards": "decimal(16,8)",
    "txid": "string",
    "blockhash": "string",
    "vin_txid": "string",
    "vin_n": "int",
    "vout_n": "int",
    "val": "decimal(16,8)",
    "addr": "string",
    "window_start": "long",
    "window_end": "long",
    "gini_index": "double",
    "max_hash_rate": "double",
}

Range = tuple[int | None, int | None]


def within(rows: DataFrame, times: Range, heights: Range = (None, None)) -> DataFrame:
    """Rows from the first time up to but without the second, and between both heights; None is no bound."""
    for bound, inside in ((times[0], "time >= {}"), (times[1], "time < {}"), (heights[0], "height >= {}"), (heights[1], "height <= {}")):
        rows = rows if bound is None else rows.where(inside.format(int(bound)))
    return rows


def extract(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], datasets: list[str] | None, columns: list[str] | None) -> DataFrame:
    """The chosen ``datasets`` and ``columns`` under one schema, null in columns that a dataset lacks.

    ``sources`` has a function for each dataset, so that only the chosen ones are read.
    """
    datasets, columns = list(datasets or sources), list(columns or HISTORY)
    if unknown := {*datasets} - {*sources} | {*columns} - {*HISTORY}:
        raise ValueError(f"no such dataset or column: {', '.join(sorted(unknown))}")
    out = spark.createDataFrame([], ", ".join(f"{c} {HISTORY[c]}" for c in columns))
    for name in datasets:
        rows = sources[name]().withColumn("dataset", F.lit(name))
        out = out.union(rows.select(*((F.col(c) if c in rows.columns else F.lit(None)).cast(HISTORY[c]).alias(c) for c in columns)))
    return out
