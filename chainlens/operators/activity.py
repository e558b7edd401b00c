"""Distinct active addresses over rolling periods, from one stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.ledger import NONSTANDARD
from chainlens.functions.timecols import SECONDS_PER_DAY, utc_day
from chainlens.sinks.tables import path_exists

#: A sketch has 2 ** PRECISION registers: a standard error of 0.4 % and 64 KB for each day.
PRECISION = 16

_SKETCHES = "day date, addresses binary"


def add_days(outputs: DataFrame, path: str) -> None:
    """Store a sketch of the addresses of every day after the last stored one.

    ``outputs`` has addr and time (epoch seconds). Only rows of new days are
    read; a day must be complete when it is added.
    """
    spark = outputs.sparkSession
    last = read_days(spark, path).agg(F.max(F.unix_date("day"))).first()[0]
    if last is not None:
        outputs = outputs.where(F.col("time") >= (last + 1) * SECONDS_PER_DAY)
    new = outputs.where(F.col("addr") != NONSTANDARD).groupBy(utc_day("time").alias("day"))
    new.agg(F.hll_sketch_agg("addr", F.lit(PRECISION)).alias("addresses")).write.mode("append").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SKETCHES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _SKETCHES)


def rolling_active(sketches: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every day from the first to the last: distinct addresses of the last 7 and 30 days, idle days included.

    Each sketch is copied to the days whose periods it is in, so the work
    follows the number of days and not that of outputs.
    """
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    reached = sketches.join(F.broadcast(span)).select(
        "addresses", F.col("day").alias("of"), F.explode(F.sequence("day", F.least("last", F.date_add("day", max(periods) - 1)))).alias("day")
    )
    within = lambda n: F.when(F.datediff("day", "of") < n, F.col("addresses"))
    active = reached.groupBy("day").agg(*(F.hll_sketch_estimate(F.hll_union_agg(within(n))).alias(f"active_{n}d") for n in periods))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(active, "day", "left").select("day", *(F.coalesce(f"active_{n}d", F.lit(0)).alias(f"active_{n}d") for n in periods))
