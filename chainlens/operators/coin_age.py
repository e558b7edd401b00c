"""How long unspent value has lain still, at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.exact import exact_ratio
from chainlens.functions.timecols import SECONDS_PER_DAY
from chainlens.operators.spends import spendable_outputs

BANDS = (0, 1, 7, 28)


def _midnights(seconds: Column) -> Column:
    """The number of midnights up to and including this moment."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY))


def coin_age_bands(txs: DataFrame, inputs: DataFrame, bands: tuple[int, ...] = BANDS) -> DataFrame:
    """Per day and age band: outputs held at the day's end, their value and its share of the day's.

    ``bands`` are the ages in days at which each band starts. An output enters
    and leaves each band once, so it gives two changes for every band and is
    never copied to the days between. The changes are summed by day first;
    what is added up over time has one row for each day and band.
    """
    times = txs.where(F.col("blockhash").isNotNull()).select("txid", "time").dropDuplicates(["txid"])
    spent = (
        inputs.join(times, "txid")
        .groupBy(F.col("vin_txid").alias("txid"), F.col("vin_n").alias("n"))
        .agg(F.min("time").alias("spent"))
    )
    outputs = spendable_outputs(txs).join(spent, ["txid", "n"], "left")
    last = times.agg((_midnights(F.max("time")) + 1).alias("last"))  # the midnight that ends the last day

    def changes(start: int, end: int | None) -> Column:
        created = F.col("time")
        # A new output is held from the first midnight after it, an older one from that at which it has the age.
        first = _midnights(created) + 1 if start == 0 else _midnights(created + start * SECONDS_PER_DAY - 1) + 1
        over = [F.col("last") + 1, _midnights(F.col("spent")) + 1]
        if end is not None:
            over.append(_midnights(created + end * SECONDS_PER_DAY - 1) + 1)
        until = F.least(*over)
        change = lambda at, sign: F.struct(
            at.alias("midnight"), F.lit(start).alias("from_days"), F.lit(sign).alias("outputs"), (F.col("value") * sign).cast(schemas.TOTAL).alias("value")
        )
        return F.when(first < until, F.array(change(first, 1), change(until, -1)))

    each = F.array_compact(F.array(*(changes(a, b) for a, b in zip(bands, (*bands[1:], None)))))
    moved = outputs.join(F.broadcast(last)).select(F.explode(F.flatten(each)).alias("c")).select("c.*")
    moved = moved.groupBy("midnight", "from_days").agg(F.sum("outputs").alias("outputs"), F.sum("value").alias("value"))
    span = moved.groupBy("from_days").agg(F.min("midnight").alias("first")).join(F.broadcast(last))
    days = span.select("from_days", F.explode(F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))).alias("midnight"))
    upto = Window.partitionBy("from_days").orderBy("midnight").rowsBetween(Window.unboundedPreceding, 0)
    held = days.join(moved, ["from_days", "midnight"], "left").select(
        F.date_from_unix_date((F.col("midnight") - 1).cast("int")).alias("day"),
        "from_days",
        F.sum("outputs").over(upto).alias("outputs"),
        F.sum("value").over(upto).cast(schemas.TOTAL).alias("value"),
    )
    whole = F.sum("value").over(Window.partitionBy("day"))
    return held.where(F.col("outputs") > 0).withColumn("share", exact_ratio("value", whole))
