"""Per-day and per-address summaries of the ledger datasets.

Every grouping by address combines rows map-side before the shuffle, so the
'nonstandard' bucket and large exchange addresses (a sizable share of all
outputs) never arrive whole at one task. Distinct counts are planned by
Spark as a two-level aggregation keyed by (address, txid) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.exact import exact_ratio, sats
from chainlens.functions.ledger import NONSTANDARD, is_coinbase
from chainlens.functions.timecols import floor_to, utc_day
from chainlens.operators.ordered import rank_within


def daily_ledger_summary(blocks: DataFrame, meta: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per UTC day: blocks, distinct miners, rewards, transactions, outputs and value."""
    b = blocks.groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("miner").alias("miners"),
        F.sum("rewards").cast(schemas.TOTAL).alias("rewards"),
    )
    t = meta.groupBy(utc_day("time").alias("day")).agg(F.count(F.lit(1)).alias("txs"))
    o = outputs.groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("outputs"), F.sum("val").cast(schemas.TOTAL).alias("value")
    )
    zero = F.lit(0).cast(schemas.TOTAL)
    return (
        b.join(t, "day", "full")
        .join(o, "day", "left")
        .select(
            "day",
            F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
            F.coalesce("miners", F.lit(0)).cast("long").alias("miners"),
            F.coalesce("rewards", zero).alias("rewards"),
            F.coalesce("txs", F.lit(0)).cast("long").alias("txs"),
            F.coalesce("outputs", F.lit(0)).cast("long").alias("outputs"),
            F.coalesce("value", zero).alias("value"),
        )
    )


def hourly_tx_volume(txs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per hour of transaction time: transactions, ordinary ones, outputs and value."""
    per_tx = (
        txs.where(F.col("blockhash").isNotNull())
        .select(
            "txid",
            "time",
            (~is_coinbase("vin")).alias("ordinary"),
        )
        .dropDuplicates(["txid"])
    )
    t = per_tx.groupBy(floor_to("time", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("txs"), F.count(F.when(F.col("ordinary"), 1)).alias("ordinary")
    )
    o = outputs.groupBy(floor_to("time", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("outputs"), F.sum("val").cast(schemas.TOTAL).alias("value")
    )
    return t.join(o, "window_start", "left").select(
        "window_start",
        "txs",
        "ordinary",
        F.coalesce("outputs", F.lit(0)).cast("long").alias("outputs"),
        F.coalesce("value", F.lit(0).cast(schemas.TOTAL)).alias("value"),
    )


def address_received(outputs: DataFrame) -> DataFrame:
    """Per address ('nonstandard' included): outputs, exact value received, distinct txids."""
    return outputs.groupBy("addr").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.sum("val").cast(schemas.TOTAL).alias("received"),
        F.count_distinct("txid").alias("txs"),
    )


def top_receivers(received: DataFrame, k: int = 100) -> DataFrame:
    """The k addresses with the largest value received, ranked 1..k ('nonstandard' excluded)."""
    order = [F.col("received").desc(), F.col("addr").asc()]
    top = received.where(F.col("addr") != NONSTANDARD).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "addr", "received", "outputs")


def nonstandard_share(outputs: DataFrame) -> DataFrame:
    """Per UTC day: outputs, outputs with no usable address, and their share."""
    return (
        outputs.groupBy(utc_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("outputs"), F.count(F.when(F.col("addr") == NONSTANDARD, 1)).alias("nonstandard"))
        .withColumn("share", F.col("nonstandard").cast("double") / F.col("outputs"))
    )


def new_addresses_daily(outputs: DataFrame) -> DataFrame:
    """Per UTC day with a first sighting: new addresses and active addresses."""
    named = outputs.where(F.col("addr") != NONSTANDARD).select("addr", utc_day("time").alias("day"))
    first = named.groupBy("addr").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("new_addresses"))
    active = named.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("active_addresses"))
    return first.join(active, "day", "left").select("day", "new_addresses", "active_addresses")


def miner_day_totals(blocks: DataFrame) -> DataFrame:
    """Per (UTC day, miner): reward total in 1e-8 units and blocks."""
    return blocks.groupBy(utc_day("time").alias("day"), "miner").agg(
        sats(F.sum("rewards")).alias("x"), F.count(F.lit(1)).alias("blocks")
    )


def herfindahl_index(blocks: DataFrame) -> DataFrame:
    """Per UTC day: miners and the sum of squared reward shares (null for a zero total)."""
    per = miner_day_totals(blocks)
    day = per.groupBy("day").agg(
        F.count(F.lit(1)).alias("miners"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("sq")
    )
    return day.select("day", "miners", exact_ratio("sq", F.col("s") * F.col("s")).alias("hhi"))


def nakamoto_coefficient(blocks: DataFrame) -> DataFrame:
    """Per UTC day with rewards: fewest miners whose totals exceed half the day's total."""
    per = miner_day_totals(blocks)
    totals = per.groupBy("day").agg(F.sum("x").alias("s"), F.max("x").alias("xmax"))
    ranked = rank_within(per, "day", "x", "miner", descending=True, out_col="k", running_col="running")
    return (
        ranked.join(totals, "day")
        .where((F.col("s") > 0) & (F.col("running") * 2 > F.col("s")))
        .groupBy("day")
        .agg(F.min("k").cast("int").alias("nakamoto"), F.first(exact_ratio("xmax", "s")).alias("top_share"))
    )


def miner_share_change(blocks: DataFrame) -> DataFrame:
    """Per (miner, day): share of the day's rewards and change since the miner's previous day."""
    per = miner_day_totals(blocks)
    totals = per.groupBy("day").agg(F.sum("x").alias("s"))
    shares = per.join(totals, "day").select("miner", "day", exact_ratio("x", "s").alias("share"))
    w = Window.partitionBy("miner").orderBy("day")
    return shares.select(
        "miner",
        "day",
        "share",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("share").over(w).alias("prev_share"),
    ).withColumn("change", F.col("share") - F.col("prev_share"))


def approx_distinct_addresses_daily(outputs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact output count and a HyperLogLog++ estimate of distinct addresses."""
    return (
        outputs.where(F.col("addr") != NONSTANDARD)
        .groupBy(utc_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("outputs"), F.approx_count_distinct("addr", rsd).alias("addresses"))
    )


def output_value_quantiles(outputs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of positive outputs: count and approximate 50/90/99th percentile values."""
    return (
        outputs.where(F.col("val") > 0)
        .groupBy(utc_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("val", [0.5, 0.9, 0.99], accuracy).alias("q"))
        .select("day", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))
    )


def heavy_receivers(outputs: DataFrame, phi: float = 0.01) -> DataFrame:
    """Addresses receiving more than ``phi`` of all outputs, with their output counts.

    Counts are exact (partial counts per task, then one row per address), which
    meets any approximation bound.
    """
    counts = outputs.groupBy("addr").agg(F.count(F.lit(1)).alias("outputs"))
    n = outputs.agg(F.count(F.lit(1)).alias("n_all"))
    return counts.crossJoin(F.broadcast(n)).where(F.col("outputs") > F.col("n_all") * F.lit(phi)).select("addr", "outputs")


def ledger_cube(txs: DataFrame, block_rewards: DataFrame) -> DataFrame:
    """Transactions, outputs and value by UTC day, script type and miner, with all subtotals.

    An attribute that a row isn't split by is null and flagged (all_days,
    all_types, all_miners); a null without its flag is a missing value. Outputs
    of one transaction are added up before the rows are copied to their groups.
    """
    outs = txs.where(~is_coinbase("vin") & F.col("blockhash").isNotNull()).select("txid", "time", "blockhash", F.explode("vout").alias("o"))
    outs = outs.select("txid", "time", F.col("blockhash").alias("hash"), F.col("o.n").alias("n"), "o.value", F.col("o.scriptPubKey.type").alias("type"))
    per_tx = outs.dropDuplicates(["txid", "n"]).groupBy("txid", "time", "hash", "type").agg(F.count("n").alias("outputs"), F.sum("value").alias("value"))
    placed = per_tx.join(block_rewards.select("hash", "miner"), "hash", "left").withColumn("day", utc_day("time"))
    flags = {"all_days": "day", "all_types": "type", "all_miners": "miner"}
    cube = placed.cube("day", "type", "miner").agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()),
        F.count_distinct("txid").alias("txs"), F.sum("outputs").alias("outputs"), F.sum("value").cast(schemas.TOTAL).alias("value"),
    )
    return cube.where("txs > 0")  # without rows there is no grand total
