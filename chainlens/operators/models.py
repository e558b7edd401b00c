"""Small statistical models over the block history, fitted with Spark aggregates.

* A share forecast: an exponentially weighted average of each miner's daily
  reward share, with days on which the miner found no block counting as zero.
* A reward-anomaly score: robust z-scores of block rewards against the
  median and median absolute deviation of a history, plus a flag for miners
  the history has never seen.

Both fit with a fixed number of aggregations whatever the data size; no
history is gathered in one place.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.exact import exact_ratio
from chainlens.operators.chainstats import miner_day_totals


def share_forecast(blocks: DataFrame, alpha: float = 0.3, min_share: float = 0.05) -> DataFrame:
    """Next-day reward share of each miner holding at least ``min_share`` overall.

    With active days indexed 1..L (days that have any block) and s(m, j) the
    miner's share on day j (0 if it found no block), the forecast is
    alpha * sum((1-alpha)^(L-j) * s(m, j)) / (1 - (1-alpha)^L): a weighted
    average whose weights sum to one. Columns: miner, forecast_day,
    forecast_share, last_share, mean_share, active_days.
    """
    per = miner_day_totals(blocks)
    day_tot = per.groupBy("day").agg(F.sum("x").alias("s"))
    # One row per calendar day with blocks: bounded by the time span, not the data.
    days = day_tot.select("day", F.row_number().over(Window.orderBy("day")).alias("j"))
    span = days.agg(F.max("j").alias("L"), F.max("day").alias("last_day"))
    shares = per.join(day_tot, "day").join(days, "day").select("miner", "day", "j", exact_ratio("x", "s").alias("share"))
    overall = per.groupBy("miner").agg(F.sum("x").alias("mx")).crossJoin(F.broadcast(per.agg(F.sum("x").alias("tx"))))
    large = overall.where(F.col("mx") >= F.col("tx") * F.lit(min_share)).select("miner")
    decay = 1.0 - alpha
    fitted = (
        shares.join(large, "miner", "left_semi")
        .crossJoin(F.broadcast(span))
        .groupBy("miner", "L", "last_day")
        .agg(
            F.sum(F.col("share") * F.pow(F.lit(decay), F.col("L") - F.col("j"))).alias("weighted"),
            F.sum("share").alias("share_sum"),
            F.max(F.when(F.col("j") == F.col("L"), F.col("share"))).alias("last_share"),
            F.count(F.lit(1)).alias("active_days"),
        )
    )
    return fitted.select(
        "miner",
        F.date_add("last_day", 1).alias("forecast_day"),
        (F.lit(alpha) * F.col("weighted") / (F.lit(1.0) - F.pow(F.lit(decay), F.col("L")))).alias("forecast_share"),
        F.coalesce("last_share", F.lit(0.0)).alias("last_share"),
        (F.col("share_sum") / F.col("L")).alias("mean_share"),
        "active_days",
    )


def share_forecast_backtest(blocks: DataFrame, alpha: float = 0.3, least: int = 100) -> DataFrame:
    """The forecast of ``share_forecast`` for every past day from the days before it, and its error.

    Covers on each day but the first the miners with at least one in ``least``
    of all rewards until then. Columns: day, miner, share, naive (the share on
    the last day before), forecast, and the squared errors of both. Days
    without rewards are left out. The weighted average of a miner's shares is
    carried from day to day, so each day is read once.
    """
    per = miner_day_totals(blocks)
    # One row for each calendar day with rewards.
    order = Window.orderBy("day")
    days = per.groupBy("day").agg(F.sum("x").alias("s")).where("s > 0").select(
        "day", "s", (F.row_number().over(order) - 1).alias("past"), F.sum("s").over(order).alias("sum")
    ).checkpoint()
    known = per.join(F.broadcast(days), "day").withColumn("own", F.sum("x").over(Window.partitionBy("miner").orderBy("day")))
    # A miner's part of all rewards is largest at the end of a day on which it had some.
    large = known.where(F.col("own") * least >= F.col("sum")).select("miner").distinct()
    grid = large.crossJoin(F.broadcast(days)).join(per.select("miner", "day", "x"), ["miner", "day"], "left")
    before = Window.partitionBy("miner").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = grid.select(
        "miner", "day", "past", F.coalesce(exact_ratio("x", "s"), F.lit(0.0)).alias("share"),
        (F.coalesce(F.sum("x").over(before), F.lit(0)) * least >= F.col("sum") - F.col("s")).alias("counts"),
    )

    def forecast(miner: pd.DataFrame) -> pd.DataFrame:
        miner, decay, average, forecasts = miner.sort_values("day"), 1 - alpha, 0.0, []
        for share, past in zip(miner["share"], miner["past"]):
            forecasts.append(alpha * average / (1 - decay**past) if past else 0.0)
            average = average * decay + share
        miner = miner.assign(naive=miner["share"].shift(fill_value=0.0), forecast=forecasts)
        return miner.loc[miner["counts"] & (miner["past"] > 0), ["day", "miner", "share", "naive", "forecast"]]

    made = rows.groupBy("miner").applyInPandas(forecast, "day date, miner string, share double, naive double, forecast double")
    error = lambda c: F.pow(F.col(c) - F.col("share"), F.lit(2.0))
    return made.withColumn("error", error("forecast")).withColumn("naive_error", error("naive"))


def reward_anomalies(history: DataFrame, blocks: DataFrame, z_limit: float = 6.0, accuracy: int = 100_000) -> DataFrame:
    """Blocks whose reward is far from the history's, or whose miner is new.

    reward_z = |rewards - median| / (1.4826 * MAD) with median and MAD of the
    history's rewards (approximate percentiles, rank error about 1/accuracy).
    A block is reported when reward_z > ``z_limit`` or its miner never
    appears in the history. Columns: hash, height, time, miner, rewards,
    reward_z, new_miner, reason.
    """
    med = history.agg(F.percentile_approx(F.col("rewards").cast("double"), 0.5, accuracy).alias("median"))
    mad = (
        history.crossJoin(F.broadcast(med))
        .agg(F.percentile_approx(F.abs(F.col("rewards").cast("double") - F.col("median")), 0.5, accuracy).alias("mad"))
        .crossJoin(F.broadcast(med))
    )
    known = history.select("miner").distinct().withColumn("known", F.lit(True))
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1e-8))
    scored = (
        blocks.crossJoin(F.broadcast(mad))
        .join(known, "miner", "left")
        .select(
            "hash",
            "height",
            "time",
            "miner",
            "rewards",
            (F.abs(F.col("rewards").cast("double") - F.col("median")) / scale).alias("reward_z"),
            F.col("known").isNull().alias("new_miner"),
        )
    )
    odd_reward = F.col("reward_z") > F.lit(z_limit)
    return scored.where(odd_reward | F.col("new_miner")).withColumn(
        "reason",
        F.when(odd_reward & F.col("new_miner"), "reward_and_miner").when(odd_reward, "reward").otherwise("new_miner"),
    )
