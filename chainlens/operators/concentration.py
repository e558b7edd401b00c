"""Mining concentration per time window.

Within a window, let x1 <= ... <= xn be the per-miner reward totals,
S = sum(x) and A = sum(i * xi). Then

* gini_index    = 2A / (nS) - 1 - 1/n  = (2A - (n+1)S) / (nS)
* max_hash_rate = xn / S  (a share of rewards, not a measured hash rate)
* time          = floor(sum of block times / number of blocks)

Both ratios are rounded to 2 places half-to-even on the exact value, using
whole units of 1e-8. A window whose rewards sum to zero gets null ratios; a
miner with a zero total still counts in n. Only windows with a block appear.

The plan is two aggregations: per (window, miner) with map-side partial
sums, then per window. The per-window ranking sorts the miner totals of one
window; a window with very many miners is ranked in several ranges at once
(see ``rank_miners``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.exact import exact_ratio, floor_div, half_even_ratio, sats
from chainlens.operators.ordered import SPLIT_AT, SPLIT_PARTS, rank_within

HOUR = 3600


def assign_windows(df: DataFrame, size: int, slide: int | None = None, time_col: str = "time") -> DataFrame:
    """Add window_start and window_end: epoch-aligned [start, start + size).

    With a slide shorter than the size, a row belongs to every window holding
    its time, so it appears size/slide times. The slide must divide the size.
    """
    slide = size if slide is None else slide
    if slide <= 0 or size <= 0 or slide > size or size % slide != 0:
        raise ValueError(f"window size {size} must be a positive multiple of slide {slide}")
    t = F.col(time_col)
    last_start = t - F.pmod(t, F.lit(slide))
    if slide == size:
        start = last_start
        out = df.withColumn("window_start", start)
    else:
        copies = size // slide
        out = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn(
            "window_start", last_start - F.col("_k") * F.lit(slide)
        ).drop("_k")
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def window_totals(
    blocks: DataFrame,
    size: int = HOUR,
    slide: int | None = None,
    time_col: str = "time",
    key_col: str = "miner",
    amount_col: str = "rewards",
    window_time_col: str | None = None,
) -> DataFrame:
    """Per (window, miner): reward_sum, time_sum and blocks.

    ``window_time_col`` places blocks by another time (for instance arrival)
    while ``time_col`` still feeds the mean block time.
    """
    placed = assign_windows(blocks, size, slide, window_time_col or time_col)
    return aggregate_placed(placed, time_col, key_col, amount_col)


def aggregate_placed(
    placed: DataFrame, time_col: str = "time", key_col: str = "miner", amount_col: str = "rewards"
) -> DataFrame:
    """Per (window, miner) totals of rows that already carry their window."""
    return placed.groupBy("window_start", "window_end", F.col(key_col).alias("miner")).agg(
        F.sum(amount_col).cast(schemas.TOTAL).alias("reward_sum"),
        F.sum(time_col).alias("time_sum"),
        F.count(F.lit(1)).alias("blocks"),
    )


def rank_miners(totals: DataFrame, split_at: int = SPLIT_AT, parts: int = SPLIT_PARTS) -> DataFrame:
    """Number miners 1..n within each window by (reward_sum, miner) ascending.

    A window with more than ``split_at`` miners is ranked in ``parts``
    ranges at once (see ``chainlens.operators.ordered.rank_within``), so a
    window holding most of the blocks is never sorted in a single task.
    """
    return rank_within(totals, "window_start", "reward_sum", "miner", split_at=split_at, parts=parts)


def _per_window(totals: DataFrame, *more: Column) -> DataFrame:
    """The sums and the top miner of each window; equal totals go to the largest name, as in ``rank_miners``."""
    return totals.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("miners"),
        F.sum(sats("reward_sum")).alias("total_units"),
        F.max(sats("reward_sum")).alias("top_units"),
        F.sum("time_sum").alias("time_sum"),
        F.sum("blocks").alias("blocks"),
        F.sum("reward_sum").cast(schemas.TOTAL).alias("reward_total"),
        F.max(F.struct("reward_sum", "miner")).alias("top"),
        *more,
    )


def _summary_columns() -> list[Column]:
    return [
        F.col("window_start"),
        F.col("window_end"),
        floor_div("time_sum", "blocks").alias("time"),
        half_even_ratio("top_units", "total_units").alias("max_hash_rate"),
        exact_ratio("top_units", "total_units").alias("share_exact"),
        F.col("miners").cast("long").alias("miners"),
        F.col("blocks").cast("long").alias("blocks"),
        F.col("reward_total"),
        F.col("top.miner").alias("top_miner"),
        F.col("top.reward_sum").alias("top_reward"),
        F.col("top_units"),
        F.col("total_units"),
    ]


def window_summary(totals: DataFrame) -> DataFrame:
    """The figures of ``window_metrics`` that need no ranking: all but the Gini index."""
    return _per_window(totals).select(*_summary_columns())


def window_metrics(totals: DataFrame) -> DataFrame:
    """Concentration figures per window from per-miner totals.

    Columns: window_start, window_end, time, max_hash_rate, share_exact,
    miners, blocks, reward_total, top_miner, top_reward, top_units and
    total_units (the top and total in 1e-8 units), gini_index, gini_exact.
    """
    weighted = F.sum(sats("reward_sum") * F.col("rank")).alias("a")
    agg = _per_window(rank_miners(totals), weighted)
    num = F.col("a") * 2 - (F.col("miners") + 1) * F.col("total_units")
    den = F.col("miners") * F.col("total_units")
    return agg.select(
        *_summary_columns(), half_even_ratio(num, den).alias("gini_index"), exact_ratio(num, den).alias("gini_exact")
    )


MONITOR_COLUMNS = [f.name for f in schemas.MONITOR_DATA.fields]


def monitor_rows(
    blocks: DataFrame,
    size: int = HOUR,
    slide: int | None = None,
    time_col: str = "time",
    key_col: str = "miner",
    amount_col: str = "rewards",
    window_time_col: str | None = None,
) -> DataFrame:
    """monitor_data rows: one per non-empty window, columns as MONITOR_DATA."""
    totals = window_totals(blocks, size, slide, time_col, key_col, amount_col, window_time_col)
    return window_metrics(totals).select(*MONITOR_COLUMNS)


def majority_windows(metrics: DataFrame, threshold: float = 0.51) -> DataFrame:
    """Windows whose unrounded top share is strictly above ``threshold``.

    The comparison is exact: top * q > p * total for threshold = p/q.
    """
    frac = Fraction(str(threshold))
    above = F.col("top_units") * F.lit(frac.denominator) > F.col("total_units") * F.lit(frac.numerator)
    return metrics.where(above & (F.col("total_units") > 0)).select(
        "window_start", "top_miner", F.col("share_exact").alias("share"), "blocks"
    )
