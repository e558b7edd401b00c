"""The monitor's late-data rule, evaluated exactly per message.

Messages are read in (arrived, slot, msg_offset) order. The watermark at a
message is the largest block time among the valid messages read before it,
minus the delay. A first copy of a hash counts in each of its windows that
ends after that watermark; a message none of whose windows is still open is
late and dropped. Later copies of a hash are ignored. A window is final once
its end is at or before the watermark after the last message, and only final
windows are emitted.

This module states the rule over a DataFrame of messages, so the same code
serves a replay of the whole feed and each micro-batch of the live stream
(which passes in the carried watermark and the hashes already seen).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.operators import concentration as conc
from chainlens.operators.feed import ARRIVAL_ORDER, first_copies
from chainlens.operators.ordered import prefix_max_before

DEFAULT_DELAY = 7200


def _window_bounds(size: int, slide: int) -> tuple[Column, Column]:
    t = F.col("time")
    last_start = t - F.pmod(t, F.lit(slide))
    return last_start, last_start + F.lit(size)


def classify(
    valid: DataFrame,
    size: int = conc.HOUR,
    slide: int | None = None,
    delay: int = DEFAULT_DELAY,
    carried_max: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """First copies of valid messages with their watermark and lateness.

    ``valid`` has the arrival columns and the six block fields. Adds
    ``watermark`` (null before any earlier message) and ``late``.
    ``carried_max`` is the largest block time seen before these messages.
    """
    slide = size if slide is None else slide
    with_prior = prefix_max_before(valid, ARRIVAL_ORDER, "time", "prior_max", buckets)
    prior = F.col("prior_max") if carried_max is None else F.greatest(F.col("prior_max"), carried_max)
    marked = with_prior.withColumn("watermark", prior - F.lit(delay))
    firsts = first_copies(valid).select("hash", *ARRIVAL_ORDER)
    kept_first = marked.join(firsts, ["hash", *ARRIVAL_ORDER], "left_semi")
    _, last_end = _window_bounds(size, slide)
    late = F.coalesce(last_end <= F.col("watermark"), F.lit(False))
    return kept_first.withColumn("late", late)


def open_windows(classified: DataFrame, size: int = conc.HOUR, slide: int | None = None) -> DataFrame:
    """(message, window) pairs for the windows still open at each message."""
    placed = conc.assign_windows(classified.where(~F.col("late")), size, slide)
    return placed.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))


def late_rows(classified: DataFrame) -> DataFrame:
    """Dropped messages: slot, msg_offset, hash, time, arrived, lateness (seconds)."""
    return classified.where("late").select(
        "slot", "msg_offset", "hash", "time", "arrived", (F.col("watermark") - F.col("time")).alias("lateness")
    )


def final_windows(placed: DataFrame, final_watermark: Column) -> DataFrame:
    """Monitor rows of the windows whose end is at or before ``final_watermark``."""
    closed = placed.where(F.col("window_end") <= final_watermark)
    totals = conc.aggregate_placed(closed)
    return conc.window_metrics(totals).select(*conc.MONITOR_COLUMNS)


def replay(
    valid: DataFrame,
    size: int = conc.HOUR,
    slide: int | None = None,
    delay: int = DEFAULT_DELAY,
    buckets: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Replay a whole feed: (emitted monitor rows, late messages)."""
    classified = classify(valid, size, slide, delay, buckets=buckets)
    final_wm = valid.agg((F.max("time") - F.lit(delay)).alias("final_wm"))
    placed = open_windows(classified, size, slide).crossJoin(F.broadcast(final_wm))
    return final_windows(placed, F.col("final_wm")), late_rows(classified)
