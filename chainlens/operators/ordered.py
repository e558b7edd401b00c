"""Running aggregates over a global order, computed without a single-task window.

A running maximum over the whole feed would normally be a window with no
partition, which moves every row into one task. Instead the rows are cut into
buckets at approximate quantiles of the leading order column, so each bucket
holds a similar share of rows however the values cluster. Each bucket gets a
local running maximum (one window partition per bucket), the per-bucket
maxima form a table with one row per bucket, and a prefix over that small
table supplies the maximum of all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sort_key(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    c = F.col(col)
    if dtype.startswith("timestamp"):
        return F.unix_micros(c).cast("double")
    return c.cast("double")


ROWS_PER_BUCKET = 2_000_000
"""Target rows per bucket when the number of buckets is derived from the data."""


def bucket_count(df: DataFrame, minimum: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """At least ``minimum`` buckets, more as the data grows (one count pass)."""
    return max(minimum, -(-df.count() // rows_per_bucket))


def quantile_buckets(df: DataFrame, col: str, buckets: int | None, rel_error: float = 0.001) -> Column:
    """A bucket number that never decreases along ``col`` (0 .. buckets-1).

    The cut points are approximate quantiles: one small pass over ``col``,
    returning at most ``buckets - 1`` numbers to the driver. ``None`` picks
    the count from the data size (see ``bucket_count``), so each bucket stays
    around ``ROWS_PER_BUCKET`` rows however large the input.
    """
    key = _sort_key(df, col)
    probe = df.select(key.alias("_k")).where(F.col("_k").isNotNull())
    if buckets is None:
        buckets = bucket_count(probe, 32)
    rel_error = min(rel_error, 1 / (4 * buckets))  # so that buckets keep shrinking as their number grows
    cuts = sorted(set(probe.approxQuantile("_k", [i / buckets for i in range(1, buckets)], rel_error))) if buckets > 1 else []

    def place(low: int, high: int) -> Column:
        """The number of cuts at or below the key, by halving: as deep as the logarithm of their number."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key >= F.lit(cuts[middle]), place(middle + 1, high)).otherwise(place(low, middle))

    return place(0, len(cuts))


def prefix_max_before(
    df: DataFrame, order_cols: list[str], value_col: str, out_col: str = "prior_max", buckets: int | None = None
) -> DataFrame:
    """Add ``out_col``: the max of ``value_col`` over rows strictly earlier in ``order_cols``.

    Null for the first row. Rows must be unique in ``order_cols``.
    """
    b = df.withColumn("_bucket", quantile_buckets(df, order_cols[0], buckets))
    local_w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.max(value_col).over(local_w))
    per_bucket = b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    # One row per bucket: the table is bounded by ``buckets``, so the
    # unpartitioned prefix and the broadcast below are sized by a parameter.
    earlier_w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select("_bucket", F.max("_bmax").over(earlier_w).alias("_earlier"))
    return (
        local.join(F.broadcast(earlier), "_bucket", "left")
        .withColumn(out_col, F.greatest(F.col("_local"), F.col("_earlier")))
        .drop("_bucket", "_local", "_earlier")
    )


def previous_values(
    df: DataFrame, order_col: str, value_col: str, n: int, out_col: str = "previous", buckets: int | None = None
) -> DataFrame:
    """Add ``out_col``: the ``value_col`` of the up to ``n`` rows just before each row.

    Values are listed in ``order_col`` order, oldest first. Rows are cut into
    quantile buckets; a row near the start of a bucket takes its missing
    predecessors from the last ``n`` rows of earlier buckets (a table of at
    most ``n`` rows per bucket).
    """
    b = df.withColumn("_b", quantile_buckets(df, order_col, buckets))
    item = F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))
    tail_w = Window.partitionBy("_b").orderBy(F.col(order_col).desc())
    tails = (
        b.withColumn("_r", F.row_number().over(tail_w))
        .where(F.col("_r") <= n)
        .groupBy("_b")
        .agg(F.collect_list(item).alias("_tail"))
    )
    # One row per bucket holding at most n items each: bounded by parameters.
    earlier_w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    halos = tails.select(
        "_b", F.flatten(F.collect_list("_tail").over(earlier_w)).alias("_halo")
    ).select("_b", F.slice(F.reverse(F.array_sort("_halo")), 1, n).alias("_halo"))
    in_w = Window.partitionBy("_b").orderBy(order_col).rowsBetween(-n, -1)
    joined = b.withColumn("_own", F.collect_list(item).over(in_w)).join(F.broadcast(halos), "_b", "left")
    full = F.concat(F.reverse(F.coalesce(F.col("_halo"), F.array().cast("array<struct<o:long,v:long>>"))), F.col("_own"))
    last_n = F.slice(full, F.greatest(F.size(full) - F.lit(n) + 1, F.lit(1)), n)
    return joined.withColumn(out_col, F.transform(last_n, lambda x: x.getField("v"))).drop("_b", "_own", "_halo")


def global_rank(
    df: DataFrame, order: list[tuple[str, bool]], out_col: str = "rank", buckets: int | None = None
) -> DataFrame:
    """Number rows 1..n in a total order without a single-task window.

    ``order`` lists (column, ascending) pairs; the first must be numeric and
    the order must be total. Rows are bucketed at quantiles of the first
    column, numbered within each bucket, and offset by the row counts of the
    earlier buckets (one row per bucket).
    """
    first, asc = order[0]
    key = df.withColumn("_k", F.col(first).cast("double") if asc else -F.col(first).cast("double"))
    b = key.withColumn("_b", quantile_buckets(key, "_k", buckets))
    sort_cols = [F.col(c).asc() if a else F.col(c).desc() for c, a in order]
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy(*sort_cols)))
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_b")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_k", "_b", "_local", "_offset")
    )


SPLIT_AT = 100_000
"""Group size above which ``rank_within`` ranks a group in several ranges."""

SPLIT_PARTS = 16


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    descending: bool = False,
    out_col: str = "rank",
    running_col: str | None = None,
    split_at: int = SPLIT_AT,
    parts: int = SPLIT_PARTS,
) -> DataFrame:
    """Number rows 1..n within each ``group`` by ``value`` (then ``tiebreak`` ascending).

    With ``running_col``, also the running sum of ``value`` in that order. A
    group larger than ``split_at`` is cut into ``parts`` ranges of ``value``
    at approximate quantiles (one ``percentile_approx`` per group); each range
    is numbered in its own task and offset by the sizes (and sums) of the
    ranges before it, so one very large group is never sorted in one task.
    Smaller groups stay in a single range.
    """
    vtype = df.schema[value].dataType
    probs = [i / parts for i in range(1, parts)]
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, probs, 1000).alias("_cuts")
    )
    cuts = F.when(F.col("_n") > F.lit(split_at), F.col("_cuts")).otherwise(F.array().cast(T.ArrayType(vtype)))
    v = F.col(value)
    part = F.size(F.filter("_cuts", (lambda c: c > v) if descending else (lambda c: c <= v)))
    placed = df.join(stats.select(group, cuts.alias("_cuts")), group).withColumn("_part", part).drop("_cuts")
    order = [v.desc() if descending else v.asc(), F.col(tiebreak).asc()]
    local_w = Window.partitionBy(group, "_part").orderBy(*order)
    local = placed.withColumn("_local", F.row_number().over(local_w))
    if running_col:
        local = local.withColumn("_lsum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"), F.sum(value).alias("_sum"))
    # At most ``parts`` rows per group.
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group,
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_soff"),
    )
    out = local.join(offsets, [group, "_part"]).withColumn(out_col, (F.col("_off") + F.col("_local")).cast("int"))
    if running_col:
        out = out.withColumn(running_col, F.col("_soff") + F.col("_lsum"))
    return out.drop("_part", "_local", "_lsum", "_off", "_soff")
