"""Accounts of addresses: statements with running balances, balances at given times, and holdings by day.

An output is credited to its first address when its transaction is made, and
debited when the first transaction that names it is made.
"""

from __future__ import annotations

import heapq
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.exact import half_even_ratio, sats
from chainlens.functions.ledger import is_coinbase
from chainlens.functions.timecols import utc_day
from chainlens.operators.ordered import quantile_buckets

ENTRY_ORDER = ["time", "debit", "out_txid", "out_n"]


def entries(txs: DataFrame) -> DataFrame:
    """Every credit and debit: addr, time, debit, txid, out_txid, out_n and amount, negative for a debit.

    Outputs without value or address have none. Of several transactions that
    name an output, the one with the smallest (time, txid) spends it.
    """
    txs = txs.where(F.col("blockhash").isNotNull())
    outs = txs.select("txid", "time", F.explode("vout").alias("o")).where((F.col("o.value") > 0) & (F.size("o.scriptPubKey.addresses") > 0))
    outs = outs.select(F.get("o.scriptPubKey.addresses", 0).alias("addr"), F.col("txid").alias("out_txid"), F.col("o.n").alias("out_n"), "o.value", "time")
    outs = outs.dropDuplicates(["out_txid", "out_n"])
    # Repeated inputs don't change the first spender, so they needn't be removed before.
    inputs = txs.where(~is_coinbase("vin")).select("txid", "time", F.explode("vin").alias("i"))
    spent = inputs.groupBy(F.col("i.txid").alias("out_txid"), F.col("i.vout").alias("out_n"))
    first = spent.agg(F.min(F.struct("time", "txid")).alias("spender"))
    credit = F.struct("time", F.lit(False).alias("debit"), F.col("out_txid").alias("txid"), F.col("value").cast(schemas.TOTAL).alias("amount"))
    debit = F.struct(F.col("spender.time"), F.lit(True).alias("debit"), F.col("spender.txid"), (-F.col("value")).cast(schemas.TOTAL).alias("amount"))
    both = F.when(F.col("spender").isNull(), F.array(credit)).otherwise(F.array(credit, debit))
    return outs.join(first, ["out_txid", "out_n"], "left").select("addr", "out_txid", "out_n", F.explode(both).alias("e")).select("addr", "out_txid", "out_n", "e.*")


def statement(entries: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each address's entries in order of time, numbered from 1, with the balance after each.

    The time span is cut into ``buckets`` that hold a bounded number of entries
    each, by default as many as the data needs. Sums run within one address and
    bucket, and start from the sums of the address's earlier buckets, so the
    entries of a busy address are spread over as many tasks.
    """
    placed = entries.withColumn("_bucket", quantile_buckets(entries, "time", buckets))
    placed = placed.withColumn("txid", F.when(F.col("debit"), F.col("txid")))  # a credit's is out_txid, which is there already
    running = Window.partitionBy("addr", "_bucket").orderBy(*ENTRY_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c, over: F.sum(c).over(over).cast(schemas.TOTAL)
    own = placed.withColumn("_entry", F.row_number().over(running.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_balance", total("amount", running))
    sums = placed.groupBy("addr", "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
    earlier = Window.partitionBy("addr").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("addr", "_bucket", F.sum("_n").over(earlier).alias("_entries"), total("_sum", earlier).alias("_before"))
    return own.join(before, ["addr", "_bucket"]).select(
        "addr",
        (F.coalesce("_entries", F.lit(0)) + F.col("_entry")).cast("long").alias("entry"),
        "time",
        F.coalesce("txid", "out_txid").alias("txid"),
        "out_txid",
        "out_n",
        "amount",
        (F.coalesce("_before", F.lit(0)) + F.col("_balance")).cast(schemas.TOTAL).alias("balance"),
    )


def holder_changes(entries: DataFrame) -> DataFrame:
    """(day, x, holders): how many more addresses hold exactly x units, or fewer, at the end of a day than a day before.

    A unit is 1e-8 coins. Only days on which an address's balance changes
    matter, and addresses without a balance above 0 hold nothing.
    """
    moved = entries.groupBy("addr", utc_day("time").alias("day")).agg(F.sum(sats("amount")).alias("moved")).where("moved <> 0")
    days = Window.partitionBy("addr").orderBy("day")  # an address has one row a day at most
    after = moved.withColumn("after", F.sum("moved").over(days.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    steps = after.withColumn("before", F.coalesce(F.lag("after").over(days), F.lit(0).cast("long")))
    sides = F.array(F.struct(F.col("after").alias("x"), F.lit(1).alias("n")), F.struct(F.col("before").alias("x"), F.lit(-1).alias("n")))
    single = steps.select("day", F.explode(sides).alias("s")).where("s.x > 0")
    return single.groupBy("day", "s.x").agg(F.sum("s.n").alias("holders")).where("holders <> 0")


def _earlier_and_smaller(x: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """For each row, the sum of each of ``values`` over earlier rows with a smaller x, modulo 2**64.

    Halves of ever longer runs of rows are merged: what an earlier half holds
    below a row of the later half is a difference of running sums.
    """
    out = [np.zeros(len(x), np.int64) for _ in values]
    row, width = np.arange(len(x)), 1
    by_x = np.lexsort((-row, x))  # of equal ones the later come first, and so count none of the others
    while width < len(x):
        order = by_x[np.argsort(row[by_x] // (2 * width), kind="stable")]
        late = (row[order] // width) % 2 == 1
        for total, value in zip(out, values):
            sums = np.cumsum(np.where(late, 0, value[order]))
            start = np.searchsorted(row[order] // (2 * width), row[order[late]] // (2 * width))
            total[order[late]] += sums[late] - np.r_[0, sums][start]
        width *= 2
    return out


def follow_holders(changes: pd.DataFrame) -> pd.DataFrame:
    """What each day's ``changes`` (day, x, holders; each (day, x) once) do to the holders.

    Returns for each day how their number, the sum of x and the sum of rank
    times x change, with ranks from 1 at the smallest x, and the largest x held.
    """
    changes = changes.sort_values(["day", "x"])
    x, m = changes["x"].to_numpy(np.int64), changes["holders"].to_numpy(np.int64)
    (smaller,) = _earlier_and_smaller(x, m)
    (above,) = _earlier_and_smaller(-x, x * m)
    equal = changes.groupby("x")["holders"].cumsum().to_numpy(np.int64) - m
    x, m, under, above = (v.astype(object) for v in (x, m, smaller + equal, above))  # integers of any size
    changes["total"], changes["weighted"] = x * m, x * (m * under + m * (m + 1) // 2) + m * above
    held: dict[int, int] = {}
    heap: list[int] = []
    days = []
    for day, own in changes.groupby("day"):
        for value, more in zip(own["x"].tolist(), own["holders"].tolist()):
            held[value] = held.get(value, 0) + more
            if more > 0:
                heapq.heappush(heap, -value)
        while heap and not held[-heap[0]]:
            heapq.heappop(heap)
        days.append((day, int(own["holders"].sum()), str(sum(own["total"])), str(sum(own["weighted"])), -heap[0] if heap else 0))
    return pd.DataFrame(days, columns=["day", "holders", "total", "weighted", "top"])


def wealth_concentration(entries: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per day: holders, their total, the Gini index of their balances and the largest one's share.

    Balances are not copied to every day; only their changes are followed. These
    are cut into ranges of x, each followed on its own. At the end of a day the
    holders of lower ranges are added to the ranks of the higher ones, which
    takes one row for each day and range.
    """
    changes = holder_changes(entries).checkpoint()
    changes = changes.withColumn("range", quantile_buckets(changes, "x", buckets))
    units = "decimal(38,0)"

    def follow(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return follow_holders(part).assign(range=key[0])

    steps = changes.groupBy("range").applyInPandas(follow, "day date, holders long, total string, weighted string, top long, range int").checkpoint()
    span = entries.agg(utc_day(F.min("time")).alias("first"), utc_day(F.max("time")).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # Days and ranges are few, whatever the number of addresses.
    grid = days.join(F.broadcast(steps.select("range").distinct()), how="left" if steps.isEmpty() else "cross")
    upto = Window.partitionBy("range").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sofar = lambda c, kind: F.coalesce(F.sum(F.col(c).cast(kind)).over(upto), F.lit(0)).cast(kind).alias(c)
    top = F.coalesce(F.last("top", ignorenulls=True).over(upto), F.lit(0)).alias("top")
    held = grid.join(steps, ["day", "range"], "left").select("day", "range", sofar("holders", "long"), sofar("total", units), sofar("weighted", units), top)
    lower = F.coalesce(F.sum("holders").over(Window.partitionBy("day").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = held.withColumn("weighted", F.col("weighted") + lower * F.col("total"))
    per = ranked.groupBy("day").agg(*(F.sum(c).cast(k).alias(c) for c, k in (("holders", "long"), ("total", units), ("weighted", units))), F.max("top").alias("top"))
    n, total = F.col("holders"), F.col("total")
    return per.select(
        "day",
        "holders",
        (total.cast("decimal(28,0)") * F.lit(Decimal("0.00000001"))).cast(schemas.TOTAL).alias("total"),
        half_even_ratio(F.col("weighted") * 2 - (n + 1) * total, n * total).alias("gini_index"),
        half_even_ratio("top", total).alias("top_share"),
    )


def balance_as_of(entries: DataFrame, asked: DataFrame, buckets: int | None = None) -> DataFrame:
    """The balance of each (addr, time) of ``asked``, and when it last changed; equal pairs give one row.

    Questions and entries of an address are read in one pass in order of time,
    cut into buckets like a ``statement``.
    """
    exact = lambda c: F.coalesce(F.col(c).cast(schemas.TOTAL), F.lit(0).cast(schemas.TOTAL))
    changes = entries.select("addr", "time", "amount", F.col("time").alias("changed"))
    rows = changes.union(asked.select("addr", "time").distinct().select("addr", "time", F.lit(None), F.lit(None))).checkpoint()
    placed = rows.withColumn("_bucket", quantile_buckets(rows, "time", buckets))
    upto = Window.partitionBy("addr", "_bucket").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    own = placed.withColumn("_sum", F.sum("amount").over(upto)).withColumn("_last", F.max("changed").over(upto)).where("changed is null")
    sums = placed.groupBy("addr", "_bucket").agg(F.sum("amount").alias("_s"), F.max("changed").alias("_l"))
    earlier = Window.partitionBy("addr").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("addr", "_bucket", F.sum("_s").over(earlier).alias("_before"), F.max("_l").over(earlier).alias("_since"))
    balance = exact("_before") + exact("_sum")
    return own.join(before, ["addr", "_bucket"]).select("addr", "time", balance.cast(schemas.TOTAL).alias("balance"), F.coalesce("_last", "_since").alias("last_change"))
