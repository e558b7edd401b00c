"""Traversals of the spend graph: common-input clusters, taint and spend depth.

Each traversal is a loop of DataFrame rounds. Every round touches only the
rows that changed (a frontier), names nodes by short numbers, and is stored with ``checkpoint()`` in the
session's checkpoint folder, which cuts the lineage so a lost executor
recomputes one round, not the whole loop. Clusters take a few rounds (each draws
linked addresses together); taint takes one round per hop; spend depth
takes about one round per time bucket (see ``spend_depth``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.ledger import is_coinbase
from chainlens.operators import normalize
from chainlens.operators.ordered import ROWS_PER_BUCKET, quantile_buckets


class Rounds:
    """Stores each round's rows with ``checkpoint()`` and returns their counts.

    An eager checkpoint computes the round once and writes it to the
    session's checkpoint folder; the counts that decide whether to go on are
    observed in that same job. Every round then starts from stored rows, so
    plans do not grow with the number of rounds and a lost executor repeats
    one round.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def keep(self, df: DataFrame, **counts) -> tuple[DataFrame, dict]:
        """``df`` stored, its number of rows, and for each of ``counts`` how often a condition holds or what numbers add up to."""
        obs = Observation(f"round_{uuid.uuid4().hex[:8]}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(k) for k, c in counts.items()]
        out = df.observe(obs, *exprs).checkpoint()
        return out, obs.get


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


FOLD_EVERY = 16
"""Rounds after which the accumulated per-round rows are folded into one table."""


SMALL = 500_000
"""A frontier of at most this many numbers is sent to all executors, so that the graph's edges stay where they are."""


def numbered(names: DataFrame, rounds: Rounds) -> tuple[DataFrame, Callable[[str], Column]]:
    """(id, name): a number for each different name, and the expression that gives it for a column of names.

    Numbers are hashes. If two names ever have the same one, another hash is taken.
    """
    seed = 0
    while True:
        number = lambda column, seed=seed: F.xxhash64(F.lit(seed), F.col(column))
        ids, seen = rounds.keep(
            names.groupBy(number("name").alias("id")).agg(F.min("name").alias("name"), F.max("name").alias("last")),
            clashes=F.col("name") != F.col("last"),
        )
        if seen["clashes"] == 0:
            return ids.select("id", "name"), number
        seed += 1


def input_addresses(txs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(txid, addr): the address of each output an ordinary transaction spends.

    Known only when the named output is in the data and has an address.
    """
    outs = normalize.all_outputs(txs).where(F.size("addresses") > 0).select(
        F.col("txid").alias("vin_txid"), F.col("n").alias("vin_n"), F.get("addresses", 0).alias("addr")
    )
    return inputs.join(outs, ["vin_txid", "vin_n"]).select("txid", "addr").distinct()


def components(links: DataFrame, rounds: Rounds) -> DataFrame:
    """(a, label): the smallest number that each linked number is connected with.

    ``links`` (a, b) are pairs of different numbers. Each round draws every
    number onto the smallest of itself and those it is linked to, and keeps the
    links between what is left, so rounds get smaller quickly. At the end,
    numbers follow these steps to the last one.
    """
    links, seen = rounds.keep(links.distinct())
    if not seen["rows"]:
        return links.select("a", F.col("b").alias("label"))
    steps = []
    while seen["rows"]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step, _ = rounds.keep(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")))
        steps.append(step)
        moved = links.join(step, "a").select("b", F.col("to").alias("x")).join(step.withColumnRenamed("a", "b"), "b")
        links, seen = rounds.keep(moved.where("x <> to").select(F.greatest("x", "to").alias("a"), F.least("x", "to").alias("b")).distinct())
    last = steps.pop().select("a", F.col("to").alias("label"))
    while steps:
        last = steps.pop().join(last.withColumnRenamed("a", "to"), "to", "left").select("a", F.coalesce("label", "to").alias("label"))
    return last


def address_clusters(tx_addr: DataFrame, rounds: Rounds) -> DataFrame:
    """Connected components of addresses spent together: addr, cluster, size.

    ``tx_addr`` (txid, addr) is read twice. The addresses of a transaction are
    linked to the one with the smallest number.
    """
    names, number = numbered(tx_addr.select(F.col("addr").alias("name")), rounds)
    pairs = tx_addr.select("txid", number("addr").alias("a"))
    lowest = pairs.groupBy("txid").agg(F.min("a").alias("b"), F.max("a").alias("high")).where("b < high").select("txid", "b")
    last = components(pairs.join(lowest, "txid").where("a <> b").select("a", "b"), rounds)
    labels = names.join(last.withColumnRenamed("a", "id"), "id", "left").select("id", "name", F.coalesce("label", "id").alias("label"))
    labels, _ = rounds.keep(labels.select("name", "label"))
    clusters = labels.groupBy("label").agg(F.min("name").alias("cluster"), F.count(F.lit(1)).alias("size"))
    return labels.join(clusters, "label").select(F.col("name").alias("addr"), "cluster", "size")


def spend_edges(txs: DataFrame, inputs: DataFrame) -> DataFrame:
    """(parent, child): child has an input naming any output index of parent."""
    nodes = txs.select(F.col("txid").alias("parent")).distinct()
    return inputs.select(F.col("vin_txid").alias("parent"), F.col("txid").alias("child")).join(
        nodes, "parent", "left_semi"
    ).distinct()


def taint(edges: DataFrame, sources: DataFrame, rounds: Rounds) -> DataFrame:
    """Breadth-first spread from ``sources`` (txid): txid, hops (fewest spends).

    Sources are not listed. ``edges`` are (parent, child) pairs. A round adds
    the children of the last round's transactions that were not reached yet.
    ``edges`` are read twice.
    """
    ends = edges.select(F.explode(F.array("parent", "child")).alias("name"))
    names, number = numbered(ends.unionByName(sources.select(F.col("txid").alias("name"))), rounds)
    edges, _ = rounds.keep(edges.select(number("parent").alias("parent"), number("child").alias("child")))
    frontier, got = rounds.keep(sources.select(number("txid").alias("txid")).distinct())
    layers: list[DataFrame] = []
    visited = frontier
    hops, new = 0, got["rows"]
    while new > 0:
        hops += 1
        reached = frontier.select(F.col("txid").alias("parent"))
        nxt = (
            edges.join(F.broadcast(reached) if new <= SMALL else reached, "parent")
            .select(F.col("child").alias("txid"))
            .distinct()
            .join(visited, "txid", "left_anti")
        )
        frontier, got = rounds.keep(nxt)
        new = got["rows"]
        layers.append(frontier.withColumn("hops", F.lit(hops)))
        visited = visited.unionByName(frontier)
        if hops % FOLD_EVERY == 0:
            visited, _ = rounds.keep(visited)
    if not layers:
        return sources.select("txid").where(F.lit(False)).withColumn("hops", F.lit(0))
    found = _union_all(layers).withColumnRenamed("txid", "id")
    return found.join(names, "id").select(F.col("name").alias("txid"), F.col("hops").cast("int").alias("hops"))


def spend_depth_layers(nodes: DataFrame, edges: DataFrame, rounds: Rounds) -> DataFrame:
    """Longest chain of spends leading to each transaction: txid, depth, parents.

    Layers are peeled in topological order: a transaction gets its depth once
    all of its parents have one. Members of a cycle, and what descends from
    them, never do and keep a null depth.
    """
    edges, _ = rounds.keep(edges)
    n_par, _ = rounds.keep(edges.groupBy(F.col("child").alias("txid")).agg(F.count(F.lit(1)).alias("n")))
    layer, got = rounds.keep(nodes.select("txid").distinct().join(n_par, "txid", "left_anti"))
    layers = [layer.withColumn("depth", F.lit(0))]
    pending = None
    depth, new = 0, got["rows"]
    while new > 0:
        contrib = (
            layer.select(F.col("txid").alias("parent"))
            .join(edges, "parent")
            .groupBy(F.col("child").alias("txid"))
            .agg(F.count(F.lit(1)).alias("r"))
        )
        merged = contrib if pending is None else pending.unionByName(contrib)
        merged = merged.groupBy("txid").agg(F.sum("r").alias("r")).join(n_par, "txid")
        state, got = rounds.keep(merged.withColumn("ready", F.col("r") == F.col("n")), ready=F.col("ready"))
        depth, new = depth + 1, got["ready"]
        layer = state.where("ready").select("txid")
        pending = state.where(~F.col("ready")).select("txid", "r")
        if new:
            layers.append(layer.withColumn("depth", F.lit(depth)))
        if len(layers) > FOLD_EVERY:
            layers = [rounds.keep(_union_all(layers))[0]]
    depths = _union_all(layers)
    return (
        nodes.select("txid")
        .distinct()
        .join(depths, "txid", "left")
        .join(n_par, "txid", "left")
        .select("txid", F.col("depth").cast("int").alias("depth"), F.coalesce("n", F.lit(0)).cast("int").alias("parents"))
    )


def coinbase_sources(block_rewards: DataFrame, txs: DataFrame) -> DataFrame:
    """Coinbase txids of the blocks mined by the miner with the most blocks (ties: smallest)."""
    top = (
        block_rewards.groupBy("miner")
        .agg(F.count(F.lit(1)).alias("blocks"))
        .orderBy(F.col("blocks").desc(), F.col("miner").asc())
        .limit(1)
    )
    hashes = block_rewards.join(top.select("miner"), "miner", "left_semi").select(F.col("hash").alias("blockhash"))
    return txs.where(is_coinbase("vin")).join(hashes, "blockhash", "left_semi").select("txid").distinct()


NO_DEPTH = np.iinfo(np.int32).max
"""Stands for the depth of transactions on a cycle or below one. As the largest number, it outdoes every real depth."""


def _bucket_depths(known: pd.DataFrame, links: pd.DataFrame, last: bool) -> pd.DataFrame:
    """What one time bucket tells others: b, id and depth of its transactions' children in other buckets.

    With ``last``, the depths of its own transactions instead. ``known`` are the
    depths that other buckets told (id, depth). ``links`` are parent, child and
    the child's bucket ``to``, which is -1 in the one row that lists each
    transaction itself. Layers are peeled with array operations.
    """
    if links.empty:
        return pd.DataFrame({"b": np.zeros(0, np.int32), "id": np.zeros(0, np.int64), "depth": np.zeros(0, np.int32)})
    bucket, to = links["b"].iloc[0], links["to"].to_numpy()
    index = pd.Index(links["child"].to_numpy()[to == -1])
    n = len(index)
    inner, outer = links[to == bucket], links[(to != bucket) & (to != -1)]
    par, chi = index.get_indexer(inner["parent"]), index.get_indexer(inner["child"])
    depth = np.zeros(n, dtype=np.int64)
    np.maximum.at(depth, index.get_indexer(known["id"]), known["depth"].to_numpy())
    indeg = np.bincount(chi, minlength=n)
    done = np.zeros(n, dtype=bool)
    frontier = np.flatnonzero(indeg == 0)
    while frontier.size:
        done[frontier] = True
        in_front = np.zeros(n, dtype=bool)
        in_front[frontier] = True
        sel = in_front[par]
        if sel.any():
            np.maximum.at(depth, chi[sel], np.minimum(depth[par[sel]] + 1, NO_DEPTH))
            indeg = indeg - np.bincount(chi[sel], minlength=n)
        frontier = np.flatnonzero((indeg == 0) & ~done)
    depth[~done] = NO_DEPTH
    if last:
        return pd.DataFrame({"b": bucket, "id": index.to_numpy(), "depth": depth})
    below = np.minimum(depth[index.get_indexer(outer["parent"])] + 1, NO_DEPTH)
    told = pd.DataFrame({"b": outer["to"].to_numpy(), "id": outer["child"].to_numpy(), "depth": below})
    return told.groupby(["b", "id"], as_index=False)["depth"].max()


def spend_depth(
    nodes: DataFrame, edges: DataFrame, rounds: Rounds, buckets: int | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Longest chain of spends leading to each transaction: txid, depth, parents.

    ``nodes`` has txid and time. Transactions are cut into quantile buckets of
    time; spends mostly run forward in time, so most parents sit in the same
    or an earlier bucket. Each round every bucket, in parallel, computes its
    depths with a topological pass and tells the buckets of its transactions'
    children; only that is stored. A depth that wasn't told yet counts as 0, a
    lower bound. So depths only grow, and once their sum stays the same, all do:
    after about as many rounds as the longest chain crosses bucket boundaries.
    If they still change after ``max_rounds`` (a cycle across buckets), the exact
    layer-by-layer computation is used instead.

    Each bucket is one task's work, so by default the number of buckets
    grows with the data (at least 16, about ``ROWS_PER_BUCKET`` transactions
    each); more buckets mean more parallel work per round and more rounds.
    Transactions of one block share a time and so a bucket: chains inside a
    block are resolved within one pass instead of one round per hop.
    """
    names, number = numbered(nodes.select(F.col("txid").alias("name")), rounds)
    base, seen = rounds.keep(nodes.select(number("txid").alias("id"), "time").dropDuplicates(["id"]))
    buckets = buckets or max(16, -(-seen["rows"] // ROWS_PER_BUCKET))
    max_rounds = max_rounds or 4 * buckets + 4
    placed, _ = rounds.keep(base.select("id", quantile_buckets(base, "time", buckets).cast("int").alias("b")))
    pairs = edges.select(number("parent").alias("parent"), number("child").alias("child"))
    pairs = pairs.join(placed.select(F.col("id").alias("parent"), "b"), "parent").join(placed.select(F.col("id").alias("child"), F.col("b").alias("to")), "child")
    itself = placed.select("b", F.col("id").alias("parent"), F.col("id").alias("child"), F.lit(-1).alias("to"))
    links, _ = rounds.keep(pairs.select("b", "parent", "child", "to").unionByName(itself))

    def depths(told: DataFrame, last: bool) -> DataFrame:
        step = lambda known, links: _bucket_depths(known, links, last)
        return told.groupBy("b").cogroup(links.groupBy("b")).applyInPandas(step, told.schema)

    told, total = links.sparkSession.createDataFrame([], "b int, id long, depth int"), None
    for _ in range(max_rounds):
        told, seen = rounds.keep(depths(told, last=False), total=F.col("depth"))
        if seen["total"] == total:
            found = depths(told, last=True).select("id", F.when(F.col("depth") < int(NO_DEPTH), F.col("depth")).alias("depth"))
            parents = links.where("to >= 0").groupBy(F.col("child").alias("id")).agg(F.count("parent").cast("int").alias("parents"))
            return names.join(found, "id").join(parents, "id", "left").select(F.col("name").alias("txid"), "depth", F.coalesce("parents", F.lit(0)).alias("parents"))
        total = seen["total"]
    return spend_depth_layers(nodes.select("txid"), edges, rounds)
