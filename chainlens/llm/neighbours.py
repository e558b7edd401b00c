"""Approximate nearest neighbours by inner product: a graph from NN-descent, and greedy search on it.

Equal vectors form one node. A first graph links nodes that lie close together
in random projections. NN-descent then improves it in rounds: whatever is linked
to the same node is compared with each other, because neighbours of neighbours
tend to be neighbours; it ends when a round changes few links. A search starts at
the query's own node and follows the links of the best nodes found so far, until
it has followed them all.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.graph import Rounds

log = logging.getLogger(__name__)

#: Nodes compared with each other for one projection, bits of a projection's code, and nodes whose vectors a search step holds together.
BLOCK, BITS, SHARD = 4096, 30, 8192
#: Members of a node's surroundings that are compared with each other at once.
CROWD = 128
#: NN-descent ends after a round in which no more than this share of the links is new.
SETTLED = 0.005


def _matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float32) -> np.ndarray:
    values = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(dtype) if len(column) else np.zeros((0, 1), dtype)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(id, vector) without null ids and vectors that are null, zero or not finite.

    Of several vectors with one id the smallest counts, and only vectors of the
    most frequent length do: others have no inner product with them.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length[0] if length else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def make_nodes(vectors: DataFrame, members: int) -> DataFrame:
    """(node, vector, ids): one row for each different vector, with its smallest ids, up to ``members``."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = vectors.withColumn("place", place).where(F.col("place") <= members)
    return few.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))


def best_links(links: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` best different links (node, other, score, fresh) of every node; one that is known already isn't fresh."""
    once = links.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))
    return once.withColumn("place", place).where(F.col("place") <= degree).drop("place")


def projected_links(nodes: DataFrame, degree: int, projections: int) -> DataFrame:
    """Links (node, other, score) between nodes that are close in the order of some random projection.

    Each order is cut into blocks of about ``BLOCK`` nodes, however Spark has
    partitioned them, and all nodes of a block are compared.
    """
    blocks = nodes.count() // BLOCK + 1

    @F.arrow_udf("array<double>")
    def codes(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        points, out = _matrix(vectors), []
        for seed in range(projections):
            planes = np.random.default_rng(seed).standard_normal((points.shape[1], BITS)).astype(np.float32)
            # Nodes with one code are told apart by their ids, so that no block grows without bound.
            out.append((points @ planes > 0) @ (2.0 ** np.arange(BITS)) + ids.to_numpy() % 4096 / 4096)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * projections, pa.int32()), pa.array(np.stack(out, 1).reshape(-1)))

    coded = nodes.select("node", "vector", codes("node", "vector").alias("codes"))
    columns = [f"c{k}" for k in range(projections)]
    spread = coded.select(*(F.col("codes")[k].alias(c) for k, c in enumerate(columns)))
    cuts = spread.approxQuantile(columns, [k / blocks for k in range(1, blocks)], 1 / (8 * blocks)) if blocks > 1 else [[]] * projections

    @F.arrow_udf("array<int>")
    def place(codes: pa.Array) -> pa.Array:
        values = codes.flatten().to_numpy().reshape(-1, projections)
        numbers = np.stack([k * blocks + np.searchsorted(cut, values[:, k], "right") for k, cut in enumerate(cuts)], 1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * projections, pa.int32()), pa.array(numbers.reshape(-1), pa.int32()))

    def compare(block: pa.Table) -> pa.Table:
        ids, points, rows = block["node"].to_numpy(), _matrix(block["vector"]), [[], [], []]
        for k in range(0, len(ids), 512):
            scores = points[k : k + 512] @ points.T
            scores[np.arange(len(scores)), np.arange(k, k + len(scores))] = -np.inf
            near = np.argpartition(-scores, min(degree, len(ids)) - 1, 1)[:, :degree]
            found = np.repeat(ids[k : k + 512], near.shape[1]), ids[near].reshape(-1), np.take_along_axis(scores, near, 1).reshape(-1)
            for column, values in zip(rows, found):
                column.append(values[found[0] != found[1]])
        return pa.table([pa.array(np.concatenate(r)) for r in rows], ["node", "other", "score"])

    placed = coded.select("node", "vector", F.explode(place("codes")).alias("block"))
    return placed.groupBy("block").applyInArrow(compare, "node long, other long, score float")


def descend(graph: DataFrame, nodes: DataFrame, degree: int, turn: int) -> DataFrame:
    """One round of NN-descent: the graph improved by links between nodes that share a neighbour.

    Two nodes are compared only if the link of one of them to the shared
    neighbour is fresh; all others were compared in an earlier round.
    """
    worst = graph.groupBy("node").agg(F.min("score").alias("worst"))
    around = graph.select(F.col("node").alias("centre"), F.col("other").alias("node"), "fresh").union(graph.select("other", "node", "fresh"))
    around = around.repartition("centre").groupBy("centre", "node").agg(F.max("fresh").alias("fresh"))
    # A node that very many link to gets several crowds, so that none grows without bound; each turn mixes them anew.
    whole = Window.partitionBy("centre")
    around = around.select("*", F.ceil(F.count("node").over(whole) / CROWD).alias("crowds"), F.max("fresh").over(whole).alias("any")).where("any")
    around = around.select("centre", F.pmod(F.xxhash64("node", F.lit(str(turn))), "crowds").alias("crowd"), "node", "fresh")
    told = nodes.select("node", "vector").join(worst, "node")
    crowded = around.join(told, "node").groupBy("centre", "crowd").agg(F.collect_list(F.struct("node", "fresh", "worst", "vector")).alias("members"))

    @F.arrow_udf("array<struct<node: long, other: long, score: float>>")
    def compare(crowds: pa.Array) -> pa.Array:
        offsets, flat = [0], [[], [], []]
        for members in crowds:
            own = members.values
            ids, worst, points = own.field("node").to_numpy(), own.field("worst").to_numpy(), _matrix(own.field("vector"))
            fresh = own.field("fresh").to_numpy(zero_copy_only=False)
            scores = points @ points.T
            a, b = np.nonzero((scores > worst[:, None]) & (fresh[:, None] | fresh) & (ids[:, None] != ids))
            for column, values in zip(flat, (ids[a], ids[b], scores[a, b])):
                column.append(values)
            offsets.append(offsets[-1] + len(a))
        kinds = (np.int64, np.int64, np.float32)
        values = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, t), *c])) for c, t in zip(flat, kinds)], ["node", "other", "score"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    found = crowded.select(F.explode(compare("members")).alias("l")).select("l.*").withColumn("fresh", F.lit(True))
    return best_links(graph.withColumn("fresh", F.lit(False)).union(found), degree)


def build_graph(nodes: DataFrame, degree: int, projections: int) -> DataFrame:
    """(node, other, score): each node's ``degree`` best links found."""
    first = projected_links(nodes, degree, projections).withColumn("fresh", F.lit(True))
    rounds, turn = Rounds(nodes.sparkSession), 0
    graph, seen = rounds.keep(best_links(first, degree), fresh=F.col("fresh"))
    while True:
        log.info("round %s: %s of %s links are fresh", turn, seen["fresh"], seen["rows"])
        if seen["fresh"] <= SETTLED * seen["rows"]:
            return graph
        graph, seen = rounds.keep(descend(graph, nodes, degree, turn), fresh=F.col("fresh"))
        turn += 1


def greedy_search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, degree: int, beam: int) -> DataFrame:
    """(query, node, score): the best nodes found for each of ``queries`` (query, node, vector).

    A query starts from its own node. In each step it follows the links of those
    of its ``beam`` best nodes that it hasn't followed yet; it ends when there
    are none.
    """
    rounds = Rounds(nodes.sparkSession)
    both = graph.select("node", "other", "score", "fresh").union(graph.select("other", "node", "score", "fresh"))
    links = best_links(both, 2 * degree).groupBy("node").agg(F.collect_list("other").alias("others")).checkpoint()
    shards = nodes.count() // SHARD + 1
    shard = lambda node: F.pmod(F.xxhash64(node), F.lit(shards)).cast("int")
    placed = nodes.select(shard("node").alias("shard"), F.col("node").alias("held"), F.col("vector").alias("point"))

    def rate(wanted: pa.Table, held: pa.Table) -> pa.Table:
        ids, points = held["held"].to_numpy(), _matrix(held["point"], np.float64)
        order, out = np.argsort(ids), []
        ids, points = ids[order], points[order]
        lists = wanted["others"].combine_chunks() if len(wanted) else []
        for query, vector, least, others in zip(wanted["query"].to_pylist(), _matrix(wanted["wanted"], np.float64), wanted["least"].to_pylist(), lists):
            place = np.searchsorted(ids, others.values.to_numpy())
            scores = np.einsum("ij,j->i", points[place], vector)
            good = scores >= least
            out.append((np.full(good.sum(), query), ids[place][good], scores[good]))
        columns = [np.concatenate([np.zeros(0, t), *(o[k] for o in out)]) for k, t in enumerate((np.int64, np.int64, np.float64))]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["query", "node", "score"])

    vectors = queries.select("query", F.col("vector").alias("wanted"))
    own = Window.partitionBy("query")
    best = own.orderBy(F.desc("score"), "node")
    # A new node changes a full beam only if it isn't worse than the last of it.
    least = F.when(F.count("node").over(own) >= beam, F.min("score").over(own)).otherwise(float("-inf"))
    nothing = F.lit(float("-inf"))
    found = queries.select("query", "node", nothing.alias("score"), F.lit(False).alias("followed"))
    reached = queries.select("query", "node", nothing.alias("least"))
    while True:
        lists = reached.groupBy("query", shard("node").alias("shard")).agg(F.collect_set("node").alias("others"), F.max("least").alias("least"))
        new = lists.join(vectors, "query").groupBy("shard").cogroup(placed.groupBy("shard")).applyInArrow(rate, "query long, node long, score double")
        every = found.select("query", "node", "score", "followed").union(new.withColumn("followed", F.lit(False)))
        once = every.repartition("query").groupBy("query", "node").agg(F.max("score").alias("score"), F.max("followed").alias("followed"))
        few = once.withColumn("place", F.row_number().over(best)).where(F.col("place") <= beam).drop("place")
        found, seen = rounds.keep(few.withColumn("least", least), open=~F.col("followed"))
        if not seen["open"]:
            return found.select("query", "node", "score")
        reached = found.where("NOT followed").join(links, "node").select("query", F.explode("others").alias("node"), "least")
        found = found.withColumn("followed", F.lit(True))


def nearest(
    rows: DataFrame, is_query: Column, k: int = 20, degree: int = 32, projections: int = 4, beam: int = 200
) -> DataFrame:
    """(query_id, rank, id, score): for each query among ``rows`` (id, vector), the ``k`` nearest others found.

    Nearness is the inner product in double precision; equal scores go to the
    smaller id. ``is_query`` is a condition on id. Rows that ``usable_vectors``
    leaves out take no part. With ``k`` or fewer other rows, all are returned
    if links reach them.
    """
    vectors = usable_vectors(rows).checkpoint()
    nodes = make_nodes(vectors, k + 1).checkpoint()
    graph = build_graph(nodes, degree, projections)
    # Queries with equal vectors share one search.
    asked = vectors.where(is_query).join(nodes.select("vector", "node"), "vector").select("id", "node").checkpoint()
    starts = asked.select("node").distinct().join(nodes.select("node", "vector"), "node").withColumn("query", F.col("node"))
    found = greedy_search(starts, nodes, graph, degree, max(beam, k + 1))
    members = found.join(nodes.select("node", F.explode("ids").alias("id")), "node")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    short = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).groupBy("query")
    lists = short.agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    own = asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(lists, "query")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "f")).select("query_id", (F.col("rank") + 1).alias("rank"), "f.id", "f.score")
