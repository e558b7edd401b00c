"""Connected components of a graph of any size, by random contraction.

In each round every node joins the neighbour (or itself) that comes first in a
random order that changes with the round, and the links are rewritten to the
nodes that were joined. A constant share of the linked nodes disappears in each
round, also along chains and around nodes with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def representatives(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): equal roots mean connected.

    Links may repeat, run either way or lead from a node to itself. A node
    without a link to another doesn't appear. Each round is stored with
    ``checkpoint()``, so a lost executor costs one round at most.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(rounds)), "other")
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        first = both.groupBy("node").agg(F.min(F.struct(order.alias("o"), "other")).alias("best"))
        own = F.struct(F.xxhash64(F.lit(len(rounds)), "node").alias("o"), F.col("node").alias("other"))
        joined = first.select("node", F.least("best", own)["other"].alias("root")).checkpoint()
        rounds.append(joined)
        for end in ("a", "b"):
            links = links.join(joined.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        links = links.where("a_root <> b_root").select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct().checkpoint()
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # A node that was joined to in one round may have been joined to another in a later one.
    total = rounds.pop()
    while rounds:
        later = total.select(F.col("node").alias("root"), F.col("root").alias("last"))
        total = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return total
