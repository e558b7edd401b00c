"""Payments between owners: the spend graph with the addresses of each owner drawn together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.ledger import NONSTANDARD, first_address, is_coinbase
from chainlens.operators.graph import Rounds, components, numbered
from chainlens.operators.spread import join_spread
from chainlens.session import stored


def owner_flows(outputs: DataFrame, payers: DataFrame, clusters: DataFrame) -> DataFrame:
    """(payer, payee, txs, outputs, value): what owners paid to others.

    ``outputs`` are btc_vout rows, ``payers`` the known input addresses (txid,
    addr) of transactions, and ``clusters`` (addr, cluster) the owners of
    addresses spent together; any other address is its own owner. All input
    addresses of a transaction are in one cluster. Outputs without an address
    and change are left out. Addresses can be names or numbers.

    Addresses that very many outputs pay are spread over tasks when their owner
    is looked up. Then a transaction's payers and payments meet in one task,
    which adds them up.
    """
    owners = clusters.where("addr <> cluster").select("addr", "cluster")
    owner = F.coalesce("cluster", "addr")
    payer = payers.groupBy("txid").agg(F.min("addr").alias("addr"))
    payer = join_spread(payer, owners, "addr", "txid", "left").select("txid", owner.alias("payer"))
    paid = outputs.where(F.col("addr").cast("string") != NONSTANDARD).select("txid", "addr", "val")
    paid = join_spread(paid, owners, "addr", "txid", "left").select("txid", owner.alias("payee"), "val")
    once = paid.join(payer, "txid").where("payer <> payee").groupBy("txid", "payer", "payee").agg(F.count("payee").alias("outputs"), F.sum("val").alias("value"))
    return once.groupBy("payer", "payee").agg(
        F.count("txid").alias("txs"), F.sum("outputs").alias("outputs"), F.sum("value").cast(schemas.TOTAL).alias("value")
    )


def _short(txid: str) -> Column:
    """16 bytes that stand for a transaction id."""
    return F.unhex(F.md5(txid))


def flows_between_owners(txs: DataFrame, rounds: Rounds) -> DataFrame:
    """``owner_flows`` of transaction documents, in which addresses spent together have one owner.

    Addresses and transactions are named by numbers and digests as soon as they
    are read. Only the owners found at the end get their names back: each the
    smallest among its addresses.
    """
    outs = txs.select("txid", is_coinbase("vin").alias("coinbase"), F.explode("vout").alias("o"))
    outs = outs.select("txid", "coinbase", F.col("o.n").alias("n"), F.col("o.value").alias("val"), first_address(F.col("o")).alias("name")).where("name IS NOT NULL")
    names, number = numbered(outs.select("name"), rounds)
    outs = outs.select(_short("txid").alias("txid"), "n", number("name").alias("addr"), "val", "coinbase")
    outs = stored(outs.dropDuplicates(["txid", "n"]), "outputs")
    spends = txs.where(~is_coinbase("vin")).select(_short("txid").alias("payment"), F.explode("vin").alias("i"))
    spends = spends.select("payment", _short("i.txid").alias("txid"), F.col("i.vout").alias("n"))
    payers = spends.join(outs.select("txid", "n", "addr"), ["txid", "n"]).groupBy(F.col("payment").alias("txid")).agg(F.collect_set("addr").alias("addrs"))
    payers = stored(payers.select("txid", F.array_min("addrs").alias("addr"), "addrs"), "payers")
    links = payers.where(F.size("addrs") > 1).select(F.explode("addrs").alias("a"), F.col("addr").alias("b")).where("a <> b")
    owners, _ = rounds.keep(components(links, rounds).select(F.col("a").alias("addr"), F.col("label").alias("cluster")))
    flows, _ = rounds.keep(owner_flows(outs.where("NOT coinbase"), payers.select("txid", "addr"), owners))

    smallest = names.join(owners.withColumnRenamed("addr", "id"), "id").groupBy(F.col("cluster").alias("id")).agg(F.min("name").alias("smallest"))
    named = names.join(smallest, "id", "left").select("id", F.coalesce("smallest", "name").alias("name"))
    for side in ("payer", "payee"):
        other = "payee" if side == "payer" else "payer"
        flows = join_spread(flows, named.withColumnRenamed("id", side), side, other).drop(side).withColumnRenamed("name", side)
    return flows.select("payer", "payee", "txs", "outputs", "value")
