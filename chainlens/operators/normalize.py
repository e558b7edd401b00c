"""Normalise raw block and transaction documents into the ledger datasets.

* ``btc_block``    one row per block whose coinbase pays an address
* ``btc_tx_meta``  every transaction, coinbase included
* ``btc_vin``      inputs of ordinary transactions, naming the output spent
* ``btc_vout``     outputs of ordinary transactions, credited to an address

Raw documents repeat (refetches and exact copies), and copies agree on their
content, so every dataset is reduced to one row per key. Filters and
projections are applied before each reduction so only the needed columns of
the needed documents are shuffled; the coinbase test, for example, runs
below the explode and the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.ledger import (
    credited_address,
    is_coinbase,
    payout_address,
    payout_first_addressed,
    payout_output_zero,
)

TX_COLUMNS = ["txid", "blockhash", "time", "vin", "vout"]


def transactions(tx_docs: DataFrame, *more: DataFrame) -> DataFrame:
    """All transaction documents from several sources, not yet deduplicated."""
    out = tx_docs.select(*TX_COLUMNS)
    for extra in more:
        out = out.unionByName(extra.select(*TX_COLUMNS))
    return out


def distinct_blocks(block_docs: DataFrame) -> DataFrame:
    """Block attributes, one row per hash (copies agree)."""
    return block_docs.select("hash", "height", "time", "nTx").dropDuplicates(["hash"])


def block_tx_refs(block_docs: DataFrame) -> DataFrame:
    """One row per (block, position) of a block's transaction list.

    Columns: blockhash, pos, tx_id, height, time, nTx. Position 0 is the
    coinbase. A transaction listed by two blocks gives a row for each.
    """
    blocks = block_docs.select("hash", "height", "time", "nTx", "tx").dropDuplicates(["hash"])
    return blocks.select(
        F.col("hash").alias("blockhash"),
        F.posexplode("tx").alias("pos", "tx_id"),
        "height",
        "time",
        "nTx",
    ).select("blockhash", F.col("pos").cast("int").alias("pos"), "tx_id", "height", "time", "nTx")


def coinbase_split(txs: DataFrame) -> DataFrame:
    """txid, is_coinbase, n_in: one row per distinct transaction."""
    return txs.select(
        "txid", is_coinbase("vin").alias("is_coinbase"), F.size("vin").cast("int").alias("n_in")
    ).dropDuplicates(["txid"])


def tx_meta(txs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """btc_tx_meta: txid, blockhash, time for every confirmed transaction.

    ``carry`` names extra per-transaction columns to keep (after the dataset's own).
    """
    return txs.where(F.col("blockhash").isNotNull()).select("txid", "blockhash", "time", *carry).dropDuplicates(["txid"])


def tx_inputs(txs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """btc_vin: vin_txid, txid, vin_n for each input of an ordinary transaction.

    vin_n is the index of the spent output, not the input's position. Equal
    rows collapse; inputs are not checked against outputs.
    """
    return (
        txs.where(~is_coinbase("vin"))
        .select("txid", F.explode("vin").alias("i"), *carry)
        .select(
            F.col("i.txid").alias("vin_txid"),
            "txid",
            F.col("i.vout").alias("vin_n"),
            *carry,
        )
        .dropDuplicates(["vin_txid", "txid", "vin_n"])
    )


def tx_outputs(txs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """btc_vout: txid, val, addr, vout_n for each output of an ordinary transaction.

    addr is the first address, or 'nonstandard' when the list is absent or
    empty; a multi-address output is credited wholly to its first address.
    """
    return (
        txs.where(~is_coinbase("vin"))
        .select("txid", F.explode("vout").alias("o"), *carry)
        .select(
            "txid",
            F.col("o.value").alias("val"),
            credited_address(F.col("o")).alias("addr"),
            F.col("o.n").alias("vout_n"),
            *carry,
        )
        .dropDuplicates(["txid", "vout_n"])
    )


def tx_outputs_timed(txs: DataFrame) -> DataFrame:
    """btc_vout rows with their transaction's time (the document's own time)."""
    return (
        txs.where(~is_coinbase("vin") & F.col("blockhash").isNotNull())
        .select("txid", "time", F.explode("vout").alias("o"))
        .select(
            "txid",
            F.col("o.value").alias("val"),
            credited_address(F.col("o")).alias("addr"),
            F.col("o.n").alias("vout_n"),
            "time",
        )
        .dropDuplicates(["txid", "vout_n"])
    )


def all_outputs(txs: DataFrame) -> DataFrame:
    """Every output of every distinct transaction, coinbase included.

    Columns: txid, n, value, addresses, type, time, is_coinbase.
    """
    return (
        txs.select("txid", "time", is_coinbase("vin").alias("is_coinbase"), F.explode("vout").alias("o"))
        .select(
            "txid",
            F.col("o.n").alias("n"),
            F.col("o.value").alias("value"),
            F.col("o.scriptPubKey.addresses").alias("addresses"),
            F.col("o.scriptPubKey.type").alias("type"),
            "time",
            "is_coinbase",
        )
        .dropDuplicates(["txid", "n"])
    )


def coinbase_payouts(txs: DataFrame, first_addressed: bool = False) -> DataFrame:
    """hash, miner, rewards for each block's coinbase that pays an address.

    By default only the output with n = 0 is examined; with
    ``first_addressed`` the addressed output with the smallest n is used.
    """
    pick = payout_first_addressed if first_addressed else payout_output_zero
    return (
        txs.where(is_coinbase("vin"))
        .select("blockhash", "txid", pick("vout").alias("p"))
        .where(F.col("p").isNotNull())
        .select(
            F.col("blockhash").alias("hash"),
            "txid",
            payout_address(F.col("p")).alias("miner"),
            F.col("p.value").alias("rewards"),
        )
        .dropDuplicates(["hash"])
    )


def block_rewards(block_docs: DataFrame, txs: DataFrame, first_addressed: bool = False) -> DataFrame:
    """btc_block: hash, height, time, nTx from the block, miner and rewards from its coinbase.

    Blocks whose coinbase document is missing, or whose payout has no address,
    give no row. Stale blocks are kept: height is not a key.
    """
    blocks = distinct_blocks(block_docs)
    payouts = coinbase_payouts(txs, first_addressed)
    out = blocks.join(payouts, "hash", "inner")
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BTC_BLOCK.fields])


def tx_with_block(block_docs: DataFrame, txs: DataFrame) -> DataFrame:
    """Listed transactions matched with their documents and listing block.

    Columns: txid, blockhash, height, time, nTx, n_in, n_out, is_coinbase.
    A listed id without a document, or whose document names another block,
    gives no row.
    """
    refs = block_tx_refs(block_docs).select(
        F.col("tx_id").alias("txid"), "blockhash", "height", "time", "nTx"
    ).dropDuplicates(["txid", "blockhash"])
    docs = txs.select(
        "txid",
        "blockhash",
        F.size("vin").cast("int").alias("n_in"),
        F.size("vout").cast("int").alias("n_out"),
        is_coinbase("vin").alias("is_coinbase"),
    ).dropDuplicates(["txid"])
    return refs.join(docs, ["txid", "blockhash"], "inner").select(
        "txid", "blockhash", "height", "time", "nTx", "n_in", "n_out", "is_coinbase"
    )
