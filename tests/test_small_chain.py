"""Normalisation of a three-block chain written by hand (made up for the test).

Block 2's coinbase pays its first output to no address, so under the default
rule it gets no btc_block row; the last transaction line is cut short.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import chainstats, normalize
from chainlens.sources.raw_docs import parse_tx_json, tx_json_quarantine, valid_tx_json

BLOCKS = [
    ("h1", 1, 1000, 1, ["c1"]),
    ("h2", 2, 1600, 2, ["c2", "t1"]),
    ("h3", 3, 1500, 2, ["c3", "t2"]),
]

TX_LINES = [
    '{"txid":"c1","blockhash":"h1","time":1000,"vin":[{"coinbase":"01"}],"vout":[{"n":0,"value":12.5,"scriptPubKey":{"addresses":["A","X"]}},{"n":1,"value":1.0,"scriptPubKey":{"addresses":["B"]}}]}',
    '{"txid":"c2","blockhash":"h2","time":1600,"vin":[{"coinbase":"02"}],"vout":[{"n":0,"value":0.0,"scriptPubKey":{}},{"n":1,"value":12.5,"scriptPubKey":{"addresses":["B"]}}]}',
    '{"txid":"t1","blockhash":"h2","time":1600,"vin":[{"txid":"c1","vout":0}],"vout":[{"n":0,"value":10.0,"scriptPubKey":{"addresses":["C","D"]}},{"n":1,"value":2.4,"scriptPubKey":{"addresses":["A"]}},{"n":2,"value":0.0,"scriptPubKey":{}}]}',
    '{"txid":"c3","blockhash":"h3","time":1500,"vin":[{"coinbase":"03"}],"vout":[{"n":0,"value":12.6,"scriptPubKey":{"addresses":["A"]}}]}',
    '{"txid":"t2","blockhash":"h3","time":1500,"vin":[{"txid":"t1","vout":0},{"txid":"t1","vout":1}],"vout":[{"n":0,"value":12.3,"scriptPubKey":{"addresses":["E"]}},{"n":1,"value":1e-08,"scriptPubKey":{"addresses":[]}}]}',
    "{bad",
]


@pytest.fixture(scope="module")
def chain(spark):
    blocks = spark.createDataFrame(
        [(h, ht, t, n, tx, None) for h, ht, t, n, tx in BLOCKS], schemas.BLOCK_DOC
    )
    raw = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(TX_LINES)], schemas.TX_JSON)
    parsed = parse_tx_json(raw)
    txs = valid_tx_json(parsed)
    return blocks, txs, parsed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_block_rewards_use_output_zero_only(chain):
    blocks, txs, _ = chain
    assert rows(normalize.block_rewards(blocks, txs)) == [
        ("h1", 1, 1000, 1, "A", Decimal("12.50000000")),
        ("h3", 3, 1500, 2, "A", Decimal("12.60000000")),
    ]


def test_block_rewards_first_addressed(chain):
    blocks, txs, _ = chain
    assert rows(normalize.block_rewards(blocks, txs, first_addressed=True)) == [
        ("h1", 1, 1000, 1, "A", Decimal("12.50000000")),
        ("h2", 2, 1600, 2, "B", Decimal("12.50000000")),
        ("h3", 3, 1500, 2, "A", Decimal("12.60000000")),
    ]


def test_tx_meta_covers_every_transaction(chain):
    _, txs, _ = chain
    assert rows(normalize.tx_meta(txs)) == [
        ("c1", "h1", 1000),
        ("c2", "h2", 1600),
        ("c3", "h3", 1500),
        ("t1", "h2", 1600),
        ("t2", "h3", 1500),
    ]


def test_inputs_name_the_spent_output(chain):
    _, txs, _ = chain
    assert rows(normalize.tx_inputs(txs)) == [("c1", "t1", 0), ("t1", "t2", 0), ("t1", "t2", 1)]


def test_outputs_credit_first_address_or_nonstandard(chain):
    _, txs, _ = chain
    assert rows(normalize.tx_outputs(txs)) == [
        ("t1", Decimal("0E-8"), "nonstandard", 2),
        ("t1", Decimal("2.40000000"), "A", 1),
        ("t1", Decimal("10.00000000"), "C", 0),
        ("t2", Decimal("1E-8"), "nonstandard", 1),
        ("t2", Decimal("12.30000000"), "E", 0),
    ]


def test_bad_line_is_quarantined(chain):
    _, _, parsed = chain
    q = tx_json_quarantine(parsed).collect()
    assert [(r.line_no, r.doc, r.reason) for r in q] == [(6, "{bad", "not_json")]


def test_coinbase_needs_exactly_one_input(spark):
    df = spark.createDataFrame(
        [
            ("a", [("x", None, None)]),
            ("b", [("x", None, None), (None, "p", 0)]),
            ("c", [(None, "p", 1)]),
        ],
        "txid string, vin array<struct<coinbase:string,txid:string,vout:int>>",
    )
    from chainlens.functions.ledger import is_coinbase

    got = {r.txid: r.cb for r in df.select("txid", is_coinbase("vin").alias("cb")).collect()}
    assert got == {"a": True, "b": False, "c": False}


def test_repeated_documents_give_one_row(spark, chain):
    _, txs, _ = chain
    doubled = txs.unionByName(txs)
    assert normalize.tx_meta(doubled).count() == 5
    assert normalize.tx_outputs(doubled).count() == 5
    assert normalize.tx_inputs(doubled).count() == 3
    assert normalize.coinbase_split(doubled).where(F.col("is_coinbase")).count() == 3


def test_json_lines_export_with_corrupt_record(spark):
    from chainlens.session import scratch_dir
    from chainlens.sources.tables import read_json_documents

    root = scratch_dir(spark, "test-json-lines")
    spark.createDataFrame([(line,) for line in TX_LINES], "value string").coalesce(1).write.text(root)
    docs = read_json_documents(spark, root, schemas.TX_JSON_BODY).cache()
    good = docs.where(F.col("_corrupt_record").isNull())
    assert sorted(r.txid for r in good.collect()) == ["c1", "c2", "c3", "t1", "t2"]
    assert [r._corrupt_record for r in docs.where(F.col("_corrupt_record").isNotNull()).collect()] == ["{bad"]
    values = {r.txid: [o.value for o in r.vout] for r in good.collect()}
    assert values["t2"] == [Decimal("12.30000000"), Decimal("1E-8")]


def test_blocks_at_a_set_of_heights(spark, chain):
    from chainlens.operators.loading import blocks_in_heights

    blocks, _, _ = chain
    heights = spark.createDataFrame([(1,), (3,), (9,)], "height long")
    assert sorted(r.hash for r in blocks_in_heights(blocks, heights).collect()) == ["h1", "h3"]


def test_hourly_volume_counts_only_single_input_coinbases_apart(spark):
    odd = '{"txid":"t3","blockhash":"h3","time":1500,"vin":[{"coinbase":"04"},{"txid":"t1","vout":0}],"vout":[{"n":0,"value":2,"scriptPubKey":{"addresses":["A"]}}]}'
    txs = valid_tx_json(parse_tx_json(spark.createDataFrame([("f", 1, TX_LINES[0]), ("f", 2, odd)], schemas.TX_JSON)))
    assert rows(chainstats.hourly_tx_volume(txs, normalize.tx_outputs_timed(txs))) == [(0, 2, 1, 1, Decimal(2))]
