"""JSON text that only looks valid, and buckets in large numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlens.functions.jsontext import is_json_object
from chainlens.operators.ordered import quantile_buckets
from chainlens.sources.raw_docs import parse_tx_json
from chainlens.sources.topics import decode_block_messages


def test_only_one_whole_object_counts(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1} x', "[1]", "", None, '{"a"', '{"a": 1}]', '{"a": 1}] more', '{"a": 1}, 2', '{"a": 1}}']
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    good = [r["k"] for r in df.where(is_json_object(F.col("t"))).collect()]
    assert sorted(good) == [0, 1]


def test_transaction_ids_must_be_strings(spark):
    doc = '{"txid": %s, "blockhash": "b", "time": 5, "vin": [{"coinbase": "c"}], "vout": []}'
    df = spark.createDataFrame([("f", 1, doc % '"t"'), ("f", 2, doc % "7")], "file string, line_no int, doc string")
    assert {r["line_no"]: r["reason"] for r in parse_tx_json(df).collect()} == {1: None, 2: "missing_field"}


def test_mistyped_message_fields_are_null(spark):
    value = '{"hash": "h", "height": 1, "time": 2, "nTx": 3, "miner": %s, "rewards": %s}'
    rows = [(1, value % ('"m"', "6.25")), (2, value % ("5", "6.25")), (3, value % ('"m"', '"6.25"'))]
    found = decode_block_messages(spark.createDataFrame(rows, "msg_offset long, value string")).collect()
    assert {r["msg_offset"]: (r["miner"] is None, r["rewards"] is None, r["valid"]) for r in found} == {
        1: (False, False, True),
        2: (True, False, False),
        3: (False, True, False),
    }


def test_two_thousand_buckets_stay_even(spark):
    df = spark.range(20_000).withColumn("bucket", quantile_buckets(spark.range(20_000), "id", 2_000))
    sizes = df.groupBy("bucket").agg(F.count("id").alias("n"), F.min("id").alias("low")).orderBy("bucket").collect()
    assert len(sizes) > 1_500 and max(r["n"] for r in sizes) <= 30
    assert [r["low"] for r in sizes] == sorted(r["low"] for r in sizes)
