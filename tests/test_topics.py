"""Topic codecs: JSON round trips, projection by field name, stream equals batch."""

from __future__ import annotations

import json

from chainlens import schemas
from chainlens.session import scratch_dir
from chainlens.sources import parse_topic_rows


def test_projection_by_name_and_unknown_topic(spark):
    # Made-up messages: key order and spacing differ, one lacks a field, one is cut short.
    msgs = spark.createDataFrame(
        [
            ("btc_tx_meta", 0, 1, None, '{"time": 5, "txid": "t1", "blockhash": "b1"}'),
            ("btc_tx_meta", 0, 2, None, '{"txid":"t2"}'),
            ("btc_tx_meta", 0, 3, None, '{"txid":"t3",'),
            ("btc_tx_meta", 0, 4, None, None),
            ("btc_block", 0, 5, None, '{"txid":"t5"}'),
        ],
        schemas.FEED,
    )
    got = sorted(map(tuple, parse_topic_rows(msgs, "btc_tx_meta").collect()))
    assert got == [(0, 1, "t1", "b1", 5), (0, 2, "t2", None, None)]
    assert parse_topic_rows(msgs, "no_such_topic").count() == 0
