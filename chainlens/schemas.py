"""Declared schemas for raw documents, topic messages and ledger datasets.

Nothing is inferred: every reader applies one of these, so a malformed input
shows up as nulls or a quarantined row instead of a silently different schema.
"""

from pyspark.sql import types as T

AMOUNT = T.DecimalType(16, 8)
"""Coin amounts: 8 decimal places, as the ledger stores them."""

TOTAL = T.DecimalType(28, 8)
"""Exact sums of amounts."""

VIN = T.ArrayType(
    T.StructType(
        [
            T.StructField("coinbase", T.StringType()),
            T.StructField("txid", T.StringType()),
            T.StructField("vout", T.IntegerType()),
        ]
    )
)

SCRIPT_PUB_KEY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
    ]
)

VOUT = T.ArrayType(
    T.StructType(
        [
            T.StructField("n", T.IntegerType()),
            T.StructField("value", AMOUNT),
            T.StructField("scriptPubKey", SCRIPT_PUB_KEY),
        ]
    )
)

BLOCK_DOC = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("height", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("nTx", T.IntegerType()),
        T.StructField("tx", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TX_DOC = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("blockhash", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("vin", VIN),
        T.StructField("vout", VOUT),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TX_JSON = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("doc", T.StringType()),
    ]
)

TX_JSON_BODY = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("blockhash", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("vin", VIN),
        T.StructField("vout", VOUT),
    ]
)
"""The fields of a node's decoded transaction that the ledger reads."""

FEED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

BTC_BLOCK = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("height", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("nTx", T.IntegerType()),
        T.StructField("miner", T.StringType()),
        T.StructField("rewards", AMOUNT),
    ]
)

BTC_TX_META = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("blockhash", T.StringType()),
        T.StructField("time", T.LongType()),
    ]
)

BTC_VIN = T.StructType(
    [
        T.StructField("vin_txid", T.StringType()),
        T.StructField("txid", T.StringType()),
        T.StructField("vin_n", T.IntegerType()),
    ]
)

BTC_VOUT = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("val", AMOUNT),
        T.StructField("addr", T.StringType()),
        T.StructField("vout_n", T.IntegerType()),
    ]
)

LEDGER_DATASETS = {
    "btc_block": BTC_BLOCK,
    "btc_tx_meta": BTC_TX_META,
    "btc_vin": BTC_VIN,
    "btc_vout": BTC_VOUT,
}
"""The four ledger datasets; each is both a table and a topic of this name."""

LEDGER_KEYS = {
    "btc_block": ["hash"],
    "btc_tx_meta": ["txid"],
    "btc_vin": ["vin_txid", "txid", "vin_n"],
    "btc_vout": ["txid", "vout_n"],
}
"""Primary keys used for insert-if-absent loads."""

MONITOR_DATA = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("gini_index", T.DoubleType()),
        T.StructField("max_hash_rate", T.DoubleType()),
        T.StructField("miners", T.LongType()),
        T.StructField("blocks", T.LongType()),
    ]
)

MONITOR_KEYS = ["window_start", "window_end"]
