"""Topic messages: unkeyed UTF-8 JSON values, one row of a ledger dataset each.

Messages are rows with ``topic, slot, msg_offset, arrived, value``; the same
shape comes from a Kafka subscription (``partition`` and ``offset`` renamed)
or from an exported table. Values are parsed with the declared schema of the
dataset the topic is named after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.jsontext import field_has_type, is_json_object

REASON_NULL = "null_value"
REASON_NOT_JSON = "not_json"
REASON_MISSING = "missing_field"


def topic_source(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic: slot, msg_offset, arrived and the value as text.

    Null values and redelivered copies are kept; works on streams too.
    """
    return messages.where(F.col("topic") == F.lit(topic)).select(
        "slot", "msg_offset", "arrived", F.col("value").cast("string").alias("value")
    )


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Normalise a Kafka source DataFrame to the message shape used here."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("slot"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived"),
        F.col("value").cast("string").alias("value"),
    )


def parse_topic_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Project one topic's messages onto its table's columns, by field name.

    Messages of other topics, null values and values that are not JSON objects
    give no row; a missing field gives null. An unknown topic gives an empty
    result with only slot and msg_offset.
    """
    schema = schemas.LEDGER_DATASETS.get(topic)
    if schema is None:
        return messages.where(F.lit(False)).select("slot", "msg_offset")
    body = F.from_json(F.col("value"), schema)
    return (
        messages.where((F.col("topic") == F.lit(topic)) & is_json_object(F.col("value")))
        .select("slot", "msg_offset", body.alias("body"))
        .select("slot", "msg_offset", *[F.col("body").getField(f.name).alias(f.name) for f in schema.fields])
    )


def decode_block_messages(messages: DataFrame) -> DataFrame:
    """Parse every message value as a btc_block row.

    Adds ``parsed`` (the value is a JSON object), the six typed fields (null
    when absent or mistyped), ``valid`` (all six present) and ``reason``
    (null_value, not_json or missing_field; null when valid).
    """
    value = F.col("value")
    body = F.from_json(value, schemas.BTC_BLOCK)
    fields = [f.name for f in schemas.BTC_BLOCK.fields]
    parsed = is_json_object(value)
    df = messages.withColumn("parsed", parsed).withColumn("body", F.when(F.col("parsed"), body))
    typed = {f.name: field_has_type(value, f.name, f.dataType.typeName()) for f in schemas.BTC_BLOCK.fields}
    df = df.select("*", *[F.when(typed[n], F.col("body").getField(n)).alias(n) for n in fields]).drop("body")
    complete = F.lit(True)
    for n in fields:
        complete = complete & F.col(n).isNotNull()
    return df.withColumn("valid", F.col("parsed") & complete).withColumn(
        "reason",
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(~F.col("parsed"), F.lit(REASON_NOT_JSON))
        .when(~F.col("valid"), F.lit(REASON_MISSING)),
    )
