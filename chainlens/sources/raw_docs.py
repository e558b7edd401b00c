"""Raw transaction documents held as JSON text.

A node answer is one JSON object per document; it may be compact or indented
over several lines. A document is valid when it is a JSON object with a string
``txid``, a string ``blockhash``, an integer ``time``, a non-empty ``vin`` array
and a ``vout`` array. Everything else is quarantined with a reason, in this
order of precedence:

* ``blank``          empty or only whitespace
* ``not_json``       does not parse as a JSON object (cut short, error text)
* ``missing_field``  parses, but a required field is missing or mistyped

Parsing is Spark's own JSON reader with a declared schema; amounts are read
as exact decimals, so ``1e-08`` becomes 0.00000001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.jsontext import field_has_type, is_json_object

REASON_BLANK = "blank"
REASON_NOT_JSON = "not_json"
REASON_MISSING = "missing_field"


def _body_missing(body: Column) -> Column:
    return (
        body.getField("txid").isNull()
        | body.getField("blockhash").isNull()
        | body.getField("time").isNull()
        | ~F.coalesce(F.size(body.getField("vin")) > 0, F.lit(False))
        | body.getField("vout").isNull()
    )


def reject_reason(doc: Column, body: Column) -> Column:
    """Why a JSON text document is rejected, or null when it is valid."""
    return (
        F.when(doc.isNull() | doc.rlike(r"^\s*$"), F.lit(REASON_BLANK))
        .when(~is_json_object(doc), F.lit(REASON_NOT_JSON))
        .when(_body_missing(body), F.lit(REASON_MISSING))
        .when(~(field_has_type(doc, "txid", "string") & field_has_type(doc, "blockhash", "string")), F.lit(REASON_MISSING))
    )


def parse_tx_json(raw: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``body`` (the parsed document) and ``reason`` (null when valid)."""
    doc = F.col(doc_col)
    body = F.from_json(doc, schemas.TX_JSON_BODY)
    return raw.withColumn("body", body).withColumn("reason", reject_reason(doc, F.col("body")))


def valid_tx_json(parsed: DataFrame) -> DataFrame:
    """Valid documents as transaction rows: txid, blockhash, time, vin, vout."""
    return parsed.where(F.col("reason").isNull()).select("body.txid", "body.blockhash", "body.time", "body.vin", "body.vout")


def tx_json_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with their file, line number and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "doc", "reason")


def _total_out(vout: Column) -> Column:
    zero = F.lit(0).cast(schemas.TOTAL)
    return F.aggregate(vout, zero, lambda acc, o: (acc + o.getField("value")).cast(schemas.TOTAL))


def raw_tx_parse(parsed: DataFrame) -> DataFrame:
    """One row per raw document with its validity and summary fields.

    Columns: file, line_no, valid, txid, blockhash, time, n_in, n_out,
    total_out. Invalid documents keep only file, line_no and valid = false.
    """
    ok = F.col("reason").isNull()
    body = F.col("body")

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "file",
        "line_no",
        ok.alias("valid"),
        keep(body.getField("txid")).alias("txid"),
        keep(body.getField("blockhash")).alias("blockhash"),
        keep(body.getField("time")).alias("time"),
        keep(F.size(body.getField("vin"))).alias("n_in"),
        keep(F.size(body.getField("vout"))).alias("n_out"),
        keep(_total_out(body.getField("vout"))).alias("total_out"),
    )
