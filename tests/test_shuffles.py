"""Jobs that send each transaction's rows over the network once."""

from __future__ import annotations

from chainlens import schemas
from chainlens.operators import accounts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entries_shuffle_outputs_and_inputs_once(spark):
    txs = spark.createDataFrame(spark.sparkContext.emptyRDD(), schemas.TX_DOC)
    assert plan(accounts.entries(txs)).count("Exchange hashpartitioning") == 2
