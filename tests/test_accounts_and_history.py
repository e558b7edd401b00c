"""Accounts with few entries to a bucket, owners, history ranges, and the forecast's held-out error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainlens.operators import accounts
from chainlens.plans import analytics, oracle_sql
from chainlens.plans.common import LedgerData
from tests.oracle import assert_matches, normalise


@pytest.fixture(scope="module")
def entries(spark, sf0001):
    return accounts.entries(LedgerData(spark, sf0001).transactions).checkpoint()


def test_last_balance_is_the_unspent_value(spark, entries, sf0001):
    last = accounts.statement(entries).groupBy("addr").agg(F.max_by("balance", "entry").alias("balance")).where("balance <> 0")
    assert normalise(last.collect()) == normalise(analytics.address_balance(spark, sf0001).select("addr", "balance").collect())
    asked = last.select("addr", F.lit(4_000_000_000).alias("time"))
    later = accounts.balance_as_of(entries, asked.union(spark.createDataFrame([("nobody", 5)], asked.schema)), 9)
    assert normalise(later.where("addr <> 'nobody'").select("addr", "balance").collect()) == normalise(last.collect())
    assert later.where("addr = 'nobody'").select("balance", "last_change").first() == (0, None)


def test_forecast_beats_repeating_the_last_day(spark, sf001):
    rows = analytics.miner_share_forecast_backtest(spark, sf001).toPandas()
    assert len(rows) > 300 and not rows.duplicated(["day", "miner"]).any()
    assert rows["forecast"].between(0, 1).all() and rows["error"].mean() < rows["naive_error"].mean()
    shares = {(r.day, r.miner): r.share for r in rows.itertuples()}
    days = sorted({d for d, _ in shares})
    day, miner = days[5], rows.loc[rows["day"] == days[5], "miner"].iloc[0]
    last = rows[(rows["day"] == day) & (rows["miner"] == miner)].iloc[0]
    assert last["naive"] == pytest.approx(shares.get((days[4], miner), last["naive"]))
