"""Approximate jobs meet their stated error bounds against exact computations."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.operators import chainstats, feed as feed_ops
from chainlens.plans.common import LedgerData
from chainlens.operators import normalize


@pytest.fixture(scope="module")
def outputs(spark, sf001):
    return normalize.tx_outputs_timed(LedgerData(spark, sf001).transactions).toPandas()


def _day(s):
    return pd.to_datetime(s, unit="s").dt.date


def test_distinct_addresses_within_two_percent(spark, sf001, outputs):
    got = chainstats.approx_distinct_addresses_daily(normalize.tx_outputs_timed(LedgerData(spark, sf001).transactions))
    o = outputs[outputs.addr != "nonstandard"].assign(day=lambda d: _day(d.time))
    exact = o.groupby("day").agg(outputs=("addr", "size"), addresses=("addr", "nunique"))
    rows = got.toPandas().set_index("day")
    assert set(rows.index) == set(exact.index)
    for day, r in rows.iterrows():
        assert r.outputs == exact.loc[day, "outputs"]
        assert abs(r.addresses - exact.loc[day, "addresses"]) <= 0.02 * exact.loc[day, "addresses"]


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in set(values) and below <= (p + tol) * n and at_most >= (p - tol) * n


def test_output_value_quantiles_have_bounded_rank(spark, sf001, outputs):
    got = chainstats.output_value_quantiles(normalize.tx_outputs_timed(LedgerData(spark, sf001).transactions)).collect()
    o = outputs[outputs.val > 0].assign(day=lambda d: _day(d.time))
    by_day = {d: list(g.val) for d, g in o.groupby("day")}
    assert {r.day for r in got} == set(by_day)
    for r in got:
        vals = by_day[r.day]
        assert r.n == len(vals)
        for q, p in ((r.q50, 0.5), (r.q90, 0.9), (r.q99, 0.99)):
            assert _rank_ok(vals, q, p), (r.day, p)


def test_arrival_lag_percentiles_have_bounded_rank(spark, sf001):
    d = LedgerData(spark, sf001)
    valid = feed_ops.valid_blocks(d.feed_decoded)
    got = feed_ops.arrival_lag(valid).collect()
    lags = valid.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("arrived") / 86400).cast("int")).alias("day"),
        (F.unix_seconds("arrived") - F.col("time")).alias("lag"),
    ).toPandas()
    by_day = {k: list(g.lag) for k, g in lags.groupby("day")}
    for r in got:
        vals = by_day[r.day]
        assert r.n == len(vals)
        for q, p in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert _rank_ok(vals, q, p), (r.day, p)


def test_heavy_receivers_meet_the_bounds(spark, sf001):
    d = LedgerData(spark, sf001)
    outs = d.tx_outputs().toPandas()
    n = len(outs)
    counts = outs.groupby("addr").size()
    got = {r.addr: r.outputs for r in chainstats.heavy_receivers(d.tx_outputs(), 0.01).collect()}
    for addr, c in counts.items():
        if c > 0.01 * n:
            assert addr in got
        if c < 0.009 * n:
            assert addr not in got
    for addr, est in got.items():
        assert counts[addr] - 0.001 * n <= est <= counts[addr]
