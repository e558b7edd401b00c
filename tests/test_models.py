"""Share forecast and reward anomalies against direct Python computations on small input."""

from __future__ import annotations

import math
from decimal import Decimal

from chainlens import schemas
from chainlens.operators import models

DAY = 86400


def block_rows():
    # Made-up blocks over four days: miner A dominates, B fades, C appears once.
    rows, k = [], 0
    plan = {0: ["A", "A", "B"], 1: ["A", "B", "B"], 2: ["A"], 3: ["A", "C", "B", "A"]}
    for day, miners in plan.items():
        for i, m in enumerate(miners):
            rows.append((f"h{k}", k, day * DAY + 60 * i, 1, m, Decimal("3.125") + Decimal(i) / 1000))
            k += 1
    return rows


def test_share_forecast_matches_direct_formula(spark):
    rows = block_rows()
    df = spark.createDataFrame(rows, schemas.BTC_BLOCK)
    got = {r.miner: r for r in models.share_forecast(df, alpha=0.3, min_share=0.0).collect()}
    days = sorted({t // DAY for _, _, t, _, _, _ in rows})
    alpha, L = 0.3, len(days)
    for miner in "ABC":
        num = 0.0
        for j, day in enumerate(days, start=1):
            tot = sum(float(r) for _, _, t, _, _, r in rows if t // DAY == day)
            mine = sum(float(r) for _, _, t, _, m, r in rows if t // DAY == day and m == miner)
            num += (1 - alpha) ** (L - j) * (mine / tot)
        want = alpha * num / (1 - (1 - alpha) ** L)
        assert math.isclose(got[miner].forecast_share, want, rel_tol=1e-9), miner
    assert math.isclose(sum(r.forecast_share for r in got.values()), 1.0, rel_tol=1e-9)


def test_large_miner_threshold(spark):
    df = spark.createDataFrame(block_rows(), schemas.BTC_BLOCK)
    assert {r.miner for r in models.share_forecast(df, min_share=0.2).collect()} == {"A", "B"}


def test_reward_anomalies_flag_outliers_and_new_miners(spark):
    # Made-up history with rewards near 3.125 and two known miners.
    history = [(f"s{i}", i, i, 1, "A" if i % 2 else "B", Decimal("3.125") + Decimal(i % 5) / 1000) for i in range(50)]
    new = [
        ("n1", 60, 60, 1, "A", Decimal("3.126")),
        ("n2", 61, 61, 1, "B", Decimal("0")),
        ("n3", 62, 62, 1, "Z", Decimal("3.127")),
    ]
    h = spark.createDataFrame(history, schemas.BTC_BLOCK)
    b = spark.createDataFrame(new, schemas.BTC_BLOCK)
    got = {r.hash: r.reason for r in models.reward_anomalies(h, b).collect()}
    assert got == {"n2": "reward", "n3": "new_miner"}
