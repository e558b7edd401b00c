"""Gini index and top share: goldens with exact rounding, and properties."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlens import schemas
from chainlens.operators import concentration as conc

GOLDENS = [
    ([50], 0.0, 1.0),
    ([10, 10, 10], 0.0, 0.33),
    ([10, 10, 20], 0.17, 0.5),
    ([1, 2, 3, 4], 0.25, 0.4),
    ([0, 0, 0, 10], 0.75, 1.0),
    ([10, 30], 0.25, 0.75),
    ([0, 10, 30], 0.5, 0.75),
    ([3, 5], 0.12, 0.62),
    ([19, 21], 0.02, 0.52),
    ([0, 0], None, None),
]


def blocks_for(spark, totals_per_window):
    rows = []
    for w, totals in enumerate(totals_per_window):
        for i, x in enumerate(totals):
            rows.append((f"h{w}-{i}", i, w * 3600 + i, 1, f"m{i}", Decimal(x)))
    return spark.createDataFrame(rows, schemas.BTC_BLOCK)


def test_metric_goldens(spark):
    out = {r.window_start: r for r in conc.monitor_rows(blocks_for(spark, [g[0] for g in GOLDENS])).collect()}
    for w, (totals, gini, share) in enumerate(GOLDENS):
        r = out[w * 3600]
        assert (r.gini_index, r.max_hash_rate) == (gini, share), totals
        assert r.miners == len(totals)


def test_empty_window_emits_nothing(spark):
    blocks = blocks_for(spark, [[1], [], [2]])
    assert [r.window_start for r in conc.monitor_rows(blocks).orderBy("window_start").collect()] == [0, 7200]


def test_mean_time_is_floored_and_weighted_by_block(spark):
    rows = [("a", 1, 0, 1, "A", Decimal(1)), ("b", 2, 1, 1, "A", Decimal(1)), ("c", 3, 1, 1, "B", Decimal(1))]
    r = conc.monitor_rows(spark.createDataFrame(rows, schemas.BTC_BLOCK)).first()
    assert r.time == 0 and r.blocks == 3 and r.miners == 2


def mad_gini(xs):
    n, s = len(xs), sum(xs)
    return Fraction(sum(abs(a - b) for a in xs for b in xs), 2 * n * s)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=12).filter(lambda xs: sum(xs) > 0))
def test_gini_equals_mean_absolute_difference_form(spark, xs):
    rows = [(f"h{i}", i, i, 1, f"m{i:03d}", Decimal(x) / 100) for i, x in enumerate(xs)]
    m = conc.window_metrics(conc.window_totals(spark.createDataFrame(rows, schemas.BTC_BLOCK))).first()
    exact = mad_gini(xs)
    assert m.gini_exact == pytest.approx(float(exact), abs=1e-12)
    assert 0 <= m.gini_exact <= 1 - 1 / len(xs) + 1e-12
    scaled = [(f"h{i}", i, i, 1, f"z{len(xs) - i:03d}", Decimal(x * 3) / 100) for i, x in enumerate(xs)]
    m2 = conc.window_metrics(conc.window_totals(spark.createDataFrame(scaled, schemas.BTC_BLOCK))).first()
    assert m2.gini_index == m.gini_index and m2.max_hash_rate == m.max_hash_rate


def test_sliding_equals_tumbling_when_slide_is_size(spark):
    blocks = blocks_for(spark, [[1, 2], [3], [4, 5, 6]])
    a = sorted(map(tuple, conc.monitor_rows(blocks).collect()))
    b = sorted(map(tuple, conc.monitor_rows(blocks, 3600, 3600).collect()))
    assert a == b


def test_slide_must_divide_size():
    with pytest.raises(ValueError):
        conc.assign_windows(None, 3600, 1300)


def test_split_ranking_equals_single_range(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for w in range(3):
        for i in range(60 if w == 1 else 5):
            rows.append((f"h{w}-{i}", i, w * 3600 + i, 1, f"m{rnd.randrange(40):02d}", Decimal(rnd.randrange(1, 9))))
    totals = conc.window_totals(spark.createDataFrame(rows, schemas.BTC_BLOCK))
    whole = sorted(map(tuple, conc.rank_miners(totals).select("window_start", "miner", "rank").collect()))
    split = sorted(map(tuple, conc.rank_miners(totals, split_at=10, parts=4).select("window_start", "miner", "rank").collect()))
    assert split == whole


def test_split_running_sums_equal_single_range(spark):
    from chainlens.operators.ordered import rank_within

    rows = [("d1" if i % 3 else "d2", f"m{i:03d}", Decimal(i % 7 + 1)) for i in range(90)]
    df = spark.createDataFrame(rows, "day string, miner string, x decimal(38,0)")
    cols = ["day", "miner", "k", "running"]
    whole = sorted(map(tuple, rank_within(df, "day", "x", "miner", True, "k", "running").select(*cols).collect()))
    split = sorted(
        map(tuple, rank_within(df, "day", "x", "miner", True, "k", "running", split_at=5, parts=4).select(*cols).collect())
    )
    assert split == whole
