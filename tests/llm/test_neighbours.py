"""Nearest-neighbour search against brute force on vectors that the test draws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chainlens.llm import neighbours
from chainlens.llm.neighbours import nearest


def test_recall_ties_and_odd_vectors(spark):
    points = np.random.default_rng(3).standard_normal((600, 16)).astype(np.float32)
    points[100:140] = points[99]  # ties: the smaller ids come first
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0, None] * 8), (1080, [1.0]), (None, [1.0] * 16)]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + odd + [(0, points[0].tolist())]
    df = spark.createDataFrame(rows, "id long, vector array<float>")
    found = nearest(df, F.col("id") % 20 == 0, k=20).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 600, 20))
    right = 0
    for query, own in found.groupby("query_id"):
        scores = points.astype(np.float64) @ points[query].astype(np.float64)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores.round(9)))[:20]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["id"]])
        right += len({*best} & {*own["id"]})
    assert right / (20 * 30) >= 0.95
    assert nearest(df.limit(0), F.col("id") % 20 == 0).count() == 0


def test_recall_where_blocks_hold_few_of_the_vectors(spark, monkeypatch, caplog):
    caplog.set_level("INFO", neighbours.__name__)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    points = np.random.default_rng(4).standard_normal((3000, 24)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, vector array<float>")
    found = nearest(df, F.col("id") % 100 == 0, k=10, degree=24, projections=2, beam=48).toPandas()
    right = 0
    for query, own in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        right += len({*np.argsort(-scores)[:10]} & {*own["id"]})
    assert right / (10 * 30) >= 0.9
    fresh = [r.args[1] for r in caplog.records if "fresh" in r.msg]
    assert len(fresh) > 3 and fresh == sorted(fresh, reverse=True)  # links that the first and all later rounds found


def test_a_round_shuffles_few_times(spark):
    nodes = spark.createDataFrame(spark.sparkContext.emptyRDD(), "node long, vector array<float>")
    graph = spark.createDataFrame(spark.sparkContext.emptyRDD(), "node long, other long, score float, fresh boolean")
    plan = neighbours.descend(graph, nodes, 4, 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 6
