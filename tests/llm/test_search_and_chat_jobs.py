"""Lexical search, hard negatives and training examples against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import chat, jobs, lexical, negatives

TEXTS = [None, "", " .,;", "One", "ÉTÉ été Été", "a-b_c a", "x " * 30_000]


def ranked_by_brute_force(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            gain = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            score = sum(gain(t) for t in terms(text) if c[t])
            scored += [(-score, i)] if score > 0 and i is not None else []
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("batch", [10_000, 20])
def test_search_equals_brute_force(spark, monkeypatch, batch):
    rng = random.Random(batch)
    word = lambda: f"w{int(rng.expovariate(0.05))}"
    docs = [(k // 2 * 2 if k < 20 else k, " ".join(word() for _ in range(rng.randrange(60)))) for k in range(300)]
    docs += [(k + 1000, t) for k, t in enumerate(TEXTS)] + [(None, "w1 w2 one"), *docs[:9]]
    items = [(k, " ".join(word() for _ in range(rng.randrange(1, 12)))) for k in range(25)]
    odd = [(90, None), (91, ""), (None, "w1"), (92, "ONE one a été"), (93, "unseen"), (94, "w3"), (94, "w3")]
    monkeypatch.setattr(lexical, "ROUND_BYTES", 400)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id long")
        found = lexical.search(df, spark.createDataFrame([(*i, 1) for i in items + odd], "item_id long, text string, score long"), 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in found) == ranked_by_brute_force(docs, items + [(92, "ONE one a été"), (94, "w3")], 5)
    assert lexical.search(df.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert lexical.search(df, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_new_documents_get_no_score_once_they_cannot_win():
    rare, common = (np.array([1, 2]), np.array([100, 90])), (np.array([0, 1, 3]), np.array([20, 20, 20]))
    assert lexical.accumulate([rare, common], 4, 2, 1).tolist() == [0, 120, 90, 0]
    assert lexical.accumulate([rare, common], 4, 3, 1).tolist() == [20, 120, 90, 20]


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for most, width in ((3, 5), (300, 64), (5000, 200), (1 << 24, 65)):
        a, b = (rng.integers(-most, most + 1, (n, width)) for n in (7, 11))
        assert (negatives.exact_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(2)
    points = rng.normal(0, 0.3, (240, 6)).astype(np.float32)
    points[50:90] = points[49]  # ties
    labels = rng.integers(0, 4, 240)
    rows = [(k, int(n), p.tolist()) for k, (n, p) in enumerate(zip(labels, points))]
    odd = [(300, None, [1.0] * 6), (310, 1, None), (320, 1, [1.0, None] * 3), (330, 1, [math.inf] * 6), (340, 1, [1.0]), (350, 1, [3e38] * 6), (None, 1, [1.0] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:5]], "id long, label int, vector array<float>, rank int")
    whole = np.floor(256 * points.astype(np.float64)).astype(np.int64)
    expected = []
    for anchor in range(0, 240, 10):
        score = (whole @ whole[anchor]).tolist()
        best = sorted(range(240), key=lambda k: (-score[k], k))
        for p in [k for k in best if labels[k] == labels[anchor] and k != anchor][:5]:
            hard = [k for k in best if labels[k] != labels[anchor] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            expected += [(anchor, p, r + 1, k, score[p], score[k]) for r, k in enumerate(hard[:5])]
    found = negatives.hard_negatives(df, F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 100
    assert negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0


TURNS = "conv_id long, turn long, role string, text string, target string"


def test_training_examples(spark):
    said = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "and"), (1, 3, "assistant", ""), (1, 4, "user", "bye"), (2, 0, "assistant", None)]
    examples = chat.training_examples(spark.createDataFrame([(*s, "x") for s in said], TURNS)).orderBy("conv_id", F.length("text")).collect()
    written = [f"<|im_start|>{role}<|im_sep|>{text or ''}<|im_end|>" for _, _, role, text in said]
    assert [r["text"] for r in examples] == ["".join(written[:2]), "".join(written[:4]), "".join(written[:5]), written[5]]
    assert [(r["target"], r["text"][r["loss_start"] : r["loss_end"]]) for r in examples] == [(2, "hello"), (4, ""), (None, ""), (1, "")]


def test_conversations_are_read_back_from_their_examples(spark):
    rng, pieces = random.Random(3), ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "</s>", "[INST]", "<", "[", "\\", "|im_end|>", "/s>", "INST]", "é😀", "\n", "$1"]
    odd = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
    rows = [(c, t, rng.choice(["user", "assistant", "system", odd()]), odd()) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(99, 0, None, "x"), (99, 1, "assistant", None), (98, None, "assistant", "first"), (98, 0, "user", "b" * 100_000), (98, 0, "user", "b" * 100_000)]
    found = {r["conv_id"]: r for r in jobs.conversation_digests(spark.createDataFrame([(*r, "x") for r in [*rows, (None, 0, "user", "lost")]], TURNS)).collect()}
    assert set(found) == {r[0] for r in rows}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c, r in found.items():
        own = [(role or "", text or "") for i, _, role, text in rows if i == c]
        trained = "".join(text for role, text in own if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), digest(trained))
    assert jobs.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError, match="first character"):
        chat.Template(opening="<<turn>")
