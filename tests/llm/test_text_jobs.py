"""The text operators against brute force, the tokenizer library and round trips. All texts are made up."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chainlens.llm import bpe, contamination, katz, language, personal_data, repeats, simhash, token_counts

DOCS = "doc_id long, text string, id string"  # a column named id must not get in the way

ODD_TEXTS = [None, "", " \t\n", "one", "the cat sat on the mat " * 40, "x" * 50_000, "à l'été ​ 你好 <|endoftext|>'s it's"]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def word_texts(seed: int, n: int, words: int, vocabulary: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(words))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def source():
    return bpe.tokenizer_file("byte_bpe_50k.json")


def random_strings(n: int) -> list[str]:
    rng, letters = random.Random(5), "ab's're'll \n\t\r\x1c\x85\xa0　éß１²½Ωд中😀’\x00"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(25))) + rng.choice(["", "<|endoftext|>", "  "]) for _ in range(n)]


def test_bpe_equals_the_library(source, library):
    coder = bpe.load(source)
    for text in [*random_strings(2000), *(t or "" for t in ODD_TEXTS)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
        assert coder.decode(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False) == text


def test_token_counts_equal_the_library(source, library):
    texts = [*random_strings(2000), *ODD_TEXTS]
    counts = token_counts.TokenCounter(source).counts(pa.array(texts))
    assert counts.tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_simhash_groups_equal_all_pairs(spark):
    texts = [*word_texts(1, 60, 30, 12), *ODD_TEXTS]
    texts += [t + " end" for t in texts[:40] if t]
    ids = [k // 2 * 3 for k in range(len(texts))]  # some ids repeat
    prints = [simhash.text_fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min(i for i, h in zip(ids, group) if h == g) for g in group}
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], DOCS)
    expected = sorted((i, f"{p:016x}", least[g]) for i, p, g in zip(ids, prints, group))
    assert sorted(rows_of(simhash.near_duplicates(docs))) == expected
    assert rows_of(simhash.near_duplicates(docs.limit(0))) == []


def test_repeats_equal_brute_force(spark):
    shared = " ".join(f"s{k}" for k in range(30))
    texts = [*word_texts(2, 40, 60, 3), shared, f"a {shared} b", f"c  {shared}\n{shared}", *ODD_TEXTS]
    docs = [(None if k == 3 else k // 2, t) for k, t in enumerate(texts)]
    order = [repeats.NO_ID if i is None else i for i, _ in docs]
    first: dict[tuple, int] = {}
    cut = [(t or "").encode().split() for t in texts]
    for i, words in zip(order, cut):
        for k in range(len(words) - 12):
            first[tuple(words[k : k + 13])] = min(i, first.get(tuple(words[k : k + 13]), i))
    expected = []
    for (i, _), own, words in zip(docs, order, cut):
        gone = {k + d for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < own for d in range(13)}
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = rows_of(repeats.without_repeats(spark.createDataFrame([(*d, "x") for d in docs], DOCS)))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in found) == 60


class PlainKatz:
    """The same model, word by word from dictionaries."""

    def __init__(self, texts: list[str | None], order: int):
        texts = [["<start>", *(t or "").lower().split(), "<end>"] for t in texts]
        self.counts = {n: collections.Counter(tuple(t[k : k + n]) for t in texts for k in range(len(t) - n + 1)) for n in range(1, order + 1)}
        del self.counts[1][("<start>",)]
        self.words, self.order = [w for w, in self.counts[1]], order
        self.discounts = {n: [*katz.discounts(collections.Counter(self.counts[n].values())), 1.0] for n in range(2, order + 1)}

    def chance(self, word: str, context: tuple[str, ...]) -> float:
        if not context:
            return (self.counts[1][(word,)] + 1) / (sum(self.counts[1].values()) + len(self.words) + 1)
        n = len(context) + 1
        kept = lambda c: self.discounts[n][min(c, 6) - 1] * c
        after = {g[-1]: c for g, c in self.counts[n].items() if g[:-1] == context}
        if not after:
            return self.chance(word, context[1:])
        total, used = sum(after.values()), sum(map(kept, after.values()))
        total += total - used < 1e-9
        if word in after:
            return kept(after[word]) / total
        return (1 - used / total) / (1 - sum(self.chance(w, context[1:]) for w in after)) * self.chance(word, context[1:])

    def score(self, text: str | None) -> float:
        words = ["<start>", *(text or "").lower().split(), "<end>"]
        return sum(math.log10(self.chance(w, tuple(words[max(0, k + 1 - self.order) : k]))) for k, w in enumerate(words) if k)


@pytest.mark.parametrize("order, numbered, shard", [(2, 1 << 16, 1 << 25), (2, 3, 100), (3, 3, 100), (1, 3, 100)])
def test_katz_scores_equal_a_plain_recursion_whose_probabilities_sum_to_one(spark, monkeypatch, order, numbered, shard):
    monkeypatch.setattr(katz, "NUMBERED", numbered)
    monkeypatch.setattr(katz, "SHARD_BYTES", shard)
    texts = ["a b a b a c", "A b c a b", "b a b d", "a b", None, "", *word_texts(5, 12, 30, 9)]
    plain = PlainKatz(texts, order)
    for context in {g[:-1] for g in plain.counts[order]}:
        assert math.isclose(sum(plain.chance(w, context) for w in [*plain.words, "never seen"]), 1, rel_tol=1e-9)
    model = katz.fit(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS), order)
    asked = [(1, "a b new"), (1, "a b new"), (None, None), (2, "D a"), (3, "new new a"), *enumerate(texts, 4)]
    scores = katz.score(spark.createDataFrame([(*r, "x") for r in asked], "id long, text string, other string"), model).collect()
    known = lambda t: [w for w in [*(t or "").lower().split(), "<end>"] if w in plain.words]
    base = lambda t: sum(math.log10(plain.chance(w, ())) for w in [*(t or "").lower().split(), "<end>"])
    expected = sorted((i or 0, len((t or "").split()) + 1, len(known(t)), base(t), plain.score(t)) for i, t in asked)
    found = sorted((r["id"] or 0, r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in scores)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3:] for r in found], [r[3:] for r in expected], rtol=1e-9)


def test_katz_learns_from_nothing(spark):
    empty = spark.createDataFrame([], DOCS)
    model = katz.fit(empty)
    assert katz.score(empty.select(F.col("doc_id").alias("id"), "text"), model).count() == 0
    row = katz.score(spark.createDataFrame([(1, "some words")], "id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0)


def test_counts_of_word_pairs_are_sent_in_few_bytes(spark):
    texts = word_texts(7, 400, 400, 300)
    keys = lambda part: katz._pairs(*katz.Numbers(np.unique(katz.tokens_of(pa.array(texts))[0])).sequence(part))[:2]
    found = lambda part: [katz.joined_keys(*keys(part)), *keys(part)]
    counts = katz._counted_grams(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), found, 3).toPandas()
    expected = collections.Counter(p for t in texts for w in [["<start>", *t.split(), "<end>"]] for p in zip(w, w[1:]))
    assert sorted(counts["n"]) == sorted(expected.values())
    context, lower, n = (counts[c].to_numpy(np.int64) for c in ("context", "lower", "n"))
    assert len(katz._compressed(np.diff(context, prepend=0), lower, n)) < 4 * len(n)


def test_keys_of_word_sequences_are_the_same_in_both_forms(spark):
    rows = pd.DataFrame({"a": [1, -5, 1 << 20, katz.START, -(1 << 63)], "b": [katz.START, 7, 3, 2, -1]})
    found = spark.createDataFrame(rows).select("a", "b", katz.joined_key("a", "b").alias("k")).toPandas()
    assert katz.joined_keys(found["a"].to_numpy(), found["b"].to_numpy()).tolist() == found["k"].tolist()


def test_benchmark_items_are_found_also_when_edited(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly boil purple soup"
    edited = item.replace("lazy", "sleepy").replace("quietly ", "")
    rest = " ".join(word_texts(3, 1, 200, 50))
    docs = [(1, f"{rest} {item.upper()}! {rest}"), (2, f"{rest} {edited}"), (3, rest), (4, None), (5, ""), (5, item), (6, "the quick brown bear")]
    benchmark = spark.createDataFrame([(7, item, "x"), (8, None, "x"), (9, "too short", "x")], "item_id long, text string, doc_id string")
    found = contamination.contaminated(spark.createDataFrame([(*d, "x") for d in docs], DOCS), benchmark)
    assert {(r["doc_id"], r["item_id"]): r["score"] == 1 for r in found.collect()} == {(1, 7): True, (2, 7): False, (5, 7): True}
    assert contamination.contaminated(spark.createDataFrame([], DOCS), benchmark.limit(0)).count() == 0


def test_heavily_edited_copies_are_found_beside_whole_ones(spark):
    words = [f"word{k}" for k in range(38)]
    edited = " ".join(f"other{k}" if k % 5 == 4 else w for k, w in enumerate(words))
    docs = [(k, " ".join(words), "x") for k in range(5)] + [(5, f"before {edited} after", "x")]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in contamination.contaminated(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert found == {**dict.fromkeys(range(5), 1.0), 5: (31 * 2 - 7) / 76}


def test_alignment_gives_score_and_place():
    assert contamination.align(np.array([1, 2, 3, 4]), np.array([9, 1, 2, 4, 9])) == (5, 1, 4)


@pytest.mark.parametrize(
    ("text", "found"),
    [  # invented addresses and numbers
        ("mail a.b@x.org, c@d", ["email:a.b@x.org"]),
        ("at 10.0.0.1 or 10.0.0.256", ["ip:10.0.0.1"]),
        ("card 4111 1111-1111 1111", ["card:4111 1111-1111 1111"]),
        ("call +1 (555) 010-9999.", ["phone:+1 (555) 010-9999"]),
        ("ann (at) mail (dot) org", ["email:ann (at) mail (dot) org"]),
        ("plus four four two zero seven nine four six oh one", ["phone:plus four four two zero seven nine four six oh one"]),
        ("аnn@mail.org", ["email:nn@mail.org", "email:аnn@mail.org"]),  # begins with a Cyrillic letter
        ("the cat at the dot com party met at example.org one two", []),
        ("ring plus 44 20 7946 0958", ["phone:plus 44 20 7946 0958"]),
        ("ring +1 415 five 550 132", ["phone:+1 415 five 550 132"]),
        ("ring plus one 415 550 1320", ["phone:plus one 415 550 1320"]),
        ("host 10.zero.0.1", ["ip:10.zero.0.1"]),
        ("host 10.0.0.²", ["ip:10.0.0.²"]),
        ("ann at mail dot org", ["email:ann at mail dot org"]),
        ("ann [@] mail{.}org", ["email:ann [@] mail{.}org"]),
    ],
)
def test_personal_data(text, found):
    spans = personal_data.find_spans(text)[1]
    assert sorted(f"{personal_data.KINDS[k]}:{text[a:b]}" for k, a, b in spans) == sorted(found)


def test_unlabelled_documents_stay_in_the_corpus(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "слово"), (3, "12 + 3"), (4, ""), (5, None)], "doc_id long, text string")
    kept = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("fold", language.remainder(F.col("doc_id"), 4))
    prototypes = language.learn_prototypes(docs.where("fold <> 2"))
    guess = docs.where("fold = 2").select("lang", language.predict_language(F.col("text"), prototypes).alias("p"))
    right = [r["lang"] == r["p"]["lang_pred"] for r in guess.collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.95
