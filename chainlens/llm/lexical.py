"""Ranked lexical search, term at a time with a limited number of accumulators.

The documents are read once: each keeps only how often it has the terms that
are asked for. Every task then ranks its own documents for every item. It takes
the item's terms from the rarest on and adds what each is worth to the documents
that have it. Once all terms left together can't lift a new document to the kth
best partial score, no new document gets a score, while those that have one are
still updated, so the results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.ranking import first_rows
from chainlens.llm.words import LOWER, chunks, words_of

#: Bytes of item texts that are searched for together; more are searched for in several rounds.
ROUND_BYTES = 4 << 20

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
TERMS = LOWER.copy()
TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class Items:
    """The items of one round: the hashes of all their terms, sorted, and for each item its terms' numbers and counts."""

    ids: list
    vocabulary: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, ids: pa.Array, texts: pa.Array) -> Items:
        found = words_of(texts, TERMS)
        vocabulary, number = np.unique(found.hashes(), return_inverse=True)
        cut = [number[a:b] for a, b in zip(found.first, found.first[1:])]
        return cls(ids.to_pylist(), vocabulary, [np.unique(own, return_counts=True) for own in cut])


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): the terms of each document in all, and how often it has those of ``vocabulary``."""

    @F.arrow_udf("struct<n: long, terms: array<int>, counts: array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        sizes, lengths, terms, counts = ([np.zeros(0, np.int64)] for _ in range(4))
        for _, part in chunks(texts.fill_null("")):
            found = words_of(part, TERMS)
            hashes = found.hashes()
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            asked = vocabulary[place] == hashes
            pairs, times = np.unique(found.text_of_word()[asked] * len(vocabulary) + place[asked], return_counts=True)
            sizes.append(np.diff(found.first))
            lengths.append(np.bincount(pairs // len(vocabulary), minlength=len(part)))
            terms.append(pairs % len(vocabulary))
            counts.append(times)
        offsets = pa.array(np.r_[0, np.cumsum(np.concatenate(lengths))], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes), pa.int64()), *lists], ["n", "terms", "counts"])

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*").where("n > 0")


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int) -> np.ndarray:
    """The scores of ``size`` documents; 0, or less than the whole, for those that can't be among the ``k`` best.

    ``lists`` has the documents and gains of each term, rarest first; ``floor``
    is the kth best score known from other documents.
    """
    scores = np.zeros(size, np.int64)
    left = np.cumsum([gain.max() for _, gain in lists][::-1])[::-1]
    created = 0
    for (docs, gain), most in zip(lists, left):
        if most < floor or (most < scores.max() and size >= k and most < np.partition(scores, size - k)[size - k]):
            break
        scores[docs] += gain
        created += 1
    for docs, gain in lists[created:]:
        known = scores[docs] > 0
        scores[docs[known]] += gain[known]
    return scores


def best_documents(counts: DataFrame, items: Items, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best ``k`` documents of each task for each item."""
    documents, total = counts.agg(F.count("n"), F.sum("n")).first()
    held = np.zeros(len(items.vocabulary), np.int64)  # a number for each term of the round's items
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    rarest_first = [(terms[order], times[order] * weight[terms[order]]) for terms, times in items.terms for order in [np.argsort(held[terms], kind="stable")]]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        for batch in batches:
            if not len(batch):
                continue
            ids, terms, times = batch["doc_id"].to_numpy(), batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
            length = 25 + 75 * batch["n"].to_numpy() * documents // total
            gain = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
            order = np.argsort(terms, kind="stable")
            doc, gain, first = doc[order], gain[order], np.searchsorted(terms[order], np.arange(len(held) + 1))
            for i, (own, worth) in enumerate(rarest_first):
                lists = [(doc[a:b], gain[a:b] * w) for a, b, w in zip(first[own], first[own + 1], worth) if a < b and w]
                if not lists:
                    continue
                old_scores, old_ids = best[i]
                scores = accumulate(lists, len(ids), k, old_scores[-1] if len(old_scores) == k else 1)
                found = np.flatnonzero(scores)
                scores, found = np.r_[old_scores, scores[found]], np.r_[old_ids, ids[found]]
                top = np.lexsort((found, -scores))[:k]
                best[i] = scores[top], found[top]
        for item, (scores, found) in zip(items.ids, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counts.where("doc_id is not null").mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents (doc_id, text) that suit each item (item_id, text) best.

    A document's score is the sum over the item's terms, repeats included, of
    the term's rarity times its saturated, length-normalised count, all in
    integers. Equal scores go to the smaller doc_id; documents with score 0 are
    not returned. Of several texts with one item_id the smallest counts; items
    without id, text or terms give no row. Documents with a null text have no
    terms; those without an id count as documents but are not returned, and
    those that share an id are ranked one by one.
    """
    asked = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    rounds = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // ROUND_BYTES)
    results = []
    for turn in range(rounds):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == turn).toArrow().combine_chunks()
        own = Items.read(some["item_id"], some["text"].combine_chunks())
        if len(own.vocabulary):
            counts = term_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), own.vocabulary).checkpoint()
            results.append(best_documents(counts, own, k))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    return first_rows(reduce(DataFrame.union, results), ["item_id"], order, "doc_id", k).select("item_id", "rank", "doc_id", "score")
