"""Benchmark passages in training text, also edited ones.

An item's runs of a few words are its seeds. Passages of documents that hold a
seed are joined to the item, and a Smith-Waterman alignment of their words says
how much of the item the passage repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import PLAIN, chunks, sequence_hashes, words_of

#: Points of the alignment for a word that matches, one that differs, and one left out or added.
MATCH, DIFFER, GAP = 2, -1, -1

#: Slots of the filter that documents are read with: a fixed 512 KB, however many seeds there are.
SLOTS = 1 << 22


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two word sequences: score, and start and end in ``passage``."""

    def best(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
        steps = np.arange(len(b) + 1) * -GAP
        row, top, end = np.zeros(len(b) + 1, np.int64), 0, 0
        for word in a:
            new = np.maximum(row + GAP, 0)
            new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == word, MATCH, DIFFER))
            row = np.maximum.accumulate(new + steps) - steps
            if row.max() > top:
                top, end = int(row.max()), int(row.argmax())
        return top, end

    score, end = best(item, passage)
    _, back = best(item[::-1], passage[:end][::-1])
    return score, end - back, end


def word_seeds(text: Column, length: int) -> Column:
    """A struct for each text: the hashes of its words, and those of its runs of ``length`` words."""

    @F.arrow_udf("words array<long>, seeds array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        words, seeds = [], []
        for k in range(len(texts)):
            own = words_of(texts.slice(k, 1), PLAIN).hashes()
            words.append(own.view(np.int64))
            seeds.append(sequence_hashes(own, length).view(np.int64))
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(words, kind), pa.array(seeds, kind)], ["words", "seeds"])

    return hashes(text)


def passages(text: Column, slots: np.ndarray, length: int, reach: int) -> Column:
    """For each text, its passages around runs of words whose slot is set, up to ``reach`` words to either side.

    Each has the number of its first word, the hashes of its words, and the runs found.
    """

    @F.arrow_udf("array<struct<first: int, words: array<long>, seeds: array<long>>>")
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for _, part in chunks(texts):
            found = words_of(part, PLAIN)
            hashes = found.hashes()
            runs, owner = sequence_hashes(hashes, length), found.text_of_word()
            hits = np.flatnonzero(slots[(runs % np.uint64(SLOTS)).astype(np.int64)])
            hits = hits[owner[hits] == owner[hits + length - 1]]
            rows: list[list[dict]] = [[] for _ in range(len(part))]
            apart = np.flatnonzero((np.diff(hits) > reach) | np.diff(owner[hits]).astype(bool)) + 1 if len(hits) else []
            for group in np.split(hits, apart) if len(hits) else []:
                text_no = owner[group[0]]
                begin, stop = found.first[text_no], found.first[text_no + 1]
                low, high = max(begin, group[0] - reach), min(stop, group[-1] + length + reach)
                rows[text_no].append({"first": low - begin, "words": hashes[low:high].view(np.int64), "seeds": np.unique(runs[group]).view(np.int64)})
            out += rows
        kind = pa.struct([("first", pa.int32()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])
        return pa.array(out, pa.list_(kind))

    return find(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", seed: int = 3, share: float = 0.6) -> DataFrame:
    """(id, item_id, score, first_word, last_word): where documents repeat benchmark items.

    ``docs`` has the id and text, ``benchmark`` item_id and text. The score is
    the alignment's, as a share of what the whole item would get; rows below
    ``share`` are left out. A document and item appear once, with their best
    passage. Case and ASCII punctuation don't count. Every passage that has a run
    of ``seed`` words in common with an item is compared with it, however many
    other passages hold that run. Null texts match nothing, and neither do items
    with fewer than ``seed`` words.
    """
    items = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("text")).alias("item"), word_seeds(F.col("text"), seed).alias("w"))
    items = items.select("item", "w.words", "w.seeds").where(F.size("seeds") > 0).dropDuplicates(["item"]).checkpoint()
    seeds = items.select("item", F.explode(F.array_distinct("seeds")).alias("seed"))
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    # A bigint is hashed as unsigned where documents are read, so the slot is its low bits.
    slots = np.zeros(SLOTS, bool)
    slots[seeds.select(F.col("seed").bitwiseAND(F.lit(SLOTS - 1)).alias("s")).distinct().toPandas()["s"].to_numpy(np.int64)] = True

    found = docs.select(F.col(id_col).alias("id"), F.explode(passages(F.col("text"), slots, seed, reach)).alias("p"))
    found = found.select(F.struct("id", "p.first", F.xxhash64("p.words").alias("hash")).alias("passage"), "p.words", "p.seeds")
    found = found.dropDuplicates(["passage"]).checkpoint()
    hits = found.select("passage", F.explode("seeds").alias("seed"))
    pairs = hits.join(seeds, "seed").select("passage", "item").distinct()
    pairs = pairs.join(found.select("passage", "words"), "passage").join(items.select("item", F.col("words").alias("item_words")), "item")

    @F.pandas_udf("score double, first_word int, last_word int")
    def scored(item: pd.Series, words: pd.Series, first: pd.Series) -> pd.DataFrame:
        # Only words that both have can score, so too few of them need no alignment.
        aligned = [align(a, w) if np.isin(a, w).sum() >= share * len(a) else (0, 0, 0) for a, w in zip(item, words)]
        rows = [(s / (MATCH * len(a)), f + b, f + e - 1) for a, f, (s, b, e) in zip(item, first, aligned)]
        return pd.DataFrame(rows, columns=["score", "first_word", "last_word"])

    best = pairs.select("passage.id", "item.item_id", scored("item_words", "words", "passage.first").alias("a")).where(F.col("a.score") >= share)
    order = F.struct("a.score", -F.col("a.first_word"), "a.last_word")
    best = best.groupBy("id", "item_id").agg(F.max_by("a", order).alias("a"))
    return best.select(F.col("id").alias(id_col), "item_id", "a.score", "a.first_word", "a.last_word")
