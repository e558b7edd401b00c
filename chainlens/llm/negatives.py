"""Hard negatives for contrastive training, by exact integer scores from float32 products.

Vectors are rounded down to integers. Blocks of anchors are multiplied with blocks
of all rows modulo several small primes: the remainders are so small that float32
matrix products of them are exact. Chinese remaindering then gives the signed
scores themselves. A first pass finds each anchor's positives, a second one the
rows of other labels whose scores lie in a window below each positive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.ranking import first_rows

#: Rows and anchors of a block; anchors that are scored at once.
BLOCK, ANCHORS, SLICE = 4096, 2048, 256
#: Products of remainders up to 510 can be added 64 times without leaving the integers that float32 holds exactly.
DEPTH = 64
PRIMES = [p for p in range(1021, 500, -2) if all(p % d for d in range(3, 32, 2))]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for matrices of 64-bit integers whose products fit into 64 bits."""
    most = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    total, radix, digits = np.zeros((len(a), len(b)), np.int64), 1, []
    for p in PRIMES:
        half = p // 2
        left, right = (((m + half) % p - half).astype(np.float32) for m in (a, b))
        rest = np.zeros(total.shape, np.float32)
        for k in range(0, a.shape[1], DEPTH):
            rest = np.fmod(rest + left[:, k : k + DEPTH] @ right[:, k : k + DEPTH].T, np.float32(p))
        # The next digit of the score in the number system whose places are the products of the primes so far.
        digit = rest.astype(np.int32)
        for q, earlier in digits:
            digit = (digit - earlier) % p * pow(q, -1, p) % p
        digit = (digit + half) % p - half
        digits.append((p, digit))
        total += digit * np.int64(radix)
        radix *= p
        if radix > 2 * most or radix > 1 << 62:
            return total
    raise AssertionError("the primes reach beyond 64 bits")


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector of integers) without nulls, components that aren't finite, and scores beyond 64 bits."""
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") * scale, F.lit(2.0)))
    rows = rows.where(size < 2.0**55).select("id", "label", whole.alias("vector"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length[0] if length else 0))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of the ``k`` highest allowed scores of each line; equal ones go to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, np.iinfo(np.int64).min), -k, 1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[first], column[first]


def _blocks_with_blocks(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int):
    """Every block of anchors together with every part of the rows, as groups of bounded size."""
    block, part = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    asked = anchors.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    given = rows.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return asked.groupBy("block", "part").cogroup(given.groupBy("block", "part"))


def _scored(asked: pa.Table, given: pa.Table):
    """Slices of the anchors with their scores against the given rows."""
    if len(asked) and len(given):
        points = _matrix(given["vector"])
        for k in range(0, len(asked), SLICE):
            some = asked.slice(k, SLICE).combine_chunks()
            yield some, exact_products(_matrix(some["vector"]), points)


def _table(pieces: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(p[i] for p in pieces)]) for i, n in enumerate(names)})


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has id, label and vector; ``is_anchor`` is a condition on id. An
    anchor's positives are the rows of its label that score highest with it,
    itself left out; a positive's negatives are the highest-scoring rows of
    other labels whose score is between the two percentages in ``window`` of
    the positive's. A score is the inner product of the components times
    ``scale``, rounded down. Equal scores go to the smaller id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part; nor do vectors of another length than most, or so
    long that scores need more than 64 bits. Of several rows with one id the
    smallest label and vector count. Every row is compared with every anchor,
    so the work grows with the number of anchors times that of rows.
    """
    usable = usable_rows(rows, scale).checkpoint()
    anchors = usable.where(is_anchor)
    blocks, parts = anchors.count() // ANCHORS + 1, usable.count() // BLOCK + 1
    low, high = window

    def find_positives(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        for some, scores in _scored(asked, given):
            own, ids = some["id"].to_numpy(), given["id"].to_numpy()
            allowed = (some["label"].to_numpy()[:, None] == given["label"].to_numpy()) & (own[:, None] != ids)
            a, b = _best(scores, allowed, ids, positives)
            found.append((own[a], ids[b], scores[a, b]))
        return _table(found, ["id", "positive_id", "positive_score"])

    def find_negatives(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        for some, scores in _scored(asked, given):
            own, ids = some["id"].to_numpy(), given["id"].to_numpy()
            other = some["label"].to_numpy()[:, None] != given["label"].to_numpy()
            lists = some["positives"].combine_chunks()
            first, count, flat = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), lists.value_lengths().to_numpy(), lists.flatten()
            positive, worth = flat.field("positive_id").to_numpy(), flat.field("positive_score").to_numpy()
            for k in range(positives):
                has = np.flatnonzero(count > k)
                top, part = worth[first[has] + k][:, None], scores[has]
                a, b = _best(part, other[has] & (low * top <= 100 * part) & (100 * part <= high * top), ids, negatives)
                found.append((own[has][a], positive[first[has] + k][a], ids[b], top[a, 0], part[a, b]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    near = _blocks_with_blocks(anchors, usable, blocks, parts).applyInArrow(find_positives, "id long, positive_id long, positive_score long")
    near = first_rows(near, ["id"], [F.desc("positive_score"), F.asc("positive_id")], "positive_id", positives)
    lists = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    told = anchors.join(lists, "id").checkpoint()
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    hard = _blocks_with_blocks(told, usable, blocks, parts).applyInArrow(find_negatives, ", ".join(f"{n} long" for n in names))
    hard = first_rows(hard, names[:2], [F.desc("negative_score"), F.asc("negative_id")], "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
