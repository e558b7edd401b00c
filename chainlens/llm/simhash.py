"""Near-duplicates by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a value between them that
differs from each in at most r. So every distinct fingerprint is sent to all
values within half the radius, and fingerprints that meet at a value are
compared. At most 1 + 64 (r = 1) distinct fingerprints can meet at one value,
however many documents share them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.components import representatives

_BLOCK = 65_536  # hashes whose bits are counted together


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the whole text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # on bytes, both concern ASCII only
    if not words:
        return 0
    runs = [b" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, 42) for r in runs), np.uint64, len(runs))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[k : k + _BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of each text as a long; a text without words, or null, has 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.fromiter((text_fingerprint(x.as_py(), shingle) for x in texts), np.uint64, len(texts))
        return pa.array(out.view(np.int64))

    return simhash(text)


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the values of ``prints`` (column fp, distinct) within ``distance`` bits.

    Where several meet at a value, each is linked to the smallest of them, and
    every pair is checked. The links connect the same fingerprints as all close
    pairs do: those that meet at a value are within ``distance`` of each other.
    """
    if distance % 2:
        raise ValueError("the distance must be even, so that two balls of half the radius cover it")
    masks = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    balls = prints.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    met = balls.withColumn("least", F.min("fp").over(Window.partitionBy("value")))
    links = met.where(F.col("fp") != F.col("least")).select(F.col("least").alias("a"), F.col("fp").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row: documents linked by fingerprints within ``distance`` bits.

    component_id is the smallest id that can be reached over links, the row's
    own included; null ids count only where there is no other. Texts without
    words, nulls too, all have fingerprint zero and are linked. Repeated rows
    stay and share a component.
    """
    rows = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = representatives(close_pairs(prints.select("fp"), distance))
    known = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    component = known.join(least, "root").select("fp", "component_id")
    return rows.join(component, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
