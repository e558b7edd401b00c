"""Katz backoff language model over words: counted, smoothed and applied as distributed tables.

Every training word and every n-gram of training words has its own row. N-grams
are discounted by Good-Turing, and what that frees is given to the words that
never followed the same context, in proportion to their probability after the
context without its first word, so that the probabilities after every context
sum to 1.

An n-gram's row holds by how much it changes the log probability that the
shorter n-grams inside it give, and a context's row the weight of backing off
from it. A text's score is then the sum over the rows of all its n-grams, which
is what backing off word by word gives. Texts are packed, ask each part of the
tables only for what is in it, and get sums back.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import LOWER, chunks, word_hashes
from chainlens.session import stored

#: The most frequent words get a short number instead of their hash. What is joined by them is broadcast.
NUMBERED = 1 << 17
#: Up to which count n-grams are discounted.
DISCOUNTED = 5
#: Bytes of text for each part of the tables while texts are scored, and bytes packed together.
SHARD_BYTES, PACK_BYTES = 32 << 20, 8 << 20
#: Bytes of text taken for each word while n-grams are counted, and n-grams of frequent words packed together.
WORD_BYTES, PACK_ROWS = 8, 1 << 22

#: Hashes have the top bit set and are negative as signed numbers.
_HASH = np.uint64(1 << 63)
END = np.uint64(0xFFFFFFFFFFFFFFFF)
START, _SHIFT = NUMBERED + 1, 18
_NO_KEY = (1 << 63) - 1


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of texts, each text closed by END, and where each text begins; one more at the end."""
    hashes, _, first = word_hashes(texts, LOWER)
    return np.insert(hashes | _HASH, first[1:], END), first + np.arange(len(first))


def _xxhash64(x: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    """Spark's xxhash64 of 64-bit numbers."""
    a, b, c, d, e = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda v, n: v << np.uint64(n) | v >> np.uint64(64 - n)
    h = turn((seed + e + np.uint64(8)) ^ turn(x * b, 31) * a, 27) * a + d
    h = (h ^ h >> np.uint64(33)) * b
    h = (h ^ h >> np.uint64(29)) * c
    return h ^ h >> np.uint64(32)


def joined_keys(context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The key of every n-gram, from the keys of its words without the last and without the first."""
    keys = context << _SHIFT | lower
    long = np.flatnonzero((context < 0) | (context > START) | (lower < 0) | (lower > START))
    seed = _xxhash64(context[long].view(np.uint64), np.full(len(long), 42, np.uint64))
    keys[long] = (_xxhash64(lower[long].view(np.uint64), seed) | _HASH).view(np.int64)
    return keys


def joined_key(context: str, lower: str) -> Column:
    """``joined_keys`` as a column."""
    short = F.col(context).between(0, START) & F.col(lower).between(0, START)
    return F.when(short, F.shiftleft(context, _SHIFT).bitwiseOR(F.col(lower))).otherwise(F.xxhash64(context, lower).bitwiseOR(F.lit(-(1 << 63))))


@dataclass
class Numbers:
    """The numbers of the most frequent words."""

    words: np.ndarray  # their hashes, sorted

    def sequence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The keys of every text's words, START before them, and the text each belongs to."""
        tokens, first = tokens_of(texts)
        keys = tokens.view(np.int64)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
            keys = np.where(self.words[place] == tokens, place + 1, keys)
        return np.insert(keys, first[:-1], START), np.repeat(np.arange(len(texts)), np.diff(first) + 1)


def _pairs(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (context, lower) keys of all n-grams that are one word longer than those of ``keys``, and their texts."""
    same = text[1:] == text[:-1]
    return keys[:-1][same], keys[1:][same], text[1:][same]


def _counted(docs: DataFrame, found: Callable[[pa.Array], list[np.ndarray]], names: list[str]) -> DataFrame:
    """(*names, n): how often each row of ``found(texts)`` occurs; its first column must tell rows apart and isn't kept unless it is the only one."""
    schema = ", ".join(f"{c} long" for c in (*names, "n"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [found(part) for _, part in chunks(batch["text"].fill_null(""))]
            key, *columns = (np.concatenate(c) for c in zip(*parts)) if parts else [np.zeros(0, np.int64)] * (1 + len(names))
            order = np.argsort(key)
            begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
            rows = [c[order[begin]] for c in columns or [key]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows[: len(names)], np.diff(begin, append=len(key)))], [*names, "n"])

    return docs.select("text").mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def _compressed(*columns: np.ndarray, rest: object = None) -> bytes:
    """Whole numbers stored byte by byte, first those of the lowest value: the upper ones are nearly all zero."""
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T) for c in columns]
    return zstandard.compress(pickle.dumps((*planes, rest), 5), 3)


def _restored(pack: bytes) -> tuple:
    *planes, rest = pickle.loads(zstandard.decompress(pack))
    return *(np.ascontiguousarray(c.T).view(f"u{len(c)}").ravel() for c in planes), rest


def _dealt(shard: np.ndarray, shards: int, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of each shard that has any, in the order they have."""
    order = np.argsort(shard, kind="stable")
    limits = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(limits)):
        yield int(k), [c[order[limits[k] : limits[k + 1]]] for c in columns]


def _counted_grams(docs: DataFrame, found: Callable[[pa.Array], list[np.ndarray]], shards: int) -> DataFrame:
    """(context, lower, n): how often each n-gram of ``found(texts)``, which gives keys, contexts and lowers, occurs.

    Counts are sent in packs, sorted by key: that takes a few bytes for each n-gram of frequent words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [found(part) for _, part in chunks(batch["text"].fill_null(""))]
            if not parts:
                continue
            key, context, lower = (np.concatenate(c) for c in zip(*parts))
            order = np.argsort(key)
            begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
            first, n = order[begin], np.diff(begin, append=len(key))
            for k, (c, w, n) in _dealt(key[first] % shards, shards, context[first], lower[first], n):
                pack = _compressed(np.diff(c, prepend=0), w, n)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([pack], pa.binary())], ["shard", "pack"])

    def add(packs: pa.Table) -> pa.Table:
        parts = [_restored(p.as_py())[:3] for p in packs["pack"]]
        context = np.concatenate([np.cumsum(c, dtype=np.uint64) for c, _, _ in parts]).view(np.int64)
        lower, n = (np.concatenate([p[k] for p in parts]).view(np.int64) for k in (1, 2))
        key = joined_keys(context, lower)
        order = np.argsort(key)
        begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        return pa.table({"context": context[order[begin]], "lower": lower[order[begin]], "n": np.add.reduceat(n[order], begin)})

    packs = docs.select("text").mapInArrow(count, "shard int, pack binary")
    return packs.groupBy("shard").applyInArrow(add, "context long, lower long, n long")


def discounts(having: dict[int, int]) -> list[float]:
    """The Good-Turing discount of counts 1 to DISCOUNTED, given how many n-grams have each count.

    Where too few n-grams make an estimate unusable, the discount is r / (r + 1).
    """
    k, out = DISCOUNTED, []
    common = (k + 1) * having.get(k + 1, 0) / max(1, having.get(1, 0))
    for r in range(1, k + 1):
        ratio = (r + 1) * having.get(r + 1, 0) / (r * max(1, having.get(r, 0)))
        d = (ratio - common) / (1 - common) if common < 1 else 0.0
        out.append(d if 0 < d < 1 else r / (r + 1))
    return out


def _join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join to a table with one row per key: broadcast for the numbered words, which are frequent, and by a shuffle for others."""
    numbered = F.col(key).between(0, START)
    return rows.where(numbered).join(F.broadcast(table.where(numbered)), key).unionByName(rows.where(~numbered).join(table.where(~numbered), key))


@dataclass
class PairGains:
    """What the gains of pairs of numbered words follow from, so that only their counts have to be stored and sent."""

    kept: np.ndarray  # of each count up to DISCOUNTED + 1, the logarithm of its discount
    contexts: np.ndarray  # by number, the logarithm of a context's tokens times its backoff weight
    words: np.ndarray  # by number, that of a word's probability without context

    def fill(self, keys: np.ndarray, gain: np.ndarray, n: np.ndarray) -> np.ndarray:
        """``gain`` with those that are missing."""
        missing = np.isnan(gain)
        pairs, n = keys[missing], n[missing]
        filled = gain.copy()
        filled[missing] = np.log10(n) + self.kept[np.minimum(n, DISCOUNTED + 1)] - self.contexts[pairs >> _SHIFT] - self.words[pairs & (1 << _SHIFT) - 1]
        return filled


def _by_number(rows: DataFrame, key: str, value: Column) -> np.ndarray:
    """The logarithms of ``value`` for the numbered words among ``rows``."""
    found = rows.where(F.col(key).between(0, START)).select(F.col(key).alias("key"), F.log10(value).alias("value")).toPandas()
    out = np.zeros(START + 1)
    out[found["key"].to_numpy(np.int64)] = found["value"].to_numpy(float)
    return out


@dataclass
class KatzModel:
    """Rows (key, base, gain, known), of which a text's sum is taken; several rows of one key are added."""

    order: int
    numbers: Numbers
    total: int  # training tokens
    types: int  # different ones among them
    words: DataFrame  # of single words, and of contexts as what is backed off from
    grams: DataFrame  # of longer n-grams, with n
    short: DataFrame  # (key, n) of pairs of numbered words
    pairs: PairGains | None  # their gains


def fit(docs: DataFrame, order: int = 2) -> KatzModel:
    """Learn n-grams of up to ``order`` words from the column text of ``docs``; null texts count as empty."""
    words = stored(_counted(docs, lambda texts: [tokens_of(texts)[0].view(np.int64)], ["key"]), "katz-words")
    total, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = words.orderBy(F.desc("n"), "key").limit(NUMBERED).toPandas()["key"].to_numpy(np.int64)
    numbers = Numbers(np.sort(top.view(np.uint64)))
    numbered = docs.sparkSession.createDataFrame(pa.table({"key": numbers.words.view(np.int64), "number": np.arange(1, len(top) + 1)}))
    words = words.join(F.broadcast(numbered), "key", "left").select(F.coalesce("number", "key").alias("key"), "n")

    zero, more = F.lit(0.0), F.log10(F.col("n") + 1.0)
    single = words.select("key", more.alias("base"), more.alias("gain"), F.lit(1.0).alias("known"))
    shorter = words.select(F.col("key").alias("lower"), ((F.col("n") + 1) / F.lit(float(total + types + 1))).alias("backed"))
    grams = single.limit(0).withColumn("n", F.lit(0).cast("long"))
    short, pairs = grams.select("key", "n"), None
    shards = int(total * WORD_BYTES // SHARD_BYTES + 1)
    for length in range(2, order + 1):

        def found(texts: pa.Array, length: int = length) -> list[np.ndarray]:
            keys, text = numbers.sequence(texts)
            for _ in range(length - 1):
                context, lower, text = _pairs(keys, text)
                keys = joined_keys(context, lower)
            return [keys, context, lower]

        counts = stored(_counted_grams(docs, found, shards), "katz-counts")
        few = counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
        kept = [*discounts(dict(map(tuple, few))), 1.0]
        factor = F.element_at(F.array(*map(F.lit, kept)), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
        rows = _join(counts.withColumn("kept", factor * F.col("n")), shorter, "lower")
        sums = rows.groupBy("context").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("backed").alias("seen"))
        # Where nothing was freed, one more token makes room for unseen words.
        room = F.col("n") + F.when(F.col("n") - F.col("kept") < 1e-9, 1).otherwise(0)
        sums = sums.withColumn("all", room.cast("double"))
        contexts = stored(sums.select("context", "all", ((1 - F.col("kept") / F.col("all")) / (1 - F.col("seen"))).alias("backoff")), "katz-contexts")
        numbered = F.col("context").between(0, START) & F.col("lower").between(0, START)
        if length == 2:
            pairs = PairGains(np.log10([1.0, *kept]), _by_number(contexts, "context", F.col("all") * F.col("backoff")), _by_number(shorter, "lower", F.col("backed")))
            short = counts.where(numbered).select(joined_key("context", "lower").alias("key"), "n")
        # For the longest n-grams only the gain is needed, so each side of the join sends one value.
        rows = _join(rows.withColumn("ratio", F.col("kept") / F.col("backed")), contexts.select("context", "all", (F.col("all") * F.col("backoff")).alias("freed")), "context")
        gain = F.log10(F.col("ratio") / F.col("freed")).alias("gain")
        rows = rows.select(numbered.alias("numbered"), joined_key("context", "lower").alias("key"), "n", (F.col("kept") / F.col("all")).alias("p"), gain)
        if length < order:
            rows = stored(rows, "katz-grams")
        shorter = rows.select(F.col("key").alias("lower"), F.col("p").alias("backed"))
        rows = rows.where("NOT numbered").select("key", "n", zero.alias("base"), "gain", zero.alias("known"))
        grams = grams.unionByName(rows)
        single = single.unionByName(contexts.select(F.col("context").alias("key"), zero.alias("base"), F.log10("backoff").alias("gain"), zero.alias("known")))
    return KatzModel(order, numbers, total, types, single, grams, short, pairs)


_VALUES = ("base", "gain", "known")


def _split(model: KatzModel) -> tuple[tuple[np.ndarray, ...], DataFrame, DataFrame]:
    """The rows of the numbered words and of n-grams as frequent as one in NUMBERED tokens, as arrays, and all others; last, pairs of numbered words.

    There can't be more than NUMBERED such n-grams of each length.
    """
    frequent = F.col("n") * NUMBERED > model.total
    zero, unknown = F.lit(0.0), F.lit(None).cast("double")
    short = model.short.where(frequent).select("key", "n", zero.alias("base"), unknown.alias("gain"), zero.alias("known"))
    # A pair as frequent as that has only numbered words.
    often = (model.grams.where(frequent).select("key", "n", *_VALUES).unionByName(short) if model.order > 2 else short).toPandas()
    if model.pairs:
        often["gain"] = model.pairs.fill(often["key"].to_numpy(np.int64), often["gain"].to_numpy(float), often["n"].to_numpy(np.int64))
    keys = F.broadcast(model.words.sparkSession.createDataFrame(pa.table({"key": often["key"].to_numpy(np.int64)})))
    numbered = F.col("key").between(0, START)
    near = model.words.where(numbered).unionByName(model.words.where(~numbered).join(keys, "key", "left_semi"))
    near = near.groupBy("key").agg(*(F.sum(c).alias(c) for c in _VALUES)).toPandas()
    columns = [np.r_[often[c].to_numpy(), near[c].to_numpy()] for c in ("key", *_VALUES)]
    others = model.words.where(~numbered).join(keys, "key", "left_anti").unionByName(model.grams.where(~frequent).drop("n"))
    return _summed(columns[0].astype(np.int64), columns[1:]), others, model.short.where(~frequent)


def _summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Sorted different keys and the sums of their values, closed by a key that nothing has."""
    order = np.argsort(keys)
    keys = keys[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sums = [np.add.reduceat(v[order], begin) if len(begin) else np.zeros(0) for v in values]
    return np.r_[keys[begin], _NO_KEY], *(np.r_[s, 0.0] for s in sums)


def _pack(ids: np.ndarray, texts: pa.Array, model: tuple, shards: int) -> Iterator[tuple[int, bytes]]:
    """What some documents look up in each shard that has to be asked; the first also gets their ids and what is known without it."""
    order, numbers, (near, *values) = model
    keys, text = numbers.sequence(texts)
    tokens = np.bincount(text, minlength=len(ids)) - 1
    local, asked = [np.zeros(len(ids)) for _ in values], []
    for length in range(1, order + 1):
        if length > 1:
            context, lower, text = _pairs(keys, text)
            keys = joined_keys(context, lower)
        place = np.searchsorted(near, keys)
        here = near[place] == keys
        for total, v in zip(local, values):
            total += np.bincount(text[here], v[place[here]], minlength=len(ids))
        far = ~here & (keys != START)
        asked.append((keys[far], text[far].astype(np.uint32)))
    keys, owner = (np.concatenate(c) for c in zip(*asked))
    shard = keys % shards
    order = np.lexsort((owner, keys, shard))
    keys, owner, limits = keys[order], owner[order], np.searchsorted(shard[order], np.arange(shards + 1))
    known = (ids, *local, tokens)
    for k in np.flatnonzero(np.diff(limits)) if len(keys) else [0]:
        part = slice(limits[k], limits[k + 1])
        found, times = np.unique(keys[part], return_counts=True)
        steps = np.diff(found.view(np.uint64), prepend=np.uint64(0))
        yield int(k), _compressed(steps, times.astype(np.uint32), owner[part], rest=known)
        known = None


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every row of ``docs`` (id, text).

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with one added to each count. A null text has only its end.
    Ids are whole numbers or null; rows with equal ids are scored each by itself.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES + 1)
    near, entries, short = _split(model)
    needed = docs.sparkSession.sparkContext.broadcast((model.order, model.numbers, near))
    pairs = docs.sparkSession.sparkContext.broadcast(model.pairs)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            sizes = np.cumsum([0, *(len(x.as_buffer()) for x in texts.cast(pa.binary()))])
            ids, begin = batch["id"].to_numpy(), 0
            while begin < len(ids):
                end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + PACK_BYTES, "right")) - 1)
                part = texts.slice(begin, end - begin)
                name = hashlib.blake2b(ids[begin:end].tobytes() + np.diff(sizes[begin : end + 1]).tobytes(), digest_size=8)
                for x in part:
                    name.update(x.as_buffer())
                group = int.from_bytes(name.digest(), "little", signed=True)
                for k, pack in _pack(ids[begin:end], part, needed.value, shards):
                    columns = [pa.array([group]), pa.array([k], pa.int32()), pa.array([pack], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["pack_id", "shard", "pack"])
                begin = end

    def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of the tables for each shard: keys and what else they have. They get no pack_id."""

        def packs() -> Iterator[pa.RecordBatch]:
            keys, *columns = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(keys)
            for k, (own, *others) in _dealt(keys[order] % shards, shards, keys[order], *(c[order] for c in columns)):
                pack = _compressed(np.diff(own, prepend=0), *others)
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([k], pa.int32()), pa.array([pack], pa.binary())], ["pack_id", "shard", "pack"])

        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            rows += len(batch)
            if rows >= PACK_ROWS:
                yield from packs()
                held, rows = [], 0
        if held:
            yield from packs()

    def look_up(packs: pa.Table) -> pa.Table:
        tables = [[np.zeros(0, np.int64), *[np.zeros(0)] * len(_VALUES)]]
        for pack in packs.filter(packs["pack_id"].is_null())["pack"]:
            steps, *columns, _ = _restored(pack.as_py())
            keys, none = np.cumsum(steps, dtype=np.uint64).view(np.int64), np.zeros(len(steps))
            if len(columns) == 1:  # the counts of pairs of numbered words
                tables.append([keys, none, pairs.value.fill(keys, none + np.nan, columns[0].view(np.int64)), none])
            else:
                tables.append([keys, *(c.view(np.float64) for c in columns)])
        keys, *values = (np.concatenate(c) for c in zip(*tables))
        keys, *values = _summed(keys, values)
        packs, parts = packs.filter(packs["pack_id"].is_valid()), []
        for pack in packs["pack"]:
            steps, times, owner, local = _restored(pack.as_py())
            wanted = np.cumsum(steps, dtype=np.uint64).view(np.int64)
            place = np.searchsorted(keys, wanted)
            hit = np.repeat(np.where(keys[place] == wanted, place, len(keys) - 1), times)
            base, gain, known = (np.bincount(owner, v[hit]) for v in values)
            used = np.flatnonzero((gain != 0) | (known != 0))
            parts.append(pickle.dumps((used.astype(np.uint32), base[used], gain[used], known[used].astype(np.uint32), local), 5))
        return pa.Table.from_arrays([packs["pack_id"], pa.array(parts, pa.binary())], ["pack_id", "part"])

    def add_up(found: pa.Table) -> pa.Table:
        parts = [pickle.loads(x.as_py()) for x in found["part"]]
        known_before = [p[4] for p in parts if p[4]]  # several only if the same documents were packed again
        ids, *sums, tokens = known_before[0]
        sums = [x * len(known_before) for x in sums]
        for used, *gained, _ in parts:
            for total, more in zip(sums, gained):
                total[used] += more
        rows = [ids, *(x / len(known_before) for x in sums), tokens]
        return pa.Table.from_arrays([pa.array(np.tile(r, len(known_before))) for r in rows], names)

    names = ["id", "base", "gain", "known", "tokens"]
    null_id = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("id").cast("long"), F.lit(null_id)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    packs = rows.mapInArrow(packed, "pack_id long, shard int, pack binary")
    for table in (short.select("key", "n"), entries.select("key", *_VALUES)):
        packs = packs.unionByName(table.mapInArrow(packed_rows, packs.schema))
    parts = packs.groupBy("shard").applyInArrow(look_up, "pack_id long, part binary")
    total = parts.groupBy("pack_id").applyInArrow(add_up, "id long, base double, gain double, known double, tokens long")
    below = F.col("tokens") * F.lit(float(np.log10(model.total + model.types + 1)))
    return total.select(
        F.when(F.col("id") != null_id, F.col("id")).alias("id"),
        F.col("tokens").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        (F.col("base") - below).alias("base_score"),
        (F.col("gain") - below).alias("score"),
    )
