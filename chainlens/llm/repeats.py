"""Word sequences that an earlier document already has, found with an FM-index for each shard of passages.

Shards are made by content. Every window of words is sent by the smallest hash
of its short word runs, so equal windows meet in one shard wherever they come
from, and neighbouring windows with the same smallest run travel as one passage.
A shard keeps the passages whose run occurs more than once, builds an index over
them and looks up every window in it by backward search.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.fm_index import FMIndex
from chainlens.llm.words import _powers, sequence_hashes, word_hashes

#: Words of the runs that passages are sent by.
RUN = 3
#: Bytes of text for each shard, and bytes whose passages are packed together.
SHARD_BYTES, PACK_BYTES = 8 << 20, 8 << 20

NO_ID = (1 << 63) - 1  # a null id counts as later than every other


def _smallest_runs(runs: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    low, reach = runs, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _pack(ids: np.ndarray, marks: np.ndarray, texts: pa.Array, window: int, shards: int) -> Iterator[tuple[int, bytes]]:
    """The passages of some documents, packed for each shard; equal passages are packed once."""
    hashes, sizes, first_word = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first_word))
    if len(hashes) < window:
        return
    least = _smallest_runs(sequence_hashes(hashes, RUN), window - RUN + 1)
    inside = owner[: len(least)] == owner[window - 1 :]
    begins = inside & np.r_[True, (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1]) | ~inside[:-1]]
    ends = inside & np.r_[begins[1:] | ~inside[1:], True]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + window
    seed = least[start]
    up, down = _powers(1 << int(len(hashes)).bit_length())
    total = np.r_[np.uint64(0), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)]
    content = (total[stop] - total[start]) * down[start]
    shard = (seed % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((content, shard))
    start, stop, seed, content, shard = (x[order] for x in (start, stop, seed, content, shard))
    new = np.r_[True, (content[1:] != content[:-1]) | (shard[1:] != shard[:-1])] if len(start) else np.zeros(0, bool)

    plain = b" ".join(b" ".join(x.as_buffer().to_pybytes() for x in texts.cast(pa.binary())).split())
    place = np.r_[0, np.cumsum(sizes + 1, dtype=np.int64)]
    limits = np.searchsorted(shard, np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(limits)).tolist():
        own = slice(limits[k], limits[k + 1])
        first = new[own]
        passages = b"\n".join([plain[a:b] for a, b in zip(place[start[own][first]].tolist(), (place[stop[own][first]] - 1).tolist())])
        doc = owner[start[own]]
        rows = (
            passages,
            (seed[own][first] >> np.uint64(32)).astype(np.uint32),
            (np.cumsum(first) - 1).astype(np.uint32),
            ids[doc],
            marks[doc],
            (start[own] - first_word[doc]).astype(np.uint32),
        )
        yield k, zstandard.compress(pickle.dumps(rows, 5), 3)


def _first_owners(passages: list[list[int]], earliest: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of every passage, the smallest id of a document that has it."""
    sizes = np.array([len(p) for p in passages])
    text = np.concatenate([np.array([*p, 0]) for p in passages])
    begin = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    index = FMIndex(text, window)
    windows = np.concatenate([np.arange(b, b + n - window + 1) for b, n in zip(begin, sizes)])
    low, high = index.search(text[windows[:, None] + np.arange(window)])
    first = np.repeat(earliest, sizes - window + 1)  # right for windows that occur once
    often = np.flatnonzero(high - low > 1)
    if len(often):
        owner = earliest[np.searchsorted(begin, index.suffixes, "right") - 1]
        ranges, one, which = np.unique(low[often], return_index=True, return_inverse=True)
        # Ranges of different windows don't overlap; the minimum over each is taken from its start to its end.
        cuts = np.c_[ranges, high[often][one]].reshape(-1)
        first[often] = np.minimum.reduceat(np.r_[owner, NO_ID], cuts)[::2][which]
    return np.split(first, np.cumsum(sizes - window + 1)[:-1])


def _shard_repeats(packs: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Of one shard: ids, marks, and first and last word plus one of what earlier documents have."""
    texts, seeds, which, ids, marks, starts = [], [], [], [], [], []
    count = 0
    for pack in packs:
        passages, seed, own, doc, mark, start = pickle.loads(zstandard.decompress(pack))
        texts.append(passages.split(b"\n"))
        seeds.append(seed)
        which.append(own.astype(np.int64) + count)
        ids.append(doc)
        marks.append(mark)
        starts.append(start.astype(np.int64))
        count += len(seed)
    seed, which, ids, marks, starts = map(np.concatenate, (seeds, which, ids, marks, starts))
    # A passage can only repeat another with the same run; most runs belong to one document.
    group = np.unique(seed, return_inverse=True)[1]
    least, most = np.full(len(group), NO_ID), np.full(len(group), -NO_ID)
    np.minimum.at(least, group[which], ids)
    np.maximum.at(most, group[which], ids)
    shared = (least < most)[group]
    number = np.full(count, -1)
    distinct: dict[bytes, int] = {}
    everything = [t for own in texts for t in own]
    for k in np.flatnonzero(shared).tolist():
        number[k] = distinct.setdefault(everything[k], len(distinct))
    kept = number[which] >= 0
    which, ids, marks, starts = number[which[kept]], ids[kept], marks[kept], starts[kept]
    if not len(which):
        return ids, marks, starts, starts
    earliest = np.full(len(distinct), NO_ID)
    np.minimum.at(earliest, which, ids)
    words: dict[bytes, int] = {}
    numbered = [[words.setdefault(w, len(words) + 1) for w in passage.split(b" ")] for passage in distinct]
    owners = _first_owners(numbered, earliest, window)
    size = np.array([len(o) for o in owners])
    flat, begin = np.concatenate(owners), np.r_[0, np.cumsum(size)[:-1]]
    row = np.repeat(np.arange(len(which)), size[which])
    step = np.arange(len(row)) - np.repeat(np.cumsum(size[which]) - size[which], size[which])
    taken = flat[begin[which[row]] + step] < ids[row]
    row, step = row[taken], step[taken]
    opens = np.r_[True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)] if len(row) else np.zeros(0, bool)
    closes = np.r_[opens[1:], True] if len(row) else opens
    row, first, last = row[opens], step[opens], step[closes]
    return ids[row], marks[row], starts[row] + first, starts[row] + last + window


def repeated_words(docs: DataFrame, window: int) -> DataFrame:
    """(id, mark, start, stop): word ranges of ``docs`` (id, mark, text) covered by windows of earlier documents.

    ``id`` is a long without nulls; ``mark`` (int) tells rows with the same id apart.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES + 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch[c].to_numpy() for c in ("id", "mark"))
            sizes = np.cumsum([0, *(len(x.as_buffer()) if x.is_valid else 0 for x in batch["text"].cast(pa.binary()))])
            begin = 0
            while begin < len(ids):
                end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + PACK_BYTES, "right")) - 1)
                rows = [*_pack(ids[begin:end], marks[begin:end], batch["text"].slice(begin, end - begin), window, shards)]
                if rows:
                    keys, packs = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(packs, pa.binary())], ["shard", "pack"])
                begin = end

    def search(shard: pa.Table) -> pa.Table:
        ids, marks, start, stop = _shard_repeats(shard["pack"].to_pylist(), window)
        columns = [pa.array(ids, pa.int64()), pa.array(marks, pa.int32()), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))]
        return pa.Table.from_arrays(columns, ["id", "mark", "start", "stop"])

    packs = docs.where(F.col("text").isNotNull()).select("id", "mark", "text").mapInArrow(packed, "shard int, pack binary")
    return packs.groupBy("shard").applyInArrow(search, "id long, mark int, start int, stop int")


def _kept(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, ranges):
            words, spans = (text.as_py() or "").encode().split(), own.as_py() or []
            keep = np.ones(len(words), bool)
            for span in spans:
                keep[span["start"] : span["stop"]] = False
            left = [w for w, k in zip(words, keep.tolist()) if k] if spans else words
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        n, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return cut(text, ranges)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row: the text without what documents with a smaller id have.

    A word goes if any ``window`` consecutive words around it also occur in a
    document with a smaller id, judged on the texts as given. ``kept`` joins the
    other words by one space. Ids are whole numbers; a null id counts as the
    largest, and rows with equal ids leave each other alone. A null text has no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key, mark = F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)), F.hash("text")
    found = repeated_words(rows.select(key.alias("id"), mark.alias("mark"), "text"), window)
    ranges = found.groupBy(F.col("id").alias("key"), "mark").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = rows.withColumns({"key": key, "mark": mark}).join(ranges, ["key", "mark"], "left")
    return joined.select(F.col("id").alias(id_col), _kept(F.col("text"), F.col("ranges")).alias("k")).select(id_col, "k.*")
