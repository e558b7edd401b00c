"""Words of Arrow text batches as NumPy arrays: where they lie and a 64-bit hash of each.

A word is a run of characters other than space and U+0009 to U+000D. The text
operators of this package work on these arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True

#: What each byte becomes before words are cut: itself; a-z for A-Z; and that with punctuation as space.
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32
PLAIN = LOWER.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


@dataclass
class Words:
    """The words of a run of texts, in order."""

    data: np.ndarray  # the texts' UTF-8 bytes, after the table
    first: np.ndarray  # for each text, the number of its first word; one more at the end
    start: np.ndarray  # of each word, in data
    end: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        up, down = _powers(1 << int(len(self.data)).bit_length())
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_MULTIPLIER) + words[k : k + n]
    return mix(out)


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into slices of about CHUNK_BYTES, with the number of each slice's first text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    size, begin = _offsets(texts) if len(texts) else [], 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(size, size[begin] + CHUNK_BYTES, "right")) - 1)
        yield begin, texts.slice(begin, end - begin)
        begin = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def words_of(texts: pa.Array, table: np.ndarray = SAME) -> Words:
    """Find the words of texts; a null has none. ``table`` is SAME, LOWER or PLAIN."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    offsets = _offsets(texts)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    data, offsets = table[data], offsets - offsets[0]
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text's first byte never continues a word
    cut[offsets] = True
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    return Words(data, np.searchsorted(start, offsets), start, end)


def word_hashes(texts: pa.Array, table: np.ndarray = SAME) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the length of every word, and the number of each text's first word; one more at the end.

    Chunk by chunk, so that long arrays need little besides what is returned.
    """
    hashes, sizes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for _, part in chunks(texts.fill_null("") if texts.null_count else texts):
        found = words_of(part, table)
        hashes.append(found.hashes())
        sizes.append((found.end - found.start).astype(np.int32))
        counts.append(np.diff(found.first))
    return np.concatenate(hashes), np.concatenate(sizes), np.r_[0, np.cumsum(np.concatenate(counts))]
