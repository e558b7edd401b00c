"""Byte-level BPE encoding and decoding from a tokenizer's JSON file.

A text is cut into pieces by the tokenizer's split pattern. Within a piece the
symbols form a doubly linked list, and a heap holds every pair that has a merge
rank. The lowest rank is merged first; heap entries whose symbols have changed
since are skipped. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE splits text before it merges symbols.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that are remembered, and the longest of them in characters.
REMEMBERED, LONGEST = 200_000, 40


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; the folder is TOKENIZER_DIR unless given.

    It is read where the job is planned, so that executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """Encoder and decoder; ``source`` is the JSON text of a byte-level BPE tokenizer."""

    def __init__(self, source: str):
        spec = json.loads(source)
        kind, split = spec["model"]["type"], spec["pre_tokenizer"]
        if kind != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without prefix space or normaliser is supported")
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.strings = {i: as_bytes(token) for token, i in vocab.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.strings |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.ranks: dict[tuple[int, int], int] = {}  # of a pair of ids that merge
        self.merged: list[int] = []  # the id that each rank's pair becomes
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[a], vocab[b]] = rank
            self.merged.append(vocab[a + b])
        self.find_pieces = regex.compile(SPLIT).findall
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known = _Pieces(self)

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the symbols of one piece, lowest rank first and leftmost among equals."""
        n, rank_of, merged = len(ids), self.ranks.get, self.merged
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        ranks = [rank_of(pair, -1) for pair in zip(ids, ids[1:])]  # of each symbol and the next one
        ranks.append(-1)
        # An entry is the rank in the high bits and the left symbol's place in the low 32.
        heap = [rank << 32 | k for k, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            k, rank = entry & 0xFFFFFFFF, entry >> 32
            if ranks[k] != rank:
                continue  # stale: one of the two has been merged since
            right = after[k]
            new = ids[k] = merged[rank]
            ids[right] = ranks[right] = ranks[k] = -1
            after[k] = following = after[right]
            if following >= 0:
                before[following] = k
                ranks[k] = rank = rank_of((new, ids[following]), -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | k)
            if (left := before[k]) >= 0:
                ranks[left] = rank = rank_of((ids[left], new), -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | left)
        return [i for i in ids if i >= 0]

    def piece_ids(self, piece: bytes) -> list[int]:
        return self.merge([self.byte_ids[b] for b in piece])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. A special token's string in it is that token."""
        return np.frombuffer(self.encoded(text), "<u4")

    def encoded(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        known, pieces = self.known, self.find_pieces
        if self.at_special is None or not self.at_special.search(text):
            return b"".join([known[p] for p in pieces(text)])
        parts = self.at_special.split(text)  # every second part is a special token
        return b"".join(
            self.special[x].to_bytes(4, "little") if k % 2 else b"".join([known[p] for p in pieces(x)])
            for k, x in enumerate(parts)
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.decoded(ids).decode("utf-8", "replace")

    def decoded(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.strings.__getitem__, ids.tolist()))


class _Pieces(dict):
    """The encoded ids of pieces met before.

    When it is full, its pieces become the older ones, and those that are met again come back.
    """

    def __init__(self, bpe: ByteBPE):
        self.bpe, self.older = bpe, {}

    def __missing__(self, piece: str) -> bytes:
        if (out := self.older.get(piece)) is None:
            out = array("I", self.bpe.piece_ids(piece.encode())).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = out
        return out


_loaded: dict[int, ByteBPE] = {}


def load(source: str) -> ByteBPE:
    """The tokenizer of a JSON text, built once in each process."""
    if (key := hash(source)) not in _loaded:
        _loaded[key] = ByteBPE(source)
    return _loaded[key]


def round_trip(text: Column, source: str) -> Column:
    """A struct for each text: its ids' number and SHA-256, and the SHA-256 of what they decode to.

    A null counts as empty text, which has no ids.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        bpe, rows = load(source), []
        for x in texts:
            data = bpe.encoded(x.as_py() or "")
            back = bpe.decode(np.frombuffer(data, "<u4")).encode()
            rows.append((len(data) // 4, hashlib.sha256(data).hexdigest(), hashlib.sha256(back).hexdigest()))
        n, ids, back = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(back, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encode_column(text: Column, source: str) -> Column:
    """A struct for each text: its ids as an array, and whether they decode to the text.

    Null and empty texts give an empty array, which decodes to the empty text.
    """

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, ids, lossless = load(source), [], []
        for x in texts:
            text = x.as_py() or ""
            own = bpe.encode(text)
            ids.append(own.astype(np.int32))
            lossless.append(bpe.decode(own) == text)
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return encode(text)


def decode_column(ids: Column, source: str) -> Column:
    """The text of each array of ids; a null gives an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        bpe = load(source)
        return pa.array([bpe.decode(np.array(x.as_py() or [], np.int64)) for x in rows], pa.string())

    return decode(ids)
