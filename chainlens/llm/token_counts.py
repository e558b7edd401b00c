"""Token counts of a byte-level BPE tokenizer from two compiled transducers, without making tokens.

The first transducer reads characters and marks where the pieces of the split
pattern begin. It has eight states, so a chunk of text can be read before the
state at its start is known: each chunk gives a map from start state to end
state, and a prefix scan over these maps gives every chunk its start state.

The second reads the bytes of a piece. Each transition carries how much the
token count changes when the byte is added. Its states are built when a text
first needs them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.llm.bpe import ByteBPE, load
from chainlens.llm.words import chunks

# What a character is to the split pattern. White space and apostrophes also depend on what follows.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_BEFORE, BLANK_BEFORE, BLANK_RUN = range(8)
# Where the reader is: at the start of a piece; in a run of letters, numbers or others; after a
# space that joins the next run; with one or two letters of a contraction to come; in white space.
FRESH, LETTERS, NUMBERS, OTHERS, JOINING, ONE_LEFT, TWO_LEFT, BLANKS = range(8)


def split_transitions() -> tuple[np.ndarray, np.ndarray]:
    """For each state and kind of character: the next state, and whether a piece begins with the character.

    The kinds count twice: from 8 on, the character is the first of a text, so the state before is void.
    """
    go, begins = np.zeros((8, 16), np.uint8), np.ones((8, 16), bool)
    for state in range(8):
        for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
            go[state, kind], begins[state, kind] = run, state not in (run, JOINING)
        for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
            inside = state in (OTHERS, JOINING)  # there the apostrophe is one more symbol
            go[state, kind], begins[state, kind] = OTHERS if inside else left, not inside
        go[state, SPACE_BEFORE], go[state, BLANK_BEFORE], go[state, BLANK_RUN] = JOINING, FRESH, BLANKS
        begins[state, BLANK_RUN] = state != BLANKS
    go[ONE_LEFT, LETTER], go[TWO_LEFT, LETTER] = FRESH, ONE_LEFT
    begins[[ONE_LEFT, TWO_LEFT], LETTER] = False
    go[:, 8:], begins[:, 8:] = go[FRESH, :8], True
    return go, begins


def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, BLANK_RUN (white space) or OTHER for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK_RUN)):
        for m in regex.finditer(pattern, every):
            kinds[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    return kinds


class PieceStarts:
    """Marks where pieces begin in a run of texts."""

    LANES = 1024

    def __init__(self):
        self.kinds = character_kinds()
        self.go, self.begins = split_transitions()

    def symbols(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The kind of every character, given which ones are the first of a text."""
        kinds = self.kinds[points]
        blank = kinds == BLANK_RUN
        last = np.r_[first[1:], True]
        before_text = blank & ~last & ~np.r_[blank[1:], True]
        kinds[before_text] = np.where(points[before_text] == 32, SPACE_BEFORE, BLANK_BEFORE)
        for k in np.flatnonzero((points == 39) & ~last).tolist():
            one, two = (int(points[k + d]) if k + d < len(points) and not first[k + 1 : k + d + 1].any() else 0 for d in (1, 2))
            if chr(one) in "stmd" and one:
                kinds[k] = SHORT
            elif chr(one) + chr(two) in ("re", "ve", "ll"):
                kinds[k] = LONG
        return kinds + np.uint8(8) * first

    def find(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """True for each character that begins a piece."""
        if not len(points):
            return np.zeros(0, bool)
        lanes = max(1, min(self.LANES, len(points) // 64))
        steps = -(-len(points) // lanes)
        symbols = np.zeros(lanes * steps, np.uint8)
        symbols[: len(points)] = self.symbols(points, first)
        by_step = np.ascontiguousarray(symbols.reshape(lanes, steps).T)
        maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
        for row in by_step:
            maps = self.go[maps, row[:, None]]
        reach = 1
        while reach < lanes:  # afterwards, maps[k] leads through all lanes up to k
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
            reach *= 2
        state = np.r_[np.uint8(FRESH), maps[:-1, FRESH]]
        marks = np.empty((steps, lanes), bool)
        for k, row in enumerate(by_step):
            marks[k] = self.begins[state, row]
            state = self.go[state, row]
        return marks.T.reshape(-1)[: len(points)]


class CountingPieces(dict):
    """The token count of each piece, from a transducer over its bytes.

    Byte-level BPE has one token that ends its encoding of each prefix. A state
    keeps what later bytes can depend on: the places from which a vocabulary
    string could still go on, and for each the token before it and the count
    there, relative to the count now.
    """

    STATES, PIECES = 250_000, 800_000

    def __init__(self, bpe: ByteBPE):
        self.bpe = bpe
        self.ids = {s: i for i, s in bpe.strings.items() if i not in bpe.special.values()}
        self.begun = {s[:k] for s in self.ids for k in range(1, len(s) + 1)}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.restart()

    def restart(self) -> None:
        self.rows: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.transitions: dict[int, tuple[int, int]] = {}
        self.pairs.clear()
        self.number((b"", ((0, -1, 0),)))

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.rows)
            self.rows.append(state)
        return self.numbers[state]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' strings together is these two tokens."""
        if (fits := self.pairs.get((left, right))) is None:
            strings = self.bpe.strings
            whole = strings[right] if left < 0 else strings[left] + strings[right]
            fits = self.pairs[left, right] = self.bpe.piece_ids(whole) == ([right] if left < 0 else [left, right])
        return fits

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change of the count."""
        window, places = self.rows[state]
        window += bytes((byte,))
        size, open_places, token, gain = len(window), [], -1, 0
        for back, before, count in places:
            string = window[size - back - 1 :]
            if token < 0 and (found := self.ids.get(string, -1)) >= 0 and self.adjacent(before, found):
                token, gain = found, count + 1
            if string in self.begun:
                open_places.append((back + 1, before, count))
        kept = tuple((back, before, count - gain) for back, before, count in open_places)
        longest = max((back for back, _, _ in kept), default=0)
        return self.number((window[size - longest :], (*kept, (0, token, 0)))), gain

    def __missing__(self, piece: bytes) -> int:
        if len(self.rows) > self.STATES:
            self.restart()
        state, count, known = 0, 0, self.transitions
        for byte in piece:
            step = known.get(key := state << 8 | byte)
            if step is None:
                step = known[key] = self.compile(state, byte)
            state, gain = step
            count += gain
        if len(piece) <= 40:
            if len(self) >= self.PIECES:
                self.clear()
            self[piece] = count
        return count


class TokenCounter:
    def __init__(self, source: str):
        self.bpe = load(source)
        self.starts, self.pieces = PieceStarts(), CountingPieces(self.bpe)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null has none. A special token's string is one token."""
        out = [np.zeros(0, np.int64)]
        for _, part in chunks(texts):
            values = ["" if x is None else x for x in part.to_pylist()]
            if self.bpe.at_special and self.bpe.at_special.search("\n".join(values)):
                cut = [self.bpe.at_special.split(x) for x in values]  # every second part is a special token
                size = np.array([len(x) // 2 + 1 for x in cut])
                between = self._plain([x for parts in cut for x in parts[::2]])
                out.append(np.add.reduceat(between, np.r_[0, np.cumsum(size)[:-1]]) + size - 1)
            else:
                out.append(self._plain(values))
        return np.concatenate(out)

    def _plain(self, texts: list[str]) -> np.ndarray:
        whole = "".join(texts)
        data, points = whole.encode(), np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        begin = np.cumsum([0, *map(len, texts)])
        first = np.zeros(len(points) + 1, bool)
        first[begin] = True
        marks = np.flatnonzero(self.starts.find(points, first[:-1]))
        places = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[marks].tolist()
        known = self.pieces
        each = np.fromiter((known[data[a:b]] for a, b in zip(places, [*places[1:], len(data)])), np.int64, len(places))
        return np.diff(np.r_[0, np.cumsum(each)][np.searchsorted(marks, begin)])


_counters: dict[int, TokenCounter] = {}


def count_tokens(text: Column, source: str) -> Column:
    """The token count of each text under the tokenizer whose JSON text is ``source``; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if (key := hash(source)) not in _counters:
            _counters[key] = TokenCounter(source)
        return pa.array(_counters[key].counts(texts), pa.int64())

    return count(text)
