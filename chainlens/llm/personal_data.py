"""Personal data in text: e-mail and IP addresses, card and phone numbers, also in disguise.

Plain identifiers are found by their patterns. Then a transducer rewrites the
text: look-alike letters become ASCII, spelled digits become digits, "(at)" and
"dot" become "@" and ".". It keeps where each character came from, so that what
the same patterns find in the rewritten text is reported in characters of the
original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # number of the kind, start and end in characters


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, sorted; those of one kind don't overlap."""
    out, end = [], 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                out.append((0, start, end))
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(value := part.lstrip("0")) < 4 and int(value or 0) <= 255 for part in m.groups()):
            out.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                out.append((3, m.start(), m.end()))
    return out


#: Letters that look like ASCII ones but have no such decomposition: Cyrillic, then Greek.
LOOK_ALIKES = dict(zip("авсеікорѕтхуАВСЕНІЈКМОРЅТХУ", "abceikopstxyABCEHIJKMOPSTXY"))
LOOK_ALIKES |= dict(zip("αικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuxABEZHIKMNOPTYX"))
#: Characters that show nothing.
INVISIBLE = "­​‌‍⁠﻿"
DASHES_AND_SPACES = dict.fromkeys("‐‑‒–—−", "-") | dict.fromkeys("   ", " ")
DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"oh": "0"}

_NUMBER = "|".join(DIGITS)
# The spaces before a disguise are looked at from their first one only, so that long runs of them take no longer.
_DOT = r"(?<!\s)\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|(?<!\s)\s+dot\s+"
_AT = r"(?<!\s)\s*[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*"
_PART = r"[^\W_][\w-]*"
#: What the transducer rewrites. A bare "at" counts only before a domain with a disguised dot, not before an article,
#: a digit's name only beside another one, and "plus" only before a digit.
_DISGUISE = re.compile(
    rf"(?P<at>{_AT}|(?<=\w)\s+at\s+(?!(?:an?|the|this|that)\s)(?={_PART}(?:\.{_PART})*(?:{_DOT}){_PART}))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|(?:{_NUMBER})\b))"
    rf"|(?P<digit>\b(?:{_NUMBER})\b(?=[\s().-]+(?:[0-9]|(?:{_NUMBER})\b))|(?<=[\s().-])(?:{_NUMBER})\b)"
    rf"|(?P<odd>[^\x00-\xff]|[ ­²³¹])",
    re.IGNORECASE,
)
#: What every rewriting needs: a text without any of these has no disguise. A bare "at" needs a disguised dot.
_HINT = re.compile(
    rf"[^\x00-\xff]|[ ­²³¹]|[(\[{{<]\s*(?:at|dot|@|\.)\s*[)\]}}>]|\sdot\s"
    rf"|\b(?:plus\s+|(?:{_NUMBER})[\s().-]+)(?:[0-9]|(?:{_NUMBER})\b)",
    re.IGNORECASE,
)


def _plain_character(c: str) -> str:
    if c in INVISIBLE:
        return ""
    if c in LOOK_ALIKES or c in DASHES_AND_SPACES:
        return LOOK_ALIKES.get(c) or DASHES_AND_SPACES[c]
    simple = unicodedata.normalize("NFKC", c)
    return simple if simple.isascii() and simple.isprintable() else c


def undisguise(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The rewritten text, and of its unbroken parts the places in it, the places in ``text`` and the lengths there.

    Parts alternate: what was kept, then what one rewriting made.
    """
    parts, at, source, size, done, length = [], [], [], [], 0, 0
    digit_before = False

    def add(new: str, start: int, end: int) -> None:
        nonlocal length
        parts.append(new)
        at.append(length)
        source.append(start)
        size.append(end - start)
        length += len(new)

    for m in _DISGUISE.finditer(text):
        kind = m.lastgroup
        if kind == "digit":
            follows = re.match(rf"[\s().-]+(?:[0-9]|(?:{_NUMBER})\b)", text[m.end() : m.end() + 12], re.IGNORECASE)
            if not follows and not (digit_before and not text[done : m.start()].strip(" ().-\n\t")):
                digit_before = False  # what follows has this name before it
                continue
        add(text[done : m.start()], done, m.start())
        new = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or (DIGITS[m[0].lower()] if kind == "digit" else _plain_character(m[0]))
        add(new, m.start(), m.end())
        done, digit_before = m.end(), kind == "digit"
    add(text[done:], done, len(text))
    return "".join(parts), at, source, size


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show once disguises are undone, in characters of ``text``."""
    if not _HINT.search(text):
        return []
    plain, at, source, size = undisguise(text)
    out = []
    for kind, start, end in plain_spans(plain):
        first, last = bisect_right(at, start) - 1, bisect_left(at, end) - 1
        rewritten = any(k % 2 and size[k] for k in range(first, last + 1))
        begin = source[first] + (0 if first % 2 else start - at[first])
        stop = source[last] + (size[last] if last % 2 else end - at[last])
        if rewritten and plain[start:end] != text[begin:stop]:
            out.append((kind, begin, stop))
    return out


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: those and the disguised ones, sorted."""
    base = sorted(plain_spans(text))
    return base, sorted({*base, *disguised_spans(text)})


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def redacted(text: str) -> str:
    """The text with every span replaced by its kind in brackets; spans that overlap go together."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in find_spans(text)[1]):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def personal_data(text: Column) -> Column:
    """A struct for each text: the number of plain spans of each kind, the plain spans, and all spans.

    A null has none.
    """
    fields = [*(f"n_{k}" for k in KINDS), "base", "spans"]

    @F.arrow_udf(", ".join(f"{f} {'long' if f[:2] == 'n_' else 'string'}" for f in fields))
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts:
            base, every = find_spans(x.as_py() or "")
            kinds = [k for k, _, _ in base]
            rows.append((*map(kinds.count, range(4)), written(base), written(every)))
        columns = [*zip(*rows)] or [()] * 6
        return pa.StructArray.from_arrays([pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(columns)], fields)

    return find(text)


def redact(text: Column) -> Column:
    """Each text without its personal data; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if (t := x.as_py()) is None else redacted(t) for x in texts], pa.string())

    return clean(text)
