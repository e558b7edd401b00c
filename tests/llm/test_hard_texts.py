"""Texts made up to be slow or hard for the text operators, and plain identifiers by their definition."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from chainlens.llm import personal_data


@pytest.mark.parametrize(
    "text",
    [
        "1.2.3." + "0" * 5000 + "4",
        "é" + " " * 300_000 + "x",
        "– one apple" * 30_000,
        "plus 1 " + "one " * 100_000,
        "(" * 100_000 + " at " * 50_000,
        "a@" * 100_000 + "b.c",
        "9" * 300_000,
    ],
    ids=["zeros", "spaces", "digit names", "digits", "brackets", "ats", "numerals"],
)
def test_personal_data_takes_time_in_proportion_to_the_text(text):
    began = time.process_time()
    personal_data.find_spans(text)
    assert time.process_time() - began < 3


def test_a_long_part_of_an_ip_address_counts_by_its_value():
    text = "at 1.2.3." + "0" * 5000 + "4"
    assert personal_data.plain_spans(text) == [(1, 3, len(text))]


def spans_by_definition(text):
    """Base identifiers as a pattern and a test for each kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text) if good(m)]


def test_plain_identifiers_equal_their_definition():
    rng, pieces = random.Random(8), ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "0", "1", "25", "255", "256", "4111", "1111", "é", "x@y.z", "10.0.0.1"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(16)))
        assert sorted(personal_data.plain_spans(text)) == spans_by_definition(text), text
        found += len(personal_data.plain_spans(text))
    assert found > 5000
