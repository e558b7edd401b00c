"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying the letters' vectors, each rotated by its place,
and a text's vector is the bundle (the sum) of its runs. A language's
prototype is the sum of the unit vectors of its training texts. A text gets the
language whose prototype has the largest cosine with its vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of a vector, and the kinds of letters: word limit, a to z, and five that other letters share.
DIMENSIONS, KINDS = 1024, 32
#: Unit vectors are summed as whole numbers of this part, so that the order of summing doesn't matter.
UNIT = 1_000_000

UNDETERMINED = "und"


@cache
def letter_kinds() -> np.ndarray:
    """The kind of letter of every code point, in lower case; 0 for what is no letter."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if (c := chr(point)).isalpha():
            low = ord(c.lower()[0])
            kinds[point] = low - 96 if 97 <= low <= 122 else 27 + low % 5
    return kinds


@cache
def run_vectors() -> np.ndarray:
    """The bound vector of every run of three kinds of letters."""
    letters = np.random.default_rng(20240607).integers(0, 2, (KINDS, DIMENSIONS), np.int8) * 2 - 1
    letters = letters.astype(np.int8)
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    return (first[:, None, None] * second[None, :, None] * letters).reshape(KINDS**3, DIMENSIONS)


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a whole text; none if it has no letter."""
    kinds = letter_kinds()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    if not kinds.any():
        return None
    kinds = np.r_[np.uint8(0), kinds, np.uint8(0)]
    kinds = kinds[np.r_[True, (kinds[1:] != 0) | (kinds[:-1] != 0)]].astype(np.int64)  # one limit between words
    runs = np.bincount((kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:], minlength=KINDS**3)
    found = np.flatnonzero(runs)
    vector = runs[found].astype(np.float32) @ run_vectors()[found].astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language of ``docs`` (columns text and lang).

    Rows with a null in either column, or without a letter, teach nothing.
    Spark sums the vectors; the driver gets one vector for each language.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (vector := text_vector(text.as_py())) is not None:
                    total.setdefault(lang.as_py(), np.zeros(DIMENSIONS, np.int64))[:] += np.rint(vector * UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.string()), pa.array([*total.values()], pa.list_(pa.int64()))], ["lang", "vector"]
        )

    known = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    parts = known.mapInArrow(sums, "lang string, vector array<long>").select("lang", F.posexplode("vector"))
    rows = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).toPandas()
    out = {}
    for lang, own in rows.sort_values(["lang", "pos"]).groupby("lang"):
        vector = own["value"].to_numpy(np.float64)
        out[lang] = (vector / max(np.linalg.norm(vector), 1e-9)).astype(np.float32)
    return out


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct for each text: lang_pred, and score, the cosine with that language's prototype (at least 0).

    A null, a text without a letter and, where nothing was learned, any text get "und" and 0.
    Of equal cosines, the first language in alphabetical order wins.
    """
    names = sorted(prototypes)
    table = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            vector = text_vector(text.as_py()) if names else None
            if vector is None:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            cosines = table @ vector
            best = int(np.argmax(cosines))
            langs.append(names[best])
            scores.append(min(1.0, max(0.0, float(cosines[best]))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)


def remainder(doc_id: Column, parts: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``parts``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
