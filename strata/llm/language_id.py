"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A three-letter sequence is the product
(binding) of its letters' vectors, each rotated by its place; a text is the sum (bundling) of its
sequences, and a language the sum of its texts.  A text is given the language whose profile has
the highest cosine with it.  Word boundaries count as a letter.

Profiles are learned from at most about ``TRAINING_DOCUMENTS`` labelled documents of each language, and from all of
a language that has fewer; every document is then
classified from its whole text.

Defined results: NULL texts and texts without letters are ``und`` with score 0; documents with a NULL language
are classified but not learned from; on equal cosines the language that comes first by code point wins.  A
document without an id is never learned from and is not held out.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import text_runs
from strata.llm.storage import map_batches

DIMENSIONS = 1024
TRAINING_DOCUMENTS = 20_000
HELD_OUT_PARTS = 5
UNKNOWN = "und"

#: Letters with a vector of their own; the rest of the Basic Multilingual Plane shares vectors by
#: code point, and everything beyond it one vector.
_SLOTS = 512


def _letter_slots() -> np.ndarray:
    """Slot of each code point's lower-case letter; 0 for anything but letters."""
    slots = np.zeros(0x10000, dtype=np.int64)
    for point in range(0x10000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            slots[point] = 1 + (low if low < 0x180 else 0x180 + low % (_SLOTS - 0x181))
    return slots


#: Short texts are bundled at most so many at a time, which bounds a worker's memory.
TEXTS_AT_ONCE = 1024


class Profiler:
    """Turns texts into bundled vectors.  The letter vectors depend only on ``seed``."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 1):
        self.letters = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.int8), (_SLOTS, dimensions))
        self.places = [np.roll(self.letters, k, axis=1) for k in range(3)]
        self.slots = _letter_slots()

    def _bound(self, codes: np.ndarray) -> np.ndarray:
        a, b, c = codes // _SLOTS**2, codes // _SLOTS % _SLOTS, codes % _SLOTS
        return (self.places[2][a] * self.places[1][b] * self.places[0][c]).astype(np.float32)

    def vectors(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Unit-length vectors of the texts, a few at a time; zero for texts without letters."""
        for _, data, bounds in (run for at in range(0, len(column), TEXTS_AT_ONCE) for run in text_runs(column.slice(at, TEXTS_AT_ONCE))):
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
            begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
            slot = self.slots[np.minimum(points, 0xFFFF)]
            beyond = np.flatnonzero(points > 0xFFFF)
            if len(beyond):
                distinct, which = np.unique(points[beyond], return_inverse=True)
                slot[beyond] = np.array([(_SLOTS - 1) * chr(point).isalpha() for point in distinct.tolist()])[which]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(begins))
            # A boundary mark stands before and after each text and, of any number of other characters, one between words.
            ends = np.stack([begins[:-1], begins[1:]], axis=1).ravel()
            slot, text = np.insert(slot, ends, 0), np.insert(text, ends, np.repeat(np.arange(len(bounds) - 1), 2))
            keep = np.ones(len(slot), dtype=bool)
            keep[1:] = (slot[1:] > 0) | (slot[:-1] > 0) | (text[1:] != text[:-1])
            slot, text = slot[keep], text[keep]
            total = len(bounds) - 1
            out = np.zeros((total, self.letters.shape[1]), dtype=np.float32)
            same = text[2:] == text[:-2]
            codes = ((slot[:-2] * _SLOTS + slot[1:-1]) * _SLOTS + slot[2:])[same]
            owner = text[2:][same]
            unique, which = np.unique(codes, return_inverse=True)
            for at in range(0, len(unique), 4096):
                part = (which >= at) & (which < at + 4096)
                width = min(4096, len(unique) - at)
                counts = np.bincount(owner[part] * width + which[part] - at, minlength=total * width)
                out += counts.reshape(total, width).astype(np.float32) @ self._bound(unique[at : at + width])
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            yield out / np.where(norms > 0, norms, 1)


_profilers: dict[int, Profiler] = {}


def _profiler() -> Profiler:
    if DIMENSIONS not in _profilers:
        _profilers[DIMENSIONS] = Profiler(DIMENSIONS)
    return _profilers[DIMENSIONS]


def held_out(doc_id: Column, parts: int = HELD_OUT_PARTS) -> Column:
    """True for the documents that no profile is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def learn_profiles(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """(languages, profiles) from rows (``lang``, ``text``), of which about ``most`` of each language are used,
    picked by a hash of the text."""
    totals = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("total"))
    place = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    picked = labelled.join(F.broadcast(totals), "lang").filter(place < F.lit(float(most)) / F.col("total"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, at = batch.column(0).to_pylist(), 0
            for vectors in _profiler().vectors(batch.column(1)):
                for vector, language in zip(vectors, languages[at:]):
                    sums[language] = sums.get(language, 0) + vector.astype(np.float64)
                at += len(vectors)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "vector"]
        )

    parts = map_batches(picked.select("lang", "text"), bundle, "lang string, vector array<double>")
    # Tasks' vectors are summed before they reach the driver: one number per language and dimension.
    sums = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x")).collect()
    languages = sorted({r["lang"] for r in sums})
    place = {name: k for k, name in enumerate(languages)}
    profiles = np.zeros((len(languages), DIMENSIONS))
    for r in sums:
        profiles[place[r["lang"]], r["at"]] = r["x"]
    if not languages:
        return [], np.zeros((0, DIMENSIONS), dtype=np.float32)
    return languages, (profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def classify(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Per document: the language of its text and the cosine with that language's profile (0 to 1)."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for vectors in _profiler().vectors(batch.column(1)):
                cosines = vectors @ profiles.T if languages else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                known = vectors.any(axis=1) & bool(languages)
                names += [languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                scores += np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), label, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    usable = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    found = classify(docs, *learn_profiles(usable))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
