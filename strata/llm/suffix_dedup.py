"""Remove long strings that already stand in an earlier document, to the byte.

Buckets of suffixes are refined as in a suffix array, but only where it matters:

1. Every window of ``length`` bytes has an anchor, the position in it whose 16-gram hashes
   lowest, so equal windows have equal anchors.  Neighbouring windows share anchors; only
   one 16-gram in about 18 bytes becomes an initial bucket.
2. Sorting by bucket finds the 16-grams that stand in more than one document.  All other
   suffixes are settled.
3. The strings around the remaining anchors are refined: the identifier of a bucket at depth 2d is
   made of the identifiers at depth d of the suffix and of the one d bytes later, and is used
   again for the next depth, up to ``length``.  Windows that share a bucket then are equal.

Defined results: NULL text is empty; texts shorter than ``length`` lose nothing; a string repeated only
within its own document stays; of equal texts the one with the smallest ``doc_id`` stays whole; rows
without an id, or repeated with one id, do not count as earlier than each other.  Strings are judged on
the input as it was.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrays import mix64, text_runs
from strata.llm.storage import map_batches, saved

WINDOW_BYTES = 50
GRAM_BYTES = 16


def _deepen(ids: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of the buckets at depth d + ``step`` from those at depth d >= ``step``."""
    return mix64(ids[:-step] * np.uint64(0x9E3779B97F4A7C15) + ids[step:])


def bucket_ids(data: np.ndarray, depth: int) -> np.ndarray:
    """Identifier of the ``depth``-byte string at each position (``depth`` of at least 8)."""
    if len(data) < depth:
        return np.zeros(0, dtype=np.uint64)
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    ids, reached = mix64(eight), 8
    while reached < depth:
        step = min(reached, depth - reached)
        ids, reached = _deepen(ids, step), reached + step
    return ids


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, gram): runs of windows with the same anchor, as the starts of their first and last
    window, and the 16-gram identifier of that anchor."""
    grams = bucket_ids(data, GRAM_BYTES)
    width = length - GRAM_BYTES + 1
    lowest, reached = grams, 1
    while reached < width:
        step = min(reached, width - reached)
        lowest, reached = np.minimum(lowest[:-step], lowest[step:]), reached + step
    if len(lowest) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), lowest
    # Windows that run past the end of their text do not count.
    whole = np.zeros(len(data) + 1, dtype=np.int8)
    fits = np.diff(bounds) >= length
    whole[bounds[:-1][fits]] += 1
    whole[bounds[1:][fits] - length + 1] -= 1
    whole = np.cumsum(whole[: len(lowest)], dtype=np.int8) > 0
    change = np.ones(len(lowest), dtype=bool)
    change[1:] = (lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(lowest)) - 1
    kept = whole[first]
    return first[kept], last[kept], lowest[first[kept]]


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    """(gram, doc_id) for the distinct anchors of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, data, bounds in text_runs(batch.column(1)):
                first, _, gram = anchors(data, bounds, length)
                text = np.searchsorted(bounds, first, side="right") - 1
                order = np.lexsort((gram, text))
                gram, text = gram[order], text[order]
                new = np.ones(len(gram), dtype=bool)
                new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[new].view(np.int64)), pa.array(ids[at + text[new]])], ["gram", "doc_id"]
                )

    return map_batches(texts, find, "gram long, doc_id long")


def _contexts(requests: DataFrame, length: int) -> DataFrame:
    """(gram, doc_id, at, context): for the requested grams of each document (``doc_id``, ``text``,
    ``grams``) the bytes that the windows of each anchor cover, and where they start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for at, data, bounds in text_runs(batch.column(1)):
                first, last, gram = anchors(data, bounds, length)
                text = np.searchsorted(bounds, first, side="right") - 1
                asked = np.zeros(len(gram), dtype=bool)
                edges = np.searchsorted(text, np.arange(len(bounds)))
                for k in range(len(bounds) - 1):
                    a, b = edges[k], edges[k + 1]
                    grams = wanted[at + k].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    asked[a:b] = np.isin(gram[a:b], grams)
                first, last, gram, text = first[asked], last[asked], gram[asked], text[asked]
                raw = data.tobytes()
                context = [raw[a : b + length] for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(gram.view(np.int64)),
                        pa.array(ids[at + text]),
                        pa.array(first - bounds[text]),
                        pa.array(context, pa.binary()),
                    ],
                    ["gram", "doc_id", "at", "context"],
                )

    return map_batches(requests, cut, "gram long, doc_id long, at long, context binary")


def _repeats(contexts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop): runs of windows that also stand in an earlier document.  ``contexts`` come
    sorted by gram and ``doc_id``, so the first owner of a window is seen before all others."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, dtype=np.uint64)
        owners = np.zeros(0, dtype=np.int64)
        open_gram = None
        for batch in batches:
            gram = batch.column(0).to_numpy(zero_copy_only=False)
            if len(gram) == 0:
                continue
            ids, at = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)
            data = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint8)
            sizes = pc.binary_length(batch.column(3)).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            windows = sizes - length + 1
            row = np.repeat(np.arange(len(sizes)), windows)
            offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            # Windows of different anchors never meet: their buckets include the gram.
            bucket = mix64(bucket_ids(data, length)[starts[row] + offset] + gram[row].view(np.uint64))
            if open_gram != gram[0]:
                known, owners = known[:0], owners[:0]
            every, owner = np.concatenate([known, bucket]), np.concatenate([owners, ids[row]])
            unique, first, which = np.unique(every, return_index=True, return_inverse=True)
            repeated = owner[first][which[len(known) :]] < ids[row]
            # The last gram may go on in the next batch.
            open_gram = gram[-1]
            mine = np.concatenate([np.full(len(known), gram[0]), gram[row]])[first] == open_gram
            known, owners = unique[mine], owner[first][mine]
            edge = np.ones(len(row), dtype=bool)
            edge[1:] = (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
            begin = np.flatnonzero(edge)
            end = np.append(begin[1:], len(row)) - 1
            begin, end = begin[repeated[begin]], end[repeated[begin]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[row[begin]]),
                    pa.array(at[row[begin]] + offset[begin]),
                    pa.array(at[row[end]] + offset[end] + length),
                ],
                ["doc_id", "start", "stop"],
            )

    return map_batches(contexts, refine, "doc_id long, start long, stop long")


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the given spans; spans that touch form one run."""
    merged: list[list[int]] = []
    for start, stop in sorted(zip(starts.tolist(), stops.tolist())):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return [(a, b) for a, b in merged]


def _apply(found: DataFrame, with_text: bool) -> DataFrame:
    """Cut the spans (``starts``, ``stops``) out of each text; ``copy`` marks texts removed whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(k).to_pylist() for k in range(5)]
            for doc_id, text, copy, starts, stops in zip(*columns):
                raw = (text or "").encode()
                spans = [(0, len(raw))] if copy else merge_spans(np.array(starts or [], int), np.array(stops or [], int))
                kept, at = [], 0
                for a, b in spans:
                    kept.append(raw[at:a])
                    at = b
                rest = b"".join([*kept, raw[at:]])
                rows.append((doc_id, len(raw), len(raw) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), rest))
            values = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            n = 6 if with_text else 5
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values[:n], types)], names[:n])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return map_batches(found, cut, schema)


def remove_repeats(docs: DataFrame, length: int = WINDOW_BYTES, with_text: bool = False) -> DataFrame:
    """Per document: its bytes, how many were removed and in how many runs, and the digest of what is left;
    with ``with_text`` also the remaining bytes (``kept``; a cut may fall inside a character)."""
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Of equal texts only the first takes part below; the others are copies from end to end.
    digests = saved(texts.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")), "text_digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")).select("first_id").distinct()

    known = texts.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi")
    found = _anchored(known, length)
    by_gram = Window.partitionBy("gram")
    spread = found.withColumn("lo", F.min("doc_id").over(by_gram)).withColumn("hi", F.max("doc_id").over(by_gram))
    shared = spread.filter("lo < hi").groupBy("doc_id").agg(F.collect_list("gram").alias("grams"))
    asked = texts.join(shared.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "grams")
    contexts = _contexts(asked, length)
    ordered = contexts.repartition("gram").sortWithinPartitions("gram", "doc_id")
    spans = _repeats(ordered, length).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    spans = saved(spans, "repeated_spans")

    marked = firsts.withColumnRenamed("first_id", "id").join(spans.withColumnRenamed("doc_id", "id"), "id", "left")
    joined = texts.join(marked, F.col("doc_id") == F.col("id"), "left")
    copy = F.col("id").isNull() & F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    return _apply(joined.select("doc_id", "text", copy.alias("copy"), "starts", "stops"), with_text)


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the strings of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
