"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

A line is the set of its ``SHINGLE_CHARS``-character strings.  Its MinHash signature is cut into bands,
and lines that share a band are candidates: a pair at the similarity limit shares one with a chance of about
98 %, and more above it.  All lines of a band are compared with each other exactly, similar ones are linked, and of
each component of linked lines only the first stays (by ``doc_id``, then place in the text).  Equal lines are one node
from the start.  A band with many lines is split into parts, and each pair of parts is compared on its own.

Defined results: lines end at newlines; blank lines always stay; a line shorter than a shingle is a shingle of its own;
NULL text counts as empty; rows repeated with the same id and text keep the same lines.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrays import IS_SPACE, mix64, piece_hashes, sorted_distinct, text_runs
from strata.llm.shingle_join import similar_links
from strata.llm.storage import map_batches, saved
from strata.operators.graph import linked_components

SHINGLE_CHARS = 8
SIMILAR_PERCENT = 80
BANDS, BAND_ROWS = 10, 5
#: Small runs keep the arrays of each hash function in the processor's cache.
RUN_BYTES = 1 << 17
PAIRS_AT_ONCE = 128
#: Lines in one part of a group of candidates.
PART_LINES = 1024
#: Up to so many lines are compared pair by pair, which is faster than an index over them.
FEW_LINES = 8

#: One hash function per band.
_HASHES = np.random.default_rng(11).integers(1, 2**31, BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
NO_SHINGLE = np.uint32(0xFFFFFFFF)


def line_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, first, end): hashes of the ``SHINGLE_CHARS`` code points from each position on in all
    ``lines`` together; those of line ``i`` are ``ids[first[i]:end[i]]``.  A line that is shorter than a shingle is
    padded to one."""
    padded = [line if len(line) >= SHINGLE_CHARS else line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    # A polynomial in the hashed code points, its length doubled in each step.
    ids, factor, reached = mix64(points.astype(np.uint64)), 0x9E3779B97F4A7C15, 1
    while reached < SHINGLE_CHARS:
        ids = ids[:-reached] * np.uint64(factor) + ids[reached:]
        factor, reached = factor * factor % 2**64, 2 * reached
    ids = mix64(ids)
    sizes = np.array([len(line) for line in padded])
    ends = np.cumsum(sizes)
    return ids, ends - sizes, ends - SHINGLE_CHARS + 1


def shared_shares(one: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the intersection and of the union of the shingle sets of ``one[i]`` and ``other[i]``."""
    bits = np.uint64(64 - len(one).bit_length())

    def sets(lines: list[str]) -> np.ndarray:
        """Distinct shingles of all lines, each with its line's number in the top bits."""
        ids, first, end = line_shingles(lines)
        owner = np.repeat(np.arange(len(lines), dtype=np.uint64), end - first)
        inside = np.zeros(len(ids) + 1, dtype=np.int8)
        inside[first] += 1
        np.subtract.at(inside, end, 1)
        return sorted_distinct((owner << bits) | (ids[np.cumsum(inside[:-1]) > 0] >> (np.uint64(64) - bits)))

    both = np.concatenate([sets(one), sets(other)])
    both.sort()
    held = np.bincount((both >> bits).astype(np.int64), minlength=len(one))
    shared = np.bincount((both[1:][both[1:] == both[:-1]] >> bits).astype(np.int64), minlength=len(one))
    return shared, held - shared


def _signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Band keys of the lines ``data[starts:ends]``, one row per line."""
    raw = data.tobytes()
    ids, first, end = line_shingles([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
    # Shingles are dealt to ``BAND_ROWS`` classes by one half of their identifier.  A band's rows are the lowest hashes of each
    # class, so one hash function per band is enough.
    sizes = end - first
    inside = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    ids = ids[inside]
    dealt = (ids & np.uint64(0xFFFFFFFF)) * np.uint64(BAND_ROWS) >> np.uint64(32)
    cell = np.repeat(np.arange(len(starts)) * BAND_ROWS, sizes) + dealt.astype(np.int64)
    cells = len(starts) * BAND_ROWS
    order = np.argsort(cell.astype(np.min_scalar_type(cells)), kind="stable")
    members = np.append((ids >> np.uint64(32)).astype(np.uint32)[order], NO_SHINGLE)
    held = np.bincount(cell, minlength=cells)
    edges = np.cumsum(held) - held
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for band, factor in enumerate(_HASHES):
        lowest = np.minimum.reduceat(members * factor, edges)
        lowest[held == 0] = NO_SHINGLE
        for row in range(BAND_ROWS):
            keys[:, band] = mix64(keys[:, band] + lowest[row::BAND_ROWS] + np.uint64(band + 1))
    return keys


def _lines(texts: DataFrame) -> DataFrame:
    """(line_id, doc_id, row_id, place, bands) for every line that is not blank; ``bands`` only where a batch
    meets a line first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for at, data, bounds in text_runs(batch.column(2), RUN_BYTES):
                breaks = np.flatnonzero(data == 10)
                starts = np.union1d(bounds[:-1], breaks + 1)
                starts = starts[starts < len(data)]
                if len(starts) == 0:
                    continue
                text = np.searchsorted(bounds, starts, side="right") - 1
                place = np.arange(len(starts)) - np.searchsorted(starts, bounds[text])
                stops = np.minimum(np.append(starts[1:], len(data)), bounds[text + 1])
                stops = np.where((stops > starts) & (data[stops - 1] == 10), stops - 1, stops)
                filled = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
                kept = filled[stops] > filled[starts]
                line_ids = piece_hashes(data, data != 10, starts)
                starts, stops, text, place, line_ids = (x[kept] for x in (starts, stops, text, place, line_ids))
                new = np.array([i not in seen and not seen.add(i) for i in line_ids.tolist()], dtype=bool)
                bands = _signatures(data, starts[new], stops[new]) if new.any() else np.zeros((0, BANDS), np.uint64)
                offsets = np.concatenate([[0], np.cumsum(new * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(line_ids.view(np.int64)),
                        batch.column(0).take(pa.array(at + text)),
                        batch.column(1).take(pa.array(at + text)),
                        pa.array(place.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["line_id", "doc_id", "row_id", "place", "bands"],
                )

    return map_batches(texts, read, "line_id long, doc_id long, row_id long, place int, bands array<long>")


def _candidate_groups(lines: DataFrame) -> DataFrame:
    """(line_group, lines, line_id): the lines that share a band, and how many they are.  Bands with the same lines are
    one group."""
    listed = lines.select("line_id", F.explode("bands").alias("band"))
    band = Window.partitionBy("band")
    ordered = band.orderBy("line_id")
    listed = listed.select("*", F.lag("line_id").over(ordered).alias("before"), F.lead("line_id").over(ordered).alias("after"))
    # Most lines are alone in their bands; they leave before the groups are described.
    listed = listed.filter("before != line_id OR (before IS NULL AND after IS NOT NULL)")
    digest = F.struct(F.min("line_id").over(band), F.bit_xor(F.xxhash64("line_id")).over(band))
    listed = listed.select("line_id", F.count(F.lit(1)).over(band).alias("lines"), digest.alias("digest")).filter("lines > 1")
    return listed.select(F.xxhash64("digest", "lines").alias("line_group"), "lines", "line_id").distinct()


def _group_links(parts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar lines of each group, from rows (line_group, first, second, part, line_id,
    line): lines of part ``first`` against those of part ``second``."""

    def links(pairs: list[tuple[tuple, tuple]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[k][4] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    def similar(pairs: list[tuple[tuple, tuple]]) -> pa.RecordBatch:
        shared, union = shared_shares([a[5] for a, _ in pairs], [b[5] for _, b in pairs])
        return links([pair for pair, near in zip(pairs, 100 * shared >= percent * union) if near])

    def sets(rows: list[tuple]) -> list[np.ndarray]:
        ids, first, end = line_shingles([r[5] for r in rows])
        return [sorted_distinct(ids[a:b]) for a, b in zip(first.tolist(), end.tolist())]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        pending: list[tuple[tuple, tuple]] = []
        for (_, first, second), group in groupby(rows, key=lambda r: r[:3]):
            members = list(group)
            left = [r for r in members if r[3] == first]
            right = [r for r in members if r[3] == second] if first != second else None
            if len(members) <= FEW_LINES:
                pending += combinations(left, 2) if right is None else product(left, right)
            elif left and right != []:
                order = left + (right or [])
                found = similar_links(sets(left), None if right is None else sets(right), percent)
                yield links([(order[i], order[j]) for i, j in found])
            while len(pending) >= PAIRS_AT_ONCE:
                yield similar(pending[:PAIRS_AT_ONCE])
                del pending[:PAIRS_AT_ONCE]
        if pending:
            yield similar(pending)

    key = ["line_group", "first", "second"]
    return map_batches(parts.repartition(*key).sortWithinPartitions(*key), solve, "a long, b long")


def drop_repeated_lines(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: its lines, how many were removed, and the remaining text."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    lines = saved(_lines(texts), "lines")

    candidates = saved(_candidate_groups(lines), "line_candidates")

    # The text of each candidate line is read from one of the documents that hold it.
    wanted = candidates.select("line_id").distinct()
    holders = lines.join(wanted, "line_id", "left_semi").groupBy("line_id").agg(F.min(F.struct("row_id", "place")).alias("at"))
    holders = holders.groupBy(F.col("at.row_id").alias("holder")).agg(F.collect_list(F.struct("line_id", "at.place")).alias("held"))
    split = texts.join(holders, F.col("row_id") == F.col("holder")).select(F.split("text", "\n").alias("all"), "held")
    known = split.select(F.explode(F.transform("held", lambda h: F.struct(h["line_id"].alias("id"), F.get("all", h["place"]).alias("line")))).alias("x"))
    known = saved(known.select("x.id", "x.line").dropDuplicates(["id"]), "candidate_lines")

    parts = F.ceil(F.col("lines") / PART_LINES).cast("int")
    placed = candidates.select("line_group", "line_id", parts.alias("parts"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("line_id"), "parts").cast("int"))
    # Part p meets every part: as the first of the pair with later ones, else as the second.
    paired = placed.join(known, F.col("line_id") == F.col("id")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    paired = paired.select("line_group", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "line_id", "line")
    links = saved(_group_links(paired, percent), "line_links")

    groups = linked_components(links)
    placed = lines.drop("bands").join(groups, F.col("line_id") == F.col("node"), "left")
    placed = placed.select("doc_id", "row_id", "place", F.coalesce("component", "line_id").alias("line_group"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "place", "row_id")
    firsts = placed.groupBy("line_group").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = placed.join(firsts, "line_group").filter(
        (F.col("row_id") != F.col("first.row_id")) | (F.col("place") != F.col("first.place"))
    )
    gone = repeated.select(F.col("row_id").alias("gone_row"), "place").distinct().groupBy("gone_row").agg(F.collect_list("place").alias("gone"))

    joined = texts.join(gone, F.col("row_id") == F.col("gone_row"), "left").withColumn("all", F.split("text", "\n"))
    removed = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.filter("all", lambda line, i: ~F.array_contains(removed, i))
    return joined.select(
        "doc_id", F.size("all").cast("long").alias("n_lines"), F.size(removed).cast("long").alias("n_removed"), F.array_join(kept, "\n").alias("text")
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without lines that nearly repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
