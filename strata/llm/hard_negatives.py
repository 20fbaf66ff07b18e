"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors become whole numbers, so scores are exact inner products and ties are real ties.  Anchors are handled
``ANCHORS_AT_ONCE`` at a time.  Each of those blocks goes to every task and is multiplied with the task's rows tile by
tile; the rows themselves are never shuffled.  Tiles are multiplied by Strassen's recursion on zero-padded 64-bit
integers.  A task keeps a small heap of best rows per anchor, and heaps of several tasks merge into one:

1. the rows of the anchor's own label with the highest scores are its positives;
2. each positive opens a window of scores just below its own, whose best rows of other labels are the negatives.

Defined results: rows with a NULL id, label or vector, or a NULL or non-finite component, take no part.  Shorter vectors are
padded with zeros.  A repeated row is a candidate each time; of rows that share an anchor's id, the least label and vector
is the anchor.  Empty tables give no rows.  Scores beyond 64 bits raise ``OverflowError``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import map_batches, saved

SCALE = 256
POSITIVES = NEGATIVES = 5
#: Negatives score at least this share of the positive.
LEAST_PERCENT = 80
#: Vectors sent to every task at once: 8 MB at 64 components.
ANCHORS_AT_ONCE = 16_384
TILE = 1024
#: Tiles with a side up to this are multiplied directly.
LEAF = 32
#: Whole numbers below this are exact in floating point.
EXACT_FLOAT = 2**53
NO_SCORE = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in floating point where every partial sum is exact there, else in integers."""
    bound = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < EXACT_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    if bound > np.iinfo(np.int64).max:
        raise OverflowError("an inner product does not fit in 64 bits")
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices by Strassen's seven half-size products."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    product = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product[:m, :n]


class Heaps:
    """The ``size`` best (score, id) per slot: highest score first, then smallest id."""

    def __init__(self, slots: int, size: int):
        self.scores = np.full((slots, size), NO_SCORE)
        self.ids = np.full((slots, size), np.iinfo(np.int64).max)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offer each of ``slots`` its row of ``scores`` for the rows ``ids``, where ``allowed``."""
        size = self.scores.shape[1]
        # Rows that tie with the last kept one may still have a smaller id.
        slot, row = np.nonzero(allowed & (scores >= self.scores[slots, -1:]))
        if len(slot) == 0:
            return
        offered = scores[slot, row]
        order = np.lexsort((ids[row], -offered, slot))
        slot, row, offered = slot[order], row[order], offered[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
        best = place < size
        slot, row, offered, place = slot[best], row[best], offered[best], place[best]
        changed = np.unique(slot)
        at = np.searchsorted(changed, slot)
        new_scores = np.full((len(changed), size), NO_SCORE)
        new_ids = np.full((len(changed), size), np.iinfo(np.int64).max)
        new_scores[at, place], new_ids[at, place] = offered, ids[row]
        kept = slots[changed]
        both_scores = np.concatenate([self.scores[kept], new_scores], axis=1)
        both_ids = np.concatenate([self.ids[kept], new_ids], axis=1)
        # ``~`` turns the order around and, unlike a minus, also holds for the least integer.
        order = np.lexsort((both_ids, ~both_scores), axis=1)[:, :size]
        self.scores[kept] = np.take_along_axis(both_scores, order, axis=1)
        self.ids[kept] = np.take_along_axis(both_ids, order, axis=1)

    def batch(self, slots: np.ndarray) -> pa.RecordBatch:
        """Filled entries as rows (slot, id, score), slots named as in ``slots``."""
        slot, place = np.nonzero(self.scores != NO_SCORE)
        return pa.RecordBatch.from_arrays([pa.array(slots[slot]), pa.array(self.ids[slot, place]), pa.array(self.scores[slot, place])], ["slot", "id", "score"])


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, components times ``SCALE`` rounded down."""
    infinity = F.lit(float("inf"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    # NaN counts as more than infinity.
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < infinity))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.filter(known & finite).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, padded with zeros to ``width`` or, where that is less, the longest vector."""
    lengths = np.asarray(vectors.value_lengths(), dtype=np.int64)
    full = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), dtype=np.int64)
    full[np.arange(full.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return full


def _scored(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, slice, np.ndarray]]:
    """(ids, labels, anchors, scores) of every tile of anchors times rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, TILE):
            part = batch.slice(first, TILE)
            rows = _matrix(part.column("vector"), anchors.shape[1])
            ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            for top in range(0, len(anchors), TILE):
                tile = slice(top, min(top + TILE, len(anchors)))
                # Components beyond an anchor's own meet its padding and add nothing.
                yield ids, labels, tile, multiply(anchors[tile], np.ascontiguousarray(rows[:, : anchors.shape[1]].T))


def _merged(heaps: DataFrame, size: int) -> DataFrame:
    """One heap per slot from those of all tasks, with each entry's ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def _block_negatives(rows: DataFrame, block: list) -> DataFrame:
    """The negatives of one block of anchors (vec_id, label, vector)."""
    anchor_ids = np.array([r["vec_id"] for r in block], dtype=np.int64)
    anchor_labels = np.array([r["label"] for r in block], dtype=np.int64)
    anchors = _matrix(pa.array([r["vector"] for r in block], pa.list_(pa.int64())), 1)

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(anchors), POSITIVES)
        for ids, labels, tile, scores in _scored(batches, anchors):
            allowed = (anchor_labels[tile, None] == labels) & (anchor_ids[tile, None] != ids)
            heaps.add(np.arange(tile.start, tile.stop), scores, ids, allowed)
        yield heaps.batch(np.arange(len(anchors)))

    schema = "slot long, id long, score long"
    # At most ``POSITIVES`` rows for each anchor of the block.
    positives = _merged(map_batches(rows, find_positives, schema), POSITIVES).orderBy("slot", "rank").collect()
    slot = np.array([r["slot"] for r in positives], dtype=np.int64)
    rank = np.array([r["rank"] for r in positives], dtype=np.int64)
    score = np.array([r["score"] for r in positives], dtype=np.int64)

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(positives), NEGATIVES)
        for ids, labels, tile, scores in _scored(batches, anchors):
            other = anchor_labels[tile, None] != labels
            for k in range(1, POSITIVES + 1):
                mine = np.flatnonzero((rank == k) & (slot >= tile.start) & (slot < tile.stop))
                found, top = scores[slot[mine] - tile.start], score[mine, None]
                allowed = other[slot[mine] - tile.start] & (LEAST_PERCENT * top <= 100 * found) & (found <= top)
                heaps.add(mine, found, ids, allowed)
        yield heaps.batch(np.arange(len(positives)))

    known = rows.sparkSession.createDataFrame(
        [(k, int(anchor_ids[r["slot"]]), r["id"], r["score"]) for k, r in enumerate(positives)],
        "at long, anchor_id long, positive_id long, positive_score long",
    )
    negatives = _merged(map_batches(rows, find_negatives, schema), NEGATIVES)
    # One row per positive of the block.
    return negatives.join(F.broadcast(known), F.col("slot") == F.col("at")).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the negatives in the positive's window: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score)."""
    rows = whole_vectors(embeddings)
    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = saved(anchors.select("vec_id", "row.label", "row.vector"), "anchors")
    blocks = max(1, -(-anchors.count() // (ANCHORS_AT_ONCE // 2)))
    # Hashing fills blocks unevenly, so they are half full on average.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    results = [_block_negatives(rows, anchors.filter(block == k).collect()) for k in range(blocks)]
    return reduce(DataFrame.unionByName, results)
