"""Exact Jaccard join of documents on word shingles, and the groups its links form.

A document's set holds its distinct shingles as 64-bit tokens, sorted in one order for all
documents with frequent shingles last.  If two sets are similar enough, the union of both
has so few unshared tokens that, early in that order, two neighbouring tokens are shared by
both and neighbours in both.  So each set is indexed only under the neighbouring pairs
at its start, and sets that share no pair are never compared.

Sets that share a pair and are of similar size are joined into blocks, which are then
solved exactly:

* the index lists of a block are ordered by set size, and the part of a list whose sets are
  too small or too large for the current one is skipped;
* a set's overlap counts are derived from those of the set before it where both are much
  alike, by adding and subtracting only the lists of the tokens in which they differ;
* sets that are already connected are not verified again.

A large block is split into parts, and each pair of parts is a task of its own.

Defined results: words are lower-cased (A to Z) runs of non-space characters; a text with fewer
words than a shingle is a single shingle; a text without words, or NULL, has an empty
set and is linked with nothing; equal sets are always linked; rows repeated with one id count as
one node.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrays import IS_SPACE, LOWER, mix64, piece_hashes, sorted_distinct, text_runs, word_starts
from strata.llm.storage import map_batches, saved
from strata.operators.graph import linked_components

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
#: Documents whose shingles are counted to find frequent ones.  The counts only order
#: the tokens; the result does not depend on them.
SAMPLE_DOCUMENTS = 20_000
FREQUENT_SHINGLES = 200_000
#: Sets in one part of a block.
PART_SETS = 1024

_COUNT_BITS = np.uint64(8)


def _shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Shingle hashes of each text, repeats included."""
    data = LOWER[data]
    space = IS_SPACE[data]
    starts = word_starts(space, bounds) if len(data) else np.zeros(0, dtype=np.int64)
    words = piece_hashes(data, ~space, starts)
    factors = np.arange(3, 2 * width + 3, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    full = len(words) - width + 1
    rolled = np.zeros(max(full, 0), dtype=np.uint64)
    for k in range(width if full > 0 else 0):
        rolled = mix64(rolled + words[k : k + full] * factors[k])
    of_text = np.searchsorted(starts, bounds)
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        if b - a >= width:
            yield rolled[a : b - width + 1]
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = mix64(short * factors[0] + words[k : k + 1])
            yield short
        else:
            yield np.zeros(0, dtype=np.uint64)


class TokenOrder:
    """Turns shingle hashes into tokens whose numeric order puts frequent shingles last: the top
    byte grows with the sampled count and is 0 for all others."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        steps = np.minimum(255, 1 + 8 * np.log2(np.maximum(counts, 1))).astype(np.uint64)
        self.steps = steps[order]

    def sets(self, column: pa.Array, width: int) -> Iterator[np.ndarray]:
        """Sorted distinct tokens of each text."""
        for _, data, bounds in text_runs(column):
            for found in _shingles(data, bounds, width):
                tokens = found >> _COUNT_BITS
                if len(self.shingles) and len(found):
                    at = np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)
                    tokens |= np.where(self.shingles[at] == found, self.steps[at], np.uint64(0)) << np.uint64(56)
                yield sorted_distinct(tokens)


def most_unshared(n: int, percent: int) -> int:
    """Most tokens that the union of a set of ``n`` tokens and a similar set can hold without
    both having them."""
    return (100 - percent) * (100 * n // percent) // 100


def _token_order(docs: DataFrame, width: int, sample: int, most: int) -> TokenOrder:
    total = docs.count()
    share = min(1.0, sample / total) if total else 1.0
    picked = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(f) for _, data, bounds in text_runs(batch.column(1)) for f in _shingles(data, bounds, width)]
            shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    least = max(4, round(share * total / 2000))
    counted = map_batches(picked, count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # At most ``most`` rows of 16 bytes reach the driver and the executors.
    top = counted.filter(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(most).toPandas()
    return TokenOrder(top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64))


def _signatures(docs: DataFrame, order, width: int, percent: int) -> DataFrame:
    """(doc_id, n, set_id, pairs): size and digest of each set, and the neighbouring pairs under which it is
    indexed."""
    from hashlib import blake2b

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, pairs = [], [], []
            for tokens in order.value.sets(batch.column(1), width):
                sizes.append(len(tokens))
                digests.append(blake2b(tokens.tobytes(), digest_size=16).digest())
                unshared = most_unshared(len(tokens), percent)
                head = tokens[: 2 * unshared + 2] if unshared else tokens[:0]
                pairs.append(mix64(head[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + head[1:]).view(np.int64))
            flat = np.concatenate([np.zeros(0, np.int64), *pairs])
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in pairs], dtype=np.int64)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                ["doc_id", "n", "set_id", "pairs"],
            )

    return map_batches(docs, sign, "doc_id long, n long, set_id binary, pairs array<long>")


def _candidate_links(signatures: DataFrame, percent: int) -> DataFrame:
    """Links that put every two sets that may be similar into one component: within an index list
    ordered by size, each set is linked to the one before it if their sizes are close."""
    listed = signatures.select(F.explode("pairs").alias("pair"), "n", "doc_id")
    by_size = Window.partitionBy("pair").orderBy("n", "doc_id")
    before = listed.select("doc_id", "n", F.lag("doc_id").over(by_size).alias("other"), F.lag("n").over(by_size).alias("m"))
    close = (F.col("other") != F.col("doc_id")) & (100 * F.col("m") >= percent * F.col("n"))
    return before.filter(close).select(F.col("doc_id").alias("a"), F.col("other").alias("b")).distinct()


def similar_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of ``left`` with each other or, where ``right`` is given,
    with those of ``right``.  Returned indices of ``right`` follow those of ``left``; pairs that earlier
    links connect already are left out."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    indexed = np.arange(len(left), len(sets)) if right is not None else np.arange(len(left))
    indexed = indexed[np.argsort(sizes[indexed], kind="stable")]
    lengths = sizes[indexed]
    tokens = np.concatenate([sets[i] for i in indexed])
    places = np.repeat(np.arange(len(indexed)), lengths)
    by_token = np.argsort(tokens, kind="stable")
    tokens, places = tokens[by_token], places[by_token]
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def overlaps(wanted: np.ndarray) -> np.ndarray:
        """Per indexed set, how many of the ``wanted`` tokens it holds."""
        a, b = np.searchsorted(tokens, wanted), np.searchsorted(tokens, wanted, side="right")
        spans = b - a
        ends = np.cumsum(spans)
        at = np.repeat(a - (ends - spans), spans) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(places[at], minlength=len(indexed))

    links, last, counts = [], None, None
    # Sets that begin with the same tokens stand together, so each is close to the one before.
    for i in sorted(range(len(left)), key=lambda k: sets[k][:4].tolist()):
        mine = sets[i]
        if last is not None:
            added, gone = np.setdiff1d(mine, last, assume_unique=True), np.setdiff1d(last, mine, assume_unique=True)
        if last is not None and len(added) + len(gone) < len(mine):
            counts = counts + overlaps(added) - overlaps(gone)
        else:
            counts = overlaps(mine)
        last = mine
        lo = np.searchsorted(lengths * 100, percent * len(mine))
        hi = np.searchsorted(lengths * percent, 100 * len(mine), side="right")
        shared = counts[lo:hi]
        for j in indexed[lo:hi][100 * shared >= percent * (lengths[lo:hi] + len(mine) - shared)]:
            a, b = root(i), root(int(j))
            if a != b:
                parent[a] = b
                links.append((i, int(j)))
    return links


def _block_links(blocks: DataFrame, percent: int) -> DataFrame:
    """Solve blocks given as rows (block, first, second, part, doc_id, tokens): sets of part ``first`` against
    those of part ``second``."""

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        sets = [np.frombuffer(t, dtype=np.uint64) for t in rows["tokens"]]
        ids, part = rows["doc_id"].to_numpy(), rows["part"].to_numpy()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        if first == second:
            order, links = left, similar_links([sets[i] for i in left], None, percent)
        elif len(left) and len(right):
            order = np.concatenate([left, right])
            links = similar_links([sets[i] for i in left], [sets[i] for i in right], percent)
        else:
            order, links = left, []
        return pd.DataFrame({"a": [ids[order[i]] for i, _ in links], "b": [ids[order[j]] for _, j in links]}, dtype="int64")

    return blocks.groupBy("block", "first", "second").applyInPandas(solve, "a long, b long")


def shingle_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: the size of its shingle set (``n_shingles``) and the smallest ``doc_id`` that
    links of at least ``percent`` % Jaccard similarity reach from it (``component_id``)."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    order = spark.sparkContext.broadcast(_token_order(texts, width, SAMPLE_DOCUMENTS, FREQUENT_SHINGLES))
    signatures = saved(_signatures(texts, order, width, percent), "shingle_signatures")

    # Equal sets are one node from here on, named after their smallest document.
    same = signatures.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = signatures.select("doc_id", "n", "set_id").join(same, "set_id", "left")
    named = saved(named.select("doc_id", "n", F.coalesce("first_id", "doc_id").alias("first_id")), "shingle_sets")
    firsts = named.filter("doc_id = first_id AND n > 0").select(F.col("doc_id").alias("a")).distinct()

    blocks = linked_components(_candidate_links(signatures, percent)).withColumnRenamed("node", "a")
    members = saved(blocks.join(firsts, "a", "left_semi").select(F.col("a").alias("doc_id"), F.col("component").alias("block")), "shingle_blocks")
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    parts = F.ceil(F.col("sets") / PART_SETS).cast("int")
    placed = members.join(sizes, "block").select("doc_id", "block", parts.alias("parts"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in order.value.sets(batch.column(4), width)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in range(4)], pa.array(sets, pa.binary())], ["doc_id", "block", "parts", "part", "tokens"]
            )

    found = placed.join(texts.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"))
    found = found.select("doc_id", "block", "parts", "part", "text")
    sets = map_batches(found, tokenise, "doc_id long, block long, parts int, part int, tokens binary")
    # Part p meets every part: as the first of the pair with later ones, else as the second.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = sets.select("*", other.alias("other")).select(
        "block", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "doc_id", "tokens"
    )
    groups = linked_components(saved(_block_links(paired, percent), "shingle_links"))
    found = named.join(groups, F.col("first_id") == F.col("node"), "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` without those linked to a document of smaller ``doc_id``; rows
    without an id stay."""
    groups = saved(shingle_groups(docs, width, percent), "shingle_groups")
    gone = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(gone, F.col("row.doc_id") == F.col("gone_id"), "left_anti").select("row.*")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return shingle_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
