"""Pack tokenised documents into training sequences of a fixed length.

Each document is its token ids and an end token.  Only documents longer than a sequence are
cut.  The pieces are dealt to tasks at random and packed online by bounded-space best-fit:
a task keeps a fixed number of open sequences, found through a bit set keyed by free
space.  A piece goes where the least space is left over; when nothing fits and all are open,
the fullest one is closed.

Defined results: NULL and empty texts are a single end token; rows repeated with the same id
are packed each on their own; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import map_batches, saved
from strata.llm.tokens import text_encoder

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
OPEN_SEQUENCES = 64
#: Pieces that one task packs.  Each task leaves a few sequences part-filled at its end.
PIECES_PER_TASK = 200_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = False
) -> DataFrame:
    """Rows of ``PIECE_COLUMNS``, one per piece of at most ``capacity`` tokens; with ``with_ids``
    also the token ids themselves (``ids``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            rows: list[tuple] = []
            pieces: list[np.ndarray] = []
            for doc_id, ids in zip(doc_ids, encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        pieces.append(part.astype(np.int32))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array(pieces, type=pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_COLUMNS + (", ids array<int>" if with_ids else "")
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, schema)


class OpenSequences:
    """A fixed number of part-filled sequences.  Bit ``f`` of ``free`` is set while one with
    ``f`` free tokens is open."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free, self.open, self.begun = 0, 0, 0
        self.by_space: dict[int, list[int]] = {}

    def _take(self, space: int) -> int:
        at = self.by_space[space]
        if len(at) == 1:
            self.free ^= 1 << space
        self.open -= 1
        return at.pop()

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.capacity, self.begun
            self.begun += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (columns of ``PIECE_COLUMNS``)."""
    tasks = max(1, math.ceil(pieces.count() / per_task))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, most_open)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            task = np.array(batch.column("task").to_numpy(zero_copy_only=False), dtype=np.int64)
            found = np.array(placed, dtype=np.int64).reshape(-1, 2)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array((task << 40) + found[:, 0]), pa.array(found[:, 1])], [*names, "sequence_id", "offset"]
            )

    names = pieces.columns
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.withColumn("order", order).repartition(tasks, "order").withColumn("task", F.spark_partition_id())
    arrived = dealt.sortWithinPartitions("order", "doc_id", "piece").drop("order")
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return map_batches(arrived, place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its place and, with ``with_ids``, its tokens."""
    return pack_pieces(saved(token_pieces(docs, tokenizer, with_ids=with_ids), "token_pieces"))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
