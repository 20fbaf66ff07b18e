"""NumPy views of text columns, for operators that work on whole Arrow batches.

Texts of a batch are handled as one run of UTF-8 bytes with start and end offsets, so
per-byte work is vectorised.  NULL texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes, which keeps the arrays in cache;
#: a longer text is a run of its own.
RUN_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order.  Sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs: (index of the first text, bytes, bounds), where text
    ``i`` of the run is ``bytes[bounds[i]:bounds[i + 1]]``."""
    values = pa.array(column).cast(pa.large_string()).fill_null("")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return
    bounds = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(bounds, bounds[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(values))
        yield first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def piece_hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of each piece: the bytes where ``inside`` holds, from one of ``starts`` to
    before the next.  Equal pieces get equal hashes wherever they stand."""
    global _powers
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    data, inside, starts = data[starts[0] :], inside[starts[0] :], starts - starts[0]
    offsets = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int((offsets * inside).max()) + 1
    if len(_powers) < longest:
        _powers = np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(2 * longest, _BASE)]))
    terms = np.where(inside, _BYTE_KEYS[data] * _powers[np.minimum(offsets, longest - 1)], np.uint64(0))
    return mix64(np.add.reduceat(terms, starts))


def word_starts(space: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start of every word; words end at white space and at the end of their text."""
    begins = ~space
    begins[1:] &= space[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = ~space[edges]
    return np.flatnonzero(begins)
