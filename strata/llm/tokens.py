"""Token ids of whole text columns with a tokenizer file of the ``tokenizers`` library.

Many tokenizers drop white space and never merge across a change between letters, digits
and other characters.  For those, texts are cut at such places, each distinct piece is
encoded once per Python worker, and the ids are put together again; the result equals
encoding whole texts.  Every other tokenizer, and every text that contains one of the
tokenizer's added tokens, is encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

from strata.llm.arrays import IS_SPACE, LOWER, piece_hashes, text_runs

#: Pre-tokenizer pattern under which texts may be cut between character classes.
CLASS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CLASS_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

#: Longer runs repeat more pieces.
RUN_BYTES = 2 << 20

#: Distinct pieces a worker remembers before it starts afresh.
REMEMBERED_PIECES = 2_000_000

SPACE_BYTES = b" \t\n\x0b\x0c\r"
_LETTER, _DIGIT, _OTHER, _UNKNOWN = 1, 2, 3, 4
_CLASSES = np.full(256, _OTHER, dtype=np.uint8)
_CLASSES[65:91] = _CLASSES[97:123] = _LETTER
_CLASSES[48:58] = _DIGIT
_CLASSES[128:] = _UNKNOWN
_CLASSES[:32] = _CLASSES[127] = _UNKNOWN
_CLASSES[IS_SPACE] = 0


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of each byte.  U+00C0 to U+00FF (lead byte 0xC3) are letters, but for the two
    signs among them; all other characters outside ASCII stay unknown and are never cut."""
    classes = _CLASSES[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    classes[lead] = classes[lead + 1] = _LETTER
    return classes


class TextEncoder:
    """Encodes string columns; keeps what it has learned about pieces between batches."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        config = json.loads(self.tokenizer.to_str())
        self.added = [t["content"].encode() for t in config["added_tokens"]]
        kinds = [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_piece = (
            kinds == CLASS_NORMALIZERS
            and bool(steps)
            and steps[0].get("pattern") == {"Regex": CLASS_PATTERN}
            and steps[0].get("behavior") == "Removed"
        )
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: list[int], pieces: list[bytes]) -> None:
        model, found = self.tokenizer.model, []
        rest = [i for i, p in enumerate(pieces) if not (p.isascii() and p.isalpha())]
        encoded = dict(zip(rest, self._encode([pieces[i].decode() for i in rest])))
        for i, piece in enumerate(pieces):
            # Lower-case ASCII letters pass the normalizer and pre-tokenizer unchanged.
            found.append(encoded[i] if i in encoded else [t.id for t in model.tokenize(piece.decode())])
        self.index.update(zip(keys, range(len(self.index), len(self.index) + len(keys))))
        sizes = np.array([len(ids) for ids in found], dtype=np.int64)
        self.ids = np.concatenate([self.ids, np.array([x for ids in found for x in ids], dtype=np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def _run(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        data = LOWER[data]
        classes = _byte_classes(data)
        inside = classes > 0
        known = (classes > 0) & (classes < _UNKNOWN)
        cut = inside.copy()
        # A piece goes on where the class stays the same (digits are single), next to an
        # unknown character, and after an apostrophe, which may begin a contraction.
        same = (classes[1:] == classes[:-1]) & (classes[1:] != _DIGIT)
        cut[1:] &= ~(inside[:-1] & (same | ~known[1:] | ~known[:-1] | (data[:-1] == 0x27)))
        first = bounds[:-1][bounds[:-1] < bounds[1:]]
        cut[first] = inside[first]
        starts = np.flatnonzero(cut)
        if len(self.index) > REMEMBERED_PIECES:
            self._forget()
        unique, sample, which = np.unique(piece_hashes(data, inside, starts), return_index=True, return_inverse=True)
        keys = unique.tolist()
        entry = np.fromiter(map(self.index.get, keys, repeat(-1)), dtype=np.int64, count=len(keys))
        new = np.flatnonzero(entry < 0)
        if len(new):
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            # What follows a piece before the next one starts is white space or another text.
            stops = np.minimum(ends, bounds[np.searchsorted(bounds, starts, side="right")])
            spans = zip(starts[sample[new]].tolist(), stops[sample[new]].tolist())
            entry[new] = len(self.index) + np.arange(len(new))
            self._learn([keys[i] for i in new.tolist()], [raw[a:b].rstrip(SPACE_BYTES) for a, b in spans])
        entry = entry[which]
        sizes = self.starts[entry + 1] - self.starts[entry]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[entry] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        of_text = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
            yield ids[a:b]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of ``column`` in turn, without special tokens added."""
        for _, data, bounds in text_runs(column, RUN_BYTES):
            raw = data.tobytes()
            if self.by_piece and len(data) and not any(t in raw for t in self.added):
                yield from self._run(data, bounds)
            else:
                texts = [raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                for ids in self._encode(texts):
                    yield np.array(ids, dtype=np.uint32)


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
