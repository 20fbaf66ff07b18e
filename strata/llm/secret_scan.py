"""Find credentials in texts by fixed patterns and by learned formats.

Three patterns find assigned values, access keys and long hexadecimal strings.  What they find is
labelled by kind, and from at most ``TRAINING_STRINGS`` strings of each kind, picked over all documents and none longer than ``TRAINING_CHARS``, one automaton per kind is inferred: the strings form a
prefix tree over character classes, and states whose continuations do not differ statistically are merged.
An automaton for ordinary long strings is inferred the same way.  Every other long string with letters and digits
in any text is then scored by all automata; where a credential format explains it better than ordinary
text does, and about as well as it explains known credentials, it is reported as kind ``format``.

Defined results: NULL text is empty; offsets count code points; matches of one kind never overlap; a learned span
never overlaps a pattern's.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import map_batches, saved

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "format")

#: Long strings that may be credentials of a learned format.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")
#: Strings per kind from which an automaton is inferred.
TRAINING_STRINGS = 400
#: Longest string to learn from.  Encoded files are longer than credentials and would fill the driver's memory; they are still scored.
TRAINING_CHARS = 256
#: Chance of taking two equal states for different ones.
MERGE_ALPHA = 0.01
END = "."

_CLASS = {**{c: "d" for c in "0123456789"}, **{c: "x" for c in "abcdef"}, **{c: "l" for c in "ghijklmnopqrstuvwxyz"}}
_CLASS |= {**{c: "X" for c in "ABCDEF"}, **{c: "U" for c in "GHIJKLMNOPQRSTUVWXYZ"}}


def shape(text: str) -> str:
    """Character classes of a string: digits, hexadecimal and other letters of either case; signs stand
    for themselves."""
    return "".join(_CLASS.get(c, c) for c in text)


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of every match of the three patterns that is long enough."""
    found = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Long strings with letters and digits that no pattern has found."""
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if value.isalpha() or value.isdigit() or not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
            continue
        if all(m.end() <= a or m.start() >= b for a, _, b, _ in taken):
            yield m.start(), m.end(), value


class Automaton:
    """Probabilistic automaton over string shapes, inferred by merging states of a prefix tree."""

    def __init__(self, strings: list[str], alpha: float = MERGE_ALPHA):
        self.count: dict[int, int] = defaultdict(int)
        self.moves: dict[int, dict[str, list[int]]] = defaultdict(dict)  # symbol -> [next state, uses]
        self.alpha = alpha
        states = 1
        for text in strings:
            at = 0
            for symbol in shape(text) + END:
                self.count[at] += 1
                step = self.moves[at].get(symbol)
                if step is None:
                    step = self.moves[at][symbol] = [states, 0]
                    states += 1
                step[1] += 1
                at = step[0]
        self._merge_states()
        scores = sorted(self.score(s) for s in strings)
        #: Known credentials score above this, but for one in a hundred.
        self.usual = scores[len(scores) // 100] if scores else math.inf

    def _alike(self, a: int, b: int) -> bool:
        """Whether the continuations of two states may come from one distribution."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.count[a], self.count[b]
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / self.alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in {*self.moves[a], *self.moves[b]}:
                x, y = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y and x[0] != y[0]:
                    pending.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the subtree at ``tree`` to the automaton from state ``into``."""
        pending = [(into, tree)]
        while pending:
            into, tree = pending.pop()
            self.count[into] += self.count.pop(tree, 0)
            for symbol, (after, uses) in self.moves.pop(tree, {}).items():
                step = self.moves[into].get(symbol)
                if step is None:
                    self.moves[into][symbol] = [after, uses]
                else:
                    step[1] += uses
                    pending.append((step[0], after))

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            done = set(settled)
            border = [(self.count[s[0]], state, symbol) for state in settled for symbol, s in self.moves[state].items() if s[0] not in done]
            if not border:
                return
            _, state, symbol = max(border)
            step = self.moves[state][symbol]
            twin = next((s for s in settled if self._alike(s, step[0])), None)
            if twin is None:
                settled.append(step[0])
            else:
                tree, step[0] = step[0], twin
                self._fold(twin, tree)

    def score(self, text: str) -> float:
        """Mean log likelihood of a symbol; steps never seen count as one in a thousand."""
        at, total, symbols = 0, 0.0, shape(text) + END
        for symbol in symbols:
            step = self.moves[at].get(symbol) if at is not None and at in self.moves else None
            if step is None:
                total, at = total - math.log(1000), 0
            else:
                total, at = total + math.log(step[1] / self.count[at]), step[0]
        return total / len(symbols)


def learn_formats(docs: DataFrame, strings: int = TRAINING_STRINGS) -> dict[str, Automaton]:
    """Automata by kind from the credentials that the patterns find in all documents, and one for other long
    strings (``ordinary``)."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text or "")
                found |= {(KINDS[kind], value) for _, kind, _, value in spans}
                found |= {("ordinary", value) for _, _, value in candidates(text or "", spans)}
            rows = sorted((kind, value) for kind, value in found if len(value) <= TRAINING_CHARS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in rows], pa.string()), pa.array([v for _, v in rows], pa.string())], ["kind", "value"]
            )

    labelled = saved(map_batches(docs.select("text"), label, "kind string, value string").distinct(), "credential_labels")
    formats = {}
    for kind in (*KINDS[:3], "ordinary"):
        sample = labelled.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(strings)
        values = [r["value"] for r in sample.collect()]
        if values:
            formats[kind] = Automaton(values)
    return formats


def scan(docs: DataFrame, formats: dict[str, Automaton]) -> DataFrame:
    """Per document: number of matches per pattern, digest of their spans, and all spans."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary = formats.get("ordinary")
        known = [a for kind, a in formats.items() if kind != "ordinary"]

        def credential(value: str) -> bool:
            plain = ordinary.score(value) if ordinary else -math.inf
            return any((s := a.score(value)) >= a.usual and s > plain for a in known)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                base = pattern_spans(text or "")
                more = [(a, 3, b, v) for a, b, v in candidates(text or "", base) if credential(v)]
                counts = [sum(kind == k for _, kind, _, _ in base) for k in range(3)]
                joined = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in spans) for spans in (base, sorted(base + more))]
                rows.append((doc_id, *counts, hashlib.sha256(joined[0].encode()).hexdigest(), joined[1]))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), search, schema)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return scan(docs, learn_formats(docs))
