"""Repair the structure of conversations with the cheapest edits, by dynamic programming over a shared grammar.

A sound conversation is empty, or alternates user and assistant from a user's turn to an assistant's, with at most one
system turn before them.  Each turn may be kept, given another role, or deleted, and empty turns may be inserted; the
costs stand below.  Blank turns and repeated ones must go.

What an edit may do depends only on a turn's role and fault, so a conversation is a sequence of a few symbols, and many
conversations are the same sequence.  Distinct sequences are compressed together: Re-Pair replaces the most frequent pair of
neighbours by a rule, again and again.  Each rule gets one matrix, from state to state of the target pattern, with the
least cost and the edits that reach it.  It is the min-plus product of the matrices of the rule's two halves, so what conversations
have in common is worked out once.  Edits are ropes: pairs of earlier ropes, written out only for whole conversations.

Turns are sorted by number (NULL first), then by role and text.  Texts never gather in memory: a task holds some
18 bytes a turn while it plans a conversation, and reads the texts one batch at a time when it applies the plan.

Defined results: NULL role or text counts as empty; a role that is neither system, user nor assistant can only be changed or
deleted; rows without a conversation id are left out; a repeated row is a duplicate turn.  Empty tables give no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import map_batches, saved
from strata.llm.words import SPACE_CHARS

CHANGE_ROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = np.zeros((4, 4), dtype=bool)
FOLLOWS[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

#: States of the target pattern: nothing yet, after the system turn, after a user's turn, after an assistant's.
STATES = START, LEAD, ASKED, ANSWERED = range(4)
GONE = 0
SYMBOLS = 9
#: Turns planned together, and so compressed by one grammar.
TURNS_AT_ONCE = 200_000
#: A pair becomes a rule while it shortens the sequences by this share at least.
LEAST_SAVING = 1 / 2000
#: Edits up to this length are written out; longer ones are pairs of ropes.
LEAF = 64

Rope = str | tuple
Matrix = list[tuple[int, Rope] | None]


def _joined(one: Rope, other: Rope) -> Rope:
    if isinstance(one, str) and isinstance(other, str) and len(one) + len(other) <= LEAF:
        return one + other
    return (one, other)


def _comes_first(one: Rope, other: Rope) -> bool:
    """Whether the text of ``one`` sorts before that of ``other``."""
    stacks: tuple[list[Rope], list[Rope]] = ([one], [other])
    rest = ["", ""]
    while True:
        if not rest[0] and not rest[1] and stacks[0] and stacks[1] and stacks[0][-1] is stacks[1][-1]:
            stacks[0].pop(), stacks[1].pop()
            continue
        for k, stack in enumerate(stacks):
            while not rest[k] and stack:
                top = stack.pop()
                if isinstance(top, str):
                    rest[k] = top
                else:
                    stack += (top[1], top[0])
        n = min(map(len, rest))
        a, b = rest[0][:n], rest[1][:n]
        if n == 0 or a != b:
            return (rest[0] < rest[1]) if n == 0 else a < b
        rest = [r[n:] for r in rest]


def written(rope: Rope) -> str:
    """The text of a rope."""
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(parts)


def after(one: Matrix, other: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through ``one`` and then ``other``, of equal ones the least in letters."""
    best: Matrix = [None] * 16
    for start in STATES:
        for middle in STATES:
            first = one[4 * start + middle]
            if first is None:
                continue
            for end in STATES:
                second = other[4 * middle + end]
                if second is None:
                    continue
                cost, old = first[0] + second[0], best[4 * start + end]
                if old is None or cost < old[0]:
                    best[4 * start + end] = cost, _joined(first[1], second[1])
                elif cost == old[0]:
                    edits = _joined(first[1], second[1])
                    if _comes_first(edits, old[1]):
                        best[4 * start + end] = cost, edits
    return best


def _insertions() -> Matrix:
    ways: Matrix = [None] * 16
    for state in STATES:
        ways[4 * state + state] = 0, ""
    for one, other in ((START, ASKED), (LEAD, ASKED), (ASKED, ANSWERED), (ANSWERED, ASKED)):
        ways[4 * one + other] = INSERT, "I"
    for one in (START, LEAD):
        ways[4 * one + ANSWERED] = 2 * INSERT, "II"
    return ways


INSERTIONS = _insertions()


def turn_matrix(symbol: int) -> Matrix:
    """Ways to insert turns and then edit one turn.  ``symbol`` is ``GONE`` or 1 + 2 * role + truncated."""
    ways: Matrix = [None] * 16
    for state in STATES:
        ways[4 * state + state] = DELETE, "D"
    if symbol != GONE:
        role, truncated = divmod(symbol - 1, 2)
        extra = KEEP_TRUNCATED * truncated
        if role == SYSTEM:
            ways[4 * START + LEAD] = extra, "K"
        for state in STATES:
            wanted, end = (ASSISTANT, ANSWERED) if state == ASKED else (USER, ASKED)
            ways[4 * state + end] = (extra, "K") if role == wanted else (extra + CHANGE_ROLE, "R")
    return after(INSERTIONS, ways)


def compress(text: np.ndarray, symbols: int = SYMBOLS) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: ``text`` with frequent pairs of neighbours replaced by rules, numbered from ``symbols`` on, and the two
    halves of each rule.  Negative entries separate sequences and are never part of a pair."""
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        pairs = (text[:-1] << 32) | text[1:]
        inside = (text[:-1] >= 0) & (text[1:] >= 0)
        values, counts = np.unique(pairs[inside], return_counts=True)
        if len(values) == 0 or counts.max() < max(2, LEAST_SAVING * len(text)):
            break
        pair = values[counts.argmax()]
        at = np.flatnonzero(inside & (pairs == pair))
        left, right = int(pair >> 32), int(pair & 0xFFFFFFFF)
        if left == right:  # of a run of equal symbols, every other pair
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
            at = at[place % 2 == 0]
        text[at] = symbols + len(rules)
        text = np.delete(text, at + 1)
        rules.append((left, right))
    return text, rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Least cost and edits of each sequence of symbols."""
    distinct = sorted(set(sequences))
    parts = [np.append(np.frombuffer(s, dtype=np.uint8).astype(np.int64), -1) for s in distinct]
    text, rules = compress(np.concatenate(parts)) if parts else (np.zeros(0, np.int64), [])
    matrices = [turn_matrix(symbol) for symbol in range(SYMBOLS)]
    for left, right in rules:
        matrices.append(after(matrices[left], matrices[right]))

    best: dict[bytes, tuple[int, str]] = {}
    ends = np.flatnonzero(text < 0)
    for sequence, first, end in zip(distinct, np.append(0, ends[:-1] + 1).tolist(), ends.tolist()):
        row = [matrices[s] for s in text[first:end].tolist()] + [INSERTIONS]
        while len(row) > 1:
            row = [after(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
        ways = [way for way in (row[0][4 * START + START], row[0][4 * START + ANSWERED]) if way]
        best[sequence] = min((cost, written(edits)) for cost, edits in ways)
    return [best[s] for s in sequences]


def _digest() -> Column:
    return F.unhex(F.md5(F.concat(F.col("role"), F.lit("\0"), F.col("text")).cast("binary")))


def _filled(turns: DataFrame) -> DataFrame:
    filled = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return filled.withColumn("digest", _digest())


def _faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, fault) as small numbers, in order, each conversation in one partition."""
    body = F.rtrim("text", F.lit(SPACE_CHARS))
    own = F.when(body == "", BLANK).when(F.right(body, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    narrow = _filled(turns).select("conv_id", "turn", "digest", role.cast("byte").alias("role"), own.cast("byte").alias("own"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    marked = narrow.repartition("conv_id").withColumn("seen", seen)
    fault = F.when((F.col("own") != BLANK) & (F.col("seen") > 1), F.lit(DUPLICATE).cast("byte")).otherwise(F.col("own"))
    return marked.sortWithinPartitions("conv_id", "turn", "digest", "seen").select("conv_id", "turn", "role", fault.alias("fault"))


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of whole conversations, about ``TURNS_AT_ONCE`` at a time."""
    held: list[pa.RecordBatch] = []
    least = TURNS_AT_ONCE
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table.column("conv_id").to_numpy()
        changes = np.flatnonzero(ids[1:] != ids[:-1])
        end = int(changes[-1]) + 1 if len(changes) else 0
        if end:
            yield table.slice(0, end)
        held = table.slice(end).to_batches()
        least = max(TURNS_AT_ONCE, 2 * (len(ids) - end))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours by
    role, and the ``cost`` and ``audit`` of the cheapest repair: K keeps a turn, R changes its role, D deletes it and I
    inserts one."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(b for b in batches if b.num_rows):
            ids, role, fault = (table.column(c).to_numpy() for c in ("conv_id", "role", "fault"))
            numbered = table.column("turn").is_valid().to_numpy()
            turn = table.column("turn").fill_null(0).to_numpy()
            starts = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
            follows = np.zeros(len(ids), dtype=bool)
            follows[1:] = True
            follows[starts] = False

            def total(marks: np.ndarray) -> np.ndarray:
                return np.add.reduceat(marks.astype(np.int64), starts)

            # Turns are in order, so each number is new where it differs from the one before.
            new = numbered.copy()
            new[1:] &= ~follows[1:] | ~numbered[:-1] | (turn[1:] != turn[:-1])
            least = np.minimum.reduceat(np.where(numbered, turn, np.iinfo(np.int64).max), starts)
            most = np.maximum.reduceat(np.where(numbered, turn, np.iinfo(np.int64).min), starts)
            any_number = total(numbered) > 0
            gaps = np.where(any_number, np.where(any_number, most, 0) - np.where(any_number, least, 0) + 1 - total(new), 0)
            illegal = follows.copy()
            illegal[1:] &= ~FOLLOWS[role[:-1], role[1:]]

            symbols = np.where(fault >= DUPLICATE, GONE, 1 + 2 * role + (fault == TRUNCATED)).astype(np.uint8).tobytes()
            ends = np.append(starts[1:], len(ids))
            repairs = cheapest_edits([symbols[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": ids[starts],
                    "gaps": gaps,
                    "blank": total(fault == BLANK),
                    "duplicate": total(fault == DUPLICATE),
                    "truncated": total(fault == TRUNCATED),
                    "illegal": total(illegal),
                    "cost": np.array([cost for cost, _ in repairs], dtype=np.int64),
                    "audit": [edits for _, edits in repairs],
                }
            )

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return map_batches(_faults(turns), plan, schema)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, role, text), in order within each partition, a conversation in one partition."""

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        """The plan of each conversation comes before its turns."""
        conversation, edits, wanted = None, iter(""), USER

        def inserted(edits: Iterator[str]) -> Iterator[str]:
            """Next edit of a turn; inserts come before it."""
            nonlocal wanted
            for edit in edits:
                if edit != "I":
                    yield edit
                    return
                waiting.append((conversation, ROLE_NAMES[wanted], ""))
                wanted = ASSISTANT if wanted == USER else USER

        waiting: list[tuple[int, str, str]] = []
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if role is None:
                    for _ in inserted(edits):
                        raise AssertionError("a plan has more edits than its conversation has turns")
                    yield from waiting
                    waiting.clear()
                    conversation, edits, wanted = conv_id, iter(text), USER
                    continue
                edit = next(inserted(edits))
                yield from waiting
                waiting.clear()
                if edit == "D":
                    continue
                if edit == "R":
                    role = ROLE_NAMES[wanted]
                yield conv_id, role, text
                if role[:1] != "s":
                    wanted = ASSISTANT if wanted == USER else USER
        for _ in inserted(edits):
            raise AssertionError("a plan has more edits than its conversation has turns")
        yield from waiting

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, str, str]] = []
        size = 0

        def batch() -> pa.RecordBatch:
            ids, roles, texts = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roles), pa.array(texts)], ["conv_id", "role", "text"])

        for row in edited(batches):
            rows.append(row)
            size += len(row[2]) + 100
            if size > 1 << 22:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    first = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = first.unionByName(_filled(turns)).withColumn("is_turn", F.col("role").isNotNull())
    return map_batches(both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "digest").select("conv_id", "role", "text"), apply, "conv_id long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of each conversation of :func:`apply_repairs`, its turns written as ``role:text`` lines."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "digest"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "digest"])

    return map_batches(repaired, digest, "conv_id long, digest string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation in ``conversations`` (conv_id), with the digest of its repaired turns.  One without turns has
    no faults and an empty repair."""
    plans = saved(plan_repairs(turns), "repair_plans")
    digests = conversation_digests(apply_repairs(turns, plans))
    listed = conversations.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return listed.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"),
    )
