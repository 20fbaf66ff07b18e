"""Conversation repair against a plain search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, digest string, cost string"


def _plain_edits(symbols):
    """Cheapest edits by one pass that keeps the best edits per state."""
    best = {0: (0, "")}

    def offer(table, state, way):
        if state not in table or way < table[state]:
            table[state] = way

    def insert(table):
        for _ in range(3):
            for state, (cost, edits) in list(table.items()):
                offer(table, 3 if state == 2 else 2, (cost + 5, edits + "I"))

    for symbol in symbols:
        insert(best)
        new = {}
        for state, (cost, edits) in best.items():
            offer(new, state, (cost + 2, edits + "D"))
            if symbol:
                role, truncated = divmod(symbol - 1, 2)
                cost += 5 * truncated
                if role == repair.SYSTEM and state == 0:
                    offer(new, 1, (cost, edits + "K"))
                wanted, end = (repair.ASSISTANT, 3) if state == 2 else (repair.USER, 2)
                offer(new, end, (cost, edits + "K") if role == wanted else (cost + 1, edits + "R"))
        best = new
    insert(best)
    return min(best[s] for s in (0, 3) if s in best)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, repair.SYMBOLS - 1), max_size=30).map(bytes), max_size=12))
def test_edits_are_the_cheapest_and_least_in_letters(sequences):
    assert repair.cheapest_edits(sequences) == [_plain_edits(s) for s in sequences]


def test_long_conversation_is_compressed_and_repaired():
    sequence = bytes(np.random.default_rng(1).choice([3, 5, 5, 6, 0, 1], 20_000).astype(np.uint8)) + bytes([3, 5] * 5000)
    text, rules = repair.compress(np.frombuffer(sequence, np.uint8).astype(np.int64))
    assert len(text) < len(sequence) / 3 and rules
    assert repair.cheapest_edits([sequence]) == [_plain_edits(sequence)]


def _turns(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)


def test_faults_edits_and_repaired_texts(spark):
    turns = _turns(
        spark,
        [
            (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 3, "user", "So it is."), (2, 3, "user", "So it is."), (2, 4, "assistant", " \n"),
            (3, None, None, None), (3, None, "tool", "A result."), (3, 5, "assistant", "Then this."),
            (4, 1, "user", "It stops in the"), (None, 1, "user", "Lost."),
        ],
    )
    plans = repair.plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 5, "KRDD"),
        3: (0, 1, 0, 0, 2, 3, "DRK"),
        4: (0, 0, 0, 1, 0, 2, "D"),
    }
    report = {r.conv_id: r for r in repair.repair_report(turns, _turns(spark, [(k, 0, None, None) for k in (1, 2, 3, 4, 5)])).collect()}
    texts = {
        1: "system:Be brief.\nuser:Hi!\nassistant:Hello.", 2: "user:Why?\nassistant:So it is.", 3: "user:A result.\nassistant:Then this.", 4: "", 5: "",
    }
    assert {k: r.repaired_sha256 for k, r in report.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    assert report[5].cost == 0 and report[5].audit == ""


def test_missing_turns_are_inserted(spark):
    turns = _turns(spark, [(1, k, "assistant" if k % 2 else "user", f"Turn {k}.") for k in range(9)])
    assert repair.plan_repairs(turns).first().audit == "KKKKKKKKD"
    with_answer = turns.select("conv_id").distinct().selectExpr("conv_id", "'KKKKKKKKKI' AS audit")
    rows = [(r.role, r.text) for r in repair.apply_repairs(turns, with_answer).collect()]
    assert rows[-1] == ("assistant", "") and len(rows) == 10


def test_empty_table(spark):
    turns = _turns(spark, [])
    assert repair.plan_repairs(turns).collect() == []
    assert repair.repair_report(turns, turns).collect() == []
