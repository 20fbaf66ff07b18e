"""Benchmark overlap against a plain search for every window."""

from __future__ import annotations

import random
import re

from strata.llm.benchmark_overlap import mark_benchmark_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, at int, window string, items string"
ITEMS = "item_id long, text string, doc_id long"


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items):
    windows = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9)):
            if words:
                windows.setdefault(tuple(words[i : i + 10]), set()).add("" if item_id is None else str(item_id))
    out = []
    for doc_id, text in docs:
        words, hit, held = _words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    held |= windows[tuple(words[i : i + n])]
        out.append((doc_id, len(words), len(hit), sorted(held)))
    return sorted(out, key=repr)


def _found(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1, "x", "y") for d in docs], DOCS).repartition(3)
    items = spark.createDataFrame([(*i, 7) for i in items], ITEMS)
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in mark_benchmark_words(docs, items).collect()), key=repr)


def test_windows_are_found_as_by_plain_search(spark):
    # Made-up texts of few words, so that shingles of many windows meet in many places.
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices(["one", "Two", "drei,", "é", "É", "4"], k=n))
    items = [(k, text(draw.choice([1, 2, 3, 9, 10, 11, 30]) if k > 3 else 14)) for k in range(12)]
    docs = [(k, text(draw.choice([0, 1, 5, 40]))) for k in range(40)]
    docs += [(100 + k, f"{text(6)}\n{t}; {text(6)}") for k, (_, t) in enumerate(items)]
    items += [(3, items[3][1]), (50, items[3][1]), (None, text(12)), (60, None), (61, " .,!")]
    docs += [(200, None), (201, ""), (202, docs[45][1]), (203, items[3][1] * 300)]
    assert _found(spark, docs, items) == _expected(docs, items)


def test_documents_of_one_id_are_compared_on_their_own(spark):
    item = "a b c d e f g h i j k"
    docs = [(1, item), (1, f"x {item}"), (1, "a b c"), (1, item)]
    assert _found(spark, docs, [(9, item)]) == _expected(docs, [(9, item)])


def test_empty_tables_give_no_hits(spark):
    assert _found(spark, [], [(1, "a b")]) == []
    assert _found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]
