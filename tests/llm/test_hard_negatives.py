"""Hard negatives against a search over all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score string, slot string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 35, 70), (100, 64, 129), (40, 200, 33)])
def test_strassen_product_is_exact(shape):
    draw = np.random.default_rng(2)
    m, k, n = shape
    for top in (10, 2**20, 2**27):
        a, b = draw.integers(-top, top, (m, k)), draw.integers(-top, top, (k, n))
        assert (mining.multiply(a, b) == a @ b).all()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        mining.multiply(np.full((2, 2), 2**40), np.full((2, 2), 2**40))


def _expected(rows, is_anchor):
    known = [(i, l, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, l, v in rows if None not in (i, l, v) and None not in v and np.isfinite(v).all()]
    out = []
    for i, label, vector in known:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, l) for j, l, v in known)
        positives = [(-s, j) for s, j, l in scored if l == label and j != i][:5]
        for top, positive in positives:
            window = [(-s, j) for s, j, l in scored if l != label and 80 * top <= -100 * s <= 100 * top][:5]
            out += [(i, positive, k, j, top, s) for k, (s, j) in enumerate(window, 1)]
    return sorted(out)


def _mined(spark, rows):
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect())


def _rows():
    draw = np.random.default_rng(4)
    # Few distinct values make many ties; one label holds most rows.
    rows = [(i, int(max(0, draw.integers(-3, 4))), [float(x) / 4 for x in draw.integers(-1, 3, 6)]) for i in range(150)]
    return rows + [(200, None, [1.0] * 6), (205, 1, None), (210, 1, [None] * 6), (215, 1, [float("nan")] * 6), (220, 2, [float("inf")] * 6), (225, 3, [0.5, 0.5]), (None, 1, [1.0] * 6)]


def test_negatives_are_those_of_a_search_over_all_pairs(spark):
    rows = _rows()
    assert _mined(spark, rows) == _expected(rows, lambda i: i % 5 == 0)


def test_blocks_and_tiles_do_not_change_the_result(spark, monkeypatch):
    rows = _rows()[:60]
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 8)
    assert _mined(spark, rows) == _expected(rows, lambda i: i % 5 == 0)


def test_empty_table(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(5, 1, [1.0]), (6, 2, [1.0])]) == []
