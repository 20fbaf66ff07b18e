"""Purchase propensity held against what customers did later."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from strata.plans import propensity
from strata.plans.reports import customer_order_summary
from strata.sources.warehouse import Warehouse
from tests.conftest import AS_OF


def _ranked_above(score, buyer):
    """Chance that a random buyer outscores a random other customer, ties half."""
    ranks, n = pd.Series(score).rank().to_numpy(), buyer.sum()
    return (ranks[buyer].sum() - n * (n + 1) / 2) / (n * (len(buyer) - n))


def test_scores_rank_and_weigh_later_buyers(spark, sf001):
    wh = Warehouse.fresh(spark, "test_propensity")
    rows = propensity.purchase_propensity(spark, sf001, AS_OF, warehouse=wh).toPandas().set_index("cst_id")
    last = customer_order_summary(spark, sf001, AS_OF).toPandas().set_index("cst_id")
    cut = last.last_order.max() - dt.timedelta(days=90)
    assert set(rows.index) == set(last.index[last.first_order <= cut])
    buyer = (last.last_order.reindex(rows.index) > cut).to_numpy()
    assert _ranked_above(rows.score, buyer) >= _ranked_above(rows.orders, buyer) - 0.02
    assert abs(rows.score.mean() - buyer.mean()) <= 0.05
    assert wh.read("gold", "purchase_propensity").count() == len(last)


def _days(spark, rows):
    return spark.createDataFrame(rows, "cst_id long, day date, orders long")


def test_later_purchases_do_not_change_scores(spark):
    # Made-up purchases of 300 customers over two years.
    draw, start = np.random.default_rng(1), dt.date(2023, 1, 1)
    rows = [(int(c), start + dt.timedelta(days=int(d)), 1) for c in range(300) for d in draw.integers(0, 730, 1 + c % 9)]
    cut = start + dt.timedelta(days=640)
    score = lambda rows: {r.cst_id: round(r.score, 9) for r in propensity.scores_at(_days(spark, rows), cut).collect()}
    assert score(rows) == score([r for r in rows if r[1] <= cut])


def test_without_history_everyone_scores_alike(spark):
    day = dt.date(2024, 1, 1)
    found = propensity.scores_at(_days(spark, [(1, day, 1), (2, day, 2)]), day).orderBy("cst_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 0, 0.5), (2, 2, 0, 0.5)]
    assert propensity.scores_at(_days(spark, []), day).count() == 0


def test_orders_are_counted_once_over_several_days(spark):
    # Made-up lines: an order over two days, and a line without an order number.
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    lines = spark.createDataFrame([(1, "A", day[0]), (1, "A", day[1]), (1, "A", day[1]), (1, "B", day[1]), (1, None, day[0])], "cst_id long, sls_ord_num string, sls_order_dt date")
    found = propensity.purchase_days(lines).orderBy("day").select("day", F.col("orders")).collect()
    assert [tuple(r) for r in found] == [(day[0], 1), (day[1], 1)]
