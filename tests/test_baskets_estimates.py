"""Basket analysis against SQL, and the sketches against exact answers within their
stated error."""

from __future__ import annotations

import math

import pytest

from strata.plans import baskets, estimates
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_order_basket_sizes(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(baskets.order_basket_sizes(spark, source), duck_rows(baskets.ORDER_BASKET_SIZES_SQL, source))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_product_pairs_match_brute_force_self_join(spark, request, which):
    source = request.getfixturevalue(which)
    got = baskets.product_pairs_bought_together(spark, source, min_orders=25)
    assert_same_rows(got, duck_rows(baskets.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL, source))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_customers_within_five_percent(spark, request, which):
    source = request.getfixturevalue(which)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(estimates.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL, source)}
    got = {r["month"]: (r["lines"], r["customers_est"]) for r in estimates.approx_distinct_customers_by_month(spark, source).collect()}
    assert set(got) == set(exact)
    for month, (lines, est) in got.items():
        assert lines == exact[month][0]
        assert abs(est - exact[month][1]) <= 0.05 * exact[month][1]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_heavy_hitters_cover_every_product_over_one_percent(spark, request, which):
    source = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in duck_rows(estimates.EXACT_PRODUCT_SHARES_SQL, source)}
    got = {r["product_number"]: r["share_est"] for r in estimates.approx_heavy_hitter_products(spark, source).collect()}
    for product, share in exact.items():
        if share >= 0.01:
            assert product in got
    for product, est in got.items():
        assert exact[product] >= 0.005
        assert abs(est - exact[product]) <= 0.0025


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    from tests.conftest import AS_OF
    from strata.plans.gold import STAR_SQL

    got = estimates.approx_line_amount_quantiles(spark, sf001, AS_OF).collect()
    sql = STAR_SQL + """
    SELECT p.product_line, list_sort(list(f.total_amount)) FROM fact_sale f LEFT JOIN dim_product p USING (product_key)
    WHERE f.total_amount IS NOT NULL GROUP BY 1"""
    amounts = {r[0]: r[1] for r in duck_rows(sql, sf001)}
    assert {r["product_line"] for r in got} == set(amounts)
    for r in got:
        values = amounts[r["product_line"]]
        n = len(values)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n
