"""Plans that keep the rows and memory of a single task small."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from strata.operators.joins import BROADCAST_ROWS
from strata.operators.keys import spread
from strata.plans import quality
from strata.plans.baskets import order_basket_sizes
from strata.plans.gold import Star, revenue_by_country_category_of, star_from_raw
from strata.plans.reports import monthly_sales_summary_of
from strata.schemas import GOLD
from strata.session import resolve_as_of
from strata.sources.csv_files import read_csv_feed
from strata.sources.landing import read_feed_with_arrival
from strata.sources.tables import read_landing


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_lines_of_a_csv_file_do_not_meet_in_one_task(spark, tmp_path):
    (tmp_path / "px.csv").write_text("ID,CAT,SUBCAT,MAINTENANCE\nA,x,y,Yes\n")
    assert any("Join LeftSemi" in line and "strategy=broadcast" in line for line in plan_lines(read_csv_feed(spark, str(tmp_path), "erp_px_cat_g1v2")))


def test_profile_does_not_repeat_whole_rows(spark, odd_dir):
    assert not any("Expand" in line for line in plan_lines(quality.dq_column_profile(spark, odd_dir)))


def test_delivered_lines_are_split_once(spark, sf001):
    lines = read_feed_with_arrival(read_landing(spark, sf001), "crm_sales_details")
    assert not any("split(" in line for line in plan_lines(lines))


def test_tasks_grow_in_number_with_the_rows(spark):
    assert spread(spark.range(100), ["id"], 100, rows_per_task=5).rdd.getNumPartitions() == 20


def test_order_lines_are_spread_before_they_are_grouped(spark, sf001):
    assert any("RepartitionByExpression" in line for line in plan_lines(order_basket_sizes(spark, sf001)))


def test_lines_are_summed_per_customer_before_a_large_customer_table_is_joined(spark, sf001):
    star = star_from_raw(spark, sf001)
    few, many = (revenue_by_country_category_of(x) for x in (star, replace(star, dim_customer_rows=BROADCAST_ROWS + 1)))
    sums = [sum("Aggregate [" in line for line in plan_lines(df)) for df in (few, many)]
    assert sums[1] == sums[0] + 1
    assert sorted(many.collect(), key=str) == sorted(few.collect(), key=str)


def test_sales_lines_are_spread_before_orders_and_customers_are_counted(spark):
    day, later = dt.date(2024, 5, 3), dt.date(2024, 6, 1)
    rows = [
        ("A", 1, 7, day, None, None, 10, 1, 10),
        ("A", 2, 7, day, None, None, None, 2, None),
        ("B", 1, None, day, None, None, 5, None, 5),
        (None, 1, 8, day, None, None, 5, 1, 5),
        ("A", 1, 7, later, None, None, None, 1, None),
        ("C", 1, 9, None, None, None, 1, 1, 1),
    ]
    fact = spark.createDataFrame(rows, GOLD["fact_sale"])
    summary = monthly_sales_summary_of(Star(resolve_as_of(None), {"crm_sales_details": fact}, None, None, fact))
    assert any("RepartitionByExpression [order_number" in line for line in plan_lines(summary))
    assert sorted(map(tuple, summary.collect())) == [(dt.date(2024, 5, 1), 20, 4, 4, 2, 2), (dt.date(2024, 6, 1), None, 1, 1, 1, 1)]
