"""Checks on the physical plans: no Python evaluation, no shuffle where a step is a
projection, filters and column pruning reaching the Parquet scan, and numbering
windows partitioned by bucket."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from strata.plans import gold, reports, silver
from strata.sources.tables import read_raw, read_raw_tables
from tests.conftest import AS_OF


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_projection_cleaners_do_not_shuffle(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    for name in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        plan = plan_of(silver.CLEANERS[name](raw[name], AS_OF))
        assert "Exchange" not in plan, name
        assert "EvalPython" not in plan, name


def test_customer_dedupe_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(silver.clean_customers(read_raw(spark, sf001, "crm_cust_info"), AS_OF))
    assert plan.count("WindowGroupLimit") >= 2


def test_star_has_no_python_and_small_lookups_are_broadcast(spark, sf001):
    star = gold.star_from_raw(spark, sf001, AS_OF)
    plan = plan_of(star.fact_sale)
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_report_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = reports.late_shipments_by_month(spark, sf001, AS_OF)
    plan = plan_of(df)
    assert "ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>" in plan
    top = plan_of(read_raw(spark, sf001, "crm_sales_details").filter(F.col("sls_cust_id") == 11000).select("sls_sales"))
    assert "PushedFilters: [IsNotNull(sls_cust_id), EqualTo(sls_cust_id,11000)]" in top


def test_numbering_window_is_partitioned_by_bucket(spark):
    from strata.operators.keys import assign_surrogate_key

    df = spark.range(3000).select(F.col("id"), (F.col("id") % 97).alias("v"))
    plan = plan_of(assign_surrogate_key(df, ["v"], "k", rows_per_bucket=100))
    window = [line for line in plan.splitlines() if line.startswith("Arguments:") and "sum(1)" in line and "windowspecdefinition" in line]
    assert window and all("_range" in line for line in window)
