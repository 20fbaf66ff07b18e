"""Load jobs: committed tables, row counts, all-or-nothing replacement and failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, pipeline, silver
from strata.plans.pipeline import PipelineFailed, run_full_refresh_into
from strata.sources.tables import read_landing
from strata.sources.warehouse import Warehouse
from tests.conftest import AS_OF, assert_same_rows, duck_rows

COUNT_SQL = {
    "crm_cust_info": "SELECT count(*) FROM s_cust",
    "crm_prd_info": "SELECT count(*) FROM s_prd",
    "crm_sales_details": "SELECT count(*) FROM s_sales",
    "erp_cust_az12": "SELECT count(*) FROM s_demo",
    "erp_loc_a101": "SELECT count(*) FROM s_loc",
    "erp_px_cat_g1v2": "SELECT count(*) FROM s_cat",
}


def test_load_silver_counts_and_stamp(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test_silver")
    report = pipeline.load_silver(spark, odd_dir, AS_OF, warehouse=wh)
    expected = [(t, duck_rows(silver.CLEANED_TABLES_SQL + sql, odd_dir)[0][0]) for t, sql in COUNT_SQL.items()]
    assert_same_rows(report, expected)
    stamps = wh.read("silver", "crm_sales_details").select("dwh_create_date").distinct().collect()
    assert len(stamps) == 1


def test_publish_gold_counts(spark, sf001):
    report = pipeline.publish_gold(spark, sf001, AS_OF)
    expected = [
        (name, duck_rows(gold.STAR_SQL + f"SELECT count(*) FROM {name}", sf001)[0][0])
        for name in ("dim_customer", "dim_product", "fact_sale")
    ]
    assert_same_rows(report, expected)
    assert spark.table("fact_sale").count() == dict(expected)["fact_sale"]


def test_fact_by_year_partitions(spark, sf001):
    report = pipeline.fact_by_year_partitions(spark, sf001, AS_OF)
    sql = gold.STAR_SQL + "SELECT year(order_date)::INT, count(*)::BIGINT, sum(total_amount)::BIGINT FROM fact_sale GROUP BY 1"
    assert_same_rows(report, duck_rows(sql, sf001))


def test_failed_feed_keeps_old_table_and_skips_dependents(spark, sf001):
    wh = Warehouse.fresh(spark, "test_failure")
    landing = read_landing(spark, sf001)
    first = run_full_refresh_into(wh, landing, AS_OF)
    before = wh.current("bronze")["erp_loc_a101"]
    # A made-up fault: every line of one feed raises while it is parsed.
    broken = landing.withColumn(
        "line", F.when(F.col("feed") == "erp_loc_a101", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("line"))
    )
    with pytest.raises(PipelineFailed) as failure:
        run_full_refresh_into(wh, broken, AS_OF)
    status = {(r["layer"], r["table_name"]): r["status"] for r in failure.value.log.collect()}
    assert status[("bronze", "erp_loc_a101")] == "failed"
    assert status[("silver", "erp_loc_a101")] == "skipped"
    assert status[("gold", "fact_sale")] == "skipped"
    assert status[("bronze", "crm_sales_details")] == "succeeded"
    assert wh.current("bronze")["erp_loc_a101"] == before
    again = run_full_refresh_into(wh, landing, AS_OF)
    key = ["layer", "table_name", "status", "row_count"]
    assert sorted(map(tuple, again.select(key).collect())) == sorted(map(tuple, first.select(key).collect()))
