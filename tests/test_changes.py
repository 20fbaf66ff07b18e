"""Customer changes between extracts, restated revenue, and tables with declared widths."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from strata.plans import changes, silver
from strata.schemas import RAW
from strata.sources import layer_tables
from strata.sources.tables import read_raw, table_path
from strata.sources.warehouse import Warehouse
from tests.conftest import normalized


def _latest(df):
    """Cleaned rows tied for the latest, by customer."""
    rows = defaultdict(set)
    for r in silver.clean_customer_rows(df).select("cst_id", *changes.CUSTOMER_COLUMNS).collect():
        rows[r["cst_id"]].add(tuple(r)[1:])
    best = {k: max(v[-1] or dt.date.min for v in found) for k, found in rows.items()}
    return {k: {v for v in found if (v[-1] or dt.date.min) == best[k]} for k, found in rows.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_extract_changes_match_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    old = _latest(spark.read.schema(RAW["crm_cust_info"]).parquet(table_path(source, "crm_cust_info_prior")))
    new = _latest(read_raw(spark, source, "crm_cust_info"))
    found = {r["cst_id"]: tuple(r)[1:] for r in changes.customer_extract_changes(spark, source).collect()}
    assert set(found) == {k for k in old.keys() | new.keys() if not old.get(k, set()) & new.get(k, set())}
    for k, (change, *row) in found.items():
        assert change == ("added" if k not in old else "removed" if k not in new else "changed")
        assert tuple(row) in new.get(k, old.get(k))


def test_an_extract_does_not_differ_from_itself(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "crm_cust_info")
    assert changes.extract_changes(raw, raw).count() == 0


def test_revenue_is_restated_after_the_close(spark):
    def line(order_day, amount, arrived):
        return ("SO1", "P", 1, order_day, None, None, amount, 1, amount, arrived)

    utc = dt.timezone.utc
    lines = spark.createDataFrame(
        [
            line(20240131, 10, dt.datetime(2024, 2, 3, 23, 59, tzinfo=utc)),
            line(20240102, 5, dt.datetime(2024, 2, 4, tzinfo=utc)),
            line(20240205, 7, dt.datetime(2024, 2, 6, tzinfo=utc)),
            line(0, 100, dt.datetime(2024, 2, 6, tzinfo=utc)),
            line(20240206, None, dt.datetime(2024, 5, 6, tzinfo=utc)),
        ],
        T.StructType([*RAW["crm_sales_details"].fields, T.StructField("arrived_at", T.TimestampType())]),
    )
    assert normalized(changes.restated_revenue(lines).collect()) == normalized(
        [(dt.date(2024, 1, 1), 10, 5, 15, 1), (dt.date(2024, 2, 1), 7, 0, 7, 1)]
    )


def test_declared_tables_refuse_what_does_not_fit(spark, odd_dir):
    for _ in range(2):
        report = layer_tables.create_layer_tables(spark, odd_dir)
        assert report.select("layer", "table_name").distinct().count() == 12
    spark.sql("INSERT INTO bronze.erp_loc_a101 VALUES ('AC-1', 'DE')")
    wide = spark.createDataFrame([("AC-2", "x" * 51)], "cid string, cntry string")
    with pytest.raises(PySparkException):
        wide.write.insertInto("bronze.erp_loc_a101")
    wrong = spark.createDataFrame([("AC-2", "today", "M")], "cid string, bdate string, gen string")
    with pytest.raises(PySparkException):
        wrong.write.insertInto("bronze.erp_cust_az12")
    assert [tuple(r) for r in spark.table("bronze.erp_loc_a101").collect()] == [("AC-1", "DE")]
    assert spark.table("bronze.erp_cust_az12").count() == 0


def test_misfits_are_counted_without_trailing_spaces(spark):
    texts = [("a" * 50 + "  ",), ("b" * 51,), (None,), (" " * 60,)]
    assert layer_tables.count_misfits(spark.createDataFrame(texts, "cid string")) == {"cid": 1}
