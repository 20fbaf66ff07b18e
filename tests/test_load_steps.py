"""What the loads must do besides returning rows: append, quarantine, count per delivered file, fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.graph import linked_components
from strata.operators.keys import global_rank
from strata.plans import  pipeline, quality
from strata.plans.silver import clean_customers, clean_sales
from strata.schemas import LANDING, RAW
from strata.sources.csv_files import read_csv_feed
from strata.sources.warehouse import Warehouse
from tests.conftest import AS_OF

AT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _landing(spark, files):
    """Made-up landing lines of the category feed: {file name: data lines}."""
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(["ID,CAT,SUBCAT,MAINTENANCE", *lines]):
            values = {"feed": "erp_px_cat_g1v2", "file_name": name, "arrived_at": AT, "line_no": i + 1, "line": line}
            rows.append(tuple(values[f.name] for f in LANDING.fields))
    return spark.createDataFrame(rows, LANDING)


@pytest.mark.parametrize("parts", [1, 4])
def test_bad_line_limit_counts_the_whole_csv_file(spark, tmp_path, parts):
    # Made-up lines: 20 of 100 have too few fields, so the file must load nothing however it is split.
    folder = tmp_path / "px_cat_g1v2.csv"
    folder.mkdir()
    lines = [f"K{i},x,y,Yes" if i % 5 else f"K{i}" for i in range(100)]
    for p in range(parts):
        (folder / f"part-{p}.csv").write_text("\n".join(["ID,CAT,SUBCAT,MAINTENANCE", *lines[p::parts]]) + "\n")
    assert read_csv_feed(spark, str(folder), "erp_px_cat_g1v2").count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert linked_components(chain).groupBy("component").count().collect() == [(0, 1001)]


def _sale(spark, date, quantity, price):
    return spark.createDataFrame([("SO1", "P", 1, date, date, date, 5, quantity, price)], RAW["crm_sales_details"])


def test_product_beyond_the_integer_range(spark):
    row = clean_sales(_sale(spark, 20240101, 100_000, 100_000), AS_OF).first()
    assert row["sls_sales"] is None and row["sls_price"] == 100_000


def test_strict_load_stops_on_an_impossible_date(spark, sf001):
    with pytest.raises(ValueError, match="20230229"):
        quality.check_sales_dates(_sale(spark, 20230229, 1, 5))
    raw = {"crm_sales_details": _sale(spark, 20230229, 1, 5)}
    wh = Warehouse.fresh(spark, "strict")
    with pytest.raises(ValueError):
        pipeline.load_silver_into(wh, raw, AS_OF, strict=True)
    assert not wh.has("silver", "crm_sales_details")


def test_rank_of_a_value_that_half_the_rows_hold(spark):
    df = spark.range(200).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("v"))
    got = {(r["v"], r["r"]) for r in global_rank(df, "v", "r", rows_per_bucket=10).collect()}
    values = sorted(r["v"] for r in df.collect())
    assert got == {(v, values.index(v) + 1) for v in values}


def _tables_with_long_name(spark, folder) -> str:
    """Made-up raw tables of one row each; the product's name is longer than the declared width."""
    day = dt.date(2024, 1, 1)
    rows = {name: [tuple({"string": "AB-CD-E", "date": day}.get(f.dataType.typeName(), 1) for f in RAW[name].fields)] for name in RAW}
    rows["crm_prd_info"] = [(1, "AB-CD-E", "n" * 51, 1, "M", day, None)]
    for name, values in rows.items():
        spark.createDataFrame(values, RAW[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], LANDING).write.parquet(f"{folder}/landing_lines.parquet")
    return str(folder)


def test_silver_load_keeps_long_texts(spark, tmp_path):
    source = _tables_with_long_name(spark, tmp_path)
    counts = {r["table_name"]: r["row_count"] for r in pipeline.load_silver(spark, source, AS_OF).collect()}
    assert counts == dict.fromkeys(RAW, 1)
    assert spark.table("silver.crm_prd_info").first()["prd_nm"] == "n" * 51


def test_silver_products_keep_long_names(spark, tmp_path):
    source = _tables_with_long_name(spark, tmp_path)
    assert [r["prd_nm"] for r in pipeline.silver_products(spark, source, AS_OF).collect()] == ["n" * 51]
