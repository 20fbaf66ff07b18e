"""CSV feed files: an exact round trip of the raw tables, the line rule on made-up bad
lines, and the session catalog over the warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, pipeline
from strata.schemas import RAW, RAW_TABLES
from strata.sources import csv_files, layer_tables
from strata.sources.tables import read_raw_tables
from strata.sources.warehouse import Staged, Warehouse
from tests.conftest import assert_same_rows


def _blank_as_null(df):
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t.typeName() == "string" else F.col(c) for c, t in zip(df.columns, [f.dataType for f in df.schema.fields])])


def test_csv_round_trip_keeps_every_row(spark, odd_dir, tmp_path):
    raw = read_raw_tables(spark, odd_dir)
    # Text with a comma cannot travel in an unquoted CSV file; the odd tables hold none.
    for feed in RAW_TABLES:
        texts = [f.name for f in RAW[feed].fields if f.dataType.typeName() == "string"]
        assert raw[feed].filter(F.exists(F.array(*texts), lambda x: x.contains(","))).count() == 0
    csv_files.write_csv_delivery(raw, str(tmp_path / "delivery"))
    back = csv_files.read_csv_delivery(spark, str(tmp_path / "delivery"))
    for feed in RAW_TABLES:
        expected = _blank_as_null(raw[feed]).collect()
        assert_same_rows(back[feed].drop("file_name"), [tuple(r) for r in expected])


def test_csv_line_rule_on_made_up_lines(spark, tmp_path):
    path = tmp_path / "loc"
    path.mkdir()
    # Made-up location lines: a good one, an extra field, and text over 50 characters.
    lines = ["CID,CNTRY", "AC-1, de ", "AC-2,US,extra", "AC-3," + "x" * 51, "AC-4,"]
    (path / "part.csv").write_text("\r\n".join(lines) + "\r\n")
    got = csv_files.read_csv_lines(spark, str(path), "erp_loc_a101").select("_v1", "reason", "field").collect()
    assert sorted((r["_v1"], r["reason"], r["field"]) for r in got) == [
        ("AC-1", None, None),
        ("AC-2", "field_count", None),
        ("AC-3", "too_long", 2),
        ("AC-4", None, None),
    ]
    rows = csv_files.read_csv_feed(spark, str(path), "erp_loc_a101").select("cid", "cntry").collect()
    assert sorted(map(tuple, rows)) == [("AC-1", " de "), ("AC-4", None)]


def test_catalog_views_follow_commits(spark, sf001):
    wh = Warehouse.fresh(spark, "test_catalog")
    pipeline.load_silver(spark, sf001, warehouse=wh)
    names = wh.register_catalog()
    assert "silver.crm_sales_details" in names
    assert spark.table("silver.crm_sales_details").count() == wh.read("silver", "crm_sales_details").count()


def test_declared_tables_and_committed_tables_share_the_catalog(spark, odd_dir):
    layer_tables.create_layer_tables(spark, odd_dir)
    wh = Warehouse.fresh(spark, "test_catalog_order")
    pipeline.load_silver(spark, odd_dir, warehouse=wh)
    assert spark.table("silver.crm_cust_info").count() == wh.read("silver", "crm_cust_info").count()
    # The committed table keeps its declared widths: a longer text is refused.
    with pytest.raises(Exception, match="LENGTH_LIMITATION|length"):
        spark.sql("INSERT INTO silver.erp_px_cat_g1v2 SELECT repeat('x', 51), 'a', 'b', 'c', now()")
    layer_tables.create_layer_tables(spark, odd_dir)
    assert spark.table("silver.crm_cust_info").count() == 0


def test_star_is_readable_under_gold(spark, odd_dir):
    fact = gold.fact_sale(spark, odd_dir)
    assert spark.table("gold.fact_sale").count() == fact.count()
    for query, name in ((gold.dim_customer, "gold.dim_customer"), (gold.dim_product, "gold.dim_product")):
        assert spark.table(name).count() == query(spark, odd_dir).count()


def test_load_refuses_text_wider_than_declared(spark):
    wh = Warehouse.fresh(spark, "test_width")
    row = lambda text: spark.createDataFrame([(text, "a", "b", "Yes")], RAW["erp_px_cat_g1v2"])
    wh.replace("bronze", {"erp_px_cat_g1v2": row("x" * 50 + "  ")})
    assert wh.read("bronze", "erp_px_cat_g1v2").first()["id"] == "x" * 50
    with pytest.raises(Exception, match="wider than 50"):
        wh.replace("bronze", {"erp_px_cat_g1v2": row("x" * 51)})
    assert wh.read("bronze", "erp_px_cat_g1v2").first()["id"] == "x" * 50


def test_written_parts_are_named_without_reading_rows(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "test_part_names")
    numbers = spark.range(9).select(F.col("id").cast("int").alias("n"))
    part = F.concat(F.lit("p"), F.col("n") % 3)
    with monkeypatch.context() as patched:
        patched.setattr(type(numbers), "collect", lambda df: pytest.fail("rows were read"))
        staged = wh.stage_parts("gold", "numbers", numbers, part, "run-a")
        assert wh.stage_parts("gold", "numbers", numbers.filter("n < 0"), part, "run-b") == []
    assert [s.part for s in staged] == ["p0", "p1", "p2"]
    assert sorted(r.n for r in spark.read.parquet(staged[1].path).collect()) == [1, 4, 7]


def test_parts_are_replaced_appended_and_removed(spark):
    wh = Warehouse.fresh(spark, "test_named_parts")
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "n int")
    part = F.concat(F.lit("p"), F.col("n") % 3)
    wh.replace_by_parts("gold", "numbers", frame(*range(9)), part)
    old = wh.part_folders("gold", "numbers")
    run = "run-b"
    wh.commit_staged("gold", [*wh.stage_parts("gold", "numbers", frame(30), part, run), Staged("numbers", None, part="p1")], run)
    wh.commit_staged("gold", wh.stage_parts("gold", "numbers", frame(32), part, "run-c", op="append"), "run-c")
    for store in (wh, Warehouse(spark, wh.root)):
        assert sorted(r.n for r in store.read("gold", "numbers").collect()) == [2, 5, 8, 30, 32]
        assert store.part_folders("gold", "numbers")["p2"][0] == old["p2"][0]
        assert sorted(r.n for r in store.read_parts("gold", "numbers", ["p0", "p1"], frame().schema).collect()) == [30]


@pytest.mark.parametrize("bad_lines", [0, 2])
def test_refresh_goes_through_the_lines_of_a_file_for_bad_ones_at_most_once(spark, tmp_path, monkeypatch, bad_lines):
    # Made-up category files; the broken lines have a field too many.
    folder = tmp_path / csv_files.FEED_FILES["erp_px_cat_g1v2"]
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text("id,cat,subcat,maintenance\nA_B,Bikes,Road,Yes\nA_B,Bikes,Road,Yes\n,,,\n" + "A_B,Bikes,Road,Yes,x\n" * bad_lines)
    wh = Warehouse.fresh(spark, "test_refresh_passes")
    rows_read, materialize = spark.sparkContext.accumulator(0), pipeline.materialize

    def counted(df):
        lines = materialize(df)
        return spark.createDataFrame(lines.rdd.map(lambda row: rows_read.add(1) or row), lines.schema)

    monkeypatch.setattr(pipeline, "materialize", counted)
    monkeypatch.setattr(pipeline, "RAW_TABLES", ["erp_px_cat_g1v2"])
    log = pipeline.refresh_from_files(wh, str(tmp_path), raise_on_failure=False).collect()
    assert {(r["layer"], r["status"], r["row_count"]) for r in log if r["layer"] != "gold"} == {("bronze", "succeeded", 3), ("silver", "succeeded", 3)}
    assert wh.read("bronze", "erp_px_cat_g1v2_rejected").count() == bad_lines
    # The accepted lines take one pass, bad lines another.
    assert rows_read.value == (3 + bad_lines) * (2 if bad_lines else 1)
