"""Drift between extracts and near misses of lookup keys, against SQL and against all pairs."""

from __future__ import annotations

import pytest

from strata.plans import drift, near_misses
from strata.schemas import RAW
from strata.sources.tables import read_raw
from tests.conftest import AS_OF, assert_same_rows, duck_rows

PRIOR = ("crm_cust_info_prior", "crm_prd_info_prior")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_drift_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(drift.extract_drift(spark, source), duck_rows(drift.EXTRACT_DRIFT_SQL, source, extra_tables=PRIOR))


def test_drift_of_an_extract_from_itself_and_from_a_shifted_one(spark, odd_dir):
    table = read_raw(spark, odd_dir, "crm_prd_info")
    found = {r["column_name"]: r for r in drift.compare_extracts({"t": (table, table.unionAll(table))}).collect()}
    assert {r["distance"] for r in found.values()} == {0.0}
    moved = {r["column_name"]: r["distance"] for r in drift.compare_extracts({"t": (table, table.selectExpr("prd_id + 1000000000 AS prd_id", "prd_key", "upper(prd_nm) AS prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"))}).collect()}
    assert moved["prd_id"] == 1.0 and moved["prd_nm"] > 0.5 and moved["prd_cost"] == 0.0
    empty = spark.createDataFrame([], RAW["crm_prd_info"])
    for pair in ((table, empty), (empty, empty)):
        rows = drift.compare_extracts({"t": pair}).collect()
        assert len(rows) == 7 and all(r["distance"] is None and r["nulls_now"] is None for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_near_misses_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(near_misses.lookup_key_near_misses(spark, source, AS_OF), duck_rows(near_misses.LOOKUP_KEY_NEAR_MISSES_SQL, source))


def test_one_edit_pairs_are_those_of_all_pairs(spark):
    # Made-up keys, with repeats of a letter and one beyond the basic plane.
    keys = ["", "A", "B", "AA", "AB", "BA", "AAB", "ABA", "ABAB", "BABA", "A\U0001d11eB", "\U0001d11eB", "ABCD", "ACBD"]

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    frame = lambda name: spark.createDataFrame([(k,) for k in keys], f"{name} string")
    found = sorted(map(tuple, near_misses.one_edit_pairs(frame("left_key"), frame("right_key")).collect()))
    assert found == sorted((a, b) for a in keys for b in keys if apart(a, b))
