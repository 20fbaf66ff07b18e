"""Operators against brute force on rows built here, including NULLs and ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.history import latest_per_key
from strata.operators.joins import frequent_values, lookup_join, skew_join
from strata.operators.keys import assign_surrogate_key, global_rank
from tests.conftest import assert_same_rows


def _rows(n=1500, seed=11):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        day = None if rnd.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        out.append((i, day, rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 9)))
    return out


def test_bucketed_key_equals_global_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, day date, tag string, v int")
    got = assign_surrogate_key(df, ["day", "v"], "k", rows_per_bucket=50)
    order = [F.col(c).asc_nulls_first() for c in ("day", "v", "id", "tag")]
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.select("id", "k").collect())) == sorted(map(tuple, want.select("id", "k").collect()))
    keys = [r["k"] for r in got.select("k").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_bucketed_key_with_offset_start(spark):
    df = spark.createDataFrame(_rows(200), "id long, day date, tag string, v int")
    got = assign_surrogate_key(df, ["id"], "k", start=1001, rows_per_bucket=20)
    assert sorted(r["k"] for r in got.collect()) == list(range(1001, 1201))


def test_bucketed_rank_equals_sql_rank(spark):
    df = spark.createDataFrame(_rows(), "id long, day date, tag string, v int")
    got = global_rank(df, "v", "r", descending=True, total="n", rows_per_bucket=40)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())).cast("long"))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(map(tuple, want.select("id", "r").collect()))
    assert {r["n"] for r in got.select("n").collect()} == {1500}


def test_latest_per_key_is_independent_of_partitioning(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, day date, tag string, v int").withColumn("g", F.col("v") % 3)
    a = latest_per_key(df.repartition(1), ["g"], "day").collect()
    b = latest_per_key(df.repartition(7, "tag"), ["g"], "day").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_salted_and_broadcast_lookups_equal_a_plain_left_join(spark):
    rnd = random.Random(5)
    # Made-up lines: key "hot" holds about a third of them, some keys are NULL.
    left = spark.createDataFrame(
        [(i, rnd.choice(["hot", "hot", "x", "y", None, "z"])) for i in range(3000)], "line long, key string"
    )
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("x", 3), ("q", 4)], "rkey string, val int")
    plain = left.join(right, left.key == right.rkey, "left").select("line", "val").collect()
    hot = frequent_values(left, {"k": F.col("key")}, support=0.2)["k"]
    assert "hot" in hot
    salted = skew_join(left, right, F.col("key"), F.col("rkey"), "left", hot_keys=hot, salts=16).select("line", "val").collect()
    broadcast = lookup_join(left, right, F.col("key"), F.col("rkey"), "left", right_rows=4).select("line", "val").collect()
    assert sorted(map(tuple, salted), key=repr) == sorted(map(tuple, plain), key=repr)
    assert sorted(map(tuple, broadcast), key=repr) == sorted(map(tuple, plain), key=repr)


def test_strict_date_parse_fails_on_impossible_dates(spark):
    import pytest

    from strata.operators.cleanse import parse_int_dates

    ok = spark.createDataFrame([(20240229,), (0,), (2024011,), (None,)], "d int")
    assert [r["d"] for r in parse_int_dates(ok, ["d"], strict=True).collect()] == [dt.date(2024, 2, 29), None, None, None]
    bad = spark.createDataFrame([(20230229,)], "d int")
    with pytest.raises(Exception, match="impossible"):
        parse_int_dates(bad, ["d"], strict=True).collect()
    assert parse_int_dates(bad, ["d"]).collect()[0]["d"] is None


@pytest.mark.parametrize("ranges", [1, 7])
def test_validity_ranges_cut_anywhere_equal_the_window(spark, ranges):
    # Made-up versions: one key has most rows, some have no key or start, and some rows repeat.
    start = dt.date(2024, 1, 1)
    rows = [("hot" if i % 3 else None if i % 2 else f"k{i % 5}", start + dt.timedelta(days=i * 7 % 90) if i % 11 else None, i % 40, None) for i in range(300)]
    versions = spark.createDataFrame(rows, "k string, start date, n int, stop date").repartition(5)
    plain = history.close_validity_ranges(versions, F.col("k"), "start", "stop")
    cut = history.close_validity_ranges(versions, F.col("k"), "start", "stop", ranges=ranges)
    assert_same_rows(cut, [tuple(r) for r in plain.collect()])
    assert cut.columns == versions.columns
