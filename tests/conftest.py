"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB runner
for the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import pytest

from strata.schemas import RAW_TABLES

AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(ckpt))
        .config("spark.sql.warehouse.dir", str(warehouse))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck_rows(sql: str, source_dir: str, as_of: dt.datetime | None = AS_OF, extra_tables=("landing_lines",)) -> list[tuple]:
    """Run reference SQL in DuckDB over the tables of ``source_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*RAW_TABLES, *extra_tables):
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if as_of is not None:
        con.execute(f"SET VARIABLE as_of = TIMESTAMP '{as_of.replace(tzinfo=None).isoformat(sep=' ')}'")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """Order-insensitive comparison of a DataFrame with expected rows."""
    if columns is not None:
        assert spark_df.columns == list(columns), spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference:\n got {g}\n exp {e}"
