"""Reading the raw tables of a source folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import LANDING, RAW, RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of one table in a source folder: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (no inference)."""
    return spark.read.schema(RAW[name]).parquet(table_path(source_dir, name))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw tables of a source folder, by name."""
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing zone's CSV lines, one row per line of each delivered file."""
    return spark.read.schema(LANDING).parquet(table_path(source_dir, "landing_lines"))
