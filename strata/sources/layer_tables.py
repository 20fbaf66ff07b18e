"""Stored raw and cleaned tables with declared column types and text widths.

Spark checks every insert against the declaration: a value of another type or a text that is
too long fails the write and leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import MAX_TEXT, RAW, SILVER
from strata.session import run_folder
from strata.sources.catalog import column_list, declared_type, replace_relation
from strata.sources.tables import read_raw

LAYERS = {"bronze": RAW, "silver": SILVER}


def declare_layer_tables(spark: SparkSession, root: str) -> None:
    """Create the twelve empty tables under ``root``, in place of earlier ones of their names."""
    for layer, schemas in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table, schema in schemas.items():
            name = f"{layer}.{table}"
            replace_relation(spark, name, f"CREATE TABLE {name} ({column_list(schema)}) USING parquet LOCATION '{root}/{layer}/{table}'")


def count_misfits(raw: DataFrame) -> dict[str, int]:
    """Per column, the texts longer than the declared width without their trailing spaces."""
    too_long = [
        F.count(F.when(F.length(F.rtrim(f.name)) > MAX_TEXT, 1)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.lit(0).alias(f.name)
        for f in raw.schema.fields
    ]
    return raw.agg(*too_long).first().asDict()


def create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the raw and cleaned tables and list their columns, with the values of the
    source tables that would not fit."""
    declare_layer_tables(spark, run_folder(spark, "layer_tables"))
    rows = []
    for layer, schemas in LAYERS.items():
        for table, schema in schemas.items():
            misfits = count_misfits(read_raw(spark, source_dir, table)) if layer == "bronze" else {}
            rows += [(layer, table, k, f.name, declared_type(f), misfits.get(f.name)) for k, f in enumerate(schema.fields, 1)]
    return spark.createDataFrame(rows, "layer string, table_name string, position int, column_name string, data_type string, misfits long")
