"""How the text operators store intermediate tables and run Arrow functions on executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from strata.session import run_folder

LIBRARY_FOLDER = str(Path(__file__).resolve().parents[2])


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back.
    Later steps start from those files, so a lost executor costs no earlier work."""
    spark = df.sparkSession
    path = run_folder(spark, f"llm/{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this library on the search path of the Python workers.  On a
    cluster whose executors do not have that folder, install the library there or ship it
    with ``--py-files``."""
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if LIBRARY_FOLDER not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([LIBRARY_FOLDER, *filter(None, paths)])
    return df.mapInArrow(function, schema)
