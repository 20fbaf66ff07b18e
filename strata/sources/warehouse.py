"""Layered table storage on a shared file system: bronze, silver and gold tables as
Parquet folders, replaced all-or-nothing.

Each write of a table goes to a new folder named after the run.  Only after every
table of a step is written does the step *commit*: one small manifest file lists
the new folders.  Readers take, per table, the folder of the latest commit, so a
step that fails half-way leaves the previous tables in place, and tables
committed together (the star's dimensions and fact) are always read together.

A table may be stored in named parts, such as one per month.  Each part then has its own folders, and a job that changes a
few parts writes and commits only those; the files of all others stay as they are.

Text written to a raw table with a declared schema must fit the declared width, as an insert into the table of that
name in the catalog must.  Cleaned tables keep every row of their raw table, so they take its texts at any width.

A ``Warehouse`` object reads the manifest once and then adds its own commits to
that copy; call :meth:`refresh` to see commits made by other writers since.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from threading import Lock
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW, SILVER
from strata.session import new_run_id, run_folder
from strata.sources.catalog import column_list, fitting, replace_relation

#: Tables whose column types and text widths are declared.
DECLARED = {"bronze": RAW, "silver": SILVER}
PART = "stored_part"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("part", T.StringType()),
    ]
)


class Staged(NamedTuple):
    """A written folder that is not committed yet.  ``op`` is ``replace`` (the folder becomes the whole table or, with
    ``part``, that part of it), ``append`` or ``withdraw`` (readers no longer take a committed folder).  Without a ``path`` the
    table or part is removed."""

    table: str
    path: str | None
    op: str = "replace"
    part: str | None = None


class Warehouse:
    """Tables of the bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest_rows: list[tuple] | None = None
        # Two appends to one folder at the same time would remove each other's unfinished files.
        self._committing = Lock()

    def refresh(self) -> None:
        """Forget the manifest copy; the next read sees every writer's commits."""
        self._manifest_rows = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the cluster's shared folder."""
        return cls(spark, run_folder(spark, label))

    @property
    def manifest(self) -> str:
        return f"{self.root}/_manifest"

    def folder(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    def write(
        self, layer: str, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None, any_width: bool = False
    ) -> str:
        """Write one table version (not yet visible to readers)."""
        return self.write_counted(layer, table, df, run_id, partition_by, any_width)[0]

    def write_counted(
        self, layer: str, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None, any_width: bool = False
    ) -> tuple[str, int]:
        """Write one table version and return its folder and row count, counted while
        writing (an observation), so no second pass reads the rows back."""
        declared = DECLARED.get(layer, {}).get(table)
        if declared is not None:
            df = fitting(df, declared, any_width or layer == "silver")
        path = self.folder(layer, table, run_id)
        seen = Observation(f"rows_{layer}_{table}_{run_id}".replace("-", "_").replace("/", "_"))
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, int(seen.get["rows"])

    def commit(self, layer: str, paths: dict[str, str], run_id: str, op: str = "replace") -> None:
        """Make table versions visible, all in one manifest file.  ``op`` is
        ``replace`` (the folder becomes the whole table) or ``append`` (the folder is
        added to the table's current folders)."""
        self.commit_staged(layer, [Staged(t, p, op) for t, p in paths.items()], run_id)

    def commit_staged(self, layer: str, staged: Iterable[Staged], run_id: str) -> None:
        """Make written folders of several tables and parts visible, all in one manifest file."""
        now = datetime.now(timezone.utc)
        rows = [(layer, s.table, s.path, run_id, now, s.op, s.part) for s in staged]
        with self._committing:
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(self.manifest)
            if self._manifest_rows is not None:
                self._manifest_rows.extend(rows)

    def append(self, layer: str, table: str, df: DataFrame, run_id: str | None = None) -> str:
        """Add rows to a table as a new committed part; earlier parts are untouched."""
        run_id = run_id or new_run_id()
        path = self.write(layer, f"{table}/_parts", df, run_id)
        self.commit(layer, {table: path}, run_id, op="append")
        return path

    def replace(self, layer: str, tables: dict[str, DataFrame], run_id: str | None = None, any_width: bool = False) -> dict[str, str]:
        """Write all ``tables`` of a layer and then commit them together.  ``any_width`` takes rows of raw tables as they are, for
        sources that do not keep to the declared widths."""
        run_id = run_id or new_run_id()
        paths = {name: self.write(layer, name, df, run_id, any_width=any_width) for name, df in tables.items()}
        self.commit(layer, paths, run_id)
        return paths

    def stage_parts(self, layer: str, table: str, df: DataFrame, part: Column, run_id: str, op: str = "replace", regroup: bool = True) -> list[Staged]:
        """Write the rows of ``df`` to one folder for each value of ``part``, a text of letters, digits and dashes.

        Without ``regroup`` each task writes its own rows, which makes more and smaller files but does not shuffle them again."""
        declared = DECLARED.get(layer, {}).get(table)
        if declared is not None:
            df = fitting(df, declared, layer == "silver")
        path = self.folder(layer, table, run_id)
        rows = df.withColumn(PART, part)
        # Rebalancing puts few parts in each task, yet splits a large part over several.
        rows = rows.hint("rebalance", PART) if regroup else rows
        rows.write.mode("errorifexists").partitionBy(PART).parquet(path)
        # The files' folders name the parts, so no row is read back.
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        names = {file.rsplit(f"/{PART}=", 1)[1].split("/")[0] for file in files}
        return [Staged(table, f"{path}/{PART}={name}", op, name) for name in sorted(names)]

    def replace_by_parts(self, layer: str, table: str, df: DataFrame, part: Column) -> None:
        """Replace a table by one stored in parts."""
        run_id = new_run_id()
        self.commit_staged(layer, [Staged(table, None), *self.stage_parts(layer, table, df, part, run_id)], run_id)

    def _entries(self, layer: str) -> list[tuple]:
        with self._committing:
            if self._manifest_rows is None:
                try:
                    m = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest)
                    # The manifest holds one small row per commit.
                    self._manifest_rows = [tuple(r) for r in m.collect()]
                except AnalysisException:
                    self._manifest_rows = []
        return [r for r in self._manifest_rows if r[0] == layer]

    def _folders(self, layer: str) -> dict[str, dict[str | None, list[str]]]:
        """Committed folders by table and part; rows outside any part are under None."""
        out: dict[str, dict[str | None, list[str]]] = {}
        # Commit times read back are naive local times, local ones are aware: compare them as instants.  Within a
        # commit, a table is replaced before its new parts are added.
        entries = sorted(self._entries(layer), key=lambda e: (e[4].timestamp(), e[3], e[6] is not None))
        for _, table, path, _, _, op, part in entries:
            if op == "append":
                out.setdefault(table, {}).setdefault(part, []).append(path)
                continue
            if op == "withdraw":
                out[table][part] = [p for p in out[table][part] if p != path]
                continue
            if part is None:
                out[table] = {}
            out.setdefault(table, {}).pop(part, None)
            if path:
                out[table][part] = [path]
        return out

    def parts(self, layer: str) -> dict[str, list[str]]:
        """Committed folders of every table of a layer."""
        tables = {table: [p for paths in by_part.values() for p in paths] for table, by_part in self._folders(layer).items()}
        return {table: paths for table, paths in tables.items() if paths}

    def part_folders(self, layer: str, table: str) -> dict[str | None, list[str]]:
        """Committed folders of a table by part."""
        return self._folders(layer).get(table, {})

    def read_parts(self, layer: str, table: str, names: Iterable[str], schema: T.StructType) -> DataFrame:
        """The rows of some parts of a table; parts that do not exist have none."""
        folders = self.part_folders(layer, table)
        paths = [p for name in names for p in folders.get(name, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def current(self, layer: str) -> dict[str, str]:
        """Latest replacement folder of every table of a layer."""
        return {t: paths[0] for t, paths in self.parts(layer).items()}

    def has(self, layer: str, table: str) -> bool:
        return table in self.parts(layer)

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of a table (all of its current folders)."""
        paths = self.parts(layer).get(table)
        if not paths:
            raise KeyError(f"{layer}.{table} has never been committed in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def publish_views(self, layer: str, names: list[str] | None = None) -> None:
        """Register committed tables of a layer as session views named after them."""
        for name in self.parts(layer):
            if names is None or name in names:
                self.read(layer, name).createOrReplaceTempView(name)

    def register_catalog(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> list[str]:
        """Expose the committed tables as ``<layer>.<table>`` in the session catalog, in place of what had those names.  A table
        with a declared schema is registered with it, so that inserts are checked; others become views over their current
        folders.  Run it again after a commit to move the names to the new versions."""
        names = []
        for layer in layers:
            parts = self.parts(layer)
            if parts:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            for table, paths in parts.items():
                name, declared = f"{layer}.{table}", DECLARED.get(layer, {}).get(table)
                if declared is not None and len(paths) == 1 and self.read(layer, table).columns == declared.names:
                    replace_relation(self.spark, name, f"CREATE TABLE {name} ({column_list(declared)}) USING parquet LOCATION '{paths[0]}'")
                else:
                    body = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
                    replace_relation(self.spark, name, f"CREATE VIEW {name} AS {body}")
                names.append(name)
        return names
