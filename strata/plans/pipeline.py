"""Load jobs: the refresh of each layer and the whole pipeline, with a run log.

Every job writes new table versions and commits them through the warehouse
manifest, so a failed step never leaves a half-replaced layer.  The run clock
``as_of`` is read once per run and stamps every cleaned table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import materialize
from strata.plans.gold import build_star, publish
from strata.plans.quality import check_sales_dates
from strata.plans.silver import CLEANERS, clean_all
from strata.schemas import RAW, RAW_TABLES, RUN_LOG, SILVER, STAR_RELATIONS
from strata.session import new_run_id, resolve_as_of
from strata.sources.csv_files import FEED_FILES, read_csv_lines, rejected_lines
from strata.sources.landing import MAX_BAD_LINES, accepted_rows, checked_lines, read_feed, typed_columns
from strata.sources.tables import read_landing, read_raw_tables
from strata.sources.warehouse import Staged, Warehouse

def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def silver_from(raw: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    return {name: _conform(df, SILVER[name]) for name, df in clean_all(raw, as_of).items()}


def load_silver_into(warehouse: Warehouse, raw: dict[str, DataFrame], as_of=None, strict: bool = False) -> DataFrame:
    """Replace the six cleaned tables from ``raw`` with one stamp, committed together,
    and report row counts of the committed tables.  On failure nothing is replaced.  A
    ``strict`` load fails on a sales date that is no calendar date; else it becomes NULL."""
    if strict:
        check_sales_dates(raw["crm_sales_details"])
    as_of = resolve_as_of(as_of)
    warehouse.replace("silver", silver_from(raw, as_of))
    warehouse.register_catalog(("silver",))
    return _row_counts(warehouse, "silver", RAW_TABLES, "table_name")


def _row_counts(warehouse: Warehouse, layer: str, names, label: str) -> DataFrame:
    parts = [warehouse.read(layer, n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias(label), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_silver(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Refresh the six cleaned tables from the raw tables of ``source_dir``."""
    warehouse = warehouse or Warehouse.fresh(spark, "load_silver")
    return load_silver_into(warehouse, read_raw_tables(spark, source_dir), as_of, strict)


def publish_gold_into(warehouse: Warehouse, silver: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Write the two dimensions and the fact and commit them as one set, so fact keys
    always refer to the dimension rows published with them; publish them as views."""
    star = build_star(silver, resolve_as_of(as_of))
    publish(warehouse, star.relations())
    return _row_counts(warehouse, "gold", STAR_RELATIONS, "relation")


def publish_gold(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the star built from the raw tables of ``source_dir`` and report row counts."""
    as_of = resolve_as_of(as_of)
    warehouse = warehouse or Warehouse.fresh(spark, "publish_gold")
    return publish_gold_into(warehouse, clean_all(read_raw_tables(spark, source_dir), as_of), as_of)


@dataclass
class RunLog:
    """One entry per layer and table: status, rows, start, end and any error."""

    entries: list[tuple] = field(default_factory=list)

    def add(self, layer, table, status, rows=None, started=None, ended=None, code=None, message=None):
        self.entries.append((layer, table, status, rows, started, ended, code, message))

    def status(self, layer: str, table: str) -> str | None:
        for e in self.entries:
            if e[0] == layer and e[1] == table:
                return e[2]
        return None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries, RUN_LOG)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _error_code(exc: Exception) -> str:
    if isinstance(exc, PySparkException):
        return exc.getCondition() or type(exc).__name__
    return type(exc).__name__


class PipelineFailed(RuntimeError):
    """Raised after the run log is written when any table of a run failed."""

    def __init__(self, message: str, log: DataFrame):
        super().__init__(message)
        self.log = log


def _step(log: RunLog, layer: str, table: str, work) -> bool:
    started = _now()
    try:
        rows = work()
    except Exception as exc:  # logged per table, then the run fails as a whole
        log.add(layer, table, "failed", None, started, _now(), _error_code(exc), str(exc))
        return False
    log.add(layer, table, "succeeded", rows, started, _now())
    return True


def run_full_refresh_into(warehouse: Warehouse, landing: DataFrame, as_of=None, raise_on_failure: bool = True) -> DataFrame:
    """Refresh every layer from landing lines; see :func:`refresh_layers`."""
    shared: list[DataFrame | None] = []
    checking = Lock()

    def feed_rows(name: str) -> DataFrame:
        # All feeds share one check of the landing lines.  If the lines of one feed break it,
        # each feed is read on its own, so only that feed fails.
        with checking:
            if not shared:
                try:
                    shared.append(materialize(checked_lines(landing)))
                except PySparkException:
                    shared.append(None)
        return read_feed(landing, name) if shared[0] is None else accepted_rows(shared[0], name).drop("arrived_at")

    return refresh_layers(warehouse, feed_rows, as_of, raise_on_failure)


def refresh_from_files(warehouse: Warehouse, folder: str, as_of=None, raise_on_failure: bool = True) -> DataFrame:
    """Refresh every layer from a folder of CSV feed files; see :func:`refresh_layers`.  The bad lines of
    each feed are kept in ``bronze.<table>_rejected``; a file with too many of them fails its table."""

    def feed_rows(name: str) -> DataFrame:
        checked = Observation()
        read = read_csv_lines(warehouse.spark, f"{folder.rstrip('/')}/{FEED_FILES[name]}", name)
        lines = materialize(read.observe(checked, F.count("reason").alias("bad")))
        bad = rejected_lines(lines, name)
        # Bad lines were counted while the lines were stored, so a clean file is not searched for them.
        warehouse.replace("bronze", {f"{name}_rejected": bad if checked.get["bad"] else bad.limit(0)})
        rejected = warehouse.read("bronze", f"{name}_rejected", bad.schema)
        worst = rejected.groupBy("file_name").count().agg(F.max("count")).first()[0] or 0
        if worst > MAX_BAD_LINES:
            raise ValueError(f"a file of {name} has {worst} bad lines, more than {MAX_BAD_LINES}")
        return lines.filter(F.col("reason").isNull()).select(*typed_columns(name), "file_name")

    return refresh_layers(warehouse, feed_rows, as_of, raise_on_failure)


def refresh_layers(
    warehouse: Warehouse, feed_rows: Callable[[str], DataFrame], as_of=None, raise_on_failure: bool = True, at_once: int = len(RAW_TABLES)
) -> DataFrame:
    """Raw tables from ``feed_rows``, raw to cleaned tables, then the star; one log row
    per layer and table.  Each raw and cleaned table is committed on its own, so a
    failed table keeps its previous version; tables depending on a failed one are
    skipped, and the run raises :class:`PipelineFailed` after writing its log.

    The tables do not depend on each other, so up to ``at_once`` of them load at the same time, each in a scheduler pool of its
    own name: small tables then need not wait for a large one (with ``spark.scheduler.mode=FAIR`` they share the cluster
    evenly)."""
    spark = warehouse.spark
    as_of = resolve_as_of(as_of)
    run_id = new_run_id()
    log = RunLog()

    def bronze(name: str) -> int:
        # Built inside the step: planning may already read data (hot-key sketches).
        path, rows = warehouse.write_counted("bronze", name, feed_rows(name), run_id)
        warehouse.commit("bronze", {name: path}, run_id)
        return rows

    def silver(name: str) -> int:
        raw = warehouse.read("bronze", name, schema=RAW[name])
        cleaned = _conform(CLEANERS[name](raw, as_of), SILVER[name])
        path, rows = warehouse.write_counted("silver", name, cleaned, run_id)
        warehouse.commit("silver", {name: path}, run_id)
        return rows

    def load(name: str) -> RunLog:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        own = RunLog()
        if _step(own, "bronze", name, lambda: bronze(name)):
            _step(own, "silver", name, lambda: silver(name))
        else:
            own.add("silver", name, "skipped")
        return own

    with ThreadPoolExecutor(at_once) as threads:
        loads = [threads.submit(inheritable_thread_target(spark)(load), name) for name in RAW_TABLES]
    entries = [entry for done in loads for entry in done.result().entries]
    log.entries = sorted(entries, key=lambda entry: entry[0])  # bronze before silver, tables in order

    if all(log.status("silver", t) == "succeeded" for t in RAW_TABLES):
        silver_tables = {t: warehouse.read("silver", t, schema=SILVER[t]) for t in RAW_TABLES}
        started = _now()
        try:
            star = build_star(silver_tables, as_of)
            written = {n: warehouse.write_counted("gold", n, df, run_id) for n, df in star.relations().items()}
            warehouse.commit_staged("gold", [*[Staged(n, w[0]) for n, w in written.items()], Staged("appended_files", None)], run_id)
            warehouse.publish_views("gold", list(STAR_RELATIONS))
            warehouse.register_catalog()
            for n in STAR_RELATIONS:
                log.add("gold", n, "succeeded", written[n][1], started, _now())
        except Exception as exc:  # the three relations are published together or not at all
            for n in STAR_RELATIONS:
                log.add("gold", n, "failed", None, started, _now(), _error_code(exc), str(exc))
    else:
        for n in STAR_RELATIONS:
            log.add("gold", n, "skipped")

    log_df = log.to_df(spark)
    warehouse.replace("logs", {"run_log": log_df}, run_id)
    out = warehouse.read("logs", "run_log")
    failed = [e for e in log.entries if e[2] == "failed"]
    if failed and raise_on_failure:
        raise PipelineFailed(f"{len(failed)} table(s) failed, first {failed[0][0]}.{failed[0][1]}: {failed[0][7]}", out)
    return out


def run_full_refresh(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """The whole refresh from the landing lines of ``source_dir``; returns per layer and
    table its status and row count (timings and errors stay in the stored log)."""
    warehouse = warehouse or Warehouse.fresh(spark, "full_refresh")
    log = run_full_refresh_into(warehouse, read_landing(spark, source_dir), as_of)
    return log.select("layer", "table_name", "status", "row_count")


def fact_by_year_partitions(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the fact into a folder partitioned by order year (NULL dates in their own
    partition), replacing any earlier version, and report each partition from what
    was written."""
    as_of = resolve_as_of(as_of)
    warehouse = warehouse or Warehouse.fresh(spark, "fact_by_year")
    star = build_star(clean_all(read_raw_tables(spark, source_dir), as_of), as_of)
    fact = star.fact_sale.withColumn("year", F.year("order_date").cast("int"))
    run_id = new_run_id()
    path = warehouse.write("gold", "fact_sale_by_year", fact, run_id, partition_by=["year"])
    warehouse.commit("gold", {"fact_sale_by_year": path}, run_id)
    back = warehouse.read("gold", "fact_sale_by_year")
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("total_amount").cast("long").alias("revenue")
    )


def _refresh_one_silver(spark: SparkSession, source_dir: str, table: str, as_of, warehouse: Warehouse | None) -> DataFrame:
    as_of = resolve_as_of(as_of)
    warehouse = warehouse or Warehouse.fresh(spark, f"silver_{table}")
    raw = read_raw_tables(spark, source_dir)[table]
    warehouse.replace("silver", {table: _conform(CLEANERS[table](raw, as_of), SILVER[table])})
    return warehouse.read("silver", table)


def silver_customers(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the cleaned CRM customer table (one latest row per id) and read it back."""
    return _refresh_one_silver(spark, source_dir, "crm_cust_info", as_of, warehouse)


def silver_products(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the cleaned CRM product-version table and read it back."""
    return _refresh_one_silver(spark, source_dir, "crm_prd_info", as_of, warehouse)


def silver_sales(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the cleaned CRM order-line table and read it back."""
    return _refresh_one_silver(spark, source_dir, "crm_sales_details", as_of, warehouse)


def silver_demographics(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the cleaned ERP demographics table and read it back."""
    return _refresh_one_silver(spark, source_dir, "erp_cust_az12", as_of, warehouse)


def silver_locations(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the cleaned ERP location table and read it back."""
    return _refresh_one_silver(spark, source_dir, "erp_loc_a101", as_of, warehouse)


def silver_categories(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the cleaned ERP category table and read it back."""
    return _refresh_one_silver(spark, source_dir, "erp_px_cat_g1v2", as_of, warehouse)
