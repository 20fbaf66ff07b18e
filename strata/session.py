"""Session helpers: run clock, shared storage folder, and a local session builder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class AsOf:
    """The run clock: one load timestamp per run and the calendar date it falls on (UTC)."""

    stamp: datetime
    day: date


def resolve_as_of(as_of: datetime | date | AsOf | None = None) -> AsOf:
    """Pin the run clock.

    ``None`` reads the wall clock once, so every table of a run carries the
    same stamp.  A ``date`` means midnight UTC of that day.
    """
    if isinstance(as_of, AsOf):
        return as_of
    if as_of is None:
        stamp = datetime.now(timezone.utc).replace(microsecond=0)
    elif isinstance(as_of, datetime):
        stamp = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    else:
        stamp = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)
    stamp = stamp.astimezone(timezone.utc)
    return AsOf(stamp=stamp, day=stamp.date())


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset (a
    local session) the SQL warehouse folder is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strata_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_id() -> str:
    """Identifier of one run, used to name the folders it writes."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/strata/{label}/{new_run_id()}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """Session for running the jobs on one machine, with settings that match the cluster's."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
