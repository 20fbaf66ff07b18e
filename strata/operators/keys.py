"""Gap-free surrogate keys and global ranks computed without sending a whole table to one task.

``row_number()`` over a window with no partition puts every row on a single task.  Here
rows are range-partitioned by their full sort key, each range is numbered on its own, and
each range's offset is the row count of all earlier ranges.  The result equals the
global row number wherever the ranges are cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import BROADCAST_ROWS
from strata.session import shared_dir

ROWS_PER_BUCKET = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's checkpoint folder and read it from there,
    cutting its lineage (a lost executor then re-reads files, not joins)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int = ROWS_PER_BUCKET) -> DataFrame:
    """Send the rows that agree on ``keys`` to one task, about ``rows_per_task`` of all ``rows`` to each.

    Grouping by many distinct keys then needs memory for one such share, however large the table and its files are."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
    return df.repartition(tasks, *keys)


def running_total(
    df: DataFrame, order: Sequence[Column], amount: Column, name: str, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET, as_type: str = "long"
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all ``rows`` up to and including each one, in ``order``."""
    buckets = max(1, math.ceil(rows / rows_per_bucket))
    if buckets == 1:
        staged = df.withColumn("_range", F.lit(0))
    else:
        # Written once, so that the ranges stay as they are for the counts and the numbering.
        staged = materialize(df.repartitionByRange(buckets, *order).withColumn("_range", F.spark_partition_id()))
    # One row per range, each of which stands for ``rows_per_bucket`` rows.
    sizes = staged.groupBy("_range").agg(F.sum(amount).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = (F.col("_offset") + F.sum(amount).over(within)).cast(as_type)
    return staged.join(F.broadcast(offsets), "_range").withColumn(name, total).drop("_range", "_offset")


def assign_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    start: int = 1,
    rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... without gaps in ``order_by`` order
    (ascending, NULL first).  Rows equal in ``order_by`` are ordered by the remaining
    columns, so the numbering is repeatable.  The key is a ``long`` column ``name``.

    Unless the caller passes the row count of an already materialised ``df``, the
    input is checkpointed once to the shared checkpoint folder.
    """
    if rows is None:
        df = materialize(df)
        rows = df.count()
    order = [F.col(c).asc_nulls_first() for c in [*order_by, *[c for c in df.columns if c not in order_by]]]
    numbered = running_total(df, order, F.lit(1), name, rows, rows_per_bucket)
    return numbered.withColumn(name, F.col(name) + F.lit(start - 1).cast("long"))


def global_rank(
    df: DataFrame,
    value: str,
    name: str,
    *,
    descending: bool = False,
    total: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """SQL ``rank()`` of ``value`` over the whole table (1 plus the number of rows with a
    strictly smaller value, or larger when ``descending``).  NULL ranks first.  With
    ``total``, the table's row count is added as that column.

    Rows are counted per distinct value, the counts are summed up in order, and each row
    looks its value up, so a value held by most rows costs no more than any other."""
    counts = materialize(df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")))
    known = counts.agg(F.count(F.lit(1)).alias("values"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).first()
    order = F.col("_value").desc_nulls_first() if descending else F.col("_value").asc_nulls_first()
    summed = running_total(counts, [order], F.col("_rows"), "_upto", known["values"], rows_per_bucket)
    ranks = summed.select("_value", (F.col("_upto") - F.col("_rows") + 1).cast("long").alias(name))
    if known["values"] <= BROADCAST_ROWS:
        ranks = F.broadcast(ranks)
    ranked = df.join(ranks, F.col(value).eqNullSafe(F.col("_value")), "left").drop("_value")
    return ranked.withColumn(total, F.lit(known["rows"]).cast("long")) if total else ranked
