"""Row history operators: latest row per key, validity ranges of versions, current versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import materialize


def _tiebreak(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """The remaining columns in schema order, ascending with NULLs first, so that ties
    are always broken the same way whatever the partitioning of the input."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in used]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep one whole row per key: the one with the greatest ``order_col``; a NULL value
    loses to any value.  Ties are broken by the other columns, so the winner does not
    depend on partitioning.

    The ``row_number() == 1`` filter next to the window lets Spark keep only the
    top row per key on the map side of the shuffle, so a key with many rows does
    not send them all to one task.
    """
    order = [F.col(order_col).desc_nulls_last(), *_tiebreak(df, [*keys, order_col])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_latest_rank", F.row_number().over(w)).filter(F.col("_latest_rank") == 1).drop("_latest_rank")


def validity_end(group_key: Column, start_col: str, tiebreak: Sequence[Column] = ()) -> Column:
    """End of a version's validity: the day before the next version of the same group
    starts (versions ordered by start, NULL first); NULL for the last version or when the
    next start is NULL."""
    w = Window.partitionBy(group_key).orderBy(F.col(start_col).asc_nulls_first(), *tiebreak)
    return F.date_sub(F.lead(F.col(start_col)).over(w), 1)


def close_validity_ranges(df: DataFrame, group_key: Column, start_col: str, end_col: str, ranges: int | None = None) -> DataFrame:
    """Replace ``end_col`` by the end derived from the next version's start.

    A window holds each group in one task.  With ``ranges``, rows are cut into that many ranges of their order instead, wherever
    a group begins or ends, and each range learns the first row of the next one.  So a group with a large share of
    all rows, or the rows without a key, are spread over many tasks, and the result is the same."""
    tiebreak = _tiebreak(df, [start_col])
    if ranges is None:
        return df.withColumn(end_col, validity_end(group_key, start_col, tiebreak))
    order = [F.col("_group").asc_nulls_first(), F.col(start_col).asc_nulls_first(), *tiebreak]
    # Written once, so that the ranges stay as they are for their first rows and for their own.
    cut = materialize(df.withColumn("_group", group_key).repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(*order)
    place = F.struct(*[F.struct(F.col(c).isNotNull(), c) for c in ("_group", start_col, *[c for c in df.columns if c != start_col])])
    firsts = cut.groupBy("_range").agg(F.min(F.struct(place.alias("place"), F.col("_group").alias("group"), F.col(start_col).alias("start"))).alias("row"))
    # One row per range.
    after = Window.orderBy("_range")
    borders = firsts.select(F.col("_range").alias("_r"), F.lead("row.group").over(after).alias("_group_after"), F.lead("row.start").over(after).alias("_start_after"))
    following = F.lead(F.struct(F.col("_group").alias("group"), F.col(start_col).alias("start"))).over(within)
    rows = cut.withColumn("_next", following).join(F.broadcast(borders), F.col("_range") == F.col("_r"))
    next_group = F.when(F.col("_next").isNull(), F.col("_group_after")).otherwise(F.col("_next.group"))
    next_start = F.when(F.col("_next").isNull(), F.col("_start_after")).otherwise(F.col("_next.start"))
    # Beyond the last row there is no start, whatever its group.
    end = F.when(next_group.eqNullSafe(F.col("_group")), F.date_sub(next_start, 1))
    return rows.withColumn("_end", end).select(*[F.col("_end").alias(c) if c == end_col else F.col(c) for c in df.columns])


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Versions that are still open (no end date)."""
    return df.filter(F.col(end_col).isNull())
