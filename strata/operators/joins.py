"""Lookup joins that survive hot keys.

A star's lookups are left joins of a large table to a smaller one.  When one
key holds a large share of the large side (a house account, a best-selling
product) a plain shuffle join sends all its rows to one task.  Hot keys are
found with a one-pass frequent-items sketch; their rows on the large side are
spread over ``salts`` sub-keys by a hash of the row, and the matching rows of
the small side are copied once per sub-key.  Cold keys join as usual.  Spark's
adaptive execution still turns the join into a broadcast when the small side
turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_salts(df: DataFrame) -> int:
    """Sub-keys per hot key: one per shuffle partition, so a hot key can use them all."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def default_support(df: DataFrame) -> float:
    """A key is hot when it holds more than about half a shuffle partition's share of rows."""
    return min(0.5, max(1e-4, 1.0 / (2 * default_salts(df))))


def frequent_values(df: DataFrame, keys: dict[str, Column], support: float | None = None) -> dict[str, list]:
    """Values held by at least ``support`` of the rows, per named key expression, found
    in one pass with Spark's frequent-items sketch.  The lists may hold a few values
    slightly below the support, never miss one above it, and have at most about
    ``1 / support`` entries each."""
    if not keys:
        return {}
    support = default_support(df) if support is None else support
    names = list(keys)
    row = df.select(*[keys[n].alias(n) for n in names]).freqItems(names, support).first()
    return {n: [v for v in (row[i] or []) if v is not None] for i, n in enumerate(names)}


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "left",
    *,
    hot_keys: Sequence | None = None,
    salts: int | None = None,
    extra: Column | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``left_key == right_key`` (NULL never matches),
    salting ``hot_keys``.  ``how`` is any join type that keeps at most the left side's
    columns and rows of the right side: left, inner, left_semi or left_anti.  Column
    names of the two sides must not clash.  ``extra`` adds a further join condition,
    such as a date range.  Hot rows are spread by a hash of the ``spread_by`` columns, by default all; naming a few
    lets the scan leave out the rest."""
    salts = default_salts(left) if salts is None else salts
    hot = list(hot_keys or [])
    spread_by = list(spread_by or left.columns)
    left = left.withColumn("_jk", left_key)
    right = right.withColumn("_rjk", right_key)
    # Rows whose key is hot, or NULL (it never matches, but all NULLs would hash to one
    # task), are spread over sub-keys by a hash of the row: repeatable on retry.
    spread_it = F.col("_jk").isNull()
    if hot:
        spread_it = spread_it | F.col("_jk").isin(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")
    left = left.withColumn("_js", F.when(spread_it, spread).otherwise(F.lit(0)))
    if hot:
        copies = F.when(F.col("_rjk").isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        right = right.withColumn("_rjs", F.explode(copies))
    else:
        right = right.withColumn("_rjs", F.lit(0))
    cond = (F.col("_jk") == F.col("_rjk")) & (F.col("_js") == F.col("_rjs"))
    if extra is not None:
        cond = cond & extra
    joined = left.join(right, cond, how)
    return joined.drop(*[h for h in ("_jk", "_js", "_rjk", "_rjs") if h in joined.columns])


# Lookup sides with at most this many rows are broadcast.  Star lookups carry a key and
# one or two narrow columns, so this bounds a broadcast to tens of megabytes.
BROADCAST_ROWS = 1_000_000


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "left",
    *,
    right_rows: int | None = None,
    hot_keys: Sequence | None = None,
    max_broadcast_rows: int = BROADCAST_ROWS,
    extra: Column | None = None,
    require_unique: bool = False,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a large table to a lookup table.  When the lookup side's row count is known
    and at most ``max_broadcast_rows`` it is broadcast, so the large side is never
    shuffled (hot and NULL keys cost nothing); otherwise the salted shuffle join of
    :func:`skew_join` is used, with ``hot_keys`` found by the caller or here.  With
    ``require_unique`` the join first checks that no lookup key repeats (a repeated key
    multiplies rows) and raises ``ValueError`` naming one that does."""
    if require_unique:
        check_unique_keys(right, right_key)
    if right_rows is not None and right_rows <= max_broadcast_rows:
        keyed_left = left.withColumn("_jk", left_key)
        keyed_right = right.withColumn("_rjk", right_key)
        cond = F.col("_jk") == F.col("_rjk")
        if extra is not None:
            cond = cond & extra
        joined = keyed_left.join(F.broadcast(keyed_right), cond, how)
        return joined.drop(*[h for h in ("_jk", "_rjk") if h in joined.columns])
    if hot_keys is None:
        hot_keys = frequent_values(left, {"k": left_key})["k"]
    return skew_join(left, right, left_key, right_key, how, hot_keys=hot_keys, extra=extra, spread_by=spread_by)


def check_unique_keys(df: DataFrame, key: Column) -> None:
    """Raise ``ValueError`` if a non-NULL ``key`` value occurs on more than one row."""
    repeated = df.select(key.alias("_uk")).filter(F.col("_uk").isNotNull()).groupBy("_uk").count().filter("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"lookup key {repeated[0]['_uk']!r} occurs on {repeated[0]['count']} rows")
