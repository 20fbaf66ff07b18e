"""The landing zone: CSV lines of delivered files, checked and typed by Spark.

A *delivery* is the set of lines sharing ``file_name`` and ``arrived_at``; only
the earliest delivery of each file name counts, later ones are repeats.  Line 1
of each file is a header.  Each data line follows the *line rule*:

* one trailing carriage return is dropped;
* the line is split on every comma (quotes are ordinary characters) and must
  have as many fields as the feed's table has columns;
* an empty field is NULL;
* an integer field is an optional minus and digits within the column's range;
* a date field is a real ``yyyy-MM-dd`` date;
* a text field has at most 50 characters.

A line failing the rule is *bad*; its reason is ``field_count`` or that of the
leftmost bad field.  A file with more than ten bad lines loads nothing.  All
checks are built-in column expressions; per-file figures are aggregations, and
lines are matched to their file's figures with a join, so a very large file is
spread over many tasks like any other key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import iso_text_to_date
from strata.operators.joins import frequent_values, skew_join
from strata.operators.keys import materialize
from strata.schemas import MAX_TEXT, RAW, RAW_TABLES

MAX_BAD_LINES = 10  # a file with more bad lines than this loads nothing


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # "int", "bigint", "date" or "text"
    spark_type: T.DataType


def feed_fields(feed: str) -> list[FieldSpec]:
    """The fields of a feed's lines, in file order, from the raw table's schema."""
    kinds = {T.IntegerType: "int", T.LongType: "bigint", T.DateType: "date", T.StringType: "text"}
    return [FieldSpec(f.name, kinds[type(f.dataType)], f.dataType) for f in RAW[feed].fields]


REASONS = {"int": "bad_integer", "bigint": "bad_integer", "date": "bad_date", "text": "too_long"}


def line_body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


MAX_FIELDS = max(len(RAW[t].fields) for t in RAW_TABLES)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each ``line`` once: ``_nf`` is the field count and ``_v1`` ... the field
    values (NULL when empty or missing).  Later checks read these columns, so the
    split is evaluated once per line."""
    split = lines.withColumn("_fields", F.split(line_body(F.col("line")), ",", -1))
    return split.select(
        "*",
        F.size("_fields").alias("_nf"),
        *[F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(f"_v{i + 1}") for i in range(MAX_FIELDS)],
    ).drop("_fields")


def field_ok(v: Column, spec: FieldSpec) -> Column:
    """Whether a field value (NULL when empty) passes its type's check."""
    if spec.kind in ("int", "bigint"):
        target = "int" if spec.kind == "int" else "bigint"
        return v.isNull() | (v.rlike(r"^-?[0-9]+$") & v.try_cast(target).isNotNull())
    if spec.kind == "date":
        return v.isNull() | iso_text_to_date(v).isNotNull()
    return v.isNull() | (F.length(v) <= MAX_TEXT)


def typed_value(v: Column, spec: FieldSpec) -> Column:
    if spec.kind == "date":
        return iso_text_to_date(v)
    if spec.kind == "text":
        return v
    return v.try_cast(spec.spark_type)


def failure(feed: str) -> tuple[Column, Column]:
    """(reason, 1-based field) of the first failure of a split line (see
    :func:`with_fields`) for ``feed``; both NULL for a good line."""
    specs = feed_fields(feed)
    wrong_count = F.col("_nf") != len(specs)
    reason = F.when(wrong_count, F.lit("field_count"))
    position = F.when(wrong_count, F.lit(None).cast("int"))
    for i, spec in enumerate(specs):
        bad = ~field_ok(F.col(f"_v{i + 1}"), spec)
        reason = reason.when(bad, F.lit(REASONS[spec.kind]))
        position = position.when(bad, F.lit(i + 1))
    return reason, position


def with_reasons(lines: DataFrame) -> DataFrame:
    """Add the first failure's ``reason`` and ``field`` to split lines (see :func:`with_fields`),
    each feed's lines checked by that feed's rule alone.  Lines of unknown feeds get reason
    ``unknown_feed``.  ``lines`` is read once per feed, so pass it materialised."""
    known = F.coalesce(F.col("feed").isin(*RAW_TABLES), F.lit(False))
    out = lines.filter(~known).select("*", F.lit("unknown_feed").alias("reason"), F.lit(None).cast("int").alias("field"))
    for name in RAW_TABLES:
        reason, position = failure(name)
        out = out.unionByName(lines.filter(F.col("feed") == name).select("*", reason.alias("reason"), position.alias("field")))
    return out


def typed_columns(feed: str) -> list[Column]:
    return [typed_value(F.col(f"_v{i + 1}"), s).cast(s.spark_type).alias(s.name) for i, s in enumerate(feed_fields(feed))]


def hot_files(landing: DataFrame) -> list:
    """File names holding a large share of the landing lines (one sketch pass)."""
    return frequent_values(landing, {"f": F.col("file_name")})["f"]


def earliest_deliveries(landing: DataFrame, hot: list | None = None) -> DataFrame:
    """Lines of the earliest delivery of each file name; later deliveries are repeats.

    The earliest time per file is an aggregation; lines are kept by a semi join on
    the file name and time, with hot file names salted."""
    first = landing.groupBy(F.col("file_name").alias("_f_name")).agg(F.min("arrived_at").alias("_f_at"))
    hot = hot_files(landing) if hot is None else hot
    return skew_join(
        landing, first, F.col("file_name"), F.col("_f_name"), "left_semi", hot_keys=hot, extra=F.col("arrived_at") == F.col("_f_at")
    )


def delivery_audit(landing: DataFrame) -> DataFrame:
    """One row per delivery: feed, file_name, arrived_at, data_lines, bad_lines, status
    ('repeat' if the file name arrived earlier, else 'failed' over ten bad lines, else
    'loaded')."""
    reason = F.col("reason")
    per = with_reasons(materialize(with_fields(landing))).groupBy("file_name", "arrived_at").agg(
        F.first("feed", ignorenulls=True).alias("feed"),
        F.count(F.when(F.col("line_no") > 1, 1)).cast("long").alias("data_lines"),
        F.count(F.when((F.col("line_no") > 1) & reason.isNotNull(), 1)).cast("long").alias("bad_lines"),
    )
    # One row per delivery; a file name has few deliveries, so this window is small.
    first_at = F.min("arrived_at").over(Window.partitionBy("file_name"))
    status = F.when(F.col("arrived_at") > first_at, "repeat").when(F.col("bad_lines") > MAX_BAD_LINES, "failed").otherwise("loaded")
    return per.select("feed", "file_name", "arrived_at", "data_lines", "bad_lines", status.alias("status"))


def checked_lines(landing: DataFrame, feed: str | None = None) -> DataFrame:
    """Every line of the earliest delivery of each file name, split into fields, with
    its failure ``reason`` and ``field`` (NULL for good lines and headers) and its
    delivery's ``status``: 'loaded', or 'failed' over ten bad lines.  With ``feed``,
    only that feed's lines are read and only its rule is evaluated.

    Each delivery's bad-line count is an aggregation (combined on the map side); lines
    get their delivery's status through a join on the delivery, with hot file names
    salted.  Callers that derive several outputs materialise this once."""
    if feed is not None:
        landing = landing.filter(F.col("feed") == feed)
    hot = hot_files(landing)
    lines = with_fields(earliest_deliveries(landing, hot))
    if feed is not None:
        reason, position = failure(feed)
        lines = lines.select("*", reason.alias("reason"), position.alias("field"))
    else:
        lines = with_reasons(materialize(lines))
    data = F.col("line_no") > 1
    lines = lines.withColumns({c: F.when(data, F.col(c)) for c in ("reason", "field")})
    per = lines.groupBy(F.col("file_name").alias("_d_name"), F.col("arrived_at").alias("_d_at")).agg(
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("_bad")
    )
    per = per.select("_d_name", "_d_at", F.when(F.col("_bad") > MAX_BAD_LINES, "failed").otherwise("loaded").alias("status"))
    joined = skew_join(lines, per, F.col("file_name"), F.col("_d_name"), "inner", hot_keys=hot, extra=F.col("arrived_at") == F.col("_d_at"))
    return joined.drop("_d_name", "_d_at")


def quarantine(landing: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Every data line of an earliest delivery that breaks the line rule, with the first
    reason and the 1-based position of the bad field."""
    checked = checked_lines(landing) if checked is None else checked
    return checked.filter(F.col("reason").isNotNull()).select("feed", "file_name", "line_no", "line", "reason", "field")


def accepted_rows(checked: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed from checked lines: good data lines of loaded files, with
    ``file_name``, ``line_no`` and ``arrived_at``."""
    kept = checked.filter(
        (F.col("feed") == feed) & (F.col("line_no") > 1) & F.col("reason").isNull() & (F.col("status") == "loaded")
    )
    return kept.select(*typed_columns(feed), "file_name", "line_no", "arrived_at")


def read_feed_with_arrival(landing: DataFrame, feed: str) -> DataFrame:
    """Typed raw rows of one feed: accepted data lines of its loaded files, fields bound
    by position, with the source ``file_name``, ``line_no`` and the delivery's
    ``arrived_at``.  Repeated lines stay.  The rows are written once: a later step that reads a column several times would
    otherwise split and check its line each time."""
    return materialize(accepted_rows(checked_lines(landing, feed), feed))


def read_feed(landing: DataFrame, feed: str) -> DataFrame:
    """Typed raw rows of one feed with their source ``file_name`` and ``line_no``."""
    return read_feed_with_arrival(landing, feed).drop("arrived_at")
