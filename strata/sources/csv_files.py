"""Delivered CSV feed files read with Spark's CSV reader and the line rule.

The source systems deliver one comma-separated file per raw table with one header
line.  Fields bind by position (the header's names are ignored), quotes are
ordinary characters, and an empty field is NULL.  Every field is read as text
together with the corrupt-record column, so a wrong field count is caught for
every line whatever columns a later step selects; the typed checks of the line
rule then run as column expressions.  A file with more than ten bad lines loads
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW, RAW_TABLES
from strata.sources.landing import MAX_BAD_LINES, REASONS, feed_fields, field_ok, typed_value

# Where each raw table's file lies in a delivery folder.
FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}

CORRUPT = "_corrupt_record"

# A feed file written by a cluster is a folder of part files; all of them are one delivered file.
PART_OF_FILE = r"(\.csv)/[^/]*$"


def _text_schema(feed: str) -> T.StructType:
    fields = [T.StructField(f"_v{i + 1}", T.StringType()) for i in range(len(RAW[feed].fields))]
    return T.StructType([*fields, T.StructField(CORRUPT, T.StringType())])


def read_csv_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Data lines of the feed's CSV files under ``path`` as text fields ``_v1`` ...,
    with the source file, the first failure ``reason`` and the 1-based ``field``."""
    df = (
        spark.read.schema(_text_schema(feed))
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
        .withColumn("file_name", F.regexp_replace("_metadata.file_path", PART_OF_FILE, "$1"))
    )
    specs = feed_fields(feed)
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))
    position = F.when(F.col(CORRUPT).isNotNull(), F.lit(None).cast("int"))
    for i, spec in enumerate(specs):
        bad = ~field_ok(F.col(f"_v{i + 1}"), spec)
        reason = reason.when(bad, F.lit(REASONS[spec.kind]))
        position = position.when(bad, F.lit(i + 1))
    # The CSV reader passes over blank lines, but they have too few fields like any other short line.
    blank = spark.read.text(path).filter(~F.col("value").rlike(r"[^\x00-\x20]")).select(
        *[F.lit(None).cast("string").alias(f"_v{i + 1}") for i in range(len(specs))],
        F.col("value").alias(CORRUPT),
        F.regexp_replace("_metadata.file_path", PART_OF_FILE, "$1").alias("file_name"),
        F.lit("field_count").alias("reason"),
        F.lit(None).cast("int").alias("field"),
    )
    return df.select("*", reason.alias("reason"), position.alias("field")).unionByName(blank)


def rejected_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The bad lines among those of :func:`read_csv_lines`, with their text and first failure."""
    fields = F.array(*[f"_v{i + 1}" for i in range(len(RAW[feed].fields))])
    text = F.coalesce(F.col(CORRUPT), F.array_join(fields, ",", ""))
    return lines.filter(F.col("reason").isNotNull()).select("file_name", text.alias("line"), "reason", "field")


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Typed raw rows of the feed's files under ``path``: accepted lines of files with
    at most ten bad lines, with the source ``file_name``."""
    lines = read_csv_lines(spark, path, feed)
    per_file = lines.groupBy(F.col("file_name").alias("_f")).agg(F.count(F.when(F.col("reason").isNotNull(), 1)).alias("_bad"))
    ok = per_file.filter(F.col("_bad") <= MAX_BAD_LINES).select("_f")
    # One row per delivered file: lines stay where they are instead of meeting in one task per file.
    kept = lines.filter(F.col("reason").isNull()).join(F.broadcast(ok), F.col("file_name") == F.col("_f"), "left_semi")
    typed = [typed_value(F.col(f"_v{i + 1}"), s).cast(s.spark_type).alias(s.name) for i, s in enumerate(feed_fields(feed))]
    return kept.select(*typed, "file_name")


def read_csv_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw tables from a delivery folder laid out as in ``FEED_FILES``."""
    root = folder.rstrip("/")
    return {feed: read_csv_feed(spark, f"{root}/{FEED_FILES[feed]}", feed) for feed in RAW_TABLES}


def write_csv_delivery(tables: dict[str, DataFrame], folder: str) -> None:
    """Write raw tables as CSV feed files (one header line, no quoting, padding kept),
    each as a folder named after its file in ``FEED_FILES``."""
    root = folder.rstrip("/")
    for feed, df in tables.items():
        (
            df.select(*RAW[feed].names)
            .write.option("header", True)
            .option("quote", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("emptyValue", "")
            .option("nullValue", "")
            .mode("errorifexists")
            .csv(f"{root}/{FEED_FILES[feed]}")
        )
