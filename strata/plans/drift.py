"""How far the values of each column have shifted between two full extracts of a source.

Both extracts are reduced to counts per distinct value, which merge like histograms.  Numbers and dates are then compared by
the greatest gap between the two shares of values up to any point, text by the share of rows that would have to change.
Shares are compared as whole numbers (each count times the other extract's size), so equal extracts differ by exactly
zero.  The counts are summed up in value order range by range, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.keys import materialize, running_total
from strata.schemas import RAW
from strata.sources.tables import read_raw, table_path

COMPARED = ("crm_cust_info", "crm_prd_info")


def value_counts(extract: DataFrame, table: str, side: str) -> DataFrame:
    """(table_name, column_name, number, text, before, now): how often each value stands in each column.  Dates are numbered by day;
    NULL has neither number nor text."""
    def cell(field: T.StructField):
        value = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        number = F.unix_date(value) if isinstance(field.dataType, T.DateType) else value
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (F.lit(None) if is_text else number).cast("long").alias("number"),
            (value if is_text else F.lit(None)).cast("string").alias("text"),
        )

    cells = extract.select(F.explode(F.array(*[cell(f) for f in extract.schema.fields])).alias("c")).select("c.*")
    counted = cells.groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    return counted.select(
        F.lit(table).alias("table_name"), "column_name", "number", "text",
        (F.col("n") if side == "before" else zero).alias("before"), (F.col("n") if side == "now" else zero).alias("now"),
    )


def column_drift(counts: DataFrame) -> DataFrame:
    """One row per table and column of the ``counts`` of both extracts."""
    column, value = ["table_name", "column_name"], ["number", "text"]
    merged = materialize(counts.groupBy(*column, *value).agg(F.sum("before").alias("before"), F.sum("now").alias("now")))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = merged.groupBy(*column).agg(
        *[F.sum(side).alias(f"rows_{side}") for side in ("before", "now")],
        *[F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"known_{side}") for side in ("before", "now")],
    )
    # One row per column.
    sizes = materialize(sizes)
    exact = T.DecimalType(38, 0)
    gap = F.col("before").cast(exact) * F.col("known_now") - F.col("now").cast(exact) * F.col("known_before")
    gaps = merged.filter(known).join(F.broadcast(sizes), column).select(*column, *value, gap.cast(exact).alias("gap"))
    gaps = materialize(gaps)
    order = [F.col(c).asc_nulls_first() for c in (*column, *value)]
    # The gaps of a column sum up to zero, so the total starts anew with each column.
    summed = running_total(gaps, order, F.col("gap"), "up_to", gaps.count(), as_type="decimal(38,0)")
    widest = summed.groupBy(*column).agg(
        F.max(F.when(F.col("text").isNull(), F.abs("up_to"))).alias("number_gap"),
        (F.sum(F.when(F.col("text").isNotNull(), F.abs("gap"))) / 2).alias("text_gap"),
    )
    both = F.col("known_before").cast("double") * F.col("known_now")
    share = lambda side: F.when(F.col(f"rows_{side}") > 0, 1 - F.col(f"known_{side}") / F.col(f"rows_{side}")).alias(f"nulls_{side}")
    distance = F.when(both > 0, F.coalesce("number_gap", "text_gap").cast("double") / both)
    return sizes.join(widest, column, "left").select(*column, share("before"), share("now"), distance.alias("distance"))


def compare_extracts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Drift of every column between an earlier and a later extract of each table."""
    counts = None
    listed = []
    for table, extracts in pairs.items():
        listed += [(table, f.name) for f in extracts[1].schema.fields]
        for side, extract in zip(("before", "now"), extracts):
            part = value_counts(extract, table, side)
            counts = part if counts is None else counts.unionByName(part)
    drift = column_drift(counts)
    # Columns of two empty extracts have no counts, but are listed.
    every = drift.sparkSession.createDataFrame(listed, "table_name string, column_name string")
    return every.join(drift, ["table_name", "column_name"], "left")


def extract_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of CRM customers and products since their earlier full extracts."""
    earlier = lambda table: spark.read.schema(RAW[table]).parquet(table_path(source_dir, f"{table}_prior"))
    return compare_extracts({table: (earlier(table), read_raw(spark, source_dir, table)) for table in COMPARED})


# Reference SQL (DuckDB dialect).
def _drift_sql() -> str:
    parts = []
    for table in COMPARED:
        for field in RAW[table].fields:
            c, text = field.name, isinstance(field.dataType, T.StringType)
            shares = f"""SELECT v, sum(b) / nullif(sum(sum(b)) OVER (), 0) AS p, sum(n) / nullif(sum(sum(n)) OVER (), 0) AS q
              FROM (SELECT {c} AS v, 1 AS b, 0 AS n FROM {table}_prior UNION ALL SELECT {c}, 0, 1 FROM {table}) WHERE v IS NOT NULL GROUP BY v"""
            distance = "sum(abs(p - q)) / 2" if text else "max(abs(up_to))"
            rows = f"SELECT *, sum(p - q) OVER (ORDER BY v) AS up_to FROM ({shares})"
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
              (SELECT avg(({c} IS NULL)::INT) FROM {table}_prior) AS nulls_before, (SELECT avg(({c} IS NULL)::INT) FROM {table}) AS nulls_now,
              (SELECT {distance} FROM ({rows})) AS distance""")
    return "\nUNION ALL\n".join(parts)


EXTRACT_DRIFT_SQL = _drift_sql()
