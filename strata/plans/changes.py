"""What changed: between two full customer extracts, and in a month's revenue after its close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.operators.cleanse import parse_int_dates, repair_amount_and_price
from strata.plans.silver import clean_customer_rows
from strata.schemas import RAW
from strata.sources.landing import read_feed_with_arrival
from strata.sources.tables import read_landing, read_raw, table_path

CUSTOMER_COLUMNS = [c for c in RAW["crm_cust_info"].names if c != "cst_id"]


def extract_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Customers added, changed and removed between two raw full extracts.

    Rows are compared after cleaning, and only the latest ones of each customer count.  Where
    several rows tie for the latest, the customer is unchanged if any of them is in both
    extracts.  Equal rows are merged before the shuffle, so a customer repeated many
    times costs no more than one that is not."""
    sides = [clean_customer_rows(df).select("cst_id", *CUSTOMER_COLUMNS, F.lit(side).alias("side")) for side, df in (("earlier", earlier), ("current", current))]
    held = [F.max(F.col("side") == side).alias(side) for side in ("earlier", "current")]
    rows = sides[0].unionByName(sides[1]).groupBy("cst_id", *CUSTOMER_COLUMNS).agg(*held)
    latest = rows.groupBy(F.col("cst_id").alias("id")).agg(
        *[F.max(F.when(F.col(side), F.col("cst_create_date"))).alias(f"{side}_date") for side in ("earlier", "current")]
    )
    for_customer = rows.join(latest, F.col("cst_id") == F.col("id"))
    for side in ("earlier", "current"):
        for_customer = for_customer.withColumn(side, F.col(side) & F.col("cst_create_date").eqNullSafe(F.col(f"{side}_date")))
    row = F.struct(*CUSTOMER_COLUMNS)
    compared = for_customer.groupBy("cst_id").agg(
        F.max(F.when(F.col("earlier"), row)).alias("old"),
        F.max(F.when(F.col("current"), row)).alias("new"),
        F.max(F.col("earlier") & F.col("current")).alias("same"),
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    shown = compared.filter(~F.col("same")).select("cst_id", change.alias("change"), F.coalesce("new", "old").alias("row"))
    return shown.select("cst_id", "change", "row.*")


def customer_extract_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that differ between the earlier full extract and the current one."""
    earlier = spark.read.schema(RAW["crm_cust_info"]).parquet(table_path(source_dir, "crm_cust_info_prior"))
    return extract_changes(earlier, read_raw(spark, source_dir, "crm_cust_info"))


def restated_revenue(lines: DataFrame, close_days: int = 3) -> DataFrame:
    """Revenue per order month at its close and after it, from raw sales lines with ``arrived_at``.  A
    month closes when the day ``close_days`` after its last day ends (UTC)."""
    dated = repair_amount_and_price(parse_int_dates(lines, ["sls_order_dt"]), "sls_sales", "sls_quantity", "sls_price")
    late = utc_date(F.col("arrived_at")) > F.date_add(F.last_day("sls_order_dt"), close_days)
    amount = F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long")
    return (
        dated.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(F.trunc("sls_order_dt", "month").alias("month"))
        .agg(
            F.sum(F.when(late, 0).otherwise(amount)).alias("closed_revenue"),
            F.sum(F.when(late, amount).otherwise(0)).alias("late_revenue"),
            F.sum(amount).alias("final_revenue"),
            F.count(F.when(late, 1)).alias("late_lines"),
        )
    )


def revenue_restatements(spark: SparkSession, source_dir: str, close_days: int = 3) -> DataFrame:
    """How late deliveries changed each month's revenue after the month was closed."""
    return restated_revenue(read_feed_with_arrival(read_landing(spark, source_dir), "crm_sales_details"), close_days)
