"""Approximate answers from small-memory sketches that merge across tasks.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
* amount quantiles per product line: Greenwald-Khanna summaries
  (``percentile_approx``);
* heavy-hitter products: the frequent-items sketch (``freqItems``) finds the
  candidates in one pass, and one more pass counts just those exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date, month_start
from strata.functions.text import match_key
from strata.operators.joins import frequent_values, lookup_join
from strata.plans.gold import star_from_raw
from strata.sources.tables import read_raw

DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation (1%)
QUANTILE_ACCURACY = 10_000  # rank error at most lines / 10000


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lines and estimated distinct customers per order month."""
    s = read_raw(spark, source_dir, "crm_sales_details").filter(F.col("sls_cust_id").isNotNull())
    dated = s.select(month_start(int_to_date("sls_order_dt")).alias("month"), "sls_cust_id").filter(F.col("month").isNotNull())
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("customers_est"),
    )


EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
WITH d AS (
  SELECT date_trunc('month', CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
      THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d') END)::DATE AS month, sls_cust_id
  FROM crm_sales_details WHERE sls_cust_id IS NOT NULL
)
SELECT month, count(*)::BIGINT AS lines, count(DISTINCT sls_cust_id)::DOUBLE AS customers FROM d
WHERE month IS NOT NULL GROUP BY month
"""


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fact line amounts per product
    line, each an amount of the group within 1/10000 of the lines of its exact rank."""
    star = star_from_raw(spark, source_dir, as_of)
    f = star.fact_sale.filter(F.col("total_amount").isNotNull()).select("product_key", "total_amount")
    lines = star.dim_product.select(F.col("product_key").alias("_pk"), "product_line")
    rows = lookup_join(f, lines, F.col("product_key"), F.col("_pk"), "left", right_rows=star.dim_product_rows)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("product_line").agg(F.count(F.lit(1)).cast("long").alias("lines"), q.alias("_q"))
    return out.select(
        "product_line",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their share.

    Candidates come from a one-pass frequent-items sketch at half the threshold (it
    never misses a value above it); the candidates alone are then counted exactly,
    so every reported share is exact and nothing below ``min_share`` is reported."""
    s = read_raw(spark, source_dir, "crm_sales_details")
    # NULL is a value of its own here; the sketch tracks it under a marker no
    # product number can hold (a text key never contains U+0000).
    marker = "\u0000"
    keyed = s.select(F.coalesce(match_key("sls_prd_key"), F.lit(marker)).alias("product"))
    candidates = frequent_values(keyed, {"p": F.col("product")}, support=min_share / 2)["p"]
    total = keyed.count()
    counts = keyed.filter(F.col("product").isin(candidates) if candidates else F.lit(False)).groupBy("product").agg(
        F.count(F.lit(1)).alias("_n")
    )
    shares = counts.select(
        F.when(F.col("product") != marker, F.col("product")).alias("product_number"),
        (F.col("_n") / F.lit(max(total, 1))).alias("share_est"),
    )
    return shares.filter(F.col("share_est") >= min_share)


EXACT_PRODUCT_SHARES_SQL = """
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) / (SELECT count(*) FROM crm_sales_details) AS share
FROM crm_sales_details GROUP BY 1
"""
