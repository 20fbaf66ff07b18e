"""How likely each customer is to order again soon, learned from purchase history.

A customer is described by what happened up to a cut date, and labelled by whether an order followed within ``HORIZON_DAYS``.
The model learns from several earlier cuts whose labels are known by the cut that is scored, so no later line takes
part; scores of the latest period can then be held against what customers did.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import materialize
from strata.plans.reports import customer_purchases
from strata.plans.silver import clean_customers, clean_sales
from strata.session import resolve_as_of
from strata.sources.tables import read_raw
from strata.sources.warehouse import Warehouse

HORIZON_DAYS = 90
#: Earlier cuts learned from, a horizon apart: a year, so that every season counts once.
TRAINING_CUTS = 4
RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["log_orders", "log_recency", "log_age", "log_pace", "is_new", *[f"log_orders_{d}" for d in RECENT_DAYS]]


def purchase_days(purchases: DataFrame) -> DataFrame:
    """(cst_id, day, orders): each customer's orders by the first day of each."""
    first = purchases.groupBy("cst_id", "sls_ord_num").agg(F.min("sls_order_dt").alias("day"), F.collect_set("sls_order_dt").alias("days"))
    listed = first.select("cst_id", "day", F.explode("days").alias("on_day"), F.col("sls_ord_num").isNotNull().alias("numbered"))
    starts = (F.col("day") == F.col("on_day")) & F.col("numbered")
    return listed.groupBy("cst_id", F.col("on_day").alias("day")).agg(F.count_if(starts).alias("orders"))


def customers_at(days: DataFrame, cuts: list[date]) -> DataFrame:
    """One row per cut and customer with a purchase up to it: what was known then, and whether one followed (``bought``)."""
    seen = days.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts]))).filter(F.col("day") <= F.date_add("cut", HORIZON_DAYS))
    ago = F.datediff("cut", "day")
    past = ago >= 0
    facts = seen.groupBy("cut", "cst_id").agg(
        F.coalesce(F.sum(F.when(past, F.col("orders"))), F.lit(0)).cast("long").alias("orders"),
        F.min(F.when(past, ago)).cast("int").alias("days_since_last"),
        F.max(F.when(past, ago)).alias("age"),
        F.max(F.when(past, 0).otherwise(1)).cast("double").alias("bought"),
        *[F.coalesce(F.sum(F.when(past & (ago < d), F.col("orders"))), F.lit(0)).alias(f"orders_{d}") for d in RECENT_DAYS],
    )
    known = facts.filter("days_since_last IS NOT NULL")
    return known.select(
        "cut", "cst_id", "orders", "days_since_last", "bought",
        F.log1p("orders").alias("log_orders"),
        F.log1p("days_since_last").alias("log_recency"),
        F.log1p("age").alias("log_age"),
        F.log1p(F.col("orders") * 365 / (F.col("age") + 90)).alias("log_pace"),
        (F.col("age") < HORIZON_DAYS).cast("double").alias("is_new"),
        *[F.log1p(f"orders_{d}").alias(f"log_orders_{d}") for d in RECENT_DAYS],
    )


def scores_at(days: DataFrame, cut: date) -> DataFrame:
    """(cst_id, orders, days_since_last, score) of every customer at ``cut``, learned from purchases up to it.  Where no earlier
    customer did, or every one did, order again, their share is everyone's score; without earlier customers it is a half."""
    history = days.filter(F.col("day") <= F.lit(cut))
    current = customers_at(history, [cut])
    learned = materialize(customers_at(history, [cut - timedelta(days=HORIZON_DAYS * k) for k in range(1, TRAINING_CUTS + 1)]))
    rows, share = learned.agg(F.count(F.lit(1)), F.avg("bought")).first()
    if not rows or share in (0.0, 1.0):
        return current.select("cst_id", "orders", "days_since_last", F.lit(share if rows else 0.5).cast("double").alias("score"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned)
    model = LogisticRegression(labelCol="bought", regParam=1e-4, maxIter=50).fit(assembled)
    # The model is a weighted sum, so a plain expression scores the customers.
    weighted = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
    chance = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    return current.select("cst_id", "orders", "days_since_last", chance.alias("score"))


def purchase_propensity(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Each customer's chance to order in the 90 days before the latest order date, as seen at their start.  The scores for the
    90 days after that date are stored as ``gold.purchase_propensity``."""
    as_of = resolve_as_of(as_of)
    warehouse = warehouse or Warehouse.fresh(spark, "purchase_propensity")
    lines = clean_sales(read_raw(spark, source_dir, "crm_sales_details"), as_of)
    purchases = customer_purchases({"crm_sales_details": lines, "crm_cust_info": clean_customers(read_raw(spark, source_dir, "crm_cust_info"), as_of)})
    days = materialize(purchase_days(purchases))
    latest = days.agg(F.max("day")).first()[0] or as_of.day
    warehouse.replace("gold", {"purchase_propensity": scores_at(days, latest)})
    return scores_at(days, latest - timedelta(days=HORIZON_DAYS))
