"""Order baskets: basket sizes and products bought together.

Orders and product numbers are compared upper-cased without trailing spaces.
Lines are first reduced to distinct (order, product) pairs with map-side
aggregation, so repeated lines and hot orders cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.operators.keys import spread
from strata.sources.tables import read_raw


def _order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_raw(spark, source_dir, "crm_sales_details")
    return s.select(match_key("sls_ord_num").alias("order_key"), match_key("sls_prd_key").alias("product"))


def order_basket_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders contain 0, 1, 2, ... distinct products, and their raw lines."""
    lines = _order_products(spark, source_dir)
    pairs = spread(lines, ["order_key", "product"], lines.count()).groupBy("order_key", "product").agg(F.count(F.lit(1)).alias("_lines"))
    # One row per product of an order; a missing product is not counted.
    per_order = pairs.groupBy("order_key").agg(F.count("product").cast("int").alias("basket_size"), F.sum("_lines").alias("_lines"))
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("_lines").cast("long").alias("lines")
    )


ORDER_BASKET_SIZES_SQL = """
WITH o AS (
  SELECT upper(rtrim(sls_ord_num, ' ')) AS order_key, count(DISTINCT upper(rtrim(sls_prd_key, ' ')))::INT AS basket_size,
    count(*) AS lines
  FROM crm_sales_details GROUP BY 1
)
SELECT basket_size, count(*)::BIGINT AS orders, sum(lines)::BIGINT AS lines FROM o GROUP BY basket_size
"""


def pairs_of_sorted(items: F.Column) -> F.Column:
    """All (a, b) with a before b in a sorted array of distinct values."""
    n = F.size(items)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(F.slice(items, i + 1, n - i), lambda y: F.struct(F.element_at(items, i).alias("a"), y.alias("b"))),
        )
    )


def product_pairs_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 25) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders, with
    confidence both ways.

    A pair can only reach ``min_orders`` if both products do, so baskets are first
    cut down to products in at least ``min_orders`` orders; pairs of the remaining
    items are counted with map-side combining before the shuffle."""
    op = _order_products(spark, source_dir).filter(F.col("order_key").isNotNull() & F.col("product").isNotNull()).distinct()
    support = op.groupBy("product").agg(F.count(F.lit(1)).alias("n_orders"))
    frequent = support.filter(F.col("n_orders") >= min_orders)
    kept = op.join(frequent.select("product"), "product", "left_semi")
    baskets = kept.groupBy("order_key").agg(F.array_sort(F.collect_list("product")).alias("items")).filter(F.size("items") >= 2)
    pairs = baskets.select(F.explode(pairs_of_sorted(F.col("items"))).alias("p")).select("p.a", "p.b")
    counted = pairs.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(
        F.count(F.lit(1)).cast("long").alias("orders")
    ).filter(F.col("orders") >= min_orders)
    sa = frequent.select(F.col("product").alias("_pa"), F.col("n_orders").alias("_na"))
    sb = frequent.select(F.col("product").alias("_pb"), F.col("n_orders").alias("_nb"))
    out = counted.join(sa, counted.product_a == sa._pa).join(sb, counted.product_b == sb._pb)
    return out.select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / F.col("_na")).alias("conf_a_to_b"),
        (F.col("orders") / F.col("_nb")).alias("conf_b_to_a"),
    )


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH op AS (
  SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
n AS (SELECT p, count(*) AS n FROM op GROUP BY p),
pairs AS (
  SELECT x.p AS product_a, y.p AS product_b, count(*)::BIGINT AS orders
  FROM op x JOIN op y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2 HAVING count(*) >= 25
)
SELECT product_a, product_b, orders, orders / na.n AS conf_a_to_b, orders / nb.n AS conf_b_to_a
FROM pairs JOIN n na ON na.p = product_a JOIN n nb ON nb.p = product_b
"""
