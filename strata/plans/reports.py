"""Business reports over the star and the cleaned sales lines.

Every report is a DataFrame job over whole tables.  Large tables are first
aggregated at the grain a report needs (per customer, per product, per month)
with map-side partial aggregation, and only those partial results are joined
to dimensions or windowed, so hot customers and products never concentrate on
one task.  Windows without a partition run only over tables bounded by the
calendar (months, days) or by a top-k limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import completed_years, month_start, months_between_starts
from strata.functions.text import match_key
from strata.operators.joins import lookup_join, skew_join
from strata.operators.keys import global_rank, materialize, spread
from strata.plans.gold import LINE_COLUMNS, STAR_SQL, Star, star_from_raw
from strata.plans.silver import CLEANED_TABLES_SQL, clean_all
from strata.session import resolve_as_of
from strata.sources.tables import read_raw_tables


def _sum_long(c: str, name: str) -> F.Column:
    return F.sum(c).cast("long").alias(name)


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).cast("long").alias(name)


# ---------------------------------------------------------------------------
# Customer purchases: cleaned order lines of known customers with an order date.


def customer_purchases(silver: dict[str, DataFrame]) -> DataFrame:
    """Cleaned order lines whose customer id is a cleaned customer and whose order date
    is known.  Repeated lines stay.  The cleaned customers (one row per id) are counted
    first: a small set is broadcast, so the lines are not shuffled; a large one is
    joined with hot customers salted."""
    lines = silver["crm_sales_details"].filter(F.col("sls_order_dt").isNotNull())
    ids = silver["crm_cust_info"].select(F.col("cst_id").alias("_cst_id"))
    known = lookup_join(lines, ids, F.col("sls_cust_id"), F.col("_cst_id"), "left_semi", right_rows=ids.count(), spread_by=LINE_COLUMNS)
    return known.withColumnRenamed("sls_cust_id", "cst_id")


def _silver(spark: SparkSession, source_dir: str, as_of) -> dict[str, DataFrame]:
    return clean_all(read_raw_tables(spark, source_dir), resolve_as_of(as_of))


def _purchases(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    return customer_purchases(_silver(spark, source_dir, as_of))


PURCHASES_SQL = CLEANED_TABLES_SQL + """,
purchases AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id AS cst_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
    sls_quantity, sls_price
  FROM s_sales
  WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM s_cust)
)
"""


def customer_order_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per customer: first and last order date, orders, lines, revenue and active days."""
    p = _purchases(spark, source_dir, as_of)
    return p.groupBy("cst_id").agg(
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"),
        F.countDistinct("sls_ord_num").cast("long").alias("orders"),
        _count("lines"),
        _sum_long("sls_sales", "revenue"),
    ).withColumn("active_days", F.datediff("last_order", "first_order").cast("int"))


CUSTOMER_ORDER_SUMMARY_SQL = PURCHASES_SQL + """
SELECT cst_id, min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
  count(DISTINCT sls_ord_num)::BIGINT AS orders, count(*)::BIGINT AS lines, sum(sls_sales)::BIGINT AS revenue,
  (max(sls_order_dt) - min(sls_order_dt))::INT AS active_days
FROM purchases GROUP BY cst_id
"""


def rfm_scores(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5: 1 + floor(5 m / n) with m the customers
    strictly worse on that measure.  Ranks are computed per ordered bucket, so no task
    holds every customer."""
    as_of = resolve_as_of(as_of)
    p = _purchases(spark, source_dir, as_of)
    per = p.groupBy("cst_id").agg(
        F.datediff(F.lit(as_of.day), F.max("sls_order_dt")).cast("int").alias("recency_days"),
        F.countDistinct("sls_ord_num").cast("long").alias("frequency"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("monetary"),
    )
    per = materialize(per)
    n = per.count()
    per = global_rank(per, "recency_days", "_r_rank", descending=True, total="_n")
    per = global_rank(per, "frequency", "_f_rank")
    per = global_rank(per, "monetary", "_m_rank")

    def score(rank_col: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col("_n"))).cast("int")

    out = per.select(
        "cst_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_rank").alias("r_score"),
        score("_f_rank").alias("f_score"),
        score("_m_rank").alias("m_score"),
    )
    return out.withColumn("rfm", F.concat_ws("", *[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))


RFM_SCORES_SQL = PURCHASES_SQL + """,
per AS (
  SELECT cst_id, ((SELECT run_day FROM run) - max(sls_order_dt))::INT AS recency_days,
    count(DISTINCT sls_ord_num)::BIGINT AS frequency, coalesce(sum(sls_sales), 0)::BIGINT AS monetary
  FROM purchases GROUP BY cst_id
),
scored AS (
  SELECT *,
    (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()))::INT AS r_score,
    (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()))::INT AS f_score,
    (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()))::INT AS m_score
  FROM per
)
SELECT cst_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm
FROM scored
"""


def _customer_months(p: DataFrame) -> DataFrame:
    """One row per customer and month they ordered in, with that month's amount sum and ``cohort``, the customer's first
    month.  The window holds a customer's months, so the order lines are read once."""
    months = p.groupBy("cst_id", month_start("sls_order_dt").alias("month")).agg(F.sum("sls_sales").alias("amount"))
    return months.withColumn("cohort", F.min("month").over(Window.partitionBy("cst_id")))


def cohort_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of each first-purchase month's customers who order again k months later."""
    cm = _customer_months(_purchases(spark, source_dir, as_of))
    active = cm.groupBy("cohort", months_between_starts("month", "cohort").alias("month_offset")).agg(_count("active"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "month_offset", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


COHORT_RETENTION_SQL = PURCHASES_SQL + """,
cm AS (SELECT DISTINCT cst_id, date_trunc('month', sls_order_dt)::DATE AS month FROM purchases),
firsts AS (SELECT cst_id, min(month) AS cohort FROM cm GROUP BY cst_id),
sizes AS (SELECT cohort, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY cohort),
act AS (
  SELECT f.cohort, ((year(cm.month) - year(f.cohort)) * 12 + month(cm.month) - month(f.cohort))::INT AS month_offset,
    count(*)::BIGINT AS active
  FROM cm JOIN firsts f USING (cst_id) GROUP BY ALL
)
SELECT a.cohort, a.month_offset, s.cohort_size, a.active, a.active / s.cohort_size AS retention
FROM act a JOIN sizes s USING (cohort)
"""


def repeat_purchase_gaps(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Days between each customer's consecutive distinct order dates.  The window per
    customer holds at most one row per calendar day."""
    p = _purchases(spark, source_dir, as_of)
    days = p.select("cst_id", F.col("sls_order_dt").alias("order_date")).distinct()
    w = Window.partitionBy("cst_id").orderBy("order_date")
    out = days.withColumn("previous_date", F.lag("order_date").over(w)).filter(F.col("previous_date").isNotNull())
    return out.withColumn("gap_days", F.datediff("order_date", "previous_date").cast("int"))


REPEAT_PURCHASE_GAPS_SQL = PURCHASES_SQL + """,
days AS (SELECT DISTINCT cst_id, sls_order_dt AS order_date FROM purchases),
gaps AS (SELECT cst_id, order_date, lag(order_date) OVER (PARTITION BY cst_id ORDER BY order_date) AS previous_date FROM days)
SELECT cst_id, order_date, previous_date, (order_date - previous_date)::INT AS gap_days
FROM gaps WHERE previous_date IS NOT NULL
"""


def new_vs_returning_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per month: customers buying for the first time and customers returning from
    earlier months, with their revenue."""
    cm = _customer_months(_purchases(spark, source_dir, as_of))
    tagged = cm.withColumn("is_new", F.col("month") == F.col("cohort"))
    return tagged.groupBy("month").agg(
        F.count(F.when(F.col("is_new"), 1)).cast("long").alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).cast("long").alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("amount"))), F.lit(0)).cast("long").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("amount"))), F.lit(0)).cast("long").alias("returning_revenue"),
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = PURCHASES_SQL + """,
cm AS (SELECT cst_id, date_trunc('month', sls_order_dt)::DATE AS month, sum(sls_sales) AS amount FROM purchases GROUP BY ALL),
firsts AS (SELECT cst_id, min(month) AS cohort FROM cm GROUP BY cst_id)
SELECT month,
  count(*) FILTER (WHERE month = cohort)::BIGINT AS new_customers,
  count(*) FILTER (WHERE month > cohort)::BIGINT AS returning_customers,
  coalesce(sum(amount) FILTER (WHERE month = cohort), 0)::BIGINT AS new_revenue,
  coalesce(sum(amount) FILTER (WHERE month > cohort), 0)::BIGINT AS returning_revenue
FROM cm JOIN firsts USING (cst_id) GROUP BY month
"""


def inactive_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned customers whose latest order is more than 365 days before the run date,
    or who never ordered."""
    as_of = resolve_as_of(as_of)
    silver = _silver(spark, source_dir, as_of)
    last = customer_purchases(silver).groupBy("cst_id").agg(F.max("sls_order_dt").alias("last_order"))
    out = silver["crm_cust_info"].select("cst_id").join(last, "cst_id", "left")
    out = out.withColumn("days_since", F.datediff(F.lit(as_of.day), "last_order").cast("int"))
    return out.filter(F.col("last_order").isNull() | (F.col("days_since") > 365))


INACTIVE_CUSTOMERS_SQL = PURCHASES_SQL + """,
last AS (SELECT cst_id, max(sls_order_dt) AS last_order FROM purchases GROUP BY cst_id)
SELECT c.cst_id, l.last_order, ((SELECT run_day FROM run) - l.last_order)::INT AS days_since
FROM s_cust c LEFT JOIN last l USING (cst_id)
WHERE l.last_order IS NULL OR (SELECT run_day FROM run) - l.last_order > 365
"""


def top_customers_by_country(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The three highest-revenue customers of each country, ties kept.  A customer with
    several location rows counts under each distinct country."""
    silver = _silver(spark, source_dir, as_of)
    revenue = customer_purchases(silver).groupBy("cst_id").agg(_sum_long("sls_sales", "revenue"))
    revenue = revenue.filter(F.col("revenue").isNotNull())
    locs = silver["erp_loc_a101"].select(F.col("cid").alias("_l_cid"), F.col("cntry").alias("country"))
    countries = skew_join(
        silver["crm_cust_info"].select("cst_id", "cst_key"), locs, match_key("cst_key"), match_key("_l_cid"), "left"
    ).select("cst_id", "country").distinct()
    ranked = revenue.join(countries, "cst_id").withColumn(
        "rank", F.rank().over(Window.partitionBy("country").orderBy(F.col("revenue").desc())).cast("int")
    )
    return ranked.filter(F.col("rank") <= 3).select("country", "cst_id", "revenue", "rank")


TOP_CUSTOMERS_BY_COUNTRY_SQL = PURCHASES_SQL + """,
rev AS (SELECT cst_id, sum(sls_sales)::BIGINT AS revenue FROM purchases GROUP BY cst_id HAVING sum(sls_sales) IS NOT NULL),
ctry AS (
  SELECT DISTINCT c.cst_id, l.cntry AS country
  FROM s_cust c LEFT JOIN s_loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
ranked AS (
  SELECT ctry.country, rev.cst_id, rev.revenue,
    rank() OVER (PARTITION BY ctry.country ORDER BY rev.revenue DESC)::INT AS rank
  FROM rev JOIN ctry USING (cst_id)
)
SELECT country, cst_id, revenue, rank FROM ranked WHERE rank <= 3
"""


# ---------------------------------------------------------------------------
# Reports over the star.


def _star(spark: SparkSession, source_dir: str, as_of) -> Star:
    return star_from_raw(spark, source_dir, as_of)


def monthly_sales_summary_of(star: Star) -> DataFrame:
    """The monthly figures of a built star.  Counting distinct orders and customers keeps each of them in memory, so the lines
    are first spread over as many tasks as their number asks for: none counts while it still sorts lines for a lookup."""
    f = star.fact_sale.filter(F.col("order_date").isNotNull())
    f = f.select(month_start("order_date").alias("month"), "order_number", "customer_key", "total_amount", "quantity")
    f = spread(f, ["order_number", "customer_key"], star.silver["crm_sales_details"].count())
    return f.groupBy("month").agg(
        _sum_long("total_amount", "revenue"),
        _sum_long("quantity", "quantity"),
        _count("lines"),
        F.countDistinct("order_number").cast("long").alias("orders"),
        F.countDistinct("customer_key").cast("long").alias("customers"),
    )


def monthly_sales_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, quantity, lines, orders and distinct customers per order month."""
    return monthly_sales_summary_of(_star(spark, source_dir, as_of))


MONTHLY_SALES_SUMMARY_SQL = STAR_SQL + """
SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount)::BIGINT AS revenue,
  sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS lines, count(DISTINCT order_number)::BIGINT AS orders,
  count(DISTINCT customer_key)::BIGINT AS customers
FROM fact_sale WHERE order_date IS NOT NULL GROUP BY 1
"""


def _fact_by_product(star: Star, *group: F.Column) -> DataFrame:
    """Fact summed per product key (and ``group``), before any dimension lookup."""
    f = star.fact_sale
    return f.groupBy("product_key", *group).agg(
        F.sum("total_amount").alias("_rev"), F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_lines")
    )


def _with_product(partial: DataFrame, star: Star, *cols: str) -> DataFrame:
    prod = star.dim_product.select(F.col("product_key").alias("_pk"), *cols)
    return lookup_join(partial, prod, F.col("product_key"), F.col("_pk"), "left", right_rows=star.dim_product_rows)


def yearly_sales_by_product_line(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue and lines per order year and product line."""
    star = _star(spark, source_dir, as_of)
    f = star.fact_sale.filter(F.col("order_date").isNotNull())
    partial = f.groupBy("product_key", F.year("order_date").cast("int").alias("year")).agg(
        F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    rows = _with_product(partial, star, "product_line")
    return rows.groupBy("year", "product_line").agg(_sum_long("_rev", "revenue"), _sum_long("_lines", "lines"))


YEARLY_SALES_BY_PRODUCT_LINE_SQL = STAR_SQL + """
SELECT year(f.order_date)::INT AS year, p.product_line, sum(f.total_amount)::BIGINT AS revenue, count(*)::BIGINT AS lines
FROM fact_sale f LEFT JOIN dim_product p USING (product_key)
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""


def top_products_by_revenue(spark: SparkSession, source_dir: str, as_of=None, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue, ties at the cut kept.  The rank filter next to
    the window lets Spark keep only the leading rows of each partition before the
    single final ranking task."""
    star = _star(spark, source_dir, as_of)
    rev = (
        star.fact_sale.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum_long("total_amount", "revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    ranked = rev.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int")).filter(
        F.col("rank") <= top
    )
    names = star.dim_product.select(F.col("product_key").alias("_pk"), "product_number", "product_name")
    return ranked.join(names, ranked.product_key == names._pk, "left").select(
        "product_key", "product_number", "product_name", "revenue", "rank"
    )


TOP_PRODUCTS_BY_REVENUE_SQL = STAR_SQL + """,
rev AS (
  SELECT product_key, sum(total_amount)::BIGINT AS revenue FROM fact_sale
  WHERE product_key IS NOT NULL GROUP BY product_key HAVING sum(total_amount) IS NOT NULL
),
ranked AS (SELECT *, rank() OVER (ORDER BY revenue DESC)::INT AS rank FROM rev)
SELECT r.product_key, p.product_number, p.product_name, r.revenue, r.rank
FROM ranked r LEFT JOIN dim_product p USING (product_key) WHERE r.rank <= 10
"""


def _monthly_revenue(star: Star) -> DataFrame:
    f = star.fact_sale.filter(F.col("order_date").isNotNull())
    return f.groupBy(month_start("order_date").alias("month")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("long").alias("revenue")
    )


def running_revenue_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly revenue with all-time and year-to-date running totals.  The window runs
    over one row per month."""
    m = _monthly_revenue(_star(spark, source_dir, as_of))
    upto = Window.unboundedPreceding
    all_time = Window.orderBy("month").rowsBetween(upto, 0)
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(upto, 0)
    return m.select(
        "month",
        "revenue",
        F.sum("revenue").over(all_time).cast("long").alias("cumulative"),
        F.sum("revenue").over(ytd).cast("long").alias("ytd"),
    )


RUNNING_REVENUE_BY_MONTH_SQL = STAR_SQL + """,
m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(total_amount), 0)::BIGINT AS revenue
  FROM fact_sale WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, revenue, sum(revenue) OVER (ORDER BY month)::BIGINT AS cumulative,
  sum(revenue) OVER (PARTITION BY year(month) ORDER BY month)::BIGINT AS ytd
FROM m
"""


def moving_avg_daily_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Daily revenue over every calendar day of the sales span (0 on days without
    sales) and its trailing seven-day mean within the span."""
    star = _star(spark, source_dir, as_of)
    f = star.fact_sale.filter(F.col("order_date").isNotNull())
    daily = f.groupBy(F.col("order_date").alias("day")).agg(F.sum("total_amount").alias("_rev"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").select("day", F.coalesce("_rev", F.lit(0)).cast("long").alias("revenue"))
    week = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg("revenue").over(week))


MOVING_AVG_DAILY_REVENUE_SQL = STAR_SQL + """,
daily AS (SELECT order_date AS day, sum(total_amount) AS rev FROM fact_sale WHERE order_date IS NOT NULL GROUP BY 1),
days AS (
  SELECT unnest(generate_series((SELECT min(day) FROM daily), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day
),
filled AS (SELECT d.day, coalesce(daily.rev, 0)::BIGINT AS revenue FROM days d LEFT JOIN daily USING (day))
SELECT day, revenue, avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d FROM filled
"""


def _category_years(star: Star) -> DataFrame:
    f = star.fact_sale.filter(F.col("order_date").isNotNull())
    partial = f.groupBy("product_key", F.year("order_date").cast("int").alias("year")).agg(F.sum("total_amount").alias("_rev"))
    rows = _with_product(partial, star, "category")
    return rows.groupBy("category", "year").agg(F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("revenue"))


def yoy_growth_by_category(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and the growth."""
    cy = _category_years(_star(spark, source_dir, as_of))
    prev = cy.select(F.col("category").alias("_pc"), (F.col("year") + 1).alias("_py"), F.col("revenue").alias("prev_revenue"))
    joined = cy.join(prev, F.col("category").eqNullSafe(F.col("_pc")) & (F.col("year") == F.col("_py")), "left")
    growth = F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("category", "year", "revenue", "prev_revenue", growth.alias("growth"))


CATEGORY_YEARS_SQL = STAR_SQL + """,
cy AS (
  SELECT p.category, year(f.order_date)::INT AS year, coalesce(sum(f.total_amount), 0)::BIGINT AS revenue
  FROM fact_sale f LEFT JOIN dim_product p USING (product_key)
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
"""

YOY_GROWTH_BY_CATEGORY_SQL = CATEGORY_YEARS_SQL + """
SELECT a.category, a.year, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue != 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM cy a LEFT JOIN cy b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
"""


def category_revenue_share(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each category's share of its year's revenue."""
    cy = _category_years(_star(spark, source_dir, as_of))
    totals = cy.groupBy(F.col("year").alias("_ty")).agg(F.sum("revenue").alias("_total"))
    joined = cy.join(F.broadcast(totals), cy.year == totals._ty)
    share = F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total"))
    return joined.select("year", "category", "revenue", share.alias("share"))


CATEGORY_REVENUE_SHARE_SQL = CATEGORY_YEARS_SQL + """
SELECT year, category, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY year) != 0 THEN revenue / sum(revenue) OVER (PARTITION BY year) END AS share
FROM cy
"""

AGE_BANDS = ((25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_band(age: F.Column) -> F.Column:
    """Age band label of completed years; 'unknown' for NULL."""
    out = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit("65+"))


def age_band_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, lines and customers per customer age band at the run date."""
    as_of = resolve_as_of(as_of)
    star = _star(spark, source_dir, as_of)
    per_cust = star.fact_sale.groupBy("customer_key").agg(F.sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    cust = star.dim_customer.select(F.col("customer_key").alias("_ck"), "birth_date")
    rows = lookup_join(per_cust, cust, F.col("customer_key"), F.col("_ck"), "left", right_rows=star.dim_customer_rows)
    rows = rows.withColumn("band", age_band(completed_years("birth_date", as_of.day)))
    return rows.groupBy("band").agg(
        _sum_long("_rev", "revenue"), _sum_long("_lines", "lines"), F.count("customer_key").cast("long").alias("customers")
    )


AGE_BAND_REVENUE_SQL = STAR_SQL + """,
aged AS (
  SELECT f.total_amount, f.customer_key,
    CASE WHEN c.birth_date IS NULL THEN NULL
      ELSE (year((SELECT run_day FROM run)) - year(c.birth_date)
        - CASE WHEN (month(c.birth_date), day(c.birth_date)) <= (month((SELECT run_day FROM run)), day((SELECT run_day FROM run)))
          THEN 0 ELSE 1 END) END AS age
  FROM fact_sale f LEFT JOIN dim_customer c USING (customer_key)
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
    WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
  sum(total_amount)::BIGINT AS revenue, count(*)::BIGINT AS lines, count(DISTINCT customer_key)::BIGINT AS customers
FROM aged GROUP BY 1
"""


def product_gross_margin(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, units, cost and margin per current product with at least one sale,
    using the product's current unit cost."""
    star = _star(spark, source_dir, as_of)
    partial = _fact_by_product(star).filter(F.col("product_key").isNotNull())
    prod = star.dim_product.select(F.col("product_key").alias("_pk"), "product_number", "cost")
    rows = partial.join(prod, partial.product_key == prod._pk)
    revenue = F.col("_rev").cast("long")
    units = F.col("_units").cast("long")
    cost_total = units * F.col("cost").cast("long")
    margin = F.coalesce(revenue, F.lit(0)) - F.coalesce(cost_total, F.lit(0))
    return rows.select(
        "product_key",
        "product_number",
        revenue.alias("revenue"),
        units.alias("units"),
        cost_total.alias("cost_total"),
        margin.alias("margin"),
        F.when(revenue != 0, margin / revenue).alias("margin_pct"),
    )


PRODUCT_GROSS_MARGIN_SQL = STAR_SQL + """,
per AS (
  SELECT product_key, sum(total_amount)::BIGINT AS revenue, sum(quantity)::BIGINT AS units
  FROM fact_sale WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT per.product_key, p.product_number, per.revenue, per.units, per.units * p.cost AS cost_total,
  coalesce(per.revenue, 0) - coalesce(per.units * p.cost, 0) AS margin,
  CASE WHEN per.revenue != 0 THEN (coalesce(per.revenue, 0) - coalesce(per.units * p.cost, 0)) / per.revenue END AS margin_pct
FROM per JOIN dim_product p USING (product_key)
"""


# ---------------------------------------------------------------------------
# Reports over the cleaned sales lines alone.


def _clean_sales(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    from strata.plans.silver import clean_sales
    from strata.sources.tables import read_raw

    return clean_sales(read_raw(spark, source_dir, "crm_sales_details"), resolve_as_of(as_of))


def shipping_lead_times(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Order-to-shipment days per order month: count, mean, exact median and maximum.
    The median is read from a per-month histogram of day counts, so no month's lines
    are ever gathered in one task."""
    s = _clean_sales(spark, source_dir, as_of)
    both = s.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).select(
        month_start("sls_order_dt").alias("month"), F.datediff("sls_ship_dt", "sls_order_dt").alias("days")
    )
    hist = both.filter(F.col("days") >= 0).groupBy("month", "days").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    per = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy("month")))
    lo_pos = F.floor((F.col("total") + 1) / 2)
    hi_pos = F.floor(F.col("total") / 2) + 1

    def holds(pos: F.Column) -> F.Column:
        return (F.col("cum") - F.col("n") < pos) & (F.col("cum") >= pos)

    stats = per.groupBy("month").agg(
        F.sum("n").cast("long").alias("lines"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        ((F.max(F.when(holds(lo_pos), F.col("days"))) + F.max(F.when(holds(hi_pos), F.col("days")))) / 2.0).alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )
    negative = both.groupBy(F.col("month").alias("_nm")).agg(F.count(F.when(F.col("days") < 0, 1)).cast("long").alias("negative_lines"))
    return stats.join(negative, stats.month == negative._nm, "inner").select(
        "month", "lines", "avg_days", "median_days", "max_days", "negative_lines"
    )


SHIPPING_LEAD_TIMES_SQL = CLEANED_TABLES_SQL + """,
d AS (
  SELECT date_trunc('month', sls_order_dt)::DATE AS month, (sls_ship_dt - sls_order_dt) AS days
  FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
)
SELECT month, count(*) FILTER (WHERE days >= 0)::BIGINT AS lines, avg(days) FILTER (WHERE days >= 0) AS avg_days,
  median(days) FILTER (WHERE days >= 0)::DOUBLE AS median_days, max(days) FILTER (WHERE days >= 0)::INT AS max_days,
  count(*) FILTER (WHERE days < 0)::BIGINT AS negative_lines
FROM d GROUP BY month HAVING count(*) FILTER (WHERE days >= 0) > 0
"""


def late_shipments_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Share of order lines shipped after their due date, per order month."""
    s = _clean_sales(spark, source_dir, as_of)
    checked = s.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull())
    out = checked.groupBy(month_start("sls_order_dt").alias("month")).agg(
        _count("checked"), F.count(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1)).cast("long").alias("late")
    )
    return out.withColumn("late_share", F.col("late") / F.col("checked"))


LATE_SHIPMENTS_BY_MONTH_SQL = CLEANED_TABLES_SQL + """
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*)::BIGINT AS checked,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt)::BIGINT AS late,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) / count(*) AS late_share
FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL
GROUP BY 1
"""
