"""Gold layer: the star schema built from the cleaned tables.

``dim_customer`` and ``dim_product`` carry gap-free surrogate keys; ``fact_sale``
carries those keys on every cleaned order line.  Text keys are compared
ignoring case and trailing spaces, as the source systems compare them.  Left
joins keep unmatched rows with NULLs, and a key that repeats on the lookup side
multiplies rows, as a plain star join does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import prefer_source
from strata.functions.text import match_key
from strata.operators.history import current_versions
from strata.operators.joins import BROADCAST_ROWS, frequent_values, lookup_join, skew_join
from strata.operators.keys import assign_surrogate_key, materialize
from strata.plans.silver import CLEANED_TABLES_SQL, clean_all
from strata.schemas import GOLD
from strata.session import AsOf, new_run_id, resolve_as_of
from strata.sources.tables import read_raw_tables
from strata.sources.warehouse import Staged, Warehouse


def _conform(df: DataFrame, relation: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in GOLD[relation].fields])


def join_demographics(customers: DataFrame, demographics: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Customers with ERP birth date and gender (``_d_bdate``, ``_d_gen``), matched on the
    customer number ignoring trailing spaces (and case, unless ``case_sensitive``); a
    repeated ERP id multiplies."""
    demo = demographics.select(F.col("cid").alias("_d_cid"), F.col("bdate").alias("_d_bdate"), F.col("gen").alias("_d_gen"))
    return skew_join(customers, demo, match_key("cst_key", case_sensitive), match_key("_d_cid", case_sensitive), "left").drop("_d_cid")


def join_location(customers: DataFrame, locations: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Customers with the ERP country (``_l_cntry``); no match gives NULL, not Unknown."""
    loc = locations.select(F.col("cid").alias("_l_cid"), F.col("cntry").alias("_l_cntry"))
    return skew_join(customers, loc, match_key("cst_key", case_sensitive), match_key("_l_cid", case_sensitive), "left").drop("_l_cid")


def join_category(products: DataFrame, categories: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Product versions with ERP category, subcategory and maintenance."""
    cats = categories.select(
        F.col("id").alias("_c_id"), F.col("cat").alias("_c_cat"), F.col("subcat").alias("_c_subcat"), F.col("maintenance").alias("_c_maint")
    )
    return skew_join(products, cats, match_key("cat_id", case_sensitive), match_key("_c_id", case_sensitive), "left").drop("_c_id")


def build_dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleaned CRM customers with ERP birth date, gender and country, keyed 1..N in
    customer id order.  CRM gender wins unless Unknown; a missing location gives a
    NULL country."""
    return dim_customer_and_rows(customers, demographics, locations)[0]


def dim_customer_and_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, case_sensitive: bool = False
) -> tuple[DataFrame, int]:
    """The customer dimension and its exact row count.  Its rows are materialised once
    before numbering, so the count, the numbering and every later lookup read the
    same checkpointed rows."""
    joined = join_location(join_demographics(customers, demographics, case_sensitive), locations, case_sensitive)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_l_cntry").alias("country"),
        prefer_source("cst_gndr", "_d_gen").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("_d_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    rows = materialize(rows)
    n = rows.count()
    return _conform(assign_surrogate_key(rows, ["customer_id"], "customer_key", rows=n), "dim_customer"), n


def build_dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with ERP category data, keyed 1..N by start date
    (NULL first) then product id."""
    return dim_product_and_rows(products, categories)[0]


def dim_product_and_rows(products: DataFrame, categories: DataFrame, case_sensitive: bool = False) -> tuple[DataFrame, int]:
    """The product dimension and its exact row count (rows materialised once)."""
    joined = join_category(current_versions(products, "prd_end_dt"), categories, case_sensitive)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_c_cat").alias("category"),
        F.col("_c_subcat").alias("subcategory"),
        F.col("_c_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("product_start_date"),
    )
    rows = materialize(rows)
    n = rows.count()
    return _conform(assign_surrogate_key(rows, ["product_start_date", "product_id"], "product_key", rows=n), "dim_product"), n


#: Columns that spread the lines of a hot product or customer over tasks; every use of the lines reads them anyway.
LINE_COLUMNS = ("sls_ord_num", "sls_order_dt")


def lookup_product_key(
    sales: DataFrame,
    dim_product: DataFrame,
    rows: int | None = None,
    hot_keys=None,
    case_sensitive: bool = False,
    require_unique: bool = False,
) -> DataFrame:
    """Order lines with the key of every current product version whose number equals the
    line's product (trailing spaces and, unless ``case_sensitive``, case ignored),
    whatever the order date.  ``require_unique`` refuses product numbers held by
    several current versions instead of multiplying lines."""
    prod = dim_product.select(F.col("product_number").alias("_p_number"), "product_key")
    out = lookup_join(
        sales,
        prod,
        match_key("sls_prd_key", case_sensitive),
        match_key("_p_number", case_sensitive),
        "left",
        right_rows=rows,
        hot_keys=hot_keys,
        require_unique=require_unique,
        spread_by=LINE_COLUMNS,
    )
    return out.drop("_p_number")


def lookup_customer_key(
    sales: DataFrame, dim_customer: DataFrame, rows: int | None = None, hot_keys=None, require_unique: bool = False
) -> DataFrame:
    """Order lines with the surrogate key of their customer id."""
    cust = dim_customer.select(F.col("customer_id").alias("_c_id"), "customer_key")
    out = lookup_join(
        sales, cust, F.col("sls_cust_id"), F.col("_c_id"), "left", right_rows=rows, hot_keys=hot_keys, require_unique=require_unique, spread_by=LINE_COLUMNS
    )
    return out.drop("_c_id")


def build_fact_sale(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    product_rows: int | None = None,
    customer_rows: int | None = None,
    case_sensitive: bool = False,
    require_unique: bool = False,
) -> DataFrame:
    """Cleaned order lines with the current product's key and the customer's key.

    A dimension whose row count is known to be small is broadcast, so the order lines
    are not shuffled at all; a larger one is joined by a shuffle in which products and
    customers holding a large share of lines are salted over many tasks."""
    small = {
        "product": product_rows is not None and product_rows <= BROADCAST_ROWS,
        "customer": customer_rows is not None and customer_rows <= BROADCAST_ROWS,
    }
    sketch = {k: e for k, e in {"product": match_key("sls_prd_key"), "customer": F.col("sls_cust_id")}.items() if not small[k]}
    hot = frequent_values(sales, sketch) if sketch else {}
    joined = lookup_product_key(sales, dim_product, product_rows, hot.get("product", []), case_sensitive, require_unique)
    joined = lookup_customer_key(joined, dim_customer, customer_rows, hot.get("customer", []), require_unique)
    rows = joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipment_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("total_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    return _conform(rows, "fact_sale")


@dataclass
class Star:
    """A cleaned layer and the star built from it, all with one run clock."""

    as_of: AsOf
    silver: dict[str, DataFrame]
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_sale: DataFrame
    dim_customer_rows: int | None = None
    dim_product_rows: int | None = None

    def relations(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product, "fact_sale": self.fact_sale}


def build_star(silver: dict[str, DataFrame], as_of=None, case_sensitive: bool = False, require_unique: bool = False) -> Star:
    """The three star relations from the six cleaned tables.  Text keys match ignoring
    trailing spaces and case (``case_sensitive`` keeps case); ``require_unique`` makes
    the fact's lookups fail on repeated keys instead of multiplying lines."""
    as_of = resolve_as_of(as_of)
    dim_c, c_rows = dim_customer_and_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], case_sensitive)
    dim_p, p_rows = dim_product_and_rows(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], case_sensitive)
    fact = build_fact_sale(silver["crm_sales_details"], dim_p, dim_c, p_rows, c_rows, case_sensitive, require_unique)
    return Star(as_of, silver, dim_c, dim_p, fact, c_rows, p_rows)


def star_from_raw(spark: SparkSession, source_dir: str, as_of=None) -> Star:
    """Clean the raw tables of ``source_dir`` and build the star, lazily."""
    as_of = resolve_as_of(as_of)
    return build_star(clean_all(read_raw_tables(spark, source_dir), as_of), as_of)


def publish(warehouse: Warehouse, relations: dict[str, DataFrame]) -> None:
    """Store relations of the star, committed together, and publish them as ``gold.<name>`` and as session views.  A new
    fact holds no appended files yet, so their list goes with the old one."""
    run_id = new_run_id()
    staged = [Staged(name, warehouse.write("gold", name, df, run_id)) for name, df in relations.items()]
    if "fact_sale" in relations:
        staged.append(Staged("appended_files", None))
    warehouse.commit_staged("gold", staged, run_id)
    warehouse.publish_views("gold", list(relations))
    warehouse.register_catalog(("gold",))


def customer_dimension(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customer dimension from the raw tables of ``source_dir``."""
    silver = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(as_of))
    return build_dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])


def dim_customer(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Customer dimension from the raw tables of ``source_dir``, published as ``gold.dim_customer``."""
    warehouse = warehouse or Warehouse.fresh(spark, "dim_customer")
    publish(warehouse, {"dim_customer": customer_dimension(spark, source_dir, as_of)})
    return warehouse.read("gold", "dim_customer", GOLD["dim_customer"])


def dim_product(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Product dimension from the raw tables of ``source_dir``, published as ``gold.dim_product``."""
    warehouse = warehouse or Warehouse.fresh(spark, "dim_product")
    silver = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(as_of))
    publish(warehouse, {"dim_product": build_dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])})
    return warehouse.read("gold", "dim_product", GOLD["dim_product"])


def fact_sale(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Sales fact from the raw tables of ``source_dir``, published under ``gold`` together with the dimensions that
    its keys refer to."""
    warehouse = warehouse or Warehouse.fresh(spark, "fact_sale")
    publish(warehouse, star_from_raw(spark, source_dir, as_of).relations())
    return warehouse.read("gold", "fact_sale", GOLD["fact_sale"])


def customers_by_country_gender(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How many distinct customers there are per country and gender of the customer
    dimension (NULL country is its own group)."""
    dim = customer_dimension(spark, source_dir, as_of)
    return dim.groupBy("country", "gender").agg(F.countDistinct("customer_id").cast("long").alias("customers"))


def revenue_by_country_category(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales revenue, quantity and lines per customer country and product category."""
    star = star_from_raw(spark, source_dir, as_of)
    return revenue_by_country_category_of(star)


def revenue_by_country_category_of(star: Star) -> DataFrame:
    """The flagship report over a built star.

    Category and country are looked up first (broadcast while the dimensions are small), so
    the only shuffle of a large fact carries one partial sum per task, country and category.  Where there are too many
    customers to broadcast, lines are summed per customer before the country is looked up, so only those sums are shuffled."""
    lines = star.fact_sale.select("customer_key", "product_key", "total_amount", "quantity")
    cust = star.dim_customer.select(F.col("customer_key").alias("_ck"), "country")
    prod = star.dim_product.select(F.col("product_key").alias("_pk"), "category")
    rows = lookup_join(lines, prod, F.col("product_key"), F.col("_pk"), "left", right_rows=star.dim_product_rows)
    rows = rows.withColumn("lines", F.lit(1))
    sums = [F.sum(c).cast("long").alias(c) for c in ("total_amount", "quantity", "lines")]
    hot = None
    if star.dim_customer_rows is None or star.dim_customer_rows > BROADCAST_ROWS:
        rows = rows.groupBy("customer_key", "category").agg(*sums)
        hot = []  # a customer has one row per category
    rows = lookup_join(rows, cust, F.col("customer_key"), F.col("_ck"), "left", right_rows=star.dim_customer_rows, hot_keys=hot)
    return rows.groupBy("country", "category").agg(
        F.sum("total_amount").cast("long").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("lines").cast("long").alias("lines"),
    )


# Reference SQL (DuckDB dialect) for the star, continuing the cleaned-table CTEs.
# Ties in the surrogate-key order are broken by the remaining columns, as above.
STAR_SQL = CLEANED_TABLES_SQL + """,
dim_customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country,
    coalesce(nullif(c.cst_gndr, 'Unknown'), d.gen, 'Unknown') AS gender,
    c.cst_marital_status AS marital_status, d.bdate AS birth_date, c.cst_create_date AS create_date
  FROM s_cust c
  LEFT JOIN s_demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN s_loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
      last_name NULLS FIRST, country NULLS FIRST, gender NULLS FIRST, marital_status NULLS FIRST,
      birth_date NULLS FIRST, create_date NULLS FIRST) AS customer_key, *
  FROM dim_customer_rows
),
dim_product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS product_start_date
  FROM s_prd p LEFT JOIN s_cat c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.prd_end_dt IS NULL
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_start_date NULLS FIRST, product_id NULLS FIRST,
      product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
      subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS product_key, *
  FROM dim_product_rows
),
fact_sale AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipment_date, s.sls_due_dt AS due_date, s.sls_sales AS total_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN dim_product p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customer c ON s.sls_cust_id = c.customer_id
)
"""

DIM_CUSTOMER_SQL = STAR_SQL + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = STAR_SQL + "SELECT * FROM dim_product"
FACT_SALE_SQL = STAR_SQL + "SELECT * FROM fact_sale"
CUSTOMERS_BY_COUNTRY_GENDER_SQL = STAR_SQL + """
SELECT country, gender, count(DISTINCT customer_id)::BIGINT AS customers
FROM dim_customer GROUP BY country, gender
"""
REVENUE_BY_COUNTRY_CATEGORY_SQL = STAR_SQL + """
SELECT c.country, p.category, sum(f.total_amount)::BIGINT AS revenue, sum(f.quantity)::BIGINT AS quantity,
  count(*)::BIGINT AS lines
FROM fact_sale f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY c.country, p.category
"""
