"""Data-quality reports: what the raw tables hold that the cleansing rules repair,
and how the star's lookups behave.

Every report scans whole tables with aggregations that combine on the map side;
lookups join against distinct key sets (or key counts), so no report multiplies
rows the way the star's joins may.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.codes import (
    COUNTRY_ALIASES,
    GENDER,
    GENDER_PREFIXES,
    MARITAL_STATUS,
    PRODUCT_LINE,
    canonicalize,
    decode,
    decode_by_prefix,
)
from strata.functions.dates import has_date_shape, is_not_calendar
from strata.functions.money import line_worth
from strata.functions.text import match_key, strip_prefix
from strata.operators.history import current_versions
from strata.operators.joins import frequent_values, lookup_join, skew_join
from strata.plans.gold import STAR_SQL, build_star
from strata.plans.silver import CLEANED_TABLES_SQL, CODE_LABELS_SQL, clean_all, clean_products, clean_sales, product_version_end
from strata.schemas import RAW, RAW_TABLES
from strata.session import resolve_as_of
from strata.sources.tables import read_raw, read_raw_tables


def _stack(df: DataFrame, label: str, rows: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one aggregated row into one row per label (a small, fixed unpivot)."""
    structs = [F.struct(F.lit(lbl).alias(label), *[c.alias(n) for c, n in zip(cols, names)]) for lbl, cols in rows]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


# ---------------------------------------------------------------------------
# Raw customers


def dq_customer_duplicates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """CRM ids held by two or more raw rows, with their dated rows, latest date and
    whether two or more rows share that latest date."""
    raw = read_raw(spark, source_dir, "crm_cust_info").filter(F.col("cst_id").isNotNull())
    per_date = raw.groupBy("cst_id", "cst_create_date").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_date.groupBy("cst_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("cst_create_date").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("dated_rows"),
        F.max("cst_create_date").alias("latest_date"),
        F.max(F.struct("cst_create_date", "n")).alias("_top"),
    )
    tied = F.when(F.col("latest_date").isNull(), F.col("rows") >= 2).otherwise(F.col("_top.n") >= 2)
    return per_id.filter(F.col("rows") >= 2).select("cst_id", "rows", "dated_rows", "latest_date", tied.alias("tied_latest"))


DQ_CUSTOMER_DUPLICATES_SQL = """
WITH r AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
g AS (
  SELECT cst_id, count(*)::BIGINT AS rows, count(cst_create_date)::BIGINT AS dated_rows,
    max(cst_create_date) AS latest_date FROM r GROUP BY cst_id
)
SELECT g.cst_id, g.rows, g.dated_rows, g.latest_date,
  CASE WHEN g.latest_date IS NULL THEN g.rows >= 2
    ELSE (SELECT count(*) FROM r WHERE r.cst_id = g.cst_id AND r.cst_create_date = g.latest_date) >= 2 END AS tied_latest
FROM g WHERE g.rows >= 2
"""


# ---------------------------------------------------------------------------
# Raw sales


AMOUNT_RULES = (
    "amount_missing",
    "amount_not_positive",
    "amount_mismatch",
    "price_missing",
    "price_negative",
    "price_zero",
    "quantity_missing",
    "quantity_not_positive",
)


def dq_sales_amount_rules(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Raw order lines breaking each amount, quantity and price rule, with their share."""
    s = read_raw(spark, source_dir, "crm_sales_details")
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    tests = {
        "amount_missing": a.isNull(),
        "amount_not_positive": a <= 0,
        "amount_mismatch": a.isNotNull() & q.isNotNull() & p.isNotNull() & (a > 0) & (a != line_worth(q, p)),
        "price_missing": p.isNull(),
        "price_negative": p < 0,
        "price_zero": p == 0,
        "quantity_missing": q.isNull(),
        "quantity_not_positive": q <= 0,
    }
    agg = s.agg(F.count(F.lit(1)).alias("_all"), *[F.count(F.when(t, 1)).alias(n) for n, t in tests.items()])
    rows = [(n, [F.col(n).cast("long"), F.try_divide(F.col(n).cast("double"), F.col("_all"))]) for n in AMOUNT_RULES]
    return _stack(agg, "rule", rows, ["lines", "share"])


DQ_SALES_AMOUNT_RULES_SQL = """
WITH s AS (SELECT sls_sales AS a, sls_quantity AS q, sls_price AS p FROM crm_sales_details),
c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE a IS NULL) AS amount_missing,
    count(*) FILTER (WHERE a <= 0) AS amount_not_positive,
    count(*) FILTER (WHERE a IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL AND a > 0 AND a != q::BIGINT * abs(p::BIGINT)) AS amount_mismatch,
    count(*) FILTER (WHERE p IS NULL) AS price_missing,
    count(*) FILTER (WHERE p < 0) AS price_negative,
    count(*) FILTER (WHERE p = 0) AS price_zero,
    count(*) FILTER (WHERE q IS NULL) AS quantity_missing,
    count(*) FILTER (WHERE q <= 0) AS quantity_not_positive
  FROM s
)
SELECT rule, lines::BIGINT AS lines, CASE WHEN total > 0 THEN lines / total END AS share
FROM c UNPIVOT (lines FOR rule IN (amount_missing, amount_not_positive, amount_mismatch, price_missing,
  price_negative, price_zero, quantity_missing, quantity_not_positive))
"""

DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def dq_invalid_sales_dates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each integer date column's values by class: NULL, not positive, wrong length,
    eight digits but no calendar date, valid."""
    s = read_raw(spark, source_dir, "crm_sales_details")
    aggs = []
    for c in DATE_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"{c}_null"),
            F.count(F.when(v <= 0, 1)).alias(f"{c}_np"),
            F.count(F.when((v > 0) & ~has_date_shape(v), 1)).alias(f"{c}_len"),
            F.count(F.when(is_not_calendar(v), 1)).alias(f"{c}_cal"),
            F.count(F.when(has_date_shape(v) & ~is_not_calendar(v), 1)).alias(f"{c}_ok"),
        ]
    agg = s.agg(*aggs)
    rows = [(c, [F.col(f"{c}_{k}").cast("long") for k in ("null", "np", "len", "cal", "ok")]) for c in DATE_COLUMNS]
    return _stack(agg, "column_name", rows, ["null_values", "not_positive", "wrong_length", "not_calendar", "valid"])


DQ_INVALID_SALES_DATES_SQL = """
WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS d FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT column_name,
  count(*) FILTER (WHERE d IS NULL)::BIGINT AS null_values,
  count(*) FILTER (WHERE d <= 0)::BIGINT AS not_positive,
  count(*) FILTER (WHERE d > 0 AND NOT d BETWEEN 10000000 AND 99999999)::BIGINT AS wrong_length,
  count(*) FILTER (WHERE d BETWEEN 10000000 AND 99999999 AND try_strptime(d::VARCHAR, '%Y%m%d') IS NULL)::BIGINT AS not_calendar,
  count(*) FILTER (WHERE d BETWEEN 10000000 AND 99999999 AND try_strptime(d::VARCHAR, '%Y%m%d') IS NOT NULL)::BIGINT AS valid
FROM v GROUP BY column_name
"""


def parse_sales_dates_strict(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Raw sales dates that pass the sign and length check but are no calendar date, one
    row per line and column.  A strict load stops when this is not empty."""
    return impossible_sales_dates(read_raw(spark, source_dir, "crm_sales_details"))


def impossible_sales_dates(s: DataFrame) -> DataFrame:
    """One row per raw order line and date column whose value has a date's shape but is none."""
    found = F.array(
        *[F.when(is_not_calendar(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c in DATE_COLUMNS]
    )
    return (
        s.select("sls_ord_num", "sls_prd_key", "sls_cust_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("_bad"))
        .select("sls_ord_num", "sls_prd_key", F.col("sls_cust_id").cast("long"), "_bad.column", F.col("_bad.value").cast("int").alias("value"))
    )


def check_sales_dates(sales: DataFrame) -> None:
    """Raise ``ValueError`` if any raw sales date is impossible."""
    bad = impossible_sales_dates(sales).limit(1).collect()
    if bad:
        raise ValueError(f"impossible sales date {bad[0]['value']} in {bad[0]['column']} of order {bad[0]['sls_ord_num']}")


PARSE_SALES_DATES_STRICT_SQL = """
WITH v AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_order_dt' AS "column", sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, sls_cust_id, 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, "column", value FROM v
WHERE value BETWEEN 10000000 AND 99999999 AND try_strptime(value::VARCHAR, '%Y%m%d') IS NULL
"""


def dq_date_order_violations(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned order lines shipped or due before they were ordered."""
    s = clean_sales(read_raw(spark, source_dir, "crm_sales_details"), resolve_as_of(as_of))
    ship = F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
    due = F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False))
    kind = F.when(ship & due, "both").when(ship, "ship_before_order").when(due, "due_before_order")
    return s.filter(ship | due).select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        kind.alias("violation"),
    )


DQ_DATE_ORDER_VIOLATIONS_SQL = CLEANED_TABLES_SQL + """
SELECT sls_ord_num AS order_number, sls_prd_key, sls_order_dt AS order_date, sls_ship_dt AS ship_date,
  sls_due_dt AS due_date,
  CASE WHEN sls_order_dt > sls_ship_dt AND sls_order_dt > sls_due_dt THEN 'both'
    WHEN sls_order_dt > sls_ship_dt THEN 'ship_before_order' ELSE 'due_before_order' END AS violation
FROM s_sales WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
"""


# ---------------------------------------------------------------------------
# Raw products and demographics


def dq_product_end_date_repairs(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Raw product versions whose source end date differs from the rebuilt one, and why."""
    raw = read_raw(spark, source_dir, "crm_prd_info")
    rows = raw.select("prd_id", "prd_key", "prd_start_dt", F.col("prd_end_dt").alias("source_end"), product_version_end().alias("rebuilt_end"))
    issue = (
        F.when(F.col("source_end").isNotNull() & F.col("prd_start_dt").isNotNull() & (F.col("source_end") < F.col("prd_start_dt")), "end_before_start")
        .when(F.col("source_end").isNull(), "was_open")
        .otherwise("changed")
    )
    return rows.filter(~F.col("source_end").eqNullSafe(F.col("rebuilt_end"))).withColumn("issue", issue)


DQ_PRODUCT_END_DATE_REPAIRS_SQL = """
WITH r AS (
  SELECT prd_id, prd_key, prd_start_dt, prd_end_dt AS source_end,
    lead(prd_start_dt) OVER (
      PARTITION BY upper(rtrim(prd_key, ' '))
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
               prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) - 1 AS rebuilt_end
  FROM crm_prd_info
)
SELECT *, CASE WHEN source_end IS NOT NULL AND prd_start_dt IS NOT NULL AND source_end < prd_start_dt THEN 'end_before_start'
  WHEN source_end IS NULL THEN 'was_open' ELSE 'changed' END AS issue
FROM r WHERE source_end IS DISTINCT FROM rebuilt_end
"""


def dq_future_birth_dates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """ERP demographic rows born after the run date."""
    as_of = resolve_as_of(as_of)
    raw = read_raw(spark, source_dir, "erp_cust_az12")
    return raw.filter(F.col("bdate") > F.lit(as_of.day)).select("cid", strip_prefix("cid", "NAS").alias("cid_clean"), "bdate")


DQ_FUTURE_BIRTH_DATES_SQL = CLEANED_TABLES_SQL + """
SELECT cid, CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid_clean, bdate
FROM erp_cust_az12 WHERE bdate > (SELECT run_day FROM run)
"""


# ---------------------------------------------------------------------------
# Cleaned customers against the ERP tables


def _has_key(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column, flag: str) -> DataFrame:
    """Left rows with a boolean ``flag``: whether any right row has an equal key."""
    keys = right.select(right_key.alias("_hk")).filter(F.col("_hk").isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = lookup_join(left, keys, left_key, F.col("_hk"), "left", right_rows=keys.count())
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_hk")


def dq_customers_without_erp(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned customers with no ERP demographics row, no location row, or neither."""
    silver = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(as_of))
    c = silver["crm_cust_info"].select("cst_id", "cst_key")
    c = _has_key(c, match_key("cst_key"), silver["erp_cust_az12"], match_key("cid"), "_demo")
    c = _has_key(c, match_key("cst_key"), silver["erp_loc_a101"], match_key("cid"), "_loc")
    missing = F.when(~F.col("_demo") & ~F.col("_loc"), "both").when(~F.col("_demo"), "demographics").when(~F.col("_loc"), "location")
    return c.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select("cst_id", "cst_key", "missing")


DQ_CUSTOMERS_WITHOUT_ERP_SQL = CLEANED_TABLES_SQL + """,
f AS (
  SELECT cst_id, cst_key,
    EXISTS (SELECT 1 FROM s_demo d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_demo,
    EXISTS (SELECT 1 FROM s_loc l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS has_loc
  FROM s_cust c
)
SELECT cst_id, cst_key,
  CASE WHEN NOT has_demo AND NOT has_loc THEN 'both' WHEN NOT has_demo THEN 'demographics' ELSE 'location' END AS missing
FROM f WHERE NOT has_demo OR NOT has_loc
"""


def dq_gender_conflicts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Customers whose known CRM gender differs from a matching ERP row's known gender."""
    silver = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(as_of))
    known = ["Male", "Female"]
    c = silver["crm_cust_info"].filter(F.col("cst_gndr").isin(known)).select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"))
    d = silver["erp_cust_az12"].filter(F.col("gen").isin(known)).select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    j = skew_join(c, d, match_key("cst_key"), match_key("_cid"), "inner")
    return j.filter(F.col("crm_gender") != F.col("erp_gender")).select("cst_id", "crm_gender", "erp_gender")


DQ_GENDER_CONFLICTS_SQL = CLEANED_TABLES_SQL + """
SELECT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM s_cust c JOIN s_demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_gndr IN ('Male', 'Female') AND d.gen IN ('Male', 'Female') AND c.cst_gndr != d.gen
"""


# ---------------------------------------------------------------------------
# Column profiles of the raw tables


CODE_COLUMNS = (
    ("crm_cust_info", "cst_marital_status", lambda c: decode(c, MARITAL_STATUS)),
    ("crm_cust_info", "cst_gndr", lambda c: decode(c, GENDER)),
    ("crm_prd_info", "prd_line", lambda c: decode(c, PRODUCT_LINE)),
    ("erp_cust_az12", "gen", lambda c: decode_by_prefix(c, GENDER_PREFIXES)),
    ("erp_loc_a101", "cntry", lambda c: canonicalize(c, COUNTRY_ALIASES)),
)


def dq_code_value_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each raw code value as stored, its row count and the value it decodes to."""
    parts = []
    for table, column, decoder in CODE_COLUMNS:
        counts = read_raw(spark, source_dir, table).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows", decoder(F.col("raw_value")).alias("decoded")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DQ_CODE_VALUE_PROFILE_SQL = CODE_LABELS_SQL + """,
seen AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
),
counted AS (
  SELECT table_name, column_name, raw_value, count(*)::BIGINT AS rows,
    nullif(trim(raw_value, ' '), '') AS text,
    CASE column_name WHEN 'gen' THEN left(upper(trim(raw_value, ' ')), 1) ELSE upper(trim(raw_value, ' ')) END AS code
  FROM seen GROUP BY table_name, column_name, raw_value
)
SELECT table_name, c.column_name, raw_value, rows,
  coalesce(label, CASE c.column_name WHEN 'cntry' THEN text END, 'Unknown') AS decoded
FROM counted c LEFT JOIN labels l ON l.column_name = c.column_name AND l.code = c.code
"""


def _text_columns(table: str) -> list[str]:
    return [f.name for f in RAW[table].fields if f.dataType.typeName() == "string"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values and text lengths of every column.  Values are counted as narrow (column, value) rows, so
    a task never holds whole rows once per column."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)]))
    values = df.select(cells.alias("cell")).groupBy("cell.i", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("lo"),
        F.max(F.length("value")).alias("hi"),
    )
    # A table without rows has a line for each column too.
    names = df.sparkSession.createDataFrame([(i, c, c in text) for i, c in enumerate(df.columns)], "i int, column_name string, is_text boolean")
    return names.join(found, "i", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")],
        F.when(F.col("is_text"), F.col("lo")).alias("min_length"),
        F.when(F.col("is_text"), F.col("hi")).alias("max_length"),
    )


def dq_column_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Rows, NULLs, exact distinct values and text lengths of every raw column."""
    parts = [profile_columns(read_raw(spark, source_dir, table)).select(F.lit(table).alias("table_name"), "*") for table in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        text = set(_text_columns(table))
        for f in RAW[table].fields:
            c = f.name
            length = (f"min(length({c}))::INT, max(length({c}))::INT") if c in text else "NULL::INT, NULL::INT"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values, "
                f"{length} FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


DQ_COLUMN_PROFILE_SQL = _profile_sql()

# White space other than the space character, as a regular-expression class.
OTHER_WHITESPACE = "[\\t\\n\\x0B\\f\\r\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def dq_text_padding(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per raw text column: values padded with spaces, values starting or ending with
    other white space, and blank values."""
    parts = []
    edge = f"^{OTHER_WHITESPACE}|{OTHER_WHITESPACE}$"
    for table in RAW_TABLES:
        df = read_raw(spark, source_dir, table)
        aggs, rows = [], []
        for c in _text_columns(table):
            v = F.col(c)
            aggs += [
                F.count(F.when(v.startswith(" ") | v.endswith(" "), 1)).alias(f"{c}__s"),
                F.count(F.when(v.rlike(edge), 1)).alias(f"{c}__o"),
                F.count(F.when(F.trim(v) == "", 1)).alias(f"{c}__b"),
            ]
            rows.append((c, [F.col(f"{c}__{k}").cast("long") for k in ("s", "o", "b")]))
        part = _stack(df.agg(*aggs), "column_name", rows, ["space_padded", "other_edge_whitespace", "blank"])
        parts.append(part.select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _padding_sql() -> str:
    cls = "[\\t\\n\\x0B\\f\\r\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
    parts = []
    for table in RAW_TABLES:
        for c in _text_columns(table):
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' '))::BIGINT AS space_padded, "
                f"count(*) FILTER (WHERE regexp_matches({c}, '^{cls}|{cls}$'))::BIGINT AS other_edge_whitespace, "
                f"count(*) FILTER (WHERE trim({c}, ' ') = '')::BIGINT AS blank FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


DQ_TEXT_PADDING_SQL = _padding_sql()


# ---------------------------------------------------------------------------
# The star's lookups


def _lookup_stats(name: str, left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """left_rows, matched, unmatched and output_rows of ``left`` LEFT JOIN ``right``,
    computed from both sides' key counts: no row is multiplied, and a hot key is one row."""
    counts = right.select(right_key.alias("_mk")).filter(F.col("_mk").isNotNull()).groupBy("_mk").agg(F.count(F.lit(1)).alias("_m"))
    asked = left.select(left_key.alias("_lk")).groupBy("_lk").agg(F.count(F.lit(1)).alias("_n"))
    n, m = F.col("_n"), F.col("_m")
    totals = {"left_rows": n, "matched": F.when(m.isNotNull(), n), "unmatched": F.when(m.isNull(), n), "output_rows": n * F.coalesce(m, F.lit(1))}
    return asked.join(counts, F.col("_lk") == F.col("_mk"), "left").agg(
        F.lit(name).alias("join_name"), *[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(c) for c, v in totals.items()]
    )


def join_match_report(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """For each lookup join of the star: left rows, matched, unmatched, output rows."""
    as_of = resolve_as_of(as_of)
    silver = clean_all(read_raw_tables(spark, source_dir), as_of)
    star = build_star(silver, as_of)
    cust = silver["crm_cust_info"]
    parts = [
        _lookup_stats("demographics", cust, match_key("cst_key"), silver["erp_cust_az12"], match_key("cid")),
        _lookup_stats("location", cust, match_key("cst_key"), silver["erp_loc_a101"], match_key("cid")),
        _lookup_stats("category", current_versions(silver["crm_prd_info"], "prd_end_dt"), match_key("cat_id"), silver["erp_px_cat_g1v2"], match_key("id")),
        _lookup_stats("product", silver["crm_sales_details"], match_key("sls_prd_key"), star.dim_product, match_key("product_number")),
        _lookup_stats("customer", silver["crm_sales_details"], F.col("sls_cust_id"), star.dim_customer, F.col("customer_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lookup_sql(name: str, left: str, lk: str, right: str, rk: str) -> str:
    return f"""
SELECT '{name}' AS join_name, count(*)::BIGINT AS left_rows, count(m.n)::BIGINT AS matched,
  count(*) FILTER (WHERE m.n IS NULL)::BIGINT AS unmatched, sum(coalesce(m.n, 1))::BIGINT AS output_rows
FROM (SELECT {lk} AS k FROM {left}) l
LEFT JOIN (SELECT {rk} AS k, count(*) AS n FROM {right} WHERE {rk} IS NOT NULL GROUP BY 1) m ON l.k = m.k"""


def _norm(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


JOIN_MATCH_REPORT_SQL = STAR_SQL + "\n UNION ALL ".join(
    [
        _lookup_sql("demographics", "s_cust", _norm("cst_key"), "s_demo", _norm("cid")),
        _lookup_sql("location", "s_cust", _norm("cst_key"), "s_loc", _norm("cid")),
        _lookup_sql("category", "s_prd WHERE prd_end_dt IS NULL", _norm("cat_id"), "s_cat", _norm("id")),
        _lookup_sql("product", "s_sales", _norm("sls_prd_key"), "dim_product", _norm("product_number")),
        _lookup_sql("customer", "s_sales", "sls_cust_id", "dim_customer", "customer_id"),
    ]
)


def lookup_key_duplicates(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Normalized lookup keys held by two or more rows, which multiply star rows."""
    silver = clean_all(read_raw_tables(spark, source_dir), resolve_as_of(as_of))
    sources = [
        ("demographics", silver["erp_cust_az12"], "cid"),
        ("location", silver["erp_loc_a101"], "cid"),
        ("category", silver["erp_px_cat_g1v2"], "id"),
        ("current_product", current_versions(silver["crm_prd_info"], "prd_end_dt"), "prd_key"),
    ]
    parts = [
        df.select(match_key(c).alias("key_value"))
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .filter(F.col("rows") >= 2)
        .select(F.lit(name).alias("lookup"), "key_value", "rows")
        for name, df, c in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOOKUP_KEY_DUPLICATES_SQL = CLEANED_TABLES_SQL + "\n UNION ALL ".join(
    f"""
SELECT '{name}' AS lookup, {_norm(c)} AS key_value, count(*)::BIGINT AS rows FROM {src}
WHERE {c} IS NOT NULL {extra} GROUP BY 2 HAVING count(*) >= 2"""
    for name, src, c, extra in [
        ("demographics", "s_demo", "cid", ""),
        ("location", "s_loc", "cid", ""),
        ("category", "s_cat", "id", ""),
        ("current_product", "s_prd", "prd_key", "AND prd_end_dt IS NULL"),
    ]
)


def orphan_sales_lines(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cleaned order lines whose product or customer finds no row in the star."""
    as_of = resolve_as_of(as_of)
    silver = clean_all(read_raw_tables(spark, source_dir), as_of)
    star = build_star(silver, as_of)
    s = silver["crm_sales_details"].select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    s = _has_key(s, match_key("sls_prd_key"), star.dim_product, match_key("product_number"), "_prod")
    s = _has_key(s, F.col("sls_cust_id"), star.dim_customer, F.col("customer_id"), "_cust")
    missing = F.when(~F.col("_prod") & ~F.col("_cust"), "both").when(~F.col("_prod"), "product").when(~F.col("_cust"), "customer")
    return s.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id", "missing"
    )


ORPHAN_SALES_LINES_SQL = STAR_SQL + """,
f AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
    EXISTS (SELECT 1 FROM dim_product p WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))) AS has_p,
    EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = s.sls_cust_id) AS has_c
  FROM s_sales s
)
SELECT sls_ord_num AS order_number, sls_prd_key, sls_cust_id,
  CASE WHEN NOT has_p AND NOT has_c THEN 'both' WHEN NOT has_p THEN 'product' ELSE 'customer' END AS missing
FROM f WHERE NOT has_p OR NOT has_c
"""


def layer_reconciliation(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Row counts (and for sales, amounts) of each raw table, its cleaned table and the
    fact."""
    as_of = resolve_as_of(as_of)
    raw = read_raw_tables(spark, source_dir)
    silver = clean_all(raw, as_of)
    star = build_star(silver, as_of)
    parts = []
    null_long = F.lit(None).cast("long")
    for name in RAW_TABLES:
        sales = name == "crm_sales_details"
        r = raw[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("raw_rows"),
            (F.sum("sls_sales").cast("long") if sales else null_long).alias("raw_amount"),
        )
        c = silver[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("clean_rows"),
            (F.sum("sls_sales").cast("long") if sales else null_long).alias("clean_amount"),
        )
        f = star.fact_sale.agg(
            F.lit(name).alias("table_name"),
            (F.count(F.lit(1)).cast("long") if sales else null_long).alias("fact_rows"),
            (F.sum("total_amount").cast("long") if sales else null_long).alias("fact_amount"),
        ) if sales else spark.createDataFrame([(name, None, None)], "table_name string, fact_rows bigint, fact_amount bigint")
        parts.append(
            r.join(c, "table_name").join(f, "table_name").select(
                "table_name", "raw_rows", "clean_rows", "raw_amount", "clean_amount", "fact_rows", "fact_amount"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LAYER_RECONCILIATION_SQL = STAR_SQL + """
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info)::BIGINT AS raw_rows,
  (SELECT count(*) FROM s_cust)::BIGINT AS clean_rows, NULL::BIGINT AS raw_amount, NULL::BIGINT AS clean_amount,
  NULL::BIGINT AS fact_rows, NULL::BIGINT AS fact_amount
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM s_prd), NULL, NULL, NULL, NULL
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM s_sales),
  (SELECT sum(sls_sales) FROM crm_sales_details)::BIGINT, (SELECT sum(sls_sales) FROM s_sales)::BIGINT,
  (SELECT count(*) FROM fact_sale), (SELECT sum(total_amount) FROM fact_sale)::BIGINT
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM s_demo), NULL, NULL, NULL, NULL
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM s_loc), NULL, NULL, NULL, NULL
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM s_cat), NULL, NULL, NULL, NULL
"""


def product_category_moves(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Product numbers filed under two or more category prefixes across versions."""
    p = clean_products(read_raw(spark, source_dir, "crm_prd_info"), resolve_as_of(as_of))
    per = p.groupBy(match_key("prd_key").alias("product_number")).agg(
        F.array_sort(F.collect_set(match_key("cat_id"))).alias("categories"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).cast("long").alias("open_versions"),
    )
    return per.filter(F.size("categories") >= 2)


PRODUCT_CATEGORY_MOVES_SQL = CLEANED_TABLES_SQL + """
SELECT upper(rtrim(prd_key, ' ')) AS product_number,
  list_sort(list_distinct(list(upper(rtrim(cat_id, ' '))) FILTER (WHERE cat_id IS NOT NULL))) AS categories,
  count(*)::BIGINT AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL)::BIGINT AS open_versions
FROM s_prd GROUP BY 1 HAVING count(DISTINCT upper(rtrim(cat_id, ' '))) >= 2
"""


def sales_with_version_at_order_date(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each cleaned order line with the product version valid on its order date (a range
    join on the product number); lines without one appear once with NULLs."""
    as_of = resolve_as_of(as_of)
    sales = clean_sales(read_raw(spark, source_dir, "crm_sales_details"), as_of).select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key", F.col("sls_order_dt").alias("order_date")
    )
    versions = clean_products(read_raw(spark, source_dir, "crm_prd_info"), as_of).select(
        F.col("prd_key").alias("_v_key"), F.col("prd_start_dt").alias("_v_start"), F.col("prd_end_dt").alias("_v_end"),
        "prd_id", "cat_id", "prd_cost", "prd_line",
    )
    in_range = (F.col("_v_start") <= F.col("order_date")) & (F.col("_v_end").isNull() | (F.col("_v_end") >= F.col("order_date")))
    hot = frequent_values(sales, {"k": match_key("sls_prd_key")})["k"]
    j = skew_join(sales, versions, match_key("sls_prd_key"), match_key("_v_key"), "left", hot_keys=hot, extra=in_range)
    return j.select("order_number", "sls_prd_key", "order_date", "prd_id", "cat_id", "prd_cost", "prd_line")


SALES_WITH_VERSION_AT_ORDER_DATE_SQL = CLEANED_TABLES_SQL + """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_order_dt AS order_date, v.prd_id, v.cat_id, v.prd_cost, v.prd_line
FROM s_sales s LEFT JOIN s_prd v
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(v.prd_key, ' '))
  AND v.prd_start_dt <= s.sls_order_dt AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= s.sls_order_dt)
"""
