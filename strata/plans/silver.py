"""Silver layer: the cleansing rules that turn each raw table into its cleaned table.

Each ``clean_*`` function is a pure DataFrame transform of one raw table; none
reads another table.  ``as_of`` is the run clock: it stamps ``dwh_create_date``
and bounds birth dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import COUNTRY_ALIASES, GENDER, GENDER_PREFIXES, MARITAL_STATUS, PRODUCT_LINE
from strata.functions.text import match_key
from strata.operators.cleanse import (
    canonicalize_aliases,
    decode_by_prefix,
    decode_codes,
    drop_null_keys,
    fill_defaults,
    null_future_dates,
    parse_int_dates,
    repair_amount_and_price,
    split_composite_key,
    stamp_load_time,
    strip_key_prefix,
    strip_key_separators,
    trim_text,
)
from strata.operators.history import close_validity_ranges, latest_per_key, validity_end
from strata.schemas import SILVER
from strata.session import resolve_as_of


def _silver(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SILVER[table].fields])


def clean_customers(raw: DataFrame, as_of=None) -> DataFrame:
    """CRM customers: drop rows without an id, keep the latest row per id (a NULL
    creation date loses), trim names, decode marital status and gender."""
    return clean_customer_rows(latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date"), as_of)


def clean_customer_rows(raw: DataFrame, as_of=None) -> DataFrame:
    """Every CRM customer row that has an id, cleaned on its own."""
    as_of = resolve_as_of(as_of)
    df = drop_null_keys(raw, ["cst_id"])
    df = trim_text(df, ["cst_firstname", "cst_lastname"])
    df = decode_codes(df, "cst_marital_status", MARITAL_STATUS)
    df = decode_codes(df, "cst_gndr", GENDER)
    return _silver(stamp_load_time(df, as_of.stamp), "crm_cust_info")


def product_version_end(raw_key: str = "prd_key", start: str = "prd_start_dt") -> F.Column:
    """Rebuilt end date of a raw product version: the day before the next version of the
    same raw key (case and trailing spaces ignored) starts."""
    tiebreak = [F.col(c).asc_nulls_first() for c in ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    return validity_end(match_key(raw_key), start, tiebreak)


def clean_products(raw: DataFrame, as_of=None, ranges: int | None = None) -> DataFrame:
    """CRM product versions: rebuild every end date from the next version's start
    (grouped by the raw key, before it is split), split the category prefix from the
    product number, default a missing cost to 0 and decode the product line.  Where one product or missing keys hold a large
    share of the versions, ``ranges`` spreads them over that many tasks."""
    as_of = resolve_as_of(as_of)
    df = close_validity_ranges(raw, match_key("prd_key"), "prd_start_dt", "prd_end_dt", ranges)
    df = split_composite_key(df, "prd_key", "cat_id")
    df = fill_defaults(df, {"prd_cost": 0})
    df = decode_codes(df, "prd_line", PRODUCT_LINE)
    return _silver(stamp_load_time(df, as_of.stamp), "crm_prd_info")


def clean_sales(raw: DataFrame, as_of=None) -> DataFrame:
    """CRM order lines: integer dates to dates, and amount and price repaired from each
    other's raw values.  No shuffle: one projection."""
    as_of = resolve_as_of(as_of)
    df = parse_int_dates(raw, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    df = repair_amount_and_price(df, "sls_sales", "sls_quantity", "sls_price")
    return _silver(stamp_load_time(df, as_of.stamp), "crm_sales_details")


def clean_demographics(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP demographics: strip a leading NAS from ids, null birth dates after the run
    date, standardise gender text by its first letter."""
    as_of = resolve_as_of(as_of)
    df = strip_key_prefix(raw, "cid", "NAS")
    df = null_future_dates(df, "bdate", as_of.day)
    df = decode_by_prefix(df, "gen", GENDER_PREFIXES)
    return _silver(stamp_load_time(df, as_of.stamp), "erp_cust_az12")


def clean_locations(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP locations: remove dashes from ids and standardise country codes and blanks."""
    as_of = resolve_as_of(as_of)
    df = strip_key_separators(raw, "cid", "-")
    df = canonicalize_aliases(df, "cntry", COUNTRY_ALIASES)
    return _silver(stamp_load_time(df, as_of.stamp), "erp_loc_a101")


def copy_categories(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP product categories, copied unchanged with the load stamp."""
    as_of = resolve_as_of(as_of)
    return _silver(stamp_load_time(raw, as_of.stamp), "erp_px_cat_g1v2")


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": copy_categories,
}


def clean_all(raw: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """All six cleaned tables from the raw tables, with one stamp."""
    as_of = resolve_as_of(as_of)
    out = {}
    for name, clean in CLEANERS.items():
        df = clean(raw[name], as_of)
        out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in SILVER[name].fields])
    return out


# Reference SQL (DuckDB dialect) over the six raw tables registered as views under
# their names.  It states the cleansing rules independently of the DataFrame code
# above and is used to test it.  The run date is the DuckDB variable ``as_of`` when
# set, else today.
CODE_LABELS_SQL = """
WITH labels(column_name, code, label) AS (
  VALUES ('cst_marital_status', 'M', 'Married'), ('cst_marital_status', 'S', 'Single'),
    ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male'), ('gen', 'F', 'Female'), ('gen', 'M', 'Male'),
    ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'), ('prd_line', 'S', 'Other Sales'), ('prd_line', 'T', 'Touring'),
    ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'), ('cntry', 'USA', 'United States')
)"""

CLEANED_TABLES_SQL = CODE_LABELS_SQL + """,
run AS (
  SELECT coalesce(getvariable('as_of')::DATE, current_date) AS run_day
),
latest_cust AS (
  SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
      cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) = 1
),
s_cust AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(m.label, 'Unknown') AS cst_marital_status, coalesce(g.label, 'Unknown') AS cst_gndr, cst_create_date
  FROM latest_cust
  LEFT JOIN labels m ON m.column_name = 'cst_marital_status' AND m.code = upper(trim(cst_marital_status, ' '))
  LEFT JOIN labels g ON g.column_name = 'cst_gndr' AND g.code = upper(trim(cst_gndr, ' '))
),
following AS (
  SELECT *, lead(prd_start_dt) OVER (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
      prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS next_start
  FROM crm_prd_info
),
s_prd AS (
  SELECT prd_id, replace(left(prd_key, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost, coalesce(label, 'Unknown') AS prd_line, prd_start_dt, next_start - 1 AS prd_end_dt
  FROM following LEFT JOIN labels ON column_name = 'prd_line' AND code = upper(trim(prd_line, ' '))
),
priced AS (
  SELECT *, sls_quantity::BIGINT * abs(sls_price::BIGINT) AS worth FROM crm_sales_details
),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE length(sls_order_dt::VARCHAR) WHEN 8 THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_order_dt,
    CASE length(sls_ship_dt::VARCHAR) WHEN 8 THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_ship_dt,
    CASE length(sls_due_dt::VARCHAR) WHEN 8 THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS sls_due_dt,
    CASE WHEN sls_sales > 0 AND coalesce(sls_sales = worth, true) THEN sls_sales ELSE TRY_CAST(worth AS INTEGER) END AS sls_sales,
    sls_quantity,
    coalesce(abs(sls_price), sls_sales // nullif(sls_quantity, 0)) AS sls_price
  FROM priced
),
s_demo AS (
  SELECT regexp_replace(cid, '^NAS', '', 'i') AS cid, CASE WHEN bdate <= run_day THEN bdate END AS bdate, coalesce(label, 'Unknown') AS gen
  FROM erp_cust_az12 CROSS JOIN run LEFT JOIN labels ON column_name = 'gen' AND code = left(upper(trim(gen, ' ')), 1)
),
s_loc AS (
  SELECT replace(cid, '-', '') AS cid, coalesce(label, nullif(trim(cntry, ' '), ''), 'Unknown') AS cntry
  FROM erp_loc_a101 LEFT JOIN labels ON column_name = 'cntry' AND code = upper(trim(cntry, ' '))
),
s_cat AS (
  SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
)
"""

SILVER_CUSTOMERS_SQL = CLEANED_TABLES_SQL + "SELECT *, getvariable('as_of')::TIMESTAMP AS dwh_create_date FROM s_cust"
SILVER_PRODUCTS_SQL = CLEANED_TABLES_SQL + "SELECT *, getvariable('as_of')::TIMESTAMP AS dwh_create_date FROM s_prd"
SILVER_SALES_SQL = CLEANED_TABLES_SQL + "SELECT *, getvariable('as_of')::TIMESTAMP AS dwh_create_date FROM s_sales"
SILVER_DEMOGRAPHICS_SQL = CLEANED_TABLES_SQL + "SELECT *, getvariable('as_of')::TIMESTAMP AS dwh_create_date FROM s_demo"
SILVER_LOCATIONS_SQL = CLEANED_TABLES_SQL + "SELECT *, getvariable('as_of')::TIMESTAMP AS dwh_create_date FROM s_loc"
SILVER_CATEGORIES_SQL = CLEANED_TABLES_SQL + "SELECT *, getvariable('as_of')::TIMESTAMP AS dwh_create_date FROM s_cat"
