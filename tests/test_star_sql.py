"""The silver tables and the star compared with their reference SQL on whole tables."""

from __future__ import annotations

import pytest

from strata.plans import gold, silver
from strata.plans.silver import clean_all
from strata.sources.tables import read_raw_tables
from tests.conftest import AS_OF, assert_same_rows, duck_rows

SILVER_CASES = [
    ("crm_cust_info", silver.SILVER_CUSTOMERS_SQL),
    ("crm_prd_info", silver.SILVER_PRODUCTS_SQL),
    ("crm_sales_details", silver.SILVER_SALES_SQL),
    ("erp_cust_az12", silver.SILVER_DEMOGRAPHICS_SQL),
    ("erp_loc_a101", silver.SILVER_LOCATIONS_SQL),
    ("erp_px_cat_g1v2", silver.SILVER_CATEGORIES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("table,sql", SILVER_CASES, ids=[c[0] for c in SILVER_CASES])
def test_silver_matches_sql(spark, request, which, table, sql):
    source = request.getfixturevalue(which)
    cleaned = clean_all(read_raw_tables(spark, source), AS_OF)[table]
    assert_same_rows(cleaned, duck_rows(sql, source))


STAR_CASES = [
    ("dim_customer", gold.dim_customer, gold.DIM_CUSTOMER_SQL),
    ("dim_product", gold.dim_product, gold.DIM_PRODUCT_SQL),
    ("fact_sale", gold.fact_sale, gold.FACT_SALE_SQL),
    ("customers_by_country_gender", gold.customers_by_country_gender, gold.CUSTOMERS_BY_COUNTRY_GENDER_SQL),
    ("revenue_by_country_category", gold.revenue_by_country_category, gold.REVENUE_BY_COUNTRY_CATEGORY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", STAR_CASES, ids=[c[0] for c in STAR_CASES])
def test_star_matches_sql(spark, request, which, name, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source, AS_OF), duck_rows(sql, source))
