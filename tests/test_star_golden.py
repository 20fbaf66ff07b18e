"""Small worked cases for the cleansing rules and the star, built in the test.

Every row is invented to exercise one rule; expected values were worked out by
hand from the rules.
"""

from __future__ import annotations

import datetime as dt

from strata.plans.gold import build_star
from strata.plans.silver import clean_all, clean_sales
from strata.schemas import RAW
from tests.conftest import assert_same_rows

D = dt.date
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark, customers=(), products=(), sales=(), demo=(), loc=(), cats=()):
    data = {
        "crm_cust_info": customers,
        "crm_prd_info": products,
        "crm_sales_details": sales,
        "erp_cust_az12": demo,
        "erp_loc_a101": loc,
        "erp_px_cat_g1v2": cats,
    }
    return {name: spark.createDataFrame(list(rows), RAW[name]) for name, rows in data.items()}


CUSTOMERS = [
    (1, "CU01", " Ana ", "Diaz ", " m", "f", D(2024, 3, 1)),
    (1, "CU01", "Old", "Diaz", "S", None, D(2023, 1, 1)),
    (1, "CU01", "Undated", "Diaz", "S", "M", None),
    (2, "CU02", "Bo", "Li", "S", None, D(2024, 1, 5)),
    (3, "CU03", "Cy", None, "X", "Male", None),
    (4, "CU04", "Di", "Roy", None, "M", D(2024, 2, 2)),
    (None, "CU99", "No", "Id", "M", "M", D(2024, 1, 1)),
]
DEMO = [
    ("NASCU01", D(1990, 5, 5), "Male"),
    ("nasCU02", D(2999, 1, 1), " female"),
    ("CU04", D(2025, 1, 1), " "),
]
LOC = [("CU-01", " de"), ("cu-02 ", "USA"), ("CU-04", " "), ("CU-77", " France ")]
PRODUCTS = [
    (10, "AA-BB-P-1", "Frame v1", 5, "M", D(2020, 1, 1), D(2019, 1, 1)),
    (11, "AA-BB-P-1", "Frame v2", None, "r ", D(2020, 3, 1), D(2020, 12, 31)),
    (12, "AA-BB-P-2", "Bell", 3, "S", D(2019, 6, 1), None),
    (13, "CC-DD-P-2", "Bell moved", -4, None, D(2021, 1, 1), None),
    (14, "AA-BB-P-3", "Pump", 7, "T", None, None),
]
CATS = [("AA_BB", "Parts", "Frames", "Yes")]
SALES = [
    ("SO1", "P-1", 1, 20200105, 20200112, 20200117, 20, 2, 10),
    ("SO2", "P-2", 2, 0, 2024011, -2024011, 99, 2, 10),
    ("SO3", "P-9", 9, None, 20240229, 202401011, 7, 2, None),
]


def test_dim_customer_golden(spark):
    raw = _raw(spark, customers=CUSTOMERS, demo=DEMO, loc=LOC, products=PRODUCTS, cats=CATS, sales=SALES)
    star = build_star(clean_all(raw, AS_OF), AS_OF)
    assert_same_rows(
        star.dim_customer,
        [
            (1, 1, "CU01", "Ana", "Diaz", "Germany", "Female", "Married", D(1990, 5, 5), D(2024, 3, 1)),
            (2, 2, "CU02", "Bo", "Li", "United States", "Female", "Single", None, D(2024, 1, 5)),
            (3, 3, "CU03", "Cy", None, None, "Unknown", "Unknown", None, None),
            (4, 4, "CU04", "Di", "Roy", "Unknown", "Male", "Unknown", D(2025, 1, 1), D(2024, 2, 2)),
        ],
    )


def test_dim_product_golden(spark):
    raw = _raw(spark, customers=CUSTOMERS, demo=DEMO, loc=LOC, products=PRODUCTS, cats=CATS, sales=SALES)
    star = build_star(clean_all(raw, AS_OF), AS_OF)
    assert_same_rows(
        star.dim_product,
        [
            (1, 14, "P-3", "Pump", "AA_BB", "Parts", "Frames", "Yes", 7, "Touring", None),
            (2, 12, "P-2", "Bell", "AA_BB", "Parts", "Frames", "Yes", 3, "Other Sales", D(2019, 6, 1)),
            (3, 11, "P-1", "Frame v2", "AA_BB", "Parts", "Frames", "Yes", 0, "Road", D(2020, 3, 1)),
            (4, 13, "P-2", "Bell moved", "CC_DD", None, None, None, -4, "Unknown", D(2021, 1, 1)),
        ],
    )


def test_fact_sale_golden(spark):
    raw = _raw(spark, customers=CUSTOMERS, demo=DEMO, loc=LOC, products=PRODUCTS, cats=CATS, sales=SALES)
    star = build_star(clean_all(raw, AS_OF), AS_OF)
    assert_same_rows(
        star.fact_sale,
        [
            ("SO1", 3, 1, D(2020, 1, 5), D(2020, 1, 12), D(2020, 1, 17), 20, 2, 10),
            ("SO2", 2, 2, None, None, None, 20, 2, 10),
            ("SO2", 4, 2, None, None, None, 20, 2, 10),
            ("SO3", None, None, None, D(2024, 2, 29), None, 7, 2, 3),
        ],
    )


def test_amount_and_price_repair_truth_table(spark):
    cases = [
        (20, 2, 10, 20, 10),
        (99, 2, 10, 20, 10),
        (None, 2, 10, 20, 10),
        (0, 2, 10, 20, 10),
        (20, 2, -10, 20, 10),
        (-20, 2, -10, 20, 10),
        (7, 2, None, 7, 3),
        (-7, 2, None, None, -3),
        (7, 0, None, 7, None),
        (None, 2, None, None, None),
        (20, 2, 0, 0, 0),
        (20, None, 10, 20, 10),
        (20, -2, 10, -20, 10),
    ]
    rows = [(f"SO{i}", "P", 1, 20200101, 20200101, 20200101, a, q, p) for i, (a, q, p, _, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, RAW["crm_sales_details"])
    out = clean_sales(raw, AS_OF).select("sls_ord_num", "sls_sales", "sls_price")
    assert_same_rows(out, [(f"SO{i}", a2, p2) for i, (_, _, _, a2, p2) in enumerate(cases)])


def test_rerun_gives_same_rows(spark):
    raw = _raw(spark, customers=CUSTOMERS, demo=DEMO, loc=LOC, products=PRODUCTS, cats=CATS, sales=SALES)
    first = build_star(clean_all(raw, AS_OF), AS_OF).fact_sale.collect()
    again = build_star(clean_all(raw, AS_OF), AS_OF).fact_sale.collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_case_sensitive_keys_and_unique_lookups(spark):
    import pytest

    raw = _raw(spark, customers=CUSTOMERS, demo=DEMO, loc=LOC, products=PRODUCTS, cats=CATS, sales=SALES)
    exact = build_star(clean_all(raw, AS_OF), AS_OF, case_sensitive=True)
    # 'cu-02 ' differs from 'CU02' in case, so customer 2 finds no location.
    countries = {r["customer_id"]: r["country"] for r in exact.dim_customer.collect()}
    assert countries[2] is None and countries[1] == "Germany"
    # Product P-2 has two current versions; a unique lookup refuses to multiply lines.
    with pytest.raises(ValueError, match="P-2"):
        build_star(clean_all(raw, AS_OF), AS_OF, require_unique=True)
