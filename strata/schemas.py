"""Declared schemas of every relation: raw (bronze), cleaned (silver), star (gold), run log.

Schemas are declared, never inferred.  Every column is nullable because the
source systems enforce nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

STAR_RELATIONS = ("dim_customer", "dim_product", "fact_sale")

MAX_TEXT = 50  # width of every text column of the raw and cleaned tables


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

RAW = {
    "crm_cust_info": _struct(
        [
            ("cst_id", L),
            ("cst_key", S),
            ("cst_firstname", S),
            ("cst_lastname", S),
            ("cst_marital_status", S),
            ("cst_gndr", S),
            ("cst_create_date", D),
        ]
    ),
    "crm_prd_info": _struct(
        [
            ("prd_id", L),
            ("prd_key", S),
            ("prd_nm", S),
            ("prd_cost", I),
            ("prd_line", S),
            ("prd_start_dt", D),
            ("prd_end_dt", D),
        ]
    ),
    "crm_sales_details": _struct(
        [
            ("sls_ord_num", S),
            ("sls_prd_key", S),
            ("sls_cust_id", L),
            ("sls_order_dt", I),
            ("sls_ship_dt", I),
            ("sls_due_dt", I),
            ("sls_sales", I),
            ("sls_quantity", I),
            ("sls_price", I),
        ]
    ),
    "erp_cust_az12": _struct([("cid", S), ("bdate", D), ("gen", S)]),
    "erp_loc_a101": _struct([("cid", S), ("cntry", S)]),
    "erp_px_cat_g1v2": _struct([("id", S), ("cat", S), ("subcat", S), ("maintenance", S)]),
}

SILVER = {
    "crm_cust_info": _struct([(f.name, f.dataType) for f in RAW["crm_cust_info"].fields] + [("dwh_create_date", TS)]),
    "crm_prd_info": _struct(
        [
            ("prd_id", L),
            ("cat_id", S),
            ("prd_key", S),
            ("prd_nm", S),
            ("prd_cost", I),
            ("prd_line", S),
            ("prd_start_dt", D),
            ("prd_end_dt", D),
            ("dwh_create_date", TS),
        ]
    ),
    "crm_sales_details": _struct(
        [
            ("sls_ord_num", S),
            ("sls_prd_key", S),
            ("sls_cust_id", L),
            ("sls_order_dt", D),
            ("sls_ship_dt", D),
            ("sls_due_dt", D),
            ("sls_sales", I),
            ("sls_quantity", I),
            ("sls_price", I),
            ("dwh_create_date", TS),
        ]
    ),
    "erp_cust_az12": _struct([("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", TS)]),
    "erp_loc_a101": _struct([("cid", S), ("cntry", S), ("dwh_create_date", TS)]),
    "erp_px_cat_g1v2": _struct([("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", TS)]),
}

GOLD = {
    "dim_customer": _struct(
        [
            ("customer_key", L),
            ("customer_id", L),
            ("customer_number", S),
            ("first_name", S),
            ("last_name", S),
            ("country", S),
            ("gender", S),
            ("marital_status", S),
            ("birth_date", D),
            ("create_date", D),
        ]
    ),
    "dim_product": _struct(
        [
            ("product_key", L),
            ("product_id", L),
            ("product_number", S),
            ("product_name", S),
            ("category_id", S),
            ("category", S),
            ("subcategory", S),
            ("maintenance", S),
            ("cost", I),
            ("product_line", S),
            ("product_start_date", D),
        ]
    ),
    "fact_sale": _struct(
        [
            ("order_number", S),
            ("product_key", L),
            ("customer_key", L),
            ("order_date", D),
            ("shipment_date", D),
            ("due_date", D),
            ("total_amount", I),
            ("quantity", I),
            ("price", I),
        ]
    ),
}

LANDING = _struct(
    [
        ("feed", S),
        ("file_name", S),
        ("arrived_at", TS),
        ("line_no", L),
        ("line", S),
    ]
)

RUN_LOG = _struct(
    [
        ("layer", S),
        ("table_name", S),
        ("status", S),
        ("row_count", L),
        ("started_at", TS),
        ("ended_at", TS),
        ("error_code", S),
        ("error_message", S),
    ]
)
