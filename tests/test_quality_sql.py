"""Data-quality reports compared with their reference SQL on whole tables, clean and odd."""

from __future__ import annotations

import pytest

from strata.plans import quality as q
from tests.conftest import assert_same_rows, duck_rows, AS_OF

CASES = [
    ("dq_customer_duplicates", q.dq_customer_duplicates, q.DQ_CUSTOMER_DUPLICATES_SQL),
    ("dq_sales_amount_rules", q.dq_sales_amount_rules, q.DQ_SALES_AMOUNT_RULES_SQL),
    ("dq_invalid_sales_dates", q.dq_invalid_sales_dates, q.DQ_INVALID_SALES_DATES_SQL),
    ("parse_sales_dates_strict", q.parse_sales_dates_strict, q.PARSE_SALES_DATES_STRICT_SQL),
    ("dq_date_order_violations", q.dq_date_order_violations, q.DQ_DATE_ORDER_VIOLATIONS_SQL),
    ("dq_product_end_date_repairs", q.dq_product_end_date_repairs, q.DQ_PRODUCT_END_DATE_REPAIRS_SQL),
    ("dq_future_birth_dates", q.dq_future_birth_dates, q.DQ_FUTURE_BIRTH_DATES_SQL),
    ("dq_customers_without_erp", q.dq_customers_without_erp, q.DQ_CUSTOMERS_WITHOUT_ERP_SQL),
    ("dq_gender_conflicts", q.dq_gender_conflicts, q.DQ_GENDER_CONFLICTS_SQL),
    ("dq_code_value_profile", q.dq_code_value_profile, q.DQ_CODE_VALUE_PROFILE_SQL),
    ("dq_column_profile", q.dq_column_profile, q.DQ_COLUMN_PROFILE_SQL),
    ("dq_text_padding", q.dq_text_padding, q.DQ_TEXT_PADDING_SQL),
    ("join_match_report", q.join_match_report, q.JOIN_MATCH_REPORT_SQL),
    ("lookup_key_duplicates", q.lookup_key_duplicates, q.LOOKUP_KEY_DUPLICATES_SQL),
    ("orphan_sales_lines", q.orphan_sales_lines, q.ORPHAN_SALES_LINES_SQL),
    ("layer_reconciliation", q.layer_reconciliation, q.LAYER_RECONCILIATION_SQL),
    ("product_category_moves", q.product_category_moves, q.PRODUCT_CATEGORY_MOVES_SQL),
    ("sales_with_version_at_order_date", q.sales_with_version_at_order_date, q.SALES_WITH_VERSION_AT_ORDER_DATE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, request, which, name, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source, AS_OF), duck_rows(sql, source))
