"""Reports compared with their reference SQL on whole tables, clean and odd."""

from __future__ import annotations

import pytest

from strata.plans import reports as r
from tests.conftest import AS_OF, assert_same_rows, duck_rows

CASES = [
    ("customer_order_summary", r.customer_order_summary, r.CUSTOMER_ORDER_SUMMARY_SQL),
    ("rfm_scores", r.rfm_scores, r.RFM_SCORES_SQL),
    ("cohort_retention", r.cohort_retention, r.COHORT_RETENTION_SQL),
    ("repeat_purchase_gaps", r.repeat_purchase_gaps, r.REPEAT_PURCHASE_GAPS_SQL),
    ("new_vs_returning_customers", r.new_vs_returning_customers, r.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("inactive_customers", r.inactive_customers, r.INACTIVE_CUSTOMERS_SQL),
    ("top_customers_by_country", r.top_customers_by_country, r.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    ("monthly_sales_summary", r.monthly_sales_summary, r.MONTHLY_SALES_SUMMARY_SQL),
    ("yearly_sales_by_product_line", r.yearly_sales_by_product_line, r.YEARLY_SALES_BY_PRODUCT_LINE_SQL),
    ("top_products_by_revenue", r.top_products_by_revenue, r.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("running_revenue_by_month", r.running_revenue_by_month, r.RUNNING_REVENUE_BY_MONTH_SQL),
    ("moving_avg_daily_revenue", r.moving_avg_daily_revenue, r.MOVING_AVG_DAILY_REVENUE_SQL),
    ("yoy_growth_by_category", r.yoy_growth_by_category, r.YOY_GROWTH_BY_CATEGORY_SQL),
    ("category_revenue_share", r.category_revenue_share, r.CATEGORY_REVENUE_SHARE_SQL),
    ("age_band_revenue", r.age_band_revenue, r.AGE_BAND_REVENUE_SQL),
    ("product_gross_margin", r.product_gross_margin, r.PRODUCT_GROSS_MARGIN_SQL),
    ("shipping_lead_times", r.shipping_lead_times, r.SHIPPING_LEAD_TIMES_SQL),
    ("late_shipments_by_month", r.late_shipments_by_month, r.LATE_SHIPMENTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, query, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(query(spark, source, AS_OF), duck_rows(sql, source))
