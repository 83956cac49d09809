"""Every analytic query returns the same rows as its reference SQL, on the smallest
scale and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from starlayer.plans import queries, reference_sql
from tests.compare import assert_same_bag

QUERIES = [
    "customers_per_domain",
    "customers_of_domain",
    "unparsed_order_dates",
    "late_order_arrivals",
    "orders_file_audit",
    "duplicate_order_versions",
    "customer_change_classes",
    "customer_load_summary",
    "order_load_summary",
    "late_arriving_customers",
    "rule_violation_counts",
    "brand_upper_names",
    "orders_dense_rank_by_year",
    "orders_rank_by_year",
    "orders_row_number_by_year",
    "orders_year_rankings",
    "top_orders_per_year",
    "star_schema_report",
    "customer_order_summary",
    "top_customers_by_revenue",
    "monthly_order_trend",
    "revenue_by_year_brand_rollup",
    "brand_price_summary",
    "revenue_by_region",
    "customers_per_region",
    "coupon_usage_by_year",
    "customer_cohort_retention",
    "top_products_per_brand",
    "products_bought_together",
    "products_as_of",
    "product_price_history",
    "fact_orders_point_in_time",
    "orphan_order_keys",
    "revenue_by_segment",
    "category_revenue_by_year",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    df = getattr(queries, name)(spark, tables_dir)
    assert_same_bag(df, tables_dir, getattr(reference_sql, name.upper()))
