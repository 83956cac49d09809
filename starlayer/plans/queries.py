"""Ready-to-run analytic queries over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the ``landing_*``
Parquet tables and returns a lazy DataFrame. Silver data and the star schema are
derived from the landed rows with the same transforms the pipeline jobs use (bronze
holds every landed row unchanged, so landed rows stand in for bronze here). The
stateful jobs that store and merge these tables live in ``starlayer.plans.pipeline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starlayer.config import apply_runtime_settings
from starlayer.functions.catalog_functions import register_upper_function
from starlayer.plans import audits, reports
from starlayer.plans.gold import (
    FACT_SOURCE_KEYS,
    ORDER_ATTRIBUTES,
    customer_dimension,
    fact_rows,
    latest_orders,
    product_dimension,
    product_stage,
)
from starlayer.plans.silver import customers_silver, orders_silver, products_silver, regions_silver
from starlayer.sources.landing import read_landing

# Instant at which products_as_of shows the catalogue.
CATALOGUE_AS_OF = "2023-01-01 00:00:00"
# Mail domain listed by customers_of_domain.
LISTED_DOMAIN = "mailhub.example"
# The customer account that all guests order with.
GUEST_ACCOUNT = 1000001
# Name under which the upper-casing function is registered for SQL.
UPPER_FUNCTION = "upper_func"


def _session(spark: SparkSession) -> SparkSession:
    return apply_runtime_settings(spark)


def silver_orders_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_silver(read_landing(_session(spark), tables_dir, "orders"))


def silver_customers_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_silver(read_landing(_session(spark), tables_dir, "customers"))


def silver_products_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_silver(read_landing(_session(spark), tables_dir, "products"))


def silver_regions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions_silver(read_landing(_session(spark), tables_dir, "regions"))


def customers_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after every landed load. The landed tables promise one
    row per customer and load, so this read-only derivation skips the load check
    that the dimension job runs."""
    return customer_dimension(silver_customers_of(spark, tables_dir), validate=False)


def products_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after every landed change (read-only, unchecked: the
    landed tables promise one row per product and change time)."""
    return product_dimension(product_stage(silver_products_of(spark, tables_dir)), validate=False)


def fact_of(
    spark: SparkSession,
    tables_dir: str,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    attributes: Sequence[str] = ORDER_ATTRIBUTES,
) -> DataFrame:
    """The order fact with the keys of the given dimensions and the given attributes of orders;
    a report builds only those that it reads."""
    return fact_rows(latest_orders(silver_orders_of(spark, tables_dir), attributes), customers, products)


# Landing audits.

def customer_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.customer_change_classes(read_landing(_session(spark), tables_dir, "customers"))


def customer_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.customer_load_summary(read_landing(_session(spark), tables_dir, "customers"))


def order_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_load_summary(read_landing(_session(spark), tables_dir, "orders"))


def orders_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orders_file_audit(read_landing(_session(spark), tables_dir, "orders"))


def unparsed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unparsed_order_dates(read_landing(_session(spark), tables_dir, "orders"))


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_order_arrivals(read_landing(_session(spark), tables_dir, "orders"))


def duplicate_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_order_versions(read_landing(_session(spark), tables_dir, "orders"))


def late_arriving_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = _session(spark)
    return audits.late_arriving_customers(
        read_landing(spark, tables_dir, "orders"), read_landing(spark, tables_dir, "customers")
    )


# Silver lookups and rankings.

def customers_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.customers_per_domain(silver_customers_of(spark, tables_dir))


def customers_of_domain(spark: SparkSession, tables_dir: str, domain: str = LISTED_DOMAIN) -> DataFrame:
    return audits.customers_of_domain(silver_customers_of(spark, tables_dir), domain)


def brand_upper_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = _session(spark)
    name = register_upper_function(spark, UPPER_FUNCTION)
    return audits.brand_upper_names(spark, silver_products_of(spark, tables_dir), name)


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rule_violation_counts(silver_products_of(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.preview_rows(silver_orders_of(spark, tables_dir), 10)


def unique_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unique_row_ids(silver_customers_of(spark, tables_dir))


def orders_dense_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orders_dense_rank_by_year(silver_orders_of(spark, tables_dir))


def orders_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orders_rank_by_year(silver_orders_of(spark, tables_dir))


def orders_row_number_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orders_row_number_by_year(silver_orders_of(spark, tables_dir))


def orders_year_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orders_year_rankings(silver_orders_of(spark, tables_dir))


def top_orders_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.top_orders_per_year(silver_orders_of(spark, tables_dir), 3)


# Star-schema analytics.

def star_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = customers_of(spark, tables_dir)
    products = products_of(spark, tables_dir)
    return reports.star_schema_report(fact_of(spark, tables_dir, customers, products), products, customers)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_order_summary(fact_of(spark, tables_dir, customers_of(spark, tables_dir)))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = customers_of(spark, tables_dir)
    return reports.top_customers_by_revenue(fact_of(spark, tables_dir, customers), customers, 10)


def monthly_order_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_order_trend(fact_of(spark, tables_dir, customers_of(spark, tables_dir)))


def revenue_by_year_brand_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = products_of(spark, tables_dir)
    return reports.revenue_by_year_brand_rollup(fact_of(spark, tables_dir, products=products), products)


def brand_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_price_summary(products_of(spark, tables_dir))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = customers_of(spark, tables_dir)
    return reports.revenue_by_region(fact_of(spark, tables_dir, customers), customers, silver_regions_of(spark, tables_dir))


def customers_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customers_per_region(customers_of(spark, tables_dir), silver_regions_of(spark, tables_dir))


def coupon_usage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.coupon_usage_by_year(fact_of(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(fact_of(spark, tables_dir, customers_of(spark, tables_dir)))


def top_products_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = products_of(spark, tables_dir)
    return reports.top_products_per_brand(fact_of(spark, tables_dir, products=products), products, 3)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_of(spark, tables_dir, customers_of(spark, tables_dir), products_of(spark, tables_dir), FACT_SOURCE_KEYS)
    return reports.products_bought_together(fact, GUEST_ACCOUNT, 5)


def products_as_of(spark: SparkSession, tables_dir: str, as_of: str = CATALOGUE_AS_OF) -> DataFrame:
    return reports.products_as_of(products_of(spark, tables_dir), as_of)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_price_history(products_of(spark, tables_dir))


def fact_orders_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = products_of(spark, tables_dir)
    return reports.fact_orders_point_in_time(fact_of(spark, tables_dir, products=products), products)


def orphan_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = customers_of(spark, tables_dir)
    products = products_of(spark, tables_dir)
    return reports.orphan_order_keys(fact_of(spark, tables_dir, customers, products, FACT_SOURCE_KEYS))


def revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = customers_of(spark, tables_dir)
    return reports.revenue_by_segment(fact_of(spark, tables_dir, customers), customers)


def category_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = products_of(spark, tables_dir)
    return reports.category_revenue_by_year(fact_of(spark, tables_dir, products=products), products)
