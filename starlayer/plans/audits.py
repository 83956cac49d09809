"""Audits of landed data and of the silver tables: what each load brought, what
changed, what could not be read, and simple lookups over silver data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.dates import micros_between, parse_iso_timestamp, whole_days_between
from starlayer.operators.keys import with_unique_row_id
from starlayer.operators.quality import violation_counts
from starlayer.operators.ranking import add_rankings, top_with_ties
from starlayer.operators.versions import classify_changes
from starlayer.plans.gold import CUSTOMER_COMPARED, ORDER_COMPARED, PRODUCT_RULES

LATE_AFTER_MICROS = 28 * 86400 * 1_000_000  # four weeks


def customer_change_classes(landing_customers: DataFrame) -> DataFrame:
    """Per (load, customer): new, changed or unchanged against its previous load."""
    return classify_changes(landing_customers, ["customer_id"], "landed_at", CUSTOMER_COMPARED)


def _load_summary(landing: DataFrame, key: str, compared: list[str], labels: tuple[str, str, str]) -> DataFrame:
    classes = classify_changes(landing, [key], "landed_at", compared, labels=labels)
    per_class = classes.groupBy("landed_at").agg(
        *[F.count_if(F.col("change_class") == lab).alias(lab) for lab in labels]
    )
    rows = landing.groupBy(F.col("landed_at").alias("__sl_load")).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(per_class, rows["__sl_load"] == per_class["landed_at"]).select(
        "landed_at", "rows", *labels
    )


def customer_load_summary(landing_customers: DataFrame) -> DataFrame:
    """Per customer load: rows and counts of new, changed and unchanged customers."""
    out = _load_summary(landing_customers, "customer_id", CUSTOMER_COMPARED, ("new", "changed", "unchanged"))
    return out.select(
        "landed_at",
        "rows",
        F.col("new").alias("new_customers"),
        F.col("changed").alias("changed_customers"),
        F.col("unchanged").alias("unchanged_customers"),
    )


def order_load_summary(landing_orders: DataFrame) -> DataFrame:
    """Per order load: rows and counts of new, updated and unchanged orders."""
    out = _load_summary(landing_orders, "order_id", ORDER_COMPARED, ("new", "updated", "unchanged"))
    return out.select(
        "landed_at",
        "rows",
        F.col("new").alias("new_orders"),
        F.col("updated").alias("updated_orders"),
        F.col("unchanged").alias("unchanged_orders"),
    )


def orders_file_audit(landing_orders: DataFrame) -> DataFrame:
    """Per landed order file: rows, distinct orders, date range, unreadable and late dates."""
    parsed = landing_orders.select(
        "source_file",
        "landed_at",
        "order_id",
        "order_date",
        parse_iso_timestamp("order_date").alias("__sl_ts"),
    )
    per_order = parsed.groupBy("source_file", "order_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("__sl_ts").alias("min_ts"),
        F.max("__sl_ts").alias("max_ts"),
        F.count_if(F.col("order_date").isNotNull() & F.col("__sl_ts").isNull()).alias("unparsed"),
        F.count_if(micros_between("__sl_ts", "landed_at") > F.lit(LATE_AFTER_MICROS)).alias("late"),
    )
    return per_order.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.min("min_ts").alias("min_order_date"),
        F.max("max_ts").alias("max_order_date"),
        F.sum("unparsed").cast("bigint").alias("unparsed_dates"),
        F.sum("late").cast("bigint").alias("late_rows"),
    )


def unparsed_order_dates(landing_orders: DataFrame) -> DataFrame:
    """Order rows whose date text is present but unreadable, text kept as landed."""
    return landing_orders.where(
        F.col("order_date").isNotNull() & parse_iso_timestamp("order_date").isNull()
    ).select("order_id", "order_date", "source_file", "landed_at")


def late_order_arrivals(landing_orders: DataFrame) -> DataFrame:
    """Per order year: rows, rows landed over four weeks late, and the longest delay."""
    parsed = landing_orders.select("landed_at", parse_iso_timestamp("order_date").alias("ts")).where(
        F.col("ts").isNotNull()
    )
    return parsed.groupBy(F.year("ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(micros_between("ts", "landed_at") > F.lit(LATE_AFTER_MICROS)).alias("late_rows"),
        F.max(whole_days_between("ts", "landed_at")).alias("max_delay_days"),
    )


def duplicate_order_versions(landing_orders: DataFrame) -> DataFrame:
    """Orders landed in two or more loads, with how many distinct contents they had."""
    per_load = landing_orders.select("order_id", "landed_at", *ORDER_COMPARED).dropDuplicates(
        ["order_id", "landed_at"]
    )
    return (
        per_load.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.struct(*ORDER_COMPARED)).alias("contents"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("versions") >= 2)
    )


def late_arriving_customers(landing_orders: DataFrame, landing_customers: DataFrame) -> DataFrame:
    """Orders whose buyer's first customer record landed after the order did."""
    known_buyer = landing_orders.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != -1))
    first_order_row = known_buyer.groupBy("order_id").agg(
        F.min_by(F.struct("customer_id", "landed_at"), F.col("landed_at")).alias("r")
    ).select("order_id", "r.customer_id", F.col("r.landed_at").alias("order_landed_at"))
    first_customer = landing_customers.groupBy(F.col("customer_id").alias("__sl_cid")).agg(
        F.min("landed_at").alias("customer_landed_at")
    )
    joined = first_order_row.join(first_customer, first_order_row["customer_id"] == first_customer["__sl_cid"])
    return joined.where(F.col("customer_landed_at") > F.col("order_landed_at")).select(
        "order_id",
        "customer_id",
        "order_landed_at",
        "customer_landed_at",
        whole_days_between("order_landed_at", "customer_landed_at").alias("wait_days"),
    )


def rule_violation_counts(silver_products: DataFrame, rules=None) -> DataFrame:
    """Per quality rule, the product changes failing it, and an ``all`` row."""
    return violation_counts(silver_products, rules or PRODUCT_RULES)


def customers_per_domain(silver_customers: DataFrame) -> DataFrame:
    """Distinct customers per mail domain, largest first."""
    pairs = silver_customers.select("email_domain", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    counts = pairs.groupBy("email_domain").agg(F.count(F.lit(1)).alias("customers_count"))
    return counts.orderBy(F.desc("customers_count"), F.asc_nulls_last("email_domain"))


def customers_of_domain(silver_customers: DataFrame, domain: str) -> DataFrame:
    """Every silver customer record whose mail domain equals ``domain`` exactly."""
    return silver_customers.where(F.col("email_domain") == F.lit(domain))


def brand_upper_names(spark: SparkSession, silver_products: DataFrame, function_name: str) -> DataFrame:
    """Each distinct brand with its upper case, computed by the named function from
    SQL. The function runs after ``DISTINCT``, on one row per brand."""
    view = f"sl_brands_{uuid.uuid4().hex}"
    silver_products.select("brand").distinct().createOrReplaceTempView(view)
    return spark.sql(f"SELECT brand, {function_name}(brand) AS brand_upper FROM {view}")


def preview_rows(silver: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look; reads only as many input splits as needed."""
    return silver.limit(n)


def unique_row_ids(silver_customers: DataFrame) -> DataFrame:
    """Every silver customer row with a unique 64-bit ``row_id``."""
    return with_unique_row_id(silver_customers, "row_id")


_RANK_COLUMNS = ["order_id", "landed_at", "year", "total_amount"]


def orders_year_rankings(silver_orders: DataFrame, dense: bool = True, rank: bool = True, row_number: bool = True):
    """Silver orders with dense rank (``flag``), rank (``rank_flag``) and row number
    (``row_flag``) by year and amount, largest first, NULL amounts last. The row
    number breaks ties by order id, then landing time."""
    ranked = add_rankings(
        silver_orders,
        partition_by=["year"],
        order_by=["total_amount"],
        descending=True,
        tie_breakers=["order_id", "landed_at"],
        dense_rank_col="flag" if dense else None,
        rank_col="rank_flag" if rank else None,
        row_number_col="row_flag" if row_number else None,
    )
    added = [c for c, on in (("flag", dense), ("rank_flag", rank), ("row_flag", row_number)) if on]
    return ranked.select(*silver_orders.columns, *added)


def orders_dense_rank_by_year(silver_orders: DataFrame) -> DataFrame:
    return orders_year_rankings(silver_orders, rank=False, row_number=False).select(*_RANK_COLUMNS, "flag")


def orders_rank_by_year(silver_orders: DataFrame) -> DataFrame:
    return orders_year_rankings(silver_orders, dense=False, row_number=False).select(*_RANK_COLUMNS, "rank_flag")


def orders_row_number_by_year(silver_orders: DataFrame) -> DataFrame:
    return orders_year_rankings(silver_orders, dense=False, rank=False).select(*_RANK_COLUMNS, "row_flag")


def top_orders_per_year(silver_orders: DataFrame, k: int = 3) -> DataFrame:
    """Rows among the ``k`` largest amounts of their year, ties included."""
    dated = silver_orders.where(F.col("year").isNotNull())
    top = top_with_ties(dated, ["year"], ["total_amount"], k, rank_col="rank_flag")
    return top.select("year", "order_id", "landed_at", "total_amount", "rank_flag")
