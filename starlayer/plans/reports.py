"""Analytics over the star schema.

Money is summed exactly in cents (DECIMAL). Where a report joins the fact to a
dimension, the fact is first aggregated down to the join key and the grouping
columns: a customer or product holding a large share of the orders (the guest
account, the gift card) then becomes one row before any shuffle join, so no join
partition is skewed and the join moves far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.dates import month_start
from starlayer.functions.money import CENTS, sum_cents, to_cents
from starlayer.operators.lookup import as_of_join
from starlayer.operators.ranking import top_with_ties
from starlayer.operators.scd import current_versions, versions_as_of


def _partial_revenue(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Orders and exact revenue per group of fact rows."""
    return fact.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(to_cents("total_amount")).alias("revenue"),
    )


def _current_brands(products: DataFrame) -> DataFrame:
    return current_versions(products).select(F.col("product_id").alias("__sl_pk"), "brand")


def star_schema_report(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue by order year, current product brand and customer mail
    domain; NULL keys give NULL brand or domain, which form their own groups."""
    partial = _partial_revenue(fact, "year", "product_key", "customer_key")
    brands = _current_brands(products)
    domains = customers.select(F.col("customer_key").alias("__sl_ck"), "email_domain")
    joined = partial.join(brands, partial["product_key"] == brands["__sl_pk"], "left").join(
        domains, partial["customer_key"] == domains["__sl_ck"], "left"
    )
    return joined.groupBy("year", "brand", "email_domain").agg(
        F.sum("orders").cast("bigint").alias("order_count"),
        F.sum("revenue").cast(CENTS).alias("revenue"),
    )


def sales_rows(fact: DataFrame, products: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """One wide row per order of the fact, with the attributes of its customer, the
    customer's region and the current version of its product. An unknown key leaves its
    columns NULL."""
    names = _distinct_regions(regions)
    buyers = customers.join(names, "region_id", "left").select("customer_key", "segment", "email_domain", "region_name")
    items = current_versions(products).select(F.col("product_id").alias("product_key"), "product_name", "brand", "category")
    wide = fact.join(buyers, "customer_key", "left").join(items, "product_key", "left")
    orders = ["order_id", "order_date", "year", "total_amount", "coupon_code"]
    return wide.select(*orders, *buyers.columns[1:], *items.columns[1:])


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per known customer: orders, exact revenue, first and last order date."""
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            sum_cents("total_amount").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Customers whose revenue rank is at most ``k`` (ties at the boundary kept)."""
    revenue = customer_order_summary(fact).where(F.col("revenue").isNotNull()).select("customer_key", "revenue")
    top = top_with_ties(revenue, [], ["revenue"], k, rank_col="revenue_rank")
    names = customers.select(F.col("customer_key").alias("__sl_ck"), "customer_id", "full_name")
    return top.join(names, top["customer_key"] == names["__sl_ck"], "left").select(
        "customer_key", "customer_id", "full_name", "revenue", "revenue_rank"
    )


def monthly_order_trend(fact: DataFrame) -> DataFrame:
    """Orders, exact revenue and distinct active customers per calendar month."""
    per_customer = fact.withColumn("month", month_start("order_date")).groupBy("month", "customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_cents("total_amount")).alias("revenue")
    )
    return per_customer.groupBy("month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(CENTS).alias("revenue"),
        F.count("customer_key").alias("customers"),
    )


def revenue_by_year_brand_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and orders by (year, brand), with a row per year and a grand total.

    ``level`` tells the rows apart, so a NULL year or brand group is never confused
    with a subtotal."""
    partial = _partial_revenue(fact, "year", "product_key")
    brands = _current_brands(products)
    joined = partial.join(brands, partial["product_key"] == brands["__sl_pk"], "left")
    rolled = joined.rollup("year", "brand").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(CENTS).alias("revenue"),
        F.grouping_id().alias("__sl_gid"),
    )
    level = (
        F.when(F.col("__sl_gid") == 0, F.lit("brand"))
        .when(F.col("__sl_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "year", "brand", "orders", "revenue")


def brand_price_summary(products: DataFrame) -> DataFrame:
    """Per brand of the current catalogue: products and min, mean and max price."""
    return (
        current_versions(products)
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
        )
    )


def _distinct_regions(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", "region_name").distinct()


def revenue_by_region(fact: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders and exact revenue per order year and the buyer's home region."""
    partial = _partial_revenue(fact, "year", "customer_key")
    homes = customers.select(F.col("customer_key").alias("__sl_ck"), "region_id")
    names = _distinct_regions(regions).select(F.col("region_id").alias("__sl_rid"), "region_name")
    joined = partial.join(homes, partial["customer_key"] == homes["__sl_ck"], "left")
    per_region = joined.groupBy("year", "region_id").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(CENTS).alias("revenue"),
    )
    return per_region.join(names, per_region["region_id"] == names["__sl_rid"], "left").select(
        "year", "region_id", "region_name", "orders", "revenue"
    )


def customers_per_region(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers per home region, listing empty regions (0) and unknown ones."""
    counts = customers.groupBy("region_id").agg(F.count(F.lit(1)).alias("customers"))
    names = _distinct_regions(regions).select(F.col("region_id").alias("__sl_rid"), "region_name")
    joined = counts.join(names, counts["region_id"] == names["__sl_rid"], "full_outer")
    return joined.select(
        F.coalesce("region_id", "__sl_rid").alias("region_id"),
        "region_name",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def coupon_usage_by_year(fact: DataFrame) -> DataFrame:
    """Orders and exact revenue per coupon code and order year."""
    return (
        fact.where(F.col("coupon_code").isNotNull())
        .groupBy("year", "coupon_code")
        .agg(F.count(F.lit(1)).alias("orders"), sum_cents("total_amount").alias("revenue"))
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by year of first order, and how many of them order in each year."""
    active = (
        fact.where(F.col("customer_key").isNotNull() & F.col("year").isNotNull())
        .select("customer_key", F.col("year").alias("order_year"))
        .distinct()
    )
    cohorts = active.groupBy("customer_key").agg(F.min("order_year").alias("cohort_year"))
    per_year = (
        active.join(cohorts, "customer_key")
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # A cohort is everyone who is active in its own year.
    own_year = F.when(F.col("order_year") == F.col("cohort_year"), F.col("active_customers"))
    size = F.max(own_year).over(Window.partitionBy("cohort_year"))
    return per_year.select("cohort_year", "order_year", size.alias("cohort_size"), "active_customers")


def top_products_per_brand(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Products whose revenue rank within their brand and year is at most ``k``."""
    partial = (
        fact.where(F.col("year").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("year", "product_key")
        .agg(sum_cents("total_amount").alias("revenue"))
    )
    brands = _current_brands(products).where(F.col("brand").isNotNull())
    revenue = partial.join(brands, partial["product_key"] == brands["__sl_pk"], "inner").where(
        F.col("revenue").isNotNull()
    )
    # One row per product here: the window holds a brand's products for one year.
    w = Window.partitionBy("year", "brand").orderBy(F.desc("revenue"))
    ranked = revenue.withColumn("product_rank", F.rank().over(w)).where(F.col("product_rank") <= k)
    return ranked.select("year", "brand", "product_key", "revenue", F.col("product_rank").cast("int"))


def products_bought_together(fact: DataFrame, shared_account: int, k: int = 5) -> DataFrame:
    """For each product, the ``k`` other products whose buyers overlap most with its own.

    ``overlap`` is the number of customers who bought both over that of customers who bought
    either. Orders without a known customer or product don't count, nor do those of
    ``shared_account``, which stands for many people. Of equal products the smaller key comes first.

    Customers are joined with themselves, which makes a row for each two products of a customer;
    those are counted before they are shuffled, so what moves is at most the pairs of each task.
    """
    known = fact.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull() & (F.col("customer_id") != shared_account))
    bought = known.select("customer_key", "product_key").distinct()
    buyers = bought.groupBy("product_key").agg(F.count("*").alias("buyers"))
    others = bought.withColumnRenamed("product_key", "other_product_key")
    pairs = bought.join(others, "customer_key").where("product_key < other_product_key")
    shared = pairs.groupBy("product_key", "other_product_key").agg(F.count("*").alias("shared_buyers"))
    other_buyers = buyers.toDF("other_product_key", "other_buyers")
    either = F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")
    scored = shared.join(buyers, "product_key").join(other_buyers, "other_product_key").withColumn("overlap", F.col("shared_buyers") / either)
    side = lambda one, other: F.struct(F.col(one).alias("product_key"), F.col(other).alias("other_product_key"))
    sides = F.explode(F.array(side("product_key", "other_product_key"), side("other_product_key", "product_key")))
    listed = scored.select(sides.alias("side"), "shared_buyers", "overlap").select("side.*", "shared_buyers", "overlap")
    best_first = Window.partitionBy("product_key").orderBy(F.desc("overlap"), "other_product_key")
    placed = listed.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    return placed.select("product_key", "position", "other_product_key", "shared_buyers", "overlap")


def products_as_of(products: DataFrame, as_of: str) -> DataFrame:
    """The catalogue as it stood at instant ``as_of``."""
    return versions_as_of(products, as_of).select(
        "product_id", "product_name", "brand", "price", "category", "valid_from"
    )


def product_price_history(products: DataFrame) -> DataFrame:
    """Every version whose price differs from the previous version's price."""
    w = Window.partitionBy("product_id").orderBy("valid_from")
    prev_price = F.lag("price").over(w)
    has_prev = F.lag(F.lit(True)).over(w)
    hist = products.select(
        "product_id",
        "valid_from",
        "price",
        prev_price.alias("old_price"),
        has_prev.alias("__sl_has_prev"),
    ).where(F.col("__sl_has_prev").isNotNull() & ~F.col("price").eqNullSafe(F.col("old_price")))
    pct = F.when(
        F.col("old_price").isNotNull() & F.col("price").isNotNull() & (F.col("old_price") != 0),
        F.lit(100.0) * (F.col("price") - F.col("old_price")) / F.col("old_price"),
    )
    return hist.select(
        "product_id",
        F.col("valid_from").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
        pct.alias("change_pct"),
    )


def fact_orders_point_in_time(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with the product version valid when it was placed."""
    joined = as_of_join(
        fact.select("order_id", "product_key", "order_date"),
        products,
        fact_key_col="product_key",
        fact_time_col="order_date",
        version_key_col="product_id",
        select={"valid_from": "version_from", "price": "price_at_order", "brand": "brand_at_order"},
    )
    return joined.select("order_id", "product_key", "order_date", "version_from", "price_at_order", "brand_at_order")


def orphan_order_keys(fact: DataFrame) -> DataFrame:
    """Fact orders with an unresolved customer or product key, and why."""
    def issue(natural: str, key: str):
        return F.when(F.col(natural).isNull(), F.lit("missing")).when(F.col(key).isNull(), F.lit("unknown"))

    return fact.where(F.col("customer_key").isNull() | F.col("product_key").isNull()).select(
        "order_id",
        "customer_id",
        "product_id",
        issue("customer_id", "customer_key").alias("customer_issue"),
        issue("product_id", "product_key").alias("product_issue"),
    )


def revenue_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and exact revenue per order year and the buyer's customer segment
    (from the type-1 dimension; NULL for unknown buyers or segments)."""
    partial = _partial_revenue(fact, "year", "customer_key")
    segments = customers.select(F.col("customer_key").alias("__sl_ck"), "segment")
    joined = partial.join(segments, partial["customer_key"] == segments["__sl_ck"], "left")
    return joined.groupBy("year", "segment").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(CENTS).alias("revenue"),
    )


def category_revenue_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and exact revenue per order year and the current product category
    (NULL for unresolved products or categories)."""
    partial = _partial_revenue(fact, "year", "product_key")
    categories = current_versions(products).select(F.col("product_id").alias("__sl_pk"), "category")
    joined = partial.join(categories, partial["product_key"] == categories["__sl_pk"], "left")
    return joined.groupBy("year", "category").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(CENTS).alias("revenue"),
    )
