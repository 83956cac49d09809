"""Gold layer: the star schema built from silver data.

* ``customer_dimension``: type 1, one row per customer, consecutive surrogate keys.
* ``product_stage`` / ``product_dimension``: validated product changes and their
  type-2 history.
* ``fact_rows``: the latest version of each order with natural keys swapped for
  dimension keys.

These are set-based builds. The stateful jobs in ``starlayer.plans.pipeline`` and
``starlayer.streaming`` apply the same functions load by load and batch by batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.lookup import lookup_key
from starlayer.operators.quality import keep_passing
from starlayer.operators.scd import current_versions, scd1_apply_loads, scd2_history
from starlayer.operators.versions import latest_per_key

# Quality rules a product change must pass to reach the dimension: name -> predicate.
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}

# Product columns whose change opens a new version.
PRODUCT_TRACKED = ["product_name", "brand", "price", "category", "discounted_price"]

# Customer columns kept in the dimension besides the keys and audit stamps.
CUSTOMER_ATTRIBUTES = ["email", "segment", "region_id", "email_domain", "full_name"]

# Landing columns that decide whether a re-sent customer or order changed.
CUSTOMER_COMPARED = ["first_name", "last_name", "email", "segment", "region_id"]
ORDER_COMPARED = ["customer_id", "product_id", "order_date", "total_amount", "coupon_code"]

FACT_COLUMNS = [
    "order_id",
    "customer_key",
    "product_key",
    "order_date",
    "year",
    "total_amount",
    "coupon_code",
]
# The keys that orders came with, for following up those that no dimension knows.
FACT_SOURCE_KEYS = ["customer_id", "product_id"]
# What the fact takes from an order, besides its id.
ORDER_ATTRIBUTES = [*FACT_SOURCE_KEYS, "order_date", "year", "total_amount", "coupon_code"]

DIM_PRODUCT_COLUMNS = ["product_id", *PRODUCT_TRACKED, "valid_from", "valid_to"]


def customer_dimension(
    silver_customers: DataFrame, current: DataFrame | None = None, validate: bool = True
) -> DataFrame:
    """Merge every load in ``silver_customers`` (one load per ``landed_at``) into
    ``current`` (or into an empty dimension) and return the new dimension."""
    return scd1_apply_loads(
        current,
        silver_customers,
        key_col="customer_id",
        load_col="landed_at",
        attribute_cols=CUSTOMER_ATTRIBUTES,
        surrogate_col="customer_key",
        validate=validate,
    )


def product_stage(silver_products: DataFrame) -> DataFrame:
    """Product changes passing every rule in ``PRODUCT_RULES``."""
    return keep_passing(silver_products, PRODUCT_RULES)


def product_dimension(stage: DataFrame, validate: bool = True) -> DataFrame:
    """Type-2 product history from validated changes, sequenced by ``changed_at``."""
    return scd2_history(stage, ["product_id"], "changed_at", PRODUCT_TRACKED, validate=validate)


def latest_orders(silver_orders: DataFrame, attributes: Sequence[str] = ORDER_ATTRIBUTES) -> DataFrame:
    """One row per order: its most recently landed version, with the given attributes.

    All columns of a version travel together, so those that nobody reads are left out first."""
    return latest_per_key(silver_orders.select("order_id", *attributes, "landed_at"), ["order_id"], "landed_at")


def fact_rows(orders: DataFrame, customers: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Swap natural keys of ``orders`` (one row per order) for dimension keys.

    ``customer_key`` comes from the customer dimension (NULL when the buyer is NULL or
    unknown, -1 included). ``product_key`` is the product id when the product
    dimension has a current version for it, else NULL; only current versions are
    looked up, so older versions never duplicate an order. The key of a dimension that
    isn't given is left out.
    """
    fact = orders
    if customers is not None:
        fact = lookup_key(fact, customers, "customer_id", "customer_id", "customer_key", "customer_key")
    if products is not None:
        current_ids = current_versions(products).select("product_id")
        fact = lookup_key(fact, current_ids, "product_id", "product_id", "product_id", "product_key")
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns], *FACT_SOURCE_KEYS)
