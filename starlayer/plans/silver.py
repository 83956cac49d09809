"""Silver layer: cleaned and enriched copies of the bronze datasets.

Each ``*_silver`` function is a pure DataFrame transform; one output row per input
row, nothing deduplicated. The ``run_*`` jobs read bronze, apply the transform,
replace the silver table with a new snapshot and register it in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.catalog_functions import call_catalog_function, register_discount_function
from starlayer.functions.dates import parse_iso_timestamp
from starlayer.functions.text import email_domain, full_name

RESCUE_COL = "_rescued_data"
INGEST_BATCH_COL = "ingest_batch"

# Columns that only exist in bronze: the rescue column and the ingest batch id.
BRONZE_ONLY = (RESCUE_COL, INGEST_BATCH_COL)


def orders_silver(bronze_orders: DataFrame) -> DataFrame:
    """Type the order date (NULL when unreadable) and add its UTC calendar year."""
    df = bronze_orders.drop(*BRONZE_ONLY)
    df = df.withColumn("order_date", parse_iso_timestamp("order_date"))
    return df.withColumn("year", F.year("order_date").cast("int"))


def customers_silver(bronze_customers: DataFrame) -> DataFrame:
    """Add the mail domain and full name; drop the name parts."""
    df = bronze_customers.drop(*BRONZE_ONLY)
    df = df.withColumns(
        {
            "email_domain": email_domain("email"),
            "full_name": full_name("first_name", "last_name"),
        }
    )
    return df.drop("first_name", "last_name")


def products_silver(bronze_products: DataFrame, discount_function: str | None = None) -> DataFrame:
    """Add ``discounted_price``. With ``discount_function`` the named catalog function
    computes it (Catalyst inlines the function body); without, the same expression is
    written directly."""
    df = bronze_products.drop(*BRONZE_ONLY)
    if discount_function:
        price = call_catalog_function(discount_function, F.col("price"))
    else:
        price = F.col("price") * F.lit(0.95)
    return df.withColumn("discounted_price", price)


def regions_silver(bronze_regions: DataFrame) -> DataFrame:
    """The region list without bronze-only columns."""
    return bronze_regions.drop(*BRONZE_ONLY)


def prepare_discount_function(spark: SparkSession, schema: str, name: str = "discount_func") -> str:
    """Create or replace the discount function in ``schema`` and return its name."""
    return register_discount_function(spark, f"{schema}.{name}")
