"""Reading landed datasets.

A landing root holds one Parquet dataset per source: ``landing_orders``,
``landing_customers``, ``landing_products`` and ``landing_regions``. Schemas come
from the Parquet footers; only the columns a query uses are read, and filters on
stored columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATASETS = ("orders", "customers", "products", "regions")


def landing_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/landing_{dataset}.parquet"


def read_landing(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """All landed rows of one dataset (``orders``, ``customers``, ``products`` or
    ``regions``), values as landed."""
    if dataset not in DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {DATASETS}")
    return spark.read.parquet(landing_path(root, dataset))
