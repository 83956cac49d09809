"""Named, reusable functions callable from SQL and from the DataFrame API.

Two kinds are offered:

* a SQL function stored in the catalog (``CREATE OR REPLACE FUNCTION``). Catalyst
  inlines its body, so calling it costs the same as writing the expression;
* a Python function registered by name for the session. It runs as an Arrow-batched
  pandas UDF, never row by row, and is meant for places where a built-in expression
  cannot express the semantics or where it runs on few rows (for example after a
  ``DISTINCT``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

DISCOUNT_RATE = 0.95


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_discount_function(spark: SparkSession, qualified_name: str, rate: float = DISCOUNT_RATE) -> str:
    """Create or replace ``qualified_name(p_price DOUBLE) RETURNS DOUBLE`` = price * rate.

    The schema part of the name is created when missing. The result is not rounded
    and NULL in gives NULL out. Returns the name for use in SQL text.
    """
    if "." in qualified_name:
        schema = qualified_name.rsplit(".", 1)[0]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {_quote(qualified_name)}(p_price DOUBLE) "
        f"RETURNS DOUBLE RETURN p_price * {float(rate)!r}"
    )
    return qualified_name


def call_catalog_function(qualified_name: str, *args: Column | str) -> Column:
    """Call a catalog function from the DataFrame API."""
    return F.call_function(qualified_name, *args)


@pandas_udf(StringType())
def _unicode_upper(values: pd.Series) -> pd.Series:
    # Full Unicode upper case: one letter may become several ("ß" -> "SS").
    return values.str.upper()


def register_upper_function(spark: SparkSession, name: str) -> str:
    """Register a session function ``name(p_brand STRING) RETURNS STRING`` doing a
    full Unicode upper case, NULL in and NULL out. Returns the name."""
    spark.udf.register(name, _unicode_upper)
    return name
