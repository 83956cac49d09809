"""Column-level functions: dates, text, money and named catalog functions."""

from starlayer.functions.catalog_functions import (
    call_catalog_function,
    register_discount_function,
    register_upper_function,
)
from starlayer.functions.dates import (
    is_unparsed_date,
    month_start,
    parse_iso_timestamp,
    micros_between,
    whole_days_between,
)
from starlayer.functions.text import email_domain, full_name

__all__ = [
    "call_catalog_function",
    "email_domain",
    "full_name",
    "is_unparsed_date",
    "month_start",
    "parse_iso_timestamp",
    "register_discount_function",
    "register_upper_function",
    "micros_between",
    "whole_days_between",
]
