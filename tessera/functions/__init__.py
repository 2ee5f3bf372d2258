"""Scalar column functions, header cleaning and SQL functions."""

from tessera.functions.headers import clean_header, clean_headers, normalize_headers
from tessera.functions.scalars import (
    discounted,
    email_domain,
    full_name,
    order_year,
    parse_date,
    parse_timestamp,
    stamp,
    to_cents,
    upper_name,
)
from tessera.functions.sql_udf import register_discount_function

__all__ = [
    "clean_header",
    "clean_headers",
    "normalize_headers",
    "discounted",
    "email_domain",
    "full_name",
    "order_year",
    "parse_date",
    "parse_timestamp",
    "stamp",
    "to_cents",
    "upper_name",
    "register_discount_function",
]
