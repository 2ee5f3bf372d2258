"""A discount function defined in SQL, callable from SQL and DataFrames."""

from __future__ import annotations

from pyspark.sql import SparkSession

DISCOUNT_FACTOR = 0.90


def register_discount_function(spark: SparkSession, name: str = "discount_func") -> str:
    """Register ``name(p_price DOUBLE) -> DOUBLE`` returning price times 0.90, unrounded.

    It is a SQL function, so Catalyst inlines its body into the calling plan:
    no Python runs per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_price DOUBLE) "
        f"RETURNS DOUBLE RETURN p_price * {DISCOUNT_FACTOR}"
    )
    return name
