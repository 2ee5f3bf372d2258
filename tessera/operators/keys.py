"""Surrogate keys and high-water marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.ordering import asc_first, number_rows


def assign_keys(df: DataFrame, order_by: list, name: str, start: int = 0, unique: bool = True) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in ``order_by`` order, NULL first.

    String column names sort ascending with NULL first; Column expressions are
    used as given. Keys are assigned to distinct members, so the order is
    expected to be total (``unique``); pass ``unique=False`` otherwise.
    """
    order = [asc_first(c)[0] if isinstance(c, str) else c for c in order_by]
    return number_rows(df, order, name, start=start, unique=unique)


def sparse_keys(df: DataFrame, name: str) -> DataFrame:
    """Unique positive keys with gaps, with no ordering step.

    Values depend on how the data is split; only uniqueness and positivity hold.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(1))


def high_water(df: DataFrame, column: str, default) -> object:
    """Greatest value of ``column``, or ``default`` when empty or all NULL.

    One aggregate row crosses to the driver.
    """
    row = df.agg(F.max(column).alias("m")).first()
    return default if row is None or row["m"] is None else row["m"]
