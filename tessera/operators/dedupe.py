"""Keeping one row per key and whole-row distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys`` value: the greatest by ``order``, then the other columns.

    Columns compare greatest first with NULL lowest, in the order given, then
    every remaining column in table order, so the choice is repeatable and
    exact repeats collapse. NULL keys form one group. This is a grouped
    ``max`` over a struct, so Spark combines rows map-side before the shuffle:
    a key holding a third of the rows costs one partial row per task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = [c for c in order if c not in keys] + rest
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in ranked]).select(*df.columns)
