"""Upserts and updates as DataFrame operators.

Parquet tables have no row-level MERGE or UPDATE, so each returns the table's
next state as a DataFrame; writing it is a separate step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def _not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def conform_to(source: DataFrame, target: DataFrame) -> DataFrame:
    """Select and cast ``source`` to the target's columns and types."""
    return source.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])


def check_unambiguous(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise when two source rows share a key that some target row holds."""
    repeated = (
        source.where(_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    hit = repeated.join(target.where(_not_null(keys)).select(*keys).distinct(), keys, "left_semi")
    found = hit.limit(1).collect()
    if found:
        raise AmbiguousMergeError(f"several source rows match the target row with key {found[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """MERGE semantics: matched target rows replaced whole, the rest inserted.

    A NULL key never matches, so such source rows are inserted and such
    target rows kept. Every target row with a matching key is replaced, so a
    key held by two target rows yields two copies of its source row. Unmatched
    repeated source keys are all inserted. Nothing is deleted. With ``check``
    the merge raises when several source rows match one target row. The
    result has the target's columns and types.
    """
    src = conform_to(source, target)
    if check:
        check_unambiguous(target, src, keys)
    live = _not_null(keys)
    src_keys = src.where(live).select(*keys).distinct()
    kept = target.join(src_keys, keys, "left_anti")
    held = target.where(live).groupBy(*keys).agg(F.count(F.lit(1)).alias("_held"))
    placed = (
        src.join(held, keys, "left")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("_held"), F.lit(1)).cast("int"))))
        .select(*target.columns)
    )
    return kept.select(*target.columns).unionByName(placed)


def upsert_counts(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[int, int]:
    """(target rows replaced, source rows inserted) for :func:`upsert`; one aggregate row."""
    live = _not_null(keys)
    held = target.where(live).groupBy(*keys).agg(F.count(F.lit(1)).alias("_held"))
    row = source.join(held, keys, "left").agg(
        F.coalesce(F.sum("_held"), F.lit(0)).alias("updated"),
        F.count_if(F.col("_held").isNull()).alias("inserted"),
    ).first()
    return int(row["updated"]), int(row["inserted"])


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; NULL conditions change nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()})
