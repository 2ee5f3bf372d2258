"""Global row numbering and ranking without a one-partition window.

``row_number().over(Window.orderBy(k))`` moves every row into one task. Here
rows are range-partitioned on the sort key (Spark samples the key to pick
balanced boundaries), sorted inside each partition and checkpointed to the
shared checkpoint folder, so both later reads see the same partitions. A row's
global position is the number of rows in earlier partitions plus its position
inside its own partition; the per-partition sizes are one row per partition,
so broadcasting them has a proven bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import checkpoint_root

_PART, _ID, _OFF, _SIZE, _TIE = "_nr_part", "_nr_id", "_nr_offset", "_nr_size", "_nr_tie"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_first(*cols) -> list[Column]:
    """Ascending, NULL first (Spark compares strings by code point)."""
    return [_as_col(c).asc_nulls_first() for c in cols]


def desc_last(*cols) -> list[Column]:
    """Greatest first, NULL last."""
    return [_as_col(c).desc_nulls_last() for c in cols]


def number_rows(df: DataFrame, order_by: list[Column], name: str, start=0, partitions: int | None = None,
                unique: bool = False) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row in ``order_by`` order.

    The range-partitioned rows are checkpointed to the shared checkpoint
    folder before they are counted: a second read of an uncheckpointed plan
    could sample different range boundaries, and a reliable checkpoint also
    survives lost executors. With ``unique`` the caller promises that no two
    rows share a sort key; otherwise a per-row tiebreaker makes every key
    distinct, so even a group of identical rows holding a third of the data
    spreads over ranges, and tied rows are numbered in an arbitrary but fixed
    order. ``start`` may be an int or a Column expression.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order_by)
    if not unique:
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        order = order + [F.col(_TIE).asc()]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFF))
    local = F.col(_ID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, start_col.cast("long") + F.col(_OFF) + local + F.lit(1))
        .drop(_PART, _ID, _OFF, _TIE)
    )


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    r = right.select([F.col(c).alias(f"_r_{c}") for c in cols] + [c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def rank_within(df: DataFrame, by: list[str], order_by: list[Column], value_cols: list[str], kind: str, name: str) -> DataFrame:
    """Rank rows inside each ``by`` group, without one task per group.

    ``kind`` is 'row_number' (ties broken by ``order_by`` and then arbitrarily),
    'rank' (ties on ``value_cols`` share the lowest position, gaps follow) or
    'dense_rank' (ties share a rank, no gaps). NULL group values form a group.
    Each group's start is one row, sent to every task, so there should be no
    more groups than fit there: years, not customers.
    """
    group_order = asc_first(*by)
    if kind == "dense_rank":
        distinct = df.select(*by, *value_cols).distinct()
        numbered = number_rows(distinct, group_order + list(order_by), "_pos", unique=True)
        first = F.broadcast(numbered.groupBy(*by).agg(F.min("_pos").alias("_first")))
        ranks = _null_safe_join(numbered, first, by).select(
            *by, *value_cols, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(name)
        )
        return _null_safe_join(df, ranks, by + value_cols)
    numbered = number_rows(df, group_order + list(order_by), "_pos")
    first = F.broadcast(numbered.groupBy(*by).agg(F.min("_pos").alias("_first")))
    if kind == "row_number":
        out = _null_safe_join(numbered, first, by)
        return out.withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int")).drop("_pos", "_first")
    if kind == "rank":
        tie_first = numbered.groupBy(*by, *value_cols).agg(F.min("_pos").alias("_tie_first"))
        ranks = _null_safe_join(tie_first, first, by).select(
            *by, *value_cols, (F.col("_tie_first") - F.col("_first") + 1).cast("int").alias(name)
        )
        return _null_safe_join(numbered.drop("_pos"), ranks, by + value_cols)
    raise ValueError(f"unknown ranking {kind!r}")
