"""Table versions and history from append-only change rows.

A change row is a full row image with its row key, ``version``, ``operation``
and ``changed_at``. The table at version v is, per key, the image with the
greatest version not above v.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.dedupe import latest_per_key


def as_of(changes: DataFrame, keys: list[str], version: int, version_col: str = "version") -> DataFrame:
    """State of the table at ``version``: latest change row per key up to it."""
    upto = changes.where(F.col(version_col) <= F.lit(version))
    return latest_per_key(upto, keys, [version_col])


def bag_difference(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows that two tables hold a different number of times, NULL equal to NULL.

    ``change`` is 'added' if ``newer`` holds more copies, else 'removed';
    ``copies`` is the difference. Removing and adding them turns ``older`` into ``newer``.
    """
    sides = older.withColumn("_n", F.lit(-1)).unionByName(newer.withColumn("_n", F.lit(1)))
    counts = sides.groupBy(*older.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counts.select(*older.columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies"))


def table_detail(df: DataFrame) -> DataFrame:
    """Files, bytes and rows of a table read from storage."""
    per_file = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).groupBy("f").agg(
        F.max("s").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return per_file.agg(
        F.count(F.lit(1)).cast("long").alias("num_files"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_in_bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("num_rows"),
    )
