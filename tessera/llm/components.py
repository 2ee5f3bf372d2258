"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import new_run_folder


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with m, the lowest of u and all its partners v."""
    lowest = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(lowest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _with_lowest(down)
    onward = near.select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = near.select("u", F.col("m").alias("v"))
    return onward.union(own).where("u <> v").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of longs) that is not itself a root.

    root is the lowest node reachable. Each round links every node to the
    lowest node it knows of, so chains shorten geometrically; a round's links
    are written to the shared folder, which cuts the lineage. An empty link
    table gives an empty result; nulls and self-links take no part.
    """
    folder = new_run_folder(spark, "components")
    u, v = edges.columns
    now = edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u <> v")
    before, number = None, 0
    while True:
        _small_star(now if number == 0 else _large_star(now)).write.parquet(f"{folder}/{number}")
        now = spark.read.parquet(f"{folder}/{number}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, number = state, number + 1
