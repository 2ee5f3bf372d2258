"""Exact top-k inner-product search over a pivot-distance index.

Vectors get one extra coordinate that gives all of them the same length, which
turns the largest inner product into the smallest distance. Each vector is
keyed by its nearest pivot and its distance to it, in rings of equal counts.
By the triangle inequality a ring whose distances lie in [low, high] holds
nothing nearer to a query than max(low - d, d - high), d being the query's
distance to that pivot. A query first searches the ring with the lowest such
bound, which gives it a k-th best distance, and then every ring whose bound
does not exceed that distance. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.session import configure, new_run_folder, source_path

SLACK = 1e-6


def scaled(column: str, factor: int = 256) -> Column:
    """floor(factor * x) of each component; null if the vector or any component is null or not finite."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(column, lambda x: F.floor(x.cast("double") * factor).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _packed(group: str, size: int, width: int):
    """Packs sorted rows of the same ring into blocks of at most ``size`` vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ring, rows in b.groupby(group, sort=False):
                for at in range(0, len(rows), size):
                    part = rows.iloc[at : at + size]
                    yield pd.DataFrame({"ring": [ring], "ids": [np.concatenate(part["ids"].to_list()).tolist()],
                                        "counts": [part["ids"].map(len).tolist()],
                                        "cells": [_matrix(part["vector"], width).tobytes()], "limits": [part["limit"].tolist()]})

    return run


BLOCKS = "ring int, ids array<long>, counts array<int>, cells binary, limits array<double>"


def _best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    order = np.lexsort((ids, -scores, owner))
    owner, ids, scores = owner[order], ids[order], scores[order]
    first = np.searchsorted(owner, owner)
    keep = np.arange(len(owner)) - first < k
    return pd.DataFrame({"query": owner[keep], "vec_id": ids[keep], "score": scores[keep].astype(np.int64)})


def _scores(k: int, width: int, longest: float):
    """The k best of a vector block for each query of a query block, within the query's limit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                asked = np.frombuffer(r.asked).reshape(-1, width)
                cells = np.frombuffer(r.cells).reshape(-1, width)
                products = asked @ cells.T
                floor = np.array(r.limits, float)[:, None]  # the lowest inner product that still matters
                top = min(k, products.shape[1])
                kth = -np.partition(-products, top - 1, axis=1)[:, top - 1 : top]
                query, at = np.nonzero((products >= kth) & (products >= floor))
                counts = np.array(r.counts)
                start = np.cumsum(counts) - counts
                each = counts[at]
                ids = np.array(r.ids)[np.repeat(start[at], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)]
                yield _best(np.repeat(np.array(r.queries)[query], each), ids, np.repeat(products[query, at], each), k)

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    factor: int = 256, pivots: int = 16, rings: int = 8, block: int = 512,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each row of ``queries``, itself left out.

    Both tables hold ids and vectors; components become floor(factor * x) and
    scores are exact while they stay below 2**53. Ties go to the lower id.
    Vectors that are null or hold null or non-finite components, and rows with
    a null id, take no part; shorter vectors are filled up with zeros. A repeated
    row is a row of its own: its copies are found like any other row, and as
    queries each has its own result. A row with a query's id but another vector
    is found too. Equal vectors are searched once: only the k + 1 rows with the
    lowest ids can be among a result. Other columns are ignored; empty tables
    give an empty result.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "pivot-search")
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), scaled(vector_col, factor).alias("vector")).where("id is not null and vector is not null")

    lowest = Window.partitionBy("vector").orderBy("id")
    few = clean(vectors).withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= k + 1)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("square", square).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    same = clean(queries).groupBy("id", "vector").agg(F.count("*").alias("copies"))
    asked = same.select(F.monotonically_increasing_id().alias("query"), "id", "vector", "copies", square.alias("square"))
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    width, longest = distinct.select("vector", "square").union(asked.select("vector", "square")).agg(F.max(F.size("vector")), F.max("square")).first()
    width, longest = max(width or 1, 1), longest or 0.0

    chosen = distinct.orderBy(F.xxhash64("vector"), "vector").select("vector").limit(pivots).toPandas()
    centers = _matrix(chosen["vector"], width)
    far = np.sqrt(np.maximum(0, longest - (centers**2).sum(1)))

    def distances(cells: np.ndarray, lifted: bool) -> np.ndarray:
        own = (cells**2).sum(1)
        last = np.sqrt(np.maximum(0, longest - own)) if lifted else np.zeros(len(cells))
        return np.sqrt(np.maximum(0, own[:, None] + (centers**2).sum(1) - 2 * cells @ centers.T + (last[:, None] - far) ** 2))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                d = distances(_matrix(b["vector"], width), True)
                yield b.assign(pivot=d.argmin(1), distance=d.min(1))[["vector", "ids", "pivot", "distance"]]

    distinct.select("vector", "ids").mapInPandas(keyed, "vector array<double>, ids array<long>, pivot int, distance double").write.parquet(f"{folder}/keyed")
    index = spark.read.parquet(f"{folder}/keyed")
    cuts = {r.pivot: np.array(r.cuts) for r in index.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)]).alias("cuts")).collect()}

    def ringed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ring = [p * rings + int(np.searchsorted(cuts[p], d)) for p, d in zip(b["pivot"], b["distance"])]
            yield b.assign(ring=ring, limit=b["distance"])[["ring", "ids", "vector", "limit"]]

    row = "ring int, ids array<long>, vector array<double>, limit double"
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.mapInPandas(ringed, row).repartitionByRange(parts, "ring", "limit", F.col("ids")[0]).sortWithinPartitions("ring", "limit").mapInPandas(_packed("ring", block, width), BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    spans = {r.ring: (r.low, r.high) for r in blocks.groupBy("ring").agg(F.min(F.array_min("limits")).alias("low"), F.max(F.array_max("limits")).alias("high")).collect()}
    known = np.array(sorted(spans), int)
    low, high = (np.array([spans[r][i] for r in known]) for i in (0, 1))

    def bounds(cells: np.ndarray) -> np.ndarray:
        d = distances(cells, False)[:, known // rings]
        return np.maximum(0, np.maximum(low - d, d - high))

    def nearest_ring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b) and len(known):
                yield pd.DataFrame({"ring": known[bounds(_matrix(b["vector"], width)).argmin(1)], "ids": b["query"].map(lambda x: [x]), "vector": b["vector"], "limit": -np.inf})

    def other_rings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b) and len(known):
                cells = _matrix(b["vector"], width)
                bound = bounds(cells)
                reach = np.sqrt(np.maximum(0, (cells**2).sum(1) + longest - 2 * b["kth"].to_numpy(float))) * (1 + SLACK) + SLACK
                wanted = bound <= reach[:, None]
                wanted[np.arange(len(b)), bound.argmin(1)] = False  # searched before
                query, ring = np.nonzero(wanted)
                yield pd.DataFrame({"ring": known[ring], "ids": b["query"].iloc[query].map(lambda x: [x]), "vector": b["vector"].iloc[query], "limit": b["kth"].to_numpy()[query]})

    def searched(wanted: DataFrame) -> DataFrame:
        packed = wanted.repartitionByRange(parts, "ring", F.col("ids")[0]).sortWithinPartitions("ring").mapInPandas(_packed("ring", block, width), BLOCKS)
        pairs = packed.select("ring", F.col("ids").alias("queries"), F.col("cells").alias("asked"), "limits").join(blocks.select("ring", "ids", "counts", "cells"), "ring")
        return pairs.drop("ring").mapInPandas(_scores(k + 1, width, longest), "query long, vec_id long, score long")

    _top(searched(asked.select("query", "vector").mapInPandas(nearest_ring, row)), k + 1).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    kth = first.where(F.col("rank") == k + 1).select("query", F.col("score").cast("double").alias("kth"))
    rest = asked.select("query", "vector").join(kth, "query", "left").withColumn("kth", F.coalesce("kth", F.lit(float("-inf"))))
    found = _top(first.drop("rank").union(searched(rest.mapInPandas(other_rings, row))), k + 1).join(asked.drop("vector"), "query")
    # The query's own row is one with its id and its square as the score; equal rows next to it stay.
    itself = F.min(F.when((F.col("vec_id") == F.col("id")) & (F.col("score") == F.col("square").cast("long")), F.col("rank"))).over(Window.partitionBy("query"))
    others = found.withColumn("itself", F.coalesce(itself, F.lit(k + 2))).where("rank <> itself")
    ranked = others.withColumn("rank", F.col("rank") - (F.col("rank") > F.col("itself")).cast("int")).where(F.col("rank") <= k)
    each = ranked.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product of scaled components."""
    configure(spark)
    vectors = spark.read.parquet(source_path(source_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.pmod("vec_id", F.lit(50)) == 0))
