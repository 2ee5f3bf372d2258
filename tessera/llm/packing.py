"""Packs documents into training sequences of several permitted lengths.

A document counts one unit for each UTF-8 byte and one for its end, as a
byte-level model reads it, and the sequences hold these bytes. Parts that fill the longest sequence stand alone;
all remainders are dealt to shards and packed there by best fit, longest first.
When nothing open has room, the length with the least cost for its expected
contents is opened. Several expectations are tried, every sequence is cut down
to the shortest length that holds its contents, and the cheapest outcome stays.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import configure, source_path

SIZES = (1024, 2048, 4096, 8192, 16384)
SHARD = 5_000
END = b"\xff"  # closes a document; no UTF-8 text holds this byte


def cost(size: float, attention: float = 65_536, fixed: float = 64) -> float:
    """Work to train on a sequence: a fixed part, one unit a position, and attention that grows with the square."""
    return fixed + size + size * size / attention


def _fill(lengths: list[int], sizes: tuple[int, ...], expected: float) -> tuple[float, list[list[int]], list[int]]:
    """Best fit of lengths in falling order, if ``expected`` of the space left in a new sequence will be filled."""
    room: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    used: list[int] = []
    for i, n in enumerate(lengths):
        at = bisect_left(room, (n, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left = min((s for s in sizes if s >= n), key=lambda s: cost(s) / (n + expected * (s - n)))
            b = len(bins)
            bins.append([])
            used.append(0)
        bins[b].append(i)
        used[b] += n
        if left > n:
            insort(room, (left - n, b))
    final = [min(s for s in sizes if s >= u) for u in used]
    return sum(map(cost, final)), bins, final


def pack_lengths(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> tuple[list[list[int]], list[int]]:
    """(positions in each sequence, length of each sequence) for lengths up to the largest size."""
    order = np.argsort(-np.array(lengths, int), kind="stable")
    falling = [lengths[i] for i in order]
    _, bins, final = min((_fill(falling, sizes, e) for e in (0.0, 0.5, 0.9, 1.0)), key=lambda x: x[0])
    return [[int(order[i]) for i in b] for b in bins], final


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """(sequence_id, capacity, used, doc_ids, pieces, content): every unit of every document exactly once.

    content holds the sequence itself: the UTF-8 bytes of its pieces, and a byte
    255 where a document ends. pieces lists (doc_id, begin, end) in the order of
    content, in units of the document. A null or empty text is its end alone;
    repeated and null ids are packed row by row; other columns are ignored; an
    empty table gives no sequence. sequence_id is unique.
    """
    sizes, longest = tuple(sorted(sizes)), max(sizes)
    units = F.concat(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")), F.lit(END))
    items = docs.select(F.col(id_col).cast("long").alias("doc_id"), units.alias("units")).withColumn("n", F.length("units").cast("long"))
    shards = max(1, -(-docs.count() // SHARD))
    schema = "sequence_id string, capacity int, used long, doc_ids array<long>, pieces array<struct<doc_id:long,begin:long,end:long>>, content binary"

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - longest, F.lit(longest).cast("long")))
    full = items.where(F.col("n") >= longest).select(F.monotonically_increasing_id().alias("row"), "doc_id", "units", start.alias("begin"))
    piece = F.struct("doc_id", "begin", (F.col("begin") + longest).alias("end"))
    alone = full.select(F.concat_ws("-", F.lit("full"), "row", "begin").alias("sequence_id"), F.lit(longest).alias("capacity"),
                        F.lit(longest).cast("long").alias("used"), F.array("doc_id").alias("doc_ids"), F.array(piece).alias("pieces"),
                        F.substring("units", F.col("begin").cast("int") + 1, F.lit(longest)).alias("content"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n", "doc_id", "begin", "units"], ascending=[False, True, True, True])
        ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"]]
        begins, ends, units = rows["begin"].tolist(), rows["n"].tolist(), rows["units"].tolist()
        lengths = list(map(len, units))
        bins, final = pack_lengths(lengths, sizes)
        return pd.DataFrame({
            "sequence_id": [f"{key[0]}-{i}" for i in range(len(bins))],
            "capacity": final,
            "used": [sum(lengths[i] for i in b) for b in bins],
            "doc_ids": [[ids[i] for i in b] for b in bins],
            "pieces": [[{"doc_id": ids[i], "begin": begins[i], "end": ends[i]} for i in b] for b in bins],
            "content": [b"".join(units[i] for i in b) for b in bins],
        })

    rest = items.withColumn("begin", F.col("n") - F.col("n") % longest).where("begin < n")
    left = F.substring("units", F.col("begin").cast("int") + 1, F.lit(longest)).alias("units")
    shard = F.pmod(F.xxhash64("doc_id", "n", F.rand(11)), F.lit(shards)).alias("shard")
    return alone.unionByName(rest.select("doc_id", "begin", "n", left, shard).groupBy("shard").applyInPandas(run, schema))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    configure(spark)
    return pack_documents(spark.read.parquet(source_path(source_dir, "documents")))
