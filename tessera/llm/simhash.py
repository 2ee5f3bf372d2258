"""Near-duplicate groups from 64-bit SimHash fingerprints, found by shared bit blocks.

Two fingerprints that differ in at most d bits agree on all but d of any set
of disjoint bit blocks. Fingerprints are therefore keyed by every choice of
blocks that must agree, met in buckets by key, and verified by bit distance.
Equal fingerprints are one row throughout, and a bucket larger than a chunk is
compared chunk against chunk, so no task holds a whole bucket and no bucket
writes more than one link for each member and chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components
from tessera.session import configure, new_run_folder, source_path

SEED = 42
BLOCK = 65536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority vote of the bits of all word-shingle hashes, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    votes, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, total, BLOCK):
        part = words[at : at + BLOCK + shingle - 1] if len(words) >= shingle else words
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; ASCII letters are lower-cased, words end at ASCII white space."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "fingerprint": [fingerprint(t, shingle) for t in b["text"]]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint long")


def _masks(distance: int, blocks: int) -> list[int]:
    """A mask for each choice of blocks that agree when all others may differ; as signed numbers."""
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    full = [sum(kept) for kept in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in full]


def _local_links(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect each row's members as their pairs within the distance do: member to lowest position reached."""
    bits = members.view(np.uint64)
    near = np.bitwise_count(bits[:, :, None] ^ bits[:, None, :]) <= distance
    size = members.shape[1]
    label = np.broadcast_to(np.arange(size), members.shape)
    while True:
        lower = np.where(near, label[:, None, :], size).min(2)
        if (lower == label).all():
            break
        label = lower
    row, at = np.nonzero(label != np.arange(size))
    return members[row, at], members[row, label[row, at]]


def near_links(prints: DataFrame, distance: int = 3, blocks: int = 6, chunk: int = 256) -> DataFrame:
    """Links (a, b) that join distinct fingerprints into the same groups as all pairs within ``distance`` bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_masks(distance, blocks))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.k", "key.bits")
    shared = keyed.groupBy("k", "bits").agg(F.count("*").alias("n")).where("n > 1")
    split = (
        keyed.join(shared, ["k", "bits"])
        .withColumn("chunks", F.ceil(F.col("n") / chunk).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )
    met = split.groupBy("k", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sizes = b["members"].map(len)
            for size, rows in b["members"].groupby(sizes):
                step = max(1, 2_000_000 // size**2)
                for at in range(0, len(rows), step):
                    found = _local_links(np.stack(rows.iloc[at : at + step].to_list()), distance)
                    yield pd.DataFrame(dict(zip("ab", found)))

    return met.agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1").select("members").mapInPandas(run, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3, blocks: int = 6
) -> DataFrame:
    """(id, fingerprint, component_id) of every row: the lowest id reachable through links of at most ``distance`` bits.

    A null text counts as empty, an empty text has fingerprint 0 and links like
    any other; repeated ids keep a row each; a null id stays null and never
    names a group that holds another id. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle).write.parquet(folder)
    each = spark.read.parquet(folder)
    prints = each.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(spark, near_links(prints, distance, blocks))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return each.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits; fingerprints in hex."""
    configure(spark)
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    hexed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicate_groups(docs).select("doc_id", hexed, "component_id")
