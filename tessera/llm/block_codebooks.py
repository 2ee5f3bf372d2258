"""Compresses vectors to one code for each of their parts, with codebooks learned in whole numbers.

Each part position has a codebook, refined in rounds: every part goes to its
nearest entry, and every entry moves to the mean of its parts. The parts are
sorted along a Hilbert curve and stored in flat blocks of neighbours, each with
the box around its parts and their sum. In a round, the distances from a
block's box to the entries leave a short list of entries that can be nearest to
anything in it. Only these are compared with its parts, and a block with one
such entry goes to it whole. All figures are whole numbers, so results don't
depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.pivot_search import scaled
from tessera.session import configure, new_run_folder, source_path

BLOCK = 128
CODES = "part int, row long, entry long, error long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of grid cells (rows) with coordinates below 2 ** bits."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # turn and mirror each sub-cube back into the first one's position
        below = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turns = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turns
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def _part_rows(low: np.ndarray, high: np.ndarray):
    """Cuts vectors into parts and places each on a curve through a grid between ``low`` and ``high`` (part by position)."""
    parts, width = low.shape
    axes = min(width, 62)
    bits = min(62 // axes, 16)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            vectors = np.zeros((len(b), parts * width), np.int32)
            for row, v in zip(vectors, b["vector"]):
                row[: len(v)] = v
            for part in range(parts):
                own = np.ascontiguousarray(vectors[:, part * width : (part + 1) * width])
                share = (own - low[part]) / np.maximum(high[part] - low[part], 1)
                cells = np.clip(share * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
                yield pd.DataFrame({"part": part, "place": hilbert_keys(cells[:, :axes], bits), "row": b["row"], "values": [v.tobytes() for v in own]})

    return run


def _blocks(width: int):
    """Packs sorted parts into flat blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            packed = []
            for part, own in b.groupby("part", sort=False):
                for at in range(0, len(own), BLOCK):
                    rows = own.iloc[at : at + BLOCK]
                    flat = b"".join(rows["values"])
                    values = np.frombuffer(flat, np.int32).reshape(-1, width)
                    box = (values.min(0), values.max(0), values.sum(0, dtype=np.int64))
                    packed.append((part, rows["row"].to_numpy(np.int64).tobytes(), flat, *(x.astype(np.int64).tobytes() for x in box)))
            yield pd.DataFrame(packed, columns=["part", "rows", "values", "low", "high", "total"])

    return run


def short_list(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Indexes of the entries that can be nearest to a point of the box: no farther from it than another's farthest corner."""
    nearest = np.maximum(np.maximum(low - book, book - high), 0)
    farthest = np.maximum(np.abs(book - low), np.abs(book - high))
    return np.flatnonzero((nearest * nearest).sum(1) <= (farthest * farthest).sum(1).min())


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the nearest entry, squared distance) for each part, ties to the first.

    The factors are whole numbers small enough for doubles to hold every sum exactly.
    """
    a, b = values.astype(float), entries.astype(float)
    distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(a)), best].astype(np.int64)


def _read(block, width: int) -> tuple[np.ndarray, ...]:
    low, high, total = (np.frombuffer(x, np.int64) for x in (block.low, block.high, block.total))
    return np.frombuffer(block.values, np.int32).reshape(-1, width), low, high, total


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; each task adds up its parts by entry, and Spark the tasks' sums."""
    parts, size, width = books.shape
    names = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, size), np.int64)
        for b in batches:
            for block in b.itertuples():
                values, low, high, total = _read(block, width)
                possible = short_list(low, high, books[block.part])
                if len(possible) == 1:
                    sums[block.part, possible[0]] += total
                    counts[block.part, possible[0]] += len(values)
                    continue
                entry = possible[nearest_entries(values, books[block.part, possible])[0]]
                np.add.at(sums[block.part], entry, values)
                counts[block.part] += np.bincount(entry, minlength=size)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry]} | dict(zip(names, sums[part, entry].T)))

    schema = "part long, entry long, n long, " + ", ".join(f"{n} long" for n in names)
    added = blocks.mapInPandas(run, schema).groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(n).alias(n) for n in names])
    moved = books.copy()
    for r in added.collect():  # at most one row for each entry
        moved[r.part, r.entry] = [r[n] // r.n for n in names]
    return moved


def _coded(books: np.ndarray):
    """The nearest entry of each part, with its squared distance."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for block in b.itertuples():
                values, low, high, _ = _read(block, books.shape[2])
                possible = short_list(low, high, books[block.part])
                entry, error = nearest_entries(values, books[block.part, possible])
                yield pd.DataFrame({"part": block.part, "row": np.frombuffer(block.rows, np.int64), "entry": possible[entry], "error": error})

    return run


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """((id, label, code, error), codebooks by part, entry and position).

    Components become floor(scale * x). ``code`` is a vector's entry in each
    codebook, two hexadecimal digits a part (up to seven parts and 256 entries);
    ``error`` the squared distance to those entries. Codebooks start as the
    parts of the lowest ids (nulls last, then by vector); fewer rows make
    smaller ones. Vectors that are null or hold null or non-finite components
    are left out, short ones are filled up with zeros. Scaled components beyond
    a bound that keeps distances exact (5.9 million for parts of 64 components)
    count as the bound. Repeated rows are coded each for itself; other columns
    are left out.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "codebooks")
    numbers = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled(vector_col, scale).alias("vector"))
    longest = numbers.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    bound = min(int((2**53 / (4 * width)) ** 0.5), 2**30)
    held = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(float(bound))), F.lit(float(-bound))).cast("int"))
    numbers.where(F.col("vector").isNotNull()).select("id", "label", held.alias("vector"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.zeros((len(first), parts * width), np.int64)
    for row, r in zip(start, first):
        row[: len(r.vector)] = r.vector
    books = start.reshape(len(first), parts, width).transpose(1, 0, 2)
    if len(first):
        cut = rows.mapInPandas(_part_rows(books.min(1), books.max(1)), "part int, place long, row long, values binary")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # the row number spreads equal vectors, however many, over partitions
        ordered = cut.repartitionByRange(partitions, "part", "place", "row").sortWithinPartitions("part", "place", "row")
        stored = "part int, rows binary, values binary, low binary, high binary, total binary"
        ordered.mapInPandas(_blocks(width), stored).write.parquet(f"{folder}/blocks")
        blocks = spark.read.parquet(f"{folder}/blocks")
        for _ in range(rounds):
            books = _moved(blocks, books)
        coded = blocks.mapInPandas(_coded(books), CODES)
    else:
        coded = spark.createDataFrame([], CODES)
    digits = F.col("entry") * F.pow(F.lit(256), F.lit(parts - 1) - F.col("part")).cast("long")
    none = F.lit(None)
    every = coded.select("row", none.cast(rows.schema["id"].dataType).alias("id"), none.cast(rows.schema["label"].dataType).alias("label"), digits.alias("code"), "error").union(
        rows.select("row", "id", "label", F.lit(0).cast("long"), F.lit(0).cast("long")))
    whole = every.groupBy("row").agg(F.max("id").alias(id_col), F.max("label").alias(label_col), F.sum("code").alias("code"), F.sum("error").alias("error"))
    return whole.select(id_col, label_col, F.lpad(F.lower(F.hex("code")), 2 * parts, "0").alias("code"), "error"), books


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and by label, and a digest of the codebooks."""
    configure(spark)
    codes, books = compress_vectors(spark.read.parquet(source_path(source_dir, "embeddings")))
    folder = new_run_folder(spark, "codes")
    codes.write.parquet(folder)
    codes = spark.read.parquet(folder)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
