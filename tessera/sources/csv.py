"""CSV files: staging text lines as files with a header, and reading them."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def split_csv_line(line: str) -> list[str]:
    """Fields of one CSV line: comma-separated, double quotes, doubled quotes inside."""
    return next(csv.reader(io.StringIO(line)))


def stage_lines(lines: DataFrame, folder: str, files: int | None = None) -> None:
    """Write text lines as CSV files, every file starting with the header line.

    ``lines`` holds ``line_id`` and ``line`` of one sheet; the line with the
    smallest id is the header. Data lines are spread over ``files`` buckets by
    id ranges, each bucket written as its own file under ``folder`` with a copy
    of the header first, so the files can be read in parallel with a header.
    """
    spark = lines.sparkSession
    files = files or spark.sparkContext.defaultParallelism
    header = lines.agg(F.min_by("line", "line_id").alias("line"), F.min("line_id").alias("id")).first()
    if header is None or header["id"] is None:
        raise ValueError("a sheet needs at least a header line")
    data = lines.where(F.col("line_id") > F.lit(header["id"])).select(
        F.pmod(F.xxhash64("line_id"), F.lit(files)).alias("_bucket"), F.lit(1).alias("_body"), "line_id", "line"
    )
    heads = spark.range(files).select(
        F.col("id").cast("long").alias("_bucket"), F.lit(0).alias("_body"), F.lit(header["id"]).alias("line_id"), F.lit(header["line"]).alias("line")
    )
    (
        data.unionByName(heads)
        .repartition(files, "_bucket")
        .sortWithinPartitions("_bucket", "_body", "line_id")
        .select("_bucket", "line")
        .write.mode("errorifexists")
        .partitionBy("_bucket")
        .text(folder)
    )


def header_names(spark: SparkSession, folder: str) -> list[str]:
    """Raw header fields of the staged CSV files in ``folder``."""
    first = spark.read.option("recursiveFileLookup", "true").text(folder).limit(1).collect()
    if not first:
        raise ValueError(f"no CSV lines under {folder}")
    return split_csv_line(first[0][0])


def read_csv(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the columns are taken by position under its names and
    types; without, types are inferred, which costs an extra pass over the data.
    Quoted fields may hold commas and doubled quotes; an empty field is NULL;
    a value that does not parse as its type becomes NULL.
    """
    reader = (
        spark.read.option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(folder)
    return reader.option("enforceSchema", "true").schema(schema).csv(folder)
