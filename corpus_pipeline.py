"""Cleans and packs a document table for training, stage by stage.

Each stage takes (spark, docs, folder of source tables) and returns the
documents it keeps, with the columns of ``docs``; the last returns training
sequences. Every stage's result is written to the shared folder and read again.
``docs`` must be read from Parquet files: a row's place in them tells it from
others with the same id or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import latent_decontamination, packing, pii_surrogates, simhash, toxicity
from tessera.operators.ordering import number_rows
from tessera.session import configure, new_run_folder, source_path

TOXIC = 0.3


def whole_rows(docs: DataFrame) -> DataFrame:
    """(document, doc_id, text): each row of ``docs`` as one value, so that no column of it clashes with those a stage adds."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``whole_rows`` with a unique ``row_key``, the same each time the files are read: the number of the file and the row's place in it."""
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    placed = docs.select(F.struct("*").alias("document"), "doc_id", "text", path.alias("row_file"), place.alias("place"))
    files = number_rows(docs.select(path.alias("row_file")).distinct(), [F.col("row_file")], "file_number", unique=True)
    return placed.join(files, "row_file").select("document", "doc_id", "text", (F.shiftleft("file_number", 40) + F.col("place")).alias("row_key"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents scored as toxic by a model of the labelled ones.

    Each row is judged by its text alone, so copies and rows without an id fare
    alike; a null or empty text holds no insult and stays. With too few labels
    to learn from, all documents stay.
    """
    configure(spark)
    model = toxicity.train_on_labels(docs, spark.read.parquet(source_path(sf_dir, "labels")))
    if not toxicity.learned(model):
        return docs
    return toxicity.toxicity_scores(whole_rows(docs), model).where(F.col("toxicity") < TOXIC).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: that with the lowest id, and of equal ids the first; null ids come last.

    Null and empty texts form one group.
    """
    configure(spark)
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicate_groups(keyed, "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops rows that hold a benchmark item; rows with a null or empty text hold none."""
    configure(spark)
    keyed = with_row_keys(docs)
    leaks = latent_decontamination.benchmark_leaks(keyed, spark.read.parquet(source_path(sf_dir, "benchmark")), "row_key")
    return keyed.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select("document.*")


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and brings the character counts up to date, where there are any; every row stays, null texts as they are."""
    configure(spark)
    done = pii_surrogates.replace_personal_data(whole_rows(docs), pii_surrogates.surrogate_key(spark))
    fresh = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return done.select(*[fresh.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into training sequences, row by row whatever their ids; a null text is an empty one."""
    configure(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    configure(spark)
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
