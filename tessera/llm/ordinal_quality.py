"""Expected quality grades from a cumulative-link regression on hashed text.

P(grade <= k) = logistic(threshold_k - w . x), with one weight vector for all
grades and ordered thresholds. x holds the square roots of a text's hashed
letter-triple frequencies and how often a word repeats the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.samples import bounded_sample
from tessera.session import configure, source_path

SLOTS = 4096
BLOCK = 1 << 20


def features(text: str | None) -> np.ndarray:
    data = (text or "").encode()
    counts = np.zeros(SLOTS + 1)
    for at in range(0, len(data), BLOCK):
        x = np.frombuffer(data[at : at + BLOCK + 2], np.uint8).astype(np.uint32)
        if len(x) > 2:
            counts[:SLOTS] += np.bincount((x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA77 + x[2:] * 0xC2B2AE3D) >> 20, minlength=SLOTS)
    words = data.split()
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    out = np.sqrt(counts / max(1, counts.sum()))
    out[SLOTS] = np.sqrt(repeats / max(1, len(words)))
    return out


def fit(x: np.ndarray, grade: np.ndarray, grades: int, rounds: int = 400, ridge: float = 1e-4, step: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """(weights, ascending thresholds) of highest penalised likelihood, by Adam on all rows."""
    share = np.cumsum(np.bincount(grade, minlength=grades) + 0.5)[:-1] / (len(grade) + grades / 2)
    start = np.log(share / (1 - share))
    # thresholds are a first value and the logarithms of the steps up from it, which keeps them in order
    p = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    one, two = np.zeros_like(p), np.zeros_like(p)
    d = x.shape[1]
    for t in range(1, rounds + 1):
        cuts = p[d] + np.concatenate([[0], np.cumsum(np.exp(p[d + 1 :]))])
        z = (x @ p[:d].astype(x.dtype)).astype(float)
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        with np.errstate(over="ignore"):
            upper, lower = 1 / (1 + np.exp(z - bounds[grade + 1])), 1 / (1 + np.exp(z - bounds[grade]))
        inside = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / inside, lower * (1 - lower) / inside  # slopes of log P by its two bounds
        slope_cuts = np.bincount(grade, up, grades)[:-1] - np.bincount(grade, low, grades)[1:]
        steps = np.cumsum(slope_cuts[::-1])[::-1]
        slope = np.concatenate([x.T @ (low - up).astype(x.dtype), steps[:1], steps[1:] * np.exp(p[d + 1 :])]) / len(x)
        slope[:d] -= ridge * p[:d]
        one, two = 0.9 * one + 0.1 * slope, 0.999 * two + 0.001 * slope**2
        p = p + step * (one / (1 - 0.9**t)) / (np.sqrt(two / (1 - 0.999**t)) + 1e-8)
    return p[:d], p[d] + np.concatenate([[0], np.cumsum(np.exp(p[d + 1 :]))])


def train(docs: DataFrame, ratings: DataFrame, grades: int, most: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """The model from the texts of about ``most`` rated documents: doc_id and text, and doc_id and grade (0 up to grades - 1).

    Of rows that share an id, the first text and the lowest grade count. Null
    ids and grades take no part; without any rating all documents are alike.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = F.broadcast(bounded_sample(rated, "doc_id", most))  # bounded by ``most``
    known = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("grade").alias("grade"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"x": [features(t).astype(np.float32).tobytes() for t in b["text"]], "grade": b["grade"]})

    rows = known.select("text", "grade").mapInPandas(run, "x binary, grade int").toPandas()
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), np.float32).reshape(-1, SLOTS + 1)
    return fit(x, rows["grade"].to_numpy(int), grades) if len(x) else (np.zeros(SLOTS + 1), np.arange(grades - 1.0))


def quality_grades(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with expected_grade and at_least, replacing columns of those names.

    at_least[k] is the probability of a grade above k. Null texts count as
    empty, repeated rows are graded one by one, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, cuts = shared.value
        for series in texts:
            z = np.array([features(t) @ weights for t in series])
            tails = 1 / (1 + np.exp(cuts - z[:, None]))
            yield pd.DataFrame({"expected_grade": tails.sum(1), "at_least": tails.tolist()})

    grade = F.pandas_udf(run, "expected_grade double, at_least array<double>")
    names = [c for c in docs.columns if c not in ("expected_grade", "at_least")]
    return docs.select(*names, grade(F.col(text_col)).alias("_grade")).select(*names, "_grade.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grades of all documents, and whether each is worth keeping.

    Grade 0 is poor text, 1 is well-formed but toxic text, 2 is good text. A
    document is kept when it is likelier well-formed than not.
    """
    configure(spark)
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    labels = spark.read.parquet(source_path(source_dir, "labels")).where("quality in (0, 1) and toxic in (0, 1)")
    model = train(docs, labels.select("doc_id", F.expr("quality * (2 - toxic)").alias("grade")), 3)
    graded = quality_grades(docs.select("doc_id", "text"), model)
    return graded.select("doc_id", "expected_grade", F.col("at_least")[0].alias("well_formed"), F.col("at_least")[1].alias("good"), (F.col("at_least")[0] >= 0.5).alias("keep"))
