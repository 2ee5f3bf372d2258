"""Language proportions of each text, by expectation maximisation over its words.

Every language has smoothed probabilities of hashed letter triples. A word's
likelihood under a language is the product over its triples; a text is a
mixture of languages that its words are drawn from. The set of languages is the
one with the highest likelihood after a penalty for each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.samples import bounded_sample
from tessera.session import configure, source_path

SLOTS = 1 << 16
OUTSIDE = re.compile(r"[\W\d_]+")
BLOCK = 1 << 20


def _letters(text: str | None) -> np.ndarray:
    """Lower-case letters as bytes, words parted by single blanks."""
    return np.frombuffer(f" {OUTSIDE.sub(' ', (text or '').lower()).strip()} ".encode(), np.uint8)


def _triples(letters: np.ndarray) -> np.ndarray:
    x = letters.astype(np.uint32)
    return ((x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA77 + x[2:] * 0xC2B2AE3D) >> 16).astype(np.int64)


def train(labelled: DataFrame, most: int = 20_000, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """(languages, log probabilities by language and triple) from about ``most`` rows of doc_id, text and lang."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b["text"], b["lang"]):
                letters = _letters(text)
                if len(letters) > 2:
                    counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                    counts[lang] += np.bincount(_triples(letters), minlength=SLOTS)
        if counts:
            yield pd.DataFrame({"lang": list(counts), "counts": [c.tolist() for c in counts.values()]})

    rows = bounded_sample(labelled, "doc_id", most).repartition(8).mapInPandas(run, "lang string, counts array<long>").toPandas()
    total = {lang: np.sum(np.stack(c.to_list()), axis=0) + smoothing for lang, c in rows.groupby("lang")["counts"]}
    return list(total), np.array([np.log(c / c.sum()) for c in total.values()]).reshape(-1, SLOTS)


def _mixture(words: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) and the log likelihood of the words (rows)."""
    high = words.max(1)
    odds = np.exp(words - high[:, None])
    share = np.full(words.shape[1], 1 / words.shape[1])
    for _ in range(rounds if words.shape[1] > 1 else 0):
        joint = odds * share
        share = (joint / joint.sum(1, keepdims=True)).mean(0)
    return share, float(np.log(odds @ share).sum() + high.sum())


def proportions(text: str | None, model: np.ndarray, rounds: int = 12, penalty: float = 1.0) -> np.ndarray | None:
    """The share of each language in a text, zero outside the chosen set; None without letters."""
    if not text or not any(map(str.isalpha, text)) or not len(model):
        return None
    letters = _letters(text)
    parts = []
    at = 0
    while at < len(letters) - 2:  # long texts in blocks that end between words where they can
        end = min(len(letters), at + BLOCK)
        blanks = np.flatnonzero(letters[at:end] == 32)
        end = at + int(blanks[-1]) + 1 if len(blanks) > 1 else end
        piece = letters[at:end]
        starts = np.flatnonzero(piece[:-2] == 32) if piece[0] == 32 else np.r_[0, np.flatnonzero(piece[:-2] == 32)]
        if len(piece) > 2:
            parts.append(np.add.reduceat(model[:, _triples(piece)], starts, axis=1).T)
        at = end - 1 if end < len(letters) else end
    words = np.concatenate(parts)
    order = np.argsort(-_mixture(words, rounds)[0], kind="stable")
    best, chosen, found = -np.inf, order[:1], np.ones(1)
    for size in range(1, len(order) + 1):
        share, fit = _mixture(words[:, order[:size]], rounds)
        fit -= penalty * size * np.log(len(words) + 1)
        if fit <= best:
            break
        best, chosen, found = fit, order[:size], share
    out = np.zeros(len(model))
    out[chosen] = found
    return out


def language_mixtures(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with lang_pred, score and languages, replacing columns of those names.

    lang_pred is the language with the largest share, score that share, and
    languages maps each language of the chosen set to its share. A null text or
    one without a letter is ``und`` with score 0 and no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, table = shared.value
        for series in texts:
            found = [proportions(t, table) for t in series]
            yield pd.DataFrame({
                "lang_pred": ["und" if p is None else names[int(p.argmax())] for p in found],
                "score": [0.0 if p is None else float(min(1, p.max())) for p in found],
                "languages": [{} if p is None else {names[i]: float(p[i]) for i in np.flatnonzero(p)} for p in found],
            })

    mix = F.pandas_udf(run, "lang_pred string, score double, languages map<string,double>")
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    return docs.select(*names, mix(F.col(text_col)).alias("_mix")).select(*names, "_mix.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents; a third of them, chosen by id, is kept out of training."""
    configure(spark)
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    return language_mixtures(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
