"""Toxicity scores from a gapped-subsequence kernel machine.

Strings are compared by the letter triples they share in order, with gaps
allowed at a discount, so an insult with inserted or changed letters stays close
to the plain one. A support vector machine over Nyström features (kernel values
with landmark strings) separates strings typical of toxic texts from others. As
the kernel is an inner product of triple counts, the trained machine folds into
one weight for each triple, and scoring needs no landmark. A text's score is a
logistic function of its strings' highest margins.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.samples import bounded_sample
from tessera.session import configure, new_run_folder, source_path

DECAY, REACH, WIDTH, SLOTS = 0.5, 3, 26, 1 << 15
GAPS = [(a, b) for a in range(1, REACH + 1) for b in range(1, REACH + 1)]
SPACED = re.compile(r"(?<!\w)(?:\w[^\w\n]{1,2}){3,}\w(?!\w)")
TOP = 2
ROUNDS = 4


def strings_of(text: str | None) -> set[str]:
    """Distinct lower-case words without outer punctuation, also without inner marks, and runs of single letters joined to a word."""
    text = (text or "").lower()
    found = {w.strip(string.punctuation) for w in set(text.split())}
    found.update([re.sub(r"\W", "", w) for w in found if not w.isalnum()])
    found.update("".join(re.findall(r"\w", run)) for run in SPACED.findall(text))
    found.discard("")
    return found


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pair of gaps, the hashed triples of every word and their weights, zero where there is none."""
    marked = np.array([f"^{w}$" for w in words], f"U{WIDTH}")
    codes = marked.view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    for a, b in GAPS:
        n = WIDTH - a - b
        first, second, third = codes[:, :n], codes[:, a : a + n], codes[:, a + b :]
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F) + third * np.uint64(0x165667B19E3779F9)) >> np.uint64(49)
        yield mixed.astype(np.int64), np.where(third > 0, DECAY ** (a + b - 2), 0.0)


def _pieces(word: str) -> list[str]:
    """A long string in overlapping pieces that fit the kernel's width."""
    size = WIDTH - 2
    return [word] if len(word) <= size else [word[i : i + size] for i in range(0, len(word) - size // 2, size // 2)]


def margins(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    out = []
    for at in range(0, len(words), 20_000):
        pieces = [_pieces(w) for w in words[at : at + 20_000]]
        total, norm = 0.0, 0.0
        for slots, value in _triples([p for ps in pieces for p in ps]):
            total = total + (weights[slots] * value).sum(1)
            norm = norm + (value**2).sum(1)
        starts = np.cumsum([0] + [len(p) for p in pieces[:-1]])
        out.append(np.maximum.reduceat(total / np.sqrt(np.maximum(norm, 1e-9)), starts))
    return np.concatenate(out) + bias if out else np.zeros(0)


def fit_strings(words: list[str], label: np.ndarray, weight: np.ndarray, landmarks: int, seed: int = 3, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine on Nyström features, as weights of triples and a bias."""
    random = np.random.default_rng(seed)
    short = [w[: WIDTH - 2] for w in words]
    chosen = np.concatenate([random.permutation(np.flatnonzero(label == s))[: landmarks // 2] for s in (1, -1)])

    def counts(part: list[str]) -> np.ndarray:
        out, norm = np.zeros((len(part), SLOTS), np.float32), 0.0
        for s, v in _triples(part):
            np.add.at(out, (np.arange(len(part))[:, None], s), v.astype(np.float32))
            norm = norm + (v**2).sum(1)
        out /= np.sqrt(np.maximum(norm, 1e-9)).astype(np.float32)[:, None]
        return out

    marks = counts([short[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    root = marks.T @ root.astype(np.float32)
    del marks
    x = np.ones((len(short), root.shape[1] + 1), np.float32)
    for i in range(0, len(short), 100):
        x[i : i + 100, :-1] = counts(short[i : i + 100]) @ root
    beta, scale = np.zeros(x.shape[1], np.float32), np.sqrt(weight).astype(np.float32)
    for _ in range(25):  # Newton steps on the rows inside the margin
        inside = label * (x @ beta) < 1
        a = x[inside]
        a *= scale[inside, None]
        new = np.linalg.solve((a.T @ a).astype(float) + ridge * np.eye(len(beta)), a.T @ (label[inside] * scale[inside])).astype(np.float32)
        if np.allclose(new, beta, atol=1e-5):
            break
        beta = new
    return root @ beta[:-1], float(beta[-1])


def separate(strings: pd.DataFrame, landmarks: int) -> tuple[np.ndarray, float] | None:
    """The machine that tells strings of kind ``insult`` from ``other`` ones; None if either is missing.

    After each fit the ``clean`` strings that look most like insults join the others.
    """
    insults, against, pool = (strings[strings["kind"] == kind].set_index("word")["all"] for kind in ("insult", "other", "clean"))
    if not len(insults) or not len(against):
        return None
    for _ in range(ROUNDS):
        words = insults.index.to_list() + against.index.to_list()
        label = np.repeat([1.0, -1.0], [len(insults), len(against)])
        weight = np.log1p(np.concatenate([insults, against]).astype(float))
        weight[label > 0] *= weight[label < 0].sum() / weight[label > 0].sum() / 4
        weights, bias = fit_strings(words, label, weight, landmarks)
        worst = pool.iloc[np.argsort(-margins(pool.index.to_list(), weights, bias))[:2000]]
        against = pd.concat([against, worst.drop(against.index, errors="ignore")])
    return weights, bias


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def _highest(found: np.ndarray) -> np.ndarray:
    """The highest margins, filled up with -2."""
    return -np.sort(-np.concatenate([np.maximum(found, -2), np.full(TOP, -2.0)]))[:TOP]


def train(labelled: DataFrame, landmarks: int = 600) -> tuple[np.ndarray, float, np.ndarray]:
    """(triple weights, bias, logistic weights) from a bounded table of doc_id, text and toxic (0 or 1).

    Copies count once: of rows that share their lowest word hashes one is used.
    Three quarters of the rows label the strings, the others fit the logistic part.
    """

    spark = labelled.sparkSession
    folder = new_run_folder(spark, "toxicity")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words = [sorted(strings_of(t)) for t in b["text"]]
            marks = [sorted(pd.util.hash_array(np.array(w, object)).tolist())[:3] if w else [] for w in words]
            yield pd.DataFrame({"doc_id": b["doc_id"], "toxic": b["toxic"], "mark": [str(m) for m in marks], "words": words})

    labelled.select("doc_id", "text", "toxic").mapInPandas(run, "doc_id long, toxic int, mark string, words array<string>").write.parquet(folder)
    rows = spark.read.parquet(folder)
    rows = rows.join(rows.groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id")), ["mark", "toxic", "doc_id"], "left_semi")
    quarter = F.pmod(F.xxhash64("mark"), F.lit(4))
    learn, tune = rows.where(quarter > 0), rows.where(quarter == 0)
    toxic, clean = learn.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    rate = (toxic + 0.5) / (toxic + clean + 1)
    constant = np.zeros(SLOTS, np.float32), 0.0, np.array([0.0] * TOP + [np.log(rate / (1 - rate))])
    if min(toxic, clean) < 3:
        return constant

    counts = learn.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    ratio = (F.col("bad") / toxic) / ((F.col("all") - F.col("bad") + 0.5) / clean)
    typical = (F.col("bad") >= max(3, 0.008 * toxic)) & (ratio > 8)
    place = F.xxhash64("word").alias("place")
    some = lambda kind, which, n: counts.where(which).select(F.lit(kind).alias("kind"), place, "word", "all").orderBy("place").limit(n)
    strings = some("insult", typical, 4000).union(some("other", ~typical & (F.col("all") >= 2) & (ratio < 3), 6000))
    strings = strings.union(some("clean", F.col("bad") == 0, 250_000))  # strings of clean texts only

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = separate(rows.sort_values("place"), landmarks)
        return pd.DataFrame([found] if found else [], columns=["weights", "bias"])

    machine = strings.groupBy().applyInPandas(fit, "weights array<float>, bias double").first()  # in a task, as it takes some 300 MB
    if machine is None:
        return constant
    weights, bias = np.array(machine.weights, np.float32), machine.bias

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "tops": [_highest(margins(list(w), weights, bias)).tolist() for w in b["words"]]})

    tops = tune.select("toxic", "words").mapInPandas(highest, "toxic int, tops array<double>").toPandas()
    if tops["toxic"].nunique() < 2:
        return constant
    return weights, bias, _logistic(np.array(tops["tops"].to_list()), tops["toxic"].to_numpy(float))


def learned(model: tuple[np.ndarray, float, np.ndarray]) -> bool:
    """Whether the model tells texts apart; with too few labels it gives all the same score."""
    return bool(model[0].any())


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, float, np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a column toxicity between 0 and 1, replacing one of that name.

    Null and empty texts are scored as texts without any string, repeated rows
    one by one; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "toxicity"]

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias, logistic = shared.value
        known: dict[str, float] = {}
        for series in texts:
            out = []
            for at in range(0, len(series), 500):
                words = [strings_of(t) for t in series.iloc[at : at + 500]]
                if len(known) > 500_000:
                    known.clear()
                new = list(set().union(*words).difference(known))
                known.update(zip(new, margins(new, weights, bias).tolist()))
                out += [_highest(np.array([known[w] for w in ws])) @ logistic[:-1] + logistic[-1] for ws in words]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    score = F.pandas_udf(run, "double")
    return docs.select(*names, score(F.col(text_col)).alias("toxicity"))


def train_on_labels(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, most: int = 8000) -> tuple[np.ndarray, float, np.ndarray]:
    """Trains on labelled documents, without those that ``held_out`` (a condition on doc_id) selects."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(usable.where(~held_out) if held_out is not None else usable, "doc_id", most)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them, chosen by id, is kept out of training."""
    configure(spark)
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_on_labels(docs, spark.read.parquet(source_path(source_dir, "labels")), held_out)
    scored = toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
