"""Finds benchmark items inside documents by latent semantic retrieval and subsequence checks.

Passages are TF-IDF vectors over the benchmark's telling words. A distributed
randomised SVD over all passages of the corpus gives a latent space, in which
passages close to an item by cosine become candidates. A candidate counts as a
leak when the item's words appear in order around the passage: nearly all of
them, or most of them together with the item's answer. Unbroken copies are also
looked up word by word, as an item of common words has no place in that space.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import configure, new_run_folder, source_path

UPPER, PLAIN = string.ascii_uppercase, string.punctuation
LEAST = 0.4
FOLD = bytes.maketrans((UPPER + PLAIN).encode(), (UPPER.lower() + " " * len(PLAIN)).encode())


def folded_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation and case."""
    return (text or "").encode().translate(FOLD).split()


def last_sentence(text: str) -> str:
    return [s for s in text.replace("\n", " ").split(". ") if s.strip()][-1]


@dataclass
class Items:
    """A bounded group of distinct benchmark items and their telling words."""

    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]
    size: int  # number of telling words
    terms: dict[bytes, int]  # telling words from 0 up; other words that anchor an item from -2 down
    telling: list[set[int]]  # each item's telling words
    least: list[float]  # how many of them a region must hold to be worth a closer look
    longest: int
    anchors: np.ndarray  # by term, -1 for all other words: whether the word anchors an item
    forms: dict[int, set[tuple[int, int, int, bytes]]]  # by anchor: its place in an item, the item's length, and the same among its terms
    copies: dict[tuple, list[int]]  # items by all their words


def located_terms(words: list[bytes], terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """(places, terms) of the words that have a term."""
    term = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
    place = np.flatnonzero(term != -1).astype(np.int32)
    return place, term[place]


def locate(texts: DataFrame, items: Items) -> DataFrame:
    """``texts`` with ``found``: the number of words, then places and terms of those that ``items`` know."""

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        def found(text: str | None) -> bytes:
            words = folded_words(text)
            return np.concatenate([[np.int32(len(words))], *located_terms(words, items.terms)]).astype(np.int32).tobytes()

        return texts.map(found)

    return texts.withColumn("found", run("text"))


def _read(found: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of words, places, terms) as stored by :func:`locate`."""
    numbers = np.frombuffer(found, np.int32)
    half = len(numbers) // 2 + 1
    return int(numbers[0]), numbers[1:half], numbers[half:]


def _items(rows: list, common: set[bytes]) -> Items:
    """Words in ``common`` tell nothing about any item; each item is anchored at the word that fewest others hold."""
    words = [r.words.encode().split() for r in rows]
    spread = Counter(w for ws in words for w in set(ws))
    terms = {w: i for i, w in enumerate(w for w in spread if w not in common)}
    size, anchored, forms, copies = len(terms), [], {}, {}
    for i, ws in enumerate(words):
        at = min(range(len(ws)), key=lambda k: (ws[k] in common, spread[ws[k]], -len(ws[k])))
        anchored.append(at)
        copies.setdefault(tuple(ws), []).append(i)
        terms.setdefault(ws[at], size - len(terms) - 2)
    for at, ws in zip(anchored, words):
        place, term = located_terms(ws, terms)
        forms.setdefault(terms[ws[at]], set()).add((at, len(ws), int(np.searchsorted(place, at)), term.tobytes()))
    anchors = np.zeros(len(terms) + 1, bool)
    anchors[list(forms)] = True
    own = [{terms[w] for w in ws if w not in common} for ws in words]
    return Items([r.key for r in rows], words, [r.answer.encode().split() for r in rows], size, terms, own, [len(t) * LEAST for t in own], max(map(len, words)), anchors, forms, copies)


def common_in_order(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if met := row & places.get(w, 0):
            row = (row + met | row - met) & full
    return len(item) - row.bit_count()


def _passages(found: pd.Series, passage: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(terms that tell something, their passages numbered through all texts, number of passages)."""
    terms, places, passages = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    for length, place, term in map(_read, found):
        telling = term >= 0
        terms.append(term[telling])
        places.append(passages + place[telling] // passage)
        passages += -(-length // passage)
    return np.concatenate(terms), np.concatenate(places), passages


def _sums(vectors: np.ndarray, term: np.ndarray, starts: np.ndarray, block: int = 32) -> np.ndarray:
    """The vectors of the terms, summed from each start to the next, as products of small matrices."""
    ends = np.append(starts[1:], len(term))
    sums = np.empty((len(starts), vectors.shape[1]), np.float32)
    for at in range(0, len(starts), block):
        low, high = starts[at], ends[at : at + block]
        held = np.repeat(np.arange(len(high)), high - starts[at : at + block])
        own = np.zeros((len(high), len(held)), np.float32)
        own[held, np.arange(len(held))] = 1
        sums[at : at + block] = own @ vectors[term[low : high[-1]]]
    return sums


def latent_space(located: DataFrame, items: Items, rank: int, passage: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(idf, basis): the leading right singular vectors of the TF-IDF matrix of all passages, by a randomised range finder.

    The first pass counts the passages that hold each term. In the second, each
    task multiplies its weighted passages with a random matrix and the product
    with the passages again; Spark adds up the results by term.
    """
    size = items.size
    if not size:
        return np.ones(0), np.zeros((0, 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spread, passages = np.zeros(size), 0
        for b in batches:
            term, place, more = _passages(b["found"], passage)
            spread += np.bincount(np.unique(place * size + term) % size, minlength=size)
            passages += more
        yield pd.DataFrame({"term": np.arange(size), "df": spread, "passages": passages})

    added = located.select("found").mapInPandas(count, "term long, df double, passages long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("passages").alias("passages")).toPandas().sort_values("term")
    if not len(added):
        return np.ones(size), np.eye(size, rank)
    idf = np.log((1 + added["passages"].to_numpy()) / (1 + added["df"].to_numpy())) + 1
    random = (idf[:, None] * np.random.default_rng(seed).standard_normal((size, rank))).astype(np.float32)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros((size, rank))
        for b in batches:
            term, place, _ = _passages(b["found"], passage)
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            bounds = np.append(starts[::32], len(term))  # 32 passages at a time
            for low, high in zip(bounds, bounds[1:]):
                terms, own = np.unique(term[low:high], return_inverse=True)
                held = np.cumsum(np.diff(place[low:high], prepend=place[low]) > 0)
                counts = np.bincount(held * len(terms) + own, minlength=(held[-1] + 1) * len(terms)).reshape(-1, len(terms)).astype(np.float32)
                product[terms] += counts.T @ (counts @ random[terms])
        yield pd.DataFrame({"term": np.arange(size)} | {f"z{i}": product[:, i] for i in range(rank)})

    columns = [f"z{i}" for i in range(rank)]
    products = located.select("found").mapInPandas(project, "term long, " + ", ".join(f"{c} double" for c in columns))
    summed = products.groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("term")
    basis, values, _ = np.linalg.svd(idf[:, None] * summed[columns].to_numpy(), full_matrices=False)
    return idf, basis[:, values > 1e-9 * max(values.max(), 1e-300)]


def _leaks(text: str, found: bytes, items: Items, space: np.ndarray, targets: np.ndarray, passage: int, cosine: float, near: float, loose: float) -> list[tuple]:
    _, place, term = _read(found)
    words = cache(lambda: folded_words(text))  # most texts hold nothing that makes their words worth another look
    telling = term >= 0
    best = _likely(words, place[telling], term[telling], items, space, targets, passage, cosine, near, loose)
    for k in np.flatnonzero(items.anchors[term]).tolist():
        for before, length, index, own in items.forms[int(term[k])]:
            begin = int(place[k]) - before
            if begin < 0 or k < index or term[k - index : k - index + len(own) // 4].tobytes() != own:
                continue
            for item in items.copies.get(tuple(words()[begin : begin + length]), ()):
                if best.get(item, (0,))[0] < 1:
                    answer = items.answers[item]
                    region = words()[max(0, begin - passage) : begin + length + passage]
                    best[item] = (1.0, common_in_order(answer, region) / max(1, len(answer)), None, begin)
    return [(items.ids[i], *found) for i, found in best.items()]


def _likely(words: Callable[[], list[bytes]], place: np.ndarray, term: np.ndarray, items: Items, space: np.ndarray, targets: np.ndarray,
            passage: int, cosine: float, near: float, loose: float) -> dict[int, tuple]:
    """The items found near passages that are close to them in the latent space."""
    if len(place) < 3:
        return {}
    half = passage // 2
    halves = np.arange(place[-1] // half + 2)
    parts = _sums(space, term, np.searchsorted(place, halves * half))
    sums = parts.copy()
    sums[1:] += parts[:-1]  # passage n is the halves n - 1 and n
    likeness = sums @ targets
    best: dict[int, tuple] = {}
    near_by, seen_at = set(), -1
    close = np.flatnonzero(likeness >= np.maximum(cosine * np.sqrt(np.einsum("ij,ij->i", sums, sums)), 1e-9)[:, None])
    for row, item in zip(*(x.tolist() for x in np.divmod(close, targets.shape[1]))):
        middle = row * half
        if row != seen_at:
            low, high = np.searchsorted(place, (middle - half - items.longest, middle + half + items.longest))
            near_by, seen_at = set(term[low:high].tolist()), row
        if len(items.telling[item] & near_by) < items.least[item]:
            continue
        wanted = items.words[item]
        begin = max(0, middle - half - len(wanted))
        region = words()[begin : middle + half + len(wanted)]
        share = common_in_order(wanted, region) / len(wanted)
        if share < loose or share <= best.get(item, (0,))[0]:
            continue
        answer = items.answers[item]
        told = common_in_order(answer, region) / max(1, len(answer))
        if share >= near or told >= near:
            best[item] = (share, told, float(likeness[row, item] / np.linalg.norm(sums[row])), begin)
    return best


def _folded(benchmark: DataFrame) -> DataFrame:
    """(id, key, words, answer) of every row with words; rows of equal words and answer share the key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(i, folded_words(t), folded_words(a) or folded_words(last_sentence(t))) for i, t, a in zip(b["id"], b["text"], b["answer"]) if folded_words(t)]
            yield pd.DataFrame([(i, b" ".join(t).decode(), b" ".join(a).decode()) for i, t, a in rows], columns=["id", "words", "answer"])

    rows = benchmark.mapInPandas(run, f"id {dict(benchmark.dtypes)['id']}, words string, answer string")
    return rows.withColumn("key", F.sha2(F.concat_ws("\n", "words", "answer"), 256))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", answer_col: str | None = None, rank: int = 192, passage: int = 48, cosine: float = 0.35,
    near: float = 0.8, loose: float = 0.6, group: int = 1000, common: float = 0.05,
) -> DataFrame:
    """(doc id, item id, words_share, answer_share, cosine, begin): every benchmark item found in a document.

    words_share and answer_share are the parts of the item's and the answer's
    words found in order; begin is the word where the searched region starts.
    Without an answer column, an item's last sentence is its answer. An item is
    found when words_share reaches ``near``, or ``loose`` with the answer
    reaching ``near``; an unbroken copy is always found, however short or common
    its words, with a null cosine if only its words gave it away. A word in more
    than ``common`` of the distinct item texts, and in more than three, tells
    nothing about any of them. Null or wordless texts match nothing; repeated
    rows are searched once and match each for itself; other columns are ignored.
    Distinct items are searched in groups of at most ``group``, which bounds
    what each task holds. For each group the texts are read once, and stored
    with the places of the words it knows. Reworded items are not searched for in
    texts with fewer than three telling words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(docs.dtypes)[id_col]
    schema = f"{id_col} {kind}, key string, words_share double, answer_share double, cosine double, begin long"
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    folder = new_run_folder(spark, "benchmark")
    _folded(benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"), answer.alias("answer"))).write.parquet(folder)
    items = spark.read.parquet(folder)
    wanted = items.select("key", "words", "answer").distinct()
    texts_of_items = items.select("words").distinct()
    most = max(3, common * texts_of_items.count())
    spread = texts_of_items.select(F.explode(F.array_distinct(F.split("words", " "))).alias("word")).groupBy("word").count()
    widespread = {r.word.encode() for r in spread.where(F.col("count") > most).toLocalIterator()}

    def search(rows: list) -> DataFrame:
        items = _items(rows, widespread)
        folder = new_run_folder(spark, "located")
        locate(texts, items).write.parquet(folder)
        located = spark.read.parquet(folder)
        idf, basis = latent_space(located, items, rank, passage)
        space = (idf[:, None] * basis).astype(np.float32)
        targets = np.array([sum((space[items.terms[w]] for w in ws if w not in widespread), np.zeros(space.shape[1], np.float32)) for ws in items.words])
        targets = np.ascontiguousarray((targets / np.maximum(np.linalg.norm(targets, axis=1), 1e-12)[:, None]).T)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                found = [(i, *leak) for i, t, f in zip(b["id"], b["text"], b["found"]) for leak in _leaks(t, f, items, space, targets, passage, cosine, near, loose)]
                yield pd.DataFrame(found, columns=[id_col, "key", "words_share", "answer_share", "cosine", "begin"])

        return located.mapInPandas(run, schema)

    found, rows = spark.createDataFrame([], schema), []
    for row in wanted.orderBy("key").toLocalIterator():
        rows.append(row)
        if len(rows) == group:
            found, rows = found.union(search(rows)), []
    if rows:
        found = found.union(search(rows))
    return found.join(items.select("key", F.col("id").alias(item_id_col)), "key").select(id_col, item_id_col, "words_share", "answer_share", "cosine", "begin")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    configure(spark)
    return benchmark_leaks(spark.read.parquet(source_path(source_dir, "documents")), spark.read.parquet(source_path(source_dir, "benchmark")))
