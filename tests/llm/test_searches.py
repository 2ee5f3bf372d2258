"""Near-duplicate groups, vector search and decontamination against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tessera.llm.latent_decontamination import benchmark_leaks, common_in_order
from tessera.llm.pivot_search import top_k
from tessera.llm.simhash import fingerprint, near_duplicate_groups

DOCS = "doc_id long, text string, fingerprint string, id int"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "One two  three\tfour FIVE"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four five")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert fingerprint(text) % (1 << 64) == expected
    assert fingerprint("Two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_groups_equal_brute_force_components(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):  # texts with copies that differ in a word or two
        words = made_up_text(rng, 150).split()
        for j in range(rng.randint(1, 6)):
            changed = list(words)
            changed[rng.randrange(150)] = "changed" if j else changed[0]
            rows.append((10 * i + j, " ".join(changed), "clash", 0))
    rows += [(9000, None, None, None), (9001, "", "x", 1), (9001, "", "x", 1), (None, "alone " * 9, "x", 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: fingerprint(t) % (1 << 64) for i, t, *_ in rows if i is not None}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] > root[a]:
                    root[b], changed = root[a], True
    assert len(got) == len(rows)
    assert all(r.component_id == root[r.doc_id] for r in got if r.doc_id is not None)
    assert len({r.component_id for r in got}) < len(prints)


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(1)
    vectors[100:200] = vectors[0]  # a third of the rows or so are one vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900, None, 0), (901, [None] * 8, 0), (902, [float("nan")] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 50 = 0"), block=32).collect()}
    cells = np.floor(256 * vectors)
    expected = {}
    for q in range(0, 400, 50):
        scores = cells @ cells[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(order)}
    assert got == expected


def test_repeated_rows_and_ids_are_rows_of_their_own(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i) % 40, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(120)]  # three vectors for each id
    rows += rows[:30] + [(7, [3.0] * 4)] * 9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(table, table.where("vec_id % 7 = 0"), factor=1, pivots=4, rings=3, block=16).collect()
    expected = []
    for q, (query, x) in enumerate(rows):
        if query % 7 == 0:
            order = sorted((-int(np.dot(x, y)), i) for j, (i, y) in enumerate(rows) if j != q)[:5]
            expected += [(query, n + 1, i, -score) for n, (score, i) in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_with_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id, r.score) for r in top_k(one, one.where("vec_id = 0")).collect()] == [(0, 1, 256 * 512)]
    assert top_k(one.limit(0), one.limit(0)).collect() == []


def test_common_subsequence():
    assert common_in_order(b"a b c d e".split(), b"x a y c b d z".split()) == 3
    assert common_in_order(b"a a b".split(), b"a b a".split()) == 2


def test_leaks_are_found_also_when_reworded(spark):
    rng = random.Random(3)
    items = [(i, made_up_text(rng, 40) + ". " + made_up_text(rng, 5)) for i in range(30)]
    reworded = items[1][1].split()
    for at in range(0, 36, 6):
        reworded[at] = "other"
    docs = [(i, made_up_text(rng, 300), None, 0) for i in range(100)]
    docs.append((200, f"{made_up_text(rng, 70)} {items[0][1].upper()} {made_up_text(rng, 70)}", None, 0))
    docs.append((201, f"{made_up_text(rng, 33)} {' '.join(reworded)} {made_up_text(rng, 70)}", None, 0))
    docs += [(202, None, None, 0), (203, "", None, 0)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "...")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 0), (201, 1)}
    assert benchmark_leaks(spark.createDataFrame([], DOCS), benchmark).collect() == []


def test_repeated_common_and_short_items_are_found(spark):
    rng = random.Random(4)
    often = made_up_text(rng, 30)
    items = [(i, often if i % 2 else often.upper()) for i in range(6)]  # six rows of one text
    items += [(10 + i, f"what is the capital of {'abcdefgh'[i]}") for i in range(8)] + [(20, "Two words"), (21, "the capital of")]
    items += [(30 + i, made_up_text(rng, 30)) for i in range(20)]
    docs = [(1, f"{made_up_text(rng, 60)} {often} {made_up_text(rng, 60)}", None, 0), (2, "So: what is the capital of C?", None, 0), (3, "two, words", None, 0), (4, "words two", None, 0)]
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    expected = {(1, i) for i in range(6)} | {(2, 12), (2, 21), (3, 20)}
    for group in (1000, 7):
        found = [(r.doc_id, r.item_id) for r in benchmark_leaks(table, benchmark, group=group).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert [r.item_id for r in benchmark_leaks(table, benchmark.where("item_id = 20")).collect()] == [20]
