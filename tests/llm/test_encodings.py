"""Token ids, rearranged texts and vector codes: against a library, exact round trips and brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.block_codebooks import compress_vectors, hilbert_keys, nearest_entries, short_list
from tessera.llm.fill_in_middle import SkipList, fill_in_middle, original_text, unit_lengths
from tessera.llm.merge_automaton import MergeAutomaton, encode_texts, read_automaton

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: repeated letters, white space, several scripts, a control token and a letter that few libraries know.
TEXTS = ["", "The cat's 12 mats!", "aaaaaaa" * 30, "    \n\n  x  ", "naïve ✓ 中文字 🙂🙂", "a<|endoftext|><|endoftext|> b", "x࢏y 1", "<M> not cut", "ab \t" * 3000]


@pytest.fixture(scope="module")
def automaton():
    return read_automaton()


def test_tokens_equal_the_library(automaton):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng, labels = random.Random(3), list(automaton.whole)
    joined = [b"".join(rng.choices(labels, k=4)).decode("utf-8", "ignore") for _ in range(3000)]
    for text in TEXTS + joined + ["".join(rng.choices("aehinorst=- ", k=40)) for _ in range(2000)]:
        ids = automaton.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == text


def test_arcs_are_those_that_merging_leaves():
    # A made-up vocabulary: a, b, c, then ab, bc, aa and abc in that order.
    labels = {i: s.encode() for i, s in enumerate(["a", "b", "c", "ab", "bc", "aa", "abc"])}
    merges = [(0, 1, 3), (1, 2, 4), (0, 0, 5), (3, 2, 6)]
    small = MergeAutomaton(labels, merges, {})

    def merged(word: bytes) -> list[int]:
        tokens = [b"abc".index(x) for x in word]
        for left, right, new in merges:
            at = 0
            while at < len(tokens) - 1:
                if tokens[at : at + 2] == [left, right]:
                    tokens[at : at + 2] = [new]
                at += 1
        return tokens

    for n in range(3**7):
        word = np.base_repr(n, 3).translate(str.maketrans("012", "abc")).encode()
        assert small.path(word) == merged(word)


def test_encoding_rows(spark, automaton):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "a b", 5), (None, "a b", 5)], "doc_id long, text string, tokens int")
    found = encode_texts(docs, automaton).collect()
    assert [(len(r.tokens.ids), r.tokens.decoded) for r in found] == [(0, ""), (0, ""), (8, "a b"), (8, "a b")]
    assert encode_texts(docs.limit(0), automaton).collect() == []


@pytest.mark.parametrize("units", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_lanes_lead_to_every_rank(units):
    lengths = np.random.default_rng(units).integers(1, 9, units)
    listed = SkipList(lengths)
    for rank in {0, units // 3, units // 2, max(units - 1, 0), units}:
        assert listed.offset(rank) == lengths[:rank].sum()


def test_texts_are_cut_between_units_and_rebuilt(spark):
    texts = [None, *TEXTS] * 9
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one two", None)] * 2, "doc_id long, text string, filled string")
    out = fill_in_middle(docs, rate=90, suffix_first=50)
    rows = out.select("doc_id", "text", "filled.*", original_text(out["filled"]).alias("again")).toDF("doc_id", "old", "text", "form", "units", "prefix_chars", "middle_chars", "again").collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and rows[-1] == rows[-2]
    for r in rows:
        units = UNIT.findall(r.old or "")
        assert r.again == (r.old or "") and r.units == len(units) == len(unit_lengths(r.old or ""))
        if r.form == "plain":
            assert r.text == (r.old or "") and r.prefix_chars is None
            continue
        one, two = (int(hashlib.sha256(f"42:{'null' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[i : i + 8], 16) % (len(units) + 1) for i in (0, 8))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, min(one, two)), (min(one, two), max(one, two)), (max(one, two), None)))
        assert r.text == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_the_curve_visits_every_cell_step_by_step():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512)) and np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1)


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(1)
    for _ in range(200):
        values, book = rng.integers(-5, 5, (6, 3)) + rng.integers(-9, 9, 3), rng.integers(-12, 12, (20, 3))
        possible = short_list(values.min(0), values.max(0), book)
        found, error = nearest_entries(values, book[possible])
        distances = ((values[:, None] - book) ** 2).sum(2)
        assert possible[found].tolist() == distances.argmin(1).tolist() and error.tolist() == distances.min(1).tolist()


def test_codes_equal_brute_force(spark):
    # Made-up vectors: one is very common, some are null or broken, one id comes twice, and a part is missing in one.
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=8).round(3).tolist(), [None, 1, 2][i % 3]) for i in range(150)] + [(200 + i, [0.5] * 8, 1) for i in range(80)] + [(3, [0.25] * 8, 7), (900, [1.0] * 5, 2)]
    broken = [(901, None, 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 1), (904, [float("inf")] * 8, None)]
    table = spark.createDataFrame([(*r, "clash") for r in good + broken], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    codes, books = compress_vectors(table, entries=16, rounds=3)
    rows = sorted(good)
    values = np.array([np.floor(np.array(v + [0.0] * (8 - len(v))) * 1024) for _, v, _ in rows]).astype(int)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], values[i].tolist()))[:16]
    code, error = np.full(len(rows), "", object), np.zeros(len(rows), int)
    for part in range(4):
        own = values[:, 2 * part : 2 * part + 2]
        book = own[first].copy()
        for _ in range(3):
            nearest = ((own[:, None] - book) ** 2).sum(2).argmin(1)
            for e in set(nearest.tolist()):
                book[e] = own[nearest == e].sum(0) // (nearest == e).sum()
        distances = ((own[:, None] - book) ** 2).sum(2)
        assert books[part].tolist() == book.tolist()
        code, error = code + np.array([f"{e:02x}" for e in distances.argmin(1)], object), error + distances.min(1)
    expected = sorted((i, label or 0, c, int(e)) for (i, _, label), c, e in zip(rows, code, error))
    assert sorted((r.vec_id, r.label or 0, r.code, r.error) for r in codes.collect()) == expected
    assert compress_vectors(table.where("vec_id > 900"))[0].collect() == []
