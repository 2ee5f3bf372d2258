"""Byte-pair encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens: an arc's label is a token, and a path spells a text
exactly when byte-pair encoding would cut the text that way. It starts with one
state for each byte, all joined to all. Each merge then adds a gadget: a state
for the new token, which takes over the incoming arcs of the merge's left part
and the outgoing arcs of its right part, while the arc between the two goes,
as they would now be one token. Copied arcs are kept as references to the state
they come from and the time of the copy, so 50,000 merges need 50,000 states and
no table of all pairs. Each text has one path; a word is encoded by following
the arc with the longest label and turning back where none goes on.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tessera.session import configure, source_path

# How a byte-level vocabulary splits text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 1 << 18  # encoded words, and arcs, that a worker keeps in memory


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: visible ones for themselves, the rest from U+0100 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def newer_letters() -> set[str]:
    """Letters and numbers of the latest Unicode versions, which not every library knows as such yet."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    return {c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"}


class NewerLetterError(ValueError):
    """A word holds a letter that libraries class differently."""


class Remembered(dict):
    """Results of ``find`` by argument. A full one starts afresh, and an empty one is sent to tasks."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(key) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found

    def __reduce__(self):
        return Remembered, (self.find,)


class MergeAutomaton:
    """States are tokens; ``leads`` tells which arcs leave them."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]], added: dict[str, int]):
        """``labels``: each token's bytes; ``merges``: (left, right, new token) by priority; ``added``: strings that are always one token."""
        self.labels, self.added = labels | {i: s.encode() for s, i in added.items()}, added
        self.born = {i: (-1, i, i) for i, label in labels.items() if len(label) == 1}  # time, left and right part
        self.cut: dict[tuple[int, int], int] = {}
        for time, (left, right, new) in enumerate(merges):
            if left in self.born and right in self.born and self.leads((left, right)):
                self.born[new] = (time, left, right)
                self.cut[left, right] = time
        self.whole = {labels[i]: i for i in self.born}
        self.longest = max(map(len, self.whole), default=0)
        self.next: dict[int, int] = {}  # (node of a label's beginning, byte) to the next node
        self.ends: list[int] = [-1]  # the token that ends at a node
        self.shorter: dict[int, int] = {}  # the longest other token that a token begins with
        for label, i in sorted(self.whole.items()):
            node, self.shorter[i] = 0, -1
            for byte in label:
                self.shorter[i] = self.ends[node] if self.ends[node] >= 0 else self.shorter[i]
                node = self.next.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
            self.ends[node] = i
        self.words, self.arcs = Remembered(self.word_ids), Remembered(self.leads)
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def leads(self, pair: tuple[int, int]) -> bool:
        """Whether an arc labelled with the second token leaves the first one's state.

        Follows the copies of the arc back to two bytes; it is there unless a merge cut it before it was copied.
        """
        (a, b), until = pair, len(self.labels) + 1
        while self.cut.get((a, b), until) >= until:
            (time_a, _, right), (time_b, left, _) = self.born[a], self.born[b]
            if time_a == time_b == -1:
                return True
            if time_b >= time_a:  # incoming arcs were copied after the merge's own cut, outgoing ones before it
                until, b = time_b + 1, left
            else:
                until, a = time_a, right
        return False

    def first(self, word: bytes, at: int) -> int:
        """The longest token that begins at a place in a word."""
        node, found, step, ends = 0, -1, self.next.get, self.ends
        for byte in word[at : at + self.longest]:
            node = step(node << 8 | byte, -1)
            if node < 0:
                break
            if ends[node] >= 0:
                found = ends[node]
        return found

    def path(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``."""
        if word in self.whole:
            return [self.whole[word]]
        path, at, dead, arcs, labels = [], 0, set(), self.arcs, self.labels
        token = self.first(word, 0)
        while at < len(word):
            while token >= 0 and (at + len(labels[token]) in dead or path and not arcs[path[-1], token]):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += len(labels[token])
                token = self.first(word, at)
            else:  # a place is always reached in the same state, so it need not be tried again
                dead.add(at)
                token = path.pop()
                at -= len(labels[token])
                token = self.shorter[token]
        return path

    def word_ids(self, word: str) -> bytes:
        """A word's token ids in bytes."""
        if not (word.isascii() or newer_letters().isdisjoint(word)):
            raise NewerLetterError(word)
        return np.array(self.path(word.encode()), "<u4").tobytes()

    def _part(self, text: str) -> bytes:
        try:
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        except NewerLetterError:  # split by the tokenizer library's own tables
            words = [text[begin:end] for _, (begin, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
            return np.array([t for w in words for t in self.path(w.encode())], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids, each as four bytes, lowest first; null is empty."""
        if not self.split:
            return self._part(text or "")
        return b"".join(self.added[p].to_bytes(4, "little") if i % 2 else self._part(p) for i, p in enumerate(self.split.split(text or "")))

    def decode(self, ids: bytes | None) -> str:
        """The labels of the arcs in order; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


def read_automaton(name: str = "byte_bpe_50k.json", folder: str | None = None) -> MergeAutomaton:
    """Compiles a byte-level vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        read = json.load(file)
    letters, ids = byte_letters(), read["model"]["vocab"]
    labels = {i: bytes(letters[c] for c in s) for s, i in ids.items()}
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in (m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"])]
    return MergeAutomaton(labels, merges, {t["content"]: t["id"] for t in read["added_tokens"]})


def encode_texts(docs: DataFrame, automaton: MergeAutomaton, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``name``: ids, and decoded, the text read back from them.

    Ids are unsigned 32-bit integers in bytes, lowest first, as training jobs map
    them into memory. Null and empty texts have no tokens. Repeated rows come out
    alike, and a column called ``name`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(automaton)  # as large as the vocabulary

    @F.pandas_udf("ids binary, decoded string")
    def run(texts: pd.Series) -> pd.DataFrame:
        ids = texts.map(sent.value.encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(sent.value.decode)})

    return docs.withColumn(name, run(text_col))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again: token counts and digests of both."""
    configure(spark)
    encoded = encode_texts(spark.read.parquet(source_path(source_dir, "documents")).select("doc_id", "text"), read_automaton())
    return encoded.select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
