"""Formats conversations as prefix trees: turns shared from the start are written once.

Each turn is a node, named by everything said up to it. Nodes are sorted by
their path, which is depth-first order, and their tokens form one sequence.
A node's tokens carry on the position ids of its parent, and may attend to its
ancestors, which lie in a few intervals of the sequence.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tessera.session import configure, new_run_folder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STEP = 16  # characters of a path for each turn


def escape(text: str) -> str:
    r"""Breaks up control strings: each ``<|``, or ``<`` with backslashes before ``|``, gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The rank file's encoding, with the two turn marks after its last id."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    marks = {OPEN: len(table) + 1, CLOSE: len(table) + 2}
    return tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=table, special_tokens=marks)


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each turn, with the path of hashes that leads to it."""
    for b in batches:
        out = []
        for conv, turns in zip(b["conv_id"], b["turns"]):
            path, so_far = "", hashlib.sha256()
            for depth, t in enumerate(turns):
                so_far.update(f"{len(t['role'])}|{t['role']}|{len(t['text'])}|{t['text']}".encode())
                path += so_far.hexdigest()[:STEP]
                out.append((conv, depth, path, t["role"], t["text"]))
        yield pd.DataFrame(out, columns=["conv_id", "depth", "path", "role", "text"])


def prefix_tree(turns: DataFrame, ranks: bytes) -> tuple[DataFrame, DataFrame]:
    """(nodes, members) of conversations given as rows of conv_id, turn, role and text.

    nodes: path, depth, tokens, loss_begin and loss_end (the tokens of an
    assistant's text; equal for other roles), start (offset in the whole
    sequence), position (id of the first token) and attend (intervals of the
    sequence that hold all ancestors). members: conv_id, depth and path of every
    turn. Null texts and roles are empty; turns of equal number are ordered by
    role and text, null numbers come first; rows without conv_id take no part;
    other columns are ignored. A single conversation must fit a task.
    """
    spark = turns.sparkSession
    folder = new_run_folder(spark, "prefix-tree")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole.mapInPandas(_paths, "conv_id long, depth int, path string, role string, text string").write.parquet(f"{folder}/turns")
    said = spark.read.parquet(f"{folder}/turns")
    nodes = said.groupBy("path").agg(F.first("depth").alias("depth"), F.first("role").alias("role"), F.first("text").alias("text"))
    shared = spark.sparkContext.broadcast(ranks)

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Offsets count from the start of the partition; ``missing`` ancestors lie in earlier ones."""
        part, at, line = TaskContext.get().partitionId(), 0, []
        code = _encoding(shared.value)
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                head = code.encode(f"{OPEN}{r.role and escape(r.role)}\n", allowed_special={OPEN})
                body = code.encode_ordinary(escape(r.text))
                tokens = head + body + code.encode(f"{CLOSE}\n", allowed_special={CLOSE})
                above = line[: r.depth] + [None] * (r.depth - len(line))
                spans = [s for s in above if s]
                loss = len(body) if r.role == "assistant" else 0
                out.append((part, r.path, r.depth, tokens, len(head), len(head) + loss, at, len(above) - len(spans), [s[0] for s in spans], [s[1] for s in spans]))
                line = above + [(at, at + len(tokens))]
                at += len(tokens)
            yield pd.DataFrame(out, columns=["part", "path", "depth", "tokens", "loss_begin", "loss_end", "start", "missing", "begins", "ends"])

    schema = "part int, path string, depth int, tokens array<int>, loss_begin int, loss_end int, start long, missing int, begins array<long>, ends array<long>"
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    nodes.repartitionByRange(parts, "path").sortWithinPartitions("path").mapInPandas(laid_out, schema).write.parquet(f"{folder}/nodes")
    local = spark.read.parquet(f"{folder}/nodes")

    # One row for each partition: its length, and the last node with its ancestors, which later partitions may need.
    last = local.groupBy("part").agg(F.max_by(F.struct("depth", "missing", "begins", "ends", "start", F.size("tokens").alias("n")), "start").alias("last"))
    shift, carried, at, line = {}, {}, 0, []
    for r in last.orderBy("part").toLocalIterator():
        shift[r.part], carried[r.part] = at, line
        line = line[: r.last.missing] + [(at + a, at + b) for a, b in zip([*r.last.begins, r.last.start], [*r.last.ends, r.last.start + r.last.n])]
        at += r.last.start + r.last.n

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            attend, position = [], []
            for part, missing, begins, ends in zip(b["part"], b["missing"], b["begins"], b["ends"]):
                merged: list[list[int]] = []
                spans = carried[part][:missing] + [(shift[part] + int(a), shift[part] + int(z)) for a, z in zip(begins, ends)]
                for begin, end in spans:
                    if merged and merged[-1][1] == begin:
                        merged[-1][1] = end
                    else:
                        merged.append([begin, end])
                attend.append([{"begin": x, "end": y} for x, y in merged])
                position.append(sum(y - x for x, y in spans))
            yield b.assign(start=b["start"] + b["part"].map(shift), position=position, attend=attend)[NODE]

    NODE = ["path", "depth", "tokens", "loss_begin", "loss_end", "start", "position", "attend"]
    final = local.mapInPandas(placed, "path string, depth int, tokens array<int>, loss_begin int, loss_end int, start long, position long, attend array<struct<begin:long,end:long>>")
    return final, said.select("conv_id", "depth", "path")


def conversation_digests(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of every conversation, read back from the tokens of its tree.

    turns_sha256 covers role and text of each turn, each followed by a line
    break; loss_chars and loss_sha256 cover the text that is trained on;
    formatted_chars is the length of the conversation with its marks.
    """
    configure(turns.sparkSession)
    nodes, members = prefix_tree(turns, ranks)
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = _encoding(shared.value)
        for b in batches:
            out = []
            for path, tokens, begin, end in zip(b["path"], b["tokens"], b["loss_begin"], b["loss_end"]):
                tokens = tokens.tolist()
                whole = code.decode(tokens)
                role, _, text = whole[len(OPEN) : -len(CLOSE) - 1].partition("\n")
                out.append((path, unescape(role), unescape(text), unescape(code.decode(tokens[begin:end])), len(whole)))
            yield pd.DataFrame(out, columns=["path", "role", "text", "loss", "chars"])

    texts = nodes.select("path", "tokens", "loss_begin", "loss_end").mapInPandas(read, "path string, role string, text string, loss string, chars long")
    turn = F.struct("depth", "role", "text", "loss", "chars")
    whole = members.join(texts, "path").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    loss = F.array_join("t.loss", "")
    said = F.array_join(F.transform("t", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.aggregate("t.chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars"),
    )


def read_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A tokenizer's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
