"""Rearranges texts so that a model learns to fill in a missing middle.

A text's units are words with the white space before them. They are held in an
indexable skip list, whose links say how many units and how many code points
they pass. A cut after a given unit is found by going along the fastest lane as
far as the unit's rank allows and then down to the next lane, so both cuts fall
exactly between units without counting through the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.session import configure, source_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIELDS = "text string, form string, units long, prefix_chars long, middle_chars long"


class SkipList:
    """The units of a text by rank; each lane's links pass ``step`` times as many units as those of the lane below."""

    def __init__(self, code_points: np.ndarray, step: int = 16):
        """``code_points``: each unit's length."""
        self.units, self.step = len(code_points), step
        self.lanes = [(np.ones(self.units, np.int64), code_points)]  # units and code points that each link passes
        while len(self.lanes[-1][0]) > step:
            starts = np.arange(0, len(self.lanes[-1][0]), step)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """Code points before the unit of a rank, which counts from 0; the number of units gives the text's length."""
        link = passed = at = 0
        for units, code_points in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                at += int(code_points[link])
                link += 1
            link *= self.step
        return at


def unit_lengths(text: str) -> np.ndarray:
    """Code points of each unit: white space with the word after it, or white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    white = (points == 32) | (points >= 9) & (points <= 13)
    last = np.append(white[1:], True) & ~white  # the last letter of each word
    ends = np.flatnonzero(last) + 1
    if len(text) and white[-1]:
        ends = np.append(ends, len(text))
    return np.diff(ends, prepend=0)


def rearrange(text: str | None, digest: str, rate: int, suffix_first: int) -> tuple:
    """(new text, form, units, code points of prefix and middle), decided by the numbers in a hexadecimal digest."""
    text = text or ""
    units = SkipList(unit_lengths(text))
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or chosen % 100 >= rate:
        return text, "plain", units.units, None, None
    begin, end = (units.offset(r) for r in sorted((one % (units.units + 1), two % (units.units + 1))))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < suffix_first:
        return SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle, "spm", units.units, begin, end - begin
    return PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle, "psm", units.units, begin, end - begin


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "filled",
                   rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` with a struct column ``name``: text, form, units, prefix_chars, middle_chars.

    ``rate`` percent of the texts are cut at two random places and written as
    prefix, suffix, middle (``psm``) or, ``suffix_first`` percent of these, as
    suffix, prefix, middle (``spm``), each part after its mark. The others stay
    ``plain``, as do empty texts and those that hold a mark; they have no part
    lengths. A null text is empty. ``seed`` and the id decide, so repeated rows
    come out alike; null ids count as one id. A column called ``name`` is replaced.
    """

    @F.pandas_udf(FIELDS)
    def run(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, d, rate, suffix_first) for t, d in zip(texts, digests)]
        return pd.DataFrame(rows, columns=["text", "form", "units", "prefix_chars", "middle_chars"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null"))), 256)
    return docs.withColumn(name, run(text_col, digest))


def original_text(filled: Column) -> Column:
    """The text that a struct of :func:`fill_in_middle` was made from; it holds each mark once."""
    text = filled["text"]
    suffix_last = F.regexp_replace(text, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1")
    prefix_first = F.regexp_replace(text, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2")
    return F.when(filled["form"] == "spm", suffix_last).when(filled["form"] == "psm", prefix_first).otherwise(text)


def document_fills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the new text and of the text rebuilt from it."""
    configure(spark)
    filled = fill_in_middle(spark.read.parquet(source_path(source_dir, "documents")).select("doc_id", "text"))
    return filled.select(
        "doc_id", F.col("filled.units").alias("n"), "filled.form", "filled.prefix_chars", "filled.middle_chars",
        F.sha2("filled.text", 256).alias("output_sha256"), F.sha2(original_text(F.col("filled")), 256).alias("restored_sha256"))
