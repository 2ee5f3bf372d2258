"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SLOTS = 1 << 20


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``: the same rows on every run."""
    share = min(1.0, most / max(1, rows.count()))
    hashed = F.xxhash64(key)
    fine = F.pmod(hashed, F.lit(SLOTS)) * SLOTS + F.pmod(F.shiftright(hashed, 20), F.lit(SLOTS))
    return rows.where(fine < round(share * SLOTS * SLOTS))
