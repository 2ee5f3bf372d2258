"""Cleaning of spreadsheet header names into safe column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Characters turned into '_' and characters deleted, as the cleaning rule states.
REPLACED_BY_UNDERSCORE = " -/"
DELETED = ".()='"


def clean_header(name: str) -> str:
    """Strip, turn space, '-' and '/' into '_', delete '.', '(', ')', '=' and "'"; keep case."""
    out = name.strip()
    for ch in REPLACED_BY_UNDERSCORE:
        out = out.replace(ch, "_")
    for ch in DELETED:
        out = out.replace(ch, "")
    return out


def clean_headers(names: list[str]) -> list[str]:
    """Clean every name; raise ``ValueError`` when two names clean to one."""
    cleaned = [clean_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, clean in zip(names, cleaned):
        if clean in seen:
            raise ValueError(f"header names {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
    return cleaned


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` by the cleaning rule."""
    return df.toDF(*clean_headers(df.columns))
