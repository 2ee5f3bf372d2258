"""Relational operators: keys, ranking, de-duplication, merges, quality, lookups, versions."""
