"""tessera: incremental warehouse loading on Spark.

Landed files and growing source tables are loaded into bronze, silver and
gold layers with stock DataFrame, Spark SQL and Structured Streaming calls:
cleaning, de-duplication, upserts, type-1 dimensions with stable surrogate
keys, quality-gated facts, star schemas and readable table versions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
