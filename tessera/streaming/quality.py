"""Quality-rule counts of each landed file as it streams in.

A file is never split across micro-batches, so counts grouped by file inside
one batch are final for that file. Each batch overwrites its own output
folder, so a batch replayed after a failure replaces rather than doubles its
counts, and the checkpoint keeps a restarted stream from reading a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.quality import order_rules


def file_rule_counts(batch: DataFrame, rules=None) -> DataFrame:
    """Failing rows per file and rule, failing pairs only."""
    rules = rules or order_rules()
    per_file = batch.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"), *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()]
    )
    pairs = ", ".join(f"'{n}', `{n}`" for n in rules)
    return per_file.selectExpr("src_file", "landed_at", f"stack({len(rules)}, {pairs}) as (rule, failures)").where("failures > 0")


def stream_rule_counts(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Drain ``stream``, writing each batch's per-file counts under ``output``; returns all counts."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        file_rule_counts(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = stream.sparkSession
    return spark.read.option("basePath", output).parquet(output).drop("batch")
