"""The landed-file flow end to end: bronze, silver, two type-1 dimensions, the gated fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.dimensions import CUSTOMERS, PRODUCTS, run_type1_load
from tessera.plans.facts import load_fact
from tessera.plans.silver import refresh_silver
from tessera.session import configure_loads
from tessera.sources.landed import ENTITIES
from tessera.sources.tables import Warehouse
from tessera.streaming.ingest import has_files, ingest_all


def run_file_flow(spark: SparkSession, landing_root: str, wh: Warehouse, reports: dict | None = None) -> DataFrame:
    """One run of the flow over ``landing_root/<entity>`` folders; returns the gold orders fact.

    Bronze appends new files once (stream checkpoints); silver cleans the files
    it lacks; dimensions and the fact apply only files missing from their load
    logs. A rerun with no new drops changes no rows, and a run stopped
    part-way or failed at the gate is finished by the next run without loading
    any file twice. One load time per run: each load is stamped with the latest
    landing time it applies. An entity that has never landed is an empty table.
    """
    configure_loads(spark)
    reports = reports if reports is not None else {}
    bronze_root = f"{wh.root}/bronze"
    reports["bronze"] = [r.asDict() for r in ingest_all(spark, landing_root, bronze_root, f"{wh.root}/_checkpoints/bronze").collect()]
    silver = {}
    for name, (_, schema) in ENTITIES.items():
        bronze = f"{bronze_root}/{name}"
        landed = spark.read.parquet(bronze) if has_files(spark, bronze) else spark.createDataFrame([], schema)
        silver[name] = refresh_silver(wh, name, landed)
    customers = run_type1_load(wh, "gold.dim_customers", silver["customers"], CUSTOMERS)
    products = run_type1_load(wh, "gold.dim_products", silver["product"], PRODUCTS)
    return load_fact(wh, silver["orders"], customers, products, reports=reports)
