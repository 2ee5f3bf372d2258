"""Customer history for facts: a type-2 dimension and the orders fact that uses it.

The dimension holds one row per customer version. ``run_type2_load`` keeps a
stored one current file by file; ``version_dimension`` works out the same rows
from all files in one pass, for jobs that only read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tessera.operators.dedupe import latest_per_key
from tessera.operators.keys import assign_keys
from tessera.operators.lookup import Lookup, resolve_keys
from tessera.operators.quality import fk_gate, order_rules
from tessera.plans.customers import ATTRIBUTES, change_rows
from tessera.plans.facts import DELIVERY_ORDER, GATE_LIMIT, gold_inputs, load_report, valid_orders
from tessera.session import configure
from tessera.sources.landed import CUSTOMER_DROP, read_drops
from tessera.sources.loads import in_queue, loaded, pending, queue, record
from tessera.sources.tables import KeyedTable, Warehouse

STORED_VERSIONS = (
    "CustomerVersionKey long, customer_id long, version long, first_name string, last_name string, email string, "
    "valid_from timestamp, valid_to timestamp, is_current boolean"
)
VERSION_COLUMNS = ["CustomerVersionKey", "customer_id", "version", *ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def version_dimension(drops: DataFrame) -> DataFrame:
    """The dimension over all files of ``drops``, built in one pass; rows with a NULL customer id are ignored."""
    rows = change_rows(drops).withColumnRenamed("changed_at", "valid_from")
    following = Window.partitionBy("customer_id").orderBy("version")
    return assign_keys(rows, ["version", "customer_id"], "CustomerVersionKey").withColumns({
        "valid_to": F.lead("valid_from").over(following), "is_current": F.lead("version").over(following).isNull(),
    }).select(*VERSION_COLUMNS)


def run_type2_load(wh: Warehouse, name: str, drops: DataFrame) -> DataFrame:
    """Load every file that the dimension's log lacks, one at a time in landing order; returns the dimension.

    The changes of the whole queue are worked out in one pass, by comparing each
    delivery with the customer's one before it, or with the stored current
    version. New versions are numbered after the highest key so far, by file and
    then by customer id. Then each file is merged and logged alone: it adds its
    versions and closes those they replace. Loading a file again finds nothing
    changed.
    """
    table = KeyedTable(wh.spark, wh.path(name), T.StructType.fromDDL(STORED_VERSIONS), "CustomerVersionKey", order=("valid_to",))
    log = loaded(wh, name)
    version = 0 if log is None else log.select("src_file").distinct().count()
    rows = pending(wh, name, drops)
    if waiting := queue(rows):
        key, details = "CustomerVersionKey", F.struct("email", "last_name", "first_name")
        landed = wh.spark.createDataFrame([(at, f.landed) for at, f in enumerate(waiting, version)], "place long, landed long")
        told = in_queue(rows.where("customer_id is not null"), waiting, version).groupBy("place", "from_file", "customer_id").agg(F.max(details).alias("told"))
        told = told.join(F.broadcast(landed), "place").select(
            "customer_id", F.col("place").alias("version"), "told", F.timestamp_micros("landed").alias("valid_from"), "from_file", F.lit(None).cast("long").alias(key))
        now = table.read().where("is_current").select("customer_id", "version", details.alias("told"), "valid_from", F.lit(None).cast("string").alias("from_file"), key)
        in_turn = Window.partitionBy("customer_id").orderBy(F.col(key).isNull(), "version")
        before = F.lag(F.struct("told")).over(in_turn)
        versions = told.unionByName(now).withColumn("changed", before.isNull() | ~F.col("told").eqNullSafe(before["told"])).where("changed")
        following = lambda c: F.lead(c).over(in_turn)
        versions = versions.withColumns({"closed_by": following("from_file"), "closed_at": following("valid_from")})
        top = table.loads().agg(F.max(key)).first()[0] or 0
        added = assign_keys(versions.where(F.col(key).isNull()).drop(key), ["version", "customer_id"], key, start=top)
        opened = F.struct("from_file", F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
        closed = F.struct(F.col("closed_by").alias("from_file"), F.col("closed_at").alias("valid_to"), F.lit(False).alias("is_current"))
        steps = added.unionByName(versions.where(F.col(key).isNotNull())).withColumn("step", F.explode(F.array(opened, closed))).where("step.from_file is not null")
        staged = wh.write(steps.select(key, "customer_id", "version", *[F.col(f"told.{c}").alias(c) for c in ATTRIBUTES], "valid_from", "step.valid_to", "step.is_current", "step.from_file"),
                          f"{name}_staged", partition_by=["from_file"])
        for file in waiting:
            table.merge(staged.where(F.col("from_file") == file.src_file), ["valid_to"], file.src_file)
            record(wh, name, [file])
    return table.read()


def customer_version_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold type-2 customers, loaded one drop at a time."""
    configure(spark)
    wh = Warehouse.fresh(spark, "customer-versions")
    wh.write_parts(read_drops(spark, source_dir, "customers"), "bronze.customers", "src_file")
    return run_type2_load(wh, "gold.customer_versions", spark.read.schema(CUSTOMER_DROP).parquet(wh.path("bronze.customers")))


def version_at_landing(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds the key of the customer version valid when each order landed, NULL if there was none.

    A customer's periods don't overlap, so an order meets at most one version.
    """
    periods = versions.select("CustomerVersionKey", F.col("customer_id").alias("_id"), "valid_from", "valid_to", "is_current")
    valid = (
        (F.col("customer_id") == F.col("_id")) & (F.col("valid_from") <= F.col("landed_at"))
        & (F.col("is_current") | (F.col("landed_at") < F.col("valid_to")))
    )
    return orders.join(periods, valid, "left").drop("_id", "valid_from", "valid_to", "is_current")


def orders_with_customer_version(spark: SparkSession, source_dir: str, reports: dict | None = None) -> DataFrame:
    """Gold orders fact keyed by the customer version of its time, gated like the plain fact.

    Rule counts and unresolved keys go into ``reports`` before anything is
    written; a failed gate raises.
    """
    reports = reports if reports is not None else {}
    silver, customers, products = gold_inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "orders-by-version")
    customers, products = wh.write(customers, "gold.dim_customers"), wh.write(products, "gold.dim_products")
    reports["load"] = load_report(silver, customers, products)
    reports["rules"] = [{"rule": r, "failures": reports["load"][r]} for r in order_rules() if reports["load"][r]]
    fk_gate(reports["load"]["ratio"], GATE_LIMIT)
    versions = wh.write(version_dimension(read_drops(spark, source_dir, "customers")), "gold.customer_versions")
    latest = latest_per_key(valid_orders(silver), ["order_id"], DELIVERY_ORDER)
    keyed = resolve_keys(version_at_landing(latest, versions), [Lookup(products, "product_id", ("DimProductsKey",))])
    columns = ["order_id", "CustomerVersionKey", "DimProductsKey", "order_date", "quantity", "total_amount", "landed_at", "year"]
    return wh.write(keyed.select(*columns), "gold.fact_orders_by_version")


def change_counts(drops: DataFrame) -> DataFrame:
    """Per customer: changed redeliveries, and how many of them changed each attribute."""
    before = Window.partitionBy("customer_id").orderBy("version")
    update = F.col("operation") == "UPDATE"
    rows = change_rows(drops).select(
        "customer_id", update.alias("changes"), *[(update & ~F.col(c).eqNullSafe(F.lag(c).over(before))).alias(f"{c}_changes") for c in ATTRIBUTES])
    return rows.groupBy("customer_id").agg(*[F.count_if(c).alias(c) for c in rows.columns[1:]])


def customer_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each customer's attributes changed across drops."""
    configure(spark)
    return change_counts(read_drops(spark, source_dir, "customers"))
