"""Customer delivery audits and change rows over landed customers.

Each customer file is one delivery. Per file and customer the chosen row is
the greatest by email, last name, first name. Comparing a customer's chosen
row with the one from its previous file gives inserts, changed and unchanged
redeliveries; only the change rows are kept, and any version of the customer
table is the latest change row per customer up to that version. Windows here
are partitioned by customer and hold at most one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.functions.sql_udf import register_discount_function
from tessera.operators.keys import assign_keys, sparse_keys
from tessera.operators.versions import as_of
from tessera.plans.dimensions import CUSTOMERS, load_type1
from tessera.plans.silver import clean_customers
from tessera.session import configure
from tessera.sources.landed import read_drops

ATTRIBUTES = ["first_name", "last_name", "email"]
DEFAULT_VERSION = 14


def file_versions(drops: DataFrame) -> DataFrame:
    """Each landed file with its 0-based position in landing order."""
    files = drops.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))
    return assign_keys(files, ["landed_at", "src_file"], "version", start=-1)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def chosen_deliveries(drops: DataFrame) -> DataFrame:
    """Per file and non-NULL customer id: the chosen row and the customer's previous one."""
    picked = (
        drops.where(F.col("customer_id").isNotNull())
        .groupBy("src_file", "customer_id")
        .agg(F.max(F.struct("email", "last_name", "first_name")).alias("_row"))
        .select("src_file", "customer_id", *[F.col(f"_row.{c}").alias(c) for c in ATTRIBUTES])
    )
    files = file_versions(drops)
    rows = picked.join(files, "src_file")
    prev = Window.partitionBy("customer_id").orderBy("version")
    for c in ATTRIBUTES:
        rows = rows.withColumn(f"_prev_{c}", F.lag(c).over(prev))
    first = F.lag("version").over(prev).isNull()
    changed = ~(_same(F.col("first_name"), F.col("_prev_first_name")) & _same(F.col("last_name"), F.col("_prev_last_name"))
                & _same(F.col("email"), F.col("_prev_email")))
    kind = F.when(first, F.lit("new")).when(changed, F.lit("changed")).otherwise(F.lit("unchanged"))
    return rows.withColumn("kind", kind).drop(*[f"_prev_{c}" for c in ATTRIBUTES])


def change_rows(drops: DataFrame) -> DataFrame:
    """INSERT for a customer's first delivery, UPDATE for each changed redelivery."""
    rows = chosen_deliveries(drops).where(F.col("kind") != "unchanged")
    return rows.select(
        "customer_id", F.col("version").cast("long"),
        F.when(F.col("kind") == "new", F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        F.col("landed_at").alias("changed_at"), *ATTRIBUTES,
    )


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows of the customer deliveries."""
    configure(spark)
    return change_rows(read_drops(spark, source_dir, "customers"))


def customer_as_of(spark: SparkSession, source_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Customers as they stood at delivery ``version``."""
    configure(spark)
    changes = change_rows(read_drops(spark, source_dir, "customers"))
    return as_of(changes, ["customer_id"], version).select("customer_id", *ATTRIBUTES, "version")


def customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers inserted and updated by each landed file, zeros included."""
    configure(spark)
    drops = read_drops(spark, source_dir, "customers")
    counts = change_rows(drops).groupBy("version").agg(
        F.count_if(F.col("operation") == "INSERT").alias("inserted"), F.count_if(F.col("operation") == "UPDATE").alias("updated"))
    files = file_versions(drops)
    return files.join(counts, "version", "left").select(
        "version", "src_file", "landed_at",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"), F.coalesce("updated", F.lit(0)).cast("long").alias("updated"))


def redelivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer file: rows, repeated rows, new members, changed and unchanged redeliveries."""
    configure(spark)
    drops = read_drops(spark, source_dir, "customers")
    sizes = drops.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at"))
    distinct = drops.distinct().groupBy("src_file").agg(F.count(F.lit(1)).alias("_distinct"))
    kinds = chosen_deliveries(drops).groupBy("src_file").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_members") for k in ("new", "changed", "unchanged")])
    out = sizes.join(distinct, "src_file").join(kinds, "src_file", "left")
    return out.select(
        "src_file", "landed_at", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        *[F.coalesce(f"{k}_members", F.lit(0)).cast("long").alias(f"{k}_members") for k in ("new", "changed", "unchanged")],
    )


def email_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers per email domain, trimmed and lower-cased."""
    configure(spark)
    dim = load_type1(None, clean_customers(read_drops(spark, source_dir, "customers")), CUSTOMERS)
    domain = F.lower(F.trim(F.col("domains")))
    return dim.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("customers"))


def sparse_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A unique positive key per customer id, with gaps and no ordering step."""
    configure(spark)
    ids = read_drops(spark, source_dir, "customers").where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return sparse_keys(ids, "DimCustomerKey")


def discounted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed product row with the SQL discount function applied."""
    configure(spark)
    name = register_discount_function(spark)
    read_drops(spark, source_dir, "product").createOrReplaceTempView("landed_products")
    return spark.sql(f"SELECT product_id, price, {name}(price) AS discounted_price FROM landed_products")


def customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n for every delivered customer id, in id order."""
    configure(spark)
    ids = read_drops(spark, source_dir, "customers").where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return assign_keys(ids, ["customer_id"], "DimCustomerKey")
