"""Type-1 dimensions with stable surrogate keys.

A load applies one or more landed files to the stored dimension. Members are
keyed by natural key; attributes come from the latest delivery; a stored
member keeps its surrogate key and ``create_date`` forever; new members are
numbered from the stored maximum key plus one, ordered by the first file
holding them and then by natural key; every member's ``update_date`` becomes
the load time. ``run_type1_load`` keeps a stored dimension current, one landed
file at a time; ``load_type1`` works out the same dimension from many files in
one pass, for jobs that only read it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera.operators.keys import assign_keys
from tessera.plans.silver import clean_customers, clean_products, refresh_silver
from tessera.session import configure, configure_loads
from tessera.sources.landed import read_drops
from tessera.sources.loads import in_queue, loaded, pending, queue, record
from tessera.sources.tables import KeyedTable, Warehouse

# The cut between the stored dimension and an incoming load in the
# lookup, split and key-stability jobs.
DEFAULT_CUT = dt.datetime(2025, 2, 20, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Type1Spec:
    """Natural key, surrogate key name, attribute columns and their tie-breakers."""

    natural_key: str
    key_name: str
    attributes: tuple[str, ...]
    tiebreak: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key_name, self.natural_key, *self.attributes, "create_date", "update_date"]

    @property
    def ranked(self) -> list[str]:
        """Attribute order deciding the latest delivery: time, file, tie-breakers, the rest."""
        head = ["landed_at", "src_file", *self.tiebreak]
        return head + [a for a in self.attributes if a not in head]


CUSTOMERS = Type1Spec(
    "customer_id", "DimCustomerKey", ("email", "domains", "full_name", "src_file", "landed_at"), ("email", "full_name")
)
PRODUCTS = Type1Spec(
    "product_id",
    "DimProductsKey",
    ("product_name", "category", "price", "discounted_price", "src_file", "landed_at"),
    ("price", "product_name", "category"),
)
REGIONS = Type1Spec("region_id", "DimRegionKey", ("region_name", "country", "src_file", "landed_at"), ("region_name", "country"))
CLEANING = {"customers": clean_customers, "product": clean_products}


def latest_micros(df: DataFrame, column: str) -> int | None:
    """The latest time in a column, in microseconds since 1970."""
    return df.agg(F.unix_micros(F.max(column))).first()[0]


def load_type1(current: DataFrame | None, batch: DataFrame, spec: Type1Spec, at=None) -> DataFrame:
    """The dimension after applying ``batch`` (silver rows of one or more files).

    ``at`` is the load time; by default the latest ``landed_at`` of all rows
    loaded so far, those with a NULL natural key included, so a file that
    arrives late does not move the date back. Members missing from the batch
    stay. Returns ``current`` unchanged when the batch has no rows.
    """
    nk, key = spec.natural_key, spec.key_name
    rows = batch.where(F.col(nk).isNotNull())
    if at is None:
        # as a number: a timestamp that passes through Python is read in the local time zone
        newest = latest_micros(batch, "landed_at")
        if newest is None:
            return current if current is not None else _empty(batch, spec)
        stored = latest_micros(current, "update_date") if current is not None else None
        at_col = F.timestamp_micros(F.lit(max(newest, stored or newest)))
    else:
        at_col = F.lit(at).cast("timestamp")
    latest = F.struct(*[F.col(c) for c in spec.ranked]).alias("_latest")
    incoming = rows.select(
        nk, latest, F.struct("landed_at", "src_file").alias("_first"),
        F.lit(None).cast("long").alias("_key"), F.lit(None).cast("timestamp").alias("_created"),
    )
    if current is not None:
        stored = current.select(
            nk, latest, F.lit(None).cast(incoming.schema["_first"].dataType).alias("_first"),
            F.col(key).cast("long").alias("_key"), F.col("create_date").alias("_created"),
        )
        incoming = incoming.unionByName(stored)
    members = incoming.groupBy(nk).agg(
        F.max("_latest").alias("_latest"),
        F.min("_first").alias("_first"),
        F.max("_key").alias("_key"),
        F.max("_created").alias("_created"),
    )
    attrs = [F.col(f"_latest.{a}").alias(a) for a in spec.attributes]
    at_col = at_col.alias("update_date")
    kept = members.where(F.col("_key").isNotNull()).select(
        F.col("_key").alias(key), nk, *attrs, F.col("_created").alias("create_date"), at_col
    )
    start = 0
    if current is not None:
        top = current.agg(F.max(key).alias("m")).first()["m"]
        start = int(top or 0)
    fresh = members.where(F.col("_key").isNull())
    fresh = assign_keys(
        fresh, [F.col("_first.landed_at").asc_nulls_first(), F.col("_first.src_file").asc_nulls_first(), F.col(nk).asc()],
        key, start=start,
    ).select(key, nk, *attrs, F.col("_first.landed_at").alias("create_date"), at_col)
    return kept.unionByName(fresh).select(*spec.columns)


def _empty(batch: DataFrame, spec: Type1Spec) -> DataFrame:
    """A dimension with no rows, typed from the source."""
    cols = [F.lit(None).cast("long").alias(spec.key_name), F.col(spec.natural_key)]
    cols += [F.col(a) for a in spec.attributes]
    cols += [F.lit(None).cast("timestamp").alias("create_date"), F.lit(None).cast("timestamp").alias("update_date")]
    return batch.select(*cols).limit(0)


def dimension_table(wh: Warehouse, name: str, silver: DataFrame, spec: Type1Spec) -> KeyedTable:
    """The stored members, without ``update_date``: every load renews it for all members, so it is kept once, in the load log."""
    types = {f.name: f.dataType for f in silver.schema.fields} | {spec.key_name: T.LongType(), "create_date": T.TimestampType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in spec.columns if c != "update_date"])
    return KeyedTable(wh.spark, wh.path(name), schema, spec.natural_key, order=tuple(spec.ranked))


def read_dimension(wh: Warehouse, name: str, silver: DataFrame, spec: Type1Spec) -> DataFrame:
    """A stored dimension with the time of its latest load."""
    log = loaded(wh, name)
    latest = None if log is None else latest_micros(log, "landed_at")
    updated = F.timestamp_micros(F.lit(latest)) if latest is not None else F.lit(None).cast("timestamp")
    return dimension_table(wh, name, silver, spec).read().withColumn("update_date", updated).select(*spec.columns)


def run_type1_load(wh: Warehouse, name: str, silver: DataFrame, spec: Type1Spec) -> DataFrame:
    """Load every file that the dimension's log lacks, one at a time in landing order; returns the dimension.

    Surrogate keys of the whole queue are worked out in one pass: stored members
    keep their key and create date, and new ones are numbered after the highest
    key so far, by the first file holding them and then by natural key. Then each
    file's members are merged and logged alone. A load that stopped before it was
    logged is repeated: members it stored already keep their keys.
    """
    table, (nk, key) = dimension_table(wh, name, silver, spec), (spec.natural_key, spec.key_name)
    rows = pending(wh, name, silver)
    waiting = queue(rows)
    if waiting:
        newest = F.struct(*[F.col(c) for c in spec.ranked])
        told = in_queue(rows.where(F.col(nk).isNotNull()), waiting).groupBy("place", "from_file", nk).agg(F.max(newest).alias("newest"))
        first = told.groupBy(nk).agg(F.min(F.struct("place", F.col("newest.landed_at").alias("landed_at"))).alias("first"))
        stored = table.loads().groupBy(nk).agg(F.max(key).alias(key), F.max("create_date").alias("create_date"))
        members = first.join(stored, nk, "left")
        top = table.loads().agg(F.max(key)).first()[0] or 0
        fresh = assign_keys(members.where(F.col(key).isNull()).select(nk, "first"), ["first.place", nk], key, start=top)
        keys = members.where(F.col(key).isNotNull()).select(nk, key, "create_date").unionByName(fresh.select(nk, key, F.col("first.landed_at").alias("create_date")))
        state = told.join(keys, nk).select(key, nk, *[F.col(f"newest.{a}").alias(a) for a in spec.attributes], "create_date", "from_file")
        staged = wh.write(state, f"{name}_staged", partition_by=["from_file"])
        for file in waiting:
            table.merge(staged.where(F.col("from_file") == file.src_file), spec.ranked, file.src_file)
            record(wh, name, [file])
    return read_dimension(wh, name, silver, spec)


def _dimension(spark: SparkSession, source_dir: str, entity: str, spec: Type1Spec) -> DataFrame:
    configure_loads(spark)
    wh = Warehouse.fresh(spark, f"dim-{entity}")
    silver = refresh_silver(wh, entity, read_drops(spark, source_dir, entity))
    return run_type1_load(wh, f"gold.dim_{entity}", silver, spec)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customer dimension, loaded one drop at a time."""
    return _dimension(spark, source_dir, "customers", CUSTOMERS)


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold product dimension, loaded one drop at a time."""
    return _dimension(spark, source_dir, "product", PRODUCTS)


def region_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold region dimension, loaded one drop at a time."""
    return _dimension(spark, source_dir, "region", REGIONS)


def _stored_before(spark: SparkSession, source_dir: str, entity: str, spec: Type1Spec, cut) -> tuple[DataFrame, DataFrame]:
    """(the dimension over drops landed before ``cut``, natural ids landed since), the dimension built in one load."""
    configure(spark)
    silver = CLEANING[entity](read_drops(spark, source_dir, entity))
    wh = Warehouse.fresh(spark, f"{entity}-before")
    stored = wh.write(load_type1(None, silver.where(F.col("landed_at") < F.lit(cut)), spec), f"gold.dim_{entity}")
    return stored, silver.where((F.col("landed_at") >= F.lit(cut)) & F.col(spec.natural_key).isNotNull()).select(spec.natural_key).distinct()


def product_lookup(spark: SparkSession, source_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    """Stored key and audit dates for each incoming product member.

    Stored: the dimension over drops landed before ``cut``. Incoming: distinct
    product ids landed at or after it; ids not stored get NULLs.
    """
    stored, incoming = _stored_before(spark, source_dir, "product", PRODUCTS, cut)
    return incoming.join(stored.select("product_id", "DimProductsKey", "create_date", "update_date"), "product_id", "left")


def customer_split(spark: SparkSession, source_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    """Incoming customer members marked new or existing, with stored key and create date."""
    stored, incoming = _stored_before(spark, source_dir, "customers", CUSTOMERS, cut)
    return incoming.join(stored.select("customer_id", "DimCustomerKey", "create_date"), "customer_id", "left").select(
        "customer_id", F.col("DimCustomerKey").isNull().alias("is_new"), "DimCustomerKey", "create_date"
    )


def new_member_keys(spark: SparkSession, source_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    """Keys for customers first seen at or after ``cut``, all numbered in one load.

    Keys run consecutively from the stored maximum plus one, in customer id order.
    """
    stored, incoming = _stored_before(spark, source_dir, "customers", CUSTOMERS, cut)
    top = stored.agg(F.max("DimCustomerKey").alias("m")).first()["m"] or 0
    fresh = incoming.join(stored.select("customer_id"), "customer_id", "left_anti")
    return assign_keys(fresh, ["customer_id"], "DimCustomerKey", start=int(top)).select("customer_id", "DimCustomerKey")


def key_stability(spark: SparkSession, source_dir: str, cut=DEFAULT_CUT) -> DataFrame:
    """Customers whose key given before ``cut`` changed or vanished after later loads."""
    configure_loads(spark)
    wh, name = Warehouse.fresh(spark, "key-stability"), "gold.dim_customers"
    silver = refresh_silver(wh, "customers", read_drops(spark, source_dir, "customers"))
    early = run_type1_load(wh, name, silver.where(F.col("landed_at") < F.lit(cut)), CUSTOMERS)
    before = wh.write(early.select("customer_id", F.col("DimCustomerKey").alias("key_before")), "audit.keys_before")
    after = run_type1_load(wh, name, silver, CUSTOMERS).select("customer_id", F.col("DimCustomerKey").alias("key_after"))
    return before.join(after, "customer_id", "left").where(F.col("key_after").isNull() | (F.col("key_before") != F.col("key_after")))
