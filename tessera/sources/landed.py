"""Declared schemas and readers for landed file drops and source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tessera.session import source_path

_LINEAGE = [T.StructField("src_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]

CUSTOMER_DROP = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        *_LINEAGE,
    ]
)
PRODUCT_DROP = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        *_LINEAGE,
    ]
)
# Order files as first delivered, before the coupon column was added.
ORDER_DROP_V1 = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        *_LINEAGE,
    ]
)
ORDER_DROP = T.StructType(ORDER_DROP_V1.fields[:6] + [T.StructField("coupon_code", T.StringType())] + ORDER_DROP_V1.fields[6:])
REGION_DROP = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("country", T.StringType()),
        *_LINEAGE,
    ]
)

SHIPMENT_DROP = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("region_id", T.LongType()), *_LINEAGE])

# Landed entities by bronze name, with the drop table each one comes from.
ENTITIES = {
    "customers": ("cust_drops", CUSTOMER_DROP),
    "orders": ("order_drops", ORDER_DROP),
    "product": ("product_drops", PRODUCT_DROP),
    "region": ("region_drops", REGION_DROP),
}

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("payment_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("last_updated", T.DateType()),
    ]
)


def read_source(spark: SparkSession, source_dir: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one parquet table of ``source_dir``, under ``schema`` when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(source_path(source_dir, table))


def read_drops(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """All landed rows of one entity ('customers', 'orders', 'product', 'region')."""
    table, schema = ENTITIES[entity]
    return read_source(spark, source_dir, table, schema)


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The append-only order feed."""
    return read_source(spark, source_dir, "order_feed", ORDER_FEED)


def fitted(column: Column, landed: T.DataType, wanted: T.DataType) -> Column:
    """A landed value in the wanted type, NULL if it would change or doesn't fit.

    Text counts as what it says, so '7' fits a number column; any other value
    must come back unchanged when it is turned back.
    """
    if landed == wanted:
        return column
    if isinstance(landed, T.NumericType) and isinstance(wanted, T.NumericType):
        value = column.try_cast(wanted)
        return F.when(value.try_cast(landed) == column, value)
    if any(isinstance(t, (T.ArrayType, T.MapType, T.StructType)) for t in (landed, wanted)):
        return F.lit(None).cast(wanted)
    value = column.cast("string").try_cast(wanted)
    return value if isinstance(landed, T.StringType) else F.when(value.cast("string") == column.cast("string"), value)


def rescue_extra(df: DataFrame, pinned: T.StructType, name: str = "_rescued_data") -> DataFrame:
    """Keep the pinned columns in their types, and pack every other value into JSON text, as it landed.

    That is every non-NULL value of a column outside ``pinned``, and of a column
    that changed its type every value that no longer fits. A pinned column that
    ``df`` lacks is NULL.
    """
    kept, rescued = [], []
    for field in pinned.fields:
        if field.name not in df.columns:
            kept.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        column, landed = F.col(f"`{field.name}`"), df.schema[field.name].dataType
        value = fitted(column, landed, field.dataType)
        kept.append(value.alias(field.name))
        if landed != field.dataType:
            rescued.append(F.when(value.isNull(), column).alias(field.name))
    rescued += [F.col(f"`{c}`") for c in df.columns if c not in pinned.fieldNames()]
    packed = F.nullif(F.to_json(F.struct(*rescued)), F.lit("{}")) if rescued else F.lit(None).cast("string")
    return df.select(*kept, packed.alias(name))
