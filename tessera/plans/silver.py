"""Silver cleaning of the four landed entities.

Each job reads bronze rows (every delivery, repeats kept), adds derived
columns with built-in expressions and stores the files that silver lacks. There is
no shuffle: every job is one scan-project-write stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.scalars import discounted, email_domain, full_name, order_year, parse_timestamp
from tessera.session import configure
from tessera.sources.landed import read_drops
from tessera.sources.tables import Warehouse


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Add ``domains`` and ``full_name``; drop the name parts and technical columns."""
    return bronze.select(
        "customer_id",
        "email",
        "src_file",
        "landed_at",
        email_domain("email").alias("domains"),
        full_name("first_name", "last_name").alias("full_name"),
    )


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Parse ``order_date`` into a timestamp and add ``year``; malformed dates become NULL."""
    ts = parse_timestamp("order_date")
    coupon = F.col("coupon_code") if "coupon_code" in bronze.columns else F.lit(None).cast("string")
    return bronze.select(
        "order_id",
        "customer_id",
        "product_id",
        ts.alias("order_date"),
        "quantity",
        "total_amount",
        coupon.alias("coupon_code"),
        "src_file",
        "landed_at",
        order_year(ts).alias("year"),
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Add a ten-percent ``discounted_price`` rounded half away from zero to cents."""
    return bronze.select(
        "product_id", "product_name", "category", "price", "src_file", "landed_at",
        discounted("price").alias("discounted_price"),
    )


def clean_regions(bronze: DataFrame) -> DataFrame:
    """Copy regions without technical columns."""
    return bronze.select("region_id", "region_name", "country", "src_file", "landed_at")


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "product": clean_products,
    "region": clean_regions,
}


def refresh_silver(wh: Warehouse, entity: str, bronze: DataFrame) -> DataFrame:
    """Clean the files of ``bronze`` that ``silver.<entity>`` lacks, and return the whole table.

    Each file has its own folder, so later loads read single files and cleaning
    one again replaces it.
    """
    name = f"silver.{entity}"
    clean = CLEANERS[entity](bronze)
    rows = clean
    if wh.exists(name):
        rows = clean.join(wh.read(name).select("src_file").distinct(), "src_file", "left_anti").select(*clean.columns)
    wh.write_parts(rows, name, "src_file")
    return wh.spark.read.schema(clean.schema).parquet(wh.path(name)).select(*clean.columns)


def _silver_job(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    configure(spark)
    wh = Warehouse.fresh(spark, f"silver-{entity}")
    return refresh_silver(wh, entity, read_drops(spark, source_dir, entity))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers from every customer drop."""
    return _silver_job(spark, source_dir, "customers")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders from every order drop."""
    return _silver_job(spark, source_dir, "orders")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products from every product drop."""
    return _silver_job(spark, source_dir, "product")


def silver_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver regions from every region drop; kept so the silver layer has every entity."""
    return _silver_job(spark, source_dir, "region")
