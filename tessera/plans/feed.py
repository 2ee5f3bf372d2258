"""The order feed flow: high-water extraction, silver sales upsert, star rebuild.

Each load takes feed rows strictly after the latest ``order_date`` already in
silver, replaces the bronze extract with them, and merges them on ``order_id``
date by date. A date's merge writes only its own rows, and reading silver takes
the latest row of an order. The star is rebuilt from silver: four distinct-value dimensions and
one row-per-sale dimension, all numbered by range-partitioned ordering, and a
fact of five surrogate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.scalars import stamp, upper_name
from tessera.operators.dedupe import latest_per_key
from tessera.operators.keys import assign_keys, high_water
from tessera.operators.merge import AmbiguousMergeError, upsert
from tessera.session import configure
from tessera.sources.landed import ORDER_FEED, read_feed
from tessera.sources.tables import KeyedTable, Warehouse

FIRST_MARK = dt.date(1000, 1, 1)
FEED_COLUMNS = [f.name for f in ORDER_FEED.fields]
SALES_COLUMNS = FEED_COLUMNS + ["upper_name", "processed_date"]
SALES_DIM_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "customer_email", "product_id", "product_name",
    "product_category", "payment_type", "country", "last_updated", "upper_name", "processed_date",
]
# Star dimensions: table, key name and the columns numbered in order; the
# first column is the one the fact joins on.
STAR_DIMENSIONS = {
    "dim_customers": ("DimCustomerKey", ["customer_id", "customer_email", "customer_name", "upper_name"]),
    "dim_products": ("DimProductKey", ["product_id", "product_name", "product_category"]),
    "dim_payment": ("DimPaymentKey", ["payment_type"]),
    "dim_country": ("DimCountryKey", ["country"]),
}
FACT_KEYS = ["DimCustomerKey", "DimProductKey", "DimPaymentKey", "DimCountryKey", "DimSalesKey"]


def extract_since(source: DataFrame, mark, column: str = "order_date", inclusive: bool = False) -> DataFrame:
    """Rows with ``column`` after ``mark``; NULL never qualifies."""
    value = F.lit(mark)
    return source.where(F.col(column) >= value if inclusive else F.col(column) > value)


def enrich_sales(df: DataFrame, at=None) -> DataFrame:
    """Add ``upper_name`` and ``processed_date`` (one load time per run)."""
    return stamp(df.withColumn("upper_name", upper_name("customer_name")), "processed_date", at)


def tied_sales(rows: DataFrame, each_date: bool = True) -> DataFrame:
    """(order_id, order_date) of orders whose latest rows differ but share both dates; a NULL ``last_updated`` is the lowest.

    A merge could take either row. Without ``each_date`` only an order's latest date counts.
    """
    tiers = rows.select(*FEED_COLUMNS).distinct().groupBy("order_id", "order_date", "last_updated").agg(F.count(F.lit(1)).alias("_n"))
    group = ["order_id", "order_date"] if each_date else ["order_id"]
    top = tiers.groupBy(*group).agg(F.max(F.struct("order_date", "last_updated", "_n")).alias("_top"))
    return top.where("_top._n > 1").select("order_id", "_top.order_date")


def latest_sales(df: DataFrame, each_date: bool = True) -> DataFrame:
    """One row per order: greatest ``order_date``, then ``last_updated``.

    Exact repeats collapse. A tie by :func:`tied_sales` raises :class:`AmbiguousMergeError`.
    """
    tied = tied_sales(df, each_date).limit(1).collect()
    if tied:
        raise AmbiguousMergeError(f"order {tied[0].order_id} has different rows with the same dates")
    return latest_per_key(df.select(*FEED_COLUMNS), ["order_id"], ["order_date", "last_updated"])


def sales_table(wh: Warehouse) -> KeyedTable:
    """Silver sales: one enriched row for each order."""
    schema = enrich_sales(wh.spark.createDataFrame([], ORDER_FEED)).schema
    return KeyedTable(wh.spark, wh.path("silver.sales"), schema, "order_id", order=("order_date", "last_updated"))


def load_sales(wh: Warehouse, feed: DataFrame, at_once: int | None = None, check: bool = True) -> int:
    """Merge feed rows later than silver's latest date into silver sales; returns the number of merges.

    The extract replaces bronze, in folders by date. Each date is merged on its
    own if ``at_once`` is 1; more at once, or all, give the same table in fewer
    steps. An ambiguous date stops the load once all earlier ones are merged;
    without ``check`` the greater of its rows is taken. Every merge has one load
    time. Without new rows nothing changes, and the next load finds the same mark.
    """
    silver = sales_table(wh)
    extract = wh.write(extract_since(feed, high_water(silver.loads(), "order_date", FIRST_MARK)).select(*FEED_COLUMNS), "bronze.sales_extract", partition_by=["order_date"])
    waiting = extract.select("order_date").distinct().orderBy("order_date").collect()
    tied = tied_sales(extract).agg(F.min_by("order_id", "order_date").alias("order_id"), F.min("order_date").alias("order_date")).first() if check and waiting else None
    clear = [w for w in waiting if not (tied and tied.order_date) or w.order_date < tied.order_date]
    groups = [clear[i : i + (at_once or len(clear))] for i in range(0, len(clear), at_once or max(len(clear), 1))]
    for group in groups:
        rows = extract.where(F.col("order_date").between(group[0].order_date, group[-1].order_date))
        stamped = enrich_sales(rows, dt.datetime.now(dt.timezone.utc))
        silver.merge(stamped, ["order_date", "last_updated"], str(group[0].order_date))
    if len(clear) < len(waiting):
        raise AmbiguousMergeError(f"order {tied.order_id} has different rows with the same dates")
    return len(groups)


def star_dimension(silver: DataFrame, table: str) -> DataFrame:
    """One distinct-value dimension: every column numbered in order, NULL first."""
    key, cols = STAR_DIMENSIONS[table]
    return assign_keys(silver.select(*cols).distinct(), cols, key).select(*cols, key)


def sales_dimension(numbered: DataFrame) -> DataFrame:
    """One row per silver sale with its descriptive columns."""
    return numbered.select("DimSalesKey", *SALES_DIM_COLUMNS)


def numbered_sales(silver: DataFrame) -> DataFrame:
    """Silver rows with ``DimSalesKey`` numbered by order id."""
    return assign_keys(silver, ["order_id"], "DimSalesKey")


def star_fact(numbered: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Five surrogate keys, quantity and unit price per silver row.

    The sales key comes with the numbered rows, so the only joins are the four
    small dimensions; a natural key with two dimension rows yields two fact rows.
    """
    fact = numbered
    for table, (key, cols) in STAR_DIMENSIONS.items():
        dim = dims[table].select(F.col(cols[0]).alias("_on"), key)
        fact = fact.join(dim, fact[cols[0]] == dim["_on"], "left").drop("_on")
    return fact.select(*FACT_KEYS, "quantity", "unit_price")


def write_star(wh: Warehouse, silver: DataFrame) -> dict[str, DataFrame]:
    """Rebuild and replace every star table together; returns them as stored.

    The latest sales are stored once for all of them. Dimensions are written
    first and the fact joins the stored ones, so no numbering is computed twice
    for the fact.
    """
    silver = wh.write(silver, "silver.sales_latest")
    star = {name: wh.write(star_dimension(silver, name), f"gold.{name}") for name in STAR_DIMENSIONS}
    numbered = numbered_sales(silver)
    star["dim_sales"] = wh.write(sales_dimension(numbered), "gold.dim_sales")
    star["fact_sales"] = wh.write(star_fact(numbered, star), "gold.fact_sales")
    return star


def sales_by_country_payment(silver: DataFrame) -> DataFrame:
    """Orders, units and exact revenue per country and payment type."""
    return silver.groupBy("country", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
    )


def unresolved_star_keys(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL key, per dimension; five rows always."""
    names = ["customer", "product", "payment", "country", "sales"]
    counts = fact.agg(F.count(F.lit(1)).alias("fact_rows"), *[F.count_if(F.col(k).isNull()).alias(n) for n, k in zip(names, FACT_KEYS)])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (dimension, unresolved)", "fact_rows")


def conflicting_members(star: dict[str, DataFrame]) -> DataFrame:
    """Natural keys holding more than one row of the customer or product dimension."""
    def repeated(table, label, nk):
        return star[table].groupBy(nk).agg(F.count(F.lit(1)).alias("dim_rows")).where("dim_rows > 1").select(
            F.lit(label).alias("dimension"), F.col(nk).alias("natural_key"), "dim_rows")
    return repeated("dim_customers", "customer", "customer_id").unionByName(repeated("dim_products", "product", "product_id"))


def corrections(feed: DataFrame) -> DataFrame:
    """Orders corrected after first insertion, with first and final values.

    Only rows with an order date count: a NULL date is no version.
    """
    rows = feed.where(F.col("order_date").isNotNull()).select(*FEED_COLUMNS).distinct()
    per_date = latest_per_key(rows, ["order_id", "order_date"], ["last_updated"])
    version = F.struct("order_date", "quantity", "unit_price", "payment_type")
    out = per_date.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min(version).alias("_first"), F.max(version).alias("_final")
    ).where(F.col("versions") >= 2)
    return out.select(
        "order_id", "versions",
        F.col("_first.order_date").alias("first_date"), F.col("_final.order_date").alias("final_date"),
        F.col("_first.quantity").alias("first_quantity"), F.col("_final.quantity").alias("final_quantity"),
        F.col("_first.unit_price").alias("first_price"), F.col("_final.unit_price").alias("final_price"),
        F.col("_first.payment_type").alias("first_payment"), F.col("_final.payment_type").alias("final_payment"),
    )


# ---- jobs over a folder of source tables ------------------------------------

def _silver(spark: SparkSession, source_dir: str, label: str, at_once: int | None = None):
    configure(spark)
    wh = Warehouse.fresh(spark, label)
    load_sales(wh, read_feed(spark, source_dir), at_once)
    return wh, sales_table(wh).read()


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales after loading the feed date by date: one row per order, latest correction."""
    return _silver(spark, source_dir, "silver-sales", at_once=1)[1]


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest feed order date (1000-01-01 when none) and the feed's row count."""
    configure(spark)
    feed = read_feed(spark, source_dir)
    return feed.agg(
        F.coalesce(F.max("order_date"), F.lit(FIRST_MARK)).alias("high_water"), F.count(F.lit(1)).alias("rows")
    )


def extract_after_loaded(spark: SparkSession, source_dir: str, loaded_through=dt.date(2024, 10, 1)) -> DataFrame:
    """Bronze extract, in folders by date, of a run after the dates up to ``loaded_through`` were loaded."""
    configure(spark)
    wh = Warehouse.fresh(spark, "extract")
    feed = read_feed(spark, source_dir)
    dates = wh.write(feed.where(F.col("order_date") <= F.lit(loaded_through)).groupBy("order_date").count(), "silver.sales_dates")
    extract = extract_since(feed, high_water(dates, "order_date", FIRST_MARK))
    return wh.write(extract, "bronze.sales_extract", partition_by=["order_date"])


def seed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create silver sales from the first extract only when absent; a second call changes nothing."""
    configure(spark)
    wh = Warehouse.fresh(spark, "seed-sales")
    feed = read_feed(spark, source_dir)
    first = feed.agg(F.min("order_date")).first()[0]
    seed = enrich_sales(feed.where(F.col("order_date") == F.lit(first)))
    wh.create_if_absent(seed, "silver.sales")
    return wh.create_if_absent(seed, "silver.sales")


def upsert_later_rows(spark: SparkSession, source_dir: str, cut=dt.date(2024, 10, 1)) -> DataFrame:
    """Feed rows before ``cut`` with later rows upserted on order id."""
    configure(spark)
    feed = read_feed(spark, source_dir)
    target = feed.where(F.col("order_date") < F.lit(cut))
    source = latest_sales(feed.where(F.col("order_date") >= F.lit(cut)), each_date=False)
    return upsert(target, source, ["order_id"])


def _star(spark, source_dir, label):
    wh, silver = _silver(spark, source_dir, label)
    return wh, silver, write_star(wh, silver)


def _rebuilt(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One distinct-value dimension rebuilt from silver sales and replaced, without the rest of the star."""
    wh, silver = _silver(spark, source_dir, table)
    return wh.write(star_dimension(silver, table), f"gold.{table}")


def star_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star customer dimension rebuilt from silver sales."""
    return _rebuilt(spark, source_dir, "dim_customers")


def star_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star product dimension rebuilt from silver sales."""
    return _rebuilt(spark, source_dir, "dim_products")


def star_dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star payment-type dimension rebuilt from silver sales."""
    return _rebuilt(spark, source_dir, "dim_payment")


def star_dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star country dimension rebuilt from silver sales."""
    return _rebuilt(spark, source_dir, "dim_country")


def star_dim_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star sales dimension: one row per silver sale."""
    wh, silver = _silver(spark, source_dir, "dim_sales")
    return wh.write(sales_dimension(numbered_sales(silver)), "gold.dim_sales")


def star_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star sales fact with five surrogate keys."""
    return _star(spark, source_dir, "star")[2]["fact_sales"]


def star_unresolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved star keys per dimension."""
    return unresolved_star_keys(_star(spark, source_dir, "star")[2]["fact_sales"])


def star_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and products with more than one star dimension row."""
    silver = _silver(spark, source_dir, "conflicts")[1]
    return conflicting_members({name: silver.select(*STAR_DIMENSIONS[name][1]).distinct() for name in ("dim_customers", "dim_products")})


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per country and payment type after corrections."""
    return sales_by_country_payment(_silver(spark, source_dir, "sales-report")[1])


def corrections_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed orders corrected after first insertion."""
    configure(spark)
    return corrections(read_feed(spark, source_dir))


def feed_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole feed flow: a catch-up load, an idle load, star rebuilds, the sales report.

    The star is rebuilt after every load that merged rows.
    """
    configure(spark)
    wh = Warehouse.fresh(spark, "feed-flow")
    feed = read_feed(spark, source_dir)
    for _ in range(2):
        if load_sales(wh, feed):
            write_star(wh, sales_table(wh).read())
    return sales_by_country_payment(sales_table(wh).read())


def appended_feed(spark: SparkSession, source_dir: str, cut=dt.date(2024, 10, 1)) -> DataFrame:
    """The feed appended to a table in two batches, before and from ``cut``; repeated keys kept."""
    configure(spark)
    wh = Warehouse.fresh(spark, "appended-feed")
    feed = read_feed(spark, source_dir)
    wh.append(feed.where(F.col("order_date") < F.lit(cut)), "bronze.feed")
    wh.append(feed.where(~(F.col("order_date") < F.lit(cut)) | F.col("order_date").isNull()), "bronze.feed")
    return wh.read("bronze.feed").select(*FEED_COLUMNS)
