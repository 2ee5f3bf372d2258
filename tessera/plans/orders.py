"""Order-level checks, audits, rankings and reports over the landed order drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tessera.functions.scalars import parse_date, to_cents
from tessera.operators.dedupe import latest_per_key
from tessera.operators.ordering import desc_last, rank_within
from tessera.operators.quality import duplicate_keys, order_rules, quarantine, rule_counts
from tessera.plans.dimensions import region_dimension
from tessera.plans.facts import build_gold, fact_orders, file_gates, gold_inputs, load_report, resolve_order_keys, valid_orders
from tessera.plans.silver import clean_orders
from tessera.session import configure
from tessera.sources.landed import ORDER_DROP_V1, SHIPMENT_DROP, read_drops, read_source, rescue_extra
from tessera.sources.tables import Warehouse, append_evolving, read_table

TYPED_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("src_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
LATE_AFTER_DAYS = 7
HOT_KEY_SHARE = 0.01


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return clean_orders(read_drops(spark, source_dir, "orders"))


def order_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing silver order rows per quality rule, failing rules only."""
    return rule_counts(_silver(spark, source_dir), order_rules())


def valid_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order rows passing every rule, repeats kept."""
    return valid_orders(_silver(spark, source_dir))


def quarantined_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order rows failing a rule, with the rules failed; written to a quarantine table."""
    wh = Warehouse.fresh(spark, "quarantine")
    return wh.write(quarantine(_silver(spark, source_dir), order_rules()), "silver.orders_quarantine")


def resolved_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders with customer and product surrogate keys; misses stay NULL."""
    silver, customers, products = gold_inputs(spark, source_dir)
    keys = resolve_order_keys(valid_orders(silver).select("order_id", "customer_id", "product_id", "src_file", "landed_at"), customers, products)
    return keys.select("order_id", "customer_id", "product_id", "src_file", "landed_at", "DimCustomerKey", "DimProductsKey")


def unresolved_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input, valid and unresolved counts of one load of all orders, with the gate ratio."""
    silver, customers, products = gold_inputs(spark, source_dir)
    r = load_report(silver, customers, products)
    schema = "input_rows long, valid_rows long, unresolved_customers long, unresolved_products long, ratio double, passed boolean"
    cols = ["input_rows", "valid_rows", "unresolved_customers", "unresolved_products", "ratio", "passed"]
    return spark.createDataFrame([tuple(r[c] for c in cols)], schema)


def gate_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order drop: unresolved keys against the dimensions of its time and the gate verdict."""
    silver, customers, products = gold_inputs(spark, source_dir)
    return file_gates(silver, customers, products)


def repeated_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids delivered more than once, most repeated first."""
    configure(spark)
    return duplicate_keys(read_drops(spark, source_dir, "orders"), ["order_id"])


def orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders whose customer or product was never delivered."""
    configure(spark)
    valid = valid_orders(clean_orders(read_drops(spark, source_dir, "orders")))
    customers = read_drops(spark, source_dir, "customers").where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(True).alias("_c")).distinct()
    products = read_drops(spark, source_dir, "product").where(F.col("product_id").isNotNull()).select(
        "product_id", F.lit(True).alias("_p")).distinct()
    joined = valid.join(customers, "customer_id", "left").join(products, "product_id", "left")
    missing = (
        F.when(F.col("_c").isNull() & F.col("_p").isNull(), F.lit("both"))
        .when(F.col("_c").isNull(), F.lit("customer"))
        .when(F.col("_p").isNull(), F.lit("product"))
    )
    return joined.select("order_id", "customer_id", "product_id", "src_file", "landed_at", missing.alias("missing")).where(
        F.col("missing").isNotNull())


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows at each stage of the orders load, as the load itself observed them; cleaning keeps every row."""
    reports: dict = {}
    fact = build_gold(spark, source_dir, reports)[0]
    seen = reports["load"]
    rows = [("bronze", seen["input_rows"]), ("silver", seen["input_rows"]), ("valid", seen["valid_rows"]),
            ("resolved", seen["resolved_rows"]), ("fact", fact.count())]
    return spark.createDataFrame(rows, "stage string, rows long")


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order drop: rows landing more than a week after their order date."""
    silver = _silver(spark, source_dir)
    lag = F.datediff(F.to_date("landed_at"), F.to_date("order_date"))
    late = silver.select("src_file", "landed_at", lag.alias("lag")).where(F.col("lag") > LATE_AFTER_DAYS)
    return late.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("late_rows"), F.max("lag").cast("int").alias("max_lag_days")
    )


def customer_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids holding at least one percent of landed order rows, NULL included."""
    configure(spark)
    orders = read_drops(spark, source_dir, "orders")
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    total = orders.count()
    share = (F.col("rows") / F.lit(total)).cast("double")
    return counts.select("customer_id", "rows", share.alias("share")).where(F.col("share") >= HOT_KEY_SHARE)


def latest_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order id (NULL as one group), the latest delivery winning."""
    configure(spark)
    orders = read_drops(spark, source_dir, "orders")
    return latest_per_key(orders, ["order_id"], ["landed_at", "src_file", "customer_id", "product_id", "order_date", "quantity", "total_amount", "coupon_code"])


def typed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed orders under the declared typed schema; malformed values become NULL."""
    configure(spark)
    orders = read_drops(spark, source_dir, "orders")
    return orders.select(
        "order_id", "customer_id", "product_id", parse_date("order_date").alias("order_date"), "quantity",
        to_cents("total_amount").alias("total_amount"), "src_file", "landed_at",
    )


def _ranked(spark, source_dir, kind, name, extra=()):
    silver = _silver(spark, source_dir).select("order_id", "year", "total_amount", "src_file", "landed_at")
    order = desc_last("total_amount")
    if kind == "row_number":
        order = order + [F.col("order_id").asc_nulls_first(), F.col("landed_at").asc(), F.col("src_file").asc()]
    out = rank_within(silver, ["year"], order, ["total_amount"], kind, name)
    return out.select("order_id", "year", "total_amount", "src_file", *extra, name)


def dense_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of order amount within each order year."""
    return _ranked(spark, source_dir, "dense_rank", "flag")


def rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank with gaps of order amount within each order year."""
    return _ranked(spark, source_dir, "rank", "rank_flag")


def row_number_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row number by order amount within each order year, with a fixed tie-breaker."""
    return _ranked(spark, source_dir, "row_number", "row_flag", extra=("landed_at",))


def rescued_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order drops under the first drop's schema, later columns rescued as JSON."""
    configure(spark)
    return rescue_extra(read_drops(spark, source_dir, "orders"), ORDER_DROP_V1)


def widened_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders table written before the coupon column existed, then widened by appending later drops."""
    configure(spark)
    orders = read_drops(spark, source_dir, "orders")
    cut = orders.where(F.col("coupon_code").isNotNull()).agg(F.unix_micros(F.min("landed_at"))).first()[0]
    since = F.timestamp_micros(F.lit(cut))
    wh = Warehouse.fresh(spark, "widen")
    path = wh.path("silver.orders_evolving")
    before = orders.where(F.col("landed_at") < since) if cut is not None else orders
    before.select(*ORDER_DROP_V1.fieldNames()).write.mode("errorifexists").parquet(path)
    if cut is None:
        return read_table(spark, path).withColumn("coupon_code", F.lit(None).cast("string"))
    later = orders.where(F.col("landed_at") >= since).select(*ORDER_DROP_V1.fieldNames(), "coupon_code")
    return append_evolving(later, path).select(*ORDER_DROP_V1.fieldNames(), "coupon_code")


# ---- reports over the gold orders fact ---------------------------------------

def revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and amount of the gold fact per order year."""
    fact = fact_orders(spark, source_dir)
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("quantity"), F.sum("total_amount").alias("amount"))


def top_orders(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` largest orders of the gold fact by amount, ties by order id."""
    fact = fact_orders(spark, source_dir)
    top = fact.orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()))
    return top.select(pos.alias("position"), "order_id", "total_amount", "quantity", "year")


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total amount in the gold fact."""
    fact, customers, _ = build_gold(spark, source_dir)
    per = fact.where(F.col("DimCustomerKey").isNotNull()).groupBy("DimCustomerKey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    order = [F.col("amount").desc_nulls_last(), F.col("DimCustomerKey").asc()]
    top = per.orderBy(*order).limit(n)
    # At most n rows: broadcasting them has a fixed bound.
    named = customers.select("DimCustomerKey", "customer_id").join(F.broadcast(top), "DimCustomerKey")
    return named.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "DimCustomerKey", "customer_id", "orders", "amount")


def region_totals(fact: DataFrame, shipments: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders, units and amount per region of each order's latest shipment.

    Orders without a known region form one row of NULLs. Rows are summed per
    region id before the region names are joined.
    """
    sent = latest_per_key(shipments.where(F.col("order_id").isNotNull()), ["order_id"], ["landed_at", "src_file", "region_id"])
    per_id = fact.join(sent.select("order_id", F.col("region_id").alias("_sent_to")), "order_id", "left").groupBy("_sent_to").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("amount"))
    named = per_id.join(regions.select("region_id", "region_name", "country"), F.col("_sent_to") == F.col("region_id"), "left")
    return named.groupBy("region_id", "region_name", "country").agg(*[F.sum(c).alias(c) for c in ("orders", "quantity", "amount")])


def orders_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold orders per region they were shipped to."""
    fact = fact_orders(spark, source_dir)
    return region_totals(fact, read_source(spark, source_dir, "ship_drops", SHIPMENT_DROP), region_dimension(spark, source_dir))
