"""The quality-gated orders fact and its audits.

Landed files wait in a queue. Each is checked against the quality rules and a
gate on unresolved keys, and merged into the fact on its own; a merge writes
only the file's rows, and reading the fact takes the latest delivery of an order.
Files that fail their gate are held back, and tried again once late customers
and products have arrived. Gates per file run on pre-aggregated counts: valid
rows are first counted per natural key (combined map-side, so a guest customer
holding a third of all orders costs one partial row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from tessera.operators.dedupe import latest_per_key
from tessera.operators.lookup import Lookup, resolve_keys
from tessera.operators.quality import fk_gate, gate_ratio, order_rules, split_valid, valid_condition
from tessera.plans.dimensions import CUSTOMERS, PRODUCTS, load_type1
from tessera.plans.silver import clean_customers, clean_orders, clean_products, refresh_silver
from tessera.session import configure_loads
from tessera.sources.landed import read_drops
from tessera.sources.loads import loaded, pending, queue, record
from tessera.sources.tables import KeyedTable, Warehouse

FACT_COLUMNS = [
    "order_id", "DimCustomerKey", "DimProductsKey", "order_date", "quantity", "total_amount",
    "coupon_code", "src_file", "landed_at", "year",
]
STORED_FACT = (
    "order_id long, DimCustomerKey long, DimProductsKey long, order_date timestamp, quantity int, total_amount double, "
    "coupon_code string, src_file string, landed_at timestamp, year int, customer_id long, product_id long"
)
# Order of columns deciding the latest delivery of an order.
DELIVERY_ORDER = ["landed_at", "src_file", "customer_id", "product_id", "order_date", "quantity", "total_amount", "coupon_code", "year"]
GATE_LIMIT = 0.05
FILLED = "filled-keys"  # the load that holds the deliveries whose missing keys were found later


def valid_orders(silver: DataFrame) -> DataFrame:
    """Rows with all three ids and positive quantity and amount."""
    return split_valid(silver, order_rules())[0]


def unresolved_counts(valid: DataFrame, customers: DataFrame, products: DataFrame, by: list[str] | None = None,
                      as_of: bool = False) -> DataFrame:
    """Valid rows whose customer or product has no member, per ``by`` group.

    With ``as_of`` a member counts only if it was created at or before the
    row's ``landed_at``: keys are stable, so that is the dimension as it
    stood when the row's file landed.
    """
    by = by or []
    parts = []
    for name, dim, nk in (("unresolved_customers", customers, "customer_id"), ("unresolved_products", products, "product_id")):
        group = by + [nk] + (["landed_at"] if as_of and "landed_at" not in by else [])
        per_key = valid.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
        members = dim.select(F.col(nk), F.col("create_date").alias("_created"))
        miss = F.col("_created").isNull()
        if as_of:
            miss = miss | (F.col("_created") > F.col("landed_at"))
        missed = F.when(miss, F.col("_rows")).otherwise(F.lit(0))
        other = "unresolved_products" if name == "unresolved_customers" else "unresolved_customers"
        parts.append(per_key.join(members, nk, "left").select(*by, missed.alias(name), F.lit(0).cast("long").alias(other)))
    both = parts[0].unionByName(parts[1])
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("unresolved_customers", "unresolved_products")]
    return both.groupBy(*by).agg(*sums) if by else both.agg(*sums)


def resolve_order_keys(orders: DataFrame, customers: DataFrame, products: DataFrame, as_of: bool = False) -> DataFrame:
    """Attach DimCustomerKey and DimProductsKey by natural key; misses stay NULL."""
    cust = customers.select("customer_id", "DimCustomerKey", F.col("create_date").alias("_c_created"))
    prod = products.select("product_id", "DimProductsKey", F.col("create_date").alias("_p_created"))
    out = resolve_keys(orders, [
        Lookup(cust, "customer_id", ("DimCustomerKey", "_c_created")),
        Lookup(prod, "product_id", ("DimProductsKey", "_p_created")),
    ])
    if as_of:
        out = out.withColumns({
            "DimCustomerKey": F.when(F.col("_c_created") <= F.col("landed_at"), F.col("DimCustomerKey")),
            "DimProductsKey": F.when(F.col("_p_created") <= F.col("landed_at"), F.col("DimProductsKey")),
        })
    return out.drop("_c_created", "_p_created")


def counted_orders(silver: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """(all order rows with their keys and ``is_valid``, the counts to take from them).

    The counts are aggregates over these rows, so whatever stores or reads them
    can take the counts on the way, by ``observe`` or ``agg``.
    """
    rules, ok = order_rules(), F.col("is_valid")
    keyed = resolve_order_keys(silver.withColumn("is_valid", valid_condition(rules)), customers, products)
    no_customer, no_product = F.col("DimCustomerKey").isNull(), F.col("DimProductsKey").isNull()
    counts = {
        "input_rows": F.count(F.lit(1)), "valid_rows": F.count_if(ok),
        "unresolved_customers": F.count_if(ok & no_customer), "unresolved_products": F.count_if(ok & no_product),
        "resolved_rows": F.count_if(ok & ~no_customer & ~no_product),
    }
    return keyed, counts | {name: F.count_if(F.coalesce(fails, F.lit(False))) for name, fails in rules.items()}


def gated(counts: dict) -> dict:
    """The counts of one load with its gate ratio, and whether it passes."""
    missing = counts["unresolved_customers"] + counts["unresolved_products"]
    ratio = missing / (2 * counts["input_rows"]) if counts["input_rows"] else 0.0
    return counts | {"ratio": ratio, "passed": ratio <= GATE_LIMIT}


def load_report(silver: DataFrame, customers: DataFrame, products: DataFrame) -> dict:
    """Input, valid, unresolved and rule counts of one load and its gate ratio, in one pass."""
    rows, counts = counted_orders(silver, customers, products)
    return gated(rows.agg(*[c.alias(n) for n, c in counts.items()]).first().asDict())


def fact_rows(valid: DataFrame, customers: DataFrame, products: DataFrame, as_of: bool = False) -> DataFrame:
    """One fact row per order id: the latest delivery, with its dimension keys."""
    latest = latest_per_key(valid, ["order_id"], DELIVERY_ORDER)
    return resolve_order_keys(latest, customers, products, as_of=as_of).select(*FACT_COLUMNS)


def fact_table(wh: Warehouse, name: str = "gold.fact_orders") -> KeyedTable:
    """The stored fact. It also keeps the natural keys, so that missing surrogate keys can be filled in later."""
    return KeyedTable(wh.spark, wh.path(name), T.StructType.fromDDL(STORED_FACT), "order_id", order=tuple(DELIVERY_ORDER))


def load_fact(wh: Warehouse, silver: DataFrame, customers: DataFrame, products: DataFrame, name: str = "gold.fact_orders",
              reports: dict | None = None) -> DataFrame:
    """One gated load of every order file missing from the load log; returns the fact.

    Rows are read once: their rule counts, unresolved keys and gate ratio are
    observed while the resolved rows are staged, and go into ``reports`` before
    the fact is touched. A gate failure raises :class:`GateError` with nothing
    merged or logged, so a rerun retries the same files.
    """
    reports = reports if reports is not None else {}
    fact, silver = fact_table(wh, name), pending(wh, name, silver)
    rows, counts = counted_orders(silver, customers, products)
    seen = Observation()
    observed = rows.observe(seen, *[c.alias(n) for n, c in counts.items()])
    staged = wh.write(observed.where("is_valid").select(*fact.schema.fieldNames()), f"{name}_staged")
    reports["load"] = gated(seen.get)
    reports["rules"] = [{"rule": r, "failures": seen.get[r]} for r in order_rules() if seen.get[r]]
    fk_gate(reports["load"]["ratio"], GATE_LIMIT)
    if files := queue(silver):
        fact.merge(staged, DELIVERY_ORDER, files[0].src_file)
        record(wh, name, files, passed=True)
    return fact.read().select(*FACT_COLUMNS)


def file_gates(silver: DataFrame, customers: DataFrame, products: DataFrame, limit: float = GATE_LIMIT, as_of: bool = True) -> DataFrame:
    """Per landed file: input rows, unresolved keys, ratio and whether the file passes the gate.

    With ``as_of`` keys are looked up in the dimensions as they stood when the file landed.
    """
    inputs = silver.groupBy("src_file").agg(F.count(F.lit(1)).alias("input_rows"), F.max("landed_at").alias("landed_at"))
    misses = unresolved_counts(valid_orders(silver), customers, products, by=["src_file"], as_of=as_of)
    out = inputs.join(misses, "src_file", "left").fillna(0, ["unresolved_customers", "unresolved_products"])
    ratio = gate_ratio(F.col("unresolved_customers") + F.col("unresolved_products"), F.col("input_rows"))
    return out.select(
        "src_file", "landed_at", "input_rows",
        F.col("unresolved_customers").cast("long").alias("unresolved_customers"),
        F.col("unresolved_products").cast("long").alias("unresolved_products"),
        ratio.alias("ratio"), (ratio <= F.lit(limit)).alias("passed"),
    )


def merge_files(wh: Warehouse, silver: DataFrame, customers: DataFrame, products: DataFrame, name: str, as_of: bool, at_once: int) -> list[str]:
    """Gate every file of ``silver`` on its own and merge those that pass, in landing order; returns the others.

    Gates and keys of the whole queue are worked out in one pass. Then each file
    is merged and logged alone, or ``at_once`` files together, which gives the
    same fact in fewer steps. Nothing of a failed file is stored; its gate
    figures are logged.
    """
    fact = fact_table(wh, name)
    gates = wh.write(file_gates(silver, customers, products, as_of=as_of), f"{name}_gates")
    waiting = queue(gates, F.max("passed").alias("passed"), F.max("ratio").alias("ratio"))
    keyed = resolve_order_keys(valid_orders(silver), customers, products, as_of=as_of).withColumn("from_file", F.col("src_file"))
    wh.write(keyed.select(*fact.schema.fieldNames(), "from_file"), f"{name}_staged", partition_by=["from_file"])
    staged = wh.spark.read.schema(T.StructType([*fact.schema.fields, T.StructField("from_file", T.StringType())])).parquet(wh.path(f"{name}_staged"))
    passed = [f for f in waiting if f.passed]
    for f in waiting:
        if not f.passed:
            record(wh, name, [f], passed=False, ratio=f.ratio)
    for at in range(0, len(passed), at_once):
        group = passed[at : at + at_once]
        fact.merge(staged.where(F.col("from_file").isin([f.src_file for f in group])), DELIVERY_ORDER, group[0].src_file)
        record(wh, name, group, passed=True, ratio=max(f.ratio for f in group))
    return [f.src_file for f in waiting if not f.passed]


def load_fact_by_file(wh: Warehouse, silver: DataFrame, customers: DataFrame, products: DataFrame,
                      name: str = "gold.fact_orders", at_once: int = 1) -> DataFrame:
    """Load every order file not yet in the load log, each gated and merged on its own; returns the fact.

    Keys are looked up as the dimensions stood when each file landed. A file
    that fails its gate is held back whole. After a stop, the next run goes on
    with the first file that isn't logged.
    """
    merge_files(wh, pending(wh, name, silver), customers, products, name, True, at_once)
    return fact_table(wh, name).read().select(*FACT_COLUMNS)


def held_back(wh: Warehouse, name: str = "gold.fact_orders") -> DataFrame:
    """Files that failed their gate each time they were tried."""
    return loaded(wh, name).groupBy("src_file").agg(F.max("passed").alias("passed")).where("not passed").select("src_file")


def catch_up_fact(wh: Warehouse, silver: DataFrame, customers: DataFrame, products: DataFrame,
                  name: str = "gold.fact_orders", at_once: int = 1) -> tuple[DataFrame, list[str]]:
    """(the fact, files still held back) after late customers and products have arrived.

    Every file held back is tried again against the present dimensions, and
    stored deliveries get the keys they lacked, replaced ones too, as finding the
    latest first would shuffle the whole fact. A file loaded late replaces no
    later delivery. Repeating the job changes nothing.
    """
    still = merge_files(wh, silver.join(held_back(wh, name), "src_file", "left_semi"), customers, products, name, False, at_once)
    fact = fact_table(wh, name)
    lacking = fact.loads(without=FILLED).where(F.col("DimCustomerKey").isNull() | F.col("DimProductsKey").isNull())
    before = lacking.withColumnsRenamed({"DimCustomerKey": "had_customer", "DimProductsKey": "had_product"})
    found = resolve_order_keys(before, customers, products).where(
        F.col("had_customer").isNull() & F.col("DimCustomerKey").isNotNull() | F.col("had_product").isNull() & F.col("DimProductsKey").isNotNull())
    fact.merge(found, DELIVERY_ORDER, FILLED)  # of two equal deliveries, the one with more keys is the greater
    return fact.read().select(*FACT_COLUMNS), still


def gold_inputs(spark: SparkSession, source_dir: str):
    """(silver orders, customer dimension, product dimension) over all drops, not yet written."""
    configure_loads(spark)
    silver = clean_orders(read_drops(spark, source_dir, "orders"))
    customers = load_type1(None, clean_customers(read_drops(spark, source_dir, "customers")), CUSTOMERS)
    products = load_type1(None, clean_products(read_drops(spark, source_dir, "product")), PRODUCTS)
    return silver, customers, products


def build_gold(spark: SparkSession, source_dir: str, reports: dict | None = None):
    """(fact, customer dimension, product dimension) after one gated load of every order drop."""
    silver, customers, products = gold_inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "fact-orders")
    customers = wh.write(customers, "gold.dim_customers")
    products = wh.write(products, "gold.dim_products")
    return load_fact(wh, silver, customers, products, reports=reports), customers, products


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold orders fact from one gated load of every order drop."""
    return build_gold(spark, source_dir)[0]


def _by_file(spark: SparkSession, source_dir: str, at_once: int):
    """(warehouse, stored silver orders, dimensions) with the fact loaded file by file."""
    _, customers, products = gold_inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "fact-orders-by-file")
    silver = refresh_silver(wh, "orders", read_drops(spark, source_dir, "orders"))
    customers, products = wh.write(customers, "gold.dim_customers"), wh.write(products, "gold.dim_products")
    load_fact_by_file(wh, silver, customers, products, at_once=at_once)
    return wh, silver, customers, products


def fact_orders_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold orders fact loaded one drop at a time against the dimensions of its time."""
    wh = _by_file(spark, source_dir, at_once=1)[0]
    return fact_table(wh).read().select(*FACT_COLUMNS)


def fact_orders_caught_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """That fact after its held-back drops were tried again and its missing keys filled in."""
    return catch_up_fact(*_by_file(spark, source_dir, at_once=30))[0]
