"""Reports on how orders develop: restated months and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.plans.facts import DELIVERY_ORDER, valid_orders
from tessera.plans.silver import clean_orders
from tessera.session import configure
from tessera.sources.landed import read_drops, read_feed


def restated_months(valid: DataFrame, close_day: int = 6) -> DataFrame:
    """Each order month at its close, at 00:00 on ``close_day`` of the next month, against its present state.

    An order's state at a time is its latest delivery landed before it. An order
    delivered for one month and later corrected to another is removed from the
    first and added to the second. A delivery counts for a month's close only if
    it landed in time, and any later one in time replaces it, whatever its month.
    """
    month = F.trunc("order_date", "month").cast("date")
    measures = F.struct(*[F.col(c) for c in DELIVERY_ORDER]).alias("row")
    rows = valid.select("order_id", measures)
    final = rows.groupBy("order_id").agg(F.max("row").alias("row")).select("order_id", "row.*").withColumn("month", month).where("month is not null")
    # Every month that an order was ever dated in, with its latest delivery by that month's close.
    named = valid.select("order_id", month.alias("month")).where("month is not null").distinct()
    close = F.add_months("month", 1).cast("timestamp") + F.make_dt_interval(F.lit(close_day - 1))
    by_close = named.join(rows, "order_id").where(F.col("row.landed_at") < close).groupBy("order_id", "month").agg(F.max("row").alias("row"))
    closed = by_close.select("order_id", F.col("month").alias("of"), "row.*").where(month == F.col("of"))
    old = closed.select("order_id", F.col("of").alias("month"), F.col("quantity").alias("old_quantity"), F.col("total_amount").alias("old_amount"))
    both = old.join(final.select("order_id", "month", "quantity", "total_amount"), ["order_id", "month"], "full")
    was, now = F.col("old_amount").isNotNull(), F.col("total_amount").isNotNull()
    changed = (F.col("old_quantity") != F.col("quantity")) | (F.col("old_amount") != F.col("total_amount"))
    return both.groupBy("month").agg(
        F.count_if(was).alias("orders_at_close"), F.coalesce(F.sum("old_amount"), F.lit(0.0)).alias("amount_at_close"),
        F.count_if(now).alias("orders_final"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount_final"),
        F.count_if(now & ~was).alias("added"), F.count_if(was & ~now).alias("removed"), F.count_if(was & now & changed).alias("corrected"))


def returning_customers(feed: DataFrame) -> DataFrame:
    """Per month of first order and month after it: customers who ordered, and their orders.

    An order counts in the month it was first dated, for the customer of its
    latest row; of tied rows the smallest customer id counts.
    """
    dated = feed.where(F.col("order_date").isNotNull())
    latest = F.struct("order_date", "last_updated", -F.col("customer_id"))
    orders = dated.groupBy("order_id").agg(F.min("order_date").alias("first"), F.max(latest).alias("latest")).select(
        F.trunc("first", "month").alias("month"), (-F.col("latest.col3")).alias("customer_id")).where("customer_id is not null")
    active = orders.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    seen = active.join(cohorts, "customer_id").groupBy("cohort_month", after).agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return seen.join(sizes, "cohort_month").select("cohort_month", "months_after", "cohort_size", "customers", "orders")


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What late and corrected deliveries changed in closed order months."""
    return restated_months(valid_orders(clean_orders(read_drops(configure(spark), source_dir, "orders"))))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month who ordered again in later months."""
    return returning_customers(read_feed(configure(spark), source_dir))
