"""Customer versions, region totals and rescued columns on hand-worked rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tessera.operators.versions import bag_difference
from tessera.plans import history, orders
from tessera.sources.landed import CUSTOMER_DROP

# made-up customers: id, first name, last name, email, file, day landed
DELIVERIES = [
    (1, "Ann", "Lee", "a@x.org", "f1", 1), (1, "Ann", "Lee", "a@x.org", "f1", 1), (2, "Bo", None, None, "f1", 1),
    (1, "Ann", "Lee", "a@x.org", "f2", 2), (2, "Bo", None, "b@x.org", "f2", 2), (None, "No", "Id", "n@x.org", "f2", 2),
    (1, "Anna", "Lee", "new@x.org", "f3", 3), (3, "Cy", "Ray", "c@x.org", "f3", 3),
    (1, "Ann", "Lee", "a@x.org", "f4", 4),
]


def deliveries(spark):
    rows = spark.createDataFrame(DELIVERIES, "customer_id long, first_name string, last_name string, email string, src_file string, day int")
    return rows.withColumn("landed_at", F.make_timestamp(F.lit(2025), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))).select(*CUSTOMER_DROP.fieldNames())


def days(df):
    return df.select("CustomerVersionKey", "customer_id", "version", "email", F.day("valid_from"), F.day("valid_to"), "is_current")


def test_orders_meet_the_version_of_their_day(spark):
    versions = history.version_dimension(deliveries(spark))
    placed = spark.createDataFrame([(10, 1, 2), (11, 1, 3), (12, 1, 9), (13, 3, 1), (14, 7, 5), (15, None, 5)], "order_id long, customer_id long, day int")
    placed = placed.withColumn("landed_at", F.make_timestamp(F.lit(2025), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    got = history.version_at_landing(placed, versions).select("order_id", "CustomerVersionKey").collect()
    assert sorted(map(tuple, got)) == [(10, 1), (11, 4), (12, 6), (13, None), (14, None), (15, None)]


def test_change_counts_per_attribute(spark):
    got = history.change_counts(deliveries(spark)).select("customer_id", "changes", "first_name_changes", "last_name_changes", "email_changes")
    assert sorted(map(tuple, got.collect())) == [(1, 2, 2, 0, 2), (2, 1, 0, 0, 1), (3, 0, 0, 0, 0)]


def test_region_totals_count_an_order_once(spark):
    fact = spark.createDataFrame([(1, 2, 5.0), (2, 1, 7.0), (3, 4, 1.0), (4, 1, 2.0)], "order_id long, quantity int, total_amount double")
    sent = "order_id long, region_id long, src_file string, landed_at timestamp"
    shipments = spark.sql("""SELECT * FROM VALUES (1L, 8L, 'a', timestamp'2025-01-01'), (1L, 9L, 'b', timestamp'2025-01-02'),
        (1L, 9L, 'b', timestamp'2025-01-02'), (2L, 9L, 'a', timestamp'2025-01-01'), (3L, 77L, 'a', timestamp'2025-01-01'),
        (NULL, 9L, 'a', timestamp'2025-01-01') t(order_id, region_id, src_file, landed_at)""").to(spark.createDataFrame([], sent).schema)
    regions = spark.createDataFrame([(8, "North", "NL"), (9, "South", "BE")], "region_id int, region_name string, country string")
    got = orders.region_totals(fact, shipments, regions).collect()
    assert sorted(map(tuple, got), key=repr) == [(9, "South", "BE", 2, 3, 12.0), (None, None, None, 2, 5, 3.0)]


def land(spark, folder, name, **columns):
    """A made-up landed file of one row; columns are given as expressions."""
    spark.range(1).select(F.lit(name).alias("src_file"), *[F.expr(e).alias(c) for c, e in columns.items()]).write.parquet(f"{folder}/landing/{name}")


def test_differences_count_copies(spark):
    schema = "name string, n int"
    older = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3), ("C", 3)], schema)
    newer = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("b", None), ("c", 3), ("c ", 3)], schema)
    got = sorted(map(tuple, bag_difference(older, newer).collect()), key=repr)
    assert got == sorted([("a", 1, "removed", 1), ("b", None, "added", 2), ("C", 3, "removed", 1), ("c ", 3, "added", 1)], key=repr)
