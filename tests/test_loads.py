"""Incremental loads: batched loads equal one-at-a-time loads, keys stay stable, reruns change nothing."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tessera.operators.merge import AmbiguousMergeError, upsert
from tessera.plans import feed, sheets
from tessera.plans.dimensions import CUSTOMERS, load_type1
from tessera.plans.silver import clean_customers, clean_orders
from tessera.sources.csv import read_csv, stage_lines
from tessera.sources.landed import CUSTOMER_DROP, ORDER_DROP, read_feed

UTC = dt.timezone.utc


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=UTC)


def customer_rows(spark, data):
    return clean_customers(spark.createDataFrame(data, CUSTOMER_DROP))


def dim_rows(dim):
    return sorted(tuple(r) for r in dim.select("customer_id", "DimCustomerKey", "email", "create_date", "update_date").collect())


def test_stored_keys_never_shift(spark):
    first = customer_rows(spark, [(10, "A", "X", "a@x", "f1", at(1)), (30, "C", "Z", "c@z", "f1", at(1))])
    second = customer_rows(spark, [(10, "A", "X", "a2@x", "f2", at(2)), (20, "B", "Y", "b@y", "f2", at(2)),
                                   (30, "C", "Z", "c@z", "f2", at(2))])
    dim = load_type1(load_type1(None, first, CUSTOMERS), second, CUSTOMERS)
    keys = {r["customer_id"]: r["DimCustomerKey"] for r in dim.collect()}
    assert keys == {10: 1, 30: 2, 20: 3}
    ten = dim.where("customer_id = 10").first()
    assert ten["email"] == "a2@x" and ten["create_date"] == dt.datetime(2025, 1, 1) and ten["update_date"] == dt.datetime(2025, 1, 2)


def test_batched_dimension_load_equals_file_by_file(spark):
    # Made-up deliveries: a redelivery with a new email, a member absent later, a NULL id and repeats.
    data = [
        (5, "E", "E", "e@x", "f1", at(1)), (3, "C", "C", "c@x", "f1", at(1)), (None, "N", "N", "n@x", "f1", at(1)),
        (3, "C", "C", "c2@x", "f2", at(2)), (4, "D", "D", None, "f2", at(2)), (4, "D", "D", None, "f2", at(2)),
        (1, "A", None, "a@x", "f3", at(3)), (5, "E", "E", "e@x", "f3", at(3)), (2, "B", "B", "b@x@y", "f3", at(3)),
    ]
    batch = customer_rows(spark, data)
    whole = load_type1(None, batch, CUSTOMERS)
    step = None
    for f in ("f1", "f2", "f3"):
        step = load_type1(step, batch.where(F.col("src_file") == f), CUSTOMERS)
    assert dim_rows(whole) == dim_rows(step)
    assert {r["customer_id"]: r["DimCustomerKey"] for r in whole.collect()} == {3: 1, 5: 2, 4: 3, 1: 4, 2: 5}


def order_rows(spark, data):
    return clean_orders(spark.createDataFrame(data, ORDER_DROP))


def fact_rows(df):
    return sorted(tuple(r) for r in df.select("order_id", "DimCustomerKey", "DimProductsKey", "quantity", "src_file").collect())


def small_dims(spark):
    customers = spark.createDataFrame([(1, 100, at(1)), (2, 200, at(3))], "DimCustomerKey long, customer_id long, create_date timestamp")
    products = spark.createDataFrame([(1, 7, at(1))], "DimProductsKey long, product_id long, create_date timestamp")
    return customers, products


def test_silver_sales_rejects_tied_different_rows(spark):
    # Made-up feed rows: one order twice on the same dates with different quantities.
    row = (1, dt.date(2024, 7, 1), 5, "n", "e", 6, "p", "c", 1, None, "Card", "UK", dt.date(2024, 7, 1))
    other = row[:8] + (2,) + row[9:]
    df = spark.createDataFrame([row, other], feed.ORDER_FEED)
    with pytest.raises(AmbiguousMergeError):
        feed.latest_sales(df)


def test_csv_staging_round_trip(spark, tmp_path):
    # Made-up spreadsheet lines with quoted commas and doubled quotes.
    header = ' Cust ID ,Cust Name,Units-Sold,Unit Price,Disc. (A/B),Buyer\'s Tier=1,Order Date,Region/Zone'
    body = ['C-1,"Doe, Jane",3,1.5,A,1,2024-01-02,North', 'C-2,"Say ""hi""",,2.25,B,0,2024-02-03,"South/West"',
            'C-1,Plain,7,3.0,A,1,2024-03-04,East']
    lines = spark.createDataFrame([(i, "base", l) for i, l in enumerate([header] + body)], "line_id long, sheet string, line string")
    folder = str(tmp_path / "staged")
    stage_lines(lines.select("line_id", "line"), folder, files=3)
    df = read_csv(spark, folder, sheets.sheet_schema(next(csv.reader(io.StringIO(header)))))
    got = sorted(tuple(r) for r in df.collect())
    assert df.columns == list(sheets.SHEET_TYPES)
    assert got == sorted([
        ("C-1", "Doe, Jane", 3, 1.5, "A", 1, dt.date(2024, 1, 2), "North"),
        ("C-2", 'Say "hi"', None, 2.25, "B", 0, dt.date(2024, 2, 3), "South/West"),
        ("C-1", "Plain", 7, 3.0, "A", 1, dt.date(2024, 3, 4), "East"),
    ])


def test_superseded_and_null_ties(spark):
    # Made-up feed rows: order 1 is ambiguous on an earlier date only, order 2 has no last_updated on either row.
    row = (1, dt.date(2024, 7, 1), 5, "n", "e", 6, "p", "c", 1, None, "Card", "UK", dt.date(2024, 7, 1))
    later = row[:1] + (dt.date(2024, 7, 2),) + row[2:]
    superseded = spark.createDataFrame([row, row[:8] + (2,) + row[9:], later], feed.ORDER_FEED)
    assert [r.order_date for r in feed.latest_sales(superseded, each_date=False).collect()] == [dt.date(2024, 7, 2)]
    with pytest.raises(AmbiguousMergeError):
        feed.latest_sales(superseded)
    unknown = (2,) + row[1:12] + (None,)
    with pytest.raises(AmbiguousMergeError):
        feed.latest_sales(spark.createDataFrame([unknown, unknown[:8] + (2,) + unknown[9:]], feed.ORDER_FEED))


def test_update_date_covers_all_rows_and_never_moves_back(spark):
    # Made-up deliveries: the newest file holds only a NULL id, and an older file is loaded last.
    def file(day, customer):
        rows = spark.sql(f"SELECT CAST({customer} AS BIGINT) customer_id, 'a' first_name, 'b' last_name, 'a@b' email, "
                         f"'f{day}' src_file, TIMESTAMP '2024-07-0{day} 12:00:00' landed_at")
        return clean_customers(rows)

    dim = load_type1(None, file(2, 1).union(file(3, "NULL")), CUSTOMERS)
    again = load_type1(dim, file(1, 2), CUSTOMERS)
    days = lambda d: {r[0] for r in d.select(F.date_format("update_date", "yyyy-MM-dd HH")).collect()}
    assert days(dim) == {"2024-07-03 12"} and days(again) == {"2024-07-03 12"}
    assert again.count() == 2


def test_upsert_keeps_the_column_order(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "name string, id long")
    source = spark.createDataFrame([("c", 2)], "name string, id long")
    merged = upsert(target, source, ["id"])
    assert merged.columns == ["name", "id"] and sorted(map(tuple, merged.collect())) == [("a", 1), ("c", 2)]


def test_a_seeded_table_and_a_later_upsert(spark, sf001):
    first = read_feed(spark, sf001).agg(F.min("order_date")).first()[0]
    assert {r.order_date for r in feed.seed_sales(spark, sf001).select("order_date").distinct().collect()} == {first}
    merged, source = feed.upsert_later_rows(spark, sf001), read_feed(spark, sf001)
    assert merged.select("order_id").distinct().count() == source.select("order_id").distinct().count()
    late = source.where("order_date >= '2024-10-01'").groupBy("order_id").agg(F.max("order_date").alias("latest"))
    assert merged.join(late, "order_id").where("order_date <> latest").count() == 0
