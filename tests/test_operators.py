"""Operators on small hand-built rows, including NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window, functions as F

from tessera.functions.headers import clean_header, clean_headers
from tessera.functions.scalars import discounted, email_domain, full_name, parse_timestamp, upper_name
from tessera.operators.dedupe import latest_per_key
from tessera.operators.keys import assign_keys, high_water, sparse_keys
from tessera.operators.merge import AmbiguousMergeError, update_where, upsert
from tessera.operators.ordering import desc_last, rank_within
from tessera.operators.quality import GateError, fk_gate, order_rules, quarantine, rule_counts, split_valid
from tessera.operators.versions import as_of


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_upsert_follows_merge_rules(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (3, "C2"), (None, "N")], "k int, v string")
    out = upsert(target, source, ["k"])
    assert rows(out, "k", "v") == sorted([(1, "a"), (2, "B"), (2, "B"), (3, "C"), (3, "C2"), (None, "n"), (None, "N")], key=repr)


def test_upsert_rejects_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, ["k"]).collect()


def test_upsert_is_idempotent_for_unique_keys(spark):
    target = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k int, v string")
    source = spark.createDataFrame([(i, f"w{i}") for i in range(10, 30)], "k int, v string")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert rows(once, "k", "v") == rows(twice, "k", "v")


def test_update_where_leaves_null_conditions_alone(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, n int")
    out = update_where(df, F.col("id") == "a", {"n": F.lit(9)})
    assert rows(out, "id", "n") == sorted([("a", 9), ("b", 2), (None, 3)], key=repr)


def test_latest_per_key_puts_null_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, 5, "y"), (1, 5, None), (None, 1, "z"), (None, 2, "w")], "k int, t int, s string")
    out = latest_per_key(df, ["k"], ["t"])
    assert rows(out, "k", "t", "s") == sorted([(1, 5, "y"), (None, 2, "w")], key=repr)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_keys_equal_a_global_row_number(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        rng = random.Random(parts)
        data = [(rng.choice([None, rng.randint(0, 50)]), rng.choice([None, "a", "b", "ß"])) for _ in range(300)]
        df = spark.createDataFrame(data, "a int, b string").distinct()
        got = assign_keys(df, ["a", "b"], "key", start=10)
        brute = df.withColumn("key", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())) + 10)
        assert rows(got, "a", "b", "key") == rows(brute, "a", "b", "key")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("kind,fn", [("rank", F.rank), ("dense_rank", F.dense_rank)])
def test_ranks_equal_window_functions(spark, kind, fn):
    rng = random.Random(7)
    data = [(rng.choice([None, 2023, 2024]), rng.choice([None, 5.0, 9.0, 9.0, float(rng.randint(1, 20))]), i) for i in range(400)]
    df = spark.createDataFrame(data, "year int, amount double, id int")
    got = rank_within(df, ["year"], desc_last("amount"), ["amount"], kind, "r")
    brute = df.withColumn("r", fn().over(Window.partitionBy("year").orderBy(F.col("amount").desc_nulls_last())))
    assert rows(got, "id", "r") == rows(brute, "id", "r")


def test_row_number_within_groups_is_a_permutation_with_ties(spark):
    df = spark.createDataFrame([(2024, 9.0), (2024, 9.0), (2024, 5.0), (None, 1.0), (None, None)], "year int, amount double")
    got = rank_within(df, ["year"], desc_last("amount"), ["amount"], "row_number", "r")
    assert rows(got, "year", "amount", "r") == sorted(
        [(2024, 9.0, 1), (2024, 9.0, 2), (2024, 5.0, 3), (None, 1.0, 1), (None, None, 2)], key=repr)


def test_sparse_keys_are_unique_and_positive(spark):
    df = spark.range(1000).repartition(7)
    keys = [r[0] for r in sparse_keys(df, "k").select("k").collect()]
    assert len(set(keys)) == 1000 and min(keys) > 0


def test_high_water_defaults_when_empty_or_null(spark):
    empty = spark.createDataFrame([], "d date")
    nulls = spark.createDataFrame([(None,)], "d date")
    some = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 3, 1),)], "d date")
    default = dt.date(1000, 1, 1)
    assert high_water(empty, "d", default) == default
    assert high_water(nulls, "d", default) == default
    assert high_water(some, "d", default) == dt.date(2024, 3, 1)


def test_column_functions_on_bad_input(spark):
    # Made-up malformed values for the test.
    df = spark.createDataFrame(
        [("abc", "A", None, "junk", 0.25, "straße"), ("a@b@c", "A", "B", "2024-02-30", None, None),
         ("x@", None, "B", " 2024-01-01", -1.0, "x"), (None, "A", "B", "2024-01-05 07:08:09", 10.0, "y")],
        "email string, f string, l string, d string, p double, n string")
    out = df.select(email_domain("email"), full_name("f", "l"), parse_timestamp("d"), discounted("p", exact=True), upper_name("n")).collect()
    assert [r[0] for r in out] == [None, "b", "", None]
    assert [r[1] for r in out] == [None, "A B", None, "A B"]
    assert [r[2] for r in out] == [None, None, None, dt.datetime(2024, 1, 5, 7, 8, 9)]
    assert [r[3] for r in out] == [0.23, None, -0.9, 9.0]
    assert out[0][4] == "STRASSE"


def test_header_cleaning_and_collisions():
    assert clean_header(" Cust ID ") == "Cust_ID"
    assert clean_header("Disc. (A/B)") == "Disc_A_B"
    assert clean_header("Buyer's Tier=1") == "Buyers_Tier1"
    assert clean_header("Region/Zone") == "Region_Zone"
    with pytest.raises(ValueError):
        clean_headers(["a b", "a-b"])


def test_quality_rules_split_and_quarantine(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 1, 1.0), (None, 1, 1, 1, 1.0), (2, 1, 1, None, 1.0), (3, 1, 1, 0, -2.0), (4, None, None, 1, None)],
        "order_id long, customer_id long, product_id long, quantity int, total_amount double")
    valid, rejected = split_valid(df, order_rules())
    assert valid.count() == 1 and rejected.count() == 4
    reasons = {r["order_id"]: r["reasons"] for r in quarantine(df, order_rules()).collect()}
    assert reasons[2] == ["null_qty"]
    assert reasons[3] == ["negative_qty", "negative_amt"]
    assert reasons[4] == ["null_customers", "null_products", "null_amt"]
    counts = {r["rule"]: r["failures"] for r in rule_counts(df, order_rules()).collect()}
    assert counts == {"null_order_ids": 1, "null_customers": 1, "null_products": 1, "null_qty": 1,
                      "negative_qty": 1, "null_amt": 1, "negative_amt": 1}


def test_gate_passes_at_the_limit_and_fails_above():
    fk_gate(10 / 200)
    fk_gate(0.0)
    with pytest.raises(GateError):
        fk_gate(11 / 200)


def test_as_of_takes_latest_change_up_to_version(spark):
    changes = spark.createDataFrame([(1, 0, "a"), (1, 2, "b"), (2, 1, "c"), (3, 5, "d")], "k int, version int, v string")
    assert rows(as_of(changes, ["k"], 1), "k", "v") == [(1, "a"), (2, "c")]
    assert rows(as_of(changes, ["k"], 5), "k", "v") == [(1, "b"), (2, "c"), (3, "d")]


def test_row_numbers_do_not_gather_a_group_in_one_task(spark):
    rows = spark.range(100).selectExpr("id", "2025 AS year")
    numbered = rank_within(rows, ["year"], [F.col("id").desc()], ["id"], "row_number", "n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert all(r.n == 100 - r.id for r in numbered.collect())
