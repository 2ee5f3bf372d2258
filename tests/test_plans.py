"""Physical plans: filters reach the scan, only needed columns are read, no Python runs per row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import customers, facts, feed, orders
from tessera.session import LOAD_PARTITIONS, configure, configure_loads
from tessera.sources.landed import read_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_pushes_the_mark_into_the_scan(spark, sf001):
    configure(spark)
    plan = plan_text(feed.extract_since(read_feed(spark, sf001), dt.date(2024, 10, 1)).select("order_id", "quantity"))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThan(order_date,2024-10-01)]" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date,quantity:int>" in plan


@pytest.mark.parametrize("job", [orders.rank_by_year, orders.latest_deliveries, customers.redelivery_audit,
                                 customers.customer_versions, orders.order_rule_counts, feed.corrections_report])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_fact_lookups_read_only_key_columns(spark, sf001):
    silver, customers_dim, products_dim = facts.gold_inputs(spark, sf001)
    plan = plan_text(facts.fact_rows(facts.valid_orders(silver), customers_dim, products_dim))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "cust_drops" in line]
    assert scans and all("first_name" not in line for line in scans)


def test_loads_shuffle_into_more_parts_than_small_jobs(spark):
    configure_loads(spark)
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    assert f", {LOAD_PARTITIONS})" in plan_text(counts)
