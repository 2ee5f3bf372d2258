"""Data-quality rules, counts, gates and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


class GateError(ValueError):
    """Unresolved foreign keys exceed the allowed share of a load."""


def order_rules() -> dict[str, Column]:
    """Failing condition of each order rule, in reporting order."""
    return {
        "null_order_ids": F.col("order_id").isNull(),
        "null_customers": F.col("customer_id").isNull(),
        "null_products": F.col("product_id").isNull(),
        "null_qty": F.col("quantity").isNull(),
        "negative_qty": F.col("quantity") <= 0,
        "null_amt": F.col("total_amount").isNull(),
        "negative_amt": F.col("total_amount") <= 0,
    }


def valid_condition(rules: dict[str, Column]) -> Column:
    """True when no rule fails; a NULL comparison counts as failing."""
    fails = [F.coalesce(c, F.lit(True)) for c in rules.values()]
    return ~reduce(lambda a, b: a | b, fails)


def rule_failures(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: rule, failures; counted in a single aggregate."""
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, failures)")


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rules with at least one failing row."""
    return rule_failures(df, rules).where(F.col("failures") > 0)


def split_valid(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows); together they are the input."""
    ok = valid_condition(rules)
    return df.where(ok), df.where(~ok)


def failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of every rule a row fails, in rule order."""
    names = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()])
    return F.filter(names, lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: dict[str, Column], name: str = "reasons") -> DataFrame:
    """Rejected rows with the rules each one fails."""
    _, rejected = split_valid(df, rules)
    return rejected.withColumn(name, failed_rules(rules))


def gate_ratio(unresolved: Column, input_rows: Column, lookups: int = 2) -> Column:
    """unresolved / (lookups x input rows), 0 for an empty load."""
    return F.coalesce(F.try_divide(unresolved.cast("double"), (input_rows * F.lit(lookups)).cast("double")), F.lit(0.0))


def fk_gate(ratio: float, limit: float = 0.05) -> None:
    """Raise :class:`GateError` when ``ratio`` is above ``limit``."""
    if ratio > limit:
        raise GateError(f"unresolved foreign keys are {ratio:.4%} of lookups, above {limit:.0%}")


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "cnt") -> DataFrame:
    """Non-NULL keys held by more than one row, most repeated first."""
    live = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(live)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
        .orderBy(F.col(name).desc(), *keys)
    )
