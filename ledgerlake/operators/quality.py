"""Data-quality gates: named SQL rules checked on every row.

A rule is a SQL boolean; a NULL result counts as broken. A drop gate keeps the
rows that pass every rule of its set. A fail gate counts violations on
materialised rows in one aggregation and raises before anything is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ExpectationFailed(RuntimeError):
    """A fail gate found rows breaking rules; ``broken`` maps rule name to row count."""

    def __init__(self, table: str, broken: dict[str, int]):
        self.table = table
        self.broken = dict(broken)
        names = ", ".join(f"{k} ({v} rows)" for k, v in broken.items())
        super().__init__(f"{table}: rows break {names}")


def passes(rule_sql: str) -> Column:
    """True where the rule holds; NULL results count as broken."""
    return F.coalesce(F.expr(rule_sql), F.lit(False))


def all_pass(rules: dict[str, str]) -> Column:
    cond = F.lit(True)
    for sql in rules.values():
        cond = cond & passes(sql)
    return cond


def expect_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Keep the rows that pass every rule."""
    return df.where(all_pass(rules))


def violation_counts(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row: ``checked`` and a failed count per rule, from a single scan."""
    aggs = [F.count(F.lit(1)).alias("checked")]
    aggs += [F.count_if(~passes(sql)).alias(f"_f{i}") for i, sql in enumerate(rules.values())]
    return df.agg(*aggs)


def expect_or_fail(df: DataFrame, rules: dict[str, str], table: str = "table") -> int:
    """Raise :class:`ExpectationFailed` if any row breaks a rule; return the row count.

    Runs one action, so call it on materialised rows (a staged write) rather
    than on a plan that will be recomputed for publication.
    """
    row = violation_counts(df, rules).first()
    broken = {name: row[f"_f{i}"] for i, name in enumerate(rules) if row[f"_f{i}"]}
    if broken:
        raise ExpectationFailed(table, broken)
    return row["checked"]


def rule_report(df: DataFrame, rule_set: str, policy: str, rules: dict[str, str]) -> DataFrame:
    """Rows of (rule_set, rule_no, rule_name, policy, checked, failed), one per rule."""
    counts = violation_counts(df, rules)
    entries = ", ".join(
        f"{i + 1}, '{name}', _f{i}" for i, name in enumerate(rules)
    )
    stacked = counts.selectExpr(
        "checked", f"stack({len(rules)}, {entries}) AS (rule_no, rule_name, failed)"
    )
    return stacked.select(
        F.lit(rule_set).alias("rule_set"),
        F.col("rule_no").cast("int").alias("rule_no"),
        F.col("rule_name"),
        F.lit(policy).alias("policy"),
        F.col("checked").cast("long").alias("checked"),
        F.col("failed").cast("long").alias("failed"),
    )


def violation_rows(df: DataFrame, rule_set: str, rules: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per (broken rule, row): the rule's number with the row's ``keep`` columns."""
    flags = F.array(
        *[F.when(~passes(sql), F.lit(i + 1)) for i, sql in enumerate(rules.values())]
    )
    exploded = df.select(*keep, F.explode(F.array_compact(flags)).alias("rule_no"))
    return exploded.select(F.lit(rule_set).alias("rule_set"), F.col("rule_no").cast("int"), *keep)
