"""Single steps of the job exposed as queries: each runs one operator over the whole ledger.

They let a team look at one stage's output (customer segments, the terms of
the shift identity, the combined rule report, per-table fingerprints) without
building the tables around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import GOLD_RULE_SETS, MONEY_SUM, R8_FACT_TRANSACTIONS, SILVER_RULE_SETS
from ledgerlake.operators.dimensions import customer_segments as segments
from ledgerlake.operators.quality import expect_or_drop, rule_report
from ledgerlake.operators.shifts import branch_day_earnings
from ledgerlake.plans import stages
from ledgerlake.plans.gold import gold_tables


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time rows per customer (phone, name, branch) and the VIP or Normal segment they give."""
    return segments(stages.reconstructed(spark, tables_dir)).select(
        "customer_phone_number", "customer_name", "branch_name", "row_count", "customer_segment"
    )


def shift_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shift, the two sides of the balance identity, their difference, and the verdict."""
    e = branch_day_earnings(stages.reconstructed(spark, tables_dir))
    opening = (F.col("wallet_sum_start") + F.col("cash_start")).cast(MONEY_SUM)
    closing = (F.col("wallet_sum_end") + F.col("cash_end") + F.col("external_sum")).cast(MONEY_SUM)
    return e.select(
        "branch_name", "date",
        opening.alias("opening_position"),
        closing.alias("closing_position"),
        (opening - closing).cast(MONEY_SUM).alias("difference"),
        "is_true_shift",
    )


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked and failed rows for every named rule, silver and gold, with rule names and policies."""
    std = stages.materialize(stages.standardised(spark, tables_dir))
    ledger = stages.materialize(stages.reconstruct_from(std))
    gold = gold_tables(ledger)
    daily = stages.materialize(gold.fact_daily_pre())
    tables = {
        "R1": std,
        "R2": ledger,
        "R3": gold.branch_pre,
        "R4": gold.type_pre,
        "R5": gold.date_pre,
        "R6": gold.wallet_pre,
        "R7": gold.customer_pre,
        "R8": gold.fact_transactions_pre(),
        "R9": daily,
        "R10": daily,
    }
    out = None
    for rule_set, policy, rules in SILVER_RULE_SETS + GOLD_RULE_SETS:
        part = rule_report(tables[rule_set], rule_set, policy, rules)
        out = part if out is None else out.unionByName(part)
    return out.select("rule_set", "rule_no", "rule_name", "policy", "checked", "failed")


def _fingerprint(name: str, df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of a table's rows."""
    # Hashing skips NULLs, so which values are NULL is hashed as well.
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)).cast("string").alias("checksum"),
    )


def gold_constellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold table after its drop gate (the daily fact before its fail gates): rows and checksum."""
    gold = gold_tables(stages.materialize(stages.reconstructed(spark, tables_dir)))
    parts = [
        _fingerprint("dim_branch", gold.branch),
        _fingerprint("dim_transaction_type", gold.type),
        _fingerprint("dim_date", gold.date),
        _fingerprint("dim_wallet", gold.wallet),
        _fingerprint("dim_customer", gold.customer),
        _fingerprint("fact_transactions", expect_or_drop(gold.fact_transactions_pre(), R8_FACT_TRANSACTIONS)),
        _fingerprint("fact_branch_daily_profit", gold.fact_daily_pre()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
