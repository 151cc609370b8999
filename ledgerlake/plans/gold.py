"""Gold-layer queries: five keyed dimensions, two facts and their rule checks.

Every table is built from the reconstructed ledger before its gate; the
dimensions that others read are gated first (drop gates remove rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import (
    R3_DIM_BRANCH,
    R4_DIM_TRANSACTION_TYPE,
    R5_DIM_DATE,
    R6_DIM_WALLET,
    R7_DIM_CUSTOMER,
    R8_FACT_TRANSACTIONS,
    R9_FACT_DAILY,
    R10_SHIFT_BALANCED,
)
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import facts
from ledgerlake.operators.quality import expect_or_drop, rule_report
from ledgerlake.operators.shifts import branch_day_earnings as shift_earnings
from ledgerlake.plans import stages


class GoldTables:
    """The gold tables of one run, before (``*_pre``) and after their drop gates.

    Each dimension is built when first used, so a query pays only for the
    dimensions it reads.
    """

    def __init__(self, ledger: DataFrame, *, with_counts: bool = False):
        self.ledger = ledger
        self._with_counts = with_counts
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, make) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def branch_pre(self) -> DataFrame:
        return self._get("branch_pre", lambda: dims.dim_branch(self.ledger))

    @property
    def branch(self) -> DataFrame:
        return self._get("branch", lambda: expect_or_drop(self.branch_pre, R3_DIM_BRANCH))

    @property
    def type_pre(self) -> DataFrame:
        return self._get("type_pre", lambda: dims.dim_transaction_type(self.ledger))

    @property
    def type(self) -> DataFrame:
        return self._get("type", lambda: expect_or_drop(self.type_pre, R4_DIM_TRANSACTION_TYPE))

    @property
    def date_pre(self) -> DataFrame:
        return self._get("date_pre", lambda: dims.dim_date(self.ledger))

    @property
    def date(self) -> DataFrame:
        return self._get("date", lambda: expect_or_drop(self.date_pre, R5_DIM_DATE))

    @property
    def wallet_pre(self) -> DataFrame:
        return self._get("wallet_pre", lambda: dims.dim_wallet(self.ledger, self.branch))

    @property
    def wallet(self) -> DataFrame:
        return self._get("wallet", lambda: expect_or_drop(self.wallet_pre, R6_DIM_WALLET))

    @property
    def customer_pre(self) -> DataFrame:
        if self._with_counts:
            return self._get("customer_pre", lambda: dims.dim_customer_with_counts(self.ledger, self.branch))
        return self._get("customer_pre", lambda: dims.dim_customer(self.ledger, self.branch))

    @property
    def customer(self) -> DataFrame:
        return self._get("customer", lambda: expect_or_drop(self.customer_pre, R7_DIM_CUSTOMER))

    def fact_transactions_pre(self, match_branch: bool = False, keep=None) -> DataFrame:
        return facts.fact_transactions(
            self.ledger, self.customer, self.wallet, self.date, self.type,
            branches=self.branch, match_branch=match_branch, keep=keep,
        )

    def fact_transactions(self) -> DataFrame:
        return expect_or_drop(self.fact_transactions_pre(), R8_FACT_TRANSACTIONS)

    def fact_daily_pre(self) -> DataFrame:
        return facts.fact_branch_daily(self.ledger, self.branch, self.date)


def gold_tables(ledger: DataFrame, *, with_counts: bool = False) -> GoldTables:
    """The gold tables over a (materialised) reconstructed ledger, built on first use."""
    return GoldTables(ledger, with_counts=with_counts)


def _gold(spark: SparkSession, tables_dir: str, *, keep_ledger: bool = True, **kw) -> GoldTables:
    """Gold tables over the ledger; ``keep_ledger`` persists it for queries reading it several times.

    Dimensions alone read a few ledger columns, so they leave it unpersisted
    and let column pruning drop the rebuild's unused outputs.
    """
    ledger = stages.reconstructed(spark, tables_dir)
    return gold_tables(stages.materialize(ledger) if keep_ledger else ledger, **kw)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.reconstructed(spark, tables_dir)


def dim_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches seen in the ledger, keyed by name; rows without key or name dropped."""
    return expect_or_drop(dims.dim_branch(_ledger(spark, tables_dir)), R3_DIM_BRANCH)


def dim_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction types seen in the ledger, keyed; unknown types dropped."""
    return expect_or_drop(dims.dim_transaction_type(_ledger(spark, tables_dir)), R4_DIM_TRANSACTION_TYPE)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business dates seen in the ledger with calendar attributes; years outside 2015..2026 dropped."""
    return expect_or_drop(dims.dim_date(_ledger(spark, tables_dir)), R5_DIM_DATE)


def dim_wallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet and branch pairs with prefix and branch key; unknown prefixes dropped."""
    return _gold(spark, tables_dir, keep_ledger=False).wallet


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers (phone, name, branch) with their VIP or Normal segment."""
    return _gold(spark, tables_dir, keep_ledger=False).customer


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction fact after its drop gate; multi-branch lookups duplicate rows."""
    return expect_or_drop(_gold(spark, tables_dir).fact_transactions_pre(), R8_FACT_TRANSACTIONS)


def fact_transactions_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction fact with branch-matched lookups: one row per ledger row before the gate."""
    gold = _gold(spark, tables_dir)
    return expect_or_drop(gold.fact_transactions_pre(match_branch=True), R8_FACT_TRANSACTIONS)


def fact_branch_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and day: positions, outflow, profit and the verdict, before the fail gates."""
    return _gold(spark, tables_dir).fact_daily_pre()


def branch_day_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each branch earned each day and whether its shift balanced, by name and date."""
    return shift_earnings(_ledger(spark, tables_dir)).select(
        "branch_name", "date", "transactions", "wallet_sum_start", "cash_start", "wallet_sum_end",
        "cash_end", "external_sum", "profit", "is_true_shift",
    )


def gold_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked and failed rows for each of the gold rules, on each table before its own gate."""
    gold = _gold(spark, tables_dir)
    parts = [
        rule_report(gold.branch_pre, "R3", "drop", R3_DIM_BRANCH),
        rule_report(gold.type_pre, "R4", "drop", R4_DIM_TRANSACTION_TYPE),
        rule_report(gold.date_pre, "R5", "drop", R5_DIM_DATE),
        rule_report(gold.wallet_pre, "R6", "drop", R6_DIM_WALLET),
        rule_report(gold.customer_pre, "R7", "drop", R7_DIM_CUSTOMER),
        rule_report(gold.fact_transactions_pre(), "R8", "drop", R8_FACT_TRANSACTIONS),
    ]
    daily = stages.materialize(gold.fact_daily_pre())
    parts.append(rule_report(daily, "R9", "fail", R9_FACT_DAILY))
    parts.append(rule_report(daily, "R10", "fail", R10_SHIFT_BALANCED))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_set", "rule_no", "policy", "checked", "failed")
