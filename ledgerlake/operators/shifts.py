"""Shift measures: per wallet and day, then per branch and day, from one ledger scan.

A shift is one branch on one date. The first aggregation groups by branch,
date and wallet and carries every measure the shift needs as partial values;
the second rolls those up per shift. Both are hash aggregations with map-side
combining, so a hot wallet or a busy branch never lands whole in one task, and
the shuffles carry partial aggregates rather than ledger rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import MONEY, MONEY_SUM, OUTFLOW_TYPE

# Position of a row by id inside a shift, with NULL ids below every id.
_NULL_ID_ORDER = -(1 << 40)


def id_order(id_col: str = "transaction_id") -> Column:
    """A row's id as a sortable number, NULL ids below every id."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID_ORDER))


def wallet_day_positions(ledger: DataFrame, outflow_type: str = OUTFLOW_TYPE) -> DataFrame:
    """Per (branch_name, date, myphone): opening, closing and the shift's partial measures.

    ``wallet_start`` is ``total_before`` of the wallet's lowest-ranked row that
    day and ``wallet_end`` the closing balance of its highest-ranked row, or 0
    when that row is flagged as a cash-out. Only rows with a branch and a date
    belong to a shift; a NULL wallet is a wallet of its own.

    The cash counts of the wallet's first and last rows that day are kept with
    their ids: within a wallet, ledger rank orders rows by id already, so every
    key here is a plain number and the aggregation stays hash-based.
    """
    rows = ledger.where(F.col("branch_name").isNotNull() & F.col("date").isNotNull())
    end_value = F.when(F.col("is_cashout_row") == F.lit(True), F.lit(0).cast(MONEY)).otherwise(
        F.col("total_balance_after_transaction")
    )
    ido = id_order()
    return rows.groupBy("branch_name", "date", "myphone").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by("total_before", "ranked").alias("wallet_start"),
        F.max_by(end_value, "ranked").alias("wallet_end"),
        F.count_if(F.col("is_cashout_row") == F.lit(True)).alias("cashouts"),
        F.max("total_balance_after_transaction").alias("max_closing"),
        F.min(ido).alias("_first_id"),
        F.min_by("cash_balance", "ranked").alias("_first_cash"),
        F.max(ido).alias("_last_id"),
        F.max_by("cash_balance", "ranked").alias("_last_cash"),
        F.sum(F.when(F.col("transaction_type") == outflow_type, F.col("amount"))).alias("_external"),
        F.sum("commission").alias("_profit"),
    )


def shift_balanced(start_wallets: Column, start_cash: Column, end_wallets: Column, end_cash: Column, outflow: Column) -> Column:
    """The shift identity, exact; false when any term is NULL."""
    return F.coalesce(start_wallets + start_cash == end_wallets + end_cash + outflow, F.lit(False))


def earnings_from_positions(wallets: DataFrame) -> DataFrame:
    """Roll wallet-day positions (see :func:`wallet_day_positions`) up to one row per shift.

    ``cash_start`` and ``cash_end`` are the cash counts on the shift's rows
    with the lowest and highest id (NULL ids lowest, NULL counts kept). Rows
    sharing an id are ordered by wallet number, then by ledger rank.
    """
    shifts = wallets.groupBy("branch_name", "date").agg(
        F.sum("row_count").alias("transactions"),
        F.sum("wallet_start").cast(MONEY_SUM).alias("wallet_sum_start"),
        F.min_by("_first_cash", F.struct("_first_id", "myphone")).alias("cash_start"),
        F.sum("wallet_end").cast(MONEY_SUM).alias("wallet_sum_end"),
        F.max_by("_last_cash", F.struct("_last_id", "myphone")).alias("cash_end"),
        F.coalesce(F.sum("_external"), F.lit(0)).cast(MONEY_SUM).alias("external_sum"),
        F.sum("_profit").cast(MONEY_SUM).alias("profit"),
    )
    return shifts.withColumn(
        "is_true_shift",
        shift_balanced(
            F.col("wallet_sum_start"), F.col("cash_start"), F.col("wallet_sum_end"), F.col("cash_end"),
            F.col("external_sum"),
        ),
    )


def branch_day_earnings(ledger: DataFrame, outflow_type: str = OUTFLOW_TYPE) -> DataFrame:
    """Per shift: rows, opening and closing wallet and cash positions, outflow, profit, verdict."""
    return earnings_from_positions(wallet_day_positions(ledger, outflow_type))
