"""Facts of the gold layer: the transaction fact and the daily branch fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.shifts import branch_day_earnings

FACT_TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_key",
    "wallet_key",
    "date_key",
    "transaction_type_key",
    "amount",
    "total_balance_after_transaction",
    "commission",
]

FACT_DAILY_COLUMNS = [
    "branch_key",
    "date_key",
    "wallet_sum_start",
    "cash_start",
    "wallet_sum_end",
    "cash_end",
    "external_sum",
    "profit",
    "is_true_shift",
]


def _small_lookups(rows: DataFrame, dates: DataFrame, types: DataFrame) -> DataFrame:
    # The gated date dimension holds at most one row per day of 2015..2026 and
    # the gated type dimension at most three rows, so both are broadcast.
    date_lookup = F.broadcast(dates.select(F.col("full_date").alias("_d"), "date_key"))
    type_lookup = F.broadcast(types.select(F.col("transaction_type").alias("_t"), "transaction_type_key"))
    out = rows.join(date_lookup, rows["date"] == date_lookup["_d"], "left").drop("_d")
    return out.join(type_lookup, out["transaction_type"] == type_lookup["_t"], "left").drop("_t")


def fact_transactions(
    ledger: DataFrame,
    customers: DataFrame,
    wallets: DataFrame,
    dates: DataFrame,
    types: DataFrame,
    *,
    branches: DataFrame | None = None,
    match_branch: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each ledger row with customer, wallet, date and type keys and its three measures.

    Lookups are left joins on plain equality, so NULL natural keys leave NULL
    keys. By default customers match on phone and name and wallets on number
    alone, so a customer or wallet seen in several branches duplicates the
    row. With ``match_branch`` both also match the row's branch (``branches``
    is then required), and each ledger row gives exactly one fact row.
    ``keep`` carries extra ledger columns through, for tracing.
    """
    keep = keep or []
    cust = customers.select(
        F.col("customer_phone_number").alias("_cp"),
        F.col("customer_name").alias("_cn"),
        F.col("branch_key").alias("_cb"),
        "customer_key",
    )
    wal = wallets.select(F.col("wallet_number").alias("_wn"), F.col("branch_key").alias("_wb"), "wallet_key")
    rows = ledger
    if match_branch:
        if branches is None:
            raise ValueError("match_branch needs the branch dimension")
        blk = branches.select(F.col("branch_name").alias("_bn"), F.col("branch_key").alias("_rb"))
        rows = rows.join(blk, rows["branch_name"] == blk["_bn"], "left").drop("_bn")
        ccond = (
            (rows["customer_phone_number"] == cust["_cp"])
            & (rows["customer_name"] == cust["_cn"])
            & (rows["_rb"] == cust["_cb"])
        )
        rows = rows.join(cust, ccond, "left")
        rows = rows.join(wal, (rows["myphone"] == wal["_wn"]) & (rows["_rb"] == wal["_wb"]), "left")
    else:
        ccond = (rows["customer_phone_number"] == cust["_cp"]) & (rows["customer_name"] == cust["_cn"])
        rows = rows.join(cust, ccond, "left")
        rows = rows.join(wal, rows["myphone"] == wal["_wn"], "left")
    rows = _small_lookups(rows, dates, types)
    return rows.select(*FACT_TRANSACTION_COLUMNS, *keep)


def fact_branch_daily(ledger: DataFrame, branches: DataFrame, dates: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Per shift with both keys looked up: positions, outflow, profit and the shift verdict.

    ``keep`` adds columns of the shifts, such as ``branch_name`` and ``date``.
    """
    shifts = branch_day_earnings(ledger)
    blk = branches.select(F.col("branch_name").alias("_bn"), "branch_key")
    dlk = F.broadcast(dates.select(F.col("full_date").alias("_d"), "date_key"))
    out = shifts.join(blk, shifts["branch_name"] == blk["_bn"], "left")
    out = out.join(dlk, out["date"] == dlk["_d"], "left")
    return out.select(*(keep or []), *FACT_DAILY_COLUMNS)
