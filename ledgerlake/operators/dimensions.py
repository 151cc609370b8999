"""Dimensions of the gold layer, keyed by ordinals of their natural keys.

Each takes the reconstructed ledger (before its gate) and returns the keyed
rows before the dimension's drop gate; keys are assigned before the gate, so a
dropped row leaves a gap. Keys are ordinals of one run, not stable ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import VIP_THRESHOLD
from ledgerlake.operators.keys import ordinal_keys


def dim_branch(ledger: DataFrame) -> DataFrame:
    """One row per distinct ``branch_name`` (NULL included), keyed in binary order."""
    names = ledger.select("branch_name").distinct()
    return ordinal_keys(names, ["branch_name"], "branch_key").select("branch_key", "branch_name")


def dim_transaction_type(ledger: DataFrame) -> DataFrame:
    """One row per distinct ``transaction_type`` (NULL included), keyed in binary order."""
    types = ledger.select("transaction_type").distinct()
    return ordinal_keys(types, ["transaction_type"], "transaction_type_key").select(
        "transaction_type_key", "transaction_type"
    )


def calendar_attributes(date_col: str = "full_date") -> dict:
    """Calendar parts of a date: day, month and its English name, quarter, year, weekday."""
    d = F.col(date_col)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "day_of_week": F.dayofweek(d),
        "day_of_week_name": F.date_format(d, "EEEE"),
    }


def dim_date(ledger: DataFrame) -> DataFrame:
    """One row per observed business date (NULL included), keyed in date order; no calendar fill."""
    dates = ledger.select(F.col("date").alias("full_date")).distinct()
    keyed = ordinal_keys(dates, ["full_date"], "date_key")
    attrs = calendar_attributes()
    return keyed.select("date_key", "full_date", *[v.alias(k) for k, v in attrs.items()])


def _branch_lookup(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Attach ``branch_key`` by exact branch name; a NULL name never matches."""
    lookup = branches.select(F.col("branch_name").alias("_bname"), "branch_key")
    return rows.join(lookup, rows["branch_name"] == lookup["_bname"], "left").drop("_bname")


def dim_wallet(ledger: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per distinct (wallet number, branch name) pair, with prefix and branch key.

    ``branches`` is the published branch dimension. A wallet seen in two
    branches gives two rows; the branch name breaks ties in the key order.
    """
    pairs = ledger.select("myphone", "branch_name").distinct()
    keyed = ordinal_keys(pairs, ["myphone", "branch_name"], "wallet_key")
    keyed = _branch_lookup(keyed, branches)
    return keyed.select(
        "wallet_key",
        F.col("myphone").alias("wallet_number"),
        F.substring("myphone", 1, 3).alias("wallet_prefix"),
        "branch_key",
    )


def customer_segments(ledger: DataFrame, vip_threshold: int = VIP_THRESHOLD) -> DataFrame:
    """All-time rows per (phone, name, branch) and the segment they give: VIP or Normal."""
    counts = ledger.groupBy("customer_phone_number", "customer_name", "branch_name").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.withColumn(
        "customer_segment",
        F.when(F.col("row_count") >= vip_threshold, F.lit("VIP")).otherwise(F.lit("Normal")),
    )


def dim_customer(ledger: DataFrame, branches: DataFrame, vip_threshold: int = VIP_THRESHOLD) -> DataFrame:
    """One row per customer (phone, name, branch), keyed by name, phone, branch; with segment."""
    seg = customer_segments(ledger, vip_threshold)
    keyed = ordinal_keys(seg, ["customer_name", "customer_phone_number", "branch_name"], "customer_key")
    keyed = _branch_lookup(keyed, branches)
    return keyed.select("customer_key", "customer_name", "customer_phone_number", "customer_segment", "branch_key")


def dim_customer_with_counts(ledger: DataFrame, branches: DataFrame, vip_threshold: int = VIP_THRESHOLD) -> DataFrame:
    """The customer dimension keeping each customer's row count, before the gate."""
    seg = customer_segments(ledger, vip_threshold)
    keyed = ordinal_keys(seg, ["customer_name", "customer_phone_number", "branch_name"], "customer_key")
    keyed = _branch_lookup(keyed, branches)
    return keyed.select(
        "customer_key", "customer_name", "customer_phone_number", "customer_segment", "branch_key", "row_count"
    )
