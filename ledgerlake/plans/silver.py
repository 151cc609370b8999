"""Silver-layer queries: the standardised and reconstructed ledgers and their rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import R1_STANDARDISED, R2_RECONSTRUCTED, RECONSTRUCTED_COLUMNS, STANDARDISED_COLUMNS
from ledgerlake.operators.ledger import full_depth_reconstruct
from ledgerlake.operators.quality import rule_report, violation_rows
from ledgerlake.plans import stages


def transactions_stateless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised ledger rows: absolute fees and balances, national phones, business date.

    The rows do not depend on the R1 gate; publishing applies it (see ``refresh``).
    """
    return stages.standardised(spark, tables_dir).select(*STANDARDISED_COLUMNS)


def transactions_statefull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstructed ledger rows: ranks, openings, filled balances and amounts, repriced fees.

    Rows are returned before the R2 gate; publishing applies it.
    """
    return stages.reconstructed(spark, tables_dir).select(*RECONSTRUCTED_COLUMNS)


def full_depth_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rebuilt through runs of consecutive gaps, repeating passes to a fixed point."""
    return full_depth_reconstruct(stages.standardised(spark, tables_dir)).select(*RECONSTRUCTED_COLUMNS)


def _silver_tables(spark: SparkSession, tables_dir: str):
    std = stages.materialize(stages.standardised(spark, tables_dir))
    return std, stages.reconstruct_from(std)


def silver_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked and failed rows for each rule of R1 (standardised) and R2 (reconstructed)."""
    std, ledger = _silver_tables(spark, tables_dir)
    r1 = rule_report(std, "R1", "fail", R1_STANDARDISED)
    r2 = rule_report(ledger, "R2", "fail", R2_RECONSTRUCTED)
    return r1.unionByName(r2).select("rule_set", "rule_no", "policy", "checked", "failed")


def rule_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broken silver rule and offending row, with the row's file lineage."""
    std, ledger = _silver_tables(spark, tables_dir)
    keep = ["source_file", "transaction_id", "myphone", "branch_name", "date"]
    return violation_rows(std, "R1", R1_STANDARDISED, keep).unionByName(
        violation_rows(ledger, "R2", R2_RECONSTRUCTED, keep)
    )


def rule_failures_by_arrival_batch(std: DataFrame, ledger: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per arrival date and silver rule: rows arriving that day and the ones breaking the rule.

    ``arrivals`` maps ``path`` to ``arrival_date``; rows join it by ``source_file``.
    """
    arr = arrivals.select("path", "arrival_date")
    day_rows = std.join(arr, std["source_file"] == arr["path"], "left").groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    keep = ["source_file"]
    broken = violation_rows(std, "R1", R1_STANDARDISED, keep).unionByName(
        violation_rows(ledger, "R2", R2_RECONSTRUCTED, keep)
    )
    broken = broken.join(arr, broken["source_file"] == arr["path"], "left")
    fails = broken.groupBy("arrival_date", "rule_set", "rule_no").agg(F.count(F.lit(1)).alias("failed"))
    day_rows = day_rows.withColumnRenamed("arrival_date", "_day")
    out = fails.join(day_rows, fails["arrival_date"].eqNullSafe(day_rows["_day"]), "left")
    return out.select("arrival_date", "rule_set", "rule_no", "row_count", "failed")
