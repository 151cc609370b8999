"""Typing errors found by comparing ledger rows with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.rekeyed import rekeyed
from ledgerlake.operators.typos import follow, likely_meant
from ledgerlake.plans import stages
from ledgerlake.sources.storage import stored
from ledgerlake.sources.tables import ledger_lines


def correct_customers(rows: DataFrame) -> DataFrame:
    """Every customer written in ``rows`` (phone and name) with the spelling it most likely stands for.

    ``edits`` is the distance to the customer it misspells, NULL if there is none.
    That one may be misspelt itself; the corrected phone and name are those at the
    end of the chain. Rows without a phone or a name take no part.
    """
    written = rows.where("customer_phone_number IS NOT NULL AND customer_name IS NOT NULL")
    customers = stored(
        written.groupBy(F.col("customer_phone_number").alias("phone"), F.col("customer_name").alias("written"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.monotonically_increasing_id().alias("id"), "phone", "written", F.lower("written").alias("name"), "row_count"),
        "written-customers",
    )
    links = stored(likely_meant(customers), "likely-meant")
    ends = follow(links.select("id", "meant")).join(
        customers.select(F.col("id").alias("meant"), F.col("phone").alias("right_phone"), F.col("written").alias("right_name")), "meant")
    return customers.join(links.select("id", "edits"), "id", "left").join(ends, "id", "left").select(
        F.col("phone").alias("customer_phone_number"), F.col("written").alias("customer_name"), "row_count", "edits",
        F.coalesce("right_phone", "phone").alias("corrected_phone"), F.coalesce("right_name", "written").alias("corrected_name"),
    )


def customer_typo_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written customer of the ledger with the one it most likely misspells."""
    return correct_customers(stages.standardised(spark, tables_dir))


def rekeyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that record the same transaction as another one, whatever their ids and files."""
    return rekeyed(stages.spread(ledger_lines(spark, tables_dir)))
