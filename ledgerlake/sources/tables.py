"""Reading the input tables of a run from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ledger lines: one row per data line of a landed file, cells as text."""
    return load_table(spark, tables_dir, "wallet_txn_lines")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The object-store listing of landed files, with arrival time and channel."""
    return load_table(spark, tables_dir, "landing_files")


def branch_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company's branch directory."""
    return load_table(spark, tables_dir, "branch_directory")
