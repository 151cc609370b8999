"""The three ledger layers as lazily built DataFrames over a folder of input tables.

``tables_dir`` holds ``wallet_txn_lines`` (the landed ledger lines),
``landing_files`` (the landing listing) and ``branch_directory``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import standardize
from ledgerlake.operators.ledger import reconstruct
from ledgerlake.sources.landed import raw_from_landed_lines
from ledgerlake.sources.tables import ledger_lines


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A small table stored as one row group is scanned by one task; spreading it
    lets the cell parsing run on every core. Large inputs already have more
    splits than cores and pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def raw_transactions(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """The raw ledger: every landed line under the fixed schema, with file lineage."""
    return raw_from_landed_lines(spread(ledger_lines(spark, tables_dir)), load_time=load_time)


def standardised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standardised ledger (signs, phones, dates), before its gate."""
    return standardize(raw_transactions(spark, tables_dir))


def standardised_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised rows carrying their raw phone, commission, balance, amount and timestamp text."""
    raw = raw_transactions(spark, tables_dir)
    keep = raw.withColumns(
        {
            "raw_phone": F.col("customer_phone_number"),
            "raw_commission": F.col("commission"),
            "raw_closing": F.col("total_balance_after_transaction"),
            "raw_amount": F.col("amount"),
            "raw_timestamp": F.col("timestamp"),
        }
    )
    return standardize(keep)


def reconstructed(spark: SparkSession, tables_dir: str, *, carry: tuple = ()) -> DataFrame:
    """The reconstructed ledger (L), before its gate."""
    if carry:
        std = standardised_with_raw(spark, tables_dir).withColumn("keyed_commission", F.col("commission"))
        std = std.select(*[c for c in std.columns if not c.startswith("raw_") or c in carry])
    else:
        std = standardised(spark, tables_dir)
    return reconstruct(std, carry=carry)


def reconstruct_from(std: DataFrame, *, carry: tuple = ()) -> DataFrame:
    """The reconstructed ledger from standardised rows."""
    return reconstruct(std, carry=carry)


def materialize(df: DataFrame) -> DataFrame:
    """Keep a DataFrame that several branches of one query read, computed once.

    Persisted partitions lost with an executor are recomputed from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)
