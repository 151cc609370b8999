"""Dimension keys that never change: each value gets its key when it first arrives.

The published dimensions are numbered in the order of their values, so a new
customer can move everyone's key. Here a registry hands out numbers by arrival:
a micro-batch looks up which of its values are new, numbers those after the last
key, and appends them. Given keys are never rewritten, so facts stored under them
stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import LANDING_PATTERN
from ledgerlake.operators.cleaning import standardize
from ledgerlake.operators.keys import ordinal_keys
from ledgerlake.sources.storage import stored, temporary_tables
from ledgerlake.streaming.ingest import raw_stream, run_available
from ledgerlake.streaming.state import BatchStore

# The columns whose values each dimension keys, in order.
DIMENSIONS = {
    "dim_branch": ["branch_name"],
    "dim_transaction_type": ["transaction_type"],
    "dim_date": ["date"],
    "dim_wallet": ["myphone", "branch_name"],
    "dim_customer": ["customer_name", "customer_phone_number", "branch_name"],
}
REGISTRY = "dimension_keys"
KEYS_SCHEMA = "dimension string, surrogate_key bigint, natural_value array<string>, first_file string"


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Each dimension's distinct values in ``rows`` with the first file that holds them, by arrival and then path."""
    arrays = [
        F.struct(F.lit(name).alias("dimension"), F.array(*[F.col(c).cast("string") for c in columns]).alias("natural_value"))
        for name, columns in DIMENSIONS.items()
    ]
    # Equal rows of a file are dropped first; each that remains then gives one value per dimension.
    columns = sorted({c for of in DIMENSIONS.values() for c in of})
    once = rows.select(*columns, "arrived_at", "source_file").distinct()
    values = once.select("arrived_at", "source_file", F.explode(F.array(*arrays)).alias("value"))
    found = values.groupBy("value.dimension", "value.natural_value").agg(F.min(F.struct("arrived_at", "source_file")).alias("first"))
    return found.select("dimension", "natural_value", "first.arrived_at", F.col("first.source_file").alias("first_file"))


def assign_keys(values: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Keys for the values that the registry lacks, after its last key of each dimension.

    They are numbered by first file, then by value, nulls first.
    """
    spark = values.sparkSession
    same = ["dimension", "natural_value"]
    last = {}
    if registry is not None:
        # Only the batch's own values are looked for; while these are few, Spark sends them to the registry instead of shuffling it.
        values = stored(values, "arrived-values")
        values = values.join(registry.join(values, same, "left_semi"), same, "left_anti")
        last = {r["dimension"]: r["n"] for r in registry.groupBy("dimension").agg(F.max("surrogate_key").alias("n")).collect()}
    parts = [F.get("natural_value", F.lit(i)).alias(f"part_{i}") for i in range(max(map(len, DIMENSIONS.values())))]
    order = ["dimension", "arrived_at", "first_file", *[f"part_{i}" for i in range(len(parts))]]
    numbered = stored(ordinal_keys(values.select("*", *parts), order, "nth"), "new-keys")
    starts = {r["dimension"]: r["n"] for r in numbered.groupBy("dimension").agg(F.min("nth").alias("n")).collect()}
    shift = spark.createDataFrame([(d, last.get(d, 0) - n + 1) for d, n in starts.items()], "dimension string, shift long")
    keyed = numbered.join(F.broadcast(shift), "dimension")  # a row per dimension
    return keyed.select("dimension", (F.col("nth") + F.col("shift")).alias("surrogate_key"), "natural_value", "first_file")


def keys_batch(store: BatchStore):
    """The ``foreachBatch`` function that adds a batch's new values to the registry."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        as_of = store.committed()
        if batch_id <= as_of:
            return
        with temporary_tables(batch.sparkSession):
            store.append(REGISTRY, assign_keys(first_arrivals(standardize(batch)), store.read_appended(REGISTRY, as_of)), batch_id)
            store.commit(batch_id)

    return handle


def stable_dimension_keys(
    spark: SparkSession,
    landing_root: str,
    state_root: str,
    checkpoint: str,
    *,
    pattern: str = LANDING_PATTERN,
    max_files_per_trigger: int | None = None,
    relative_paths: bool = False,
) -> DataFrame:
    """Take newly landed files, give their new dimension values keys, and return all keys so far.

    Files are taken by their time of arrival, to the millisecond. Ones that arrived
    at the same time are ordered by path within a micro-batch, so keep them in one
    by leaving ``max_files_per_trigger`` unset where that happens.
    """
    store = BatchStore(spark, state_root)
    stream = raw_stream(spark, landing_root, pattern, max_files_per_trigger=max_files_per_trigger,
                        relative_paths=relative_paths, with_arrival=True)
    run_available(
        spark, stream.writeStream.foreachBatch(keys_batch(store)).option("checkpointLocation", checkpoint)
    )
    keys = store.read_appended(REGISTRY, store.committed())
    return keys if keys is not None else spark.createDataFrame([], KEYS_SCHEMA)
