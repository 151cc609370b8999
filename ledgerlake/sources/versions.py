"""Published tables that keep a fixed number of past versions.

A table has one storage slot more than versions to keep. A new version goes to a
slot that holds none of those, so it never touches what readers may be reading,
and it counts as published only once its row is appended to the table's history.
What a stopped run has left in a slot is overwritten by the next one. So storage
does not grow with the number of runs.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.publish import remove_own

KEEP = 2
_HISTORY = "table_name string, version int, slot int, row_count long, about map<string,string>, published_at timestamp"
# Slots that this process has filled; only these are emptied as soon as they are superseded.
_FILLED: set[str] = set()


def history(spark: SparkSession, output: str) -> DataFrame:
    """One row per version ever published below ``output``; none before the first."""
    try:
        return spark.read.schema(_HISTORY).parquet(f"{output}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _HISTORY)


def _slot(output: str, table: str, slot: int) -> str:
    return f"{output}/{table}/slot={slot}"


def publish_version(df: DataFrame, output: str, table: str, *, keep: int = KEEP, about=None) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return it as read from storage.

    ``keep`` versions stay readable, this one included. ``about`` takes the
    written rows and returns facts on them to record with the version.
    """
    spark = df.sparkSession
    past = history(spark, output).where(F.col("table_name") == table).orderBy(F.desc("version")).limit(keep).collect()
    slot = min(set(range(keep + 1)) - {r["slot"] for r in past})
    path = _slot(output, table, slot)
    df.write.mode("overwrite").parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    row = (table, past[0]["version"] + 1 if past else 1, slot, written.count(), about(written) if about else {},
           datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
    spark.createDataFrame([row], _HISTORY).coalesce(1).write.mode("append").parquet(f"{output}/_versions")
    _FILLED.add(path)
    if len(past) == keep and (superseded := _slot(output, table, past[-1]["slot"])) in _FILLED:
        remove_own(spark, superseded)
        _FILLED.remove(superseded)
    return written


def read_version(spark: SparkSession, output: str, table: str, version: int | None = None, *, keep: int = KEEP) -> DataFrame:
    """A version of a table, the newest by default; an error if it was never published or is no longer kept."""
    kept = history(spark, output).where(F.col("table_name") == table).orderBy(F.desc("version")).limit(keep).collect()
    found = [r["slot"] for r in kept if version in (None, r["version"])]
    if not found:
        raise LookupError(f"{table} has no readable version{'' if version is None else f' {version}'}")
    return spark.read.parquet(_slot(output, table, found[0]))


def name_in_sql(spark: SparkSession, output: str, layer: str, table: str) -> None:
    """Make the newest version of a table readable in SQL as ``layer.table``."""
    slot = history(spark, output).where(F.col("table_name") == table).orderBy(F.desc("version")).first()["slot"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM parquet.`{_slot(output, table, slot)}`")
