"""Exactly-once ingestion of landed files with Structured Streaming.

The file source lists new files only, oldest modification time first, and
records each taken file in the checkpoint; the Parquet sink commits each
batch's files together with that progress. A stopped and restarted query
therefore neither loses nor repeats a file. No watermark applies: a file
landing years after its ledger day is taken like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.config import LANDING_PATTERN, LEDGER_SCHEMA
from ledgerlake.sources.landed import add_lineage, path_below

# Files older than the newest seen file by more than this are still taken.
_MAX_FILE_AGE = "36500d"

# Settings for micro-batches of many small files. Ledger files are far smaller than Spark's
# default cost of opening one, by which the largest of a batch would all go to one task.
# Merging the log of taken files rewrites it whole, so it is done seldom.
_SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "65536",
    "spark.sql.streaming.fileSource.log.compactInterval": "500",
}


def raw_stream(
    spark: SparkSession,
    landing_root: str,
    pattern: str = LANDING_PATTERN,
    *,
    max_files_per_trigger: int | None = None,
    relative_paths: bool = False,
    with_arrival: bool = False,
) -> DataFrame:
    """The raw ledger as a stream of newly landed files.

    ``ingestion_timestamp`` is the time of the micro-batch that took the file.
    ``with_arrival`` adds ``arrived_at``, the file's modification time.

    The pattern's folders are expanded and then listed, with file names filtered by
    its last part; expanding the whole pattern would look up every file by itself.
    """
    folders, _, name = pattern.strip("/").rpartition("/")
    reader = (
        spark.readStream.schema(LEDGER_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("maxFileAge", _MAX_FILE_AGE)
        .option("pathGlobFilter", name)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    scan = reader.csv(f"{landing_root.rstrip('/')}/{folders}")
    path = path_below(spark, landing_root) if relative_paths else F.col("_metadata.file_path")
    if with_arrival:
        scan = scan.withColumn("arrived_at", F.col("_metadata.file_modification_time"))
        return add_lineage(scan, path, extra=("arrived_at",))
    return add_lineage(scan, path)


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a stream of landed files until it has taken every file there is, then stop.

    The session's settings are changed while it runs, and put back afterwards. A batch's
    files are looked up by one task for each core; Spark's default is one for each file.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    settings = _SMALL_FILES | {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ingest_files(
    spark: SparkSession,
    landing_root: str,
    raw_path: str,
    checkpoint: str,
    *,
    pattern: str = LANDING_PATTERN,
    max_files_per_trigger: int | None = None,
    relative_paths: bool = False,
) -> None:
    """Append every file landed since the last run to the raw table at ``raw_path``, then stop."""
    stream = raw_stream(spark, landing_root, pattern, max_files_per_trigger=max_files_per_trigger,
                        relative_paths=relative_paths)
    run_available(
        spark,
        stream.writeStream.format("parquet").option("path", raw_path).option("checkpointLocation", checkpoint),
    )
