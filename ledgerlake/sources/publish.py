"""Versioned publication of tables under an output location.

Each table lives in ``<output>/<table>/v=<run>/``. A version becomes the
published one only after its rows are written and its gate has passed, when a
row for it is appended to the manifest at ``<output>/_manifest``. Readers take
the newest published version from the manifest, so a failed gate, or a write
stopped half-way, leaves the previous version readable. Appending to the
manifest writes new files and never touches earlier ones.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("detail", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def _root(output: str) -> str:
    return output.rstrip("/")


def version_path(output: str, table: str, version: str) -> str:
    return f"{_root(output)}/{table}/v={version}"


def stage(df: DataFrame, output: str, table: str, version: str, partition_by=None) -> DataFrame:
    """Write the rows of a new version and return them read back from storage."""
    path = version_path(output, table, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def record(spark: SparkSession, output: str, table: str, version: str, status: str, row_count, detail: str = "") -> None:
    """Append one manifest row for a table version."""
    row = (table, version, status, None if row_count is None else int(row_count), detail,
           datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
    append_rows(spark, [row], f"{_root(output)}/_manifest")


def append_rows(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Add manifest rows in one file."""
    cells = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, MANIFEST_SCHEMA)]) for row in rows]
    spark.range(0, 1, 1, 1).select(F.inline(F.array(*cells))).write.mode("append").parquet(path)


def manifest(spark: SparkSession, output: str) -> DataFrame:
    """What has been recorded so far; empty before the first record, while any other read error is raised."""
    path = f"{_root(output)}/_manifest"
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def published_version(spark: SparkSession, output: str, table: str) -> str | None:
    """The newest published version of a table, or None."""
    rows = (
        manifest(spark, output)
        .where((F.col("table_name") == table) & (F.col("status") == "published"))
        .orderBy(F.col("recorded_at").desc(), F.col("version").desc())
        .limit(1)
        .collect()
    )
    return rows[0]["version"] if rows else None


def read_published(spark: SparkSession, output: str, table: str) -> DataFrame | None:
    version = published_version(spark, output, table)
    if version is None:
        return None
    return spark.read.parquet(version_path(output, table, version))


def register_published(spark: SparkSession, output: str) -> list[str]:
    """Make every published table a view of its own name, for SQL across them; returns the names."""
    done = manifest(spark, output).where(F.col("status") == "published").select("table_name").distinct()
    names = sorted(r["table_name"] for r in done.collect())
    for name in names:
        read_published(spark, output, name).createOrReplaceTempView(name)
    return names


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staged version whose gate failed)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
