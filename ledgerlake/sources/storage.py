"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.publish import remove_own

# Folders written inside the innermost open ``temporary_tables`` block.
_OPEN: list[list[str]] = []


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor and the driver can reach.

    A session running in one process may use a temporary folder instead; on a
    cluster ``spark.checkpoint.dir`` must be set.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None and sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder in the shared folder that nothing has used before."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: readers of the result never repeat the work, and a
    lost executor costs nothing, since the files outlive it.
    """
    path = new_folder(df.sparkSession, name)
    if _OPEN:
        _OPEN[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that :func:`stored` wrote inside it.

    For jobs that write their results inside the block: nothing may read those
    tables afterwards.
    """
    _OPEN.append([])
    try:
        yield
    finally:
        for path in _OPEN.pop():
            remove_own(spark, path)


def written_place() -> Column:
    """For rows read from Parquet files that Spark wrote: a number that ascends in the order they were written in.

    Readers take files in an order of their own; the names keep the writer's.
    """
    name = F.col("_metadata.file_name")
    part, file = (F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    return F.shiftleft(part, 40) + F.shiftleft(file, 32) + F.col("_metadata.row_index")
