"""The raw ledger table: landed files read with the fixed schema, plus lineage.

Two sources give the same rows. ``raw_from_landed_files`` scans the CSV files
themselves. ``raw_from_landed_lines`` reads a table that already holds each
data line of each file as text cells, named by ``source_file`` and
``line_no``; it parses the cells exactly as the CSV reader would.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import LANDING_PATTERN, LEDGER_COLUMNS, LEDGER_SCHEMA, MONEY, RAW_COLUMNS
from ledgerlake.functions.cells import parse_boolean_cell, parse_decimal_cell, parse_int_cell
from ledgerlake.functions.dates import file_date_from_path


def _load_time(load_time) -> Column:
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def add_lineage(df: DataFrame, source_file: Column, load_time=None, extra: tuple = ()) -> DataFrame:
    """Append ``source_file``, its ``file_date`` and parts, and one load time per run.

    ``file_date`` is the ``yyyy-MM-dd`` before the name's final ``.csv`` and is
    NULL for undated or impossible names, so such rows are still kept.
    ``load_time`` fixes the ingestion stamp for repeatable runs; by default it
    is the query's start time, equal on every row. ``extra`` columns of
    ``df`` are kept after the lineage columns.
    """
    out = df.withColumn("source_file", source_file)
    out = out.withColumn("file_date", file_date_from_path(F.col("source_file")))
    return out.select(
        *LEDGER_COLUMNS,
        "source_file",
        "file_date",
        F.year("file_date").alias("year"),
        F.month("file_date").alias("month"),
        F.dayofmonth("file_date").alias("day"),
        _load_time(load_time).alias("ingestion_timestamp"),
        *extra,
    )


def path_after_root(path_sql: str, root: str) -> Column:
    """The part of a file path after ``root/``; the whole path if the root is absent."""
    marker = root.rstrip("/") + "/"
    lit = _sql_string(marker)
    return F.expr(
        f"CASE WHEN instr({path_sql}, {lit}) > 0 "
        f"THEN substring({path_sql}, instr({path_sql}, {lit}) + {len(marker)}) ELSE {path_sql} END"
    )


def path_below(spark: SparkSession, root: str) -> Column:
    """The scanned file's path below ``root``, however the root is spelled.

    Spark reports files by their full address; scheme and host are left out of
    the comparison. A file outside the root raises an error, since it would
    otherwise be lost without a trace.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    found = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    below = F.raise_error(F.concat(F.lit("landed file outside the landing root: "), found)).cast("string")
    for folder in {uri.getPath().rstrip("/") + "/", uri.getRawPath().rstrip("/") + "/"}:
        below = F.when(found.startswith(folder), F.substring(found, len(folder) + 1, 1 << 30)).otherwise(below)
    return below


def _glob_regex(pattern: str) -> tuple[str, str, str] | None:
    """Split a glob into its literal leading folders, its file-name part and a regex for the rest.

    Only ``*`` and ``?`` wildcards are translated (neither crosses a ``/``);
    other glob syntax returns None.
    """
    if any(ch in pattern for ch in "[]{}\\"):
        return None
    parts = pattern.strip("/").split("/")
    literal = []
    for part in parts:
        if "*" in part or "?" in part:
            break
        literal.append(part)
    if len(literal) == len(parts):
        return None
    regex = "/".join(
        "".join("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch) for ch in part) for part in parts
    )
    return "/".join(literal), parts[-1], "^" + regex + "$"


def raw_from_landed_files(
    spark: SparkSession,
    root: str,
    pattern: str = LANDING_PATTERN,
    *,
    mode: str = "PERMISSIVE",
    load_time=None,
    relative_paths: bool = False,
) -> DataFrame:
    """Scan every headered CSV under ``root`` matching ``pattern``.

    The schema is fixed and cells are matched by position; with the default
    permissive mode a cell that does not parse becomes NULL and the row is
    kept. ``relative_paths`` reports ``source_file`` relative to ``root``.

    Files are found by a recursive listing of the pattern's literal leading
    folder, which Spark runs in parallel when there are many folders, and
    kept when their path below ``root`` matches the whole pattern; expanding
    the glob itself would list every folder level on the driver, one by one.
    """
    reader = (
        spark.read.schema(LEDGER_SCHEMA)
        .option("header", True)
        .option("mode", mode)
        .option("enforceSchema", True)
    )
    base = root.rstrip("/")
    parsed = _glob_regex(pattern)
    if parsed is None:
        scan = reader.csv(f"{base}/{pattern}")
    else:
        folder, name, regex = parsed
        scan = (
            reader.option("recursiveFileLookup", True)
            .option("pathGlobFilter", name)
            .csv(f"{base}/{folder}" if folder else base)
        )
        scan = scan.where(path_below(spark, root).rlike(regex))
    if relative_paths:
        path = path_below(spark, root)
    else:
        path = F.col("_metadata.file_path")
    return add_lineage(scan, path, load_time)


def typed_cells(lines: DataFrame) -> DataFrame:
    """The twelve ledger cells of landed lines under the fixed schema, with ``source_file``."""
    return lines.select(
        parse_int_cell(F.col("transaction_id")).alias("transaction_id"),
        F.col("transaction_type"),
        parse_decimal_cell(F.col("amount"), MONEY).alias("amount"),
        F.col("customer_phone_number"),
        F.col("customer_name"),
        parse_decimal_cell(F.col("total_balance_after_transaction"), MONEY).alias(
            "total_balance_after_transaction"
        ),
        F.col("timestamp"),
        parse_decimal_cell(F.col("commission"), MONEY).alias("commission"),
        F.col("myphone"),
        F.col("branch_name"),
        parse_decimal_cell(F.col("cash_balance"), MONEY).alias("cash_balance"),
        parse_boolean_cell(F.col("is_cashout_row")).alias("is_cashout_row"),
        F.col("source_file"),
    )


def raw_from_landed_lines(lines: DataFrame, *, load_time=None, root_prefix: str | None = None) -> DataFrame:
    """The raw ledger table from a table of landed lines (one row per data line).

    ``root_prefix``, when given, is prepended to ``source_file`` so paths name
    the storage location the files were landed under.
    """
    cells = typed_cells(lines)
    path = F.col("source_file")
    if root_prefix:
        path = F.concat(F.lit(root_prefix.rstrip("/") + "/"), path)
    return add_lineage(cells, path, load_time).select(*RAW_COLUMNS)
