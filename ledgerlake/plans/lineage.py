"""File- and identity-level audits: what landed, what was ingested, and where dirt comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import LEDGER_COLUMNS
from ledgerlake.functions.dates import business_date, file_date_from_path
from ledgerlake.functions.phones import phone_format
from ledgerlake.plans import stages
from ledgerlake.sources.landed import path_after_root
from ledgerlake.sources.tables import branch_directory, landing_files


def file_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, file date, the range of business dates in it, misdated rows."""
    std = stages.standardised(spark, tables_dir)
    misdated = F.col("date").isNotNull() & F.col("file_date").isNotNull() & (F.col("date") != F.col("file_date"))
    return std.groupBy("source_file").agg(
        F.max("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(misdated).alias("misdated"),
        F.count_distinct("branch_name").alias("branches"),
    )


def _folder(path):
    return F.regexp_extract(path, r"ledgers/([^/]+)/", 1)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch folder, channel and arrival month: files, bytes, and how late they landed."""
    files = landing_files(spark, tables_dir)
    lag = F.datediff(F.to_date("arrived_at"), F.col("file_date"))
    rows = files.select(
        _folder(F.col("path")).alias("folder"),
        "channel",
        F.trunc(F.to_date("arrived_at"), "month").alias("arrival_month"),
        "size_bytes",
        file_date_from_path(F.col("path")).alias("file_date"),
        "arrived_at",
    ).withColumn("lag_days", lag)
    return rows.groupBy("folder", "channel", "arrival_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if(F.col("file_date").isNull()).alias("undated"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.count_if(F.col("lag_days") > 30).alias("over_30_days"),
    )


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more landed lines: copies, files, wallets, and whether the copies agree.

    Ids are counted first with a plain hash aggregation of the id column
    alone; the distinct counts then run only on the rows of repeated ids.
    """
    raw = stages.raw_transactions(spark, tables_dir).where(F.col("transaction_id").isNotNull())
    repeated = (
        raw.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
    rows = raw.join(repeated, "transaction_id", "inner")
    return rows.groupBy("transaction_id").agg(
        F.first("copies").alias("copies"),
        F.count_distinct("source_file").alias("files"),
        (F.count_distinct(F.struct(*LEDGER_COLUMNS)) == 1).alias("identical"),
        F.count_distinct("myphone").alias("wallets"),
    )


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file with undated rows: empty and unparseable time cells, and one sample text."""
    raw = stages.raw_transactions(spark, tables_dir).withColumn("_date", business_date(F.col("timestamp")))
    unparsed = F.col("timestamp").isNotNull() & F.col("_date").isNull()
    out = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("timestamp").isNull()).alias("empty"),
        F.count_if(unparsed).alias("unparsed"),
        F.min(F.when(unparsed, F.col("timestamp"))).alias("sample"),
        F.count_if(F.col("_date").isNull()).alias("_undated"),
    )
    return out.where(F.col("_undated") > 0).drop("_undated")


def phone_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and year: raw customer phones counted by the first format they fit."""
    raw = stages.raw_transactions(spark, tables_dir)
    rows = raw.select(
        "branch_name",
        F.year(business_date(F.col("timestamp"))).alias("year"),
        phone_format(F.col("customer_phone_number")).alias("_fmt"),
    )
    formats = ["national", "plus20", "twenty", "ten", "empty", "other"]
    return rows.groupBy("branch_name", "year").agg(
        *[F.count_if(F.col("_fmt") == f).alias(f) for f in formats]
    )


def shared_customer_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised phones used under two or more customer names, with the most used name."""
    std = stages.standardised(spark, tables_dir).where(
        F.col("customer_phone_number").isNotNull() & F.col("customer_name").isNotNull()
    )
    per = std.groupBy("customer_phone_number", "customer_name", "branch_name").agg(F.count(F.lit(1)).alias("_n"))
    per_name = per.groupBy("customer_phone_number", "customer_name").agg(F.sum("_n").alias("_n"))
    names = per_name.groupBy("customer_phone_number").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("_n").cast("long").alias("row_count"),
        F.min_by("customer_name", F.struct(-F.col("_n"), F.col("customer_name"))).alias("top_name"),
    )
    branches = per.groupBy(F.col("customer_phone_number").alias("_p")).agg(
        F.count_distinct("branch_name").alias("branches")
    )
    out = names.where(F.col("names") >= 2)
    out = out.join(branches, out["customer_phone_number"] == branches["_p"], "left")
    return out.select("customer_phone_number", "names", "row_count", "branches", "top_name")


def branch_name_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch names as written in the ledger against the directory, with suggested matches."""
    raw = stages.raw_transactions(spark, tables_dir)
    written = raw.groupBy(F.col("branch_name").alias("written_name")).agg(F.count(F.lit(1)).alias("row_count"))
    directory = branch_directory(spark, tables_dir).select("branch_name")
    exact = directory.select(F.col("branch_name").alias("_exact"))
    folded = directory.select(F.col("branch_name").alias("_folded"), F.lower(F.trim("branch_name")).alias("_key"))
    out = written.join(exact, written["written_name"] == exact["_exact"], "left")
    out = out.join(folded, F.lower(F.trim(out["written_name"])) == folded["_key"], "left")
    ledger_rows = out.select(
        "written_name",
        F.col("_exact").alias("directory_name"),
        F.coalesce(F.col("_exact"), F.col("_folded")).alias("suggested"),
        F.col("row_count").cast("long"),
    )
    names_written = written.where(F.col("written_name").isNotNull()).select(F.col("written_name").alias("_w"))
    never = directory.join(names_written, directory["branch_name"] == names_written["_w"], "left_anti")
    directory_rows = never.select(
        F.lit(None).cast("string").alias("written_name"),
        F.col("branch_name").alias("directory_name"),
        F.col("branch_name").alias("suggested"),
        F.lit(0).cast("long").alias("row_count"),
    )
    return ledger_rows.unionByName(directory_rows)


def ingest_completeness(spark: SparkSession, tables_dir: str, storage_root: str | None = None) -> DataFrame:
    """Per listed landing file (and any unlisted file in the raw table): listed, rows held, status."""
    raw = stages.raw_transactions(spark, tables_dir)
    path = F.col("source_file")
    if storage_root:
        path = path_after_root("source_file", storage_root)
    held = raw.groupBy(path.alias("_src")).agg(F.count(F.lit(1)).alias("_rows"))
    listing = landing_files(spark, tables_dir).select("path", "size_bytes", "arrived_at")
    out = listing.join(held, listing["path"] == held["_src"], "full_outer")
    listed = F.col("path").isNotNull()
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return out.select(
        F.coalesce(F.col("path"), F.col("_src")).alias("path"),
        listed.alias("listed"),
        rows.alias("row_count"),
        "size_bytes",
        "arrived_at",
        F.when(~listed, F.lit("unlisted")).when(rows == 0, F.lit("missing")).otherwise(F.lit("ok")).alias("status"),
    )


def late_file_impact(spark: SparkSession, tables_dir: str, channels=("reentry", "manual")) -> DataFrame:
    """Per late-keyed file: shifts, wallets and ledger positions its rows touch.

    ``later_rows`` counts rows outside the file, in a wallet the file touches,
    ranked after the file's first row in that wallet. Ranks are 1..n per
    wallet, so that is the wallet's row count minus the file's first rank
    minus the file's other rows in the wallet; no range join is needed.
    """
    ledger = stages.materialize(stages.reconstructed(spark, tables_dir))
    listing = landing_files(spark, tables_dir).where(F.col("channel").isin(*channels)).select("path", "arrived_at")
    rows = ledger.join(listing, ledger["source_file"] == listing["path"], "inner")
    per_wallet = rows.groupBy("source_file", "myphone").agg(
        F.min("ranked").alias("_first_rank"), F.count(F.lit(1)).alias("_in_file")
    )
    sizes = ledger.groupBy(F.col("myphone").alias("_w")).agg(F.count(F.lit(1)).alias("_wallet_rows"))
    per_wallet = per_wallet.join(sizes, per_wallet["myphone"].eqNullSafe(sizes["_w"]), "left")
    later = per_wallet.groupBy(F.col("source_file").alias("_f")).agg(
        F.sum(F.col("_wallet_rows") - F.col("_first_rank") - (F.col("_in_file") - 1)).cast("long").alias("later_rows")
    )
    shift = F.when(
        F.col("branch_name").isNotNull() & F.col("date").isNotNull(), F.struct("branch_name", "date")
    )
    summary = rows.groupBy("source_file").agg(
        F.first("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(shift).alias("shifts"),
        F.count_distinct("myphone").alias("wallets"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.min("ranked").alias("min_ranked"),
    )
    out = summary.join(later, summary["source_file"] == later["_f"], "left")
    return out.select(
        "source_file", "arrived_at", "row_count", "shifts", "wallets", "min_date", "max_date", "min_ranked",
        F.coalesce("later_rows", F.lit(0)).alias("later_rows"),
    )
