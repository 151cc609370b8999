"""What was reported when: the daily earnings at each year's close, and customers' segments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import MONEY_SUM, VIP_THRESHOLD
from ledgerlake.operators.ledger import reconstruct
from ledgerlake.operators.shifts import branch_day_earnings
from ledgerlake.plans import stages
from ledgerlake.sources.storage import new_folder, stored, temporary_tables
from ledgerlake.sources.tables import landing_files
from ledgerlake.sources.versions import KEEP, history, publish_version

EARNINGS = "branch_day_earnings"


def without_unused_text(rows: DataFrame) -> DataFrame:
    """Standardised rows with customers and files only where the ledger's order may need them.

    They decide the order of a wallet's rows that have the same id or none, and no
    balance or fee. Left out elsewhere, they are not moved each time a ledger is rebuilt.
    """
    rows = rows.withColumn("_place", F.xxhash64("myphone", "transaction_id"))
    tied = rows.groupBy("_place").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    needed = F.col("_rows").isNotNull() | F.col("transaction_id").isNull()
    text = {c: F.when(needed, F.col(c)) for c in ("customer_phone_number", "customer_name", "source_file")}
    return rows.join(tied, "_place", "left").withColumns(text).drop("_place", "_rows")


def earnings_version_history(spark: SparkSession, tables_dir: str, output: str | None = None, *, keep: int = KEEP) -> DataFrame:
    """Publish the daily earnings as known at the end of each year of arrivals, and list all versions.

    Each version covers the files that had arrived by then; the last ``keep`` stay
    readable through :func:`ledgerlake.sources.versions.read_version`. Without
    ``output`` they go to a new folder in the folder that executors share.
    """
    output = output or new_folder(spark, "earnings")
    arrivals = landing_files(spark, tables_dir).select(F.col("path").alias("source_file"), F.year("arrived_at").alias("arrival_year"))
    with temporary_tables(spark):
        rows = stored(without_unused_text(stages.standardised(spark, tables_dir).join(arrivals, "source_file")), "arrived-rows")
        for year, in arrivals.select("arrival_year").distinct().orderBy("arrival_year").collect():
            arrived = F.col("arrival_year") <= year
            facts = {"arrival_year": str(year), "files": str(arrivals.where(arrived).count())}
            about = lambda df, facts=facts: facts | {"profit": str(df.agg(F.coalesce(F.sum("profit"), F.lit(0))).first()[0])}
            publish_version(branch_day_earnings(reconstruct(rows.where(arrived))), output, EARNINGS, keep=keep, about=about)
    versions = history(spark, output).where(F.col("table_name") == EARNINGS)
    last = F.max("version").over(Window.partitionBy("table_name"))
    return versions.select(
        "version", F.col("about.arrival_year").cast("int").alias("arrival_year"), F.col("about.files").cast("long").alias("files"),
        F.col("row_count").alias("shifts"), F.col("about.profit").cast(MONEY_SUM).alias("profit"), (F.col("version") > last - keep).alias("readable"),
    )


def segment_periods(ledger: DataFrame, vip_threshold: int = VIP_THRESHOLD) -> DataFrame:
    """Each customer's segments with the days they held: Normal until the day its rows reach the threshold, VIP from then on.

    Rows are counted per customer and day first, so that only days meet in a window.
    """
    customer = ["customer_phone_number", "customer_name", "branch_name"]
    days = ledger.where("date IS NOT NULL").groupBy(*customer, "date").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*customer).orderBy("date"))
    days = days.withColumn("customer_segment", F.when(so_far >= vip_threshold, "VIP").otherwise("Normal"))
    periods = days.groupBy(*customer, "customer_segment").agg(F.min("date").alias("valid_from"), F.sum("n").alias("row_count"))
    following = F.lead("valid_from").over(Window.partitionBy(*customer).orderBy("valid_from"))
    return periods.select(*customer, "customer_segment", "valid_from", F.date_sub(following, 1).alias("valid_to"), "row_count")


def customer_segment_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish every customer's segments with the periods in which they were valid."""
    periods = segment_periods(stages.reconstructed(spark, tables_dir))
    return publish_version(periods, output or new_folder(spark, "customers"), "customer_segment_history")
