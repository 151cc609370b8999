"""Which reported days a late file changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.arrivals import RUN_ROWS, earnings_by_arrival, ledger_versions
from ledgerlake.operators.keys import ordinal_keys
from ledgerlake.plans import stages
from ledgerlake.sources.storage import stored
from ledgerlake.sources.tables import landing_files


def restated_shifts_by_file(
    spark: SparkSession, tables_dir: str, channels=("reentry", "manual"), *, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Per late-keyed file, the shifts whose profit or verdict changed when it landed, before and after.

    A shift that the file created has no values before. One pass answers for all
    files; lines of files missing from the listing take no part.
    """
    listing = landing_files(spark, tables_dir).select("path", "arrived_at", "channel")
    files = stored(ordinal_keys(listing, ["arrived_at", "path"], "arrival"), "arrival-order")
    rows = stages.standardised(spark, tables_dir).join(files.select(F.col("path").alias("source_file"), "arrival"), "source_file")
    shifts = earnings_by_arrival(ledger_versions(rows, run_rows=run_rows))
    changed = shifts.where(
        F.col("balanced_before").isNull()
        | (F.col("balanced_before") != F.col("balanced_after"))
        | ~F.col("profit_before").eqNullSafe(F.col("profit_after"))
    )
    late = files.where(F.col("channel").isin(*channels))
    return changed.join(late, changed["at"] == late["arrival"]).select(
        F.col("path").alias("source_file"), "arrived_at", "branch_name", "date",
        "profit_before", "profit_after", "balanced_before", "balanced_after",
    )
