"""Small mergeable summaries per branch and day that answer questions on any period.

A summary holds a row count and two sketches: one of the distinct customers, one of
the amounts. Sketches of several days or branches merge without counting anybody
twice, so the ledger is read once and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import FIRST_DAY, LAST_DAY, MONEY
from ledgerlake.plans import stages
from ledgerlake.sources.storage import new_folder
from ledgerlake.sources.versions import publish_version

# The base-2 logarithm of the customer sketch's size: a standard error of 0.8%.
CUSTOMER_SKETCH = 14
# Size of the amount sketch: ranks within about 0.4%.
AMOUNT_SKETCH = 800


def daily_summaries(ledger: DataFrame) -> DataFrame:
    """One row per branch and day: transactions, customers (sketch) and amounts in cents (sketch).

    Rows without a branch, customer phone or name, or amount, or dated outside the
    calendar, are left out.
    """
    rows = ledger.where("branch_name IS NOT NULL AND customer_phone_number IS NOT NULL AND customer_name IS NOT NULL AND amount IS NOT NULL")
    rows = rows.where(F.col("date").between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")))
    customer = F.concat(F.length("customer_phone_number").cast("string"), F.lit(":"), "customer_phone_number", "customer_name")
    return rows.groupBy("branch_name", "date").agg(
        F.count(F.lit(1)).alias("transactions"), F.hll_sketch_agg(customer, CUSTOMER_SKETCH).alias("customers"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("long"), AMOUNT_SKETCH).alias("amounts"),
    )


def summarise(summaries: DataFrame, *keys) -> DataFrame:
    """Merge summaries into one row per ``keys``: transactions, estimated customers, median and 90th percentile amount."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"), F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers_estimate"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"),
    )
    amount = lambda share: (F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)) / F.lit(100)).cast(MONEY)
    return merged.withColumns({"p50": amount(0.5), "p90": amount(0.9)}).drop("amounts")


def period_activity_summaries(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Customers and transaction sizes per quarter, year and over all, for each branch and all together.

    The daily summaries are published first and everything is answered from them;
    for another range of days, filter them and call :func:`summarise`.
    """
    daily = publish_version(daily_summaries(stages.reconstructed(spark, tables_dir)), output or new_folder(spark, "summaries"), "daily_activity")
    day = F.col("date")
    starts = {"quarter": F.trunc(day, "quarter"), "year": F.trunc(day, "year"), "all": F.lit(FIRST_DAY).cast("date")}
    ends = {"quarter": F.date_sub(F.add_months(starts["quarter"], 3), 1), "year": F.date_sub(F.add_months(starts["year"], 12), 1), "all": F.lit(LAST_DAY).cast("date")}
    periods = F.array(*[F.struct(F.lit(p).alias("period"), starts[p].alias("first_day"), ends[p].alias("last_day")) for p in starts])
    rows = daily.withColumn("of", F.explode(periods)).withColumn("branch_name", F.explode(F.array("branch_name", F.lit(None).cast("string"))))
    return summarise(rows.select("of.*", "branch_name", "transactions", "customers", "amounts"), "period", "first_day", "last_day", "branch_name")
