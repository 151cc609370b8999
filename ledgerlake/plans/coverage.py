"""Daily positions and gaps on the calendar, and customers recognised across spellings.

Each report first reduces the ledger to one row per wallet-day, branch-day or
written customer. Windows only run over those, so no key's raw rows meet in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import CUSTOMER_PHONE_PATTERN, FIRST_DAY, LAST_DAY, MONEY, VIP_THRESHOLD
from ledgerlake.plans import stages
from ledgerlake.sources.tables import branch_directory


def _in_calendar(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("date").between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")))


def wallet_float_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's closing balance on every calendar day, carried over days without transactions.

    A wallet's days run from its first known balance to the ledger's last day. A
    row that emptied the wallet into cash closes at 0. Rows without a wallet
    number, or with a date outside the calendar, are left out. The branch is the
    one that most of the wallet's rows name.
    """
    named = _in_calendar(stages.standardised(spark, tables_dir)).where("myphone IS NOT NULL")
    last_day = named.agg(F.max("date")).scalar()
    branches = (
        named.where("branch_name IS NOT NULL").groupBy("myphone", "branch_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("myphone").agg(F.min(F.struct(-F.col("n"), "branch_name"))["branch_name"].alias("branch_name"))
    )
    end = F.when(F.col("is_cashout_row"), F.lit(0).cast(MONEY)).otherwise(F.col("total_balance_after_transaction"))
    closings = (
        _in_calendar(stages.reconstructed(spark, tables_dir)).where("myphone IS NOT NULL")
        .select("myphone", F.col("date").alias("moved_on"), "ranked", end.alias("end")).where("end IS NOT NULL")
        .groupBy("myphone", "moved_on").agg(F.max_by("end", "ranked").alias("closing_balance"))
    )
    following = F.lead("moved_on").over(Window.partitionBy("myphone").orderBy("moved_on"))
    spans = closings.withColumn("until", F.coalesce(F.date_sub(following, 1), last_day))
    days = spans.join(branches, "myphone", "left").withColumn("date", F.explode(F.sequence("moved_on", "until")))
    return days.select(
        "myphone", "date", "branch_name", "closing_balance", F.datediff("date", "moved_on").alias("idle_days")
    )


def missing_ledger_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, the runs of calendar days without any ledger row, from its opening to the ledger's last day.

    Ledger rows belong to a branch if the names agree but for case and outer spaces.
    """

    def plain(name: str) -> Column:
        return F.lower(F.trim(name))

    rows = _in_calendar(stages.standardised(spark, tables_dir))
    branches = branch_directory(spark, tables_dir).select(
        F.col("branch_name").alias("branch"),
        F.greatest("opened_on", F.lit(FIRST_DAY).cast("date")).alias("opened"),
        rows.agg(F.max("date")).scalar().alias("closed"),
    ).where("opened <= closed")
    written = rows.select(plain("branch_name").alias("written"), "date").distinct()
    present = written.join(branches, (F.col("written") == plain("branch")) & F.col("date").between(F.col("opened"), F.col("closed")))
    # The days just outside a branch's period bound its first and last run.
    outside = branches.select("branch", F.explode(F.array(F.date_sub("opened", 1), F.date_add("closed", 1))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("branch").orderBy("date"))
    runs = present.select("branch", "date").unionAll(outside).distinct().withColumn("days", F.datediff(following, "date") - 1)
    return runs.where("days > 0").select(
        F.col("branch").alias("branch_name"),
        F.date_add("date", 1).alias("first_day"),
        F.expr("date_add(date, days)").alias("last_day"),
        "days",
    )


def customer_identity_map(spark: SparkSession, tables_dir: str, vip_threshold: int = VIP_THRESHOLD) -> DataFrame:
    """Every written customer (phone, name and branch) with the person behind it and that person's segment.

    Customers are one person if they share a valid phone and their names agree
    but for case and outer spaces. Without a valid phone or a name, a written
    customer is a person of its own.
    """
    written = ["customer_phone_number", "customer_name", "branch_name"]
    customers = stages.standardised(spark, tables_dir).groupBy(*written).agg(F.count(F.lit(1)).alias("row_count"))
    known = F.coalesce(F.col("customer_phone_number").rlike(CUSTOMER_PHONE_PATTERN) & F.col("customer_name").isNotNull(), F.lit(False))
    person = ["customer_phone_number", "_name", "_alone"]
    keyed = customers.withColumns(
        {"_name": F.lower(F.trim("customer_name")), "_alone": F.when(~known, F.struct("customer_name", "branch_name"))}
    )
    of_person = Window.partitionBy(*person)
    spelled = F.sum("row_count").over(Window.partitionBy(*person, "customer_name"))
    people = keyed.withColumn("_spelled", spelled).withColumns({
        "person_name": F.min(F.struct(-F.col("_spelled"), "customer_name")).over(of_person)["customer_name"],
        "person_rows": F.sum("row_count").over(of_person),
    })

    def segment(rows: str) -> Column:
        return F.when(F.col(rows) >= vip_threshold, "VIP").otherwise("Normal")

    return people.select(
        *written, "row_count", segment("row_count").alias("customer_segment"),
        "person_name", "person_rows", segment("person_rows").alias("person_segment"),
    )
