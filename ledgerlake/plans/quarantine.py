"""Publishing in spite of bad batches: rows and shifts that break a fail rule are set aside with the reasons.

A gate that stops the run keeps a bad file out, but also every good row of that
day. Here the good rows are published, and what was set aside can be traced to
its file and typed in again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import (
    LEDGER_COLUMNS,
    MONEY,
    R1_STANDARDISED,
    R2_RECONSTRUCTED,
    R8_FACT_TRANSACTIONS,
    R9_FACT_DAILY,
    R10_SHIFT_BALANCED,
    RAW_COLUMNS,
    RECONSTRUCTED_COLUMNS,
)
from ledgerlake.operators.cleaning import standardize
from ledgerlake.operators.facts import FACT_DAILY_COLUMNS, fact_branch_daily
from ledgerlake.operators.ledger import reconstruct
from ledgerlake.operators.quality import expect_or_drop, passes
from ledgerlake.plans import stages
from ledgerlake.plans.gold import gold_tables
from ledgerlake.sources.storage import new_folder, stored, temporary_tables
from ledgerlake.sources.versions import name_in_sql, publish_version

REPEATED = "repeated_line"
HOLDS_BROKEN_ROWS = "holds_broken_rows"
_COUNTS = "table_name string, published_rows long, set_aside_rows long"


def broken_rules(rules: dict[str, str]) -> Column:
    """Names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(~passes(sql), name) for name, sql in rules.items()]))


def split_repeats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row of each group that is equal in all file columns, from its first file, and the remaining ones.

    Only lines that share a hash are compared, so that all others are moved once at most.
    Equal lines of one file are counted before rows meet, so a line repeated many
    times does not fill a task.
    """
    keyed = raw.select(*RAW_COLUMNS, F.xxhash64(*LEDGER_COLUMNS).alias("_hash"))
    shared = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_sharing")).where("_sharing > 1")
    keyed = stored(keyed.join(shared, "_hash", "left"), "hashed-lines")
    lines = keyed.where("_sharing IS NOT NULL").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    nth = F.row_number().over(Window.partitionBy(*LEDGER_COLUMNS).orderBy("source_file"))
    lines = stored(lines.withColumn("_nth", nth), "distinct-lines")
    more = F.col("_copies") - (F.col("_nth") == 1).cast("int")
    rest = lines.withColumn("_more", more).where("_more > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_more"))))
    first = keyed.where("_sharing IS NULL").select(*RAW_COLUMNS).unionByName(lines.where("_nth = 1").select(*RAW_COLUMNS))
    return first, rest.select(*RAW_COLUMNS)


def repaired_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reconstructed ledger of the distinct lines, each row with the names of the rules it breaks, and the repeated lines."""
    first, repeats = split_repeats(raw)
    std = standardize(first).withColumn("reasons", broken_rules(R1_STANDARDISED))
    ledger = reconstruct(std, carry=("reasons",))
    ledger = ledger.withColumn("reasons", F.concat("reasons", broken_rules(R2_RECONSTRUCTED)))
    repeats = standardize(repeats).withColumns(
        {"ranked": F.lit(None).cast("int"), "total_before": F.lit(None).cast(MONEY), "reasons": F.array(F.lit(REPEATED))}
    )
    return stored(ledger, "judged-ledger"), repeats


def judged_shifts(ledger: DataFrame, branches: DataFrame, dates: DataFrame) -> DataFrame:
    """The daily branch fact over all repaired rows, by branch name and date, with the reasons against each shift."""
    bad = ledger.where(F.size("reasons") > 0).select(F.col("branch_name").alias("_b"), F.col("date").alias("_d")).distinct()
    shifts = fact_branch_daily(ledger, branches, dates, keep=["branch_name", "date"])
    shifts = shifts.join(bad, (F.col("branch_name") == F.col("_b")) & (F.col("date") == F.col("_d")), "left")
    own = broken_rules(R9_FACT_DAILY | R10_SHIFT_BALANCED)
    return shifts.withColumn("reasons", F.when(F.col("_b").isNotNull(), F.concat(own, F.array(F.lit(HOLDS_BROKEN_ROWS)))).otherwise(own)).drop("_b", "_d")


def publish_good_rows(raw: DataFrame, output: str) -> DataFrame:
    """Publish the ledger, five dimensions and two facts from the rows that keep all rules.

    Of equal lines one stays. The others are repaired together, then each row that
    breaks a rule of R1 or R2 is set aside, with its neighbours left as repaired.
    Dimensions and the transaction fact come from the ledger that remains; a shift
    is set aside if it breaks R9 or R10 or holds a row that was. What is set aside
    is published too, as ``ledger_quarantine`` and ``shift_quarantine``, with the
    reasons. All tables can be read in SQL by layer and name, such as
    ``gold.dim_branch``. Returns, per table, rows published and rows set aside or
    dropped by its gate.
    """
    spark = raw.sparkSession
    counts = []

    def publish(layer: str, table: str, df: DataFrame) -> DataFrame:
        written = publish_version(df, output, table)
        name_in_sql(spark, output, layer, table)
        return written

    with temporary_tables(spark):
        judged, repeats = repaired_rows(raw)
        kept = F.size("reasons") == 0
        ledger = publish("silver", "transactions_statefull", judged.where(kept).select(*RECONSTRUCTED_COLUMNS))
        aside = [*RECONSTRUCTED_COLUMNS, "reasons"]
        held = publish("silver", "ledger_quarantine", judged.where(~kept).select(*aside).unionByName(repeats.select(*aside)))
        counts.append(("transactions_statefull", ledger.count(), held.count()))

        gold = gold_tables(ledger)
        published = {}
        for table, before, after in [
            ("dim_branch", "branch_pre", "branch"), ("dim_transaction_type", "type_pre", "type"), ("dim_date", "date_pre", "date"),
            ("dim_wallet", "wallet_pre", "wallet"), ("dim_customer", "customer_pre", "customer"),
        ]:
            made = getattr(gold, before).count()
            published[table] = publish("gold", table, getattr(gold, after))
            counts.append((table, published[table].count(), made - published[table].count()))
        made = Observation()  # counted while the fact is written, which needs its joins only once
        fact = gold.fact_transactions_pre().observe(made, F.count(F.lit(1)).alias("rows"))
        published_rows = publish("gold", "fact_transactions", expect_or_drop(fact, R8_FACT_TRANSACTIONS)).count()
        counts.append(("fact_transactions", published_rows, made.get["rows"] - published_rows))

        shifts = stored(judged_shifts(judged, published["dim_branch"], published["dim_date"]), "judged-shifts")
        daily = publish("gold", "fact_branch_daily_profit", shifts.where(kept).select(*FACT_DAILY_COLUMNS))
        held = publish("gold", "shift_quarantine", shifts.where(~kept))
        counts.append(("fact_branch_daily_profit", daily.count(), held.count()))
    return spark.createDataFrame(counts, _COUNTS)


def quarantine_refresh(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish all good rows of the landed lines; see :func:`publish_good_rows`.

    Without ``output`` the tables go to a new folder in the folder that executors share.
    """
    return publish_good_rows(stages.raw_transactions(spark, tables_dir), output or new_folder(spark, "published"))
