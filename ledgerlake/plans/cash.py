"""Each branch's cash after every transaction, carried on from its last count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import MONEY_SUM
from ledgerlake.operators.shifts import id_order
from ledgerlake.plans import stages
from ledgerlake.sources.storage import stored

# Ids, and money units of rows without an id, that one task orders together.
ID_WIDTH, MONEY_WIDTH = 1 << 16, 1000


def _cut(amount: str, width: int):
    return F.floor(F.col(amount) / width).cast("long")


def running_cash(ledger: DataFrame, *, id_width: int = ID_WIDTH, money_width: int = MONEY_WIDTH) -> DataFrame:
    """Every ledger row of a shift with its cash movement and the cash then on hand.

    A shift's rows stand in order of id, cash count and movement, nulls first. A
    count holds after its transaction, but before it on the shift's first row.
    Rows are ordered in runs of neighbouring ids; a small table with a row per run
    carries the last count and the sums on to the next ones, so a busy shift spreads
    over many tasks.
    """
    move = (
        F.when(F.col("transaction_type") == "send", F.coalesce("amount", F.lit(0)))
        .when(F.col("transaction_type") == "receive", -F.coalesce("amount", F.lit(0)))
        .otherwise(0)
    ) + F.when(F.col("is_cashout_row"), F.coalesce("total_balance_after_transaction", F.lit(0))).otherwise(0)
    rows = ledger.where("branch_name IS NOT NULL AND date IS NOT NULL").select(
        "branch_name", "date", "transaction_id", "cash_balance", move.cast(MONEY_SUM).alias("cash_move"))
    no_id, no_count = F.col("transaction_id").isNull(), F.col("cash_balance").isNull()
    least = F.lit(-(1 << 62))
    rows = stored(rows.withColumns({
        "_ids": F.floor(id_order() / id_width).cast("long"),
        # Rows without an id come first, those without a count before the others.
        "_counts": F.when(no_id & ~no_count, _cut("cash_balance", money_width)).when(no_id, least).otherwise(0),
        "_moves": F.when(no_id & no_count, _cut("cash_move", money_width)).otherwise(0),
    }), "cash-moves")

    shift, run = ["branch_name", "date"], ["_ids", "_counts", "_moves"]
    order = [F.col(c).asc_nulls_first() for c in ("transaction_id", "cash_balance", "cash_move")]
    within = Window.partitionBy(*shift, *run).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns({"_nth": F.count(F.lit(1)).over(within), "_sum": F.sum("cash_move").over(within).cast(MONEY_SUM)})
    counted = F.when(~no_count, F.struct("_nth", "_sum", "cash_balance", "cash_move"))
    placed = stored(placed.withColumn("_own", F.last(counted, ignorenulls=True).over(within)), "cash-in-runs")

    ends = placed.groupBy(*shift, *run).agg(
        F.max("_nth").alias("_rows"), F.sum("cash_move").cast(MONEY_SUM).alias("_moved"), F.max("_own").alias("_end"))
    before = Window.partitionBy(*shift).orderBy(*run).rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumns({
        "_rows_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
        "_moved_before": F.coalesce(F.sum("_moved").over(before), F.lit(0)).cast(MONEY_SUM),
    })

    def whole(count: str):
        """A count with its place and the cash moved so far in the whole shift."""
        place = F.col("_rows_before") + F.col(f"{count}._nth")
        # On the first row the count comes before the movement.
        moved = F.col("_moved_before") + F.col(f"{count}._sum") - F.when(place == 1, F.col(f"{count}.cash_move")).otherwise(0)
        return F.when(F.col(count).isNotNull(), F.struct(
            place.alias("place"), moved.cast(MONEY_SUM).alias("moved"), F.col(f"{count}.cash_balance").alias("cash")))

    starts = starts.withColumn("_all", whole("_end")).withColumn("_carried", F.last("_all", ignorenulls=True).over(before))
    out = placed.join(starts.select(*shift, *run, "_rows_before", "_moved_before", "_carried"), [*shift, *run])
    out = out.withColumn("_count", F.coalesce(whole("_own"), "_carried"))
    return out.select(
        *shift, "transaction_id", "cash_move", F.col("_count.cash").alias("last_count"),
        (F.col("_rows_before") + F.col("_nth") - F.col("_count.place")).cast("int").alias("rows_since"),
        (F.col("_count.cash") + F.col("_moved_before") + F.col("_sum") - F.col("_count.moved")).cast(MONEY_SUM).alias("cash_on_hand"),
    )


def cash_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's cash after every transaction, from the last known count and the cash moved since."""
    return running_cash(stages.reconstructed(spark, tables_dir))


CASH_ON_HAND_SQL = """
, moves AS (
    SELECT branch_name, date, transaction_id, cash_balance,
        CAST(CASE transaction_type WHEN 'send' THEN coalesce(amount, 0) WHEN 'receive' THEN -coalesce(amount, 0) ELSE 0 END
            + CASE WHEN is_cashout_row THEN coalesce(total_balance_after_transaction, 0) ELSE 0 END AS DECIMAL(28,2)) AS cash_move
    FROM ledger WHERE branch_name IS NOT NULL AND date IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER w AS nth, sum(cash_move) OVER (w ROWS UNBOUNDED PRECEDING) AS moved
    FROM moves WINDOW w AS (PARTITION BY branch_name, date ORDER BY transaction_id NULLS FIRST, cash_balance NULLS FIRST, cash_move NULLS FIRST)
),
counted AS (
    SELECT *, max(CASE WHEN cash_balance IS NOT NULL THEN nth END) OVER (PARTITION BY branch_name, date ORDER BY nth) AS at FROM placed
)
SELECT r.branch_name, r.date, r.transaction_id, r.cash_move, c.cash_balance AS last_count, r.nth - c.nth AS rows_since,
    c.cash_balance + r.moved - c.moved + CASE WHEN c.nth = 1 THEN c.cash_move ELSE 0 END AS cash_on_hand
FROM counted r LEFT JOIN placed c ON c.branch_name = r.branch_name AND c.date = r.date AND c.nth = r.at"""
