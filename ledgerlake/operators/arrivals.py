"""How the reconstructed ledger changes as files arrive, for every arrival at once.

A file that lands late puts rows between others of a wallet's ledger, so the rows
behind them get new predecessors, and with these new openings and amounts.
Replaying the ledger for each file would cost a rebuild per file. Instead, every row
is listed once for each pair of predecessors it ever had, with the arrivals between
which it had them. An arriving row changes the predecessors of at most two others,
so that table has at most three versions per row, on average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.config import MONEY_SUM, OUTFLOW_TYPE, FeeSchedule, LedgerPolicy
from ledgerlake.operators.ledger import reconstruct, reprice, solve_rows
from ledgerlake.operators.shifts import id_order, shift_balanced
from ledgerlake.sources.storage import stored

# Ledger rows of one wallet that a task takes together.
RUN_ROWS = 1 << 18

_CLOSE = "total_balance_after_transaction"
_RUN = ["_wkey", "_wnull", "_run"]
_SHIFT = ["branch_name", "date"]


def predecessor_versions(arrival: np.ndarray) -> tuple[np.ndarray, ...]:
    """The two predecessors of every row at every time, for rows in ledger order.

    ``arrival`` holds the time at which each row arrives. Returns row, since, until
    (-1: for good), and the places of the first and second row before it (-1: none).
    Starting from the full ledger, arrivals are undone from the last to the first in a
    linked list, and rows that lose a predecessor are noted.
    """
    n = len(arrival)
    # Place n stands for "none" at both ends and is its own neighbour.
    before, after = [n, *range(n - 1), n], [*range(1, n + 1), n]
    until, found = [-1] * n, []
    order = np.argsort(-arrival, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(arrival[order])) + 1) if n else []:
        at, group = int(arrival[group[0]]), group.tolist()
        touched = set(group)
        for row in group:
            touched.update((after[row], after[after[row]]))
        touched.discard(n)
        for row in touched:
            found.append((row, at, until[row], before[row], before[before[row]]))
            until[row] = at
        for row in group:
            left, right = before[row], after[row]
            if left < n:
                after[left] = right
            if right < n:
                before[right] = left
    row, since, end, first, second = np.array(found, dtype=np.int64).reshape(-1, 5).T
    return row, since, end, np.where(first == n, -1, first), np.where(second == n, -1, second)


def _versions_of_run(rows: pa.Table) -> pa.Table:
    """One run of a wallet's ledger as row versions; rows of earlier runs only serve as predecessors."""
    rows = rows.sort_by("ranked")
    row, since, until, first, second = predecessor_versions(rows["arrival"].to_numpy())
    own = rows["_own"].to_numpy()[row]
    row, since, until, first, second = (a[own] for a in (row, since, until, first, second))

    def earlier(name: str, place: np.ndarray) -> pa.ChunkedArray:
        return rows[name].take(pa.array(place, mask=place < 0))

    out = rows.drop_columns(["_own", "arrival", *_RUN]).take(pa.array(row))
    added = {
        "since": pa.array(since), "until": pa.array(until, mask=until < 0),
        "_no_p1": pa.array(first < 0), "_no_p2": pa.array(second < 0),
        "_p1_type": earlier("transaction_type", first), "_p1_close": earlier(_CLOSE, first), "_p1_amount": earlier("amount", first),
        "_p2_type": earlier("transaction_type", second), "_p2_close": earlier(_CLOSE, second),
    }
    for name, values in added.items():
        out = out.append_column(name, values)
    return out


def _with_earlier_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with, for each run, the earlier rows that may precede its first ones at some time.

    These are the last two rows of each file before the run, so a run gets at most
    two for each file of its wallet.
    """
    wallet = ["_wkey", "_wnull"]
    last_run = rows.groupBy(*wallet).agg(F.max("_run").alias("_last_run")).where("_last_run > 0")
    of_file = Window.partitionBy(*_RUN, "arrival").orderBy(F.desc("ranked"))
    ends = rows.join(last_run, wallet).where("_run < _last_run").withColumn("_back", F.row_number().over(of_file)).where("_back <= 2")
    # Two later rows of the same file take a row's place.
    replaced = F.lead("_run", 2).over(Window.partitionBy(*wallet, "arrival").orderBy("ranked"))
    ends = ends.withColumn("_to", F.coalesce(replaced, "_last_run"))
    ends = ends.withColumn("_run", F.explode(F.sequence(F.col("_run") + 1, F.col("_to"))))
    return rows.withColumn("_own", F.lit(True)).unionByName(ends.select(*rows.columns, F.lit(False).alias("_own")))


def ledger_versions(
    standardised: DataFrame, policy: LedgerPolicy | None = None, schedule: FeeSchedule | None = None, *, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Every row of the reconstructed ledger as it stood from arrival ``since`` until before arrival ``until``.

    ``standardised`` carries ``arrival``, a whole number that ascends with the arrival
    of files. ``ranked`` is the row's place in the ledger of all files.
    """
    policy = policy or LedgerPolicy()
    keyed = standardised.withColumns({"_keyed_amount": F.col("amount"), "_keyed_close": F.col(_CLOSE)})
    ranked = reconstruct(keyed, policy, schedule, carry=("arrival", "_keyed_amount", "_keyed_close"))
    rows = stored(ranked.select(
        "transaction_id", "transaction_type", F.col("_keyed_amount").alias("amount"), F.col("_keyed_close").alias(_CLOSE),
        "myphone", *_SHIFT, "cash_balance", "is_cashout_row", "ranked", F.col("arrival").cast("long").alias("arrival"),
        F.coalesce("myphone", F.lit("")).alias("_wkey"), F.col("myphone").isNull().alias("_wnull"),
        F.floor((F.col("ranked") - 1) / run_rows).cast("long").alias("_run"),
    ), "ranked-arrivals")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("arrival", *_RUN))
    money = rows.schema["amount"].dataType.simpleString()
    schema = (
        f"{kept}, since long, until long, _no_p1 boolean, _no_p2 boolean, _p1_type string, _p1_close {money}, "
        f"_p1_amount {money}, _p2_type string, _p2_close {money}"
    )
    versions = _with_earlier_rows(rows).groupBy(*_RUN).applyInArrow(_versions_of_run, schema)
    solved = solve_rows(versions, policy, F.col("_no_p1"), ~F.col("_no_p1") & F.col("_no_p2"), "_")
    return reprice(solved, schedule).select(
        "transaction_id", "transaction_type", "amount", _CLOSE, "total_before", "commission", "myphone", *_SHIFT,
        "cash_balance", "is_cashout_row", "ranked", "since", "until",
    )


def earnings_by_arrival(versions: DataFrame, outflow_type: str = OUTFLOW_TYPE) -> DataFrame:
    """Each shift's profit and verdict after every arrival ``at`` that touched it, with those before it.

    Rows are first summed by wallet, day and arrival. What an arrival adds to a shift
    and takes from it is then carried on from arrival to arrival.
    """
    rows = versions.where("branch_name IS NOT NULL AND date IS NOT NULL")
    times = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    )
    rows = rows.withColumn("_time", F.explode(times)).where("_time.at IS NOT NULL").select("*", "_time.at", "_time.sign")
    comes = F.col("sign") == 1

    def signed(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(comes, value).otherwise(-value)), F.lit(0)).cast(MONEY_SUM)

    closing = F.when(F.coalesce("is_cashout_row", F.lit(False)), F.lit(0).cast(MONEY_SUM)).otherwise(F.col(_CLOSE))
    place = F.when(comes, F.col("ranked"))
    by_id = F.when(comes, F.struct(id_order().alias("id"), "myphone", "ranked"))
    wallets = rows.groupBy(*_SHIFT, "myphone", "at").agg(
        signed(F.when(F.col("transaction_type") == outflow_type, F.col("amount"))).alias("external"),
        signed(F.col("commission")).alias("profit"),
        F.sum(F.when(F.col("commission").isNotNull(), F.col("sign")).otherwise(0)).alias("profit_known"),
        F.min(place).alias("_first"), F.min_by("total_before", place).alias("_opening"),
        F.max(place).alias("_last"), F.max_by(closing, place).alias("_closing"),
        F.min(by_id).alias("_first_id"), F.min_by("cash_balance", by_id).alias("_first_cash"),
        F.max(by_id).alias("_last_id"), F.max_by("cash_balance", by_id).alias("_last_cash"),
    )
    of_wallet = Window.partitionBy(*_SHIFT, "myphone").orderBy("at")
    # The wallet's outermost row so far, in its latest version.
    wallets = wallets.withColumns({
        "start": F.min_by("_opening", F.struct("_first", -F.col("at"))).over(of_wallet),
        "end": F.max_by("_closing", F.struct("_last", "at")).over(of_wallet),
    })
    changes = {}
    for side in ("start", "end"):
        was = F.lag(side).over(of_wallet)
        changes[side + "_change"] = F.coalesce(side, F.lit(0)) - F.coalesce(was, F.lit(0))
        changes[side + "_known"] = F.col(side).isNotNull().cast("int") - was.isNotNull().cast("int")
    sums = ["external", "profit", "profit_known", *changes]
    shifts = wallets.withColumns(changes).groupBy(*_SHIFT, "at").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("_first_id").alias("_first_id"), F.min_by("_first_cash", "_first_id").alias("_first_cash"),
        F.max("_last_id").alias("_last_id"), F.max_by("_last_cash", "_last_id").alias("_last_cash"),
    )
    so_far = Window.partitionBy(*_SHIFT).orderBy("at")
    state = shifts.select(
        *_SHIFT, "at", *[F.sum(c).over(so_far).alias(c) for c in sums],
        F.min_by("_first_cash", "_first_id").over(so_far).alias("cash_start"),
        F.max_by("_last_cash", "_last_id").over(so_far).alias("cash_end"),
    )
    known = lambda total, count: F.when(F.col(count) > 0, F.col(total))
    state = state.select(
        *_SHIFT, "at", known("profit", "profit_known").cast(MONEY_SUM).alias("profit_after"),
        shift_balanced(
            known("start_change", "start_known"), F.col("cash_start"), known("end_change", "end_known"), F.col("cash_end"), F.col("external")
        ).alias("balanced_after"),
    )
    return state.withColumns({
        "profit_before": F.lag("profit_after").over(so_far), "balanced_before": F.lag("balanced_after").over(so_far),
    })
