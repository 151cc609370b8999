"""Ledger reconstruction: each wallet's rows in id order, balances and amounts rebuilt.

The rebuild looks back at most two rows: a row's opening balance depends on the
previous row's closing balance, which may itself be filled from that row's own
opening, which depends on the row before it. That bound is what lets the work
be split: the reconstruction below never needs a wallet's whole history in one
task. A wallet's rows are cut into id buckets, and each bucket is ordered and
solved on its own; a small table holds, for every bucket, the number of rows
before it and the last two of them. One wallet holding a large share of all rows
therefore spreads over many tasks.

Rules, first match wins, for the opening balance (``total_before``):

* the wallet's first row, if a debit (send or external): the debit seed (100,000);
* the wallet's first row otherwise: the credit seed (0);
* the previous row is a credit that closed at the reset threshold (190,000) or more: 0;
* otherwise the previous row's closing balance (which may be NULL).

One pass applies that rule, fills a NULL closing balance with opening plus the
amount for a credit and minus it for a debit, applies the rule again, and
fills a NULL amount from the change in balance (credit: closing - opening;
anything else: opening - closing). Present values never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.config import MONEY, STANDARDISED_COLUMNS, FeeSchedule, LedgerPolicy
from ledgerlake.functions.fees import tiered_fee
from ledgerlake.sources.storage import stored

# Columns, besides the id, that order rows sharing an id, so results are repeatable.
TIEBREAK_COLUMNS = [
    "transaction_type",
    "amount",
    "customer_phone_number",
    "customer_name",
    "total_balance_after_transaction",
    "date",
    "commission",
    "branch_name",
    "cash_balance",
    "is_cashout_row",
    "source_file",
]

# Ids per bucket when a wallet's ledger is cut for the distributed rebuild.
DEFAULT_BUCKET_WIDTH = 1 << 20
_NULL_ID_BUCKET = -(1 << 40)
# Money units per bucket of rows without an id, which are cut by type and amount.
NULL_ID_AMOUNT_WIDTH = 100

# What names a bucket: the wallet, its run of ids, and the cuts of rows without an id.
BUCKET = ["_wkey", "_wnull", "_bucket", "_type", "_step"]

_CLOSE = "total_balance_after_transaction"


def ledger_order(id_col: str = "transaction_id", tiebreak=TIEBREAK_COLUMNS) -> list[Column]:
    """Sort order of a wallet's ledger: id with NULLs first, then the tie-break columns."""
    return [F.col(id_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def _money(value) -> Column:
    return F.lit(value).cast(MONEY)


def opening_rule(policy: LedgerPolicy, is_first: Column, ttype: Column, prev_type: Column, prev_close: Column) -> Column:
    """Opening balance of a row from its position, its type and the previous row."""
    return (
        F.when(is_first & ttype.isin(*policy.debit_types), _money(policy.debit_seed))
        .when(is_first, _money(policy.credit_seed))
        .when((prev_type == policy.credit_type) & (prev_close >= F.lit(policy.reset_threshold)), _money(0))
        .otherwise(prev_close)
    )


def closing_fill(policy: LedgerPolicy, close: Column, ttype: Column, opening: Column, amount: Column) -> Column:
    """A NULL closing balance from opening and amount; unknown types stay NULL."""
    return (
        F.when(close.isNull() & (ttype == policy.credit_type), (opening + amount).try_cast(MONEY))
        .when(close.isNull() & ttype.isin(*policy.debit_types), (opening - amount).try_cast(MONEY))
        .otherwise(close)
    )


def amount_fill(policy: LedgerPolicy, amount: Column, ttype: Column, close: Column, opening: Column) -> Column:
    """A NULL amount from the change in balance; every non-credit type counts as outgoing."""
    return F.when(
        amount.isNull(),
        F.when(ttype == policy.credit_type, (close - opening).try_cast(MONEY)).otherwise(
            (opening - close).try_cast(MONEY)
        ),
    ).otherwise(amount)


def solve_rows(df: DataFrame, policy: LedgerPolicy, is_first: Column, p1_first: Column, prefix: str) -> DataFrame:
    """One full pass for rows whose two predecessors' raw values sit in ``<prefix>*`` columns.

    Replaces closing balance and amount and adds ``total_before``.
    """

    def p(name: str) -> Column:
        return F.col(prefix + name)

    t = F.col("transaction_type")
    out = df.withColumn("_o1_prev", opening_rule(policy, p1_first, p("p1_type"), p("p2_type"), p("p2_close")))
    out = out.withColumn(
        "_close_prev", closing_fill(policy, p("p1_close"), p("p1_type"), F.col("_o1_prev"), p("p1_amount"))
    )
    out = out.withColumn("_o1", opening_rule(policy, is_first, t, p("p1_type"), p("p1_close")))
    out = out.withColumn(_CLOSE, closing_fill(policy, F.col(_CLOSE), t, F.col("_o1"), F.col("amount")))
    out = out.withColumn("total_before", opening_rule(policy, is_first, t, p("p1_type"), F.col("_close_prev")))
    out = out.withColumn("amount", amount_fill(policy, F.col("amount"), t, F.col(_CLOSE), F.col("total_before")))
    return out


def _lags(window: Window, prefix: str) -> dict[str, Column]:
    return {
        prefix + "p1_type": F.lag("transaction_type", 1).over(window),
        prefix + "p1_close": F.lag(_CLOSE, 1).over(window),
        prefix + "p1_amount": F.lag("amount", 1).over(window),
        prefix + "p2_type": F.lag("transaction_type", 2).over(window),
        prefix + "p2_close": F.lag(_CLOSE, 2).over(window),
    }


def id_buckets(df: DataFrame, wallet: str = "myphone", id_col: str = "transaction_id", width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``df`` with the NULL-free columns ``BUCKET`` that cut each wallet's ledger into runs of ``width`` ids.

    Rows without an id come first in a ledger, ordered by type and amount, and
    are cut by those instead, so that many of them do not meet in one task.
    """
    idc = F.col(id_col)
    return df.withColumns(
        {
            "_wnull": F.col(wallet).isNull(),
            "_wkey": F.coalesce(F.col(wallet), F.lit("")),
            "_bucket": F.when(idc.isNull(), F.lit(_NULL_ID_BUCKET)).otherwise(F.floor(idc / F.lit(width))).cast("long"),
            # In ledger order: no type before any type, no amount before any amount.
            "_type": F.when(idc.isNull() & F.col("transaction_type").isNotNull(), F.concat(F.lit("="), "transaction_type")).otherwise(""),
            "_step": F.when(
                idc.isNull(), F.coalesce(F.floor(F.col("amount") / NULL_ID_AMOUNT_WIDTH).cast("long"), F.lit(-(1 << 62)))
            ).otherwise(0),
        }
    )


def bucket_starts(keyed: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """One row per bucket: how many of the wallet's rows come before it, and the last two of them.

    Only buckets that another one follows are searched for their last rows, so
    for wallets that fit one bucket this is a count.
    """
    ledger = Window.partitionBy("_wkey", "_wnull").orderBy("_bucket", "_type", "_step")
    counts = keyed.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumns(
        {
            "_offset": F.coalesce(F.sum("_n").over(ledger.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_followed": F.lead("_n").over(ledger).isNotNull(),
        }
    )
    backwards = Window.partitionBy(*BUCKET).orderBy(
        F.col(id_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in TIEBREAK_COLUMNS]
    )
    tails = keyed.join(counts.where("_followed").select(*BUCKET), BUCKET, "left_semi")
    tails = tails.withColumn("_back", F.row_number().over(backwards)).where(F.col("_back") <= 2)
    row = F.struct(F.col("transaction_type").alias("type"), F.col(_CLOSE).alias("close"), F.col("amount").alias("amount"))
    ends = tails.groupBy(*BUCKET).agg(
        F.max(F.when(F.col("_back") == 1, row)).alias("_last"), F.max(F.when(F.col("_back") == 2, row)).alias("_second")
    )
    table = counts.join(ends, BUCKET, "left").withColumns(
        {
            "_before1": F.lag("_last", 1).over(ledger),
            "_before2": F.when(F.lag("_n", 1).over(ledger) >= 2, F.lag("_second", 1).over(ledger)).otherwise(F.lag("_last", 2).over(ledger)),
        }
    )
    return table.select(*BUCKET, "_offset", "_before1", "_before2")


def rebuild_balances(
    df: DataFrame,
    policy: LedgerPolicy | None = None,
    wallet: str = "myphone",
    id_col: str = "transaction_id",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    carry: tuple = (),
    rank_base: str | None = None,
) -> DataFrame:
    """Ranks, openings, filled balances and amounts, with each wallet cut into id buckets.

    A first pass over a few columns gives :func:`bucket_starts`, a table with a
    row per bucket, which is stored. The rows are then shuffled and sorted once,
    by bucket; a bucket's first two rows take their predecessors from that
    table. ``rank_base`` names a column holding, per wallet, the number of
    ledger rows before the given ones (for rebuilding only the tail of a
    ledger); ranks start after it.
    """
    policy = policy or LedgerPolicy()
    keyed = id_buckets(df, wallet, id_col, bucket_width)
    starts = stored(bucket_starts(keyed, id_col), "ledger-buckets")
    place = Window.partitionBy(*BUCKET).orderBy(*ledger_order(id_col))
    rows = keyed.join(starts, BUCKET).withColumns({"_rn": F.row_number().over(place), **_lags(place, "_")})
    rows = rows.withColumns(
        {
            **{f"_p1_{c}": F.when(F.col("_rn") > 1, F.col(f"_p1_{c}")).otherwise(F.col(f"_before1.{c}")) for c in ("type", "close", "amount")},
            **{
                f"_p2_{c}": F.when(F.col("_rn") > 2, F.col(f"_p2_{c}")).when(F.col("_rn") == 2, F.col(f"_before1.{c}")).otherwise(F.col(f"_before2.{c}"))
                for c in ("type", "close")
            },
            "ranked": ((F.col(rank_base) if rank_base else F.lit(0)) + F.col("_offset") + F.col("_rn")).cast("int"),
        }
    )
    rows = solve_rows(rows, policy, F.col("ranked") == 1, F.col("ranked") == 2, "_")
    return rows.select(*STANDARDISED_COLUMNS, "ranked", "total_before", *carry)


def reprice(df: DataFrame, schedule: FeeSchedule | None = None) -> DataFrame:
    """Recompute every row's commission from its type and amount."""
    return df.withColumn("commission", tiered_fee(F.col("transaction_type"), F.col("amount"), schedule))


def reconstruct(
    standardised: DataFrame,
    policy: LedgerPolicy | None = None,
    schedule: FeeSchedule | None = None,
    *,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    carry: tuple = (),
    rank_base: str | None = None,
) -> DataFrame:
    """The reconstructed ledger: ranks, openings, filled balances and amounts, repriced fees.

    ``carry`` names extra columns passed through unchanged, such as the values
    before repair. ``rank_base`` rebuilds a ledger's tail (see
    :func:`rebuild_balances`).
    """
    extra = (rank_base,) if rank_base else ()
    rows = standardised.select(*STANDARDISED_COLUMNS, *carry, *extra)
    return reprice(rebuild_balances(rows, policy, bucket_width=bucket_width, carry=tuple(carry), rank_base=rank_base), schedule)


# The steps one at a time, for callers composing their own ledger job. Each
# sorts a wallet's whole history in one task; ``reconstruct`` does not.


def add_ledger_sequence(df: DataFrame, wallet: str = "myphone", order: list[Column] | None = None) -> DataFrame:
    """``ranked``: each wallet's rows numbered 1..n in ledger order."""
    w = Window.partitionBy(wallet).orderBy(*(order or ledger_order()))
    return df.withColumn("ranked", F.row_number().over(w))


def add_opening_balance(df: DataFrame, policy: LedgerPolicy | None = None, wallet: str = "myphone") -> DataFrame:
    """``total_before`` from the previous row by ``ranked`` (which must be present)."""
    policy = policy or LedgerPolicy()
    w = Window.partitionBy(wallet).orderBy("ranked")
    return df.withColumn(
        "total_before",
        opening_rule(
            policy,
            F.col("ranked") == 1,
            F.col("transaction_type"),
            F.lag("transaction_type", 1).over(w),
            F.lag(_CLOSE, 1).over(w),
        ),
    )


def fill_closing_balance(df: DataFrame, policy: LedgerPolicy | None = None) -> DataFrame:
    """Fill NULL closing balances from ``total_before`` and the amount."""
    policy = policy or LedgerPolicy()
    return df.withColumn(
        _CLOSE,
        closing_fill(policy, F.col(_CLOSE), F.col("transaction_type"), F.col("total_before"), F.col("amount")),
    )


def infer_amount(df: DataFrame, policy: LedgerPolicy | None = None) -> DataFrame:
    """Fill NULL amounts from the change between opening and closing balance."""
    policy = policy or LedgerPolicy()
    return df.withColumn(
        "amount",
        amount_fill(policy, F.col("amount"), F.col("transaction_type"), F.col(_CLOSE), F.col("total_before")),
    )


def reconstruct_stepwise(df: DataFrame, policy: LedgerPolicy | None = None) -> DataFrame:
    """The rebuild written as its four steps: sequence, opening, fill, opening, then amounts."""
    out = add_ledger_sequence(df)
    out = add_opening_balance(out, policy)
    out = fill_closing_balance(out, policy)
    out = add_opening_balance(out, policy)
    return infer_amount(out, policy)


# Ledger positions per bucket when passes run on already ranked rows.
DEFAULT_RANK_BUCKET = 1 << 20


def _materialize_pass(df: DataFrame) -> DataFrame:
    """Cut the lineage of one iteration: a reliable checkpoint when the session has a
    checkpoint folder, else a persisted copy (recomputed from lineage if lost)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept


def _pass_on_ranked(
    state: DataFrame, policy: LedgerPolicy, wallet: str, rank_bucket: int, carry: tuple
) -> DataFrame:
    """One more pass over ranked rows; the previous values are kept as ``_old_*``.

    Rows are cut into runs of ``rank_bucket`` ledger positions per wallet; the
    last two rows of each run are copied into the next run as look-back rows,
    so every run is solved in its own task.
    """
    pos = F.col("ranked") - 1
    halo = (pos % rank_bucket) >= (rank_bucket - 2)
    rows = state.withColumns(
        {
            "_old_close": F.col(_CLOSE),
            "_old_amount": F.col("amount"),
            "_old_before": F.col("total_before"),
            "_wnull": F.col(wallet).isNull(),
            "_wkey": F.coalesce(F.col(wallet), F.lit("")),
            "_shift": F.explode(F.when(halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))),
        }
    )
    rows = rows.withColumn("_run", F.floor(pos / F.lit(rank_bucket)).cast("long") + F.col("_shift"))
    w = Window.partitionBy("_wkey", "_wnull", "_run").orderBy("ranked")
    rows = rows.withColumns(_lags(w, "_")).where(F.col("_shift") == 0)
    rows = solve_rows(rows, policy, F.col("ranked") == 1, F.col("ranked") == 2, "_")
    # Look-back rows may lack their own predecessors here; a known opening stays.
    rows = rows.withColumn("total_before", F.coalesce("_old_before", "total_before"))
    return rows.select(
        *STANDARDISED_COLUMNS, "ranked", "total_before", *carry, "_old_close", "_old_amount", "_old_before"
    )


def full_depth_reconstruct(
    standardised: DataFrame,
    policy: LedgerPolicy | None = None,
    schedule: FeeSchedule | None = None,
    *,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    rank_bucket: int = DEFAULT_RANK_BUCKET,
    wallet: str = "myphone",
    carry: tuple = (),
) -> DataFrame:
    """Repeat the rebuild's pass until it fills nothing more, then reprice.

    The first pass is the one-row-deep rebuild; each later pass can carry a
    balance one row further into a run of consecutive gaps. Present values
    never change, so the fixed point is unique, and the later passes read only
    the rows that still lack a value, with the two rows before each. A pass is
    materialised and its newly filled rows are counted; the loop ends at zero.
    """
    policy = policy or LedgerPolicy()
    first = reconstruct(standardised, policy, schedule, bucket_width=bucket_width, carry=carry)
    gaps = F.col(_CLOSE).isNull() | F.col("amount").isNull() | F.col("total_before").isNull()
    ledger = _materialize_pass(first.withColumn("_open", gaps))
    needed = ledger.where("_open").select(
        F.col(wallet).alias("_of"), F.explode(F.array(*[F.col("ranked") - back for back in range(3)])).alias("_at")
    )
    state = ledger.join(needed, F.col(wallet).eqNullSafe(F.col("_of")) & (F.col("ranked") == F.col("_at")), "left_semi")
    while True:
        nxt = _materialize_pass(_pass_on_ranked(state, policy, wallet, rank_bucket, (*carry, "_open")))
        filled = (
            (F.col("_old_close").isNull() & F.col(_CLOSE).isNotNull())
            | (F.col("_old_amount").isNull() & F.col("amount").isNotNull())
            | (F.col("_old_before").isNull() & F.col("total_before").isNotNull())
        )
        changed = nxt.where(filled).count()
        state = nxt.drop("_old_close", "_old_amount", "_old_before")
        if changed == 0:
            break
    repaired = ledger.where(~F.col("_open")).unionByName(state.where("_open"))
    return reprice(repaired.drop("_open"), schedule)
