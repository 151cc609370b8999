"""Properties: damaging a valid ledger and repairing it restores it; results ignore partitioning;
drop gates keep plus drop every row."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_rows import lines_df
from ledgerlake.config import R3_DIM_BRANCH, R8_FACT_TRANSACTIONS
from ledgerlake.operators.cleaning import standardize
from ledgerlake.operators.ledger import reconstruct
from ledgerlake.operators.quality import all_pass, expect_or_drop
from ledgerlake.plans import stages
from ledgerlake.plans.gold import gold_tables
from ledgerlake.sources.landed import raw_from_landed_lines

CENT = Decimal("0.01")


def _truth(steps):
    """A valid wallet ledger from (type choice, amount fraction) steps, with true balances."""
    rows, opening, prev = [], None, None
    for i, (kind, frac) in enumerate(steps):
        if i == 0:
            ttype = ["receive", "send", "external"][kind % 3]
            opening = Decimal(100000) if ttype != "receive" else Decimal(0)
        else:
            opening = Decimal(0) if prev[0] == "receive" and prev[1] >= 190000 else prev[1]
            ttype = ["receive", "send", "external"][kind % 3]
        if opening < 1:
            ttype = "receive"
        if ttype == "receive":
            amount = ((Decimal(200000) - opening) * Decimal(frac) / 100).quantize(CENT) + CENT
            amount = min(amount, Decimal(200000) - opening)
            closing = opening + amount
        else:
            amount = (opening * Decimal(frac) / 100).quantize(CENT) or CENT
            closing = opening - amount
        rows.append((ttype, amount, opening, closing))
        prev = (ttype, closing)
    return rows


ledgers = st.lists(
    st.lists(st.tuples(st.integers(0, 2), st.integers(1, 99)), min_size=2, max_size=14), min_size=1, max_size=3
)


@settings(max_examples=6, deadline=None)
@given(ledgers)
def test_damaged_ledger_is_restored(spark, wallets):
    # Made-up wallets and customers; the damage mirrors repairable dirt only.
    lines, expected, tid = [], {}, 0
    for w, steps in enumerate(wallets):
        for seq, (ttype, amount, opening, closing) in enumerate(_truth(steps), start=1):
            tid += 1
            shown_close = "" if seq % 7 == 3 else (f"-{closing}" if tid % 5 == 0 else f"{closing}")
            shown_amount = "" if seq % 7 in (4, 6) else f"{amount}"
            phone = ["01011111111", "+201011111111", "201011111111", "1011111111"][tid % 4]
            stamp = "2024-01-07 09:00:00" if tid % 3 else "07/01/2024 09:00:00"
            flag = "true" if ttype == "receive" and closing >= 190000 else "false"
            lines.append(
                f"{tid},{ttype},{shown_amount},{phone},Amal,{shown_close},{stamp},1.00,0100000000{w},East,,{flag}"
            )
            expected[tid] = (seq, opening, amount, closing)
    files = {str(i): "ledgers/east/2024/txn_2024-01-07.csv" for i in range(1, tid + 1)}
    std = standardize(raw_from_landed_lines(lines_df(spark, lines, files)))
    for width in (3, 1 << 20):
        got = reconstruct(std, bucket_width=width).collect()
        assert {r.customer_phone_number for r in got} == {"01011111111"}
        for r in got:
            seq, opening, amount, closing = expected[r.transaction_id]
            assert (r.ranked, r.total_before, r.amount, r.total_balance_after_transaction) == (
                seq, opening, amount, closing
            ), (width, r.transaction_id)


def test_results_ignore_partitioning(spark, data_root):
    std = stages.standardised(spark, f"{data_root}/odd")
    one = reconstruct(std.repartition(1), bucket_width=5).drop("ingestion_timestamp").cache()
    many = reconstruct(std.repartition(7), bucket_width=5).drop("ingestion_timestamp")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_drop_gates_keep_plus_drop_every_row(spark, data_root):
    ledger = stages.reconstructed(spark, f"{data_root}/odd")
    gold = gold_tables(ledger)
    for pre, rules in ((gold.branch_pre, R3_DIM_BRANCH), (gold.fact_transactions_pre(), R8_FACT_TRANSACTIONS)):
        kept = expect_or_drop(pre, rules).count()
        dropped = pre.where(~all_pass(rules)).count()
        assert kept + dropped == pre.count()
        assert pre.where(F.lit(True)).count() == pre.count()
