"""The nine-row golden ledger through every layer, with values worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_rows import lines_df
from ledgerlake.config import R8_FACT_TRANSACTIONS
from ledgerlake.operators.cleaning import standardize
from ledgerlake.operators.ledger import reconstruct
from ledgerlake.operators.quality import expect_or_drop
from ledgerlake.operators.shifts import branch_day_earnings
from ledgerlake.plans.gold import gold_tables
from ledgerlake.sources.landed import raw_from_landed_lines

D = Decimal

# id: (ranked, opening, amount, closing, commission)
EXPECTED_LEDGER = {
    1: (1, "0.00", "1000.00", "1000.00", "10.00"),
    2: (1, "100000.00", "2500.00", "97500.00", "15.00"),
    3: (2, "1000.00", "189000.00", "190000.00", "1890.00"),
    4: (3, "0.00", "500.01", "500.01", "10.00"),
    5: (2, "97500.00", "7500.00", "90000.00", "0.00"),
    6: (3, "90000.00", "1000.00", "89000.00", "5.00"),
    7: (4, "89000.00", "106000.00", "195000.00", "1060.00"),
    8: (1, "0.00", "40.00", "40.00", "5.00"),
    9: (2, "40.00", "15.00", "25.00", "5.00"),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return reconstruct(standardize(raw_from_landed_lines(lines_df(spark))), bucket_width=2).cache()


@pytest.mark.parametrize("width", [2, 1000])
def test_reconstructed_values(spark, width):
    rows = reconstruct(standardize(raw_from_landed_lines(lines_df(spark))), bucket_width=width).collect()
    got = {
        r.transaction_id: (r.ranked, str(r.total_before), str(r.amount), str(r.total_balance_after_transaction),
                           str(r.commission))
        for r in rows
    }
    assert got == EXPECTED_LEDGER


def test_standardised_phones_and_dates(spark):
    rows = standardize(raw_from_landed_lines(lines_df(spark))).orderBy("transaction_id").collect()
    assert {r.customer_phone_number for r in rows} == {"01011111111", "01222222222", "01533333333"}
    assert [str(r.date) for r in rows[:2]] == ["2024-01-07", "2024-01-07"]
    assert rows[4].total_balance_after_transaction == D("90000.00")
    assert rows[1].commission == D("15.00")


def test_daily_shifts(ledger):
    got = {
        (r.branch_name, str(r.date)): (str(r.wallet_sum_start), str(r.cash_start), str(r.wallet_sum_end),
                                       str(r.cash_end), str(r.external_sum), str(r.profit), r.is_true_shift)
        for r in branch_day_earnings(ledger).collect()
    }
    assert got == {
        ("East", "2024-01-07"): ("100000.00", "1200000.00", "90500.01", "1201999.99", "7500.00", "1925.00", True),
        ("East", "2024-01-08"): ("90000.00", "1201999.99", "0.00", "1291999.99", "0.00", "1065.00", True),
        ("West", "2024-01-08"): ("0.00", "1200000.00", "25.00", "1199975.00", "0.00", "10.00", True),
    }


def test_dimensions_and_facts(ledger):
    gold = gold_tables(ledger)
    assert sorted(tuple(r) for r in gold.branch.collect()) == [(1, "East"), (2, "West")]
    assert sorted(tuple(r) for r in gold.type.collect()) == [(1, "external"), (2, "receive"), (3, "send")]
    dates = {r.date_key: r for r in gold.date.collect()}
    assert dates[1].day_of_week == 1 and dates[1].day_of_week_name == "Sunday"
    assert dates[2].day_of_week == 2 and dates[2].month_name == "January" and dates[2].quarter == 1
    assert sorted((r.wallet_key, r.wallet_number, r.branch_key) for r in gold.wallet.collect()) == [
        (1, "01000000001", 1), (3, "01200000002", 1)
    ]
    assert sorted((r.customer_key, r.customer_name, r.branch_key, r.customer_segment) for r in gold.customer.collect()) == [
        (1, "Amal", 1, "Normal"), (2, "Basem", 1, "Normal"), (3, "Dina", 2, "Normal")
    ]
    fact = expect_or_drop(gold.fact_transactions_pre(), R8_FACT_TRANSACTIONS)
    keys = {r.transaction_id: (r.customer_key, r.wallet_key, r.date_key, r.transaction_type_key) for r in fact.collect()}
    assert keys == {
        1: (1, 1, 1, 2), 2: (2, 3, 1, 3), 3: (1, 1, 1, 2), 4: (1, 1, 1, 2),
        5: (2, 3, 1, 1), 6: (2, 3, 2, 3), 7: (1, 3, 2, 2),
    }
    daily = {(r.branch_key, r.date_key): r.is_true_shift for r in gold.fact_daily_pre().collect()}
    assert daily == {(1, 1): True, (1, 2): True, (2, 2): True}


def test_multi_branch_customer_duplicates_fact_rows(spark):
    from ledger_rows import GOLDEN

    rows = list(GOLDEN)
    rows[7] = "8,receive,40.00,01011111111,Amal,40.00,08/01/2024 09:00:00,5.00,01100000003,West,1200000.00,false"
    ledger = reconstruct(standardize(raw_from_landed_lines(lines_df(spark, rows))))
    gold = gold_tables(ledger)
    assert gold.fact_transactions_pre().where(F.col("transaction_id").isNotNull()).count() == 14
    fact = expect_or_drop(gold.fact_transactions_pre(), R8_FACT_TRANSACTIONS)
    assert fact.count() == 11
    by_branch = expect_or_drop(gold.fact_transactions_pre(match_branch=True), R8_FACT_TRANSACTIONS)
    assert by_branch.count() == 7
    assert gold.fact_transactions_pre(match_branch=True).count() == 9
