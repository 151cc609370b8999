"""The distributed ledger rebuild against the one-window rebuild, full-depth repair, ordinal keys."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledger_rows import lines_df
from ledgerlake.config import RECONSTRUCTED_COLUMNS, LedgerPolicy
from ledgerlake.operators.cleaning import standardize
from ledgerlake.operators.keys import ordinal_keys
from ledgerlake.operators.ledger import full_depth_reconstruct, reconstruct, reconstruct_stepwise, reprice
from ledgerlake.plans import stages
from ledgerlake.sources.landed import raw_from_landed_lines

COMPARED = [c for c in RECONSTRUCTED_COLUMNS if c != "ingestion_timestamp"]


def _diff(a, b):
    a, b = a.select(*COMPARED), b.select(*COMPARED)
    return a.exceptAll(b).count(), b.exceptAll(a).count()


@pytest.mark.parametrize("width", [1, 3, 50])
def test_buckets_equal_one_window_on_odd_rows(spark, data_root, width):
    std = stages.standardised(spark, f"{data_root}/odd").cache()
    by_window = reprice(reconstruct_stepwise(std))
    by_buckets = reconstruct(std, bucket_width=width)
    assert _diff(by_window, by_buckets) == (0, 0)
    assert by_buckets.count() == std.count()


def test_single_steps_equal_the_whole_rebuild(spark, data_root):
    std = stages.standardised(spark, f"{data_root}/odd").cache()
    assert _diff(reprice(reconstruct_stepwise(std)), reconstruct(std)) == (0, 0)


def test_many_rows_without_an_id_keep_their_order_across_buckets(spark, data_root):
    std = stages.standardised(spark, f"{data_root}/odd").withColumn("transaction_id", F.lit(None).cast("int")).cache()
    assert _diff(reprice(reconstruct_stepwise(std)), reconstruct(std)) == (0, 0)


def test_ranks_are_a_permutation_per_wallet(spark, data_root):
    ledger = reconstruct(stages.standardised(spark, f"{data_root}/odd"), bucket_width=7)
    per = ledger.groupBy("myphone").agg(F.count(F.lit(1)).alias("n"), F.max("ranked").alias("hi"),
                                        F.count_distinct("ranked").alias("d"), F.min("ranked").alias("lo"))
    assert per.where((F.col("n") != F.col("hi")) | (F.col("n") != F.col("d")) | (F.col("lo") != 1)).count() == 0


def _sequential(rows, policy=LedgerPolicy()):
    """Repeat the one-row-deep pass in plain Python until nothing changes (brute force)."""
    rows = [dict(r) for r in rows]

    def opening(i, closes):
        r = rows[i]
        if i == 0:
            return Decimal(policy.debit_seed) if r["t"] in policy.debit_types else Decimal(0)
        p = rows[i - 1]
        if p["t"] == "receive" and closes[i - 1] is not None and closes[i - 1] >= policy.reset_threshold:
            return Decimal(0)
        return closes[i - 1]

    while True:
        closes = [r["c"] for r in rows]
        o1 = [opening(i, closes) for i in range(len(rows))]
        filled = []
        for i, r in enumerate(rows):
            c = r["c"]
            if c is None and o1[i] is not None and r["a"] is not None:
                c = o1[i] + r["a"] if r["t"] == "receive" else (o1[i] - r["a"] if r["t"] in ("send", "external") else None)
            filled.append(c)
        o2 = [opening(i, filled) for i in range(len(rows))]
        amounts = []
        for i, r in enumerate(rows):
            a = r["a"]
            if a is None and filled[i] is not None and o2[i] is not None:
                a = filled[i] - o2[i] if r["t"] == "receive" else o2[i] - filled[i]
            amounts.append(a)
        changed = any(
            (rows[i]["c"] is None and filled[i] is not None) or (rows[i]["a"] is None and amounts[i] is not None)
            or (rows[i].get("o") is None and o2[i] is not None)
            for i in range(len(rows))
        )
        for i in range(len(rows)):
            rows[i]["c"], rows[i]["a"], rows[i]["o"] = filled[i], amounts[i], o2[i]
        if not changed:
            return rows


def test_full_depth_matches_a_sequential_repair(spark):
    # A made-up wallet with a run of three missing balances and one missing amount.
    data = [
        "1,receive,100.00,01011111111,Amal,100.00,2024-01-07 09:00:00,5.00,01000000001,East,1000.00,false",
        "2,receive,50.00,01011111111,Amal,,2024-01-07 09:10:00,5.00,01000000001,East,,false",
        "3,send,20.00,01011111111,Amal,,2024-01-07 09:20:00,5.00,01000000001,East,,false",
        "4,receive,189900.00,01011111111,Amal,,2024-01-07 09:30:00,5.00,01000000001,East,,false",
        "5,send,,01011111111,Amal,0.00,2024-01-07 09:40:00,5.00,01000000001,East,,false",
        "6,receive,10.00,01011111111,Amal,,2024-01-07 09:50:00,5.00,01000000001,East,990.00,false",
    ]
    files = {str(i): "ledgers/east/2024/txn_2024-01-07.csv" for i in range(1, 7)}
    std = standardize(raw_from_landed_lines(lines_df(spark, data, files)))
    got = full_depth_reconstruct(std, rank_bucket=2, bucket_width=2).orderBy("ranked").collect()
    expect = _sequential(
        [{"t": r.transaction_type, "a": r.amount, "c": r.total_balance_after_transaction}
         for r in std.orderBy("transaction_id").collect()]
    )
    assert [(r.total_balance_after_transaction, r.amount, r.total_before) for r in got] == [
        (e["c"], e["a"], e["o"]) for e in expect
    ]
    one_deep = reconstruct(std).orderBy("ranked").collect()
    assert one_deep[2].total_balance_after_transaction is None
    assert got[2].total_balance_after_transaction == Decimal("130.00")


def test_full_depth_crosses_a_long_gap(spark):
    # A made-up wallet whose balance is missing on fifty rows in a row, then known again.
    balance = lambda i: "" if 2 <= i <= 51 else "100.00"
    data = [
        f"{i},receive,10.00,01011111111,Amal,{balance(i)},2024-01-07 09:00:00,5.00,01000000001,East,,false"
        for i in range(1, 61)
    ]
    files = {str(i): "ledgers/east/2024/txn_2024-01-07.csv" for i in range(1, 61)}
    std = standardize(raw_from_landed_lines(lines_df(spark, data, files)))
    got = full_depth_reconstruct(std, rank_bucket=7).orderBy("ranked").collect()
    expect = _sequential([{"t": "receive", "a": Decimal(10), "c": Decimal(balance(i)) if balance(i) else None} for i in range(1, 61)])
    assert [(r.total_balance_after_transaction, r.total_before) for r in got] == [(e["c"], e["o"]) for e in expect]
    assert got[50].total_balance_after_transaction == Decimal("600.00")


def test_full_depth_keeps_every_present_value(spark, data_root):
    std = stages.standardised(spark, f"{data_root}/odd").cache()
    one = reconstruct(std).select(*COMPARED)
    full = full_depth_reconstruct(std).select(*COMPARED)
    assert full.count() == one.count()
    joined = one.alias("a").join(
        full.alias("b"),
        [F.col("a.myphone").eqNullSafe(F.col("b.myphone")), F.col("a.ranked") == F.col("b.ranked")],
    )
    for c in ["total_balance_after_transaction", "amount", "total_before"]:
        broken = joined.where(F.col(f"a.{c}").isNotNull() & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")))
        assert broken.count() == 0, c


def test_ordinal_keys_distributed_path_matches_one_window(spark):
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.concat(F.lit("n"), (F.col("id") * 7919 % 5000).cast("string"))).alias("name"),
        (F.col("id") % 3).alias("grp"),
    ).distinct()
    keyed = ordinal_keys(rows, ["name", "grp"], "k", rows_per_range=300)
    expected = rows.withColumn(
        "k", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_first(), F.col("grp").asc_nulls_first()))
    )
    assert keyed.select("name", "grp", "k").exceptAll(expected).count() == 0
    assert keyed.count() == rows.count()
