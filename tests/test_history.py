"""Versions that replace each other, quarantine, and histories."""

import os

import pytest
from pyspark.sql import functions as F

from ledger_rows import GOLDEN, GOLDEN_FILES, lines_df
from ledgerlake.plans import gold, history, quarantine, stages
from ledgerlake.sources import versions
from ledgerlake.sources.landed import raw_from_landed_lines


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_the_last_versions_stay(spark, scratch):
    for i in range(5):
        versions.publish_version(spark.range(i + 1), scratch, "t", about=lambda df: {"top": str(df.count())})
        assert versions.read_version(spark, scratch, "t").count() == i + 1
        assert len([d for d in os.listdir(f"{scratch}/t") if d.startswith("slot")]) <= versions.KEEP
    assert versions.read_version(spark, scratch, "t", 4).count() == 4
    with pytest.raises(LookupError):
        versions.read_version(spark, scratch, "t", 3)
    assert [r.about["top"] for r in versions.history(spark, scratch).orderBy("version").collect()] == ["1", "2", "3", "4", "5"]


def test_a_stopped_write_leaves_the_last_version_and_is_overwritten(spark, scratch):
    versions.publish_version(spark.range(3), scratch, "t")
    with pytest.raises(Exception, match="stopped"):
        versions.publish_version(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))), scratch, "t")
    assert versions.read_version(spark, scratch, "t").count() == 3
    versions.publish_version(spark.range(4), scratch, "t")
    assert versions.read_version(spark, scratch, "t").count() == 4
    assert len([d for d in os.listdir(f"{scratch}/t") if d.startswith("slot")]) == 2


def test_earnings_at_each_close(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    got = history.earnings_version_history(spark, tables, scratch).orderBy("version").collect()
    assert [r.readable for r in got] == [False] * (len(got) - 2) + [True] * 2
    assert [r.arrival_year for r in got] == sorted({r.arrival_year for r in got})
    assert got[-1].files == spark.read.parquet(f"{tables}/landing_files.parquet").count()
    assert _same(versions.read_version(spark, scratch, history.EARNINGS), gold.branch_day_earnings(spark, tables))
    assert versions.read_version(spark, scratch, history.EARNINGS, got[-2].version).count() == got[-2].shifts


def test_good_rows_are_published_and_the_others_set_aside(spark, scratch):
    # Made-up lines added to a clean ledger: a copy of one, and one with a phone that cannot be normalised.
    rows = [*GOLDEN, GOLDEN[7], "10,send,10.00,n/a,Eve,,2024-01-08 13:00:00,5.00,01100000003,West,,false"]
    raw = raw_from_landed_lines(lines_df(spark, rows, GOLDEN_FILES | {"10": "ledgers/west/2024/reentry_1_2024-01-09.csv"}))
    for _ in range(2):  # a second run replaces the first
        got = {r.table_name: (r.published_rows, r.set_aside_rows) for r in quarantine.publish_good_rows(raw, scratch).collect()}
        assert got["transactions_statefull"] == (9, 2) and got["fact_branch_daily_profit"] == (2, 1)
        assert got["dim_customer"] == (3, 0) and got["fact_transactions"] == (7, 2)
    held = {r.source_file: r.reasons for r in spark.table("silver.ledger_quarantine").collect()}
    assert held == {"ledgers/west/2024/txn_2024-01-08.csv": ["repeated_line"], "ledgers/west/2024/reentry_1_2024-01-09.csv": ["valid_customer_phone"]}
    shift = spark.table("gold.shift_quarantine").first()
    assert shift.branch_name == "West" and "holds_broken_rows" in shift.reasons
    assert spark.sql("SELECT count(*) FROM gold.dim_branch JOIN gold.fact_branch_daily_profit USING (branch_key)").first()[0] == 2


def test_quarantine_accounts_for_every_row(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r.table_name: (r.published_rows, r.set_aside_rows) for r in quarantine.quarantine_refresh(spark, tables).collect()}
    assert len(got) == 8 and sum(got["transactions_statefull"]) == stages.raw_transactions(spark, tables).count()
    assert min(got["transactions_statefull"]) > 0


def test_segments_change_on_the_day_the_threshold_is_reached(spark):
    rows = [("p", "n", None, d) for d in (1, 1, 3, 3, 5)] + [("q", None, "b", 2)]
    ledger = spark.createDataFrame(rows, "customer_phone_number string, customer_name string, branch_name string, day int")
    ledger = ledger.withColumn("date", F.make_date(F.lit(2024), F.lit(1), "day"))
    got = {(r[0], r[3]): (r.valid_from.day, r.valid_to and r.valid_to.day, r.row_count) for r in history.segment_periods(ledger, 3).collect()}
    assert got == {("p", "Normal"): (1, 2, 2), ("p", "VIP"): (3, None, 3), ("q", "Normal"): (2, None, 1)}


def test_lines_without_an_equal_one_are_not_compared(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(quarantine, "stored", lambda df, name: written.setdefault(name, df.localCheckpoint()))
    raw = raw_from_landed_lines(lines_df(spark))
    first, repeats = quarantine.split_repeats(raw)
    assert (first.count(), repeats.count(), written["distinct-lines"].count()) == (raw.count(), 0, 0)


def test_only_rows_that_share_an_id_keep_the_text_that_orders_them(spark):
    rows = spark.createDataFrame(
        [("w", 1, "p", "n", "f"), ("w", 2, "p", "n", "f"), ("w", 2, "q", "n", "f"), ("w", None, "p", "n", "f")],
        "myphone string, transaction_id int, customer_phone_number string, customer_name string, source_file string")
    got = history.without_unused_text(rows).groupBy("transaction_id").agg({"customer_phone_number": "count", "source_file": "count"})
    assert {tuple(r) for r in got.collect()} == {(1, 0, 0), (2, 2, 2), (None, 1, 1)}
