"""Approximate reports against exact brute-force counts, and the forecast's shape."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import reports, stages


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _rows(spark, tables):
    return stages.reconstructed(spark, tables).where(F.col("branch_name").isNotNull() & F.col("date").isNotNull())


def test_distinct_customer_estimates_within_five_percent(spark, tables):
    exact = (
        _rows(spark, tables)
        .where(F.col("customer_phone_number").isNotNull() & F.col("customer_name").isNotNull())
        .groupBy("branch_name", F.trunc("date", "month").alias("month"))
        .agg(F.count_distinct("customer_phone_number", "customer_name").alias("exact"))
    )
    est = reports.approx_distinct_customers(spark, tables)
    joined = est.join(exact, ["branch_name", "month"]).collect()
    assert len(joined) == est.count()
    assert all(abs(r.customers_estimate - r.exact) <= 0.05 * r.exact for r in joined)


def test_quantiles_hold_a_rank_near_the_target(spark, tables):
    amounts = {}
    for r in _rows(spark, tables).where(F.col("amount").isNotNull()).select(
        "branch_name", F.year("date").alias("year"), "amount"
    ).collect():
        amounts.setdefault((r.branch_name, r.year), []).append(r.amount)
    for r in reports.approx_amount_quantiles(spark, tables).collect():
        values = sorted(amounts[(r.branch_name, r.year)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert upto > below, "the estimate must be an amount of the group"
            assert below + 1 <= target + 0.01 * n and upto >= target - 0.01 * n


def test_heavy_hitters_are_exactly_the_wallets_over_one_percent(spark, tables):
    rows = stages.reconstructed(spark, tables).where(F.col("date").isNotNull() & F.col("myphone").isNotNull())
    per = rows.groupBy(F.year("date").alias("year"), "myphone").count()
    totals = per.groupBy("year").agg(F.sum("count").alias("total"))
    exact = {
        (r.year, r.myphone)
        for r in per.join(totals, "year").where(F.col("count") >= 0.01 * F.col("total")).collect()
    }
    got = {(r.year, r.myphone) for r in reports.wallet_heavy_hitters(spark, tables).collect()}
    assert got == exact


def test_forecast_covers_the_coming_weeks(spark, tables):
    fc = reports.branch_profit_forecast(spark, tables, horizon_days=14)
    last = stages.reconstructed(spark, tables).where(F.col("branch_name").isNotNull() & F.col("date").isNotNull())
    last = last.groupBy("branch_name").agg(F.max("date").alias("last"))
    per = fc.groupBy("branch_name").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_date").alias("first"))
    rows = per.join(last, "branch_name").collect()
    assert rows and all(r.n == 14 and (r.first - r.last).days == 1 for r in rows)
    assert fc.where(F.col("expected_profit").isNull()).count() == 0
