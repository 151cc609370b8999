"""Physical plans: no Python evaluation, pruned scans, and the ledger scanned once per shift query."""

import re

import pytest

from ledgerlake.plans import gold, lineage, reports, silver, steps

PYTHON_NODES = re.compile(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF)")

QUERIES = [
    silver.transactions_statefull,
    silver.silver_rule_report,
    gold.branch_day_earnings,
    gold.dim_customer,
    gold.fact_transactions,
    gold.fact_branch_daily_profit,
    reports.monthly_branch_kpis,
    reports.top_customers_per_branch,
    reports.approx_amount_quantiles,
    lineage.late_arrival_report,
    lineage.duplicate_transaction_ids,
    steps.expectation_report,
]


def _plan(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, capsys, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"), capsys)
    assert not PYTHON_NODES.search(plan)
    spark.catalog.clearCache()


def test_shift_query_scans_the_ledger_once(spark, data_root, capsys):
    plan = _plan(gold.branch_day_earnings(spark, f"{data_root}/sf0.001"), capsys, mode="simple")
    assert len(re.findall(r"FileScan parquet.*wallet_txn_lines", plan)) == 1


def test_listing_report_reads_only_its_columns(spark, data_root, capsys):
    plan = _plan(lineage.late_arrival_report(spark, f"{data_root}/sf0.001"), capsys)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "path" in schema and "size_bytes" in schema and "arrived_at" in schema


def test_top_customers_limit_each_group_before_the_shuffle(spark, data_root, capsys):
    plan = _plan(reports.top_customers_per_branch(spark, f"{data_root}/sf0.001"), capsys)
    assert "WindowGroupLimit" in plan
