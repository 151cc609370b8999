"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from ledgerlake.plans import coverage, gold, lineage, reports, silver, steps
from ledgerlake.plans.oracles import reference_sql
from oracle_compare import compare

QUERIES = {}
for module in (silver, gold, reports, lineage, steps, coverage):
    for name in dir(module):
        QUERIES.setdefault(name, getattr(module, name))

NAMES = sorted(n for n in reference_sql() if n in QUERIES and callable(QUERIES[n]))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    missing, extra, n_spark, n_duck = compare(QUERIES[name](spark, tables_dir), tables_dir, reference_sql()[name])
    spark.catalog.clearCache()
    assert not missing and not extra, (name, list(missing.items())[:2], list(extra.items())[:2])
    assert n_spark == n_duck


def test_cash_count_prefix_sums_across_small_buckets(spark, data_root):
    tables_dir = f"{data_root}/odd"
    df = reports.cash_count_gaps(spark, tables_dir, bucket_width=7)
    missing, extra, _, _ = compare(df, tables_dir, reference_sql()["cash_count_gaps"])
    assert not missing and not extra


@pytest.mark.parametrize("name", ["dim_customer", "dim_wallet", "fact_transactions"])
def test_keys_numbered_by_ranges_match_reference_sql(spark, data_root, monkeypatch, name):
    from ledgerlake.operators import keys

    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 60)
    tables_dir = f"{data_root}/odd"
    missing, extra, _, _ = compare(QUERIES[name](spark, tables_dir), tables_dir, reference_sql()[name])
    spark.catalog.clearCache()
    assert not missing and not extra
