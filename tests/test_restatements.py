"""What late files changed, against a replay of the ledger before and after each of them."""

from collections import Counter

import duckdb
import numpy as np
import pytest

from ledgerlake.operators.arrivals import predecessor_versions
from ledgerlake.plans.oracles import reference_sql
from ledgerlake.plans.restatements import restated_shifts_by_file


def test_predecessors_at_every_time():
    rng = np.random.default_rng(5)
    for n in [0, 1, 2, 3, *rng.integers(1, 30, 60)]:
        arrival = rng.integers(1, 9, n)
        versions = list(zip(*(a.tolist() for a in predecessor_versions(arrival))))
        for at in range(1, 10):
            there = [i for i in range(n) if arrival[i] <= at]
            want = {r: (there[k - 1] if k else -1, there[k - 2] if k > 1 else -1) for k, r in enumerate(there)}
            got = [(r, (p, q)) for r, since, until, p, q in versions if since <= at and (until < 0 or at < until)]
            assert len(got) == len(want) and dict(got) == want


def replayed(tables: str, every: int) -> tuple[set, Counter]:
    """Changed shifts of every ``every``-th late file, each from two full rebuilds in DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("landing_files", "branch_directory"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    con.execute(f"CREATE TABLE every_line AS SELECT * FROM read_parquet('{tables}/wallet_txn_lines.parquet')")
    files = con.execute("SELECT path, channel FROM landing_files ORDER BY arrived_at, path").fetchall()

    def shifts(paths):
        con.execute("CREATE OR REPLACE TABLE wallet_txn_lines AS SELECT * FROM every_line WHERE source_file IN (SELECT unnest(?))", [paths])
        found = con.execute(f"SELECT branch_name, date, profit, is_true_shift FROM ({reference_sql()['branch_day_earnings']})")
        return {(b, d): (p, t) for b, d, p, t in found.fetchall()}

    late = [i for i, (_, channel) in enumerate(files) if channel in ("reentry", "manual")][::every]
    changed = Counter()
    for i in late:
        names = [path for path, _ in files]
        old, new = shifts(names[:i]), shifts(names[: i + 1])
        changed.update((names[i], *shift, *old.get(shift, (None, None)), *new[shift]) for shift in new if old.get(shift) != new[shift])
    return {files[i][0] for i in late}, changed


@pytest.mark.parametrize("tables, every, run_rows", [("sf0.001", 1, 1 << 18), ("sf0.001", 1, 5), ("odd", 9, 40)])
def test_equals_a_replay_of_each_file(spark, data_root, tables, every, run_rows):
    files, want = replayed(f"{data_root}/{tables}", every)
    rows = restated_shifts_by_file(spark, f"{data_root}/{tables}", run_rows=run_rows).collect()
    got = Counter(
        (r.source_file, r.branch_name, r.date, r.profit_before, r.balanced_before, r.profit_after, r.balanced_after)
        for r in rows if r.source_file in files
    )
    assert want and got == want, (list((want - got).items())[:3], list((got - want).items())[:3])
