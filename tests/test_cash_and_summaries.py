"""Cash carried through a shift, and answers from daily summaries."""

import math
from collections import defaultdict

import pytest

from ledgerlake.plans import cash, stages, summaries
from ledgerlake.plans.oracles import ledger_sql
from oracle_compare import compare


@pytest.mark.parametrize("width", [5, cash.ID_WIDTH])
def test_cash_matches_reference_sql(spark, data_root, width):
    tables = f"{data_root}/odd"
    df = cash.running_cash(stages.reconstructed(spark, tables), id_width=width, money_width=width)
    missing, extra, n, _ = compare(df, tables, ledger_sql() + cash.CASH_ON_HAND_SQL)
    assert n > 0 and not missing and not extra


def test_summaries_stay_within_their_error(spark, data_root):
    tables = f"{data_root}/odd"
    got = summaries.period_activity_summaries(spark, tables).collect()
    groups = defaultdict(list)
    for r in stages.reconstructed(spark, tables).where("date BETWEEN '2015-01-01' AND '2026-12-31'").collect():
        if None not in (r.branch_name, r.customer_phone_number, r.customer_name, r.amount):
            quarter = r.date.replace(month=(r.date.month - 1) // 3 * 3 + 1, day=1)
            for period, first in (("quarter", quarter), ("year", r.date.replace(month=1, day=1)), ("all", None)):
                for branch in (r.branch_name, None):
                    groups[period, first, branch].append(r)
    assert len(got) == len(groups)
    for r in got:
        rows = groups[r.period, None if r.period == "all" else r.first_day, r.branch_name]
        n, amounts = len(rows), sorted(x.amount for x in rows)
        people = len({(x.customer_phone_number, x.customer_name) for x in rows})
        assert r.transactions == n and abs(r.customers_estimate - people) <= 0.05 * people
        for share, amount in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, a in enumerate(amounts, 1) if a == amount]
            assert ranks and min(abs(i - math.ceil(share * n)) for i in ranks) <= 0.01 * n, (r, share)
