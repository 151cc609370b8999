"""The tiered transaction fee."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import MONEY, FeeSchedule


def tiered_fee(transaction_type: Column, amount: Column, schedule: FeeSchedule | None = None) -> Column:
    """``fee`` per started ``step`` of the amount for each priced type; 0 otherwise.

    The flat bands of the schedule (5 for small amounts) coincide with this
    rule, so one step and fee per type describe it. Computed in decimals, so
    the result is exact to the cent.
    """
    schedule = schedule or FeeSchedule()
    fee = None
    for ttype, (step, per_step) in schedule.tiers.items():
        cond = (transaction_type == ttype) & amount.isNotNull()
        value = (F.ceil(amount / F.lit(step)) * F.lit(per_step)).try_cast(MONEY)
        fee = F.when(cond, value) if fee is None else fee.when(cond, value)
    zero = F.lit(0).cast(MONEY)
    return zero if fee is None else fee.otherwise(zero)
