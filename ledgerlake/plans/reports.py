"""Management reports over the shifts, the reconstructed ledger and the gold tables.

Every report is a grouped aggregation (with partial, map-side combining) and,
where it compares periods or ranks groups, a window over the already
aggregated rows, whose size is bounded by branches times periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.config import MONEY_SUM, R8_FACT_TRANSACTIONS, VIP_THRESHOLD
from ledgerlake.operators.quality import expect_or_drop, passes
from ledgerlake.operators.shifts import branch_day_earnings as shift_earnings
from ledgerlake.operators.shifts import wallet_day_positions
from ledgerlake.plans import stages
from ledgerlake.plans.gold import gold_tables
from ledgerlake.sources.tables import branch_directory

_EARNINGS = [
    "branch_name", "date", "transactions", "wallet_sum_start", "cash_start", "wallet_sum_end",
    "cash_end", "external_sum", "profit", "is_true_shift",
]


def _money_sum(col) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def _money_sum0(col) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def _month(col: str = "date") -> Column:
    return F.trunc(F.col(col), "month")


def _earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_earnings(stages.reconstructed(spark, tables_dir)).select(*_EARNINGS)


def _shift_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("branch_name").isNotNull() & F.col("date").isNotNull())


def _typed_amount(ttype: str) -> Column:
    return F.when(F.col("transaction_type") == ttype, F.col("amount"))


# Reports on the shifts


def branch_profit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month: profit, shifts, and the change from the month just before."""
    monthly = _earnings(spark, tables_dir).groupBy("branch_name", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("shifts"), _money_sum("profit").alias("profit")
    )
    w = Window.partitionBy("branch_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("profit").over(w))
    out = monthly.withColumn("prev_profit", prev.cast(MONEY_SUM))
    return out.select(
        "branch_name", "month", "shifts", "profit", "prev_profit",
        (F.col("profit") - F.col("prev_profit")).cast(MONEY_SUM).alias("change"),
    )


def branch_performance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and branch: profit, rank among branches (ties share), share of the year."""
    yearly = _earnings(spark, tables_dir).groupBy(F.year("date").alias("year"), "branch_name").agg(
        _money_sum("profit").alias("profit"), F.count(F.lit(1)).alias("shifts")
    )
    w = Window.partitionBy("year")
    total = F.sum("profit").over(w)
    return yearly.select(
        "year", "branch_name", "profit",
        F.rank().over(Window.partitionBy("year").orderBy(F.col("profit").desc())).alias("profit_rank"),
        F.when(total != 0, F.col("profit").cast("double") / total.cast("double")).alias("share"),
        "shifts",
    )


def running_profit_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shift: profit, the branch's cumulative profit, year to date, and the shift's number."""
    e = _earnings(spark, tables_dir)
    upto = Window.partitionBy("branch_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    ytd = (
        Window.partitionBy("branch_name", F.year("date")).orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return e.select(
        "branch_name", "date", "profit",
        F.sum("profit").over(upto).cast(MONEY_SUM).alias("cumulative_profit"),
        F.sum("profit").over(ytd).cast(MONEY_SUM).alias("year_to_date"),
        F.row_number().over(Window.partitionBy("branch_name").orderBy("date")).alias("shift_number"),
    )


def year_over_year_branch_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and year: transactions and profit against the year before, with growth ratios."""
    yearly = _earnings(spark, tables_dir).groupBy("branch_name", F.year("date").alias("year")).agg(
        F.sum("transactions").cast("long").alias("transactions"), _money_sum("profit").alias("profit")
    )
    w = Window.partitionBy("branch_name").orderBy("year")
    is_prev = F.lag("year").over(w) == F.col("year") - 1
    out = yearly.withColumns(
        {
            "prev_transactions": F.when(is_prev, F.lag("transactions").over(w)),
            "prev_profit": F.when(is_prev, F.lag("profit").over(w)).cast(MONEY_SUM),
        }
    )

    def growth(cur: str, prev: str) -> Column:
        return F.when(
            F.col(prev).isNotNull() & (F.col(prev) != 0),
            F.col(cur).cast("double") / F.col(prev).cast("double") - 1,
        )

    return out.select(
        "branch_name", "year", "transactions", "profit", "prev_transactions", "prev_profit",
        growth("transactions", "prev_transactions").alias("transaction_growth"),
        growth("profit", "prev_profit").alias("profit_growth"),
    )


def weekday_profit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and weekday (1 Sunday .. 7 Saturday): shifts, profit, mean and balanced share."""
    e = _earnings(spark, tables_dir)
    out = e.groupBy("branch_name", F.dayofweek("date").alias("day_of_week")).agg(
        F.first(F.date_format("date", "EEEE")).alias("day_of_week_name"),
        F.count(F.lit(1)).alias("shifts"),
        _money_sum("profit").alias("profit"),
        F.count_if(F.col("is_true_shift")).alias("_balanced"),
    )
    return out.select(
        "branch_name", "day_of_week", "day_of_week_name", "shifts", "profit",
        (F.col("profit").cast("double") / F.col("shifts")).alias("mean_profit"),
        (F.col("_balanced") / F.col("shifts")).alias("balanced_share"),
    )


def unbalanced_shift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shift failing the balance identity, with the gap and whether cash or wallets are missing."""
    e = _earnings(spark, tables_dir).where(~F.col("is_true_shift"))
    diff = (
        F.col("wallet_sum_start") + F.col("cash_start") - F.col("wallet_sum_end") - F.col("cash_end")
        - F.col("external_sum")
    )
    reason = (
        F.when(F.col("cash_start").isNull() | F.col("cash_end").isNull(), F.lit("missing_cash"))
        .when(F.col("wallet_sum_start").isNull() | F.col("wallet_sum_end").isNull(), F.lit("missing_wallet"))
        .otherwise(F.lit("mismatch"))
    )
    return e.select(
        "branch_name", "date", "transactions", "cash_start", "cash_end",
        diff.cast(MONEY_SUM).alias("difference"), reason.alias("reason"),
    )


def shift_balance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and year: shifts, balanced shifts, the balanced share and profit."""
    e = _earnings(spark, tables_dir)
    out = e.groupBy("branch_name", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.count_if(F.col("is_true_shift")).alias("balanced"),
        _money_sum("profit").alias("profit"),
        _money_sum0(F.when(F.col("is_true_shift"), F.col("profit"))).alias("balanced_profit"),
    )
    return out.select(
        "branch_name", "year", "shifts", "balanced", (F.col("balanced") / F.col("shifts")).alias("rate"),
        "profit", "balanced_profit",
    )


def district_profit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district (via the branch directory, exact names) and year: branches, shifts, profit."""
    e = _earnings(spark, tables_dir)
    directory = branch_directory(spark, tables_dir).select(F.col("branch_name").alias("_dn"), "district")
    joined = e.join(directory, e["branch_name"] == directory["_dn"], "left")
    out = joined.groupBy("district", F.year("date").alias("year")).agg(
        F.count_distinct("branch_name").alias("branches"),
        F.count(F.lit(1)).alias("shifts"),
        F.count_if(F.col("is_true_shift")).alias("balanced_shifts"),
        _money_sum("profit").alias("profit"),
    )
    return out.withColumn("profit_per_shift", F.col("profit").cast("double") / F.col("shifts"))


def branch_profit_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected daily profit per branch for the ``horizon_days`` after its last shift.

    A seasonal mean: for each weekday, the mean profit of the branch's last
    ``weeks`` shifts on that weekday.
    Weekdays without history forecast the branch's recent overall mean.
    """
    e = _earnings(spark, tables_dir).select("branch_name", "date", "profit")
    dow = F.dayofweek("date")
    recent = e.withColumn(
        "_k", F.row_number().over(Window.partitionBy("branch_name", dow).orderBy(F.col("date").desc()))
    ).where(F.col("_k") <= weeks)
    by_dow = recent.groupBy("branch_name", dow.alias("day_of_week")).agg(
        F.avg(F.col("profit").cast("double")).alias("_dow_mean"), F.count(F.lit(1)).alias("basis_shifts")
    )
    last = e.groupBy("branch_name").agg(F.max("date").alias("_last"))
    overall = recent.groupBy("branch_name").agg(F.avg(F.col("profit").cast("double")).alias("_mean"))
    future = last.select(
        "branch_name", "_last",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("forecast_date"),
    ).withColumn("day_of_week", F.dayofweek("forecast_date"))
    out = future.join(by_dow, ["branch_name", "day_of_week"], "left").join(overall, "branch_name", "left")
    return out.select(
        "branch_name", "forecast_date", "day_of_week",
        F.coalesce(F.col("_dow_mean"), F.col("_mean")).alias("expected_profit"),
        F.coalesce(F.col("basis_shifts"), F.lit(0)).cast("long").alias("basis_shifts"),
    )


# Reports on the reconstructed ledger


def monthly_branch_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month: volumes by type, profit, cash-outs, active wallets and customers, shifts."""
    ledger = stages.materialize(stages.reconstructed(spark, tables_dir))
    rows = _shift_rows(ledger)
    month = _month().alias("month")
    kpis = rows.groupBy("branch_name", month).agg(
        F.count(F.lit(1)).alias("transactions"),
        _money_sum0(_typed_amount("receive")).alias("receive_amount"),
        _money_sum0(_typed_amount("send")).alias("send_amount"),
        _money_sum0(_typed_amount("external")).alias("external_amount"),
        _money_sum("commission").alias("profit"),
        F.count_if(F.col("is_cashout_row") == F.lit(True)).alias("cashouts"),
        F.count_distinct("myphone").alias("active_wallets"),
        F.count_distinct("customer_phone_number", "customer_name").alias("active_customers"),
    )
    shifts = shift_earnings(ledger).groupBy(F.col("branch_name").alias("_b"), _month().alias("_m")).agg(
        F.count(F.lit(1)).alias("shifts"), F.count_if(F.col("is_true_shift")).alias("balanced_shifts")
    )
    out = kpis.join(shifts, (kpis["branch_name"] == shifts["_b"]) & (kpis["month"] == shifts["_m"]), "left")
    return out.select(
        "branch_name", "month", "transactions", "receive_amount", "send_amount", "external_amount",
        "profit", "cashouts", "active_wallets", "active_customers",
        F.coalesce("shifts", F.lit(0)).alias("shifts"), F.coalesce("balanced_shifts", F.lit(0)).alias("balanced_shifts"),
    )


def cashout_flag_audit(spark: SparkSession, tables_dir: str, threshold: int = 190000) -> DataFrame:
    """Per branch and month: the keyed cash-out flag against the closing-balance threshold."""
    rows = _shift_rows(stages.reconstructed(spark, tables_dir))
    flagged = F.col("is_cashout_row") == F.lit(True)
    over = F.coalesce(
        (F.col("transaction_type") == "receive") & (F.col("total_balance_after_transaction") >= threshold),
        F.lit(False),
    )
    return rows.groupBy("branch_name", _month().alias("month")).agg(
        F.count_if(flagged).alias("flagged"),
        F.count_if(over).alias("over_threshold"),
        F.count_if(flagged & ~over).alias("flag_only"),
        F.count_if(over & ~F.coalesce(flagged, F.lit(False))).alias("threshold_only"),
        F.count_if(F.col("is_cashout_row").isNull()).alias("null_flags"),
        _money_sum0(F.when(flagged, F.col("total_balance_after_transaction"))).alias("cashout_amount"),
    )


def top_customers_per_branch(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per branch and year: the ``top`` customers (phone and name) by amount moved."""
    rows = _shift_rows(stages.reconstructed(spark, tables_dir)).where(
        F.col("customer_phone_number").isNotNull() & F.col("customer_name").isNotNull()
    )
    totals = rows.groupBy(
        "branch_name", F.year("date").alias("year"), "customer_phone_number", "customer_name"
    ).agg(F.count(F.lit(1)).alias("transactions"), _money_sum0("amount").alias("amount"))
    w = Window.partitionBy("branch_name", "year").orderBy(
        F.col("amount").desc(), F.col("customer_phone_number").asc(), F.col("customer_name").asc()
    )
    ranked = totals.withColumn("amount_rank", F.row_number().over(w)).where(F.col("amount_rank") <= top)
    return ranked.select(
        "branch_name", "year", "amount_rank", "customer_phone_number", "customer_name", "transactions", "amount"
    )


def daily_wallet_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, day and wallet: opening and closing position, rows, cash-outs, largest closing."""
    pos = wallet_day_positions(stages.reconstructed(spark, tables_dir))
    return pos.select(
        "branch_name", "date", "myphone", "row_count", "wallet_start", "wallet_end", "cashouts", "max_closing"
    )


def customer_activity_summary(spark: SparkSession, tables_dir: str, vip_threshold: int = VIP_THRESHOLD) -> DataFrame:
    """Per customer (phone, name, branch): lifetime counts, volumes by type, fees, days and segment."""
    ledger = stages.reconstructed(spark, tables_dir)
    out = ledger.groupBy("customer_phone_number", "customer_name", "branch_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        _money_sum0(_typed_amount("receive")).alias("receive_amount"),
        _money_sum0(_typed_amount("send")).alias("send_amount"),
        _money_sum0(_typed_amount("external")).alias("external_amount"),
        _money_sum("commission").alias("commission"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("active_days"),
    )
    return out.withColumn(
        "customer_segment",
        F.when(F.col("row_count") >= vip_threshold, F.lit("VIP")).otherwise(F.lit("Normal")),
    )


def branch_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shift: the cash the transactions should move against the change in counted cash."""
    ledger = stages.materialize(stages.reconstructed(spark, tables_dir))
    flows = _shift_rows(ledger).groupBy("branch_name", "date").agg(
        _money_sum0(_typed_amount("send")).alias("cash_in"),
        _money_sum0(_typed_amount("receive")).alias("cash_out"),
        _money_sum0(
            F.when(F.col("is_cashout_row") == F.lit(True), F.col("total_balance_after_transaction"))
        ).alias("cashout_transfer"),
    )
    e = shift_earnings(ledger).select(F.col("branch_name").alias("_b"), F.col("date").alias("_d"), "cash_start", "cash_end")
    out = flows.join(e, (flows["branch_name"] == e["_b"]) & (flows["date"] == e["_d"]), "left")
    expected = (F.col("cash_in") - F.col("cash_out") + F.col("cashout_transfer")).cast(MONEY_SUM)
    recorded = (F.col("cash_end") - F.col("cash_start")).cast(MONEY_SUM)
    return out.select(
        "branch_name", "date", "cash_in", "cash_out", "cashout_transfer",
        expected.alias("expected_change"), recorded.alias("recorded_change"),
        (recorded - expected).cast(MONEY_SUM).alias("gap"),
    )


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month: active customers, those first seen there that month, and returning ones."""
    rows = _shift_rows(stages.reconstructed(spark, tables_dir)).where(
        F.col("customer_phone_number").isNotNull() & F.col("customer_name").isNotNull()
    )
    active = rows.select("branch_name", _month().alias("month"), "customer_phone_number", "customer_name").distinct()
    first = F.min("month").over(Window.partitionBy("branch_name", "customer_phone_number", "customer_name"))
    active = active.withColumn("_first", first)
    out = active.groupBy("branch_name", "month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("_first")).alias("new_customers"),
    )
    return out.withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))


def multi_branch_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers (phone and name) seen under two or more branch names."""
    rows = stages.reconstructed(spark, tables_dir).where(
        F.col("customer_phone_number").isNotNull()
        & F.col("customer_name").isNotNull()
        & F.col("branch_name").isNotNull()
    )
    out = rows.groupBy("customer_phone_number", "customer_name").agg(
        F.count_distinct("branch_name").alias("branches"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return out.where(F.col("branches") >= 2)


def multi_branch_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet numbers seen under two or more branch names, with the main branch and its share."""
    rows = stages.reconstructed(spark, tables_dir).where(
        F.col("myphone").isNotNull() & F.col("branch_name").isNotNull()
    )
    per_branch = rows.groupBy("myphone", "branch_name").agg(F.count(F.lit(1)).alias("_n"))
    out = per_branch.groupBy("myphone").agg(
        F.count(F.lit(1)).alias("branches"),
        F.sum("_n").alias("row_count"),
        F.min_by("branch_name", F.struct(-F.col("_n"), F.col("branch_name"))).alias("main_branch"),
        F.max("_n").alias("_top"),
    )
    return out.where(F.col("branches") >= 2).select(
        "myphone", "branches", "row_count", "main_branch", (F.col("_top") / F.col("row_count")).alias("main_share")
    )


def ledger_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet with gaps left after the one-row-deep repair: missing amounts, closings, openings."""
    ledger = stages.reconstructed(spark, tables_dir)
    gap = (
        F.col("amount").isNull() | F.col("total_balance_after_transaction").isNull() | F.col("total_before").isNull()
    )
    out = ledger.groupBy("myphone").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("amount").isNull()).alias("missing_amount"),
        F.count_if(F.col("total_balance_after_transaction").isNull()).alias("missing_closing"),
        F.count_if(F.col("total_before").isNull()).alias("missing_opening"),
        F.min(F.when(gap, F.col("transaction_id"))).alias("first_gap_id"),
        F.count_if(gap).alias("_gaps"),
    )
    return out.where(F.col("_gaps") > 0).drop("_gaps")


def repair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and year: how many rows each cleaning and reconstruction step changed."""
    carry = ("raw_phone", "raw_commission", "raw_closing", "raw_amount", "keyed_commission")
    ledger = stages.reconstructed(spark, tables_dir, carry=carry)
    return ledger.groupBy("branch_name", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.col("raw_phone").eqNullSafe(F.col("customer_phone_number"))).alias("phones_rewritten"),
        F.count_if(
            F.coalesce(F.col("raw_commission") < 0, F.lit(False)) | F.coalesce(F.col("raw_closing") < 0, F.lit(False))
        ).alias("signs_repaired"),
        F.count_if(F.col("raw_closing").isNull() & F.col("total_balance_after_transaction").isNotNull()).alias(
            "closings_filled"
        ),
        F.count_if(F.col("raw_amount").isNull() & F.col("amount").isNotNull()).alias("amounts_filled"),
        F.count_if(
            F.col("keyed_commission").isNull() | (F.col("commission") != F.col("keyed_commission"))
        ).alias("commissions_changed"),
        F.count_if(F.col("date").isNull()).alias("dates_unparsed"),
    )


def commission_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month: fees as keyed against the fee schedule, and the rows that differ."""
    ledger = stages.reconstructed(spark, tables_dir, carry=("keyed_commission",))
    rows = _shift_rows(ledger)
    out = rows.groupBy("branch_name", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        _money_sum0("keyed_commission").alias("keyed"),
        _money_sum("commission").alias("recomputed"),
        F.count_if(
            F.col("keyed_commission").isNull() | (F.col("commission") != F.col("keyed_commission"))
        ).alias("mismatched"),
    )
    return out.select(
        "branch_name", "month", "row_count", "keyed", "recomputed",
        (F.col("recomputed") - F.col("keyed")).cast(MONEY_SUM).alias("difference"), "mismatched",
    )


def approx_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per branch and month: exact rows and a HyperLogLog estimate of distinct customers."""
    rows = _shift_rows(stages.reconstructed(spark, tables_dir)).where(
        F.col("customer_phone_number").isNotNull() & F.col("customer_name").isNotNull()
    )
    return rows.groupBy("branch_name", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(F.struct("customer_phone_number", "customer_name"), rsd)
        .cast("double")
        .alias("customers_estimate"),
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per branch and year: exact count and approximate 50th, 90th and 99th percentile amounts."""
    rows = _shift_rows(stages.reconstructed(spark, tables_dir)).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("branch_name", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select(
        "branch_name", "year", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def wallet_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per year: wallets holding at least ``share`` of the year's ledger rows.

    Counts come from one hash aggregation per (year, wallet) with map-side
    combining, so they are exact and the estimate equals the count.
    """
    rows = stages.reconstructed(spark, tables_dir).where(F.col("date").isNotNull() & F.col("myphone").isNotNull())
    per_wallet = rows.groupBy(F.year("date").alias("year"), "myphone").agg(F.count(F.lit(1)).alias("_n"))
    per_year = per_wallet.groupBy(F.col("year").alias("_y")).agg(F.sum("_n").alias("year_rows"))
    out = per_wallet.join(per_year, per_wallet["year"] == per_year["_y"])
    return out.where(F.col("_n") >= F.lit(share) * F.col("year_rows")).select(
        "year", "myphone", F.col("_n").cast("double").alias("rows_estimate"), F.col("year_rows").cast("long")
    )


# Reports on the gold tables


def _gated_gold(spark: SparkSession, tables_dir: str, **kw):
    return gold_tables(stages.materialize(stages.reconstructed(spark, tables_dir)), **kw)


def _fact_by_period(gold) -> DataFrame:
    fact = expect_or_drop(gold.fact_transactions_pre(), R8_FACT_TRANSACTIONS)
    dates = F.broadcast(gold.date.select("date_key", "year", "month"))
    return fact.join(dates, "date_key", "left")


def customer_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, month and customer segment: fact rows, customers, amount and commission."""
    gold = _gated_gold(spark, tables_dir)
    fact = _fact_by_period(gold)
    seg = gold.customer.select("customer_key", "customer_segment")
    out = fact.join(seg, "customer_key", "left")
    return out.groupBy("year", "month", "customer_segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_key").alias("customers"),
        _money_sum("amount").alias("amount"),
        _money_sum("commission").alias("commission"),
    )


def wallet_prefix_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, month and wallet prefix: fact rows, active wallets, amount and commission."""
    gold = _gated_gold(spark, tables_dir)
    fact = _fact_by_period(gold)
    wal = gold.wallet.select("wallet_key", "wallet_prefix")
    out = fact.join(wal, "wallet_key", "left")
    return out.groupBy("year", "month", "wallet_prefix").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("wallet_key").alias("wallets"),
        _money_sum("amount").alias("amount"),
        _money_sum("commission").alias("commission"),
    )


def transaction_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, month and type: fact rows, amount, mean amount, commission and share of the month."""
    gold = _gated_gold(spark, tables_dir)
    fact = _fact_by_period(gold)
    types = F.broadcast(gold.type.select("transaction_type_key", "transaction_type"))
    out = fact.join(types, "transaction_type_key", "left")
    agg = out.groupBy("year", "month", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        _money_sum("amount").alias("amount"),
        _money_sum("commission").alias("commission"),
    )
    month_rows = F.sum("transactions").over(Window.partitionBy("year", "month"))
    return agg.select(
        "year", "month", "transaction_type", "transactions", "amount",
        (F.col("amount").cast("double") / F.col("transactions")).alias("mean_amount"),
        "commission",
        (F.col("transactions") / month_rows).alias("share"),
    )


def segment_counts_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch key and segment: customers and the ledger rows they carry."""
    gold = _gated_gold(spark, tables_dir, with_counts=True)
    out = gold.customer.groupBy("branch_key", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("row_count").cast("long").alias("row_count")
    )
    names = gold.branch.select(F.col("branch_key").alias("_bk"), "branch_name")
    out = out.join(names, out["branch_key"] == names["_bk"], "left")
    return out.select("branch_key", "branch_name", "customer_segment", "customers", "row_count")


def fact_coverage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shift: ledger rows, rows the transaction fact drops, their amount, and fact rows made.

    A ledger row gives (customers matching its phone and name) x (wallets
    matching its number) fact rows when its date and type have keys and its
    own values pass the fact's gate, else none; counting matches per natural
    key gives each row's fact rows without expanding the join.
    """
    gold = _gated_gold(spark, tables_dir)
    ledger = _shift_rows(gold.ledger)
    cust = gold.customer.groupBy(
        F.col("customer_phone_number").alias("_cp"), F.col("customer_name").alias("_cn")
    ).agg(F.count(F.lit(1)).alias("_k"))
    wal = gold.wallet.groupBy(F.col("wallet_number").alias("_wn")).agg(F.count(F.lit(1)).alias("_m"))
    dates = F.broadcast(gold.date.select(F.col("full_date").alias("_d"), F.lit(1).alias("_dd")))
    types = F.broadcast(gold.type.select(F.col("transaction_type").alias("_t"), F.lit(1).alias("_tt")))
    rows = ledger.join(
        cust, (ledger["customer_phone_number"] == cust["_cp"]) & (ledger["customer_name"] == cust["_cn"]), "left"
    )
    rows = rows.join(wal, rows["myphone"] == wal["_wn"], "left")
    rows = rows.join(dates, rows["date"] == dates["_d"], "left")
    rows = rows.join(types, rows["transaction_type"] == types["_t"], "left")
    row_rules = {k: v for k, v in R8_FACT_TRANSACTIONS.items() if not k.endswith("_key_present")}
    own_ok = F.lit(True)
    for sql in row_rules.values():
        own_ok = own_ok & passes(sql)
    made = F.when(
        own_ok & F.col("_dd").isNotNull() & F.col("_tt").isNotNull(),
        F.coalesce(F.col("_k"), F.lit(0)) * F.coalesce(F.col("_m"), F.lit(0)),
    ).otherwise(F.lit(0))
    rows = rows.withColumn("_made", made.cast("long"))
    return rows.groupBy("branch_name", "date").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(F.col("_made") == 0).alias("dropped_rows"),
        _money_sum0(F.when(F.col("_made") == 0, F.col("amount"))).alias("dropped_amount"),
        F.sum("_made").cast("long").alias("fact_rows"),
    )


def amount_balance_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month: rows whose balance did not move by exactly their amount.

    A credit should close at its opening plus the amount and a debit at its
    opening minus it. No gate checks this, so rows can pass every rule and
    still not add up; ``difference`` sums the absolute gaps. Rows of unknown
    type, or missing the amount or either balance, are not checked.
    """
    rows = _shift_rows(stages.reconstructed(spark, tables_dir))
    moved = F.when(
        F.col("transaction_type") == "receive",
        F.col("total_balance_after_transaction") - F.col("total_before"),
    ).when(
        F.col("transaction_type").isin("send", "external"),
        F.col("total_before") - F.col("total_balance_after_transaction"),
    )
    gap = F.abs(moved - F.col("amount"))
    return rows.groupBy("branch_name", _month().alias("month")).agg(
        F.count_if(gap.isNotNull()).alias("checked"),
        F.count_if(gap > 0).alias("mismatched"),
        _money_sum0(F.when(gap > 0, gap)).alias("difference"),
    )


def cash_count_gaps(spark: SparkSession, tables_dir: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Per shift: running cash counts between the first and last row against the cash moved so far.

    The first row's count is the cash before it; a count on a later row is the
    cash after it, which should equal the first count plus the cash the rows
    up to and including it moved (send: plus amount; receive: minus amount,
    plus the closing balance when the row empties the wallet into cash;
    external: nothing). Rows are in shift order: id (NULLs first), then wallet
    number, then ledger rank.

    The running sum is a prefix sum cut by id buckets of ``bucket_width``: each
    (shift, bucket) is ordered and summed on its own, and a small table of
    bucket totals per shift gives each bucket's starting offset, so a shift
    holding a large share of all rows is still spread over many tasks.
    """
    rows = _shift_rows(stages.reconstructed(spark, tables_dir))
    moved = (
        F.when(F.col("transaction_type") == "send", F.col("amount"))
        .when(
            F.col("transaction_type") == "receive",
            -F.col("amount")
            + F.when(F.col("is_cashout_row") == F.lit(True), F.col("total_balance_after_transaction")).otherwise(0),
        )
        .otherwise(F.lit(0))
    )
    idk = F.coalesce(F.col("transaction_id").cast("long"), F.lit(-(1 << 40)))
    rows = rows.select(
        "branch_name", "date", "cash_balance", "myphone", "ranked",
        idk.alias("_id"),
        F.floor(idk / F.lit(bucket_width)).cast("long").alias("_bucket"),
        F.coalesce(moved, F.lit(0)).alias("_moved"),
    )
    part = ["branch_name", "date", "_bucket"]
    local = Window.partitionBy(*part).orderBy("_id", F.col("myphone").asc_nulls_first(), "ranked")
    rows = rows.withColumns(
        {
            "_local_pos": F.row_number().over(local),
            "_local_moved": F.sum("_moved").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    totals = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.sum("_moved").alias("_m"))
    before = Window.partitionBy("branch_name", "date").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_m_before"),
    )
    rows = rows.join(offsets, part).withColumns(
        {
            "_pos": F.col("_n_before") + F.col("_local_pos"),
            "_running": F.col("_m_before") + F.col("_local_moved"),
        }
    )
    starts = rows.where(F.col("_pos") == 1).select(
        F.col("branch_name").alias("_b"), F.col("date").alias("_d"), F.col("cash_balance").alias("_start")
    )
    later = rows.where((F.col("_pos") > 1) & F.col("cash_balance").isNotNull())
    later = later.join(starts, (later["branch_name"] == starts["_b"]) & (later["date"] == starts["_d"]))
    later = later.where(F.col("_start").isNotNull())
    gap = F.abs(F.col("cash_balance") - (F.col("_start") + F.col("_running")))
    return later.groupBy("branch_name", "date").agg(
        F.count(F.lit(1)).alias("counts_checked"),
        F.count_if(gap != 0).alias("counts_mismatched"),
        F.max(gap).cast(MONEY_SUM).alias("largest_gap"),
    )
