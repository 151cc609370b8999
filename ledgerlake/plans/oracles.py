"""DuckDB reference SQL for the queries, over the input tables registered as views by name.

Each statement restates what a query returns, independently of the Spark
plan: the ledger is rebuilt with one window per wallet (see
``sql/reconstructed_ledger.sql``) and shift measures use window functions
where the Spark job uses aggregates. Queries whose output is approximate by
design, or stamped with a load time, have no statement here.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from ledgerlake.config import (
    R1_STANDARDISED,
    R2_RECONSTRUCTED,
    R3_DIM_BRANCH,
    R4_DIM_TRANSACTION_TYPE,
    R5_DIM_DATE,
    R6_DIM_WALLET,
    R7_DIM_CUSTOMER,
    R8_FACT_TRANSACTIONS,
    R9_FACT_DAILY,
    R10_SHIFT_BALANCED,
)

_SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=1)
def ledger_sql() -> str:
    """The CTE chain ending in ``ledger`` (plus ``raw`` and ``std``)."""
    return (_SQL_DIR / "reconstructed_ledger.sql").read_text()


# Shift measures from the ledger, with windows for first and last rows.
SHIFTS = """,
shift_rows AS (
    SELECT * FROM ledger WHERE branch_name IS NOT NULL AND date IS NOT NULL
),
ordered AS (
    SELECT *,
        first_value(total_before) OVER (PARTITION BY branch_name, date, myphone ORDER BY ranked) AS w_start,
        first_value(CASE WHEN is_cashout_row THEN 0.00 ELSE total_balance_after_transaction END)
            OVER (PARTITION BY branch_name, date, myphone ORDER BY ranked DESC) AS w_end,
        row_number() OVER (PARTITION BY branch_name, date, myphone ORDER BY ranked) AS w_pos,
        first_value(cash_balance) OVER (PARTITION BY branch_name, date
            ORDER BY transaction_id ASC NULLS FIRST, myphone ASC NULLS FIRST, ranked ASC) AS c_start,
        first_value(cash_balance) OVER (PARTITION BY branch_name, date
            ORDER BY transaction_id DESC NULLS LAST, myphone DESC NULLS LAST, ranked DESC) AS c_end
    FROM shift_rows
),
wallet_day AS (
    SELECT branch_name, date, myphone,
        count(*) AS row_count,
        CAST(max(w_start) FILTER (WHERE w_pos = 1) AS DECIMAL(18,2)) AS wallet_start,
        CAST(max(w_end) FILTER (WHERE w_pos = 1) AS DECIMAL(18,2)) AS wallet_end,
        count(*) FILTER (WHERE is_cashout_row) AS cashouts,
        max(total_balance_after_transaction) AS max_closing
    FROM ordered GROUP BY branch_name, date, myphone
),
shift_cash AS (
    SELECT branch_name, date, max(c_start) AS cash_start_any, bool_or(c_start IS NULL) AS start_null,
        max(c_end) AS cash_end_any, bool_or(c_end IS NULL) AS end_null,
        count(*) AS transactions,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'external'), 0) AS DECIMAL(28,2)) AS external_sum,
        CAST(sum(commission) AS DECIMAL(28,2)) AS profit
    FROM ordered GROUP BY branch_name, date
),
earnings AS (
    SELECT c.branch_name, c.date, c.transactions,
        CAST(w.ws AS DECIMAL(28,2)) AS wallet_sum_start,
        CAST(CASE WHEN c.start_null THEN NULL ELSE c.cash_start_any END AS DECIMAL(18,2)) AS cash_start,
        CAST(w.we AS DECIMAL(28,2)) AS wallet_sum_end,
        CAST(CASE WHEN c.end_null THEN NULL ELSE c.cash_end_any END AS DECIMAL(18,2)) AS cash_end,
        c.external_sum, c.profit
    FROM shift_cash c
    JOIN (SELECT branch_name, date, sum(wallet_start) AS ws, sum(wallet_end) AS we
          FROM wallet_day GROUP BY branch_name, date) w
      ON c.branch_name = w.branch_name AND c.date = w.date
),
shifts AS (
    SELECT *, coalesce(wallet_sum_start + cash_start = wallet_sum_end + cash_end + external_sum, FALSE) AS is_true_shift
    FROM earnings
)
"""

# Gold dimensions before and after their drop gates, keyed with global windows.
GOLD = SHIFTS + """,
branch_pre AS (
    SELECT CAST(row_number() OVER (ORDER BY branch_name ASC NULLS FIRST) AS INTEGER) AS branch_key, branch_name
    FROM (SELECT DISTINCT branch_name FROM ledger)
),
branch AS (SELECT * FROM branch_pre WHERE branch_key IS NOT NULL AND branch_name IS NOT NULL),
type_pre AS (
    SELECT CAST(row_number() OVER (ORDER BY transaction_type ASC NULLS FIRST) AS INTEGER) AS transaction_type_key,
        transaction_type
    FROM (SELECT DISTINCT transaction_type FROM ledger)
),
ttype AS (
    SELECT * FROM type_pre
    WHERE transaction_type_key IS NOT NULL AND coalesce(transaction_type IN ('receive', 'send', 'external'), FALSE)
),
date_pre AS (
    SELECT CAST(row_number() OVER (ORDER BY full_date ASC NULLS FIRST) AS INTEGER) AS date_key,
        full_date,
        CAST(day(full_date) AS INTEGER) AS day,
        CAST(month(full_date) AS INTEGER) AS month,
        strftime(full_date, '%B') AS month_name,
        CAST(quarter(full_date) AS INTEGER) AS quarter,
        CAST(year(full_date) AS INTEGER) AS year,
        CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
        strftime(full_date, '%A') AS day_of_week_name
    FROM (SELECT DISTINCT date AS full_date FROM ledger)
),
dates AS (
    SELECT * FROM date_pre
    WHERE date_key IS NOT NULL AND full_date IS NOT NULL AND coalesce(year BETWEEN 2015 AND 2026, FALSE)
),
wallet_pre AS (
    SELECT CAST(row_number() OVER (ORDER BY p.myphone ASC NULLS FIRST, p.branch_name ASC NULLS FIRST) AS INTEGER) AS wallet_key,
        p.myphone AS wallet_number, substr(p.myphone, 1, 3) AS wallet_prefix, b.branch_key
    FROM (SELECT DISTINCT myphone, branch_name FROM ledger) p
    LEFT JOIN branch b ON p.branch_name = b.branch_name
),
wallets AS (
    SELECT * FROM wallet_pre
    WHERE wallet_key IS NOT NULL AND wallet_number IS NOT NULL
      AND coalesce(wallet_prefix IN ('010', '012'), FALSE) AND branch_key IS NOT NULL
),
customer_counts AS (
    SELECT customer_phone_number, customer_name, branch_name, count(*) AS row_count
    FROM ledger GROUP BY customer_phone_number, customer_name, branch_name
),
customer_pre AS (
    SELECT CAST(row_number() OVER (ORDER BY c.customer_name ASC NULLS FIRST, c.customer_phone_number ASC NULLS FIRST,
            c.branch_name ASC NULLS FIRST) AS INTEGER) AS customer_key,
        c.customer_name, c.customer_phone_number,
        CASE WHEN c.row_count >= 2880 THEN 'VIP' ELSE 'Normal' END AS customer_segment,
        b.branch_key, c.row_count, c.branch_name
    FROM customer_counts c LEFT JOIN branch b ON c.branch_name = b.branch_name
),
customers AS (
    SELECT * FROM customer_pre
    WHERE customer_key IS NOT NULL AND customer_phone_number IS NOT NULL
      AND coalesce(customer_segment IN ('VIP', 'Normal'), FALSE) AND branch_key IS NOT NULL
),
fact_pre AS (
    SELECT l.transaction_id, c.customer_key, w.wallet_key, d.date_key, t.transaction_type_key,
        l.amount, l.total_balance_after_transaction, l.commission,
        l.branch_name AS l_branch, l.date AS l_date
    FROM ledger l
    LEFT JOIN customers c ON l.customer_phone_number = c.customer_phone_number AND l.customer_name = c.customer_name
    LEFT JOIN wallets w ON l.myphone = w.wallet_number
    LEFT JOIN dates d ON l.date = d.full_date
    LEFT JOIN ttype t ON l.transaction_type = t.transaction_type
),
fact AS (
    SELECT * FROM fact_pre
    WHERE transaction_id IS NOT NULL AND customer_key IS NOT NULL AND wallet_key IS NOT NULL
      AND date_key IS NOT NULL AND transaction_type_key IS NOT NULL AND amount IS NOT NULL
      AND coalesce(amount >= 0, FALSE) AND total_balance_after_transaction IS NOT NULL
      AND coalesce(total_balance_after_transaction BETWEEN 0 AND 200000, FALSE) AND coalesce(commission >= 0, FALSE)
),
daily_pre AS (
    SELECT b.branch_key, d.date_key, s.wallet_sum_start, s.cash_start, s.wallet_sum_end, s.cash_end,
        s.external_sum, s.profit, s.is_true_shift
    FROM shifts s
    LEFT JOIN branch b ON s.branch_name = b.branch_name
    LEFT JOIN dates d ON s.date = d.full_date
)
"""

_FACT_COLS = (
    "transaction_id, customer_key, wallet_key, date_key, transaction_type_key, amount, "
    "total_balance_after_transaction, commission"
)


def _duck(sql: str) -> str:
    """A rule in DuckDB's dialect: ``x RLIKE 'p'`` becomes ``regexp_matches(x, 'p')``."""
    return re.sub(r"(\w+) RLIKE ('[^']*')", r"regexp_matches(\1, \2)", sql)


def _rule_rows(rule_set: str, policy: str, table: str, rules: dict) -> str:
    parts = []
    for i, sql in enumerate(map(_duck, rules.values())):
        parts.append(
            f"SELECT '{rule_set}' AS rule_set, {i + 1} AS rule_no, '{policy}' AS policy, "
            f"count(*) AS checked, count(*) FILTER (WHERE NOT coalesce(({sql}), FALSE)) AS failed FROM {table}"
        )
    return " UNION ALL ".join(parts)


def _violations(rule_set: str, table: str, rules: dict, cols: str) -> str:
    parts = []
    for i, sql in enumerate(map(_duck, rules.values())):
        parts.append(
            f"SELECT '{rule_set}' AS rule_set, {i + 1} AS rule_no, {cols} FROM {table} "
            f"WHERE NOT coalesce(({sql}), FALSE)"
        )
    return " UNION ALL ".join(parts)


def _statements() -> dict[str, str]:
    L = ledger_sql()
    S = L + SHIFTS
    G = L + GOLD
    q: dict[str, str] = {}

    q["branch_day_earnings"] = S + """
SELECT branch_name, date, transactions, wallet_sum_start, cash_start, wallet_sum_end, cash_end,
    external_sum, profit, is_true_shift FROM shifts"""

    q["silver_rule_report"] = L + (
        "SELECT rule_set, CAST(rule_no AS INTEGER) AS rule_no, policy, checked, failed FROM ("
        + _rule_rows("R1", "fail", "std", R1_STANDARDISED)
        + " UNION ALL "
        + _rule_rows("R2", "fail", "ledger", R2_RECONSTRUCTED)
        + ")"
    )

    cols = "source_file, transaction_id, myphone, branch_name, date"
    q["rule_violation_rows"] = L + (
        f"SELECT rule_set, CAST(rule_no AS INTEGER) AS rule_no, {cols} FROM ("
        + _violations("R1", "std", R1_STANDARDISED, cols)
        + " UNION ALL "
        + _violations("R2", "ledger", R2_RECONSTRUCTED, cols)
        + ")"
    )

    q["dim_branch"] = G + "SELECT branch_key, branch_name FROM branch"
    q["dim_transaction_type"] = G + "SELECT transaction_type_key, transaction_type FROM ttype"
    q["dim_date"] = G + (
        "SELECT date_key, full_date, day, month, month_name, quarter, year, day_of_week, day_of_week_name FROM dates"
    )
    q["dim_wallet"] = G + "SELECT wallet_key, wallet_number, wallet_prefix, branch_key FROM wallets"
    q["dim_customer"] = G + (
        "SELECT customer_key, customer_name, customer_phone_number, customer_segment, branch_key FROM customers"
    )
    q["fact_transactions"] = G + f"SELECT {_FACT_COLS} FROM fact"
    q["fact_transactions_by_branch"] = G + f"""
, by_branch AS (
    SELECT l.transaction_id, c.customer_key, w.wallet_key, d.date_key, t.transaction_type_key,
        l.amount, l.total_balance_after_transaction, l.commission
    FROM ledger l
    LEFT JOIN branch rb ON l.branch_name = rb.branch_name
    LEFT JOIN customers c ON l.customer_phone_number = c.customer_phone_number
        AND l.customer_name = c.customer_name AND rb.branch_key = c.branch_key
    LEFT JOIN wallets w ON l.myphone = w.wallet_number AND rb.branch_key = w.branch_key
    LEFT JOIN dates d ON l.date = d.full_date
    LEFT JOIN ttype t ON l.transaction_type = t.transaction_type
)
SELECT {_FACT_COLS} FROM by_branch
WHERE transaction_id IS NOT NULL AND customer_key IS NOT NULL AND wallet_key IS NOT NULL
  AND date_key IS NOT NULL AND transaction_type_key IS NOT NULL AND amount IS NOT NULL
  AND coalesce(amount >= 0, FALSE) AND total_balance_after_transaction IS NOT NULL
  AND coalesce(total_balance_after_transaction BETWEEN 0 AND 200000, FALSE) AND coalesce(commission >= 0, FALSE)"""
    q["fact_branch_daily_profit"] = G + (
        "SELECT branch_key, date_key, wallet_sum_start, cash_start, wallet_sum_end, cash_end, external_sum, "
        "profit, is_true_shift FROM daily_pre"
    )
    q["gold_rule_report"] = G + (
        "SELECT rule_set, CAST(rule_no AS INTEGER) AS rule_no, policy, checked, failed FROM ("
        + " UNION ALL ".join(
            [
                _rule_rows("R3", "drop", "branch_pre", R3_DIM_BRANCH),
                _rule_rows("R4", "drop", "type_pre", R4_DIM_TRANSACTION_TYPE),
                _rule_rows("R5", "drop", "date_pre", R5_DIM_DATE),
                _rule_rows("R6", "drop", "wallet_pre", R6_DIM_WALLET),
                _rule_rows("R7", "drop", "customer_pre", R7_DIM_CUSTOMER),
                _rule_rows("R8", "drop", "fact_pre", R8_FACT_TRANSACTIONS),
                _rule_rows("R9", "fail", "daily_pre", R9_FACT_DAILY),
                _rule_rows("R10", "fail", "daily_pre", R10_SHIFT_BALANCED),
            ]
        )
        + ")"
    )

    q["branch_profit_trend"] = S + """
, monthly AS (
    SELECT branch_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS shifts,
        CAST(sum(profit) AS DECIMAL(28,2)) AS profit
    FROM shifts GROUP BY ALL
)
SELECT m.branch_name, m.month, m.shifts, m.profit, p.profit AS prev_profit,
    CAST(m.profit - p.profit AS DECIMAL(28,2)) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.branch_name = m.branch_name AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

    q["branch_performance_ranking"] = S + """
, yearly AS (
    SELECT CAST(year(date) AS INTEGER) AS year, branch_name, CAST(sum(profit) AS DECIMAL(28,2)) AS profit,
        count(*) AS shifts
    FROM shifts GROUP BY ALL
)
SELECT y.year, y.branch_name, y.profit,
    CAST(1 + (SELECT count(*) FROM yearly o WHERE o.year = y.year AND o.profit > y.profit) AS INTEGER) AS profit_rank,
    CASE WHEN t.total <> 0 THEN CAST(y.profit AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share,
    y.shifts
FROM yearly y JOIN (SELECT year, sum(profit) AS total FROM yearly GROUP BY year) t ON t.year = y.year"""

    q["running_profit_to_date"] = S + """
SELECT branch_name, date, profit,
    CAST(sum(profit) OVER (PARTITION BY branch_name ORDER BY date ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS cumulative_profit,
    CAST(sum(profit) OVER (PARTITION BY branch_name, year(date) ORDER BY date ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS year_to_date,
    CAST(row_number() OVER (PARTITION BY branch_name ORDER BY date) AS INTEGER) AS shift_number
FROM shifts"""

    q["year_over_year_branch_growth"] = S + """
, yearly AS (
    SELECT branch_name, CAST(year(date) AS INTEGER) AS year, CAST(sum(transactions) AS BIGINT) AS transactions,
        CAST(sum(profit) AS DECIMAL(28,2)) AS profit
    FROM shifts GROUP BY ALL
)
SELECT y.branch_name, y.year, y.transactions, y.profit, p.transactions AS prev_transactions, p.profit AS prev_profit,
    CASE WHEN p.transactions IS NOT NULL AND p.transactions <> 0
        THEN CAST(y.transactions AS DOUBLE) / CAST(p.transactions AS DOUBLE) - 1 END AS transaction_growth,
    CASE WHEN p.profit IS NOT NULL AND p.profit <> 0
        THEN CAST(y.profit AS DOUBLE) / CAST(p.profit AS DOUBLE) - 1 END AS profit_growth
FROM yearly y LEFT JOIN yearly p ON p.branch_name = y.branch_name AND p.year = y.year - 1"""

    q["weekday_profit_profile"] = S + """
SELECT branch_name, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, min(strftime(date, '%A')) AS day_of_week_name,
    count(*) AS shifts, CAST(sum(profit) AS DECIMAL(28,2)) AS profit,
    CAST(sum(profit) AS DOUBLE) / count(*) AS mean_profit,
    count(*) FILTER (WHERE is_true_shift) / count(*) AS balanced_share
FROM shifts GROUP BY branch_name, dayofweek(date)"""

    q["unbalanced_shift_report"] = S + """
SELECT branch_name, date, transactions, cash_start, cash_end,
    CAST(wallet_sum_start + cash_start - wallet_sum_end - cash_end - external_sum AS DECIMAL(28,2)) AS difference,
    CASE WHEN cash_start IS NULL OR cash_end IS NULL THEN 'missing_cash'
         WHEN wallet_sum_start IS NULL OR wallet_sum_end IS NULL THEN 'missing_wallet'
         ELSE 'mismatch' END AS reason
FROM shifts WHERE NOT is_true_shift"""

    q["shift_balance_rate"] = S + """
SELECT branch_name, CAST(year(date) AS INTEGER) AS year, count(*) AS shifts,
    count(*) FILTER (WHERE is_true_shift) AS balanced,
    count(*) FILTER (WHERE is_true_shift) / count(*) AS rate,
    CAST(sum(profit) AS DECIMAL(28,2)) AS profit,
    CAST(coalesce(sum(profit) FILTER (WHERE is_true_shift), 0) AS DECIMAL(28,2)) AS balanced_profit
FROM shifts GROUP BY ALL"""

    q["district_profit_summary"] = S + """
SELECT d.district, CAST(year(s.date) AS INTEGER) AS year, count(DISTINCT s.branch_name) AS branches,
    count(*) AS shifts, count(*) FILTER (WHERE s.is_true_shift) AS balanced_shifts,
    CAST(sum(s.profit) AS DECIMAL(28,2)) AS profit, CAST(sum(s.profit) AS DOUBLE) / count(*) AS profit_per_shift
FROM shifts s LEFT JOIN branch_directory d ON s.branch_name = d.branch_name
GROUP BY d.district, year(s.date)"""

    q["monthly_branch_kpis"] = S + """
, kpi AS (
    SELECT branch_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transactions,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'receive'), 0) AS DECIMAL(28,2)) AS receive_amount,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'send'), 0) AS DECIMAL(28,2)) AS send_amount,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'external'), 0) AS DECIMAL(28,2)) AS external_amount,
        CAST(sum(commission) AS DECIMAL(28,2)) AS profit,
        count(*) FILTER (WHERE is_cashout_row) AS cashouts,
        count(DISTINCT myphone) AS active_wallets,
        count(DISTINCT (customer_phone_number, customer_name))
            FILTER (WHERE customer_phone_number IS NOT NULL AND customer_name IS NOT NULL) AS active_customers
    FROM shift_rows GROUP BY ALL
),
sm AS (
    SELECT branch_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS shifts,
        count(*) FILTER (WHERE is_true_shift) AS balanced_shifts
    FROM shifts GROUP BY ALL
)
SELECT k.*, coalesce(sm.shifts, 0) AS shifts, coalesce(sm.balanced_shifts, 0) AS balanced_shifts
FROM kpi k LEFT JOIN sm ON k.branch_name = sm.branch_name AND k.month = sm.month"""

    q["cashout_flag_audit"] = S + """
, flagged AS (
    SELECT *, coalesce(transaction_type = 'receive' AND total_balance_after_transaction >= 190000, FALSE) AS over_t
    FROM shift_rows
)
SELECT branch_name, CAST(date_trunc('month', date) AS DATE) AS month,
    count(*) FILTER (WHERE is_cashout_row) AS flagged,
    count(*) FILTER (WHERE over_t) AS over_threshold,
    count(*) FILTER (WHERE is_cashout_row AND NOT over_t) AS flag_only,
    count(*) FILTER (WHERE over_t AND NOT coalesce(is_cashout_row, FALSE)) AS threshold_only,
    count(*) FILTER (WHERE is_cashout_row IS NULL) AS null_flags,
    CAST(coalesce(sum(total_balance_after_transaction) FILTER (WHERE is_cashout_row), 0) AS DECIMAL(28,2)) AS cashout_amount
FROM flagged GROUP BY ALL"""

    q["top_customers_per_branch"] = S + """
, totals AS (
    SELECT branch_name, CAST(year(date) AS INTEGER) AS year, customer_phone_number, customer_name,
        count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
    FROM shift_rows WHERE customer_phone_number IS NOT NULL AND customer_name IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY branch_name, year
        ORDER BY amount DESC, customer_phone_number ASC, customer_name ASC) AS INTEGER) AS amount_rank
    FROM totals
)
SELECT branch_name, year, amount_rank, customer_phone_number, customer_name, transactions, amount
FROM ranked WHERE amount_rank <= 10"""

    q["daily_wallet_positions"] = S + """
SELECT branch_name, date, myphone, row_count, wallet_start, wallet_end, cashouts, max_closing FROM wallet_day"""

    q["customer_activity_summary"] = L + """
SELECT customer_phone_number, customer_name, branch_name, count(*) AS row_count,
    CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'receive'), 0) AS DECIMAL(28,2)) AS receive_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'send'), 0) AS DECIMAL(28,2)) AS send_amount,
    CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'external'), 0) AS DECIMAL(28,2)) AS external_amount,
    CAST(sum(commission) AS DECIMAL(28,2)) AS commission,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
    CASE WHEN count(*) >= 2880 THEN 'VIP' ELSE 'Normal' END AS customer_segment
FROM ledger GROUP BY ALL"""

    q["branch_cash_flow"] = S + """
, flows AS (
    SELECT branch_name, date,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'send'), 0) AS DECIMAL(28,2)) AS cash_in,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'receive'), 0) AS DECIMAL(28,2)) AS cash_out,
        CAST(coalesce(sum(total_balance_after_transaction) FILTER (WHERE is_cashout_row), 0) AS DECIMAL(28,2)) AS cashout_transfer
    FROM shift_rows GROUP BY ALL
)
SELECT f.branch_name, f.date, f.cash_in, f.cash_out, f.cashout_transfer,
    CAST(f.cash_in - f.cash_out + f.cashout_transfer AS DECIMAL(28,2)) AS expected_change,
    CAST(s.cash_end - s.cash_start AS DECIMAL(28,2)) AS recorded_change,
    CAST((s.cash_end - s.cash_start) - (f.cash_in - f.cash_out + f.cashout_transfer) AS DECIMAL(28,2)) AS gap
FROM flows f JOIN shifts s ON f.branch_name = s.branch_name AND f.date = s.date"""

    q["new_customers_by_month"] = S + """
, active AS (
    SELECT DISTINCT branch_name, CAST(date_trunc('month', date) AS DATE) AS month, customer_phone_number, customer_name
    FROM shift_rows WHERE customer_phone_number IS NOT NULL AND customer_name IS NOT NULL
),
firsts AS (
    SELECT branch_name, customer_phone_number, customer_name, min(month) AS first_month FROM active GROUP BY ALL
)
SELECT a.branch_name, a.month, count(*) AS active_customers,
    count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
    count(*) - count(*) FILTER (WHERE a.month = f.first_month) AS returning_customers
FROM active a JOIN firsts f USING (branch_name, customer_phone_number, customer_name)
GROUP BY a.branch_name, a.month"""

    q["multi_branch_customers"] = L + """
SELECT customer_phone_number, customer_name, count(DISTINCT branch_name) AS branches, count(*) AS row_count,
    min(date) AS first_date, max(date) AS last_date
FROM ledger
WHERE customer_phone_number IS NOT NULL AND customer_name IS NOT NULL AND branch_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT branch_name) >= 2"""

    q["multi_branch_wallets"] = L + """
, per AS (
    SELECT myphone, branch_name, count(*) AS n FROM ledger
    WHERE myphone IS NOT NULL AND branch_name IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY myphone ORDER BY n DESC, branch_name ASC) AS k,
        count(*) OVER (PARTITION BY myphone) AS branches, sum(n) OVER (PARTITION BY myphone) AS row_count
    FROM per
)
SELECT myphone, branches, CAST(row_count AS BIGINT) AS row_count, branch_name AS main_branch,
    n / row_count AS main_share
FROM ranked WHERE k = 1 AND branches >= 2"""

    q["ledger_gap_report"] = L + """
SELECT myphone, count(*) AS row_count,
    count(*) FILTER (WHERE amount IS NULL) AS missing_amount,
    count(*) FILTER (WHERE total_balance_after_transaction IS NULL) AS missing_closing,
    count(*) FILTER (WHERE total_before IS NULL) AS missing_opening,
    min(transaction_id) FILTER (WHERE amount IS NULL OR total_balance_after_transaction IS NULL
        OR total_before IS NULL) AS first_gap_id
FROM ledger GROUP BY myphone
HAVING count(*) FILTER (WHERE amount IS NULL OR total_balance_after_transaction IS NULL OR total_before IS NULL) > 0"""

    q["repair_summary"] = L + """
SELECT branch_name, CAST(year(date) AS INTEGER) AS year, count(*) AS row_count,
    count(*) FILTER (WHERE raw_phone IS DISTINCT FROM customer_phone_number) AS phones_rewritten,
    count(*) FILTER (WHERE coalesce(raw_commission < 0, FALSE) OR coalesce(raw_closing < 0, FALSE)) AS signs_repaired,
    count(*) FILTER (WHERE raw_closing IS NULL AND total_balance_after_transaction IS NOT NULL) AS closings_filled,
    count(*) FILTER (WHERE raw_amount IS NULL AND amount IS NOT NULL) AS amounts_filled,
    count(*) FILTER (WHERE keyed_commission IS NULL OR commission <> keyed_commission) AS commissions_changed,
    count(*) FILTER (WHERE date IS NULL) AS dates_unparsed
FROM ledger GROUP BY ALL"""

    q["commission_audit"] = S + """
SELECT branch_name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS row_count,
    CAST(coalesce(sum(keyed_commission), 0) AS DECIMAL(28,2)) AS keyed,
    CAST(sum(commission) AS DECIMAL(28,2)) AS recomputed,
    CAST(sum(commission) - coalesce(sum(keyed_commission), 0) AS DECIMAL(28,2)) AS difference,
    count(*) FILTER (WHERE keyed_commission IS NULL OR commission <> keyed_commission) AS mismatched
FROM shift_rows GROUP BY ALL"""

    q["wallet_heavy_hitters"] = L + """
, per AS (
    SELECT CAST(year(date) AS INTEGER) AS year, myphone, count(*) AS n FROM ledger
    WHERE date IS NOT NULL AND myphone IS NOT NULL GROUP BY ALL
),
yr AS (SELECT year, sum(n) AS year_rows FROM per GROUP BY year)
SELECT p.year, p.myphone, CAST(p.n AS DOUBLE) AS rows_estimate, CAST(y.year_rows AS BIGINT) AS year_rows
FROM per p JOIN yr y USING (year) WHERE p.n >= 0.01 * y.year_rows"""

    q["customer_segment_mix"] = G + """
SELECT d.year, d.month, c.customer_segment, count(*) AS transactions, count(DISTINCT f.customer_key) AS customers,
    CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(f.commission) AS DECIMAL(28,2)) AS commission
FROM fact f LEFT JOIN customers c ON f.customer_key = c.customer_key LEFT JOIN dates d ON f.date_key = d.date_key
GROUP BY d.year, d.month, c.customer_segment"""

    q["wallet_prefix_mix"] = G + """
SELECT d.year, d.month, w.wallet_prefix, count(*) AS transactions, count(DISTINCT f.wallet_key) AS wallets,
    CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(f.commission) AS DECIMAL(28,2)) AS commission
FROM fact f LEFT JOIN wallets w ON f.wallet_key = w.wallet_key LEFT JOIN dates d ON f.date_key = d.date_key
GROUP BY d.year, d.month, w.wallet_prefix"""

    q["transaction_type_mix"] = G + """
, agg AS (
    SELECT d.year, d.month, t.transaction_type, count(*) AS transactions,
        CAST(sum(f.amount) AS DECIMAL(28,2)) AS amount, CAST(sum(f.commission) AS DECIMAL(28,2)) AS commission
    FROM fact f LEFT JOIN ttype t ON f.transaction_type_key = t.transaction_type_key
    LEFT JOIN dates d ON f.date_key = d.date_key
    GROUP BY d.year, d.month, t.transaction_type
)
SELECT year, month, transaction_type, transactions, amount, CAST(amount AS DOUBLE) / transactions AS mean_amount,
    commission, transactions / sum(transactions) OVER (PARTITION BY year, month) AS share
FROM agg"""

    q["segment_counts_by_branch"] = G + """
SELECT c.branch_key, b.branch_name, c.customer_segment, count(*) AS customers, CAST(sum(c.row_count) AS BIGINT) AS row_count
FROM customers c LEFT JOIN branch b ON c.branch_key = b.branch_key
GROUP BY c.branch_key, b.branch_name, c.customer_segment"""

    q["fact_coverage_gap"] = G + """
, made AS (
    SELECT l_branch, l_date, count(*) AS n FROM fact GROUP BY ALL
),
per_row AS (
    SELECT l.branch_name, l.date, l.amount, l.transaction_id, l.myphone, l.customer_phone_number, l.customer_name,
        l.total_balance_after_transaction, l.commission, l.transaction_type,
        (SELECT count(*) FROM customers c WHERE c.customer_phone_number = l.customer_phone_number
            AND c.customer_name = l.customer_name) AS k,
        (SELECT count(*) FROM wallets w WHERE w.wallet_number = l.myphone) AS m,
        EXISTS (SELECT 1 FROM dates d WHERE d.full_date = l.date) AS has_date,
        EXISTS (SELECT 1 FROM ttype t WHERE t.transaction_type = l.transaction_type) AS has_type
    FROM ledger l WHERE l.branch_name IS NOT NULL AND l.date IS NOT NULL
),
rows_made AS (
    SELECT *, CASE WHEN transaction_id IS NOT NULL AND amount IS NOT NULL AND coalesce(amount >= 0, FALSE)
        AND total_balance_after_transaction IS NOT NULL
        AND coalesce(total_balance_after_transaction BETWEEN 0 AND 200000, FALSE)
        AND coalesce(commission >= 0, FALSE) AND has_date AND has_type THEN k * m ELSE 0 END AS made
    FROM per_row
)
SELECT r.branch_name, r.date, count(*) AS ledger_rows, count(*) FILTER (WHERE r.made = 0) AS dropped_rows,
    CAST(coalesce(sum(r.amount) FILTER (WHERE r.made = 0), 0) AS DECIMAL(28,2)) AS dropped_amount,
    CAST(sum(r.made) AS BIGINT) AS fact_rows
FROM rows_made r GROUP BY r.branch_name, r.date"""

    q["file_lineage_summary"] = L + """
SELECT source_file, max(file_date) AS file_date, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date,
    count(*) FILTER (WHERE date IS NULL) AS null_dates,
    count(*) FILTER (WHERE date IS NOT NULL AND file_date IS NOT NULL AND date <> file_date) AS misdated,
    count(DISTINCT branch_name) AS branches
FROM std GROUP BY source_file"""

    q["late_arrival_report"] = """
WITH f AS (
    SELECT regexp_extract(path, 'ledgers/([^/]+)/', 1) AS folder, channel,
        CAST(date_trunc('month', CAST(arrived_at AS DATE)) AS DATE) AS arrival_month, size_bytes,
        TRY_CAST(NULLIF(regexp_extract(path, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1), '') AS DATE) AS file_date,
        arrived_at
    FROM landing_files
),
g AS (SELECT *, CAST(CAST(arrived_at AS DATE) - file_date AS INTEGER) AS lag_days FROM f)
SELECT folder, channel, arrival_month, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
    count(*) FILTER (WHERE file_date IS NULL) AS undated, CAST(max(lag_days) AS INTEGER) AS max_lag_days,
    avg(lag_days) AS mean_lag_days, count(*) FILTER (WHERE lag_days > 30) AS over_30_days
FROM g GROUP BY ALL"""

    q["duplicate_transaction_ids"] = L + """
SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT (transaction_id, transaction_type, amount, customer_phone_number, customer_name,
        total_balance_after_transaction, "timestamp", commission, myphone, branch_name, cash_balance,
        is_cashout_row)) = 1 AS identical,
    count(DISTINCT myphone) AS wallets
FROM raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

    q["date_parse_failures"] = L + """
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE raw_timestamp IS NULL) AS empty,
    count(*) FILTER (WHERE raw_timestamp IS NOT NULL AND date IS NULL) AS unparsed,
    min(raw_timestamp) FILTER (WHERE raw_timestamp IS NOT NULL AND date IS NULL) AS sample
FROM std GROUP BY source_file HAVING count(*) FILTER (WHERE date IS NULL) > 0"""

    q["phone_format_profile"] = L + """
, f AS (
    SELECT branch_name, CAST(year(date) AS INTEGER) AS year,
        CASE WHEN raw_phone IS NULL THEN 'empty'
             WHEN regexp_full_match(raw_phone, '01[0-9]{9}') THEN 'national'
             WHEN starts_with(raw_phone, '+20') THEN 'plus20'
             WHEN starts_with(raw_phone, '20') AND length(raw_phone) = 12 THEN 'twenty'
             WHEN length(raw_phone) = 10 THEN 'ten'
             ELSE 'other' END AS fmt
    FROM std
)
SELECT branch_name, year, count(*) FILTER (WHERE fmt = 'national') AS national,
    count(*) FILTER (WHERE fmt = 'plus20') AS plus20, count(*) FILTER (WHERE fmt = 'twenty') AS twenty,
    count(*) FILTER (WHERE fmt = 'ten') AS ten, count(*) FILTER (WHERE fmt = 'empty') AS empty,
    count(*) FILTER (WHERE fmt = 'other') AS other
FROM f GROUP BY ALL"""

    q["shared_customer_phones"] = L + """
, rows AS (SELECT * FROM std WHERE customer_phone_number IS NOT NULL AND customer_name IS NOT NULL),
names AS (
    SELECT customer_phone_number, customer_name, count(*) AS n FROM rows GROUP BY ALL
),
top AS (
    SELECT customer_phone_number, customer_name AS top_name,
        row_number() OVER (PARTITION BY customer_phone_number ORDER BY n DESC, customer_name ASC) AS k
    FROM names
)
SELECT r.customer_phone_number, count(DISTINCT r.customer_name) AS names, count(*) AS row_count,
    count(DISTINCT r.branch_name) AS branches, min(t.top_name) AS top_name
FROM rows r JOIN top t ON t.customer_phone_number = r.customer_phone_number AND t.k = 1
GROUP BY r.customer_phone_number HAVING count(DISTINCT r.customer_name) >= 2"""

    q["branch_name_reconciliation"] = L + """
, written AS (SELECT branch_name AS written_name, count(*) AS row_count FROM raw GROUP BY branch_name)
SELECT w.written_name, d.branch_name AS directory_name, coalesce(d.branch_name, f.branch_name) AS suggested,
    CAST(w.row_count AS BIGINT) AS row_count
FROM written w
LEFT JOIN branch_directory d ON w.written_name = d.branch_name
LEFT JOIN branch_directory f ON lower(trim(w.written_name)) = lower(trim(f.branch_name))
UNION ALL
SELECT NULL, d.branch_name, d.branch_name, CAST(0 AS BIGINT) FROM branch_directory d
WHERE NOT EXISTS (SELECT 1 FROM written w WHERE w.written_name = d.branch_name)"""

    q["ingest_completeness"] = L + """
, held AS (SELECT source_file, count(*) AS n FROM raw GROUP BY source_file)
SELECT coalesce(l.path, h.source_file) AS path, l.path IS NOT NULL AS listed, CAST(coalesce(h.n, 0) AS BIGINT) AS row_count,
    l.size_bytes, l.arrived_at,
    CASE WHEN l.path IS NULL THEN 'unlisted' WHEN coalesce(h.n, 0) = 0 THEN 'missing' ELSE 'ok' END AS status
FROM landing_files l FULL OUTER JOIN held h ON l.path = h.source_file"""

    q["late_file_impact"] = L + """
, late AS (SELECT path, arrived_at FROM landing_files WHERE channel IN ('reentry', 'manual')),
rows AS (SELECT l.*, f.arrived_at FROM ledger l JOIN late f ON l.source_file = f.path),
first_rank AS (SELECT source_file, myphone, min(ranked) AS r FROM rows GROUP BY ALL),
later AS (
    SELECT fr.source_file, count(*) AS later_rows
    FROM first_rank fr JOIN ledger l ON l.myphone IS NOT DISTINCT FROM fr.myphone
        AND l.ranked > fr.r AND l.source_file <> fr.source_file
    GROUP BY fr.source_file
)
SELECT r.source_file, min(r.arrived_at) AS arrived_at, count(*) AS row_count,
    count(DISTINCT (r.branch_name, r.date)) FILTER (WHERE r.branch_name IS NOT NULL AND r.date IS NOT NULL) AS shifts,
    count(DISTINCT r.myphone) AS wallets, min(r.date) AS min_date, max(r.date) AS max_date,
    CAST(min(r.ranked) AS INTEGER) AS min_ranked, CAST(coalesce(max(lt.later_rows), 0) AS BIGINT) AS later_rows
FROM rows r LEFT JOIN later lt ON lt.source_file = r.source_file
GROUP BY r.source_file"""

    q["rule_failures_by_arrival"] = L + """
, arrivals AS (SELECT path, CAST(arrived_at AS DATE) AS arrival_date FROM landing_files),
day_rows AS (
    SELECT a.arrival_date, count(*) AS row_count FROM std s LEFT JOIN arrivals a ON s.source_file = a.path
    GROUP BY a.arrival_date
),
broken AS (
""" + _violations("R1", "std", R1_STANDARDISED, "source_file") + " UNION ALL " + _violations(
        "R2", "ledger", R2_RECONSTRUCTED, "source_file"
    ) + """
)
SELECT a.arrival_date, b.rule_set, CAST(b.rule_no AS INTEGER) AS rule_no, max(d.row_count) AS row_count,
    count(*) AS failed
FROM broken b LEFT JOIN arrivals a ON b.source_file = a.path
LEFT JOIN day_rows d ON d.arrival_date IS NOT DISTINCT FROM a.arrival_date
GROUP BY a.arrival_date, b.rule_set, b.rule_no"""

    q["customer_segments"] = L + """
SELECT customer_phone_number, customer_name, branch_name, count(*) AS row_count,
    CASE WHEN count(*) >= 2880 THEN 'VIP' ELSE 'Normal' END AS customer_segment
FROM ledger GROUP BY ALL"""

    q["shift_reconciliation"] = S + """
SELECT branch_name, date, CAST(wallet_sum_start + cash_start AS DECIMAL(28,2)) AS opening_position,
    CAST(wallet_sum_end + cash_end + external_sum AS DECIMAL(28,2)) AS closing_position,
    CAST((wallet_sum_start + cash_start) - (wallet_sum_end + cash_end + external_sum) AS DECIMAL(28,2)) AS difference,
    is_true_shift
FROM shifts"""

    named = []
    for rule_set, policy, table, rules in [
        ("R1", "fail", "std", R1_STANDARDISED), ("R2", "fail", "ledger", R2_RECONSTRUCTED),
        ("R3", "drop", "branch_pre", R3_DIM_BRANCH), ("R4", "drop", "type_pre", R4_DIM_TRANSACTION_TYPE),
        ("R5", "drop", "date_pre", R5_DIM_DATE), ("R6", "drop", "wallet_pre", R6_DIM_WALLET),
        ("R7", "drop", "customer_pre", R7_DIM_CUSTOMER), ("R8", "drop", "fact_pre", R8_FACT_TRANSACTIONS),
        ("R9", "fail", "daily_pre", R9_FACT_DAILY), ("R10", "fail", "daily_pre", R10_SHIFT_BALANCED),
    ]:
        for i, (name, sql) in enumerate(rules.items()):
            named.append(
                f"SELECT '{rule_set}' AS rule_set, {i + 1} AS rule_no, '{name}' AS rule_name, '{policy}' AS policy, "
                f"count(*) AS checked, count(*) FILTER (WHERE NOT coalesce(({_duck(sql)}), FALSE)) AS failed "
                f"FROM {table}"
            )
    q["expectation_report"] = G + (
        "SELECT rule_set, CAST(rule_no AS INTEGER) AS rule_no, rule_name, policy, checked, failed FROM ("
        + " UNION ALL ".join(named) + ")"
    )

    q["amount_balance_mismatches"] = S + """
, gaps AS (
    SELECT branch_name, date, abs(CASE
        WHEN transaction_type = 'receive' THEN total_balance_after_transaction - total_before
        WHEN transaction_type IN ('send', 'external') THEN total_before - total_balance_after_transaction
    END - amount) AS gap
    FROM shift_rows
)
SELECT branch_name, CAST(date_trunc('month', date) AS DATE) AS month,
    count(*) FILTER (WHERE gap IS NOT NULL) AS checked, count(*) FILTER (WHERE gap > 0) AS mismatched,
    CAST(coalesce(sum(gap) FILTER (WHERE gap > 0), 0) AS DECIMAL(28,2)) AS difference
FROM gaps GROUP BY ALL"""

    q["cash_count_gaps"] = S + """
, moves AS (
    SELECT branch_name, date, cash_balance,
        row_number() OVER w AS pos,
        first_value(cash_balance) OVER (PARTITION BY branch_name, date ORDER BY transaction_id ASC NULLS FIRST,
            myphone ASC NULLS FIRST, ranked ASC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS start_count,
        sum(CASE WHEN transaction_type = 'send' THEN coalesce(amount, 0)
                 WHEN transaction_type = 'receive' THEN coalesce(-amount
                     + CASE WHEN is_cashout_row THEN total_balance_after_transaction ELSE 0 END, 0)
                 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moved
    FROM shift_rows
    WINDOW w AS (PARTITION BY branch_name, date ORDER BY transaction_id ASC NULLS FIRST, myphone ASC NULLS FIRST, ranked ASC)
)
SELECT branch_name, date, count(*) AS counts_checked,
    count(*) FILTER (WHERE abs(cash_balance - (start_count + moved)) <> 0) AS counts_mismatched,
    CAST(max(abs(cash_balance - (start_count + moved))) AS DECIMAL(28,2)) AS largest_gap
FROM moves WHERE pos > 1 AND cash_balance IS NOT NULL AND start_count IS NOT NULL
GROUP BY branch_name, date"""

    q["wallet_float_by_day"] = L + """
, l AS (
    SELECT * FROM ledger WHERE myphone IS NOT NULL AND date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'
),
ends AS (
    SELECT myphone, date, ranked,
        CASE WHEN is_cashout_row THEN 0 ELSE total_balance_after_transaction END AS balance
    FROM l
),
closings AS (
    SELECT myphone, date, balance FROM ends WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY myphone, date ORDER BY ranked DESC) = 1
),
wallets AS (SELECT myphone, min(date) AS since FROM closings GROUP BY myphone),
branches AS (
    SELECT myphone, branch_name FROM l WHERE branch_name IS NOT NULL GROUP BY myphone, branch_name
    QUALIFY row_number() OVER (PARTITION BY myphone ORDER BY count(*) DESC, branch_name) = 1
),
days AS (
    SELECT myphone, CAST(unnest(generate_series(since, (SELECT max(date) FROM l), INTERVAL 1 DAY)) AS DATE) AS date
    FROM wallets
)
SELECT d.myphone, d.date, b.branch_name, CAST(c.balance AS DECIMAL(18,2)) AS closing_balance,
    CAST(d.date - c.date AS INTEGER) AS idle_days
FROM days d ASOF JOIN closings c ON d.myphone = c.myphone AND d.date >= c.date
LEFT JOIN branches b ON b.myphone = d.myphone"""

    q["missing_ledger_days"] = L + """
, dated AS (SELECT * FROM std WHERE date BETWEEN DATE '2015-01-01' AND DATE '2026-12-31'),
days AS (
    SELECT branch_name, CAST(unnest(generate_series(greatest(opened_on, DATE '2015-01-01'),
        (SELECT max(date) FROM dated), INTERVAL 1 DAY)) AS DATE) AS date
    FROM branch_directory
),
missing AS (
    SELECT branch_name, date, date - CAST(row_number() OVER (PARTITION BY branch_name ORDER BY date) AS INTEGER) AS run
    FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM dated r WHERE r.date = d.date AND lower(trim(r.branch_name)) = lower(trim(d.branch_name)))
)
SELECT branch_name, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY branch_name, run"""

    q["customer_identity_map"] = L + """
, customers AS (
    SELECT customer_phone_number, customer_name, branch_name, count(*) AS row_count,
        CASE WHEN regexp_matches(customer_phone_number, '^01[0125][0-9]{8}$') AND customer_name IS NOT NULL
            THEN customer_phone_number || '|' || lower(trim(customer_name))
            ELSE 'alone ' || row_number() OVER () END AS person
    FROM std GROUP BY customer_phone_number, customer_name, branch_name
),
spellings AS (SELECT person, customer_name, sum(row_count) AS n FROM customers GROUP BY person, customer_name),
names AS (
    SELECT person, customer_name AS person_name, CAST(sum(n) OVER (PARTITION BY person) AS BIGINT) AS person_rows
    FROM spellings QUALIFY row_number() OVER (PARTITION BY person ORDER BY n DESC, customer_name) = 1
)
SELECT customer_phone_number, customer_name, branch_name, row_count,
    CASE WHEN row_count >= 2880 THEN 'VIP' ELSE 'Normal' END AS customer_segment,
    person_name, person_rows, CASE WHEN person_rows >= 2880 THEN 'VIP' ELSE 'Normal' END AS person_segment
FROM customers JOIN names USING (person)"""

    q["streaming_daily_profit"] = q["branch_day_earnings"]
    return q


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return _statements()
