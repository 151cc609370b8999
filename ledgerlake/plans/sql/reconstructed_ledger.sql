-- The reconstructed ledger, written for DuckDB over a view named wallet_txn_lines.
-- It states the ledger's rules with one window per wallet, independently of the
-- distributed rebuild, and ends in a relation named ledger (CTE chain; a caller
-- appends its own final SELECT).
WITH raw AS (
    SELECT
        CASE WHEN regexp_full_match(transaction_id, '[+-]?[0-9]+') THEN TRY_CAST(transaction_id AS INTEGER) END AS transaction_id,
        transaction_type,
        CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount,
        customer_phone_number,
        customer_name,
        CASE WHEN regexp_full_match(total_balance_after_transaction, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(total_balance_after_transaction AS DECIMAL(18,2)) END AS total_balance_after_transaction,
        "timestamp",
        CASE WHEN regexp_full_match(commission, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(commission AS DECIMAL(18,2)) END AS commission,
        myphone,
        branch_name,
        CASE WHEN regexp_full_match(cash_balance, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(cash_balance AS DECIMAL(18,2)) END AS cash_balance,
        CASE lower(is_cashout_row) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_cashout_row,
        source_file,
        TRY_CAST(NULLIF(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1), '') AS DATE) AS file_date
    FROM wallet_txn_lines
),
std AS (
    SELECT
        transaction_id,
        transaction_type,
        amount,
        CASE
            WHEN starts_with(customer_phone_number, '+20') THEN '0' || substr(customer_phone_number, 4, 10)
            WHEN starts_with(customer_phone_number, '20') AND length(customer_phone_number) = 12 THEN '0' || substr(customer_phone_number, 3, 10)
            WHEN length(customer_phone_number) = 10 THEN '0' || customer_phone_number
            ELSE customer_phone_number
        END AS customer_phone_number,
        customer_name,
        abs(total_balance_after_transaction) AS total_balance_after_transaction,
        CASE
            WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS DATE)
            WHEN regexp_full_match("timestamp", '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') AS DATE)
        END AS date,
        abs(commission) AS commission,
        myphone,
        branch_name,
        cash_balance,
        is_cashout_row,
        source_file,
        file_date,
        "timestamp" AS raw_timestamp,
        customer_phone_number AS raw_phone,
        commission AS raw_commission,
        total_balance_after_transaction AS raw_closing,
        amount AS raw_amount
    FROM raw
),
seq AS (
    SELECT *,
        row_number() OVER w AS ranked,
        lag(transaction_type, 1) OVER w AS p1_type,
        lag(total_balance_after_transaction, 1) OVER w AS p1_close,
        lag(amount, 1) OVER w AS p1_amount,
        lag(transaction_type, 2) OVER w AS p2_type,
        lag(total_balance_after_transaction, 2) OVER w AS p2_close
    FROM std
    WINDOW w AS (PARTITION BY myphone ORDER BY
        transaction_id NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST,
        customer_phone_number NULLS FIRST, customer_name NULLS FIRST,
        total_balance_after_transaction NULLS FIRST, date NULLS FIRST, commission NULLS FIRST,
        branch_name NULLS FIRST, cash_balance NULLS FIRST, is_cashout_row NULLS FIRST, source_file NULLS FIRST)
),
pass1 AS (
    SELECT *,
        CASE
            WHEN ranked = 2 AND p1_type IN ('send', 'external') THEN 100000.00
            WHEN ranked = 2 THEN 0.00
            WHEN p2_type = 'receive' AND p2_close >= 190000 THEN 0.00
            ELSE p2_close
        END AS prev_open1,
        CASE
            WHEN ranked = 1 AND transaction_type IN ('send', 'external') THEN 100000.00
            WHEN ranked = 1 THEN 0.00
            WHEN p1_type = 'receive' AND p1_close >= 190000 THEN 0.00
            ELSE p1_close
        END AS open1
    FROM seq
),
filled AS (
    SELECT *,
        CASE
            WHEN p1_close IS NULL AND p1_type = 'receive' THEN CAST(prev_open1 + p1_amount AS DECIMAL(18,2))
            WHEN p1_close IS NULL AND p1_type IN ('send', 'external') THEN CAST(prev_open1 - p1_amount AS DECIMAL(18,2))
            ELSE p1_close
        END AS p1_close_filled,
        CASE
            WHEN total_balance_after_transaction IS NULL AND transaction_type = 'receive' THEN CAST(open1 + amount AS DECIMAL(18,2))
            WHEN total_balance_after_transaction IS NULL AND transaction_type IN ('send', 'external') THEN CAST(open1 - amount AS DECIMAL(18,2))
            ELSE total_balance_after_transaction
        END AS close_filled
    FROM pass1
),
opened AS (
    SELECT *,
        CAST(CASE
            WHEN ranked = 1 AND transaction_type IN ('send', 'external') THEN 100000.00
            WHEN ranked = 1 THEN 0.00
            WHEN p1_type = 'receive' AND p1_close_filled >= 190000 THEN 0.00
            ELSE p1_close_filled
        END AS DECIMAL(18,2)) AS total_before
    FROM filled
),
amounts AS (
    SELECT *,
        CASE
            WHEN amount IS NOT NULL THEN amount
            WHEN transaction_type = 'receive' THEN CAST(close_filled - total_before AS DECIMAL(18,2))
            ELSE CAST(total_before - close_filled AS DECIMAL(18,2))
        END AS amount_filled
    FROM opened
),
ledger AS (
    SELECT
        transaction_id,
        transaction_type,
        amount_filled AS amount,
        customer_phone_number,
        customer_name,
        close_filled AS total_balance_after_transaction,
        date,
        CAST(CASE
            WHEN transaction_type = 'receive' AND amount_filled IS NOT NULL THEN 5 * ceil(amount_filled / 500)
            WHEN transaction_type = 'send' AND amount_filled IS NOT NULL THEN 5 * ceil(amount_filled / 1000)
            ELSE 0
        END AS DECIMAL(18,2)) AS commission,
        myphone,
        branch_name,
        cash_balance,
        is_cashout_row,
        source_file,
        file_date,
        CAST(year(file_date) AS INTEGER) AS year,
        CAST(month(file_date) AS INTEGER) AS month,
        CAST(day(file_date) AS INTEGER) AS day,
        CAST(ranked AS INTEGER) AS ranked,
        total_before,
        commission AS keyed_commission,
        raw_timestamp, raw_phone, raw_commission, raw_closing, raw_amount
    FROM amounts
)
