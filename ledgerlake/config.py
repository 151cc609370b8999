"""Preset constants, schemas and rule sets of the wallet-ledger job.

Every operator takes its constants as arguments; this module holds the
values the published tables are defined with, in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Money is kept as a fixed-point decimal end to end; sums widen to (28, 2).
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# The twelve columns of a landed ledger file, in file order.
LEDGER_COLUMNS = [
    "transaction_id",
    "transaction_type",
    "amount",
    "customer_phone_number",
    "customer_name",
    "total_balance_after_transaction",
    "timestamp",
    "commission",
    "myphone",
    "branch_name",
    "cash_balance",
    "is_cashout_row",
]

# Fixed ingest schema: cells are read by position and never inferred.
LEDGER_SCHEMA = StructType(
    [
        StructField("transaction_id", IntegerType(), False),
        StructField("transaction_type", StringType(), True),
        StructField("amount", MONEY, True),
        StructField("customer_phone_number", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("total_balance_after_transaction", MONEY, True),
        StructField("timestamp", StringType(), True),
        StructField("commission", MONEY, True),
        StructField("myphone", StringType(), True),
        StructField("branch_name", StringType(), True),
        StructField("cash_balance", MONEY, True),
        StructField("is_cashout_row", BooleanType(), False),
    ]
)

LINEAGE_COLUMNS = ["source_file", "file_date", "year", "month", "day", "ingestion_timestamp"]
RAW_COLUMNS = LEDGER_COLUMNS + LINEAGE_COLUMNS
STANDARDISED_COLUMNS = [("date" if c == "timestamp" else c) for c in RAW_COLUMNS]
RECONSTRUCTED_COLUMNS = STANDARDISED_COLUMNS + ["ranked", "total_before"]

# Landed files sit two folders below the ledger root; names end in the ledger day.
LANDING_PATTERN = "ledgers/*/*/*.csv"
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})\.csv$"

# Transaction types: a credit raises the wallet balance, debits lower it.
CREDIT_TYPE = "receive"
DEBIT_TYPES = ("send", "external")
OUTFLOW_TYPE = "external"
KNOWN_TYPES = ("receive", "send", "external")

# Accepted timestamp layouts, tried in this order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm:ss")

# The ledger's calendar, both days included.
FIRST_DAY = "2015-01-01"
LAST_DAY = "2026-12-31"

# Phone numbers: country code, national significant length, and a customer's mobile number.
COUNTRY_CODE = "20"
NATIONAL_LENGTH = 10
CUSTOMER_PHONE_PATTERN = "^01[0125][0-9]{8}$"


@dataclass(frozen=True)
class LedgerPolicy:
    """Opening-balance seeds and the cash-out reset of the ledger rebuild."""

    debit_seed: int = 100000
    credit_seed: int = 0
    reset_threshold: int = 190000
    credit_type: str = CREDIT_TYPE
    debit_types: tuple = DEBIT_TYPES


@dataclass(frozen=True)
class FeeSchedule:
    """Tiered fee: ``fee`` per started ``step`` of the amount, per type."""

    tiers: dict = field(default_factory=lambda: {"receive": (500, 5), "send": (1000, 5)})


# Customers with at least this many ledger rows are VIP.
VIP_THRESHOLD = 2880
# Highest wallet balance the published ledger admits.
MAX_BALANCE = 200000

# Rule set R1 guards the standardised ledger (fail policy).
R1_STANDARDISED = {
    "valid_customer_phone": f"customer_phone_number RLIKE '{CUSTOMER_PHONE_PATTERN}'",
    "non_negative_commission": "commission >= 0",
    "non_negative_closing_balance": (
        "total_balance_after_transaction IS NULL OR total_balance_after_transaction >= 0"
    ),
    "date_present": "date IS NOT NULL",
    "date_in_range": f"date BETWEEN DATE'{FIRST_DAY}' AND DATE'{LAST_DAY}'",
}

# Rule set R2 guards the reconstructed ledger (fail policy).
R2_RECONSTRUCTED = {
    "amount_present": "amount IS NOT NULL",
    "closing_balance_present": "total_balance_after_transaction IS NOT NULL",
    "opening_balance_present": "total_before IS NOT NULL",
    "non_negative_amount": "amount >= 0",
    "non_negative_commission": "commission >= 0",
    "commission_charged": "transaction_type = 'external' OR commission > 0",
    "external_free": "transaction_type <> 'external' OR commission = 0",
    "receive_raises_balance": (
        "transaction_type <> 'receive' OR total_balance_after_transaction > total_before"
    ),
    "debit_lowers_balance": (
        "transaction_type NOT IN ('send', 'external') "
        "OR total_balance_after_transaction <= total_before"
    ),
    "closing_within_limit": "total_balance_after_transaction <= 200000",
    "non_negative_closing": "total_balance_after_transaction >= 0",
    "non_negative_opening": "total_before >= 0",
    "known_type": "transaction_type IN ('receive', 'send', 'external')",
}

# Rule sets R3 to R8 drop rows of the dimensions and the transaction fact.
R3_DIM_BRANCH = {
    "branch_key_present": "branch_key IS NOT NULL",
    "branch_name_present": "branch_name IS NOT NULL",
}
R4_DIM_TRANSACTION_TYPE = {
    "transaction_type_key_present": "transaction_type_key IS NOT NULL",
    "known_transaction_type": "transaction_type IN ('receive', 'send', 'external')",
}
R5_DIM_DATE = {
    "date_key_present": "date_key IS NOT NULL",
    "full_date_present": "full_date IS NOT NULL",
    "year_in_range": "year BETWEEN 2015 AND 2026",
}
R6_DIM_WALLET = {
    "wallet_key_present": "wallet_key IS NOT NULL",
    "wallet_number_present": "wallet_number IS NOT NULL",
    "known_wallet_prefix": "wallet_prefix IN ('010', '012')",
    "wallet_branch_key_present": "branch_key IS NOT NULL",
}
R7_DIM_CUSTOMER = {
    "customer_key_present": "customer_key IS NOT NULL",
    "customer_phone_present": "customer_phone_number IS NOT NULL",
    "known_segment": "customer_segment IN ('VIP', 'Normal')",
    "customer_branch_key_present": "branch_key IS NOT NULL",
}
R8_FACT_TRANSACTIONS = {
    "transaction_id_present": "transaction_id IS NOT NULL",
    "customer_key_present": "customer_key IS NOT NULL",
    "wallet_key_present": "wallet_key IS NOT NULL",
    "date_key_present": "date_key IS NOT NULL",
    "transaction_type_key_present": "transaction_type_key IS NOT NULL",
    "amount_present": "amount IS NOT NULL",
    "non_negative_amount": "amount >= 0",
    "balance_present": "total_balance_after_transaction IS NOT NULL",
    "balance_in_range": "total_balance_after_transaction BETWEEN 0 AND 200000",
    "non_negative_commission": "commission >= 0",
}
# Rule sets R9 and R10 stop the run on the daily branch fact.
R9_FACT_DAILY = {
    "branch_key_present": "branch_key IS NOT NULL",
    "date_key_present": "date_key IS NOT NULL",
    "wallet_sum_start_present": "wallet_sum_start IS NOT NULL",
    "cash_start_present": "cash_start IS NOT NULL",
    "wallet_sum_end_present": "wallet_sum_end IS NOT NULL",
    "cash_end_present": "cash_end IS NOT NULL",
    "non_negative_wallet_sum_end": "wallet_sum_end >= 0",
    "non_negative_cash_end": "cash_end >= 0",
    "non_negative_external_sum": "external_sum >= 0",
    "non_negative_profit": "profit >= 0",
}
R10_SHIFT_BALANCED = {
    "shift_balanced": "is_true_shift = true",
}

# Rule sets by name, in the order reports list them, with their policy.
SILVER_RULE_SETS = [
    ("R1", "fail", R1_STANDARDISED),
    ("R2", "fail", R2_RECONSTRUCTED),
]
GOLD_RULE_SETS = [
    ("R3", "drop", R3_DIM_BRANCH),
    ("R4", "drop", R4_DIM_TRANSACTION_TYPE),
    ("R5", "drop", R5_DIM_DATE),
    ("R6", "drop", R6_DIM_WALLET),
    ("R7", "drop", R7_DIM_CUSTOMER),
    ("R8", "drop", R8_FACT_TRANSACTIONS),
    ("R9", "fail", R9_FACT_DAILY),
    ("R10", "fail", R10_SHIFT_BALANCED),
]
