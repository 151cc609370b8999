"""Row-level cleaning: signs, phone numbers and business dates.

All three are projections, so the standardised table keeps the raw table's
partitioning and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import COUNTRY_CODE, NATIONAL_LENGTH, TIMESTAMP_FORMATS
from ledgerlake.functions.dates import business_date
from ledgerlake.functions.phones import national_phone


def repair_signs(df: DataFrame, columns=("commission", "total_balance_after_transaction")) -> DataFrame:
    """Absolute values of fee and closing balance; amount and cash stay as keyed."""
    return df.withColumns({c: F.abs(F.col(c)) for c in columns})


def normalize_phones(
    df: DataFrame,
    column: str = "customer_phone_number",
    country_code: str = COUNTRY_CODE,
    national_length: int = NATIONAL_LENGTH,
) -> DataFrame:
    """Customer phones in the national form; the branch wallet number is left alone."""
    return df.withColumn(column, national_phone(F.col(column), country_code, national_length))


def parse_dates(df: DataFrame, column: str = "timestamp", into: str = "date", formats=TIMESTAMP_FORMATS) -> DataFrame:
    """Replace the timestamp text, in place, by the business date it names."""
    cols = [business_date(F.col(c), formats).alias(into) if c == column else F.col(c) for c in df.columns]
    return df.select(*cols)


def standardize(raw: DataFrame) -> DataFrame:
    """The standardised ledger: signs repaired, phones national, timestamp replaced by date.

    Columns other than the raw table's pass through unchanged.
    """
    return raw.transform(repair_signs).transform(normalize_phones).transform(parse_dates)
