"""Column expressions shared by the operators: cell parsing, phones, dates, fees."""

from ledgerlake.functions.cells import parse_boolean_cell, parse_decimal_cell, parse_int_cell
from ledgerlake.functions.dates import business_date, file_date_from_path
from ledgerlake.functions.fees import tiered_fee
from ledgerlake.functions.phones import national_phone, phone_format

__all__ = [
    "business_date",
    "file_date_from_path",
    "national_phone",
    "parse_boolean_cell",
    "parse_decimal_cell",
    "parse_int_cell",
    "phone_format",
    "tiered_fee",
]
