"""Typed reading of CSV cell text.

These give the values Spark's CSV reader gives for the same cell under the
fixed ingest schema in permissive mode: a cell that does not parse becomes
NULL and the rest of the row is kept. They let a table of landed lines, held
as text, be read exactly like the files it came from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Integer cells: an optional sign and decimal digits, nothing else.
_INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal cells: plain or scientific notation, no surrounding spaces.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int_cell(cell: Column) -> Column:
    """32-bit integer, or NULL for empty, fractional or out-of-range text."""
    return F.when(cell.rlike(_INT_TEXT), cell.try_cast("int"))


def parse_decimal_cell(cell: Column, dtype: DecimalType) -> Column:
    """Fixed-point value rounded half-up to the scale, NULL if it does not fit."""
    return F.when(cell.rlike(_DECIMAL_TEXT), cell.try_cast(dtype))


def parse_boolean_cell(cell: Column) -> Column:
    """``true`` or ``false`` in any case; anything else is NULL."""
    low = F.lower(cell)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
