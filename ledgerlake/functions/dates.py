"""Business dates from timestamp text and ledger days from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import FILE_DATE_PATTERN, TIMESTAMP_FORMATS


def business_date(text: Column, formats=TIMESTAMP_FORMATS) -> Column:
    """Date of the first layout that parses the whole text strictly, else NULL.

    Unpadded fields, a ``T`` separator, a date without time, a leading space
    or an impossible calendar date all give NULL.
    """
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("date")


def file_date_from_path(path: Column, pattern: str = FILE_DATE_PATTERN) -> Column:
    """The ``yyyy-MM-dd`` just before the final ``.csv``; NULL if absent or not a date."""
    text = F.regexp_extract(path, pattern, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
