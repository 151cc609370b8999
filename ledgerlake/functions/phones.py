"""Customer phone numbers in the national 11-digit form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import COUNTRY_CODE, NATIONAL_LENGTH


def national_phone(phone: Column, country_code: str = COUNTRY_CODE, national_length: int = NATIONAL_LENGTH) -> Column:
    """Rewrite international and short forms to ``0`` plus the national number.

    First match wins: ``+<cc>`` then the next ``national_length`` characters
    (any excess is cut off); ``<cc>`` with exactly ``len(cc) + national_length``
    characters; exactly ``national_length`` characters. Anything else, and
    NULL, is returned unchanged. Nothing is trimmed.
    """
    plus = "+" + country_code
    return (
        F.when(phone.startswith(plus), F.concat(F.lit("0"), F.substring(phone, len(plus) + 1, national_length)))
        .when(
            phone.startswith(country_code) & (F.length(phone) == len(country_code) + national_length),
            F.concat(F.lit("0"), F.substring(phone, len(country_code) + 1, national_length)),
        )
        .when(F.length(phone) == national_length, F.concat(F.lit("0"), phone))
        .otherwise(phone)
    )


def phone_format(phone: Column, country_code: str = COUNTRY_CODE, national_length: int = NATIONAL_LENGTH) -> Column:
    """Name of the first layout a raw phone fits, for format profiling.

    ``national`` (``01`` and eleven digits), ``plus20``, ``twenty``, ``ten``,
    ``empty`` (NULL) or ``other``; no trimming or case folding.
    """
    plus = "+" + country_code
    return (
        F.when(phone.isNull(), F.lit("empty"))
        .when(phone.rlike(r"^01[0-9]{%d}$" % (national_length - 1)), F.lit("national"))
        .when(phone.startswith(plus), F.lit("plus20"))
        .when(
            phone.startswith(country_code) & (F.length(phone) == len(country_code) + national_length),
            F.lit("twenty"),
        )
        .when(F.length(phone) == national_length, F.lit("ten"))
        .otherwise(F.lit("other"))
    )
