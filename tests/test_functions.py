"""Column functions: cell parsing, phones, dates, fees, file dates."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.config import MONEY
from ledgerlake.functions import (
    business_date,
    file_date_from_path,
    national_phone,
    parse_boolean_cell,
    parse_decimal_cell,
    parse_int_cell,
    phone_format,
    tiered_fee,
)


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("+201011111111", "01011111111"),
        ("201011111111", "01011111111"),
        ("1011111111", "01011111111"),
        ("+20101111111199", "01011111111"),
        ("00201011111111", "00201011111111"),
        ("010-1111-1111", "010-1111-1111"),
        ("01011111111", "01011111111"),
        (None, None),
    ],
)
def test_national_phone(spark, raw, expected):
    assert one(spark, raw, national_phone) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("04/03/2024 10:00:00", datetime.date(2024, 3, 4)),
        ("2024-03-04 10:00:00", datetime.date(2024, 3, 4)),
        ("2024-03-04", None),
        ("2024-3-4 10:00:00", None),
        ("03/25/2024 10:00:00", None),
        ("2023-02-29 10:00:00", None),
        ("2024-03-04T10:00:00", None),
        (" 2024-03-04 10:00:00", None),
        (None, None),
    ],
)
def test_business_date(spark, raw, expected):
    assert one(spark, raw, business_date) == expected


@pytest.mark.parametrize(
    "ttype, amount, fee",
    [
        ("receive", "0", "0"),
        ("receive", "0.01", "5"),
        ("receive", "500", "5"),
        ("receive", "500.01", "10"),
        ("receive", "1000.01", "15"),
        ("receive", None, "0"),
        ("send", "49.99", "5"),
        ("send", "1000", "5"),
        ("send", "1000.01", "10"),
        ("external", "7500", "0"),
        (None, "100", "0"),
    ],
)
def test_tiered_fee(spark, ttype, amount, fee):
    df = spark.createDataFrame([(ttype, amount)], "t string, a string").select(
        tiered_fee(F.col("t"), F.col("a").cast(MONEY)).alias("fee")
    )
    assert df.first()["fee"] == Decimal(fee).quantize(Decimal("0.01"))


def test_cells_parse_like_the_csv_reader(spark):
    assert one(spark, "10.005", lambda c: parse_decimal_cell(c, MONEY)) == Decimal("10.01")
    assert one(spark, "abc", lambda c: parse_decimal_cell(c, MONEY)) is None
    assert one(spark, "-90000.00", lambda c: parse_decimal_cell(c, MONEY)) == Decimal("-90000.00")
    assert one(spark, "3000000000", parse_int_cell) is None
    assert one(spark, "12.0", parse_int_cell) is None
    assert one(spark, "+12", parse_int_cell) == 12
    assert one(spark, "1", parse_boolean_cell) is None
    assert one(spark, "TRUE", parse_boolean_cell) is True
    assert one(spark, "false", parse_boolean_cell) is False


def test_file_date(spark):
    assert one(spark, "ledgers/a/2024/txn_2024-01-07.csv", file_date_from_path) == datetime.date(2024, 1, 7)
    assert one(spark, "ledgers/a/2024/reentry_00001_2024-02-01.csv", file_date_from_path) == datetime.date(2024, 2, 1)
    assert one(spark, "ledgers/a/2024/notes.csv", file_date_from_path) is None
    assert one(spark, "ledgers/a/2024/txn_2024-02-30.csv", file_date_from_path) is None


@pytest.mark.parametrize(
    "raw, fmt",
    [("01011111111", "national"), ("+201011111111", "plus20"), ("201011111111", "twenty"),
     ("1011111111", "ten"), (None, "empty"), ("n/a", "other"), ("010-1111-1111", "other")],
)
def test_phone_format(spark, raw, fmt):
    assert one(spark, raw, phone_format) == fmt
