"""Surrogate keys: ordinals 1..n in natural-key order.

A global ``row_number`` would run in one task, so the rows are cut into ordered
ranges whose boundaries come from a sample of fixed size, collected to the
driver; each range is numbered by its own window and shifted by the row
counts of the ranges before it. The boundaries are literals of the plan, so a
recomputed partition gets the same keys.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.storage import stored

# Target rows per range.
ROWS_PER_RANGE = 1_000_000
# Sampled rows, about, that place the boundaries, whatever the input's size; a range needs so many of them.
SAMPLE_ROWS = 20_000
SAMPLES_PER_RANGE = 20


def _filler(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, T.DateType):
        return datetime.date(1970, 1, 1)
    if isinstance(dtype, T.BooleanType):
        return False
    if isinstance(dtype, T.TimestampType):
        return datetime.datetime(1970, 1, 1)
    return 0


def _sort_struct(df: DataFrame, columns: list[str]) -> Column:
    """A NULL-free struct ordering like the columns ascending with NULLs first."""
    fields = []
    for c in columns:
        dtype = df.schema[c].dataType
        fields.append(F.col(c).isNotNull().alias(f"{c}__set"))
        fields.append(F.coalesce(F.col(c), F.lit(_filler(dtype)).cast(dtype)).alias(f"{c}__val"))
    return F.struct(*fields)


def _literal_struct(df: DataFrame, columns: list[str], row) -> Column:
    fields = []
    for c in columns:
        dtype = df.schema[c].dataType
        value = row[c]
        fields.append(F.lit(value is not None).alias(f"{c}__set"))
        filled = _filler(dtype) if value is None else value
        fields.append(F.lit(filled).cast(dtype).alias(f"{c}__val"))
    return F.struct(*fields)


def _range_index(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Index of the range holding ``key``: the number of boundaries not above it."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], _range_index(key, bounds, lo, mid)).otherwise(
        _range_index(key, bounds, mid + 1, hi)
    )


def ordinal_keys(
    df: DataFrame,
    columns: list[str],
    key: str,
    *,
    rows_per_range: int | None = None,
) -> DataFrame:
    """Add ``key``: 1..n over the distinct rows of ``df`` ordered by ``columns`` ascending, NULLs first.

    The rows must be distinct in ``columns``. The input is stored and counted
    once to place the ranges. An unset size takes this module's
    default at call time.
    """
    rows_per_range = ROWS_PER_RANGE if rows_per_range is None else rows_per_range
    order = [F.col(c).asc_nulls_first() for c in columns]
    rows = stored(df, "rows-to-number")
    n = rows.count()
    ranges = min(math.ceil(n / rows_per_range), SAMPLE_ROWS // SAMPLES_PER_RANGE)
    bounds = []
    if ranges > 1:
        sample = rows.select(*columns).sample(False, min(1.0, SAMPLE_ROWS / n), seed=17).orderBy(*order).collect()
        step = max(1, len(sample) // ranges)
        bounds = [_literal_struct(rows, columns, sample[i]) for i in range(step, len(sample), step)]
    sort_key = _sort_struct(rows, columns)
    ranged = rows.withColumn("_range", _range_index(sort_key, bounds, 0, len(bounds)))
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # At most one row per range, so the offset table is bounded by the range count.
    out = numbered.join(F.broadcast(offsets), "_range")
    return out.withColumn(key, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_range", "_local", "_offset"
    )
