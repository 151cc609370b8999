"""Finding the rows of a large table whose numbers occur in another one, without moving the large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def among(rows: DataFrame, number: Column, chosen: DataFrame, *, keep: bool = True) -> DataFrame:
    """The ``rows`` whose ``number`` is one of ``chosen``, or with ``keep`` off, all the others.

    ``chosen`` has one column of whole numbers from 0 on, as ``number`` is; a null
    is never among them. Every 32,768 numbers in a row share one bit map. Only these
    maps go to all tasks: one bit for each number, where numbers lie close together.
    """
    numbers = chosen.toDF("number").where("number IS NOT NULL")
    # Dealt by map first, so that numbers are shuffled and not half-filled maps.
    placed = numbers.select(F.bitmap_bucket_number("number").alias("map_of"), F.bitmap_bit_position("number").alias("at")).repartition("map_of")
    maps = placed.groupBy("map_of").agg(F.bitmap_construct_agg("at").alias("map_bits"))
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("map_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    met = rows.join(F.broadcast(maps), F.bitmap_bucket_number(number) == F.col("map_of"), "left")
    return met.where(found if keep else ~found).select(*rows.columns)
