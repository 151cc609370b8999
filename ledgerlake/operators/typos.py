"""Customers whom typing errors split: pairs at most two edits apart, and the spelling each one leads to.

Edits are counted over phone and name together, so a pair at two edits or fewer
falls in one of three cases, each with keys that both sides share:

* equal names, phones at most two edits apart: the phones agree once up to two digits are removed;
* phones and names at most one edit apart: the phones agree without one digit, and the
  names in their first or last half;
* equal phones, names at most two edits apart: of three parts of one name, one stands
  unchanged in the other, moved by two places at most.

The number of keys does not depend on a name's length, and a phone that thousands of
customers share is split by parts of their names. Distances then decide every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import CUSTOMER_PHONE_PATTERN
from ledgerlake.sources.storage import stored

MOST_EDITS = 2
# Digits of a valid phone; others reach one only from these lengths.
_VALID_LENGTH = 11
_PHONE_LENGTHS = (_VALID_LENGTH - MOST_EDITS, _VALID_LENGTH + MOST_EDITS)

_FEWER_DIGITS = {
    0: "array(phone)",
    1: "transform(sequence(1, length(phone)), i -> concat(left(phone, i - 1), substr(phone, i + 1)))",
    2: """flatten(transform(sequence(1, length(phone) - 1), i -> transform(sequence(i + 1, length(phone)), j ->
          concat(left(phone, i - 1), substr(phone, i + 1, j - i - 1), substr(phone, j + 1)))))""",
}
# Two names one edit apart share half the longer one's length at the start or the end.
_HALVES = """flatten(transform(array(length(name) div 2, (length(name) + 1) div 2), n ->
             array(concat('<', left(name, n)), concat('>', right(name, n)))))"""
_PARTS = """transform(sequence(0, 2), i -> xxhash64('parts', phone, length(name), i,
            substr(name, length(name) * i div 3 + 1, length(name) * (i + 1) div 3 - length(name) * i div 3)))"""
# Two edits that change a name's length by d move a part by 0 to d places, or by one place either way if d is 0.
_PARTS_ELSEWHERE = """flatten(transform(sequence(greatest(length(name) - 2, 0), length(name) + 2), n ->
                      flatten(transform(sequence(0, 2), i -> transform(if(n = length(name), sequence(-1, 1), sequence(0, length(name) - n)),
                      moved -> xxhash64('parts', phone, n, i,
                      substr(name, greatest(n * i div 3 + moved, 0) + 1, n * (i + 1) div 3 - n * i div 3)))))))"""


def _keys(parts: str, wrong: bool = False) -> Column:
    """A customer's keys of all three cases, as hashes.

    Valid phones have all keys. A ``wrong`` one as long as these meets each of them
    with all digits removed that a case allows, so it needs no other keys.
    """
    up_to = lambda n: "concat(" + ", ".join(_FEWER_DIGITS[k] for k in range(n + 1)) + ")"
    phones = lambda n: f"if(length(phone) = {_VALID_LENGTH}, {_FEWER_DIGITS[n]}, {up_to(n)})" if wrong else up_to(n)
    equal_names = f"transform({phones(2)}, p -> xxhash64('name', p, name))"
    one_each = f"flatten(transform({phones(1)}, p -> transform({_HALVES}, half -> xxhash64('half', p, half))))"
    return F.explode(F.array_distinct(F.expr(f"concat({equal_names}, {one_each}, {parts})")))


def likely_meant(customers: DataFrame) -> DataFrame:
    """For each customer ``id``, the one it most likely misspells (``meant``) and the ``edits`` between them.

    ``customers`` has id, phone, written (the name), name (in lower case) and row_count. Only
    a customer with more rows and a valid phone can be meant; the nearest one is, then
    the one with most rows, then the smallest phone and name. Others have no row.
    """
    near = customers.where(F.length("phone").between(*_PHONE_LENGTHS))
    wrong = near.select("id", "row_count", _keys(_PARTS_ELSEWHERE, wrong=True).alias("key"))
    # Customers of a single row have no more rows than any other.
    right = near.where(F.col("phone").rlike(CUSTOMER_PHONE_PATTERN) & (F.col("row_count") > 1)).select(
        F.col("id").alias("meant"), F.col("row_count").alias("meant_rows"), _keys(_PARTS).alias("key"))
    pairs = wrong.join(right, "key").where("meant_rows > row_count").select("id", "meant").distinct()
    other = customers.select([F.col(c).alias("meant" if c == "id" else "meant_" + c) for c in customers.columns])
    edits = F.levenshtein("phone", "meant_phone") + F.levenshtein("name", "meant_name")
    pairs = pairs.join(customers, "id").join(other, "meant").withColumn("edits", edits).where(F.col("edits") <= MOST_EDITS)
    best = F.min(F.struct("edits", -F.col("meant_row_count"), "meant_phone", "meant_written", "meant"))
    return pairs.groupBy("id").agg(best.alias("best")).select("id", "best.meant", "best.edits")


def follow(links: DataFrame) -> DataFrame:
    """``links`` (id, meant) with ``meant`` replaced by the end of its chain.

    Every round doubles the steps taken, so a chain of n links needs about log2(n) rounds.
    Chains must not close.
    """
    links = stored(links, "typo-links")
    while True:
        onward = links.select(F.col("id").alias("meant"), F.col("meant").alias("next"))
        moved = stored(links.join(onward, "meant", "left"), "typo-links")
        links = moved.select("id", F.coalesce("next", "meant").alias("meant"))
        if moved.where("next IS NOT NULL").isEmpty():
            return links
