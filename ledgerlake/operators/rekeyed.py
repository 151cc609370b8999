"""Ledger lines that record a transaction which another line records too.

A transaction typed in twice agrees in most cells, whatever its id. Candidate pairs
agree in two or three telling cells; six such combinations leave a pair together
after almost any two errors. Each cell then weighs by how seldom two random lines
agree in it (after Fellegi and Sunter): equal cells speak for a match, clearly different ones
against it, while missing cells and those a character apart say nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import LEDGER_COLUMNS
from ledgerlake.functions.phones import national_phone
from ledgerlake.sources.storage import stored

# Of all lines, the share expected to repeat another one.
REPEATED_SHARE = 0.01
# Of the cells of lines that do repeat another one, the share that differs by more than a character.
REWRITTEN_SHARE = 0.005

_KEYS = [
    ("time", "amount"), ("time", "phone"), ("time", "closing"),
    ("amount", "closing", "wallet"), ("phone", "closing", "wallet"), ("phone", "amount", "closing"),
]
# Cells weighed one by one; phone and name count once, as the customer.
_WEIGHED = ["time", "amount", "closing", "phone", "wallet", "cash", "type"]
_CELLS = [*_WEIGHED, "name", "written_time"]


def _comparable() -> list[Column]:
    """The cells that are compared, freed of signs, formats and case; junk and zeros count as missing."""
    written = F.trim("timestamp")
    clock = F.coalesce(*[F.try_to_timestamp(F.replace(written, F.lit("T"), F.lit(" ")), F.lit(f)) for f in ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm:ss")])
    # Emptied wallets all close at nothing, which would bring too many lines together.
    plain = lambda c: F.when(F.col(c).rlike("[1-9]"), F.ltrim(F.col(c), F.lit("-")))
    phone = national_phone(F.col("customer_phone_number"))
    return [
        clock.cast("string").alias("time"), plain("amount").alias("amount"), plain("total_balance_after_transaction").alias("closing"),
        F.when(F.length(phone) >= 9, phone).alias("phone"), F.col("myphone").alias("wallet"), F.col("cash_balance").alias("cash"),
        F.lower("transaction_type").alias("type"), F.lower(F.trim("customer_name")).alias("name"),
        F.when(F.length(written) > 10, written).alias("written_time"),
    ]


def _chance_agreement(texts: DataFrame) -> tuple[int, dict[str, float]]:
    """The number of lines, and for each weighed cell the chance that two random lines agree in it."""
    cells = texts.select("copies", F.explode(F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("value")) for c in _WEIGHED])).alias("c"))
    values = cells.where("c.value IS NOT NULL").groupBy("c.cell", "c.value").agg(F.sum("copies").cast("double").alias("n"))
    found = values.groupBy("cell").agg(F.sum("n").alias("n"), F.sum(F.expr("n * (n - 1)")).alias("equal")).collect()
    return texts.agg(F.sum("copies")).first()[0] or 0, {r.cell: (r.equal + 1) / (r.n * (r.n - 1) + 1) for r in found}


def _probability(texts: DataFrame, share: float, rewritten: float) -> Column:
    """The chance that the lines ``a`` and ``b`` record one transaction."""
    lines, chance = _chance_agreement(texts)

    def equal(c: str) -> Column:
        return F.col(f"a.{c}") == F.col(f"b.{c}")

    def near(c: str) -> Column:
        return F.levenshtein(f"a.{c}", f"b.{c}", 1) >= 0

    evidence = F.lit(math.log(2 * share / max(lines, 2)))
    for c in _WEIGHED:
        other = {"phone": "name", "time": "written_time"}.get(c, c)
        agree, close = equal(c), near(c) | near(other)
        if c == "phone":
            agree = agree | equal("name")
        evidence += (
            F.when(agree, -math.log(chance.get(c, 1.0))).when(close, 0.0)
            .when(F.col(f"a.{other}").isNull() | F.col(f"b.{other}").isNull(), 0.0).otherwise(math.log(rewritten))
        )
    return 1 / (1 + F.exp(-evidence))


def _groups(pairs: DataFrame) -> DataFrame:
    """``id`` and the smallest id (``first``) it is linked with through any number of ``pairs``."""
    links = stored(pairs.select("x", "y").unionAll(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))), "line-links")
    labels = links.groupBy(F.col("x").alias("id")).agg(F.least(F.col("id"), F.min("y")).alias("first"))
    while True:
        heard = links.join(labels, links["y"] == labels["id"]).groupBy("x").agg(F.min("first").alias("heard"))
        moved = stored(labels.join(heard, labels["id"] == heard["x"]).select("id", F.col("first").alias("was"), F.least("first", "heard").alias("first")), "line-groups")
        labels = moved.select("id", "first")
        if moved.where("first < was").isEmpty():
            return labels


def rekeyed(lines: DataFrame, *, share: float = REPEATED_SHARE, rewritten: float = REWRITTEN_SHARE) -> DataFrame:
    """The lines judged to record the same transaction as another one, with the first line of their group.

    Lines equal in all cells are compared as one. ``match_probability`` is that of the
    line's best match; pairs below 0.5 are not linked.
    """
    place, text = F.struct("source_file", "line_no"), F.md5(F.to_json(F.struct(*LEDGER_COLUMNS)))
    same = lines.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("start"))
    texts = stored(same.select(F.monotonically_increasing_id().alias("id"), text.alias("text"), "copies", "start", *_comparable()), "line-texts")
    keys = [F.when(F.concat(*key).isNotNull(), F.xxhash64(F.lit(i), *key)) for i, key in enumerate(_KEYS)]
    keyed = texts.select("id", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    met = keyed.select(F.col("id").alias("x"), "key").join(keyed.select(F.col("id").alias("y"), "key"), "key").where("x < y")
    # A line with copies is also weighed against itself.
    met = met.select("x", "y").distinct().unionAll(texts.where("copies > 1").select(F.col("id").alias("x"), F.col("id").alias("y")))
    side = texts.select("id", F.struct(*_CELLS).alias("cells"))
    compared = met.join(side.select(F.col("id").alias("x"), F.col("cells").alias("a")), "x")
    compared = compared.join(side.select(F.col("id").alias("y"), F.col("cells").alias("b")), "y")
    pairs = stored(compared.select("x", "y", _probability(texts, share, rewritten).alias("p")).where("p >= 0.5"), "line-pairs")
    best = pairs.select(F.explode(F.array("x", "y")).alias("id"), "p").groupBy("id").agg(F.max("p").alias("match_probability"))
    members = texts.select("id", "text", "start").join(_groups(pairs), "id").join(best, "id")
    firsts = members.groupBy("first").agg(F.min("start").alias("start"))
    members = members.drop("start").join(firsts, "first")
    return lines.withColumn("text", text).join(members, "text").select(
        "source_file", "line_no", F.col("start.source_file").alias("first_file"), F.col("start.line_no").alias("first_line"), "match_probability",
    )
