"""Mixing document sources to target weights by fair scheduling of blocks.

Each source's documents are dealt into blocks of equal size. In an ideal mix a
source of weight w is due its k-th block between slots (k - 1) / w and k / w: its
release time and its deadline. Taking in every slot the released block with the
earliest deadline keeps each source within one block of its target at any point
of the mix. With whole-number weights the schedule repeats after as many slots
as the weights sum to, so one period tells the slot of every block.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Documents of a source numbered together by one task.
ROWS_PER_BUCKET = 500
# Slots in one period of a mix of all sources: the precision of the weights.
PERIOD = 1000


def fair_period(units: dict[str, int]) -> list[str]:
    """The source of each slot of one period, in which each source gets its ``units`` of blocks.

    Earliest deadline first among released blocks; equal deadlines go to the
    block released first, then to the source listed first.
    """
    total, order = sum(units.values()), {s: i for i, s in enumerate(units)}
    window = lambda s, k: ((k - 1) * total // units[s], -(-k * total // units[s]))
    waiting = [(window(s, 1)[0], order[s], 1, s) for s in units if units[s]]
    heapq.heapify(waiting)
    ready: list[tuple] = []
    slots: list[str] = []
    for now in range(total):
        while waiting and waiting[0][0] <= now:
            release, i, k, s = heapq.heappop(waiting)
            heapq.heappush(ready, (window(s, k)[1], release, i, k, s))
        _, _, i, k, s = heapq.heappop(ready)
        slots.append(s)
        if k < units[s]:
            heapq.heappush(waiting, (max(window(s, k + 1)[0], now + 1), i, k + 1, s))
    return slots


def phases(blocks: dict[str, int], units: dict[str, int]) -> list[tuple[str, int, int, list[int], int]]:
    """Rows (source, first_block, end_block, slots, period) that give every block its slot.

    Whenever a source runs out, the others go on in proportion: a new phase.
    The k-th block of a source in a phase has the slot slots[k % n] + k // n *
    period, n being the length of slots.
    """
    rows, done, start = [], dict.fromkeys(blocks, 0), 0
    active = {s: units[s] for s, n in blocks.items() if n}
    while active:
        order = fair_period(active)
        period = len(order)
        slots: dict[str, list[int]] = {s: [] for s in active}
        for t, s in enumerate(order):
            slots[s].append(t)
        last = {s: blocks[s] - done[s] - 1 for s in active}
        end = 1 + min(slots[s][last[s] % len(slots[s])] + last[s] // len(slots[s]) * period for s in active)
        for s in active:
            taken = end // period * len(slots[s]) + sum(t < end % period for t in slots[s])
            rows.append((s, done[s], done[s] + taken, [start + t for t in slots[s]], period))
            done[s] += taken
        start += end
        active = {s: n for s, n in active.items() if done[s] < blocks[s]}
    return rows


def whole_units(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole blocks per period, at least one for each source."""
    total = sum(weights.values())
    return {s: max(1, round(PERIOD * w / total)) for s, w in weights.items()}


def mix_plan(docs: DataFrame, weights: dict[str, float] | None = None, *, power: float = 0.0, block_rows: int = 64) -> DataFrame:
    """``docs`` with mix_block (of its source), mix_slot and mix_position, its place in the mixed corpus.

    ``weights`` gives each source's target share of the documents; a source that
    it does not name weighs as much as the smallest named one. Without it, a source
    weighs its number of documents to the ``power``: at 0 all weigh the same, at 1
    as much as they hold, and between the two, small sources are raised. A source's documents are taken in a fixed
    random order, in blocks of ``block_rows``. Every row is placed, repeated
    rows and those without a source (a source of their own) included: once a
    source has run out, the others share its slots. Positions are unique; they
    skip numbers after a source's last block if it is not full. Input columns
    with the names of the new ones are replaced. Sources are taken to be few
    enough for the driver, as their weights are.
    """
    added = ["mix_block", "mix_slot", "mix_position"]
    columns = [c for c in docs.columns if c.lower() not in added]
    rows = docs.select(F.struct(*columns).alias("row")).select(
        "row", F.concat(F.lit("="), F.col("row.source")).alias("name"), F.xxhash64("row").alias("order")
    ).withColumn("name", F.coalesce("name", F.lit("")))  # the source's name after "=", or nothing for a null
    sizes = {r["name"]: r["n"] for r in rows.groupBy("name").agg(F.count("*").alias("n")).collect()}
    weigh = (lambda s: weights.get(s[1:], min(weights.values())) if s else min(weights.values())) if weights else lambda s: sizes[s] ** power
    units = whole_units({s: weigh(s) for s in sorted(sizes)}) if sizes else {}
    plan = phases({s: -(-n // block_rows) for s, n in sizes.items()}, units)
    spark = docs.sparkSession
    places = spark.createDataFrame(plan, "name string, first_block long, end_block long, slots array<long>, period long")
    spread = spark.createDataFrame([(s, -(-n // ROWS_PER_BUCKET)) for s, n in sizes.items()], "name string, buckets long")

    # Number each source's rows by buckets of the random order, so that a huge source spreads over many tasks.
    dealt = rows.join(F.broadcast(spread), "name").withColumn("bucket", F.pmod(F.shiftright("order", 16), "buckets"))
    before = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("name", "bucket").count().select("name", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("name", "bucket").orderBy("order"))
    ranked = dealt.withColumn("nth", within).join(starts, ["name", "bucket"]).withColumn("nth", F.col("earlier") + F.col("nth") - 1)
    block = F.floor(F.col("nth") / block_rows)
    placed = ranked.withColumn("block", block).join(
        F.broadcast(places.withColumnRenamed("name", "of")),
        (F.col("name") == F.col("of")) & (F.col("block") >= F.col("first_block")) & (F.col("block") < F.col("end_block")),
    )
    k, n = F.col("block") - F.col("first_block"), F.size("slots")
    slot = F.get("slots", (k % n).cast("int")) + F.floor(k / n) * F.col("period")
    return placed.withColumn("slot", slot).select(
        "row.*", F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot"),
        (F.col("slot") * block_rows + F.col("nth") % block_rows).alias("mix_position"),
    )


def mixed_corpus(docs: DataFrame, weights: dict[str, float] | None = None, *, power: float = 0.0, block_rows: int = 64) -> DataFrame:
    """``docs`` with the same columns, in mixed order: partition by partition, and within each."""
    placed = mix_plan(docs, weights, power=power, block_rows=block_rows)
    ordered = placed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return ordered.select(*docs.columns)
