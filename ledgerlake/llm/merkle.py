"""A Merkle manifest of a table: one root digest for all rows, and for each row the proof that it belongs to it.

Every row is a leaf. Leaves of one tree (such as a language) are hashed in runs
of ``fan_out`` neighbours, level by level, until one node remains; the trees'
roots are hashed on in the same way. What is kept are records from a digest to
its children's digests, in blocks of a bounded number of levels and leaves, so
that no task holds a whole tree. A row's proof is read off by descending from the
root: the digits of its rank choose a child at each level, the other children
are collected, and the path is reversed at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.storage import stored

# Leaves of a block, at most: what one task hashes together.
BLOCK_LEAVES = 1024
# Neighbouring ids that one task ranks together, as a power of two.
NEIGHBOURS = 9
_RECORDS = "tree string, block long, size long, digest string, children array<string>, top boolean"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row, in hex: each value as its UTF-8 length, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(F.arrays_zip(before.alias("b"), after.alias("a")), leaf, lambda node, s: F.sha2(F.concat(s["b"], node, s["a"]), 256))


def _levels(size: int, fan_out: int) -> int:
    """Levels above ``size`` nodes until one remains."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fan_out), levels + 1
    return levels


def _blocks(nodes: DataFrame, fan_out: int, depth: int) -> DataFrame:
    """Records of the next ``depth`` levels above ``nodes`` (tree, rank, size of the tree, digest).

    The block's uppermost node is marked; in a tree that has ended below, it is
    the node itself, without children.
    """

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        level = rows.sort_by("rank")["digest"].to_pylist()
        digests, children = [], []
        for _ in range(min(depth, _levels(size, fan_out))):
            runs = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
            level = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
            digests += level
            children += runs
        if not digests:
            digests, children = level, [None]
        n = len(digests)
        return pa.table({
            "tree": pa.array([key[0].as_py()] * n, pa.string()), "block": np.full(n, key[1].as_py()), "size": np.full(n, size),
            "digest": digests, "children": pa.array(children, pa.list_(pa.string())), "top": np.arange(n) == n - 1,
        })

    block = F.floor(F.col("rank") / fan_out**depth).cast("long")
    return nodes.select("tree", block.alias("block"), "rank", "size", "digest").groupBy("tree", "block").applyInArrow(build, _RECORDS)


def _grow(nodes: DataFrame, largest: int, fan_out: int, depth: int) -> tuple[list[DataFrame], DataFrame]:
    """Records of all levels, in blocks from the leaves up, and the trees' roots (tree, digest)."""
    parts = []
    while True:
        parts.append(stored(_blocks(nodes, fan_out, depth), "manifest-records"))
        tops = parts[-1].where("top")
        largest = -(-largest // fan_out**depth)
        if largest <= 1:
            return parts, tops.select("tree", "digest")
        nodes = tops.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / fan_out**depth).cast("long").alias("size"), "digest")


def _descend(requests: DataFrame, records: DataFrame, reached: DataFrame, fan_out: int, depth: int) -> DataFrame:
    """``requests`` (tree, rank and more) with the siblings on their way down through one block.

    ``reached`` has the way down to each block (tree, block, before, after); it
    goes on from there.
    """
    way = reached.select(F.col("tree").alias("_t"), F.col("block").alias("_b"), F.col("before").alias("_before"), F.col("after").alias("_after"))
    tops = records.where("top").join(way, (F.col("tree") == F.col("_t")) & (F.col("block") == F.col("_b")), "left").drop("_t", "_b")
    kept = records.where("NOT top").withColumns({c: F.lit(None).cast("array<string>") for c in ("_before", "_after")})
    blocks = kept.unionByName(tops)
    names = requests.columns

    def find(wanted: pa.Table, held: pa.Table) -> pa.Table:
        wanted = wanted.select(names)
        children = dict(zip(held["digest"].to_pylist(), held["children"].to_pylist()))
        top = held.filter(held["top"])
        befores, afters = [], []
        if len(wanted):
            root, levels = top["digest"][0].as_py(), min(depth, _levels(top["size"][0].as_py(), fan_out))
            above = (top["_before"][0].as_py() or [], top["_after"][0].as_py() or [])
            for rank in wanted["rank"].to_pylist():
                node, before, after = root, [], []
                for level in range(levels - 1, -1, -1):
                    run, digit = children[node], rank // fan_out**level % fan_out
                    before.append("".join(run[:digit]))
                    after.append("".join(run[digit + 1 :]))
                    node = run[digit]
                befores.append(before[::-1] + above[0])
                afters.append(after[::-1] + above[1])
        strings = pa.list_(pa.string())
        return wanted.append_column("before", pa.array(befores, strings)).append_column("after", pa.array(afters, strings))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema) + ", before array<string>, after array<string>"
    keyed = requests.withColumn("_block", F.floor(F.col("rank") / fan_out**depth).cast("long"))
    return keyed.groupBy("tree", "_block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(find, schema)


def _prove(requests: DataFrame, parts: list[DataFrame], reached: DataFrame, fan_out: int, depth: int) -> DataFrame:
    """Descend from the trees' roots, which ``reached`` leads to, through all blocks to the ``requests``."""
    for upper, lower in zip(parts[:0:-1], parts[-2::-1]):
        inner = lower.where("top").select("tree", F.col("block").alias("rank"))
        reached = _descend(inner, upper, reached, fan_out, depth).withColumnRenamed("rank", "block")
    return _descend(requests, parts[0], reached, fan_out, depth)


def prove_rows(leaves: DataFrame, *, fan_out: int = 2) -> DataFrame:
    """``leaves`` with the roots they belong to and the proof of each.

    Needs doc_id (a whole number), lang and leaf, the row's digest; other columns
    pass through, except those with the names of the new ones: subroot (of all
    rows of the language), root, and before and after, which hold for each level
    from the leaf up the digests on the left and right of the path. A language's
    leaves stand in order of doc_id, then leaf, nulls first; languages in binary
    order, a null one first. Repeated rows are leaves of their own. An empty table
    gives an empty result.
    """
    depth = _levels(BLOCK_LEAVES, fan_out)
    rows = leaves.drop("subroot", "root", "before", "after")
    names = rows.columns
    rows = stored(rows.select(
        F.struct(*names).alias("row"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.coalesce(F.shiftright(F.col("doc_id").cast("long"), NEIGHBOURS), F.lit(-(1 << 62))).alias("near"),
    ), "manifest-leaves")
    tree = Window.partitionBy("tree")
    counts = rows.groupBy("tree", "near").agg(F.count("*").alias("n")).select(
        "tree", "near", F.sum("n").over(tree).alias("size"),
        F.coalesce(F.sum("n").over(tree.orderBy("near").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "near").orderBy("row.doc_id", "row.leaf")) - 1
    ranked = rows.withColumn("within", within).join(counts, ["tree", "near"])
    ranked = stored(ranked.select("tree", (F.col("earlier") + F.col("within")).alias("rank"), "size", "row"), "manifest-ranks")

    parts, subroots = _grow(ranked.select("tree", "rank", "size", F.col("row.leaf").alias("digest")), ranked.agg(F.max("size")).first()[0] or 1, fan_out, depth)
    # One row per tree from here on.
    n_trees = subroots.count()
    forest = stored(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("rank"),
        F.lit(n_trees).cast("long").alias("size"), "digest", F.col("tree").alias("name")), "manifest-subroots")
    upper, roots = _grow(forest.drop("name"), n_trees, fan_out, depth)
    start = roots.select("tree", F.lit(0).cast("long").alias("block"), *[F.array().cast("array<string>").alias(c) for c in ("before", "after")])
    reached = _prove(forest.select("tree", "rank", "name"), upper, start, fan_out, depth)
    reached = stored(reached.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after"), "manifest-paths")
    root = roots.first()
    proofs = _prove(ranked.select("tree", "rank", "row"), parts, reached, fan_out, depth)
    own = subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    return proofs.join(own, F.col("tree") == F.col("_tree")).select(
        *[F.col("row")[n].alias(n) for n in names], "subroot", F.lit(root["digest"] if root else None).alias("root"), "before", "after")
