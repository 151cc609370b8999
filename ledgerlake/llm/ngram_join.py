"""Documents joined by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one node of the graph. The others meet if one
of their min-hash bands agrees; the number of bands follows from the similarity,
so that a pair at the threshold escapes with a probability under one in a
billion. All texts that share a band's smallest id form a block, which a
signature tree joins exactly. Large blocks are split: every part keeps the
block's first text, and texts that remain apart from it are then held against
all other parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.signature_tree import linked_groups
from ledgerlake.sources.storage import stored
from ledgerlake.llm.words import hash_words, mixed, split_words

# Min-hashes in a band, and the chance of missing a pair at the threshold.
BAND_ROWS = 4
MISSED = 1e-9
# Texts in one part of a block, and rows that one call joins.
PART_TEXTS = 400
BUNDLE_ROWS = 400


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z lower-cased.

    A text of fewer words is one n-gram; one without words has none.
    """
    found = split_words(texts, lower=True)
    each = hash_words(found.distinct)[found.codes] if len(found.codes) else np.zeros(0, np.uint64)
    grams = np.zeros(max(len(each) - words + 1, 0), np.uint64)
    for k in range(words):
        grams = mixed(grams + each[k : k + len(grams)])
    out = []
    for a, b in zip(found.bounds, found.bounds[1:]):
        if b - a >= words:
            out.append(np.unique(grams[a : b - words + 1]))
        else:
            whole = np.zeros(min(b - a, 1), np.uint64)
            for h in each[a:b]:
                whole = mixed(whole + h)
            out.append(whole)
    return out


def band_count(percent: int) -> int:
    """Bands that let a pair of this similarity escape with a chance below MISSED."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of its set, and its bands' keys."""
    bands = band_count(percent)
    draw = np.random.default_rng(7)
    factors, offsets = draw.integers(0, 2**63, (2, bands * BAND_ROWS), np.int64).astype(np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                sets = shingle_sets(batch["text"], words)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                keys, digests = np.zeros((len(sets), bands), np.uint64), np.zeros((len(sets), 2), np.uint64)
                if len(full):
                    every = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for b in range(bands):
                        key = np.full(len(full), b, np.uint64)
                        for j in range(b * BAND_ROWS, (b + 1) * BAND_ROWS):
                            key = mixed(key + np.minimum.reduceat(every * factors[j] + offsets[j], starts))
                        keys[full, b] = key
                    digests[full, 0] = np.add.reduceat(mixed(every), starts)
                    digests[full, 1] = np.add.reduceat(mixed(every ^ factors[0]), starts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(digests[:, i].copy().view(np.int64)) for i in (0, 1)), lists],
                    names=["doc_id", "n_shingles", "digest_1", "digest_2", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>")


def _join_blocks(candidates: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that hold each block's groups together.

    ``candidates`` has doc_id and text, ``members`` block, part and doc_id.
    """
    bundles = max(1, -(-members.count() // BUNDLE_ROWS))
    # Members grow with the corpus, so they are never broadcast: one plan for every size.
    texts = members.hint("merge").join(candidates, "doc_id")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, block in rows.groupby(["block", "part"], sort=False):
            ids = block["doc_id"].to_numpy()
            groups = linked_groups(shingle_sets(pa.array(block["text"], pa.string()), words), percent)
            links.append(np.stack([ids, ids[groups]], axis=1)[groups != np.arange(len(ids))])
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    dealt = texts.withColumn("bundle", F.pmod(F.xxhash64("block", "part"), F.lit(bundles)))
    return dealt.groupBy("bundle").applyInPandas(join, "a long, b long")


def _part(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(count) / PART_TEXTS))


def similar_documents(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Compares whole texts by their sets of distinct ``words``-word n-grams. Needs
    doc_id (a whole number, one row each) and text; other columns are ignored.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. A text of fewer words is one n-gram; a null text or one without words
    is linked with nothing.
    """
    signed = stored(signatures(docs, words, percent), "signatures")
    full = signed.where("n_shingles > 0")
    digest = ["n_shingles", "digest_1", "digest_2"]
    firsts = stored(full.groupBy(*digest).agg(F.min("doc_id").alias("first")), "distinct-sets")
    keys = full.join(firsts.select("first"), F.col("doc_id") == F.col("first"), "left_semi").select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("block"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = stored(keys.join(shared, "key").where("doc_id != block").select("block", "doc_id").distinct(), "candidates")
    sizes = pairs.groupBy("block").agg(F.count("*").alias("n"))
    parts = stored(pairs.join(sizes, "block").withColumn("part", _part("n")), "parts")
    heads = parts.select("block", "part").distinct().select("block", "part", F.col("block").alias("doc_id"))
    members = parts.select("block", "part", "doc_id").unionAll(heads)
    # The corpus is shuffled once, for the texts that have a partner to be held against; all comparisons read those.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    candidates = stored(texts.join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    links = stored(_join_blocks(candidates, members, words, percent), "links-in-parts")
    groups = stored(connected_components(links), "components")

    # Texts of split blocks that are not joined with the block's first text yet meet all other parts.
    split = parts.where(F.col("n") > PART_TEXTS)
    if not split.isEmpty():
        of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
        placed = split.join(of("doc_id"), "doc_id", "left").join(of("block"), "block", "left")
        apart = placed.where(~F.coalesce(F.col("doc_id_group"), "doc_id").eqNullSafe(F.coalesce(F.col("block_group"), "block"))).select("block", "doc_id", "n")
        counts = apart.groupBy("block").agg(F.count("*").alias("apart"))
        numbered = lambda t, side, count: t.withColumn(side, F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / PART_TEXTS) - 1)))
        rest = numbered(split.join(counts, "block"), "other", "apart").select("block", (F.col("part") * 2**31 + F.col("other")).alias("part"), "doc_id")
        lone = numbered(apart.join(counts, "block").withColumn("other", _part("apart")), "part", "n").select("block", (F.col("part") * 2**31 + F.col("other")).alias("part"), "doc_id")
        more = stored(rest.unionAll(lone).distinct(), "parts-to-compare")
        if not more.isEmpty():
            links = links.unionAll(stored(_join_blocks(candidates, more, words, percent), "links-across-parts"))
            groups = stored(connected_components(links), "components")

    classes = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left").select(*digest, F.coalesce("component", "first").alias("component_id"))
    return signed.join(classes, digest, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
