"""Exact top-k search by inner product, skipping what cannot reach the top.

Vectors are dealt into shards. For each query a shard bounds what each term
(vector component) can add to a score. The terms with the largest bounds are
essential: all rows are scored on them. The rest are probed a few at a time, and
only for rows whose score so far plus all remaining bounds still reaches the
query's k-th best. The shards' winners are merged by a ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.storage import stored

# Components of the vectors in a shard, and of the queries in a block, at most: what one task compares.
SHARD_VALUES = 6_400_000
QUERY_VALUES = 640_000
# Terms probed at a time after the essential ones.
PROBED = 8
# Rows scored in full to begin with, which give the first bar to pass.
FIRST_ROWS = 256


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows (vec_id, terms) with terms = floor(scale * component); bad vectors are left out.

    Vectors that are null or hold a null or non-finite component take no part.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            flat = pc.fill_null(lists.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            good = pc.is_valid(lists).to_numpy(zero_copy_only=False) & (bad[bounds[1:]] == bad[bounds[:-1]])
            terms = np.floor(scale * np.where(np.isfinite(flat), flat, 0)).astype(np.int64)
            out = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], out], names=["vec_id", "terms"]).filter(pa.array(good))

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, terms array<long>")


def _matrix(terms: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0. Floats are exact while scores stay below 2 ** 53."""
    out = np.zeros((len(terms), width), np.int64)
    for i, t in enumerate(terms):
        out[i, : len(t)] = t
    return out


def best_in_shard(ids: np.ndarray, rows: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for one query, its own row left out; ties to the smaller id.

    ``ids`` ascend. ``rows`` holds one column per vector.
    """
    low, high = rows.min(axis=1), rows.max(axis=1)
    bound = np.maximum(query * low, query * high)
    order = np.argsort(np.minimum(query * low, query * high) - bound)  # widest range first
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the terms from here on can add at most

    def top(at: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = np.lexsort((ids[at], -score))[:k]
        return at[keep], score[keep]

    others = np.flatnonzero(ids != own)
    best, score = top(others[:FIRST_ROWS], query @ rows[:, others[:FIRST_ROWS]])
    left = others[FIRST_ROWS:]
    bar = score[-1] if len(score) == k else -np.inf
    # Essential terms come first: as long as the others alone could still lift any row over the bar.
    essential = max(PROBED, int(np.searchsorted(-rest, -bar / 2 if bar > 0 else 0)))
    essential = min(essential, len(query))
    so_far = query[order[:essential]] @ rows[order[:essential]][:, left] if len(left) else np.zeros(0)
    for start in range(essential, len(query) + PROBED, PROBED):
        alive = so_far + rest[min(start, len(query))] >= bar
        left, so_far = left[alive], so_far[alive]
        probe = order[start : start + PROBED]
        if not len(probe) or not len(left):
            break
        so_far = so_far + query[probe] @ rows[np.ix_(probe, left)]
    best, score = top(np.concatenate([best, left]), np.concatenate([score, so_far]))
    return ids[best], score


def top_matches(vectors: DataFrame, is_query, *, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest integer inner products of every query with all other vectors.

    ``vectors`` needs vec_id and embedding; ``is_query`` is a condition on vec_id.
    Components become floor(scale * component). Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id, and fewer than k rows if there
    are fewer vectors. Null vectors and those with null or non-finite components
    take no part; shorter vectors count as ending in zeros; a query's own id
    never matches it. Repeated ids count once each, with the vector that comes first
    when compared component by component.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, scale).groupBy("vec_id").agg(F.min("terms").alias("terms")), "whole-vectors")
    total, queries, width = whole.agg(F.count("*"), F.count_if(is_query), F.max(F.size("terms"))).first()
    shards = max(spark.sparkContext.defaultParallelism, -(-total * (width or 1) // SHARD_VALUES))
    blocks = max(1, -(-queries * (width or 1) // QUERY_VALUES))
    place = F.abs(F.xxhash64("vec_id") % 2**40)
    rows = whole.select("vec_id", "terms", (place % shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = whole.where(is_query).select("vec_id", "terms", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), (place % blocks).cast("int").alias("block"))

    def compare(mine: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or ask.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        mine = mine.sort_values("vec_id")
        ids, own, rows, query = mine["vec_id"].to_numpy(), ask["vec_id"].to_numpy(), _matrix(mine["terms"], width).T, _matrix(ask["terms"], width)
        if width * float(np.abs(rows).max(initial=1)) * float(np.abs(query).max(initial=1)) < 2**53:
            rows, query = np.ascontiguousarray(rows, np.float64), query.astype(np.float64)
        found = [best_in_shard(ids, rows, o, q, k) for o, q in zip(own, query)]
        return pd.DataFrame({
            "query_id": np.repeat(own, [len(i) for i, _ in found]),
            "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found]).astype(np.int64),
        })

    cells = rows.withColumn("shard", F.col("shard").cast("int")).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = cells.applyInPandas(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
