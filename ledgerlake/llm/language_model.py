"""Language-model scores of whole texts, from a bigram model of the corpus kept in sharded tries.

The model never has to fit on one machine. Texts are cut into blocks of words.
Each block sends its distinct word pairs, with their counts in training texts, to
the shards that own the pairs' contexts. A shard merges what all blocks sent into
one trie and answers each block from it; the block then scores its texts. So what
moves is a block's distinct pairs, not its running text.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.storage import stored
from ledgerlake.llm.trie import BigramTrie, probability_of
from ledgerlake.llm.words import hash_words, mixed, split_words, sums_by_text

# Words per block, about: what a task holds at a time.
BLOCK_WORDS = 1_000_000
LEAST_SHARDS = 48
# A word with over 1 / HOT of all words has its successors spread over the shards; there are fewer than HOT such words.
HOT = 500
# The token that ends a text, and stands before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
# How many occurrences the single-word estimate weighs when it smooths a pair's.
PRIOR = 30.0


class Block(NamedTuple):
    """Word pairs of a block, ordered by shard, context and successor."""

    shard: np.ndarray
    context: np.ndarray  # index into the block's words
    successor: np.ndarray
    count: np.ndarray  # in training texts
    of_token: np.ndarray  # each token's pair


def _ints(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, kind)


def text_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Texts as blocks of word codes: ids, lengths and training marks of the texts, and the distinct words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            words = split_words(batch["text"], lower=True)
            hashes = np.append(hash_words(words.distinct), END)
            block_of = words.bounds[:-1] // BLOCK_WORDS
            edges = np.flatnonzero(np.concatenate([[True], block_of[1:] != block_of[:-1], [True]])) if len(block_of) else []
            for a, b in zip(edges, edges[1:]):
                lengths = np.diff(words.bounds[a : b + 1]) + 1
                codes = np.insert(words.codes[words.bounds[a] : words.bounds[b]], np.cumsum(lengths - 1), len(hashes) - 1)
                used, codes = np.unique(codes, return_inverse=True)
                order = np.argsort(hashes[used])
                place = np.empty(len(order), np.int32)
                place[order] = np.arange(len(order))
                codes = place[codes]
                train = batch["training"].to_numpy(zero_copy_only=False)[a:b].astype(bool)
                counts = np.bincount(codes, np.repeat(train, lengths), len(used)).astype(np.int32)
                row = [number, batch["doc_id"].to_numpy()[a:b].tobytes(), lengths.astype(np.int32).tobytes(), train.tobytes(),
                       hashes[used][order].tobytes(), counts.tobytes(), codes.tobytes(), int(counts.sum())]
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(names, row)})
                number += 1

    names = ["block", "doc_ids", "lengths", "training", "words", "counts", "codes", "train_tokens"]
    schema = "block long, doc_ids binary, lengths binary, training binary, words binary, counts binary, codes binary, train_tokens long"
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    return marked.mapInArrow(cut, schema)


def frequent_words(blocks: DataFrame, total: int) -> dict[int, int]:
    """Exact training counts of the words with over 1 / HOT of all, by hash; at most 2 * HOT of them."""

    def counted(wanted: set[int] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for words, counts in zip(batch["words"], batch["counts"]):
                    words, counts = _ints(words, np.int64), _ints(counts, np.int32)
                    keep = counts * 2 * HOT > counts.sum() if wanted is None else np.isin(words, list(wanted))
                    yield pd.DataFrame({"word": words[keep], "n": counts[keep].astype(np.int64)})

        sums = blocks.select("words", "counts").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        return {r["word"]: r["n"] for r in sums.where(F.col("n") * 2 * HOT > total).collect()}

    likely = counted(None)
    return counted(set(likely)) if likely else {}


def word_pairs(words: np.ndarray, codes: np.ndarray, lengths: np.ndarray, training: np.ndarray, hot: np.ndarray, shards: int) -> Block:
    """A block's distinct pairs of neighbours and the shards that own them."""
    end = codes[-1]
    before = np.concatenate([[end], codes[:-1]]).astype(np.int64)  # every text ends with the end token
    pairs, of_token = np.unique(before * len(words) + codes, return_inverse=True)
    count = np.bincount(of_token, np.repeat(training, lengths), len(pairs)).astype(np.int64)
    context, successor = pairs // len(words), pairs % len(words)
    owner = mixed(words)
    split = np.isin(words, hot)[context]
    shard = np.where(split, mixed(owner[context] + owner[successor]), owner[context]) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Block(shard[order].astype(np.int64), context[order], successor[order], count[order], place[of_token])


def _contexts(shard: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Where each context's successors begin, shard by shard."""
    return np.flatnonzero(np.concatenate([[True], (shard[1:] != shard[:-1]) | (context[1:] != context[:-1])]))


def _answer(rows: pd.DataFrame, hot: dict[int, int], prior: float) -> pd.DataFrame:
    """Merge all blocks' pairs of one shard into a trie and look each block's pairs up in it."""
    asked = [(_ints(r.contexts, np.uint64), _ints(r.degrees, np.int32), _ints(r.successors, np.uint32), _ints(r.counts, np.int32)) for r in rows.itertuples()]
    contexts, index = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
    owner = np.repeat(index, np.concatenate([a[1] for a in asked]))
    pairs = (owner.astype(np.uint64) << np.uint64(32)) | np.concatenate([a[2] for a in asked])
    count = np.concatenate([a[3] for a in asked])
    pairs, count = pairs[count > 0], count[count > 0]
    order = np.argsort(pairs)
    pairs, count = pairs[order], count[order]
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    pairs, count = pairs[starts], np.add.reduceat(count, starts, dtype=np.int64) if len(pairs) else count
    owner = (pairs >> np.uint64(32)).astype(np.int64)
    totals = np.bincount(owner, count, len(contexts)).astype(np.int64)
    spread = np.isin(contexts, np.array(list(hot), np.int64).astype(np.uint64))
    totals[spread] = [hot[int(w)] for w in contexts[spread].astype(np.int64)]
    with tempfile.TemporaryDirectory() as folder:
        BigramTrie.write(folder, contexts, totals, owner, pairs & np.uint64(0xFFFFFFFF), count / (totals[owner] + prior))
        trie = BigramTrie(folder)
        found = [trie.find(c, np.repeat(np.arange(len(c)), d), s) for c, d, s, _ in asked]
    once = totals[~spread]
    return pd.DataFrame({
        "block": rows["block"], "shard": rows["shard"], "counts": [c.astype(np.int64).tobytes() for c, _ in found], "codes": [p.tobytes() for _, p in found],
        # The shard's distinct words, and those that occur once, on its first row.
        "distinct": [int((once > 0).sum())] + [0] * (len(rows) - 1), "single": [int((once == 1).sum())] + [0] * (len(rows) - 1),
    })


def score_texts(docs: DataFrame, training: Column, *, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``training`` holds.

    Needs doc_id and text; other columns are ignored. Tokens are the words, A-Z
    lower-cased, and one end of text. Returns doc_id, n_tokens, n_known (tokens
    that training texts hold), train_tokens, base_score (single words with 0.1
    added to every count) and score (pairs of words, smoothed by single words;
    all unknown words share one estimate). One row per input row; a null text
    is its end alone; repeated training rows count again. Without training texts
    every score is 0.
    """
    spark = docs.sparkSession
    blocks = stored(text_blocks(docs, training), "text-blocks")
    total, n_blocks = blocks.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(blocks, total)
    hot = np.array(list(frequent), np.int64).astype(np.uint64)
    shards = max(LEAST_SHARDS, n_blocks)

    def pairs_of(row) -> tuple[np.ndarray, Block]:
        words = _ints(row.words, np.uint64)
        return words, word_pairs(words, _ints(row.codes, np.int32), _ints(row.lengths, np.int32), _ints(row.training, bool), hot, shards)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, pairs = pairs_of(row)
                starts = _contexts(pairs.shard, pairs.context)
                degrees = np.diff(np.append(starts, len(pairs.shard))).astype(np.int32)
                successors = (mixed(words) >> np.uint64(32)).astype(np.uint32)[pairs.successor]
                out = []
                for shard in np.unique(pairs.shard):
                    a, b = np.searchsorted(pairs.shard, [shard, shard + 1])
                    c, d = np.searchsorted(starts, [a, b])
                    out.append((row.block, shard, words[pairs.context[starts[c:d]]].tobytes(), degrees[c:d].tobytes(),
                                successors[a:b].tobytes(), pairs.count[a:b].astype(np.int32).tobytes()))
                yield pd.DataFrame(out, columns=["block", "shard", "contexts", "degrees", "successors", "counts"])

    asked = blocks.select("block", "words", "codes", "lengths", "training").mapInPandas(
        ask, "block long, shard long, contexts binary, degrees binary, successors binary, counts binary")
    answered = stored(asked.groupBy("shard").applyInPandas(
        lambda rows: _answer(rows, frequent, prior), "block long, shard long, counts binary, codes binary, distinct long, single long"), "pair-probabilities")
    distinct, single = answered.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("single"), F.lit(0))).first()
    distinct += len(frequent)
    unknown = max(single, 1) / (total + 1)  # as likely as words seen once were

    def score(mine: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(mine.itertuples())
        answers = answers.sort_values("shard")
        words, pairs = pairs_of(row)
        codes, lengths = _ints(row.codes, np.int32), _ints(row.lengths, np.int32)
        known = np.zeros(len(words), np.int64)
        known[pairs.context[_contexts(pairs.shard, pairs.context)]] = np.concatenate([_ints(x, np.int64) for x in answers["counts"]])
        alone = np.where(known > 0, (1 - unknown) * known / max(total, 1), unknown)
        own = probability_of(np.concatenate([_ints(x, np.uint8) for x in answers["codes"]]))
        paired = own + prior / (known[pairs.context] + prior) * alone[pairs.successor]
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        by_text = lambda values: sums_by_text(values, bounds)
        base = np.log10((known + 0.1) / (total + 0.1 * (distinct + 1)))
        return pd.DataFrame({
            "doc_id": _ints(row.doc_ids, np.int64), "n_tokens": lengths.astype(np.int64), "n_known": by_text((known > 0)[codes].astype(np.int64)), "train_tokens": total,
            "base_score": by_text(base[codes]), "score": by_text(np.log10(np.minimum(paired, 1.0))[pairs.of_token]) if total else 0.0,
        })

    sides = blocks.drop("counts", "train_tokens").groupBy("block").cogroup(answered.select("block", "shard", "counts", "codes").groupBy("block"))
    return sides.applyInPandas(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
