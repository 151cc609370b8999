"""Aligning the tokens of two vocabularies over the same texts.

Where tokens of both vocabularies end at the same byte, the text is cut; what
lies between two cuts is a group. Most groups hold one token of each, with the
same bytes: their pairs follow from the first token alone, so a vector as long as
the vocabulary counts them. Only pairs from the other, irregular groups are
counted by a shuffle, after each task has added up its own.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.packing import PRE_TOKENS
from ledgerlake.llm.token_counts import _byte_symbols
from ledgerlake.sources.storage import stored

# Characters of text aligned together, about: what a task holds at a time.
CHARS_AT_ONCE = 1_000_000
# Distinct pairs that a task adds up before it passes them on.
PAIRS_AT_ONCE = 2_000_000
# The most frequent irregular pairs, whose counts every task gets; all others are looked up by a join.
FREQUENT_PAIRS = 1 << 18
# A pair of ids is one number: the first vocabulary's id times this, plus the second's.
BASE = 1 << 20


class Vocabularies(NamedTuple):
    """Both tokenizers, the bytes of each token, and for each first id the second id with the same bytes, or -1."""

    first: tiktoken.Encoding
    slow_first: Tokenizer
    second: sentencepiece.SentencePieceProcessor
    first_bytes: np.ndarray
    second_bytes: np.ndarray
    first_sizes: np.ndarray
    second_sizes: np.ndarray
    same: np.ndarray


@functools.lru_cache(maxsize=2)
def load_vocabularies(byte_level_path: str, piece_path: str) -> Vocabularies:
    """A byte-level vocabulary of a tokenizers file and a sentencepiece model, read once per worker process.

    Special tokens of the first are left out, so that their strings are plain text.
    """
    with open(byte_level_path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    byte = {s: b for b, s in enumerate(_byte_symbols())}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    first = tiktoken.Encoding(os.path.basename(byte_level_path), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    first_bytes = np.full(max(ranks.values()) + 1, b"", object)
    for token, i in ranks.items():
        first_bytes[i] = token
    pieces = [second.id_to_piece(i) for i in range(second.piece_size())]
    second_bytes = np.empty(len(pieces), object)
    second_bytes[:] = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    # Of two ids with the same bytes, the ordinary one comes after the one for a raw byte.
    by_bytes = {b: i for i, b in enumerate(second_bytes) if not (second.is_control(i) or second.is_unknown(i))}
    slow_first = Tokenizer.from_file(byte_level_path)
    slow_first.encode_special_tokens = True
    sizes = [np.fromiter(map(len, table), np.int64, len(table)) for table in (first_bytes, second_bytes)]
    return Vocabularies(first, slow_first, second, first_bytes, second_bytes, *sizes, np.array([by_bytes.get(b, -1) for b in first_bytes]))


class Aligned(NamedTuple):
    """Tokens of several texts with the number of the group each lies in; groups and their texts ascend."""

    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray
    second_group: np.ndarray
    text_of_group: np.ndarray


def _encode_first(words: Vocabularies, text: str) -> np.ndarray:
    """Ids of a text; the encoder refuses extremely long runs of white space, which go to the slower library."""
    try:
        return words.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
    except ValueError:
        return np.array(words.slow_first.encode(text, add_special_tokens=False).ids, np.int64)


def align(texts: list[str | None], words: Vocabularies) -> Aligned:
    """Tokenise texts, each after a space, and find the groups.

    A text has no tokens if it is null or empty, or if a vocabulary cannot give
    its bytes back.
    """
    firsts, seconds = [], []
    none = np.zeros(0, np.int64)
    for text, pieces in zip(texts, words.second.encode([t or "" for t in texts], num_threads=1)):
        first, second = none, none
        if text:
            first, second = _encode_first(words, " " + text), np.array(pieces, np.int64)
            whole = (" " + text).encode()
            if b"".join(words.first_bytes[first]) != whole or b"".join(words.second_bytes[second]) != whole:
                first, second = none, none
        firsts.append(first)
        seconds.append(second)
    counts = np.array([len(x) for x in firsts], np.int64)
    first, second = np.concatenate([none, *firsts]), np.concatenate([none, *seconds])
    first_ends, second_ends = np.cumsum(words.first_sizes[first]), np.cumsum(words.second_sizes[second])
    # Both sides have the same bytes, text by text, so the ends of texts are cuts too.
    ends = np.zeros((2, int(first_ends[-1]) + 1 if len(first) else 1), bool)
    ends[0, first_ends] = ends[1, second_ends] = True
    cut_first, cut_second = ends[1, first_ends], ends[0, second_ends]
    return Aligned(first, second, np.cumsum(cut_first) - cut_first, np.cumsum(cut_second) - cut_second, np.repeat(np.arange(len(texts)), counts)[cut_first])


def irregular_pairs(a: Aligned, odd: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the pair of ids of every link in the groups ``odd``; all their tokens are linked with each other."""
    p, q = n_first[odd], n_second[odd]
    links = p * q
    nth = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    starts = [np.repeat((np.cumsum(n) - n)[odd], links) for n in (n_first, n_second)]
    each = np.repeat(q, links)
    return np.repeat(a.text_of_group[odd], links), a.first[starts[0] + nth // each] * BASE + a.second[starts[1] + nth % each]


def group_strings(a: Aligned, n_texts: int) -> list[str]:
    """The groups of each text as text: ``a1,a2|b1;a3|b2,b3``."""
    both = np.concatenate([a.first, a.second])
    side = np.repeat([0, 1], [len(a.first), len(a.second)])
    group = np.concatenate([a.first_group, a.second_group])
    order = np.argsort(group * 2 + side, kind="stable")
    both, side, group = both[order], side[order], group[order]
    last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(both)]
    signs = np.where(last, np.where(side == 0, 1, 2), 0)
    parts = _numerals()[signs, both]
    bounds = np.searchsorted(a.text_of_group[group], np.arange(n_texts + 1))
    return ["".join(parts[x:y])[:-1] for x, y in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=1)
def _numerals() -> np.ndarray:
    """Every id as text with a comma, a bar or a semicolon after it."""
    return np.array([[f"{i}{sign}" for i in range(1 << 16)] for sign in ",|;"], object)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring texts with about CHARS_AT_ONCE characters together."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= CHARS_AT_ONCE:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


_GROUPED = "doc_id {}, place long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, counts binary"


def aligned_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per document its counts, the digest of its groups, and its distinct linked pairs of ids with their number of links."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_vocabularies(byte_level_path, piece_path)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for x, y in _slices(texts):
                a = align(texts[x:y], words)
                n = y - x
                groups = len(a.text_of_group)
                n_first, n_second = np.bincount(a.first_group, minlength=groups), np.bincount(a.second_group, minlength=groups)
                single = (n_first == 1) & (n_second == 1)
                text_of_first = a.text_of_group[a.first_group]
                plain = single[a.first_group]
                odd_text, odd_pair = irregular_pairs(a, np.flatnonzero(~single), n_first, n_second)
                pair = np.concatenate([a.first[plain] * BASE + a.second[single[a.second_group]], odd_pair])
                text = np.concatenate([text_of_first[plain], odd_text])
                both, counts = np.unique(text << 40 | pair, return_counts=True)
                bounds = np.searchsorted(both, np.arange(n + 1) << 40)
                pairs, counts = both & ((1 << 40) - 1), counts.astype(np.int32)
                per_text = lambda values=None, of=a.text_of_group: np.bincount(of, values, n).astype(np.int64)
                strings = group_strings(a, n)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][x:y], batch["place"][x:y], pa.array(per_text(of=text_of_first)), pa.array(per_text(of=a.text_of_group[a.second_group])),
                    pa.array(per_text()), pa.array(per_text(n_first * n_second)), pa.array([hashlib.sha256(s.encode()).hexdigest() if s else "" for s in strings]),
                    *(pa.array([v[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary()) for v in (pairs, counts)),
                ], names=names)

    schema = _GROUPED.format(docs.schema["doc_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("place")).mapInArrow(tokens, schema)


def pair_documents(grouped: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How many documents hold each linked pair of ids (pair, n): one-to-one pairs from vectors, the others added up per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = load_vocabularies(byte_level_path, piece_path).same
        plain, waiting, held = np.zeros(len(same), np.int64), [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            pairs, at = np.unique(np.concatenate([p for p, _ in waiting]), return_inverse=True)
            return pairs, np.bincount(at, np.concatenate([n for _, n in waiting]), len(pairs)).astype(np.int64)

        for batch in batches:
            pairs = np.frombuffer(b"".join(batch["pairs"].to_pylist()), np.int64)
            known = same[pairs // BASE] == pairs % BASE
            plain += np.bincount(pairs[known] // BASE, minlength=len(same))
            waiting.append((pairs[~known], np.ones(int((~known).sum()), np.int64)))
            held += len(waiting[-1][0])
            if held > PAIRS_AT_ONCE:
                waiting = [added()]
                held = len(waiting[0][0])
                if 2 * held > PAIRS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, waiting[0])], names=["pair", "n"])
                    waiting, held = [], 0
        used = np.flatnonzero(plain)
        yield pa.RecordBatch.from_arrays([pa.array(used * BASE + same[used]), pa.array(plain[used])], names=["pair", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, added())], names=["pair", "n"])

    return grouped.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of each text under two vocabularies correspond.

    The text after a space is tokenised by the byte-level vocabulary (A) and the
    text by the sentencepiece model (B), which adds the space itself. Needs
    doc_id and text; other columns are ignored. Returns one row per input row:
    doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens in one
    group), n_best (links whose pair of ids is, over the corpus, the one in most
    documents for its A id, ties included), count_sum (over the links, the number of
    documents that hold their pair) and groups_sha256. A null or empty text, or one
    whose bytes a vocabulary cannot give back, has zeros and an empty digest.
    Repeated rows count again.
    """
    spark = docs.sparkSession
    grouped = stored(aligned_documents(docs, byte_level_path, piece_path), "aligned-documents")
    counted = stored(pair_documents(grouped, byte_level_path, piece_path), "pair-documents")
    # One number per id of the first vocabulary, and a fixed number of frequent pairs.
    best = counted.groupBy(F.floor(F.col("pair") / BASE).alias("a")).agg(F.max("n").alias("n")).toPandas()
    top = counted.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toPandas().sort_values("pair")
    most = np.zeros(int(best["a"].max()) + 1 if len(best) else 1, np.int64)
    most[best["a"].to_numpy(np.int64)] = best["n"].to_numpy(np.int64)
    shared = spark.sparkContext.broadcast((most, top["pair"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def links(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Row, pair and links of every distinct pair in a batch, and its documents, or 0 if it is not frequent."""
        pairs, counts = (np.frombuffer(b"".join(batch[c].to_pylist()), t) for c, t in (("pairs", np.int64), ("counts", np.int32)))
        row = np.repeat(np.arange(len(batch)), [len(p) // 8 for p in batch["pairs"].to_pylist()])
        _, known, n = shared.value
        if not len(known):
            return row, pairs, counts, np.zeros(len(pairs), np.int64)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return row, pairs, counts, np.where(known[at] == pairs, n[at], 0)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs, counts, n = links(batch)
            hit = (n > 0) & (n == shared.value[0][pairs // BASE])
            sums = [np.bincount(row, values, len(batch)).astype(np.int64) for values in (counts * hit, counts * n)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs, counts, n = links(batch)
            rest = n == 0
            place = batch["place"].to_numpy()[row[rest]]
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(pairs[rest]), pa.array(counts[rest].astype(np.int64))], names=["of", "pair", "links"])

    kept = [f.name for f in grouped.schema if f.name not in ("pairs", "counts")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.select(*kept).schema)
    known = grouped.mapInArrow(frequent, f"{schema}, n_best long, count_sum long")
    if len(top) == FREQUENT_PAIRS:  # else every pair is among the frequent ones
        most_by_id = F.broadcast(spark.createDataFrame(best.astype("int64"), "a long, most long"))
        found = grouped.select("place", "pairs", "counts").mapInArrow(rare, "of long, pair long, links long").join(counted, "pair")
        found = found.join(most_by_id, F.floor(F.col("pair") / BASE) == F.col("a")).groupBy("of").agg(
            F.sum(F.when(F.col("n") == F.col("most"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("links")).alias("more_sum"))
        known = known.join(found, F.col("place") == F.col("of"), "left").withColumns(
            {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
    return known.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
