"""Packing tokenised documents into as few fixed-length sequences as possible.

Only lengths decide a packing, and there are no more of them than a sequence
has tokens. So the texts are tokenised once, in parallel, into narrow rows; the
counts per length are packed as whole groups of equal bins; and every piece
then finds its place by its rank among the pieces of its length. A corpus in a
given order keeps to it: sequences are numbered by their first piece, and the
pieces of each length are then dealt to the sequences in order.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.sources.storage import stored
from ledgerlake.llm.token_counts import _byte_symbols

# The byte-level vocabulary's pre-token pattern.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Follows each document.
SEPARATOR = 0
# Neighbouring places that one task numbers together, as a power of two.
PLACES = 9


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encoder for the byte-level vocabulary of a tokenizers file, made once per worker process.

    Its merge order is its id order, so tiktoken, several times as fast, gives
    the same ids. It refuses texts with extremely long runs of white space;
    those go to the slower library.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {s: b for b, s in enumerate(_byte_symbols())}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, order: Column) -> DataFrame:
    """Pieces of every document's ids, each at most ``capacity`` long, without the ids themselves.

    ``place`` is the document's ``order``. A stretch is a run of documents with
    consecutive places in one task, named by its first place; ``nth`` numbers its
    pieces of one length, so that ranking all pieces needs only the counts per
    stretch.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stretch, last = load_encoder(tokenizer_path), None, None
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(batch["doc_id"].to_pylist(), batch["text"], batch["place"].to_pylist()):
                if last is None or place != last + 1:
                    stretch = place
                    seen[:] = 0
                last = place
                ids = np.append(encode(text.as_py() or ""), SEPARATOR).astype("<u4")
                first = len(ids) % capacity
                cuts = [*([0] if first else []), *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), place, stretch, seen[end - start]))
                    seen[end - start] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    doc_id = docs.schema["doc_id"].dataType
    types = [pa.string() if doc_id.simpleString() == "string" else pa.int64(), pa.int32(), *[pa.int64()] * 6]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "place", "stretch", "nth"]
    schema = f"doc_id {'string' if doc_id.simpleString() == 'string' else 'long'}, piece int, start long, length long, ids_crc32 long, place long, stretch long, nth long"
    return docs.select("doc_id", "text", order.alias("place")).mapInArrow(pieces, schema)


class Run(NamedTuple):
    """Pieces of one length, by rank, laid into equal neighbouring bins, ``each`` to a bin from ``offset`` on."""

    length: int
    rank: int
    first_bin: int
    each: int
    offset: int


def plan_bins(counts: dict[int, int], capacity: int) -> list[Run]:
    """Pack ``counts`` pieces of each length into bins of ``capacity``.

    Two pieces above a third of a bin fill it as far as such pieces can, so these
    are matched first, the longest with the longest partner that fits, which
    gives the most pairs. The shorter ones follow by length and go where the
    least room is left. Bins with the same content are handled as one group:
    the work depends on the number of lengths, not of pieces.
    """
    runs: list[Run] = []
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    bins = 0
    room: dict[int, list[tuple[int, int]]] = {}  # by room left: first bin and number of equal bins

    def put(length: int, first: int, number: int, each: int, used: int) -> None:
        runs.append(Run(length, placed[length], first, each, used))
        placed[length] += number
        left[length] -= number

    def opened(gap: int, first: int, number: int) -> None:
        if gap and number:
            room.setdefault(gap, []).append((first, number))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in large:
            pairs = min(left[length], left[partner]) if partner != length else left[length] // 2
            if partner > length or length + partner > capacity or not pairs:
                continue
            put(length, bins, pairs, 1, 0)
            put(partner, bins, pairs, 1, length)
            opened(capacity - length - partner, bins, pairs)
            bins += pairs
        if alone := left[length]:
            put(length, bins, alone, 1, 0)
            opened(capacity - length, bins, alone)
            bins += alone
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g in room if g >= length), default=0)
            if not gap:
                number = -(-left[length] // (capacity // length))
                opened(capacity, bins, number)
                bins += number
                continue
            first, number = room[gap].pop()
            if not room[gap]:
                del room[gap]
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                put(length, first, full * each, each, capacity - gap)
                opened(gap - each * length, first, full)
            rest = left[length] if full < number else 0
            if rest:  # fewer than fill one more bin
                put(length, first + full, rest, rest, capacity - gap)
                opened(gap - rest * length, first + full, 1)
            opened(gap, first + full + bool(rest), number - full - bool(rest))
    return runs


def _ranks(rows: DataFrame, key: str, coarse: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with their rank from 0 on among those of equal ``key``, by ``coarse`` and then ``order``.

    Rows are sorted in one task only where key and ``coarse`` are both equal.
    """
    rows = rows.withColumn("coarse", coarse)
    before = Window.partitionBy(key).orderBy("coarse").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "coarse").count().select(key, "coarse", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy(key, "coarse").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(starts, [key, "coarse"]).withColumn(name, F.col("earlier") + F.col("within")).drop("coarse", "within", "earlier")


def _in_order(placed: DataFrame) -> DataFrame:
    """Packed pieces with sequences numbered by the place of their first piece, and each length's pieces dealt out in order."""
    first = placed.where("offset = 0").select("sequence_id", "place", "piece", F.lit(0).alias("all"))
    numbers = _ranks(first, "all", F.shiftright("place", PLACES), ["place", "piece"], "number").select("sequence_id", "number")
    slots = placed.select("length", "sequence_id", "offset").join(numbers, "sequence_id").select("length", F.col("number").alias("sequence_id"), "offset")
    slots = _ranks(slots, "length", F.shiftright("sequence_id", PLACES), ["sequence_id", "offset"], "rank")
    return placed.drop("sequence_id", "offset").join(slots, ["length", "rank"])


def pack(docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, order: Column | None = None) -> DataFrame:
    """Place every document's tokens, each document followed by id 0, in sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut; their first piece takes the
    remainder, if any. Returns one row per piece: doc_id, piece, start (ids of
    the document before it), length, ids_crc32 (of its little-endian 32-bit ids),
    sequence_id and offset, gapless from 0 within each sequence. A null or empty
    text is its separator alone; a repeated row is packed again; other columns
    are ignored. A special token written out in a text gets its own id.

    ``order``, a unique number from 0 on for each row, makes the sequences follow
    the order of the documents as far as the packing allows, at the same number
    of sequences.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, F.monotonically_increasing_id() if order is None else order), "token-pieces")
    by_stretch = pieces.groupBy("length", "stretch").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_stretch.select("length", "stretch", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["pieces"] for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    runs = sorted(plan_bins(counts, capacity))
    step = max(counts.values(), default=0) + 1
    keys, bins, each, offsets, ranks = (np.array([f(r) for r in runs], np.int64) for f in (
        lambda r: r.length * step + r.rank, lambda r: r.first_bin, lambda r: r.each, lambda r: r.offset, lambda r: r.rank))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, length * step + rank, side="right") - 1
            nth = rank - ranks[at]
            columns = [batch[c] for c in kept]
            places = [pa.array(bins[at] + nth // each[at]), pa.array(offsets[at] + nth % each[at] * length)]
            yield pa.RecordBatch.from_arrays([*columns, *places], names=[*kept, "sequence_id", "offset"])

    ranked = pieces.join(starts, ["length", "stretch"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "place", "rank"]
    doc_type = pieces.schema["doc_id"].dataType.simpleString()
    placed = ranked.select(*kept).mapInArrow(
        place, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, place long, rank long, sequence_id long, offset long")
    if order is not None:
        placed = _in_order(stored(placed, "packed-pieces"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
