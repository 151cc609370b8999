"""Token ids of a corpus in compact files, in ascending order of documents, and reading them back.

Tasks tokenise ranges of documents and write files of a bounded number of ids,
compressed by :mod:`ledgerlake.llm.token_codec`. A file is written under a name of
its own and then moved to its final one, so a task that is repeated does no
harm.

A file holds the 8 bytes ``TOKENIDS`` and then, for each array of ``SECTIONS``,
its length in bytes and its content, little-endian; all but the coded words are
packed by zlib.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import token_codec
from ledgerlake.llm.token_counts import PRE_TOKENS, REMEMBERED_WORDS, _byte_symbols, load_merges
from ledgerlake.llm.words import split_words
from ledgerlake.sources.storage import new_folder, stored

MAGIC = b"TOKENIDS"
# A document without an id is marked in the second array.
SECTIONS = {"doc_ids": "<i8", "without_id": "|u1", "doc_lengths": "<i8", "sizes": "<i8", "table": "<u4", "lengths": "<u4", "checks": "<u4", "words": "<u4"}
# Ids of a file, about: what a task codes at a time.
FILE_IDS = 4_000_000
# Words of text tokenised together, about.
WORDS_AT_ONCE = 1_000_000


class WordIds:
    """The ids of each word, as bytes, under a vocabulary that merges only inside words.

    Its tokens at the end of a word are those of the word's bytes followed by one
    that no text holds, and it merges in order of ids, which is what tiktoken does.
    """

    END_OF_WORD = b"\xff"
    # The vocabulary's pre-tokens in lower-case ASCII words, which are most words.
    PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        end, special = spec["model"]["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
        byte = {s: b for b, s in enumerate(_byte_symbols())}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ranks[bytes(byte[c] for c in token.removesuffix(end)) + self.END_OF_WORD * token.endswith(end)] = i
        self.merge = tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.pieces, self.slow = load_merges(path), Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def ids_of(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return self.merge(word.lower().encode() + self.END_OF_WORD)
        if word.isascii() and not self.pieces.special.search(word):
            return [i for piece in self.PLAIN.findall(word.lower()) for i in self.merge(piece.encode() + self.END_OF_WORD)]
        if self.pieces.special.search(word):
            return self.slow.encode(word, add_special_tokens=False).ids
        return [i for piece in self.pieces.pre_tokens(word)[1] for i in self.merge(piece.encode() + self.END_OF_WORD)]

    def look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, found = self.known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", self.ids_of(word)).tobytes()
            found.append(ids)
        return found


@functools.lru_cache(maxsize=2)
def load_word_ids(path: str) -> WordIds:
    """The vocabulary, read once per worker process."""
    return WordIds(path)


def text_ids(texts: pa.Array, vocabulary: WordIds, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of neighbouring texts: how many, the number of ids of each, and all ids, with ``end`` after each text."""
    words = split_words(texts)
    parts = [*vocabulary.look_up(words.distinct.to_pylist()), np.array([end], "<u4").tobytes()]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    flat, starts = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes) - sizes
    edges = [0, *(np.flatnonzero(np.diff(words.bounds[:-1] // WORDS_AT_ONCE)) + 1), len(texts)]
    for a, b in zip(edges, edges[1:]):
        bounds = words.bounds[a : b + 1] - words.bounds[a]
        codes = np.insert(words.codes[words.bounds[a] : words.bounds[b]], bounds[1:], len(parts) - 1)
        each = sizes[codes]
        ends = np.cumsum(each)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - each - starts[codes], each)]
        yield b - a, np.diff(np.concatenate([[0], ends[bounds[1:] + np.arange(b - a)]])).astype(np.int64), ids


def _at(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_file(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write one file; it appears under its name only when it is whole."""
    system, place = _at(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    unfinished = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        out.write(MAGIC)
        for name, kind in SECTIONS.items():
            content = np.ascontiguousarray(arrays[name], kind).tobytes()
            content = content if name == "words" else zlib.compress(content)
            out.write(struct.pack("<q", len(content)) + content)
    system.move(unfinished, place)


def read_file(path: str) -> dict[str, np.ndarray]:
    """The arrays of one file."""
    system, place = _at(path)
    with system.open_input_file(place) as file:
        data = file.read()
    if data[:8] != MAGIC:
        raise ValueError(f"{path} is no file of token ids")
    arrays, at = {}, 8
    for name, kind in SECTIONS.items():
        (size,) = struct.unpack_from("<q", data, at)
        content = data[at + 8 : at + 8 + size]
        arrays[name] = np.frombuffer(content if name == "words" else zlib.decompress(content), kind)
        at += 8 + size
    return arrays


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, *, end: int) -> DataFrame:
    """Write all texts' ids below ``folder``; returns one row per file: part, nth, path and ids.

    Files in order of part and nth hold the documents in ascending order of
    doc_id, ones without an id first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        vocabulary = load_word_ids(tokenizer_path)
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            doc_ids = pa.chunked_array([w[0] for w in waiting]).combine_chunks()
            ids = np.concatenate([w[2] for w in waiting])
            path = f"{folder}/part-{part:06d}-{nth:06d}.ids"
            write_file(path, {
                "doc_ids": doc_ids.fill_null(0).to_numpy(zero_copy_only=False), "without_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
                "doc_lengths": np.concatenate([w[1] for w in waiting]), **token_codec.encode(ids)})
            return pa.RecordBatch.from_pydict({"part": [part], "nth": [nth], "path": [path], "ids": [len(ids)]})

        for batch in batches:
            at = 0
            for n, lengths, ids in text_ids(batch["text"], vocabulary, end):
                waiting.append((batch["doc_id"][at : at + n], lengths, ids))
                at += n
                if sum(len(w[2]) for w in waiting) >= FILE_IDS:
                    yield flush()
                    waiting, nth = [], nth + 1
        if waiting:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part long, nth long, path string, ids long"), "token-files")


def read_ids(files: DataFrame) -> DataFrame:
    """Documents of the files that :func:`write_ids` lists: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is binary, with 32 bits for each id, little-endian. A damaged block raises an error.
    """
    parts = files.groupBy("part").agg(F.sum("ids").alias("in_part"))  # one row per task that wrote
    before = lambda name, window: F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("part").alias("of"), before("in_part", Window.orderBy("part")).alias("earlier"))
    listed = files.withColumn("earlier_files", before("ids", Window.partitionBy("part").orderBy("nth"))).join(parts, F.col("part") == F.col("of"))
    listed = listed.select("path", (F.col("earlier") + F.col("earlier_files")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                held = read_file(path)
                ids = token_codec.decode(held).tobytes()
                ends = np.cumsum(held["doc_lengths"])
                bounds = [0, *ends.tolist()]
                for a in range(0, len(ends), 1000):
                    b = min(a + 1000, len(ends))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(held["doc_ids"][a:b], pa.int64(), mask=held["without_id"][a:b].astype(bool)), pa.array(start + np.array(bounds[a:b], np.int64)),
                        pa.array([ids[4 * x : 4 * y] for x, y in zip(bounds[a:b], bounds[a + 1 : b + 1])], pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    return listed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def corpus_ids(spark: SparkSession, docs: DataFrame, tokenizer_path: str, *, end: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all texts, each followed by the id ``end``, and read them back as in :func:`read_ids`.

    Needs doc_id (a whole number) and text; other columns are ignored. A null or
    empty text is its end alone; repeated rows are written again, next to each
    other. Special tokens written out in a text get their own ids. Without
    ``folder`` the files go to a new one in the folder that executors share.
    """
    return read_ids(write_ids(docs, folder or new_folder(spark, "token-ids"), tokenizer_path, end=end))
