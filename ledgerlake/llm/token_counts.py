"""Exact token counts under a byte-pair vocabulary with word ends.

The vocabulary drops white space and merges only inside words, so a text's
count is the sum over its words. Each batch's new words are held as one ragged
numpy array of symbols, and all of them are merged together: in every step each
sequence applies its own lowest-rank pair, until no sequence has a pair left.
What remains is counted.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.words import split_words, sums_by_text

# The vocabulary's pre-token pattern.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words whose counts a worker remembers between batches.
REMEMBERED_WORDS = 400_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEndMerges:
    """Merge rules of a vocabulary file, and the number of tokens of each word under them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = np.int64(max(vocab.values()) + 1)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.inner = np.array([vocab[s] for s in _byte_symbols()])
        self.last = np.array([vocab[s + end] for s in _byte_symbols()])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.pattern = regex.compile(PRE_TOKENS)
        self.known: dict[str, int] = {}

    def pre_tokens(self, word: str) -> tuple[int, list[str]]:
        """Special tokens in a word, and the pre-tokens of the rest."""
        parts = self.special.split(word)
        found = []
        for part in parts:
            # Character-wise lower case: a capital sigma has one form wherever it stands.
            text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += self.pattern.findall(text)
        return len(parts) - 1, found

    def count_merged(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each piece once no merge rule applies."""
        if not pieces:
            return np.zeros(0, np.int64)
        encoded = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[raw]
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        left = lengths.copy()
        none = len(self.merged)
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(np.append(rank, none), starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(best, sizes)[:-1]
            hit = np.flatnonzero((rank == lowest) & (rank < none))
            if not len(hit):
                break
            # In a run of overlapping pairs such as "aaaa", every other pair merges, from the left.
            run = np.concatenate([[True], np.diff(hit) > 1])
            first = np.maximum.accumulate(np.where(run, hit, 0))
            hit = hit[(hit - first) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            left -= np.bincount(owner[hit], minlength=len(left))
            keep = np.repeat(best < none, sizes)  # finished sequences leave the array
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        split = [self.pre_tokens(w) for w in new]
        sizes = np.array([len(found) for _, found in split], np.int64)
        counts = self.count_merged([p for _, found in split for p in found])
        totals = sums_by_text(counts, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        self.known.update((w, int(n) + special) for w, n, (special, _) in zip(new, totals, split))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@functools.lru_cache(maxsize=2)
def load_merges(path: str) -> WordEndMerges:
    """The merge rules, read once per worker process."""
    return WordEndMerges(path)


def token_counts(docs: DataFrame, tokenizer_path: str, *, limit: int = 2048) -> DataFrame:
    """Tokens of every whole text, without begin, end or added special tokens.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), one
    row per input row, repeated rows included. A null text counts as empty: 0
    bytes, 0 tokens. A special token written out in a text counts as one token.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_merges(tokenizer_path)
        for batch in batches:
            words = split_words(batch["text"])
            per_word = merges.count_words(words.distinct.to_pylist())
            tokens = sums_by_text(per_word[words.codes] if len(words.codes) else words.codes, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
