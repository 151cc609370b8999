"""Words of whole texts in Arrow and numpy, for operators that run in Python tasks.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``); every operator and query here uses this rule.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of a batch of texts: distinct words, each occurrence's index into them, text bounds."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray  # text i holds occurrences bounds[i] to bounds[i + 1]


def split_words(texts: pa.Array | pa.ChunkedArray, *, lower: bool = False) -> Words:
    """Split texts into words; a null or blank text has none. ``lower`` folds A-Z only."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the occurrences' values per text; 0 for a text without words."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
