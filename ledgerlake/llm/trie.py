"""A two-level n-gram trie of monotone sequences in memory-mapped files.

Each level is a sorted sequence kept in Elias-Fano form: every element splits
into a high part, written in unary in one bit vector, and 32 low bits. The bits
of the second level say where each context's successors begin and end, so they
are the trie's pointers, and a successor is searched among its context's alone.
"""

from __future__ import annotations

import os

import numpy as np

# A probability p is kept as 1 + round(-STEPS * log10(p)) in one byte; 0 means not in the trie.
STEPS = 20


class MonotoneSequence:
    """Pairs (high, low) in ascending order; high parts below ``highs``."""

    def __init__(self, path: str):
        self.low = np.load(f"{path}.low.npy", mmap_mode="r")
        bits = np.unpackbits(np.load(f"{path}.high.npy", mmap_mode="r"))
        # The h-th zero ends the run of elements with high part h.
        ends = np.flatnonzero(bits == 0)
        self.starts = np.concatenate([[0], ends - np.arange(len(ends))])

    @staticmethod
    def write(path: str, high: np.ndarray, low: np.ndarray, highs: int) -> None:
        bits = np.zeros(len(high) + highs, np.uint8)
        bits[high + np.arange(len(high))] = 1
        packed = np.packbits(np.append(bits, np.ones(-len(bits) % 8, np.uint8)))
        np.save(f"{path}.high.npy", packed)
        np.save(f"{path}.low.npy", low.astype(np.uint32))

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of each pair, or -1: a binary search among the elements with its high part."""
        first, last = self.starts[high], self.starts[high + 1]
        end = last.copy()
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            below = self.low[middle] < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
        at = np.minimum(first, max(len(self.low) - 1, 0))
        hit = (first < end) & (self.low[at] == low) if len(self.low) else np.zeros(len(high), bool)
        return np.where(hit, at, -1)


class BigramTrie:
    """Contexts with their counts, and successors with quantised discounted probabilities."""

    def __init__(self, folder: str):
        self.contexts = MonotoneSequence(os.path.join(folder, "contexts"))
        self.successors = MonotoneSequence(os.path.join(folder, "successors"))
        self.counts = np.load(os.path.join(folder, "counts.npy"), mmap_mode="r")
        self.codes = np.load(os.path.join(folder, "codes.npy"), mmap_mode="r")
        self.shift = np.uint64(64 - int(np.load(os.path.join(folder, "bits.npy"))))

    @staticmethod
    def _split(contexts: np.ndarray, shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        return (contexts >> shift).astype(np.int64), (contexts >> (shift - np.uint64(32))) & np.uint64(0xFFFFFFFF)

    @classmethod
    def write(cls, folder: str, contexts: np.ndarray, counts: np.ndarray, owner: np.ndarray, successors: np.ndarray, probability: np.ndarray) -> None:
        """``contexts`` ascend; ``owner`` is each successor's context index; successors ascend within it."""
        bits = min(32, max(1, int(len(contexts)).bit_length()))
        high, low = cls._split(contexts, np.uint64(64 - bits))
        MonotoneSequence.write(os.path.join(folder, "contexts"), high, low, 1 << bits)
        MonotoneSequence.write(os.path.join(folder, "successors"), owner, successors, max(len(contexts), 1))
        np.save(os.path.join(folder, "counts.npy"), counts)
        np.save(os.path.join(folder, "codes.npy"), np.clip(1 + np.rint(-STEPS * np.log10(probability)), 1, 255).astype(np.uint8))
        np.save(os.path.join(folder, "bits.npy"), bits)

    def find(self, contexts: np.ndarray, owner: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each context, and code of each successor of ``contexts[owner]``; 0 where unknown."""
        at = self.contexts.find(*self._split(contexts, self.shift))
        known = at[owner] >= 0
        codes = np.zeros(len(owner), np.uint8)
        found = self.successors.find(at[owner][known], successors[known])
        codes[known] = np.where(found >= 0, self.codes[found], 0) if len(self.codes) else 0
        return np.where(at >= 0, self.counts[at], 0) if len(self.counts) else np.zeros(len(at), np.int64), codes


def probability_of(codes: np.ndarray) -> np.ndarray:
    """Probabilities behind the one-byte codes."""
    return np.where(codes > 0, 10.0 ** (-(codes.astype(float) - 1) / STEPS), 0.0)
