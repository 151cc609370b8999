"""Similar sets found by a signature tree.

Every set has a bitmap of its hashed elements. Nodes hold the combined bitmap of
the sets below and the range of their sizes. Two subtrees are compared only
while some pair below them could still share enough elements.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FANOUT = 8


class Level(NamedTuple):
    """Nodes of one level of the tree; its leaves are the sets."""

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    excess: np.ndarray  # most elements that a set below has beyond one for each of its bits


def build_tree(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the leaves up to a single root."""
    sizes = np.array([len(s) for s in sets])
    bits = 1 << int(np.clip(4 * np.median(sizes), 256, 1 << 15)).bit_length()
    flags = np.zeros((len(sets), bits), bool)
    flags[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % np.uint64(bits)] = True
    bitmap = np.packbits(flags, axis=1).view(np.uint64)
    levels = [Level(bitmap, sizes, sizes, sizes - flags.sum(axis=1))]
    while len(levels[-1].smallest) > 1:
        below, at = levels[-1], np.arange(0, len(levels[-1].smallest), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bitmap, at), np.minimum.reduceat(below.smallest, at),
                            np.maximum.reduceat(below.largest, at), np.maximum.reduceat(below.excess, at)))
    return levels


def _may_hold_links(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes ``a`` and ``b`` could be similar, by sizes and by the most they can share."""
    least = level.smallest[a] + level.smallest[b]
    shared = np.concatenate([np.bitwise_count(level.bitmap[x] & level.bitmap[y]).sum(axis=1, dtype=np.int64)
                             for x, y in zip(np.array_split(a, len(a) // 4096 + 1), np.array_split(b, len(b) // 4096 + 1))])
    most = np.minimum(shared + np.minimum(level.excess[a], level.excess[b]), np.minimum(level.largest[a], level.largest[b]))
    return most * (100 + percent) >= percent * least


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of one set of its group: those joined by Jaccard links of ``percent`` or more.

    ``sets`` are sorted arrays of distinct hashes, none empty. A pair already
    joined through others is not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
    sets = [sets[i] for i in order]
    levels = build_tree(sets)
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 2, -1, -1):
        level, steps = levels[depth], np.arange(FANOUT)
        a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).reshape(-1)
                for x in ((a[:, None] * FANOUT + steps)[:, :, None], (b[:, None] * FANOUT + steps)[:, None, :]))
        real = (b < len(level.smallest)) & ((a < b) if depth == 0 else (a <= b))
        a, b = a[real], b[real]
        keep = _may_hold_links(level, a, b, percent)
        a, b = a[keep], b[keep]
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in zip(a.tolist(), b.tolist()) if len(sets) > 1 else ():
        x, y = root(i), root(j)
        if x != y:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                parent[y] = x
    groups = np.empty(len(sets), np.int64)
    groups[order] = [order[root(i)] for i in range(len(sets))]
    return groups
