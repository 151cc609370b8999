"""Compressing token ids: an adaptive model mixes predictions of three orders and drives a range coder.

Ids are cut into blocks that share nothing but a table of id frequencies. In a
block, the id that last followed the previous two ids is one guess, the id that
last followed the previous one another, and the table is what remains. How much
of the coding range each gets is learned as the block goes on, apart for guesses
that were right the last time, wrong, or never made. All blocks are coded
together, one id of each at a time, as rows of numpy arrays.
"""

from __future__ import annotations

import zlib

import numpy as np

# Ids per block, and the least that a small file is cut into.
BLOCK_IDS, LEAST_BLOCK = 2048, 1024
# A small file is cut into about so many blocks.
BLOCKS = 512
# Slots of a block's memory of what followed a context, as a power of two.
SLOTS = 8
# The frequencies of the table sum to this power of two.
TABLE = 18
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


class _Mixer:
    """What each block has learned so far: guesses by context, and how often each order was right."""

    def __init__(self, blocks: int):
        self.first_slot = np.arange(blocks) << SLOTS
        # Ids times 16, plus a state: 1 or 2 after a wrong or right guess of order one, 4 or 8 for order two.
        self.after_one, self.after_two = (np.zeros(blocks << SLOTS, np.uint32) for _ in range(2))
        self.mixed, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.first_share = np.arange(blocks) << 4
        # By the states of both guesses, in one number: right guesses of order two, those of either order, all ids.
        self.shares = np.full(blocks << 4, 1 | 2 << _PART | 4 << 2 * _PART, np.uint64)

    def guess(self) -> tuple[np.ndarray, ...]:
        """The guesses of order two and one, and the bounds of their shares."""
        self.slot_one = (self.mixed >> 15 & _SLOT) + self.first_slot
        self.slot_two = ((self.mixed ^ self.before) >> 15 & _SLOT) + self.first_slot
        one, two = self.after_one[self.slot_one], self.after_two[self.slot_two]
        self.share = (two & _STATE_TWO | one & _STATE_ONE) + self.first_share
        self.held = self.shares[self.share]
        return two >> _ID, one >> _ID, self.held & _COUNT, self.held >> np.uint64(_PART) & _COUNT, self.held >> np.uint64(2 * _PART)

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_any: np.ndarray, right_one: np.ndarray) -> None:
        """Take in the coded ids: guessed by order two, by either order, and whether order one was right."""
        code = ids.astype(np.uint32) << _ID
        self.after_two[self.slot_two] = code | _STATES_TWO[by_two.view(np.int8)]
        self.after_one[self.slot_one] = code | _STATES_ONE[right_one.view(np.int8)]
        self.shares[self.share] = self.held + _MORE[by_two.view(np.int8) + by_any.view(np.int8)]
        self.before = self.mixed << 1
        self.mixed = ids * 0x9E3779B1


_PART, _COUNT = 21, np.uint64((1 << 21) - 1)
_MORE = np.array([1 << 2 * _PART, 1 << 2 * _PART | 1 << _PART, 1 << 2 * _PART | 1 << _PART | 1], np.uint64)
_SLOT, _ID, _STATE_ONE, _STATE_TWO = (1 << SLOTS) - 1, np.uint32(4), np.uint32(3), np.uint32(12)
_STATES_ONE, _STATES_TWO = np.array([1, 2], np.uint32), np.array([4, 8], np.uint32)


def _frequencies(ids: np.ndarray) -> np.ndarray:
    """How often each id occurs, scaled to sum to 2 ** TABLE, with at least 1 for each that occurs."""
    counts = np.bincount(ids)
    scaled = np.where(counts > 0, np.maximum(1, counts * (1 << TABLE) // max(len(ids), 1)), 0)
    while (over := int(scaled.sum()) - (1 << TABLE)) > 0:  # rare ids were raised to 1: take it from the frequent ones
        scaled -= np.minimum(np.maximum(scaled - 1, 0), -(-scaled * over // scaled.sum()))
    scaled[counts.argmax()] -= over
    return scaled


def _rest(table: np.ndarray) -> np.ndarray:
    """The start of each id's part of the table."""
    return (np.cumsum(table) - table).astype(np.uint64)


def encode(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that :func:`decode` turns back into the ids (from 0 on, below 2 ** TABLE in number)."""
    n = len(ids)
    size = int(min(BLOCK_IDS, max(LEAST_BLOCK, -(-n // BLOCKS))))
    blocks = -(-n // size)
    sizes = np.array([n, size], np.int64)
    if not n:
        return {"sizes": sizes, "table": np.zeros(0, np.uint32), "words": np.zeros(0, np.uint32), "lengths": np.zeros(0, np.uint32), "checks": np.zeros(0, np.uint32)}
    padded = np.full((blocks, size), ids[-1], "<u4")
    padded.reshape(-1)[:n] = ids
    checks = [zlib.crc32(row) for row in padded]
    table = _frequencies(padded.reshape(-1))
    steps = np.ascontiguousarray(padded.T, np.int64)
    starts, parts = _rest(table), table.astype(np.uint64)
    mixer = _Mixer(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max)
    words, filled, rows = np.zeros((size + 3, blocks), np.uint32), np.zeros(blocks, np.int64), np.arange(blocks)
    for now in steps:
        two, one, a, b, c = mixer.guess()
        by_two, right_one = two == now, one == now
        by_any = by_two | right_one
        width //= c
        start = np.where(by_any, a, b) * ~by_two
        low += width * start
        width *= np.where(by_two, a, np.where(by_any, b, c) - start)
        rest = np.flatnonzero(~by_any)
        part = width[rest] >> np.uint64(TABLE)
        low[rest] += part * starts[now[rest]]
        width[rest] = part * parts[now[rest]]
        short = np.flatnonzero(width <= _LOW)
        at, wide = low[short], width[short]
        words[filled[short], short] = at >> _WORD
        filled[short] += 1
        # A range that reaches into the next upper word is cut there.
        low[short], width[short] = at << _WORD, np.minimum(wide, (at | _LOW) - at + np.uint64(1)) << _WORD
        mixer.learn(now, by_two, by_any, right_one)
    words[filled, rows], words[filled + 1, rows] = low >> _WORD, low & _LOW
    lengths = filled + 2
    return {"sizes": sizes, "table": table.astype(np.uint32), "words": words.T[np.arange(size + 3) < lengths[:, None]],
            "lengths": lengths.astype(np.uint32), "checks": np.array(checks, np.uint32)}


def decode(held: dict[str, np.ndarray]) -> np.ndarray:
    """The ids that :func:`encode` was given; an error names the first block that does not match its checksum."""
    n, size = held["sizes"].tolist()
    blocks = len(held["lengths"])
    if not n:
        return np.zeros(0, np.uint32)
    lengths = held["lengths"].astype(np.int64)
    words = np.append(held["words"], np.uint32(0)).astype(np.uint64)
    place = np.cumsum(lengths) - lengths
    last = len(words) - 1
    table = held["table"].astype(np.int64)
    starts, parts, owner = _rest(table), table.astype(np.uint64), np.repeat(np.arange(len(table)), table)
    mixer = _Mixer(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max)
    ahead = words[place] << _WORD | words[place + 1]  # how far the coded number lies above low
    place += 2
    steps = np.empty((size, blocks), np.int64)
    for t in range(size):
        two, one, a, b, c = mixer.guess()
        width //= c
        found = ahead // width
        by_two, by_any = found < a, found < b
        start = np.where(by_any, a, b) * ~by_two
        skipped = width * start
        low += skipped
        ahead -= skipped
        width *= np.where(by_two, a, np.where(by_any, b, c) - start)
        now = np.where(by_two, two, one).astype(np.int64)
        rest = np.flatnonzero(~by_any)
        part = width[rest] >> np.uint64(TABLE)
        ids = owner[np.minimum(ahead[rest] // part, (1 << TABLE) - 1).astype(np.int64)]
        now[rest] = ids
        skipped = part * starts[ids]
        low[rest] += skipped
        ahead[rest] -= skipped
        width[rest] = part * parts[ids]
        short = np.flatnonzero(width <= _LOW)
        at, wide = low[short], width[short]
        ahead[short] = ahead[short] << _WORD | words[np.minimum(place[short], last)]
        place[short] += 1
        low[short], width[short] = at << _WORD, np.minimum(wide, (at | _LOW) - at + np.uint64(1)) << _WORD
        mixer.learn(now, by_two, by_any, one == now)
        steps[t] = now
    rows = np.ascontiguousarray(steps.T).astype("<u4")
    for i, (row, check) in enumerate(zip(rows, held["checks"].tolist())):
        if zlib.crc32(row) != check:
            raise ValueError(f"block {i} does not match its checksum")
    return rows.reshape(-1)[:n]
