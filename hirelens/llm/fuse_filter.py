"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

Each key owns one slot in each of three neighbouring segments, and the three
slots' fingerprints combine to that of the key. A key that was stored is always
found; any other is taken for one in about 1 of 256 cases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble keys so that every bit depends on all bits and on the seed."""
    mixed = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (2**64 - 1))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(33))


def _slots(mixed: np.ndarray, segments: int, bits: int) -> np.ndarray:
    """The three slots of each key: rows of positions in consecutive segments."""
    first = ((mixed >> np.uint64(40)) * np.uint64(segments)) >> np.uint64(24)
    inside = np.uint64((1 << bits) - 1)
    return np.stack(
        [
            ((first + np.uint64(i)) << np.uint64(bits))
            + (_mix(mixed, i + 1) >> np.uint64(20) & inside)
            for i in range(3)
        ]
    ).astype(np.int64)


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segments: int
    bits: int
    marks: bytes

    @staticmethod
    def build(keys: np.ndarray) -> FuseFilter:
        """A filter of distinct keys; seeds are tried until every key gets a slot of its own."""
        size = max(2, len(keys))
        bits = min(18, max(2, int(math.log(size) / math.log(3.33) + 2.25)))
        room = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        segments = max(1, math.ceil(room / (1 << bits)) - 1)
        seed = 0
        while (marks := _fill(keys, seed, segments, bits)) is None:
            seed += 1
            segments += seed % 8 == 0
        return FuseFilter(seed, segments, bits, marks.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every stored key, false for almost every other."""
        mixed = _mix(keys, self.seed)
        marks = np.frombuffer(self.marks, np.uint8)
        slots = _slots(mixed, self.segments, self.bits)
        return np.bitwise_xor.reduce(marks[slots], axis=0) == mixed.astype(np.uint8)


def _fill(keys: np.ndarray, seed: int, segments: int, bits: int) -> np.ndarray | None:
    """Fingerprints by slot, or None if some keys block each other under this seed.

    Keys that are alone in some slot are taken away, round by round; set in the
    opposite order, each key finds its lone slot free to complete its mark.
    """
    mixed = _mix(keys, seed)
    slots = _slots(mixed, segments, bits)
    total = (segments + 2) << bits
    users = np.bincount(slots.ravel(), minlength=total)
    #: Sum of the keys that use each slot: of a slot with one user, that user.
    sums = np.zeros(total, np.int64)
    np.add.at(sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
    rounds, left, lone = [], len(keys), np.flatnonzero(users == 1)
    while len(lone):
        key, first = np.unique(sums[lone], return_index=True)
        rounds.append((key, lone[first]))
        left -= len(key)
        touched = slots[:, key].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(sums, touched, np.tile(key, 3))
        lone = np.unique(touched)
        lone = lone[users[lone] == 1]
    if left:
        return None
    marks = np.zeros(total, np.uint8)
    for key, slot in reversed(rounds):
        others = np.bitwise_xor.reduce(marks[slots[:, key]], axis=0) ^ marks[slot]
        marks[slot] = others ^ mixed[key].astype(np.uint8)
    return marks
