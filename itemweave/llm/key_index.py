"""Minimal perfect hash index: from document keys to their records, in constant time and a few bytes a key.

Keys are hashed into a bit array somewhat larger than their number. Those that get a
place alone keep it, and the others go on to a smaller array, until none are left. A
key's slot is the number of taken places before its own, so slots have no gaps. Each
slot stores a fingerprint of its key, by which unknown keys are told apart (one in four
billion passes by mistake).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SPREAD = 1.5  # places for each key that still needs one


def _mix(values: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integers, different for each level."""
    with np.errstate(over="ignore"):
        x = values.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex(NamedTuple):
    """Arrays of the index. ``first`` and ``count`` give the records of a key, which lie together."""

    sizes: np.ndarray  # places on each level
    taken: np.ndarray  # the places of all levels, as packed bits
    before: np.ndarray  # taken places before each byte of ``taken``
    prints: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are surely not in the index."""
        slot = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + (_mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            byte, bit = place >> 3, place & 7
            here = (self.taken[byte] >> (7 - bit)) & 1 == 1
            earlier = np.bitwise_count(self.taken[byte] >> (8 - bit).astype(np.uint8))
            slot[left[here]] = self.before[byte[here]] + earlier[here]
            left, start = left[~here], start + size
        return slot

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key; 0 records for unknown keys."""
        slot = self.slots(keys)
        known = slot >= 0
        known[known] = self.prints[slot[known]] == _fingerprint(keys[known])
        place = np.where(known, slot, 0)
        if not len(self.first):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        return np.where(known, self.first[place], 0), np.where(known, self.count[place], 0)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, -1) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray) -> KeyIndex:
    """Index records by their integer keys; records of one key must follow each other."""
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    sizes, levels, left = [], [], distinct
    while len(left):
        size = int(_SPREAD * len(left)) + 8
        place = (_mix(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[place]]
    taken = np.packbits(np.concatenate([*levels, np.zeros(0, bool)]))
    ones = np.bitwise_count(taken).astype(np.int64)
    empty = np.zeros(len(distinct), np.int64)
    index = KeyIndex(np.array(sizes, np.int64), taken, np.cumsum(ones) - ones, empty.astype(np.uint32), empty, empty)
    slot = index.slots(distinct)
    order = np.argsort(slot)
    return index._replace(prints=_fingerprint(distinct)[order], first=first[order].astype(np.int64), count=count[order].astype(np.int64))
