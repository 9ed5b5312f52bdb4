"""A minimal perfect hash: each of n known keys to its own slot in 0..n-1.

Keys are hashed into a bit array; those that are alone at their bit stay there, the others
go on to the next, smaller array. A key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from evenkeel.llm.hashing import BASE, scramble

ROOM = 1.5


def _hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return scramble(keys + np.uint64(BASE * (level + 1) & (1 << 64) - 1))


class PerfectHash:
    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.begins = np.cumsum(sizes) - sizes
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct unsigned 64-bit keys."""
        bits, level = [np.zeros(0, bool)], 0
        while len(keys):
            size = int(len(keys) * ROOM) + 1
            at = (_hashes(keys, level) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            keys = keys[~alone[at]]
            level += 1
        whole = np.concatenate(bits)
        whole = np.append(whole, np.zeros(-len(whole) % 64, bool))
        return cls(np.packbits(whole, bitorder="little").view(np.uint64), np.array([len(b) for b in bits[1:]], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; an unknown key gets any slot or -1."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (begin, size) in enumerate(zip(self.begins, self.sizes, strict=True)):
            at = (_hashes(keys[left], level) % np.uint64(size)).astype(np.int64) + begin
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[at >> 6] + lower)[found]
            left = left[~found]
        return out
