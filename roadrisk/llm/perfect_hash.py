"""A minimal perfect hash: n distinct 64-bit keys, fewer than 2**31, get the numbers 0 to n - 1."""

from __future__ import annotations

import numpy as np

from roadrisk.llm.textscan import mix


class PerfectHash:
    """Keys that meet no other in a table of twice their number get the next numbers; the others go on to the next table.

    Any key gets a number or -1. ``find`` tells keys of the set from others.
    """

    def __init__(self, keys: np.ndarray):
        left = np.unique(keys.astype(np.uint64))
        self._tables: list[np.ndarray] = []
        self.keys = np.zeros(len(left), np.uint64)
        first = 0
        while len(left):
            at = self._places(left, len(self._tables), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self._tables.append(np.where(alone, first + np.cumsum(alone) - 1, -1).astype(np.int32))
            settled = alone[at]
            self.keys[self._tables[-1][at[settled]]] = left[settled]
            first, left = first + int(settled.sum()), left[~settled]

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for keys outside the set."""
        keys = keys.astype(np.uint64)
        found, waiting = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self._tables):
            if not len(waiting):
                break
            found[waiting] = table[self._places(keys[waiting], level, len(table))]
            waiting = waiting[found[waiting] < 0]
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found
