"""Vectorised word scanning over Arrow string columns.

Words are runs of "word bytes" of the UTF-8 text, so a rule on ASCII characters
is exact for any text: the bytes of multi-byte characters are all 0x80 or more.
ASCII capitals count as their small letters. Each word gets a 64-bit hash of
its bytes; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18


def not_space(data: np.ndarray) -> np.ndarray:
    """Everything but ASCII white space belongs to a word."""
    return (data != 0x20) & ((data - np.uint8(0x09)) > 0x04)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """ASCII letters and digits and everything outside ASCII belong to a word."""
    return (((data | np.uint8(0x20)) - np.uint8(0x61)) < 26) | ((data - np.uint8(0x30)) < 10) | (data >= 0x80)


_RATIO = 0x9E3779B97F4A7C15 | 1
_RATIO_INVERSE = pow(_RATIO, -1, 1 << 64)


def _byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, the same for a capital and its small letter."""
    capital = (data - np.uint8(0x41)) < 26
    value = ((data | (capital.view(np.uint8) << np.uint8(5))).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class Words(NamedTuple):
    """Words of some consecutive texts; the words of text i are first[i]:first[i + 1]."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash's ratio and of its inverse, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            steps = np.full(size, _RATIO, np.uint64), np.full(size, _RATIO_INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.multiply.accumulate(s) for s in steps)
        return cls.up, cls.down


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about ``size`` bytes, so that work arrays stay small."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield slice(at, to)
        at = to


def scan_words(column: pa.Array, belongs: Callable[[np.ndarray], np.ndarray] = not_space) -> Iterator[Words]:
    """All words of all texts, a run of texts at a time."""
    data, offsets = text_bytes(column)
    for rows in chunks(offsets):
        own = offsets[rows.start: rows.stop + 1]
        part = data[own[0]: own[-1]]
        own = own - own[0]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = belongs(part)
        at = np.flatnonzero(inside[1:] != inside[:-1])
        # Where two texts touch inside a word, one word ends and the next begins.
        touch = np.unique(own[1:-1])
        touch = touch[inside[touch] & inside[touch + 1]]
        if len(touch):
            at = np.sort(np.concatenate([at, touch, touch]), kind="stable")
        start, end = at[0::2], at[1::2]
        up, down = _Powers.to(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values(part) * up[: len(part)], out=total[1:])
        yield Words(rows, part, own, start, end, mix((total[end] - total[start]) * down[start]),
                    np.searchsorted(start, own))


_PLACE = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sequence_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k: k + n] * _PLACE[k % 64] if k < 64 else mix(hashes[k: k + n] + np.uint64(k))
    return mix(total)
