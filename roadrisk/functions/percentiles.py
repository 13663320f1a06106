"""Exact percentiles of many columns at once, without holding their values.

Doubles have an order-keeping 64-bit pattern. The first pass counts values by
their first bits; each further pass looks only at the ranges that hold a wanted
rank and counts by the next bits, until few values are left there. So a column
with billions of distinct values costs a few passes and small tables of counts. The
more ranges are looked at, the fewer bits a pass tells apart, so the counts of many
columns stay few as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that a pass tells apart at most, and how many values may be left for the last pass to tell apart in full.
STEP_BITS, FEW = 12, 50_000
#: Counts that a pass may bring into the session, for all columns together.
MOST_COUNTS = 1 << 20
_SIGN = np.uint64(1 << 63)


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the doubles; NaN comes last, and both zeros are one value."""
    values = np.where(np.isnan(values), np.nan, values) + 0.0
    bits = values.view(np.uint64)
    return np.where(bits & _SIGN, ~bits, bits | _SIGN)


def from_ordered_bits(bits: np.ndarray) -> np.ndarray:
    return np.where(bits & _SIGN, bits ^ _SIGN, ~bits).view(np.float64)


def _added_up(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, ascending, and the sum of its times."""
    found, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
    return found, np.bincount(place, np.concatenate([np.zeros(0, np.int64), *times]), len(found)).astype(np.int64)


def _counts(df: DataFrame, ranges: list[np.ndarray], known: int, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each column, the patterns of ``known + width`` bits that values begin with, ascending, and how many do.

    Only values within ranges count, which are given by their first ``known`` bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)) for _ in ranges]
        for batch in batches:
            for i, (column, wanted) in enumerate(zip(batch.columns, ranges, strict=True)):
                bits = ordered_bits(column.drop_null().to_numpy(zero_copy_only=False))
                if known:
                    bits = bits[np.isin(bits >> np.uint64(64 - known), wanted)]
                keys, times = np.unique(bits >> np.uint64(64 - known - width), return_counts=True)
                found[i] = _added_up([found[i][0], keys], [found[i][1], times])
        for i, (keys, times) in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i)), pa.array(keys.view(np.int64)), pa.array(times)], ["place", "key", "times"])

    table = df.mapInArrow(run, "place long, key long, times long").groupBy("place", "key").agg(F.sum("times").alias("times")).toArrow()
    place, key, times = (table[c].to_numpy() for c in ("place", "key", "times"))
    return [_added_up([key[place == i].view(np.uint64)], [times[place == i]]) for i in range(len(ranges))]


def _width(ranges: int) -> int:
    """The bits that a pass can tell apart in so many ranges without too many counts."""
    return max(1, min(STEP_BITS, (MOST_COUNTS // max(ranges, 1)).bit_length() - 1))


def exact_percentiles_of(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Percentiles of each numeric column with linear interpolation, nulls left out; None for columns without values."""
    values = df.select(*(F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)))
    # Wanted ranks of each column: the range that holds each, and how many values come before it.
    places: list[dict[int, tuple[int, int]]] = []
    sizes: list[int] = []
    known, width = 0, _width(len(columns))
    while known < 64:
        counts = _counts(values, [np.array(sorted({k for k, _ in own.values()}), np.uint64) for own in places] or [np.zeros(0, np.uint64)] * len(columns),
                         known, width)
        if not known:
            sizes = [int(times.sum()) for _, times in counts]
            places = [{r: (0, 0) for p in probs for r in {math.floor((n - 1) * p), math.ceil((n - 1) * p)}} if n else {} for n in sizes]
        left = 0
        for (keys, times), at in zip(counts, places, strict=True):
            above = np.cumsum(times)
            for rank, (key, before) in at.items():
                start = int(np.searchsorted(keys, np.uint64(key << width)))
                passed = int(above[start - 1]) if start else 0
                found = int(np.searchsorted(above, passed + rank - before, "right"))
                at[rank] = int(keys[found]), before + (int(above[found - 1]) if found else 0) - passed
            left += int(times[np.searchsorted(keys, np.array(sorted({k for k, _ in at.values()}), np.uint64))].sum())
        known += width
        width = 64 - known if left <= FEW else min(_width(sum(len({k for k, _ in at.values()}) for at in places)), 64 - known)

    out: dict[str, list[float | None]] = {}
    for name, n, at in zip(columns, sizes, places, strict=True):
        value = {rank: float(from_ordered_bits(np.array([key], np.uint64))[0]) for rank, (key, _) in at.items()}
        out[name] = []
        for p in probs:
            if not n:
                out[name].append(None)
                continue
            place = (n - 1) * p
            low, high = math.floor(place), math.ceil(place)
            exact = low == high or value[low] == value[high]
            out[name].append(value[low] if exact else (high - place) * value[low] + (place - low) * value[high])
    return out
