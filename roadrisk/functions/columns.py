"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^n) / 10^n``."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: float | Column | None, hi: float | Column | None) -> Column:
    """Clip to [lo, hi]; a null input stays null (``least``/``greatest`` skip nulls)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else F.lit(float(hi)))
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (null conditions give 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0.0))


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den``; a zero or null divisor gives ``default``."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(default))


def right_closed_band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band ``(edges[i], edges[i+1]]`` holding the value, else null."""
    c = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


# Risk category of a probability: right-closed edges -1, 0.2, 0.5, 0.8, 1.1.
PROBABILITY_BAND_EDGES = (-1.0, 0.2, 0.5, 0.8, 1.1)
PROBABILITY_BAND_LABELS = ("Low", "Medium", "High", "Very High")

# Category and pricing tier of a 0-100 score: right-closed edges -0.1, 20, 40, 60, 80, 100.
SCORE_BAND_EDGES = (-0.1, 20.0, 40.0, 60.0, 80.0, 100.0)
SCORE_CATEGORIES = ("Very Low", "Low", "Medium", "High", "Very High")
SCORE_TIERS = ("Tier 1 - Preferred Plus", "Tier 2 - Preferred", "Tier 3 - Standard",
               "Tier 4 - Standard Plus", "Tier 5 - High Risk")


def probability_category(p: Column | str) -> Column:
    return right_closed_band(p, PROBABILITY_BAND_EDGES, PROBABILITY_BAND_LABELS)


def score_category(score: Column | str) -> Column:
    return right_closed_band(score, SCORE_BAND_EDGES, SCORE_CATEGORIES)


def score_tier(score: Column | str) -> Column:
    return right_closed_band(score, SCORE_BAND_EDGES, SCORE_TIERS)


def edges_below(c: Column | str, edges: Column) -> Column:
    """Number of array ``edges`` strictly below the value (1-based bin - 1)."""
    c = col(c)
    return F.size(F.filter(edges, lambda e: e < c))



def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone (no offset means UTC)."""
    ts = datetime.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    micros = int(ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def utc_stamp(text: str, pattern: str = "%Y%m%d%H%M%S") -> str:
    """The UTC wall-clock digits of a timestamp text (no offset means UTC)."""
    ts = datetime.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(datetime.timezone.utc)
    return ts.strftime(pattern)
