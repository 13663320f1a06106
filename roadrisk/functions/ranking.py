"""Global order, ranks and running sums without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
These helpers split the order into range buckets whose boundaries depend only
on the sort value (so ties share a bucket), compute per-bucket totals, turn
them into offsets over the bucket list (a table bounded by the bucket count,
so it is broadcast safely), and run the window inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKETS = 64


def quantile_edges(df: DataFrame, column: str, n_buckets: int = DEFAULT_BUCKETS,
                   accuracy: int = 10_000) -> list[float]:
    """Approximate quantile cut points of ``column``; at most ``n_buckets - 1`` values."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(column, probs, accuracy).alias("e")).first()
    edges = row["e"] if row is not None and row["e"] is not None else []
    return sorted({float(e) for e in edges if e is not None})


def numeric_bucket(column: str | Column, edges: Sequence[float]) -> Column:
    """Bucket id = number of edges strictly below the value (monotone in the value)."""
    if not edges:
        return F.lit(0)
    c = F.col(column) if isinstance(column, str) else column
    # A sum of comparisons rather than a lambda over an array: the bucket is a
    # grouping key, and plain expressions keep it resolvable after aggregation.
    below = [F.when(c > F.lit(float(e)), F.lit(1)).otherwise(F.lit(0)) for e in edges]
    return sum(below[1:], below[0])


def hex_bucket(hex_col: str | Column, digits: int = 2) -> Column:
    """Bucket id from the leading hex digits of a hash string (uniform, monotone)."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("int")


def with_global_order(df: DataFrame, bucket: Column, order: Sequence[Column], *,
                      descending_buckets: bool = False, position: str | None = "position",
                      running: dict[str, Column] | None = None) -> DataFrame:
    """Add a global 1-based ``position`` and inclusive running sums.

    ``bucket`` must be monotone in ``order`` (non-decreasing, or non-increasing
    with ``descending_buckets``), and ``order`` must be a total order within a
    bucket for ``position`` to be deterministic.
    """
    running = running or {}
    b = df.withColumn("_bucket", bucket)
    for name, c in running.items():
        b = b.withColumn(f"_v_{name}", c)
    totals = b.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in running])
    bucket_order = F.col("_bucket").desc() if descending_buckets else F.col("_bucket")
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}")
          for n in running])
    # offsets has one row per bucket: its size is bounded by the bucket count.
    b = b.join(F.broadcast(offsets), "_bucket")
    w = Window.partitionBy("_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    if position:
        cols[position] = (F.row_number().over(w) + F.col("_off_cnt")).cast("long")
    for n in running:
        cols[n] = F.sum(f"_v_{n}").over(upto) + F.col(f"_off_{n}")
    out = b.withColumns(cols)
    drop = ["_bucket", "_off_cnt"] + [f"_v_{n}" for n in running] + [f"_off_{n}" for n in running]
    return out.drop(*drop)


def exact_percentiles(df: DataFrame, column: str, probs: Sequence[float], out: str = "edges") -> DataFrame:
    """One row: the percentiles of ``column`` with linear interpolation, nulls ignored, as an array.

    Values are counted first, and running counts over range buckets tell which values
    hold the wanted ranks, so no task ever keeps all distinct values. ``df`` is read
    several times; pass a written table.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = with_global_order(counts, numeric_bucket("_value", quantile_edges(counts, "_value")), [F.col("_value")],
                               position=None, running={"_upto": F.col("_n")})
    total = counts.agg(F.sum("_n").alias("_total"))
    place = lambda p: F.lit(float(p)) * (F.col("_total") - 1)
    value_at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_value")))
    found = ranked.crossJoin(F.broadcast(total)).agg(
        F.max("_total").alias("_total"),
        *[value_at(f(place(p))).alias(f"_{name}{i}") for i, p in enumerate(probs) for name, f in (("lo", F.floor), ("hi", F.ceil))])
    between = lambda i, p: F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(
        (F.ceil(place(p)) - place(p)) * F.col(f"_lo{i}") + (place(p) - F.floor(place(p))) * F.col(f"_hi{i}"))
    return found.select(F.array(*[between(i, p) for i, p in enumerate(probs)]).alias(out))


def average_rank(df: DataFrame, value_col: str, out_col: str,
                 n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the 1-based ascending rank of ``value_col``; ties share their mean rank.

    Ties are first collapsed to one row per distinct value, so a value shared
    by a third of all rows costs one row in the ordered pass; the join back is
    a plain equi-join that adaptive execution splits if one value is hot.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_ties"))
    edges = quantile_edges(counts, value_col, n_buckets)
    ranked = with_global_order(counts, numeric_bucket(value_col, edges), [F.col(value_col)],
                               position=None, running={"_cum": F.col("_ties")})
    ranked = ranked.select(
        value_col,
        (F.col("_cum") - F.col("_ties") + (F.col("_ties") + F.lit(1.0)) / F.lit(2.0))
        .alias(out_col))
    return df.join(ranked, value_col, "left")
