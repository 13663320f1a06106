"""Connected components of a large graph by alternating star contractions.

Each round links every node's neighbours to the smallest of them, first among
larger neighbours, then among smaller ones. A round is a partial aggregate and
a join, so a node with very many links is no burden for one task, and the
number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import ensure_checkpoint_dir


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one partition's links by one link from each node to its group's smallest node."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
    pairs = [(x, top) for x in above if (top := root(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["hi", "lo"])


def _linked_to_smallest(links: DataFrame) -> DataFrame:
    """links: (node, other). Each ``other`` linked to the smallest node around its ``node``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    links: two columns of node ids (long, not null); repeated and self links
    are allowed. Returns (node, component), where component is the smallest
    node id that links lead to. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = (links.where(F.col(a) != F.col(b)).select(F.col(a).cast("long").alias("hi"), F.col(b).cast("long").alias("lo"))
             .mapInArrow(_forest, "hi long, lo long").distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        before = state
        both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            stars.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        large = (_linked_to_smallest(both).where("other > node and other != least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _linked_to_smallest(large)
        stars = (small.select(F.col("other").alias("hi"), F.col("least").alias("lo")).where("hi != lo")
                 .unionByName(small.select(F.col("node").alias("hi"), F.col("least").alias("lo")))
                 .distinct().checkpoint())
