"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_results(frame: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``row.*`` followed by results; a result replaces an input column of its name, in any case."""
    own = {x.lower() for x in results}
    rest = [F.col("row").getField(x.name).alias(x.name) for x in frame.schema["row"].dataType if x.name.lower() not in own]
    return frame.select(*rest, *(value.alias(name) for name, value in results.items()))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal first column, which come one after another, as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(0))
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if held and held[0].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
