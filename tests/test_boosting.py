"""Percentiles against numpy, and boosted trees against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadrisk.functions import percentiles


@pytest.mark.parametrize("few", [0, 50_000])
def test_percentiles_equal_linear_interpolation(spark, monkeypatch, few):
    monkeypatch.setattr(percentiles, "FEW", few)
    rng = np.random.default_rng(4)
    columns = {"a": rng.normal(size=999), "b": np.round(rng.normal(size=999), 1), "c": np.full(999, -0.0), "d": rng.choice([1e300, -1e-300, 5.0], 999)}
    rows = [tuple(float(columns[c][i]) for c in columns) + (None, 7.0 if i == 5 else None) for i in range(999)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double").repartition(3)
    probs = [0.0, 0.013, 0.25, 0.5, 0.9, 1.0]
    found = percentiles.exact_percentiles_of(df, df.columns, probs)
    for c, values in columns.items():
        assert np.allclose(found[c], np.quantile(values, probs), rtol=1e-12, atol=0)
    assert found["e"] == [None] * 6 and found["f"] == [7.0] * 6


def test_percentiles_of_many_columns_bring_few_counts_into_the_session(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "FEW", 1000)
    monkeypatch.setattr(percentiles, "MOST_COUNTS", 16_000, raising=False)
    brought, count = [], percentiles._counts

    def counted(*args):
        found = count(*args)
        brought.append(sum(len(own[0]) if isinstance(own, tuple) else len(own) for own in found))
        return found

    monkeypatch.setattr(percentiles, "_counts", counted)
    x = np.random.default_rng(5).normal(size=(20_000, 6))
    df = spark.createDataFrame(x.tolist(), [f"c{i}" for i in range(6)])
    probs = [k / 40 for k in range(1, 40)]
    found = percentiles.exact_percentiles_of(df, df.columns, probs)
    assert max(brought) <= 16_000
    for i, c in enumerate(df.columns):
        assert np.allclose(found[c], np.quantile(x[:, i], probs), rtol=1e-12, atol=0)


def _rows(spark, n: int, seed: int):
    rng = random.Random(seed)
    x = [[rng.choice(range(12)) + rng.random() / 1000 * (f == 0) for f in range(4)] for _ in range(n)]
    y = [float(a[0] + a[1] * a[2] / 6 + rng.random() * 6 > 14) for a in x]
    df = spark.createDataFrame(list(zip(range(n), x, y, strict=True)), "key long, x array<double>, label double")
    return df.withColumn("features", array_to_vector("x")), x, y
