"""Distributed ranks and running sums equal a single-machine brute force."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from roadrisk.functions.ranking import average_rank, numeric_bucket, quantile_edges, with_global_order


def _values(n=400, seed=7):
    rnd = random.Random(seed)
    # Many ties, one value shared by a third of the rows, and negative values.
    vals = [0.0] * (n // 3) + [round(rnd.uniform(-5, 5), 1) for _ in range(n - n // 3)]
    return [(f"d{i:04d}", v) for i, v in enumerate(vals)]


def test_average_rank_matches_pandas(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "driver_id string, v double")
    got = average_rank(df, "v", "r", n_buckets=8).toPandas().sort_values("driver_id")
    pdf = pd.DataFrame(rows, columns=["driver_id", "v"])
    pdf["r"] = pdf["v"].rank(method="average")
    exp = pdf.sort_values("driver_id")
    assert list(got["r"]) == list(exp["r"])


def test_global_order_and_running_sum_descending(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "driver_id string, v double").withColumn("w", F.lit(1.5))
    edges = quantile_edges(df, "v", 8)
    out = with_global_order(df, numeric_bucket("v", edges), [F.col("v").desc(), F.col("driver_id")],
                            descending_buckets=True, running={"cum": F.col("w")}).toPandas()
    pdf = pd.DataFrame(rows, columns=["driver_id", "v"]).sort_values(["v", "driver_id"],
                                                                      ascending=[False, True])
    pdf["position"] = range(1, len(pdf) + 1)
    merged = out.merge(pdf, on="driver_id", suffixes=("", "_exp"))
    assert (merged["position"] == merged["position_exp"]).all()
    assert (merged["cum"] == 1.5 * merged["position"]).all()
