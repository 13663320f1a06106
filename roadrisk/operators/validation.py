"""Data-quality and model-validation reports.

Each report is one aggregation pass over its input followed by a reshaping
of the (small) aggregate row into long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.columns import edges_below
from roadrisk.functions.percentiles import exact_percentiles_of
from roadrisk.operators.cleaning import POINT_COLUMNS
from roadrisk.sources.tables import strip_id


def _out_of_bounds(name: str) -> Column | None:
    c = F.col(name)
    rules = {
        "speed": (c < 0) | (c > 200),
        "speed_limit": c <= 0,
        "accel": (c < -20) | (c > 20),
        "lat": (c < -90) | (c > 90),
        "lon": (c < -180) | (c > 180),
        "hour": (c < 0) | (c > 23),
        "is_brake": ~c.isin(0, 1),
        "rain": ~c.isin(0, 1),
        "distance_km": c < 0,
    }
    return rules.get(name)


def quality_gates(raw: DataFrame, warn_share: float = 0.3) -> DataFrame:
    """Null share, out-of-bounds count and key cardinality per point column."""
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.countDistinct(strip_id("user_id")).alias("_drivers"),
            F.countDistinct(strip_id("trip_id")).alias("_trips")]
    for c in POINT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        rule = _out_of_bounds(c)
        aggs.append((F.count_if(rule) if rule is not None else F.lit(0)).alias(f"_o_{c}"))
    row = raw.agg(*aggs)
    long = row.select(
        "_rows", "_drivers", "_trips",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(f"_n_{c}").alias("nulls"),
                                     F.col(f"_o_{c}").alias("out_of_bounds"))
                            for c in POINT_COLUMNS])).alias("_c"))
    share = F.try_divide(F.col("_c.nulls").cast("double"), F.col("_rows").cast("double"))
    return long.select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("rows"),
        F.col("_c.nulls").cast("long").alias("nulls"),
        share.alias("null_share"),
        F.coalesce(share > F.lit(warn_share), F.lit(False)).alias("warn"),
        F.col("_c.out_of_bounds").cast("long").alias("out_of_bounds"),
        F.col("_drivers").cast("long").alias("distinct_drivers"),
        F.col("_trips").cast("long").alias("distinct_trips"))


def split_hygiene(labelled: DataFrame) -> DataFrame:
    """Rows, drivers, positives and overlap per split of a labelled driver table."""
    per_split = labelled.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("user_id").cast("long").alias("drivers"),
        F.count_if(F.col("label") == 1).cast("long").alias("positives"))
    overlap = (labelled.groupBy("user_id").agg(F.countDistinct("split").alias("_k"))
               .agg(F.count_if(F.col("_k") > 1).cast("long").alias("overlap_drivers")))
    spark = labelled.sparkSession
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return (F.broadcast(splits).join(per_split, "split", "left")
            .crossJoin(F.broadcast(overlap))
            .select("split",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("drivers", F.lit(0)).cast("long").alias("drivers"),
                    F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                    F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double"))
                    .alias("positive_share"),
                    ((F.coalesce("positives", F.lit(0)) == 0)
                     | (F.col("positives") == F.col("rows"))).alias("single_class"),
                    "overlap_drivers"))


def feature_psi(values: DataFrame, features: Sequence[str], epsilon: float = 1e-4) -> DataFrame:
    """Population stability index per feature between train and test rows.

    Bins come from the train deciles (distinct interior cut points); a
    value's bin is 1 + the number of cut points strictly below it.
    """
    probs = [i / 10 for i in range(1, 10)]
    values = values.checkpoint()
    deciles = exact_percentiles_of(values.filter(F.col("split") == "train"), features, probs)
    edges = {f: F.array(*(F.lit(x).cast("double") for x in dict.fromkeys(deciles[f]))) for f in features}
    long = values.select("split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), (F.lit(1) + edges_below(F.col(f), edges[f])).alias("bin"), F.size(edges[f]).alias("n_edges"))
        for f in features])).alias("_f"))
    counts = long.groupBy(F.col("_f.feature").alias("feature"), F.col("_f.bin").alias("bin"),
                          F.col("_f.n_edges").alias("n_edges")).agg(
        F.count_if(F.col("split") == "train").alias("_tr"),
        F.count_if(F.col("split") == "test").alias("_te"))
    totals = values.agg(F.count_if(F.col("split") == "train").alias("_ntr"),
                        F.count_if(F.col("split") == "test").alias("_nte"))
    # Every bin 1..n_edges+1 takes part, empty ones with the floor share.
    all_bins = (counts.select("feature", "n_edges").distinct()
                .select("feature", "n_edges",
                        F.explode(F.sequence(F.lit(1), F.col("n_edges") + 1)).alias("bin")))
    j = (all_bins.join(counts.drop("n_edges"), ["feature", "bin"], "left")
         .crossJoin(F.broadcast(totals)))
    e = F.try_divide(F.coalesce("_tr", F.lit(0)).cast("double"), F.col("_ntr").cast("double"))
    a = F.try_divide(F.coalesce("_te", F.lit(0)).cast("double"), F.col("_nte").cast("double"))
    e = F.when(F.coalesce(e, F.lit(0.0)) == 0, F.lit(epsilon)).otherwise(e)
    a = F.when(F.coalesce(a, F.lit(0.0)) == 0, F.lit(epsilon)).otherwise(a)
    return (j.select("feature", "n_edges", ((a - e) * F.log(a / e)).alias("_term"))
            .groupBy("feature").agg(
                (F.first("n_edges") + 1).cast("int").alias("bins"),
                F.sum("_term").alias("psi")))
