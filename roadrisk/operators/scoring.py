"""Score tables: external score normalisation and merge, the behaviour
heuristic, score attachment and the category distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions.columns import (SCORE_CATEGORIES, clip, probability_category,
                                        round_even, score_category, zero_if_null)
from roadrisk.functions.ranking import average_rank
from roadrisk.sources.tables import strip_id

SCORE_COLUMNS = ["driver_id", "risk_probability", "risk_score", "risk_category", "model",
                 "scored_at"]

_CANONICAL_CATEGORY = {"low": "Low", "medium": "Medium", "high": "High",
                       "very high": "Very High"}


def normalize_scores(feed: DataFrame) -> DataFrame:
    """Canonical driver key; probability, score and category filled from one another.

    Out-of-range probabilities are kept as delivered; only the derived score
    clips them.
    """
    prob = F.coalesce(F.col("risk_probability"), F.col("risk_score") / F.lit(100.0), F.lit(0.0))
    given = F.lower(F.regexp_replace(F.col("risk_category"), r"^\s+|\s+$", ""))
    canonical = None
    for key, label in _CANONICAL_CATEGORY.items():
        canonical = (F.when(given == key, F.lit(label)) if canonical is None
                     else canonical.when(given == key, F.lit(label)))
    out = feed.select(
        strip_id("driver_id").alias("driver_id"),
        prob.alias("risk_probability"),
        "risk_score", "risk_category", "model", "scored_at")
    return out.select(
        "driver_id", "risk_probability",
        F.coalesce(F.col("risk_score"),
                   round_even(F.lit(100.0) * clip("risk_probability", 0.0, 1.0), 2))
        .alias("risk_score"),
        F.coalesce(canonical.otherwise(F.lit(None)), probability_category("risk_probability"))
        .alias("risk_category"),
        "model", "scored_at")


def latest_scores(rows: DataFrame) -> DataFrame:
    """One row per driver: latest scored_at, then highest probability, then smallest model.

    A driver has a handful of score rows, so the window per driver is small.
    """
    w = Window.partitionBy("driver_id").orderBy(
        F.col("scored_at").desc_nulls_last(), F.col("risk_probability").desc_nulls_last(),
        F.col("model").asc_nulls_last(), F.col("risk_score").desc_nulls_last(),
        F.col("risk_category").asc_nulls_last())
    return (rows.filter(F.col("driver_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn")
            .select(*SCORE_COLUMNS))


def merge_scores(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a normalised batch into the current-score table (idempotent)."""
    rows = batch.select(*SCORE_COLUMNS)
    if current is not None:
        rows = current.select(*SCORE_COLUMNS).unionByName(rows)
    return latest_scores(rows)


class ScoreStore:
    """Current-score table on storage; each merge writes a new version folder.

    Versions are never rewritten in place, so a reader of version n is not
    disturbed by the merge that writes n + 1, and a failed merge leaves the
    previous version current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            return []
        out = []
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            done = self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(done):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a ``normalize_scores`` batch and return the new current table."""
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 0
        merged = merge_scores(self.current(), batch)
        merged.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        return self.spark.read.parquet(f"{self.path}/v={nxt}")


def heuristic_risk(stats: DataFrame) -> DataFrame:
    """Behaviour-only risk: weighted event score -> average-rank probability.

    ``stats`` carries the dashboard summary columns and events_per_100km.
    """
    raw = (F.lit(1.5) * zero_if_null("pct_excess_speed")
           + F.lit(0.5) * zero_if_null("pct_over_limit")
           + zero_if_null("hard_accel_rate") + zero_if_null("hard_brake_rate")
           + F.lit(0.3) * zero_if_null("brake_frequency")
           + F.lit(0.2) * zero_if_null("night_frac")
           + F.lit(0.2) * zero_if_null("adverse_frac")
           + zero_if_null("events_per_100km") / F.lit(50.0))
    scored = stats.select("driver_id", round_even(raw, 9).alias("raw_score"))
    ranked = average_rank(scored, "raw_score", "_avg_rank")
    n = scored.agg(F.count(F.lit(1)).alias("_n"))
    prob = (F.col("_avg_rank") - F.lit(1.0)) / F.greatest(F.lit(1.0), (F.col("_n") - 1).cast("double"))
    return (ranked.crossJoin(F.broadcast(n))
            .select("driver_id", "raw_score", prob.alias("synthetic_probability"))
            .select("driver_id", "raw_score", "synthetic_probability",
                    round_even(F.lit(100.0) * F.col("synthetic_probability"), 2).alias("risk_score"),
                    probability_category("synthetic_probability").alias("risk_category")))


def attach_scores(drivers: DataFrame, current_scores: DataFrame | None,
                  heuristic: DataFrame | None, use_scores: bool = True) -> DataFrame:
    """Each driver's current model score, or the heuristic when scores are not used."""
    d = drivers.select("driver_id")
    if use_scores:
        if current_scores is None:
            raise ValueError("use_scores needs a score table")
        s = current_scores.select("driver_id", "risk_probability", "risk_score", "risk_category")
        return d.join(s, "driver_id", "left").select(
            "driver_id", "risk_probability", F.lit(None).cast("double").alias("synthetic_probability"),
            "risk_score", "risk_category", F.lit("model").alias("score_source"))
    h = heuristic.select("driver_id", "synthetic_probability", "risk_score", "risk_category")
    return d.join(h, "driver_id", "left").select(
        "driver_id", F.lit(None).cast("double").alias("risk_probability"), "synthetic_probability",
        "risk_score", "risk_category", F.lit("heuristic").alias("score_source"))


def score_distribution(current_scores: DataFrame) -> DataFrame:
    """Drivers and share per score category; all five categories present."""
    spark = current_scores.sparkSession
    cats = spark.createDataFrame([(c, i) for i, c in enumerate(SCORE_CATEGORIES)],
                                 "risk_category string, _ord int")
    counted = (current_scores.select(score_category("risk_score").alias("risk_category"))
               .filter(F.col("risk_category").isNotNull())
               .groupBy("risk_category").agg(F.count(F.lit(1)).alias("drivers")))
    total = counted.agg(F.sum("drivers").alias("_total"))
    return (F.broadcast(cats).join(counted, "risk_category", "left")
            .crossJoin(F.broadcast(total))
            .select("risk_category", "_ord",
                    F.coalesce("drivers", F.lit(0)).cast("long").alias("drivers"),
                    F.coalesce(F.try_divide(F.lit(100.0) * F.coalesce("drivers", F.lit(0)),
                                            F.col("_total").cast("double")), F.lit(0.0))
                    .alias("pct"))
            .orderBy("_ord").drop("_ord"))
