"""Train/test split and leak-safe labels for the driver feature table.

Every statistic that a label depends on (min-max ranges, quantile
thresholds) is fitted on train rows only and then applied to all rows, so
test rows never move a fitted value. Fitted scalars are one-row aggregates
joined back by a broadcast cross join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.config import LabelConfig
from roadrisk.functions.percentiles import exact_percentiles_of
from roadrisk.functions.ranking import hex_bucket, with_global_order

log = logging.getLogger(__name__)

RATE_COLUMNS = ("speed_over_limit_rate", "excessive_speed_rate", "hard_accel_rate", "hard_brake_rate")
BEHAVIOR_MEASURES = RATE_COLUMNS + ("speed_over_limit_mean", "excessive_speed_mean")
COMPOSITE_MEASURES = RATE_COLUMNS + ("night_driving_mean", "rush_hour_mean", "bad_weather_mean",
                                     "speed_mean", "speed_max", "speed_std")


def driver_split(features: DataFrame, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Seeded split by driver: the first ceil(test_size * n) drivers by md5 order are test."""
    drivers = features.select("user_id").distinct().filter(F.col("user_id").isNotNull())
    key = F.md5(F.concat(F.lit(f"{cfg.seed}:"), F.col("user_id")))
    keyed = drivers.withColumn("_key", key)
    ordered = with_global_order(keyed, hex_bucket("_key", 2), [F.col("_key"), F.col("user_id")])
    n = drivers.agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.ceil(F.lit(cfg.test_size) * F.col("_n"))
    return (ordered.crossJoin(F.broadcast(n))
            .select("user_id", F.when(F.col("position") <= n_test, F.lit("test"))
                    .otherwise(F.lit("train")).alias("split")))


def guarded_threshold(train: DataFrame, score: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """One row: the first preferred positive share whose quantile threshold leaves
    at least ``min_positives`` rows at or above it and ``min_negatives`` below it;
    else the train median with a null share."""
    qs = [1 - s for s in cfg.shares]
    train = train.select(score).checkpoint()
    *edges, median = exact_percentiles_of(train, [score], [*qs, 0.5])[score]
    s = F.col(score)
    counted = train.select(score, F.array(*(F.lit(x).cast("double") for x in edges)).alias("_q"), F.lit(median).cast("double").alias("_med")).agg(
        *[F.count_if(s >= F.col("_q")[i]).alias(f"_pos{i}") for i in range(len(qs))],
        *[F.count_if(s < F.col("_q")[i]).alias(f"_neg{i}") for i in range(len(qs))],
        F.count_if(s >= F.col("_med")).alias("_pos_med"), F.count_if(s < F.col("_med")).alias("_neg_med"),
        F.first("_q").alias("_q"), F.first("_med").alias("_med"))
    candidates = F.array(*[F.struct(F.lit(share).alias("share"), F.col("_q")[i].alias("thr"),
                                    F.col(f"_pos{i}").alias("pos"), F.col(f"_neg{i}").alias("neg"))
                           for i, share in enumerate(cfg.shares)])
    passing = F.filter(candidates, lambda c: (c["pos"] >= cfg.min_positives)
                       & (c["neg"] >= cfg.min_negatives))
    first = F.try_element_at(passing, F.lit(1))
    return counted.select(
        F.coalesce(first["thr"], F.col("_med")).alias("threshold"),
        first["share"].alias("share"),
        F.coalesce(first["pos"], F.col("_pos_med")).cast("long").alias("positives"),
        F.coalesce(first["neg"], F.col("_neg_med")).cast("long").alias("negatives"))


def _train_minmax(rows: DataFrame, cols) -> DataFrame:
    train = rows.filter(F.col("split") == "train")
    return train.agg(*[F.min(F.coalesce(F.col(c), F.lit(0.0))).alias(f"_min_{c}") for c in cols],
                     *[F.max(F.coalesce(F.col(c), F.lit(0.0))).alias(f"_max_{c}") for c in cols])


def _scaled(c: str, lo: Column, hi: Column) -> Column:
    x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def _cut(scored: DataFrame, score: str, cfg: LabelConfig) -> DataFrame:
    """Add threshold (fitted on train rows) and label = score >= threshold."""
    thr = guarded_threshold(scored.filter(F.col("split") == "train"), score, cfg)
    return (scored.crossJoin(F.broadcast(thr.select("threshold")))
            .withColumn("label", F.when(F.col(score) >= F.col("threshold"), 1).otherwise(0)))


def claims_label(rows: DataFrame, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Weighted claim rate plus train-scaled severity per trip, cut at the guarded threshold."""
    mm = _train_minmax(rows, ["severity_per_trip"])
    sev = _scaled("severity_per_trip", F.col("_min_severity_per_trip"), F.col("_max_severity_per_trip"))
    scored = rows.crossJoin(F.broadcast(mm)).withColumn(
        "claims_score", F.lit(cfg.claim_weight) * F.col("claim_rate") + F.lit(cfg.severity_weight) * sev)
    labelled = _cut(scored, "claims_score", cfg).drop(*mm.columns)
    accepted = labelled.agg((F.countDistinct("label") == 2).alias("accepted"))
    return labelled.crossJoin(F.broadcast(accepted))


def behavior_label(rows: DataFrame, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Mean of train-scaled speeding and event rates, cut at the guarded threshold."""
    mm = _train_minmax(rows, BEHAVIOR_MEASURES)
    scaled = [_scaled(c, F.col(f"_min_{c}"), F.col(f"_max_{c}")) for c in BEHAVIOR_MEASURES]
    score = sum(scaled[1:], scaled[0]) / F.lit(float(len(scaled)))
    scored = rows.crossJoin(F.broadcast(mm)).withColumn("behavior_score", score)
    return _cut(scored, "behavior_score", cfg).drop(*mm.columns)


def label_cascade(rows: DataFrame, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """Claims label if there are claims and it has both classes, else the behaviour label, else the any-claim flag.

    Logs the label source, threshold, positive share and split sizes, and warns
    when a split holds one class.
    """
    known = {"claim_rate", "severity_per_trip"} <= set(rows.columns)
    claims = claims_label(rows, cfg) if known else None
    first = claims.select("accepted").first() if known else None
    if first is not None and bool(first["accepted"]):
        out = claims.drop("claims_score", "accepted").withColumn("label_source", F.lit("claims"))
    elif all(c in rows.columns for c in RATE_COLUMNS):
        out = behavior_label(rows, cfg).drop("behavior_score").withColumn(
            "label_source", F.lit("behavioral_synthetic"))
    else:
        two = rows.agg(F.countDistinct("has_any_claim").alias("_k")).first()["_k"] == 2
        out = rows.withColumns({
            "label": (F.col("has_any_claim") if two else F.lit(0)).cast("int"),
            "label_source": F.lit("claims_any" if two else "none"),
            "threshold": (F.lit(0.5) if two else F.lit(None)).cast("double")})
    share = out.agg(F.avg("label").alias("positive_share"))
    out = out.crossJoin(F.broadcast(share))
    _report(out)
    return out


def _report(labelled: DataFrame) -> None:
    """Log label source, threshold, positive share and per-split sizes (a two-row summary)."""
    summary = labelled.groupBy("split", "label_source", "threshold", "positive_share").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives")).collect()
    for r in summary:
        log.info("label source=%s threshold=%s positive_share=%.4f split=%s rows=%d positives=%d",
                 r["label_source"], r["threshold"], r["positive_share"] or 0.0, r["split"], r["rows"],
                 r["positives"] or 0)
        if r["positives"] in (0, r["rows"]):
            log.warning("split %s holds a single class (%d of %d positive)", r["split"],
                        r["positives"] or 0, r["rows"])


def composite_label(rows: DataFrame, quantile: float = 0.7) -> DataFrame:
    """Older label: mean of globally min-max-scaled measures, risky at the 70th percentile."""
    mm = rows.agg(*[F.min(F.coalesce(F.col(c), F.lit(0.0))).alias(f"_min_{c}") for c in COMPOSITE_MEASURES],
                  *[F.max(F.coalesce(F.col(c), F.lit(0.0))).alias(f"_max_{c}") for c in COMPOSITE_MEASURES])
    scaled = [_scaled(c, F.col(f"_min_{c}"), F.col(f"_max_{c}")) for c in COMPOSITE_MEASURES]
    scored = rows.crossJoin(F.broadcast(mm)).withColumn(
        "composite", sum(scaled[1:], scaled[0]) / F.lit(float(len(scaled))))
    scored = scored.drop(*mm.columns).checkpoint()
    cut, = exact_percentiles_of(scored, ["composite"], [quantile])["composite"]
    return scored.withColumn("label", F.when(F.col("composite") >= F.lit(cut), 1).otherwise(0))


def stratified_folds(labelled: DataFrame, k: int, seed: int = 42, salt: str = "") -> DataFrame:
    """Fold per driver: within each label class drivers ordered by md5(seed:user_id), rank mod k.

    Returns user_id, label, fold. A driver's label is its largest row label.
    """
    drivers = labelled.groupBy("user_id").agg(F.max("label").alias("label"))
    key = F.md5(F.concat(F.lit(f"{seed}:{salt}"), F.col("user_id")))
    keyed = drivers.withColumn("_key", key)
    bucket = F.col("label") * F.lit(256) + hex_bucket("_key", 2)
    ordered = with_global_order(keyed, bucket, [F.col("label"), F.col("_key"), F.col("user_id")])
    below = drivers.agg(F.count_if(F.col("label") == 0).alias("_n0"))
    rank = F.col("position") - 1 - F.when(F.col("label") == 1, F.col("_n0")).otherwise(F.lit(0))
    return (ordered.crossJoin(F.broadcast(below))
            .select("user_id", "label", F.pmod(rank, F.lit(k)).cast("int").alias("fold")))

