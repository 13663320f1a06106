"""Incremental refresh of the driver feature table, scores and quotes.

The store keeps all distinct points by day, how often each speed and acceleration
occurs, the current feature table as numbered versions, the caps each version used
and a record of merged batches. Merging a batch:

1. stores those of its points that are new, compared only with the days they were
   recorded on, and counts their values (a retry replaces both);
2. takes the exact speed and acceleration caps from the counts of all batches;
3. if the caps are unchanged, recomputes only the drivers in the batch and
   keeps every other row as stored; if they moved, every driver's features
   depend on them and the table is rebuilt;
4. writes the next version, then records the batch as merged.

A crash at any step leaves the previous version current, and re-running the
batch yields the same table, so a batch is never lost or counted twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import CleaningConfig, FeatureConfig, ModelConfig
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import models as mdl
from roadrisk.plans.features import driver_feature_frame
from roadrisk.plans.modeling import PROFILE_COLUMNS, quote_scored, train_bundle
from roadrisk.plans.portfolio import DEFAULT_QUOTED_AT
from roadrisk.sources.point_store import PointStore, replace_batch, utc_day
from roadrisk.sources.sinks import write_and_reload, write_table
from roadrisk.sources.tables import Tables, strip_id
from roadrisk.session import work_path


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str, base_dir: str,
                 cfg: FeatureConfig = FeatureConfig(), ccfg: CleaningConfig = CleaningConfig()):
        self.spark, self.root, self.base_dir = spark, root.rstrip("/"), base_dir
        self.cfg, self.ccfg = cfg, ccfg

    # -- storage helpers
    def _fs(self, path: str):
        jp = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jp, jp.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jp, fs = self._fs(path)
        return fs.exists(jp)

    def _children(self, path: str, prefix: str) -> list[str]:
        jp, fs = self._fs(path)
        if not fs.exists(jp):
            return []
        return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(jp)
                if st.getPath().getName().startswith(prefix)]

    def _versions(self) -> list[int]:
        return sorted(int(v) for v in self._children(f"{self.root}/features", "v=")
                      if self._exists(f"{self.root}/features/v={v}/table/_SUCCESS")
                      and self._exists(f"{self.root}/features/v={v}/caps.json"))

    def merged_batches(self) -> set[str]:
        return set(self._children(f"{self.root}/merged", "batch="))

    def current(self) -> DataFrame | None:
        v = self._versions()
        return self.spark.read.parquet(f"{self.root}/features/v={v[-1]}/table") if v else None

    def _current_caps(self) -> dict | None:
        v = self._versions()
        if not v:
            return None
        return json.loads(self.spark.read.text(f"{self.root}/features/v={v[-1]}/caps.json").first()[0])

    # -- merge
    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        if batch_id in self.merged_batches():
            return self.current()
        points = PointStore(self.spark, f"{self.root}/points")
        new = points.add(clean_ops.valid_speed_rows(batch.select(*clean_ops.POINT_COLUMNS)), batch_id)
        replace_batch(clean_ops.value_counts(new).withColumn("batch", F.lit(batch_id)), f"{self.root}/values", "batch")
        rows = points.rows()
        caps_row = clean_ops.caps_of_counts(self.spark.read.parquet(f"{self.root}/values"), self.ccfg).first().asDict()
        caps = self.spark.createDataFrame([caps_row], "speed_cap double, accel_low double, accel_high double")
        clean = clean_ops.valid_coordinates(clean_ops.apply_caps(rows, caps))
        current, previous_caps = self.current(), self._current_caps()
        if current is None or previous_caps != caps_row:
            table = driver_feature_frame(self.spark, self.base_dir, clean, self.cfg)
        else:
            # New points can move a trip's claims between the drivers who share the trip.
            # Both lists are written, so that Spark knows how short they are and leaves all points where they lie.
            trips = write_and_reload(self.spark, batch.select(strip_id("trip_id").alias("trip_id")).distinct(), work_path(self.spark, "batch_trips"))
            sharing = clean.join(trips, "trip_id", "left_semi").select("user_id")
            affected = (batch.select(strip_id("user_id").alias("user_id")).unionByName(sharing)
                        .filter(F.col("user_id").isNotNull()).distinct())
            affected = write_and_reload(self.spark, affected, work_path(self.spark, "batch_drivers"))
            fresh = driver_feature_frame(self.spark, self.base_dir,
                                         clean.join(affected, "user_id", "left_semi"), self.cfg, clean)
            table = current.join(affected, "user_id", "left_anti").unionByName(fresh)
        versions = self._versions()
        nxt = versions[-1] + 1 if versions else 0
        write_table(table, f"{self.root}/features/v={nxt}/table")
        self.spark.createDataFrame([(json.dumps(caps_row),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.root}/features/v={nxt}/caps.json")
        self.spark.createDataFrame([(batch_id,)], "batch string").write.mode("overwrite") \
            .parquet(f"{self.root}/merged/batch={batch_id}")
        return self.current()


def daily_batches(points: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Points received before the last upload day, the last day's points, and its date."""
    day = utc_day(F.col("received_at"))
    last = points.agg(F.max(day).alias("d")).first()["d"]
    return points.filter(day < F.lit(last)), points.filter(day == F.lit(last)), str(last)


def upsert_driver_features(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store built from the points received before the last day, then that day merged in."""
    store = FeatureStore(spark, root or work_path(spark, "feature_store"), base_dir)
    history, today, day = daily_batches(Tables(spark, base_dir).trip_points)
    store.merge(history, "history")
    return store.merge(today, f"day-{day}")


QUOTE_COLUMNS = ["quote_id", "user_id", "vehicle_id", "risk_score", "risk_assessment", "annual_premium",
                 "monthly_premium", "pricing_tier", "behavioral_factor", "traditional_factor"]


def refresh_quotes(spark: SparkSession, store: FeatureStore, batch: DataFrame, batch_id: str,
                   bundle_dir: str, out_dir: str, quoted_at: str = DEFAULT_QUOTED_AT) -> DataFrame:
    """Merge one day's points, rescore with the saved bundle (no refit) and requote."""
    features = store.merge(batch, batch_id)
    bundle = mdl.load_bundle(spark, bundle_dir)
    scored = bundle.score(mdl.label_rows(features), extra=PROFILE_COLUMNS)
    write_table(scored, f"{out_dir}/scores/batch={batch_id}")
    quotes = quote_scored(spark.read.parquet(f"{out_dir}/scores/batch={batch_id}"), quoted_at)
    write_table(quotes, f"{out_dir}/quotes/batch={batch_id}")
    return spark.read.parquet(f"{out_dir}/quotes/batch={batch_id}").select(*QUOTE_COLUMNS)


def daily_risk_refresh(spark: SparkSession, base_dir: str, cfg: ModelConfig = ModelConfig(),
                       out_dir: str | None = None) -> DataFrame:
    """Daily job: merge the last day's uploads, refresh features, rescore and requote.

    The merged feature table covers all points received, so without saved models they are
    trained from it; the points are not aggregated once more for that.
    """
    out_dir = out_dir or work_path(spark, "daily_refresh")
    store = FeatureStore(spark, f"{out_dir}/store", base_dir)
    history, today, day = daily_batches(Tables(spark, base_dir).trip_points)
    store.merge(history, "history")
    bundle_dir = train_bundle(spark, base_dir, cfg, features=store.merge(today, f"day-{day}"))
    return refresh_quotes(spark, store, today, f"day-{day}", bundle_dir, out_dir)
