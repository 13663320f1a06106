"""A table of distinct points that grows by batches without being read in full.

Points lie in folders by the UTC day on which they were recorded, and within a day by
the batch that brought them. A re-sent row was recorded on the same day, so a new
batch is compared with the days that it touches and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.cleaning import POINT_COLUMNS
from roadrisk.sources.tables import path_exists

#: The folder of points that do not say when they were recorded.
UNDATED = "undated"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def replace_batch(rows: DataFrame, path: str, *folders: str) -> None:
    """Write rows into the folders that they name, each of which is replaced; so a repeated batch does no harm."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).option("compression", "zstd").parquet(path)


class PointStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self) -> DataFrame:
        columns = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in self.spark.read.parquet(self.path).schema if x.name not in ("day", "batch"))
        return self.spark.read.schema(f"{columns}, day string, batch string").parquet(self.path)

    def rows(self) -> DataFrame:
        """All distinct points."""
        return self._stored().select(*POINT_COLUMNS)

    def add(self, points: DataFrame, batch: str) -> DataFrame:
        """Store those points that no other batch has brought, and return them. The same batch may be added again."""
        fresh = points.select(*POINT_COLUMNS).distinct().withColumn("day", F.coalesce(utc_day(F.col("recorded_at")).cast("string"), F.lit(UNDATED)))
        if path_exists(self.spark, self.path):
            fresh = fresh.checkpoint()
            days = [x.day for x in fresh.select("day").distinct().collect()]
            known = self._stored().filter(F.col("day").isin(days) & (F.col("batch") != batch))
            fresh = fresh.subtract(known.select(*fresh.columns))
        replace_batch(fresh.withColumn("batch", F.lit(batch)), self.path, "day", "batch")
        return self._stored().filter(F.col("batch") == batch).select(*POINT_COLUMNS)
