"""Declared schemas and readers for the telematics tables.

Readers match columns by name ignoring case, accept known aliases, cast to the
declared type and add absent optional columns as typed nulls, so every later
operator can rely on one schema per table whatever the file carried.
"""

from __future__ import annotations


from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINTS = _schema(("user_id", S), ("trip_id", S), ("ts", L), ("speed", D), ("accel", D),
                 ("speed_limit", D), ("is_brake", I), ("lat", D), ("lon", D), ("hour", I),
                 ("rain", I), ("distance_km", D), ("recorded_at", TS), ("received_at", TS))
TRIP_LABELS = _schema(("trip_id", S), ("user_id", S), ("claim", I), ("severity", D))
DRIVER_PROFILE = _schema(
    ("user_id", S), ("policy_id", S), ("num_drivers", I), ("primary_use", S),
    ("annual_mileage_declared", D), ("prior_claims_count", I), ("tickets_count", I),
    ("dui_flag", I), ("age", D), ("gender", S), ("height_cm", I), ("first_name", S),
    ("last_name", S), ("years_licensed", I), ("coverage_level", S), ("num_vehicles", I),
    ("good_student", B))
VEHICLE_INFO = _schema(("vehicle_id", S), ("make", S), ("model", S), ("variant", S),
                       ("year", D), ("airbags", D), ("sensors", D),
                       ("safety_features_count", D))
VEHICLE_ASSIGNMENTS = _schema(("user_id", S), ("vehicle_id", S))
AREA_CONTEXT = _schema(("lat", D), ("lon", D), ("crime_index", D), ("accident_index", D),
                       ("repair_cost_index", D), ("parts_availability_index", D))
SCORE_FEED = _schema(("driver_id", S), ("risk_probability", D), ("risk_score", D),
                     ("risk_category", S), ("model", S), ("scored_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "trip_points": POINTS,
    "trip_labels": TRIP_LABELS,
    "driver_profile": DRIVER_PROFILE,
    "vehicle_info": VEHICLE_INFO,
    "vehicle_assignments": VEHICLE_ASSIGNMENTS,
    "area_context": AREA_CONTEXT,
    "score_feed": SCORE_FEED,
}

# Alternative column names seen in feeds, per table: alias -> declared name.
ALIASES: dict[str, dict[str, str]] = {
    "trip_points": {"limit": "speed_limit"},
    "score_feed": {"user_id": "driver_id", "driver_index": "driver_id"},
}


def strip_id(c: Column | str) -> Column:
    """Remove spaces and tabs around an identifier; an empty result is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.btrim(c, F.lit(" \t")), F.lit(""))


def _cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, (T.IntegerType, T.LongType)) and isinstance(source, T.StringType):
        # Text such as "1.0" is a valid count; parse through double first.
        return c.try_cast("double").try_cast(target)
    return c.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, aliases: dict[str, str] | None = None,
            keep_extra: bool = False, absent: dict[str, float] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: names matched ignoring case, then aliases.

    A column that ``df`` lacks holds its value in ``absent`` on every row, else null.
    """
    aliases = {k.lower(): v for k, v in (aliases or {}).items()}
    by_lower = {}
    for f in df.schema.fields:
        by_lower.setdefault(f.name.lower(), f)
    cols = []
    used = set()
    for target in schema.fields:
        src = by_lower.get(target.name.lower())
        if src is None:
            for alias, name in aliases.items():
                if name == target.name and alias in by_lower:
                    src = by_lower[alias]
                    break
        if src is None:
            cols.append(F.lit((absent or {}).get(target.name)).cast(target.dataType).alias(target.name))
        else:
            used.add(src.name)
            cols.append(_cast(F.col(f"`{src.name}`"), src.dataType, target.dataType)
                        .alias(target.name))
    if keep_extra:
        cols += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in used]
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Locate a table under ``base_dir``: ``name.parquet``, a folder or ``name.csv``."""
    for candidate in (f"{base_dir}/{name}.parquet", f"{base_dir}/{name}",
                      f"{base_dir}/{name}.csv"):
        if path_exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found under {base_dir}")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        # Read text as text; conform() casts by the declared schema.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    if path.endswith(".json"):
        return spark.read.json(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str, required: bool = True,
               absent: dict[str, float] | None = None) -> DataFrame | None:
    """Read one named table conformed to its declared schema.

    A missing optional table returns ``None``; a missing required one raises.
    """
    try:
        path = table_path(spark, base_dir, name)
    except FileNotFoundError:
        if required:
            raise
        return None
    return conform(read_raw(spark, path), SCHEMAS[name], ALIASES.get(name), absent=absent)


def read_points(spark: SparkSession, base_dir: str, require_rows: bool = False) -> DataFrame:
    """Raw trip points by schema. ``require_rows`` fails fast on an empty table."""
    df = read_table(spark, base_dir, "trip_points", required=True)
    if require_rows and df.isEmpty():
        raise ValueError("trip_points is empty")
    return df


class Tables:
    """Lazy accessor for the tables under one folder; those outside ``only``, if given, count as not delivered."""

    def __init__(self, spark: SparkSession, base_dir: str, only: Collection[str] | None = None):
        self.spark, self.only = spark, only
        self.base_dir = base_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def or_empty(self, name: str) -> DataFrame:
        """The table, or no rows of its columns if the insurer does not deliver it."""
        found = self.optional(name)
        return found if found is not None else self.spark.createDataFrame([], SCHEMAS[name])

    def optional(self, name: str) -> DataFrame | None:
        if self.only is not None and name not in self.only:
            return None
        return read_table(self.spark, self.base_dir, name, required=False)
