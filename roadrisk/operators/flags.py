"""Point-level 0/1 behaviour flags and derived kinematics.

Two flag sets exist: the model pipeline's, on clean points, and the
dashboard's, on raw points with its own excess-speed factor and a brake and
distance column. Both are one projection over the points, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import DASHBOARD_FLAGS, MODEL_FLAGS, FlagConfig
from roadrisk.functions.columns import flag
from roadrisk.operators.cleaning import POINT_COLUMNS
from roadrisk.sources.tables import strip_id


def _hour_flags(hour: str = "hour", negative_is_night: bool = True) -> tuple:
    h = F.col(hour)
    early = (h <= 5) if negative_is_night else (h >= 0) & (h <= 5)
    night = flag((h >= 22) | early)
    rush = flag(h.between(7, 9) | h.between(17, 19))
    return night, rush


def event_flags(clean: DataFrame, cfg: FlagConfig = MODEL_FLAGS) -> DataFrame:
    """Model flags per clean point: speeding, excess, hard events, night, rush, weather."""
    night, rush = _hour_flags(negative_is_night=True)
    return clean.withColumns({
        "speed_over_limit": flag(F.col("speed") > F.col("speed_limit")),
        "excessive_speed": flag(F.col("speed") > F.lit(cfg.excess_factor) * F.col("speed_limit")),
        "hard_accel": flag(F.col("accel") > F.lit(cfg.hard_accel)),
        "hard_brake": flag(F.col("accel") < F.lit(cfg.hard_brake)),
        "night_driving": night,
        "rush_hour": rush,
        "bad_weather": flag(F.col("rain") > 0),
    })


def behavior_flags(raw: DataFrame, cfg: FlagConfig = DASHBOARD_FLAGS) -> DataFrame:
    """Dashboard flags on raw points; only the driver ID is conformed.

    Duplicates and bad values stay. Rows without a driver are dropped. A
    negative hour is not night.
    """
    night, rush = _hour_flags(negative_is_night=False)
    pts = (raw.select(*POINT_COLUMNS)
           .withColumn("user_id", strip_id("user_id"))
           .filter(F.col("user_id").isNotNull()))
    return pts.withColumns({
        "over": flag(F.col("speed") > F.col("speed_limit")),
        "excess": flag(F.col("speed") > F.lit(cfg.excess_factor) * F.col("speed_limit")),
        "hard_accel": flag(F.col("accel") > F.lit(cfg.hard_accel)),
        "hard_brake": flag(F.col("accel") < F.lit(cfg.hard_brake)),
        "brake": F.coalesce(F.col("is_brake"), F.lit(0)).cast("int"),
        "night": night,
        "rush": rush,
        "adverse": flag(F.col("rain") > 0),
        "km": F.coalesce(F.col("distance_km"), F.lit(0.0)),
    })


def derive_acceleration(clean: DataFrame, period_s: float = 30.0,
                        brake_below: float = -0.5) -> DataFrame:
    """Acceleration from the previous sample of the same trip, for speed-only feeds.

    The window is partitioned by trip, and trips are short (hundreds of
    samples), so even a driver with a third of all points spreads over many
    tasks.
    """
    w = Window.partitionBy("trip_id").orderBy("ts")
    prev = F.lag("speed").over(w)
    derived = F.when(prev.isNull() & (F.row_number().over(w) == 1), F.lit(0.0)) \
        .otherwise((F.col("speed") - prev) / F.lit(float(period_s)))
    return (clean.select("user_id", "trip_id", "ts", "speed")
            .withColumn("derived_accel", derived)
            .withColumn("derived_brake", flag(F.col("derived_accel") < F.lit(brake_below))))
