"""Sunrise and sunset for (date, latitude, longitude) rows.

The NOAA solar-position equations (after Meeus, *Astronomical Algorithms*),
evaluated for 00:00 UTC of the date; longitude is positive east. They run as
an Arrow-batched NumPy function over the distinct (camera, day) rows, which
are few next to the frames. Marking it nondeterministic keeps the optimizer
from copying the whole equation tree into every filter on its result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zenith of the sun's centre at rise and set, with standard refraction (degrees).
ZENITH = 90.833
# Julian day number of 1970-01-01 00:00 UTC.
UNIX_EPOCH_JD = 2440587.5


def sun_event_seconds(days: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sunrise, sunset) as epoch seconds floored to the second; NaN in polar day or night.

    ``days`` counts days since 1970-01-01.
    """
    rad = np.radians
    t = (days + UNIX_EPOCH_JD - 2451545.0) / 36525.0
    mean_long = 280.46646 + t * (36000.76983 + t * 0.0003032)
    anomaly = 357.52911 + t * (35999.05029 - t * 0.0001537)
    ecc = 0.016708634 - t * 0.000042037
    omega = 125.04 - t * 1934.136
    app_long = (
        mean_long
        + (1.914602 - t * 0.004817) * np.sin(rad(anomaly))
        + 0.019993 * np.sin(rad(2 * anomaly))
        + 0.000289 * np.sin(rad(3 * anomaly))
        - 0.00569
        - 0.00478 * np.sin(rad(omega))
    )
    obliq = 23.439291 - t * 0.0130042 + 0.00256 * np.cos(rad(omega))
    decl = np.arcsin(np.sin(rad(obliq)) * np.sin(rad(app_long)))
    y = np.tan(rad(obliq / 2)) ** 2
    eq_time = 4 * math.degrees(1) * (
        y * np.sin(rad(2 * mean_long))
        - 2 * ecc * np.sin(rad(anomaly))
        + 4 * ecc * y * np.sin(rad(anomaly)) * np.cos(rad(2 * mean_long))
        - y * y * np.sin(rad(4 * mean_long)) / 2
        - 1.25 * ecc * ecc * np.sin(rad(2 * anomaly))
    )
    cos_h = (math.cos(math.radians(ZENITH)) - np.sin(rad(lat)) * np.sin(decl)) / (np.cos(rad(lat)) * np.cos(decl))
    with np.errstate(invalid="ignore"):
        hour_angle = np.where((cos_h >= -1) & (cos_h <= 1), np.degrees(np.arccos(np.clip(cos_h, -1, 1))), np.nan)
    rise = 720.0 - 4 * (lon + hour_angle) - eq_time
    sets = 720.0 - 4 * (lon - hour_angle) - eq_time
    base = days * 86400.0
    return base + np.floor(rise * 60), base + np.floor(sets * 60)


_EVENTS = T.StructType([T.StructField("rise_s", T.LongType()), T.StructField("set_s", T.LongType())])


def _events(days: pd.Series, lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
    rise, sets = sun_event_seconds(
        days.to_numpy(dtype=float), lat.to_numpy(dtype=float), lon.to_numpy(dtype=float)
    )
    return pd.DataFrame({"rise_s": pd.array(rise, dtype="Int64"), "set_s": pd.array(sets, dtype="Int64")})


_events_udf = F.pandas_udf(_events, _EVENTS).asNondeterministic()


def sun_events(day: Column, lat: Column, lon: Column) -> Column:
    """A struct (rise_s, set_s) of epoch seconds for each row."""
    return _events_udf(F.unix_date(day).cast("long"), lat.cast("double"), lon.cast("double"))


def with_sun_times(df: DataFrame, day: str, lat: str, lon: str, rise: str = "sunrise", sets: str = "sunset") -> DataFrame:
    """Add sunrise and sunset as UTC instants floored to the second (null in polar day or night)."""
    staged = df.withColumn("_sun", sun_events(F.col(day), F.col(lat), F.col(lon)))
    return staged.withColumns(
        {rise: F.timestamp_seconds(F.col("_sun.rise_s")), sets: F.timestamp_seconds(F.col("_sun.set_s"))}
    ).drop("_sun")
