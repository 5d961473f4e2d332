"""Per-meter consumption profiles: a week-ahead forecast and anomaly scores.

Both learn from hourly energy (see :func:`telemark.operators.energy.hourly_energy`)
with robust statistics, because counter restarts and glitches leave single
hours with very large steps: medians ignore them where means would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A week's hours count half as much as those of the next week, down to once.
RECENT_WEIGHT = 64
# Days before the forecast start on each of which a home needs data.
REQUIRED_DAYS = 7
# Hours forecast: one week.
HORIZON_HOURS = 168
# Robust z-score above which an hour is flagged as anomalous.
ANOMALY_Z = 5.0
# Scale turning a median absolute deviation into a standard deviation under normality.
MAD_SCALE = 1.4826


def _ntz(moment: dt.datetime | str):
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    return F.lit(moment.replace(tzinfo=None)).cast("timestamp_ntz")


def hourly_forecast(hourly: DataFrame, start: dt.datetime | str, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Predict each home's energy for every local hour of the horizon after ``start``.

    Only hours before ``start`` are used. A home needs hourly rows on each of
    the ``REQUIRED_DAYS`` local days before ``start``. The prediction for an
    hour is the median of the home's energy at the same hour of the day over
    its whole history, in which recent weeks weigh more, or the home's median
    over all hours where the hour of day has no data; never negative.
    """
    begin = _ntz(start)
    past = hourly.filter(F.col("hour_local") < begin)
    weeks = F.floor(F.date_diff(F.to_date(begin), F.to_date("hour_local")) / 7)
    train = past.filter(F.col("energy_kwh").isNotNull()).withColumn(
        "weight", F.greatest(F.lit(1), F.floor(F.lit(RECENT_WEIGHT) / F.pow(F.lit(2.0), weeks))).cast("long")
    )
    last_days = past.filter(F.col("hour_local") >= begin - F.expr(f"INTERVAL {REQUIRED_DAYS} DAYS"))
    homes = (
        last_days.groupBy("home_id")
        .agg(F.count_distinct(F.to_date("hour_local")).alias("days"))
        .filter(F.col("days") == REQUIRED_DAYS)
        .select("home_id")
    )
    by_hour = train.groupBy("home_id", F.hour("hour_local").alias("hod")).agg(
        F.percentile("energy_kwh", 0.5, F.col("weight")).alias("hod_median")
    )
    overall = train.groupBy("home_id").agg(F.percentile("energy_kwh", 0.5, F.col("weight")).alias("all_median"))
    grid = homes.select(
        "home_id",
        F.explode(
            F.sequence(begin, begin + F.expr(f"INTERVAL {horizon_hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_local"),
    ).withColumn("hod", F.hour("hour_local"))
    predicted = F.greatest(F.coalesce("hod_median", "all_median", F.lit(0.0)), F.lit(0.0))
    return (
        grid.join(by_hour, on=["home_id", "hod"], how="left")
        .join(overall, on="home_id", how="left")
        .select("home_id", "hour_local", predicted.cast("double").alias("predicted_kwh"))
    )


def anomaly_scores(hourly: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Score every hourly row against its home's usual energy at that hour of the day.

    The profile is the median and the median absolute deviation per (home,
    hour of day) over the home's whole history; the score is the robust z-score
    of the hour, and hours scoring above ``threshold`` are flagged.
    """
    rows = hourly.filter(F.col("energy_kwh").isNotNull()).withColumn("hod", F.hour("hour_local"))
    centre = rows.groupBy("home_id", "hod").agg(F.percentile_approx("energy_kwh", 0.5, 10000).alias("expected_kwh"))
    dev = rows.join(centre, on=["home_id", "hod"]).withColumn("absdev", F.abs(F.col("energy_kwh") - F.col("expected_kwh")))
    spread = dev.groupBy("home_id", "hod").agg(
        (F.percentile_approx("absdev", 0.5, 10000) * MAD_SCALE).alias("spread_kwh")
    )
    scored = dev.join(spread, on=["home_id", "hod"])
    denom = F.greatest(F.col("spread_kwh"), F.lit(1e-3))
    score = F.col("absdev") / denom
    return scored.select(
        "home_id",
        "hour_local",
        "energy_kwh",
        "expected_kwh",
        "spread_kwh",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def load_profile(hourly: DataFrame) -> DataFrame:
    """Each home's energy per local weekday (0 = Monday) and hour of day.

    Over the home's whole history of hourly energy: hours with data, mean,
    smallest and largest hourly energy, and the mean's share of the home's
    typical week (the sum of its 168 means).
    """
    rows = hourly.filter(F.col("energy_kwh").isNotNull()).select(
        "home_id",
        F.weekday(F.col("hour_local")).cast("int").alias("weekday"),
        F.hour(F.col("hour_local")).cast("int").alias("hour"),
        "energy_kwh",
    )
    cells = rows.groupBy("home_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("energy_kwh").alias("mean_kwh"),
        F.min("energy_kwh").alias("min_kwh"),
        F.max("energy_kwh").alias("max_kwh"),
    )
    week = cells.groupBy("home_id").agg(F.sum("mean_kwh").alias("_week"))
    return cells.join(week, on="home_id").select(
        "home_id",
        "weekday",
        "hour",
        "hours",
        "mean_kwh",
        "min_kwh",
        "max_kwh",
        F.when(F.col("_week") > 0, F.col("mean_kwh") / F.col("_week")).alias("week_share"),
    )
