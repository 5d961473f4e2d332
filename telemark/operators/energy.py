"""Energy meters: reset-aware counter steps, power, spike hold and summaries.

A meter reports ``accumulated_consumption`` (kWh since local midnight, resetting
to zero) and ``last_meter_consumption`` (lifetime kWh). Within a home, readings
are ordered by time, then ``seq``; a home is its ``home_id`` exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.formatting import grouped_whole
from telemark.functions.localtime import DEFAULT_TZ, instant_literal, local_date, local_wall, truncate_hour
from telemark.operators.dwell import nan_to_null
from telemark.operators.sequence import day_bucket, neighbour, top_rows
from telemark.operators.spikes import MAX_STEP_KW, hold_spikes

# Days of history the energy dashboard loads before its reference instant.
LOOKBACK_DAYS = 14
# Homes the energy dashboard shows.
HOMES_SHOWN = 2
# Quick ranges of the energy dashboard: label and length in hours.
QUICK_RANGES = {"6h": 6, "24h": 24, "7d": 7 * 24, "14d": 14 * 24}

HOUR_MICROS = 3_600_000_000

__all__ = ["MAX_STEP_KW", "hold_spikes"]


def conform_readings(meters: DataFrame) -> DataFrame:
    """Typed readings: rows without a time dropped, counters renamed, NaN made null."""
    return meters.filter(F.col("ts").isNotNull()).select(
        "ts",
        "home_id",
        "home_name",
        nan_to_null(F.col("accumulated_consumption")).alias("e_daily"),
        nan_to_null(F.col("last_meter_consumption")).alias("e_total"),
        "seq",
    )


def recent_readings(readings: DataFrame, as_of: dt.datetime | str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Readings at or after ``as_of - days``; there is no upper bound."""
    return readings.filter(F.col("ts") >= instant_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


def time_slice(series: DataFrame, lo: dt.datetime | str, hi: dt.datetime | str) -> DataFrame:
    """Rows with ``lo <= ts <= hi``."""
    return series.filter(F.col("ts").between(instant_literal(lo), instant_literal(hi)))


def counter_delta(readings: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Add ``dt_h`` (hours since the previous reading) and reset-aware ``de``.

    ``de`` is the rise of ``e_daily``; a fall, or a missing previous value,
    counts as a reset and ``de`` is ``e_daily`` itself.
    """
    stepped = neighbour(
        readings,
        keys=["home_id"],
        order=["ts", "seq"],
        carry=["ts", "e_daily"],
        bucket=day_bucket(F.col("ts")),
        direction="previous",
        keep_partitioning=keep_partitioning,
    )
    if keep_partitioning:
        stepped = stepped[0]
    micros = F.unix_micros("ts") - F.unix_micros("prev_ts")
    rise = F.col("e_daily") - F.col("prev_e_daily")
    usable = F.col("prev_e_daily").isNotNull() & F.col("e_daily").isNotNull() & (rise >= 0)
    return stepped.withColumns(
        {
            "dt_h": micros / F.lit(1e6) / F.lit(3600.0),
            "de": F.when(usable, rise).otherwise(F.col("e_daily")),
        }
    )


def raw_power(deltas: DataFrame) -> DataFrame:
    """Add ``raw_kw = de / dt_h``, null unless ``dt_h > 0`` and ``de`` is known."""
    ok = (F.col("dt_h") > 0) & F.col("de").isNotNull()
    return deltas.withColumn("raw_kw", F.when(ok, F.col("de") / F.col("dt_h")))


def power_series(readings: DataFrame, max_step: float = MAX_STEP_KW) -> DataFrame:
    """Counter steps, raw power and the spike-held ``p_kw`` in one pass per (home, day)."""
    return hold_spikes(raw_power(counter_delta(readings, keep_partitioning=True)), max_step)


def first_homes(readings: DataFrame, n: int = HOMES_SHOWN) -> DataFrame:
    """The first ``n`` distinct (home_id, home_name) pairs by name (nulls last), then id."""
    pairs = readings.select("home_id", "home_name").distinct()
    ordering = [F.asc_nulls_last("home_name"), F.asc_nulls_last("home_id")]
    return top_rows(pairs, n, ordering, ["home_id", "home_name"]).select("rank", "home_id", "home_name")


def home_labels(readings: DataFrame) -> DataFrame:
    """Per home, its earliest non-null name (by ts, then seq), else its id."""
    named = F.when(F.col("home_name").isNotNull(), F.struct("ts", "seq"))
    return readings.groupBy("home_id").agg(F.min_by("home_name", named).alias("_name")).select(
        "home_id", F.coalesce("_name", "home_id").alias("label")
    )


def home_summary(readings: DataFrame) -> DataFrame:
    """Per home: first and last time, the last row's lifetime total (even if null), and its text."""
    return (
        readings.groupBy("home_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("e_total", F.struct("ts", "seq")).alias("latest_total"),
        )
        .withColumn("latest_total_text", grouped_whole(F.col("latest_total")))
    )


def quick_range(series: DataFrame, label: str = "7d") -> DataFrame:
    """Each home's rows within a quick range before its own latest reading.

    '6h', '24h', '7d' and '14d' are the ranges; any other label keeps all rows.
    The latest time per home is an aggregate joined back, not a window, so a
    busy home is not one task.
    """
    hours = QUICK_RANGES.get(label)
    if hours is None:
        return series
    ends = series.groupBy("home_id").agg(F.max("ts").alias("_end"))
    lower = F.col("_end") - F.expr(f"INTERVAL {hours} HOURS")
    return (
        series.join(ends, on="home_id")
        .filter(F.col("ts").between(lower, F.col("_end")))
        .drop("_end")
    )


def meter_quality(meters: DataFrame) -> DataFrame:
    """Per home counts of missing, repeated, conflicting, future-stamped and late readings."""

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    acc, last = F.col("accumulated_consumption"), F.col("last_meter_consumption")
    micros = F.unix_micros("ts") - F.unix_micros("received_at")
    base = meters.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("seq")).alias("repeats"),
        count_if(F.col("ts").isNull()).alias("null_ts"),
        count_if(acc.isNull() | F.isnan(acc)).alias("null_daily"),
        count_if(last.isNull() | F.isnan(last)).alias("null_total"),
        count_if(micros > F.lit(24 * HOUR_MICROS)).alias("future"),
        count_if(-micros > F.lit(HOUR_MICROS)).alias("late"),
    )
    conflicts = (
        meters.filter(F.col("ts").isNotNull())
        .groupBy("home_id", "ts")
        .agg(F.count_distinct(F.struct(acc.alias("a"), last.alias("l"))).alias("pairs"))
        .filter(F.col("pairs") > 1)
        .groupBy("home_id")
        .agg(F.count(F.lit(1)).alias("conflicts"))
    )
    return base.join(conflicts, on="home_id", how="left").select(
        "home_id",
        "rows",
        "repeats",
        "null_ts",
        "null_daily",
        "null_total",
        F.coalesce("conflicts", F.lit(0)).alias("conflicts"),
        "future",
        "late",
    )


def daily_energy(deltas: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Energy per home and local day, from reset-aware counter steps."""
    return deltas.groupBy("home_id", local_date(F.col("ts"), tz).alias("day_local")).agg(
        F.sum("de").alias("energy_kwh"), F.count(F.lit(1)).alias("readings")
    )


def hourly_energy(deltas: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Energy per home and local wall-clock hour; a repeated autumn hour is one bucket."""
    hour = truncate_hour(local_wall(F.col("ts"), tz))
    return deltas.groupBy("home_id", hour.alias("hour_local")).agg(
        F.sum("de").alias("energy_kwh"), F.count(F.lit(1)).alias("readings")
    )


def daily_peaks(held: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per home and local day, the highest held power and the first time it occurred."""
    ordering = F.struct(F.col("p_kw"), -F.unix_micros("ts"), -F.col("seq"))
    return (
        held.filter(F.col("p_kw").isNotNull())
        .groupBy("home_id", local_date(F.col("ts"), tz).alias("day_local"))
        .agg(F.max("p_kw").alias("peak_kw"), F.max_by("ts", ordering).alias("peak_ts"))
    )


def reconciliation(deltas: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Energy per home and local day by the daily counter and by the lifetime counter, and the gap between them.

    The lifetime counter's rise is taken from its last value of all earlier days, so energy
    used on days without readings falls on the next day with one. Only one row per home
    and day is looked at in order.
    """
    known = F.when(F.col("e_total").isNotNull(), F.struct("ts", "seq"))
    days = deltas.groupBy("home_id", local_date(F.col("ts"), tz).alias("day_local")).agg(
        F.sum("de").alias("daily_kwh"), F.max_by("e_total", known).alias("_total"))
    earlier = Window.partitionBy("home_id").orderBy("day_local").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_total") - F.last("_total", ignorenulls=True).over(earlier)
    return days.withColumn("total_kwh", total).select(
        "home_id", "day_local", "daily_kwh", "total_kwh", (F.col("daily_kwh") - F.col("total_kwh")).alias("gap_kwh"))


def reset_events(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every fall of the daily counter, flagged when it crosses local midnight."""
    stepped = neighbour(
        readings,
        keys=["home_id"],
        order=["ts", "seq"],
        carry=["ts", "e_daily"],
        bucket=day_bucket(F.col("ts")),
        direction="previous",
    )
    falls = stepped.filter(
        F.col("e_daily").isNotNull()
        & F.col("prev_e_daily").isNotNull()
        & (F.col("e_daily") < F.col("prev_e_daily"))
    )
    return falls.select(
        "home_id",
        "seq",
        "ts",
        "prev_e_daily",
        "e_daily",
        (local_date(F.col("ts"), tz) != local_date(F.col("prev_ts"), tz)).alias("at_midnight"),
    )


def rejected_spikes(held: DataFrame) -> DataFrame:
    """Rows whose raw rate the hold replaced."""
    return held.filter(F.col("raw_kw").isNotNull() & ~F.col("p_kw").eqNullSafe(F.col("raw_kw")))


def name_history(readings: DataFrame) -> DataFrame:
    """Every (home, name) pair with first and last time seen and its row count."""
    return readings.groupBy("home_id", "home_name").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows")
    )


def meter_gaps(readings: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """Consecutive readings of a home more than ``min_hours`` apart."""
    stepped = neighbour(
        readings.select("home_id", "ts", "seq"),
        keys=["home_id"],
        order=["ts", "seq"],
        carry=["ts"],
        bucket=day_bucket(F.col("ts")),
        direction="previous",
    )
    micros = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return stepped.filter(micros > F.lit(int(min_hours * HOUR_MICROS))).select(
        "home_id",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (micros / F.lit(3.6e9)).alias("gap_hours"),
    )


def power_quantiles(held: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of held power per home.

    Greenwald-Khanna summaries are built per task and merged; with the default
    accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("p_kw", [0.5, 0.9, 0.99], accuracy)
    return (
        held.filter(F.col("p_kw").isNotNull())
        .groupBy("home_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("home_id", "n", F.col("q")[0].alias("p50_kw"), F.col("q")[1].alias("p90_kw"), F.col("q")[2].alias("p99_kw"))
    )
