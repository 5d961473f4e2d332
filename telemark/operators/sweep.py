"""Levels over time of overlapping spans, such as the load of all meters or the vehicles in a zone.

Each span adds to the level when it starts and takes the same away when it ends, and what
happens at one instant is added up first. Running totals are split by time, so neither all
changes nor those of the busiest key meet in one task, and a span of months is two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.localtime import DEFAULT_TZ, local_date
from telemark.operators.energy import HOUR_MICROS
from telemark.operators.dwell import MICROS_PER_SECOND
from telemark.operators.sequence import DAY_MICROS, neighbour, running_totals


def levels(spans: DataFrame, keys: Sequence[str], amounts: Sequence[str], slice_us: int = DAY_MICROS) -> DataFrame:
    """Stretches of constant level per key: ``keys``, ``at``, ``amounts`` (summed over all spans there), ``until``.

    ``spans`` has ``keys``, ``start_us`` and ``end_us`` (not included), and ``amounts``
    without nulls. Stretches follow one another; the last of each key ends with null and level 0.
    """
    edges = F.array(
        F.struct(F.col("start_us").alias("at"), *[F.col(c).alias(c) for c in amounts]),
        F.struct(F.col("end_us").alias("at"), *[(-F.col(c)).alias(c) for c in amounts]),
    )
    changes = spans.where("start_us < end_us").select(*keys, F.inline(edges)).groupBy(*keys, "at").agg(*[F.sum(c).alias(c) for c in amounts])
    time_slice = F.floor(F.col("at") / F.lit(slice_us))
    running = running_totals(changes, keys, ["at"], amounts, time_slice)
    return neighbour(running, keys, ["at"], ["at"], time_slice).withColumnRenamed("next_at", "until")


def peak_levels(spans: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Per key the highest level, when it was first reached and for how long it held in total, in microseconds."""
    held = levels(spans, keys, [amount]).where("until is not null")
    times = held.groupBy(*keys, amount).agg(F.min("at").alias("first_us"), F.sum(F.col("until") - F.col("at")).alias("held_us"))
    best = F.max_by(F.struct(amount, "first_us", "held_us"), amount).alias("best")
    return times.groupBy(*keys).agg(best).select(*keys, "best.*")


def _hour(micros: Column) -> Column:
    return F.floor(micros / F.lit(HOUR_MICROS))


def power_spans(power: DataFrame) -> DataFrame:
    """Spans of constant power from a held series with ``prev_ts``: home_id, start_us, end_us, p_kw.

    Each reading's power holds since the home's previous reading; repeats span no time.
    """
    return power.where("p_kw is not null and ts > prev_ts").select("home_id", F.unix_micros("prev_ts").alias("start_us"), F.unix_micros("ts").alias("end_us"), "p_kw")


def monthly_peaks(power: DataFrame, days: int = 3, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per home and local month: days with a load, the highest hourly load, and the mean of the highest on ``days`` different days.

    A span's first and last hour are added up with what else the home used then. The hours
    that it covers whole all have its power, so a long span is a row for each day, not hour.
    """
    spans = power_spans(power)
    first, last = _hour(F.col("start_us")), _hour(F.col("end_us") - 1)
    day = lambda hour: local_date(F.timestamp_micros(hour * HOUR_MICROS), tz)
    edges = spans.select("home_id", "start_us", "end_us", "p_kw", F.explode(F.array_distinct(F.array(first, last))).alias("hour"))
    inside = F.least(F.col("end_us"), (F.col("hour") + 1) * HOUR_MICROS) - F.greatest(F.col("start_us"), F.col("hour") * HOUR_MICROS)
    hours = edges.groupBy("home_id", "hour").agg(F.sum(F.col("p_kw") * inside / HOUR_MICROS).alias("kwh")).select("home_id", day(F.col("hour")).alias("day"), "kwh")
    whole = spans.where(last > first + 1).select("home_id", F.explode(F.sequence(day(first + 1), day(last - 1))).alias("day"), F.col("p_kw").alias("kwh"))
    peaks = hours.union(whole).groupBy("home_id", "day").agg(F.max("kwh").alias("kwh"))
    months = peaks.groupBy("home_id", F.trunc("day", "month").alias("month")).agg(F.sort_array(F.collect_list("kwh"), asc=False).alias("peaks"))
    highest = F.slice("peaks", 1, days)
    return months.select("home_id", "month", F.size("peaks").cast("long").alias("days"), F.col("peaks")[0].alias("peak_kwh"),
                         (F.aggregate(highest, F.lit(0.0), lambda a, b: a + b) / F.size(highest)).alias("fee_kwh"))


def combined_load(power: DataFrame) -> DataFrame:
    """Energy, homes and peak load of all meters together per UTC hour: (hour_start, energy_kwh, homes, peak_kw).

    ``power`` is a held power series with ``prev_ts``. Loads are added as decimals with 15
    places, so nothing is left over when all spans have ended.
    """
    spans = power_spans(power).select("home_id", "start_us", "end_us", F.col("p_kw").cast("decimal(38,15)").alias("kw"), F.lit(1).alias("spans"))
    steady = levels(spans, [], ["kw", "spans"], HOUR_MICROS).where("spans > 0")
    # Stretches follow one another, so each hour is listed once more than it has changes.
    hours = steady.withColumn("hour", F.explode(F.sequence(_hour(F.col("at")), _hour(F.col("until") - 1))))
    inside = F.least(F.col("until"), (F.col("hour") + 1) * HOUR_MICROS) - F.greatest(F.col("at"), F.col("hour") * HOUR_MICROS)
    load = hours.groupBy("hour").agg(
        F.sum(F.col("kw").cast("double") * inside / HOUR_MICROS).alias("energy_kwh"), F.max(F.col("kw").cast("double")).alias("peak_kw"))

    # A home is in the hours in which its spans start or end, and in those that one span covers whole.
    first, last = _hour(F.col("start_us")), _hour(F.col("end_us") - 1)
    touched = spans.select("home_id", F.explode(F.array(first, last)).alias("hour")).distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("touched"))
    whole = spans.where(last > first + 1).select(F.inline(F.array(
        F.struct((first + 1).alias("hour"), F.lit(1).alias("whole")), F.struct(last.alias("hour"), F.lit(-1).alias("whole"))))).groupBy("hour").agg(F.sum("whole").alias("whole"))
    every = load.join(touched, "hour", "full").join(whole, "hour", "full")
    # One row per hour of the calendar, whatever the number of meters.
    homes = F.coalesce("touched", F.lit(0)) + F.coalesce(F.sum("whole").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return every.withColumn("homes", homes).where("energy_kwh is not null").select(
        F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour_start"), "energy_kwh", F.col("homes").cast("long").alias("homes"), "peak_kw")


def zone_peaks(intervals: DataFrame, zoned: DataFrame) -> DataFrame:
    """Most vehicles at once in each zone, when first, and for how many seconds in total.

    ``intervals`` are fixes with the time of the vehicle's next one; ``zoned`` names the zone
    of each busy cell. A vehicle that arrives as another leaves is not there with it.
    """
    spans = intervals.where("next_ts > reading_ts").join(zoned.select("lat_bin", "lon_bin", "zone_lat_bin", "zone_lon_bin"), ["lat_bin", "lon_bin"]).select(
        "zone_lat_bin", "zone_lon_bin", F.unix_micros("reading_ts").alias("start_us"), F.unix_micros("next_ts").alias("end_us"), F.lit(1).alias("vehicles"))
    return peak_levels(spans, ["zone_lat_bin", "zone_lon_bin"], "vehicles").select(
        "zone_lat_bin", "zone_lon_bin", F.col("vehicles").alias("peak_vehicles"), F.timestamp_micros("first_us").alias("peak_start"),
        (F.col("held_us") / F.lit(MICROS_PER_SECOND)).alias("peak_seconds"))
