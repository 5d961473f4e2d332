"""Energy-dashboard jobs over ``meter_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.identity import small_letters
from telemark.operators import energy as ops
from telemark.operators import profiles, sweep
from telemark.session import use_utc
from telemark.sources import read_table

# Reference instant of the packaged dashboard views; pass ``as_of`` for others.
DASHBOARD_AS_OF = "2025-01-25T00:00:00+00:00"
# Closed range shown by the packaged time-slice view.
SLICE_LO = "2025-01-18T00:00:00+00:00"
SLICE_HI = "2025-01-21T00:00:00+00:00"
# First local hour of the packaged week-ahead forecast.
FORECAST_START = "2025-01-18T00:00:00"


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ops.conform_readings(read_table(spark, root, "meter_readings"))


def _held(spark: SparkSession, root: str) -> DataFrame:
    return ops.power_series(_readings(spark, root))


def conform_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings: counters renamed, NaN made null, timeless rows dropped."""
    return _readings(spark, root)


def recent_readings(spark: SparkSession, root: str, as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """Readings of the last 14 days before ``as_of``, with no upper bound."""
    return ops.recent_readings(_readings(spark, root), as_of)


def time_slice(spark: SparkSession, root: str, lo: str = SLICE_LO, hi: str = SLICE_HI) -> DataFrame:
    """Readings inside a closed time range."""
    return ops.time_slice(_readings(spark, root), lo, hi)


def counter_delta(spark: SparkSession, root: str) -> DataFrame:
    """Hours since the previous reading and the reset-aware energy step."""
    return ops.counter_delta(_readings(spark, root)).select(
        "home_id", "seq", "ts", "e_daily", "dt_h", "de"
    )


def raw_power(spark: SparkSession, root: str) -> DataFrame:
    """Raw average power between consecutive readings."""
    return ops.raw_power(ops.counter_delta(_readings(spark, root))).select(
        "home_id", "seq", "ts", "dt_h", "de", "raw_kw"
    )


def hold_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Spike-held power over each home's whole history."""
    return _held(spark, root).select("home_id", "seq", "ts", "raw_kw", "p_kw")


def first_homes(spark: SparkSession, root: str, as_of: str = DASHBOARD_AS_OF, n: int = ops.HOMES_SHOWN) -> DataFrame:
    """The first n (home, name) pairs by name among recent readings."""
    return ops.first_homes(ops.recent_readings(_readings(spark, root), as_of), n)


def home_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label per home."""
    return ops.home_labels(_readings(spark, root))


def home_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last time and the latest lifetime total per home."""
    return ops.home_summary(_readings(spark, root))


def quick_range(spark: SparkSession, root: str, label: str = "7d") -> DataFrame:
    """Each home's readings within a quick range before its latest reading."""
    return ops.quick_range(_readings(spark, root), label).select(
        "ts", "home_id", "home_name", "e_daily", "e_total", "seq"
    )


def _chosen(cut: DataFrame, n: int) -> DataFrame:
    """Readings of the first ``n`` homes; the home list has at most ``n`` rows."""
    homes = ops.first_homes(cut, n).select("home_id").distinct()
    return cut.join(F.broadcast(homes), on="home_id", how="left_semi")


def report_table(readings: DataFrame, as_of: str = DASHBOARD_AS_OF, n: int = ops.HOMES_SHOWN, label: str = "7d") -> DataFrame:
    """Labelled, spike-held power of the first ``n`` homes over a quick range.

    Homes are chosen before power is computed; power is computed over the
    look-back window, then sliced to the quick range.
    """
    chosen = _chosen(ops.recent_readings(readings, as_of), n)
    labelled = ops.power_series(chosen).join(ops.home_labels(chosen), on="home_id")
    return ops.quick_range(labelled, label).select("home_id", "label", "ts", "seq", "e_daily", "raw_kw", "p_kw")


def cards_table(readings: DataFrame, as_of: str = DASHBOARD_AS_OF, n: int = ops.HOMES_SHOWN) -> DataFrame:
    """Label, time span and latest lifetime total of the first ``n`` homes."""
    chosen = _chosen(ops.recent_readings(readings, as_of), n)
    return ops.home_summary(chosen).join(ops.home_labels(chosen), on="home_id").select(
        "home_id", "label", "first_ts", "last_ts", "latest_total", "latest_total_text"
    )


def energy_report(
    spark: SparkSession,
    root: str,
    as_of: str = DASHBOARD_AS_OF,
    n: int = ops.HOMES_SHOWN,
    label: str = "7d",
) -> DataFrame:
    """Labelled, spike-held power series of the dashboard's homes over a quick range.

    Only the look-back window is read (the time filter reaches the scan).
    """
    return report_table(_readings(spark, root), as_of, n, label)


def home_cards(spark: SparkSession, root: str, as_of: str = DASHBOARD_AS_OF, n: int = ops.HOMES_SHOWN) -> DataFrame:
    """Label, time span and latest lifetime total of each dashboard home."""
    return cards_table(_readings(spark, root), as_of, n)


def meter_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per home counts of missing, repeated, conflicting, future-stamped and late readings."""
    use_utc(spark)
    return ops.meter_quality(read_table(spark, root, "meter_readings"))


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_energy(ops.counter_delta(_readings(spark, root)))


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per home and local day."""
    return ops.daily_energy(ops.counter_delta(_readings(spark, root)))


def hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per home and local wall-clock hour."""
    return _hourly(spark, root)


def daily_peak_power(spark: SparkSession, root: str) -> DataFrame:
    """Highest held power per home and local day, and when it first occurred."""
    return ops.daily_peaks(_held(spark, root))


def meter_reset_events(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of a home's daily counter."""
    return ops.reset_events(_readings(spark, root))


def rejected_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose raw rate the spike hold replaced."""
    return ops.rejected_spikes(_held(spark, root)).select("home_id", "seq", "ts", "raw_kw", "p_kw")


def home_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name each home has carried, with first and last time seen."""
    return ops.name_history(_readings(spark, root))


def meter_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Outages: consecutive readings more than an hour apart."""
    return ops.meter_gaps(_readings(spark, root))


def approx_power_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of held power per home."""
    return ops.power_quantiles(_held(spark, root))


def consumption_forecast(spark: SparkSession, root: str, start: str = FORECAST_START) -> DataFrame:
    """Week-ahead hourly energy forecast per home."""
    return profiles.hourly_forecast(_hourly(spark, root), start)


def meter_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Hourly energy scored against each home's usual pattern."""
    return profiles.anomaly_scores(_hourly(spark, root))



def meter_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each home's typical energy per local weekday and hour."""
    return profiles.load_profile(_hourly(spark, root))


def _homes(spark: SparkSession, root: str) -> DataFrame:
    """Readings with ids in small letters, so that no home is two."""
    return _readings(spark, root).withColumn("home_id", small_letters(F.col("home_id")))


def combined_load(spark: SparkSession, root: str) -> DataFrame:
    """Load of all meters together per UTC hour, to find the peak that they share."""
    return sweep.combined_load(ops.power_series(_homes(spark, root)))


def meter_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each home's daily energy by both of its counters, to find energy missed or counted twice."""
    return ops.reconciliation(ops.counter_delta(_homes(spark, root)))


def grid_fee_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each home's three highest hourly loads on different days of a month, which sets the capacity part of its grid fee.

    Readings stamped more than a day after they arrived are left out.
    """
    use_utc(spark)
    sound = read_table(spark, root, "meter_readings").where(F.col("ts") <= F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    readings = ops.conform_readings(sound).withColumn("home_id", small_letters(F.col("home_id")))
    return sweep.monthly_peaks(ops.power_series(readings))
