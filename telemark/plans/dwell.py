"""Vehicle-map jobs over ``vehicle_telemetry``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators import dwell as ops
from telemark.operators import sharing, stops, sweep, zones
from telemark.session import Scratch, use_utc, work_path
from telemark.sources import read_table

REPORT_COLUMNS = [
    "vin",
    "lat_100m",
    "lon_100m",
    "origin_lat_100m",
    "origin_lon_100m",
    "seconds_parked",
    "hours_parked",
    "days_parked",
    "delta_x_m",
    "delta_y_m",
    "distance_m",
]


def _fixes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "vehicle_telemetry")


def _intervals(spark: SparkSession, root: str) -> DataFrame:
    return ops.fix_intervals(ops.grid_bins(_fixes(spark, root)))


def _cell_dwell(spark: SparkSession, root: str) -> DataFrame:
    return ops.cell_dwell(_intervals(spark, root))


def _offsets(spark: SparkSession, root: str) -> DataFrame:
    dwell = _cell_dwell(spark, root)
    origin = ops.origin_cell(ops.cell_totals(dwell))
    return ops.origin_offsets(dwell, origin)


def _report(spark: SparkSession, root: str) -> DataFrame:
    return ops.dwell_report(_offsets(spark, root))


def conform_vehicle_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Typed fixes with NaN coordinates made null and timeless rows dropped."""
    return ops.conform_telemetry(_fixes(spark, root))


def grid_bins(spark: SparkSession, root: str) -> DataFrame:
    """Valid fixes with their 0.0009 x 0.0018 degree grid cell."""
    return ops.grid_bins(_fixes(spark, root))


def fix_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every valid fix with the time of the same vehicle's next valid fix."""
    return _intervals(spark, root).select("vin", "seq", "reading_ts", "lat_bin", "lon_bin", "next_ts")


def cell_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Time each vehicle spent in each cell, every gap credited to the earlier fix."""
    return _cell_dwell(spark, root).select("vin", "lat_bin", "lon_bin", "seconds_parked")


def cell_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fleet dwell per cell."""
    return ops.cell_totals(_cell_dwell(spark, root)).select("lat_bin", "lon_bin", "total_seconds")


def origin_cell(spark: SparkSession, root: str) -> DataFrame:
    """The busiest cell of the fleet and its centre."""
    totals = ops.cell_totals(_cell_dwell(spark, root))
    return ops.origin_cell(totals).select(
        "origin_lat_bin", "origin_lon_bin", "total_seconds", "origin_lat_100m", "origin_lon_100m"
    )


def origin_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offsets in metres from the busiest cell for every vehicle-cell row."""
    return _offsets(spark, root).select(
        "vin", "lat_bin", "lon_bin", "seconds_parked", "delta_x_m", "delta_y_m", "distance_m"
    )


def dwell_report(spark: SparkSession, root: str) -> DataFrame:
    """The full per-vehicle, per-cell dwell report, longest dwell first."""
    return _report(spark, root).select(*REPORT_COLUMNS).orderBy(F.desc("seconds_parked"))


def significant_dwell(spark: SparkSession, root: str, min_hours: float = ops.MIN_HOURS) -> DataFrame:
    """Report rows whose rounded hours reach the threshold."""
    return ops.significant_dwell(_report(spark, root), min_hours).select(*REPORT_COLUMNS)


def cell_polygons(spark: SparkSession, root: str, min_hours: float = ops.MIN_HOURS) -> DataFrame:
    """Ring and WKT polygon of every significant dwell cell."""
    kept = ops.significant_dwell(_report(spark, root), min_hours)
    return ops.cell_polygons(kept).select("vin", "lat_100m", "lon_100m", "hours_parked", "ring", "wkt")


def dwell_value_range(spark: SparkSession, root: str, min_hours: float = ops.MIN_HOURS) -> DataFrame:
    """Colour-scale bounds of hours_parked over the significant rows."""
    kept = ops.significant_dwell(_report(spark, root), min_hours)
    return ops.value_range(kept, "hours_parked")


def map_table(fixes: DataFrame, min_hours: float = ops.MIN_HOURS) -> DataFrame:
    """Significant dwell of each vehicle and cell, with offsets and the cell's polygon."""
    dwell = ops.cell_dwell(ops.fix_intervals(ops.grid_bins(fixes)))
    report = ops.dwell_report(ops.origin_offsets(dwell, ops.origin_cell(ops.cell_totals(dwell))))
    return ops.cell_polygons(ops.significant_dwell(report, min_hours)).select(*REPORT_COLUMNS, "wkt")


def dwell_map(
    spark: SparkSession,
    root: str,
    min_hours: float = ops.MIN_HOURS,
    output: str | None = None,
) -> DataFrame:
    """The vehicle map's table: significant dwell with offsets and cell polygons.

    Reads the fixes with their declared schema (failing on drift), drops
    invalid fixes before ordering, and writes the table to ``output``
    (default: the shared work folder), replacing the previous run's.
    """
    use_utc(spark)
    fixes = read_table(spark, root, "vehicle_telemetry", strict=True)
    path = output or work_path(spark, "dwell_map")
    map_table(fixes, min_hours).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def busiest_cells(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k cells with the most fleet dwell, with vehicle counts."""
    return ops.busiest_cells(ops.cell_totals(_cell_dwell(spark, root)), k)


def vehicle_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid position of every vehicle."""
    return ops.last_positions(ops.grid_bins(_fixes(spark, root)))


def vehicle_home_cell(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's most-used cell and its share of the vehicle's dwell."""
    return ops.home_cells(_cell_dwell(spark, root))


def vehicle_dwell_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: valid fixes, span, cells visited and total dwell."""
    return ops.vehicle_summary(_intervals(spark, root))


def dwell_distance_bands(spark: SparkSession, root: str, band_m: int = 500) -> DataFrame:
    """Fleet dwell by distance band from the busiest cell."""
    return ops.distance_bands(_offsets(spark, root), band_m)


def telemetry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle counts of defective and late rows."""
    return ops.telemetry_quality(_fixes(spark, root))


def approx_vehicles_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per cell from mergeable sketches."""
    return ops.approx_vehicles_per_cell(_intervals(spark, root))


def dwell_zones(spark: SparkSession, root: str, min_seconds: float = zones.BUSY_SECONDS) -> DataFrame:
    """Busy cells grouped into zones of touching cells."""
    totals = ops.cell_totals(_cell_dwell(spark, root))
    return zones.dwell_zones(totals, min_seconds).select(
        "lat_bin", "lon_bin", "total_seconds", "zone_lat_bin", "zone_lon_bin"
    )


def dwell_zone_totals(spark: SparkSession, root: str, min_seconds: float = zones.BUSY_SECONDS) -> DataFrame:
    """Dwell, size and vehicle count of every zone of touching busy cells."""
    # Written once: zones are found from it, and then their vehicles counted.
    dwell = Scratch(spark, "dwell").table(_cell_dwell(spark, root))
    return zones.zone_totals(dwell, zones.dwell_zones(ops.cell_totals(dwell), min_seconds))


def place_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's recurring parking places."""
    return zones.place_clusters(_intervals(spark, root))


def read_source_table(
    spark: SparkSession,
    root: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """The stored GPS fixes, exactly as stored, with their declared types.

    With ``url`` the table is read from that SQL store over JDBC in parallel
    ranges of ``seq`` (credentials only from ``properties``); otherwise from
    the Parquet files below ``root``, whose file splits are read in parallel.
    """
    from telemark.sources.jdbc import read_ranges

    use_utc(spark)
    if url:
        return read_ranges(spark, url, "vehicle_telemetry", "seq", num_partitions, properties, "vehicle_telemetry")
    return read_table(spark, root, "vehicle_telemetry")


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's trips between parking stops, with duration and path length."""
    from telemark.operators.trips import vehicle_trips as trips

    return trips(ops.grid_bins(_fixes(spark, root)))


def _zoned(spark: SparkSession, root: str) -> DataFrame:
    return zones.dwell_zones(ops.cell_totals(_cell_dwell(spark, root)))


def zone_peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """The most vehicles at once in each zone of busy cells, and when: how large a parking area has to be."""
    return sweep.zone_peaks(ops.fix_intervals(stops.known_fixes(_fixes(spark, root))), _zoned(spark, root))


def vehicle_stop_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long each vehicle stops at each place, parked or with the engine running: where to set a stop threshold."""
    ignition = read_table(spark, root, "vehicle_ignition")
    return stops.stop_durations(stops.known_fixes(_fixes(spark, root)), _zoned(spark, root), ignition)


def trip_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How often vehicles drive from each parking zone to each other one, and how long that takes."""
    return stops.trip_matrix(stops.known_fixes(_fixes(spark, root)), _zoned(spark, root))


def shareable_dwell_map(spark: SparkSession, root: str) -> DataFrame:
    """Fleet dwell in squares that each cover at least five vehicles, so that nobody's home shows outside the fleet."""
    return sharing.shareable_squares(ops.cell_dwell(ops.fix_intervals(stops.known_fixes(_fixes(spark, root)))))
