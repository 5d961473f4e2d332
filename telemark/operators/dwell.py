"""Vehicle dwell: how long each vehicle spent in each grid cell.

A vehicle's valid fixes are ordered by time; the whole gap from one fix to the
next is credited to the earlier fix's cell ("parked" means any time at all).
Dwell is summed in integer microseconds, so totals are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.operators.sequence import day_bucket, neighbour, top_rows

# Grid cell size in degrees: about 100 m north-south, and 100 m east-west
# near latitude 60.
LAT_STEP = 0.0009
LON_STEP = 0.0018
# Metres counted per grid step on both axes when measuring offsets.
CELL_METRES = 100
# Rounded hours a vehicle-cell row needs to count as a significant stop.
MIN_HOURS = 0.3

MICROS_PER_SECOND = 1_000_000


def _not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.when(~F.isnan(c), c)


def conform_telemetry(fixes: DataFrame) -> DataFrame:
    """Typed fixes: rows without a time dropped, NaN coordinates made null.

    Everything else is copied as stored, repeated rows included.
    """
    return fixes.filter(F.col("reading_ts").isNotNull()).select(
        "vin",
        "reading_ts",
        nan_to_null(F.col("latitude")).alias("latitude"),
        nan_to_null(F.col("longitude")).alias("longitude"),
        "received_at",
        "seq",
    )


def valid_fix(df: DataFrame | None = None) -> Column:
    """A fix is valid with a time and a position, neither coordinate NaN."""
    return (
        F.col("reading_ts").isNotNull() & _not_nan(F.col("latitude")) & _not_nan(F.col("longitude"))
    )


def grid_bins(fixes: DataFrame, lat_step: float = LAT_STEP, lon_step: float = LON_STEP) -> DataFrame:
    """Valid fixes with their grid cell; floor, so cells west or south of zero are negative."""
    return fixes.filter(valid_fix()).select(
        "vin",
        "reading_ts",
        "latitude",
        "longitude",
        "seq",
        F.floor(F.col("latitude") / F.lit(lat_step)).alias("lat_bin"),
        F.floor(F.col("longitude") / F.lit(lon_step)).alias("lon_bin"),
    )


def fix_intervals(binned: DataFrame) -> DataFrame:
    """Each valid fix with the time of the same vehicle's next valid fix (``next_ts``).

    Fixes are ordered by reading time then ``seq``; the last fix has no next.
    """
    narrow = binned.select("vin", "seq", "reading_ts", "latitude", "longitude", "lat_bin", "lon_bin")
    return neighbour(
        narrow,
        keys=["vin"],
        order=["reading_ts", "seq"],
        carry=["reading_ts"],
        bucket=day_bucket(F.col("reading_ts")),
        direction="next",
    ).withColumnRenamed("next_reading_ts", "next_ts")


def interval_micros() -> Column:
    """Length of a fix's interval in microseconds (null for a vehicle's last fix)."""
    return F.unix_micros(F.col("next_ts")) - F.unix_micros(F.col("reading_ts"))


def cell_dwell(intervals: DataFrame) -> DataFrame:
    """Dwell per (vin, lat_bin, lon_bin): ``dwell_us`` exact, ``seconds_parked`` as double."""
    return (
        intervals.filter(F.col("next_ts").isNotNull())
        .groupBy("vin", "lat_bin", "lon_bin")
        .agg(F.sum(interval_micros()).alias("dwell_us"))
        .withColumn("seconds_parked", F.col("dwell_us") / F.lit(MICROS_PER_SECOND))
    )


def cell_totals(dwell: DataFrame) -> DataFrame:
    """Dwell per cell over the whole fleet, with the number of vehicles owning time there."""
    return (
        dwell.groupBy("lat_bin", "lon_bin")
        .agg(F.sum("dwell_us").alias("total_us"), F.count(F.lit(1)).alias("vehicles"))
        .withColumn("total_seconds", F.col("total_us") / F.lit(MICROS_PER_SECOND))
    )


def _decimal_scale(bins: Column, step: float, offset: Decimal = Decimal(0)) -> Column:
    """bins * step (+ offset) computed exactly in decimals, as DECIMAL(10,7)."""
    exact = bins.cast("decimal(20,0)") * F.lit(Decimal(repr(step)))
    if offset:
        exact = exact + F.lit(offset)
    return exact.cast("decimal(10,7)")


def origin_cell(totals: DataFrame, lat_step: float = LAT_STEP, lon_step: float = LON_STEP) -> DataFrame:
    """The single busiest cell (ties to the smallest lat_bin, then lon_bin) and its centre.

    A global top-1: each task keeps its best row and only those meet, so the
    result is one row whatever the table size.
    """
    best = totals.orderBy(F.desc("total_us"), "lat_bin", "lon_bin").limit(1)
    return best.select(
        F.col("lat_bin").alias("origin_lat_bin"),
        F.col("lon_bin").alias("origin_lon_bin"),
        "total_us",
        "total_seconds",
        _decimal_scale(F.col("lat_bin"), lat_step, Decimal(repr(lat_step)) / 2).alias("origin_lat_100m"),
        _decimal_scale(F.col("lon_bin"), lon_step, Decimal(repr(lon_step)) / 2).alias("origin_lon_100m"),
    )


def origin_offsets(dwell: DataFrame, origin: DataFrame, cell_m: int = CELL_METRES) -> DataFrame:
    """Dwell rows with east/north offsets and rounded distance, in metres, from the origin.

    ``origin`` is the one-row result of :func:`origin_cell`; it enters the
    plan as one scalar subquery (a struct), so the dwell rows need no join and
    the plan stays lazy. There is an origin whenever there is a dwell row.
    """
    best = origin.select(
        F.struct("origin_lat_bin", "origin_lon_bin", "origin_lat_100m", "origin_lon_100m").alias("o")
    ).scalar()
    with_origin = dwell.withColumn("_o", best)
    dx = (F.col("lon_bin") - F.col("_o.origin_lon_bin")) * cell_m
    dy = (F.col("lat_bin") - F.col("_o.origin_lat_bin")) * cell_m
    return with_origin.withColumns(
        {
            "origin_lat_bin": F.col("_o.origin_lat_bin"),
            "origin_lon_bin": F.col("_o.origin_lon_bin"),
            "origin_lat_100m": F.col("_o.origin_lat_100m"),
            "origin_lon_100m": F.col("_o.origin_lon_100m"),
            "delta_x_m": dx.cast("long"),
            "delta_y_m": dy.cast("long"),
            "distance_m": F.round(F.sqrt(dx * dx + dy * dy)).cast("long"),
        }
    ).drop("_o")


def hours_decimal(micros_col: str) -> Column:
    """Hours rounded half away from zero to 4 places, as DECIMAL(14,4)."""
    return (
        F.expr(f"({micros_col} + 180000) div 360000").cast("decimal(14,0)") * F.lit(Decimal("0.0001"))
    ).cast("decimal(14,4)")


def days_decimal(micros_col: str) -> Column:
    """Days rounded half away from zero to 3 places, as DECIMAL(10,3)."""
    return (
        F.expr(f"({micros_col} + 43200000) div 86400000").cast("decimal(10,0)") * F.lit(Decimal("0.001"))
    ).cast("decimal(10,3)")


def dwell_report(offsets: DataFrame, lat_step: float = LAT_STEP, lon_step: float = LON_STEP) -> DataFrame:
    """Per vehicle and cell: corner, origin centre, seconds, rounded hours and days, offsets."""
    return offsets.select(
        "vin",
        _decimal_scale(F.col("lat_bin"), lat_step).alias("lat_100m"),
        _decimal_scale(F.col("lon_bin"), lon_step).alias("lon_100m"),
        "origin_lat_100m",
        "origin_lon_100m",
        "seconds_parked",
        hours_decimal("dwell_us").alias("hours_parked"),
        days_decimal("dwell_us").alias("days_parked"),
        "delta_x_m",
        "delta_y_m",
        "distance_m",
        "lat_bin",
        "lon_bin",
        "dwell_us",
    )


def significant_dwell(report: DataFrame, min_hours: float = MIN_HOURS) -> DataFrame:
    """Report rows whose rounded hours reach ``min_hours`` (inclusive)."""
    return report.filter(F.col("hours_parked") >= F.lit(Decimal(repr(min_hours))))


def cell_polygons(report: DataFrame, lat_step: float = LAT_STEP, lon_step: float = LON_STEP) -> DataFrame:
    """Closed ring SW, SE, NE, NW, SW of each row's cell as (lon, lat), and its WKT."""
    x, y = F.col("lon_100m"), F.col("lat_100m")
    dx, dy = F.lit(Decimal(repr(lon_step))), F.lit(Decimal(repr(lat_step)))
    corners = [(x, y), (x + dx, y), (x + dx, y + dy), (x, y + dy), (x, y)]
    points = [(lon.cast("decimal(10,7)"), lat.cast("decimal(10,7)")) for lon, lat in corners]
    ring = F.array(*[F.struct(lon.alias("lon"), lat.alias("lat")) for lon, lat in points])
    text = F.concat(
        F.lit("POLYGON (("),
        F.concat_ws(
            ", ",
            *[F.format_string("%.7f %.7f", lon.cast("double"), lat.cast("double")) for lon, lat in points],
        ),
        F.lit("))"),
    )
    return report.withColumns({"ring": ring, "wkt": text})


def value_range(df: DataFrame, col: str) -> DataFrame:
    """(lo, hi) of a column for a colour scale, widened to (lo, lo + 1) when degenerate.

    With no finite values lo is 0. Always one row.
    """
    agg = df.agg(F.min(F.col(col).cast("double")).alias("mn"), F.max(F.col(col).cast("double")).alias("mx"))
    finite_mn = F.col("mn").isNotNull() & ~F.isnan("mn") & (F.abs("mn") != F.lit(float("inf")))
    finite_mx = F.col("mx").isNotNull() & ~F.isnan("mx") & (F.abs("mx") != F.lit(float("inf")))
    lo = F.when(finite_mn, F.col("mn")).otherwise(F.lit(0.0))
    good = finite_mn & finite_mx & (F.col("mn") < F.col("mx"))
    return agg.select(
        lo.alias("lo"), F.when(good, F.col("mx")).otherwise(lo + 1.0).alias("hi")
    )


def busiest_cells(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cells with the most fleet dwell, ranked 1..k (ties by lat_bin, lon_bin)."""
    ordering = [F.desc("total_us"), F.asc("lat_bin"), F.asc("lon_bin")]
    return top_rows(totals, k, ordering, ["lat_bin", "lon_bin"]).select(
        "rank", "lat_bin", "lon_bin", "total_seconds", "vehicles"
    )


def last_positions(binned: DataFrame) -> DataFrame:
    """Per vehicle, the valid fix with the greatest reading time, then the greatest seq.

    An aggregate, not a window: map-side partial aggregation keeps a busy
    vehicle from landing on one task.
    """
    latest = F.max_by(
        F.struct("reading_ts", "latitude", "longitude", "seq"), F.struct("reading_ts", "seq")
    )
    return binned.groupBy("vin").agg(latest.alias("p")).select(
        "vin", "p.reading_ts", "p.latitude", "p.longitude", "p.seq"
    )


def home_cells(dwell: DataFrame) -> DataFrame:
    """Each vehicle's most-used cell and that cell's share of its dwell."""
    best = F.max_by(
        F.struct("lat_bin", "lon_bin", "dwell_us", "seconds_parked"),
        F.struct(F.col("dwell_us"), -F.col("lat_bin"), -F.col("lon_bin")),
    )
    per_vehicle = dwell.groupBy("vin").agg(best.alias("b"), F.sum("dwell_us").alias("total_us"))
    total_seconds = F.col("total_us") / F.lit(MICROS_PER_SECOND)
    return per_vehicle.select(
        "vin",
        "b.lat_bin",
        "b.lon_bin",
        "b.seconds_parked",
        F.when(F.col("total_us") > 0, F.col("b.seconds_parked") / total_seconds).alias("share"),
    )


def vehicle_summary(intervals: DataFrame) -> DataFrame:
    """Per vehicle: valid fixes, first and last time, cells owning time, total dwell."""
    owned = F.col("next_ts").isNotNull()
    return intervals.groupBy("vin").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        F.count_distinct(F.when(owned, F.struct("lat_bin", "lon_bin"))).alias("cells"),
        (F.coalesce(F.sum(interval_micros()), F.lit(0)) / F.lit(MICROS_PER_SECOND)).alias("total_seconds"),
    )


def vin_identity() -> Column:
    """A non-null value per vehicle in which a null vin is one vehicle of its own."""
    return F.struct(F.col("vin").isNull().alias("n"), F.col("vin").alias("v"))


def distance_bands(offsets: DataFrame, band_m: int = 500) -> DataFrame:
    """Fleet dwell, vehicles and cells by distance band from the origin cell."""
    band = (F.floor(F.col("distance_m") / F.lit(band_m)) * band_m).cast("long")
    return offsets.groupBy(band.alias("band_m")).agg(
        (F.sum("dwell_us") / F.lit(MICROS_PER_SECOND)).alias("total_seconds"),
        F.count_distinct(vin_identity()).alias("vehicles"),
        F.count_distinct(F.struct("lat_bin", "lon_bin")).alias("cells"),
    )


def telemetry_quality(fixes: DataFrame) -> DataFrame:
    """Per vehicle counts of each kind of defective or late row (a row may count twice).

    Copies share ``seq``, so distinct rows are distinct ``seq`` values.
    """
    ts, lat, lon = F.col("reading_ts"), F.col("latitude"), F.col("longitude")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    no_clock = F.timestamp_seconds(F.lit(31536000))  # 1971-01-01 00:00 UTC
    return fixes.groupBy("vin").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("seq")).alias("repeats"),
        count_if(ts.isNull()).alias("null_ts"),
        count_if(lat.isNull() | lon.isNull()).alias("null_position"),
        count_if(F.isnan(lat) | F.isnan(lon)).alias("nan_position"),
        count_if((lat == 0) & (lon == 0)).alias("zero_position"),
        count_if(ts < no_clock).alias("no_clock"),
        count_if(
            ts.isNotNull()
            & (F.unix_micros(F.col("received_at")) - F.unix_micros(ts) > F.lit(3_600_000_000))
        ).alias("late"),
    )


def approx_vehicles_per_cell(intervals: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct vehicles owning time per cell, from mergeable HLL sketches.

    Sketches are built per task and merged, so no cell needs its vehicles
    listed in one place; a null vin counts as one vehicle.
    """
    key = F.concat(F.when(F.col("vin").isNull(), "0").otherwise("1"), F.coalesce("vin", F.lit("")))
    return (
        intervals.filter(F.col("next_ts").isNotNull())
        .groupBy("lat_bin", "lon_bin")
        .agg(F.hll_sketch_agg(key, lg_config_k).alias("sk"))
        .select("lat_bin", "lon_bin", F.hll_sketch_estimate("sk").cast("double").alias("vehicles_est"))
    )
