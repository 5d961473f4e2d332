"""Hand-worked dwell cases, empty input, and the dwell law."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from telemark.operators import dwell as ops
from telemark.plans import dwell as jobs
from telemark.schemas import VEHICLE_TELEMETRY

T0 = dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


def _fix(vin, minutes, lat, lon, seq):
    return (vin, None if minutes is None else T0 + dt.timedelta(minutes=minutes), lat, lon, T0, seq)


def test_hand_worked_dwell(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        _fix("A", 0, 0.00045, -0.0009, 1),  # cell (0, -1), west of Greenwich
        _fix("A", 18, 0.00135, 0.0009, 2),  # cell (1, 0): gets 18 min -> 120 min
        _fix("A", 30, None, 0.0009, 3),  # invalid: skipped, the interval spans it
        _fix("A", 138, 0.00045, -0.0009, 4),  # back in (0, -1); the last fix adds nothing
        _fix("A", 138, 0.00045, -0.0009, 4),  # a repeated delivery adds zero
        _fix(None, 0, 0.0, 0.0, 5),  # null vin is one vehicle of its own
        _fix(None, 60, 0.0, 0.0, 6),
    ]
    fixes = spark.createDataFrame(rows, VEHICLE_TELEMETRY)
    dwell = ops.cell_dwell(ops.fix_intervals(ops.grid_bins(fixes)))
    got = {(r.vin, r.lat_bin, r.lon_bin): r.seconds_parked for r in dwell.collect()}
    assert got == {("A", 0, -1): 1080.0 + 0.0, ("A", 1, 0): 7200.0, (None, 0, 0): 3600.0}
    report = ops.dwell_report(ops.origin_offsets(dwell, ops.origin_cell(ops.cell_totals(dwell))))
    by_cell = {(r.vin, r.lat_100m, r.lon_100m): r for r in report.collect()}
    a = by_cell[("A", Decimal("0.0000000"), Decimal("-0.0018000"))]
    # 1080 s is 0.3000 h and 0.013 days; the origin is cell (1, 0), 100 m per bin
    assert (a.hours_parked, a.days_parked) == (Decimal("0.3000"), Decimal("0.013"))
    assert (a.delta_x_m, a.delta_y_m, a.distance_m) == (-100, -100, 141)
    assert a.origin_lat_100m == Decimal("0.0013500") and a.origin_lon_100m == Decimal("0.0009000")
    kept = ops.significant_dwell(report).count()
    assert kept == 3


def test_dwell_law_per_vehicle(spark, sf001):
    summary = jobs.vehicle_dwell_summary(spark, sf001)
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1e6
    assert summary.filter(F.abs(F.col("total_seconds") - span) > 1e-6).count() == 0


def test_empty_input_gives_empty_map_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], VEHICLE_TELEMETRY).write.parquet(os.path.join(root, "vehicle_telemetry.parquet"))
    table = jobs.dwell_map(spark, root, output=os.path.join(root, "map"))
    assert table.count() == 0 and "wkt" in table.columns
    rng = jobs.dwell_value_range(spark, root).collect()
    assert [(r.lo, r.hi) for r in rng] == [(0.0, 1.0)]
