"""Streaming results equal the batch results once every row has arrived, late rows included."""

import datetime as dt
import random
import tempfile

from telemark.operators import dwell as dwell_ops
from telemark.operators import energy as energy_ops
from telemark.schemas import METER_READINGS, VEHICLE_TELEMETRY
from telemark.streaming import incremental, jobs

T0 = dt.datetime(2024, 5, 1, 22, 0, tzinfo=dt.timezone.utc)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _fixes():
    # (vin, minutes, lat, lon, arrival minutes, seq); the late fix at 1500 splits an interval
    raw = [
        ("v1", 0, 60.0000, 5.0000, 1, 1), ("v1", 90, 60.0100, 5.0000, 91, 2), ("v1", 1600, 60.0200, 5.0100, 1601, 3),
        ("v1", 3000, 60.0000, 5.0000, 3001, 4), ("v1", 1500, 60.0300, 5.0300, 3100, 5), ("v1", 1500, 60.0300, 5.0300, 3100, 5),
        (None, 10, 59.0, -0.1, 11, 6), (None, 2000, 59.0, -0.1, 2001, 7), ("v2", 5, None, 5.0, 6, 8),
        ("v2", 40, 61.0, 6.0, 3050, 9), ("v2", 2500, 61.0005, 6.0, 2501, 10),
    ]
    return [(v, _at(m), la, lo, _at(a), s) for v, m, la, lo, a, s in raw]


def _dirs():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return base + "/landing", base + "/output", base + "/checkpoint"


def test_cell_dwell_stream_equals_batch(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _fixes()
    landing, output, checkpoint = _dirs()
    ordered = sorted(rows, key=lambda r: (r[4], r[5]))
    spark.createDataFrame(ordered[:6], VEHICLE_TELEMETRY).coalesce(1).write.parquet(landing)
    incremental.run_cell_dwell(spark, landing, output, checkpoint)
    spark.createDataFrame(ordered[6:], VEHICLE_TELEMETRY).coalesce(1).write.mode("append").parquet(landing)
    got = incremental.run_cell_dwell(spark, landing, output, checkpoint)
    batch = dwell_ops.cell_dwell(dwell_ops.fix_intervals(dwell_ops.grid_bins(spark.createDataFrame(rows, VEHICLE_TELEMETRY))))
    want = batch.select("vin", "lat_bin", "lon_bin", "seconds_parked")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_power_stream_equals_batch(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    steps = [(0, 0.0), (60, 1.0), (120, 30.0), (180, 3.0), (240, 3.5), (1500, 0.5), (1560, 1.0), (1620, 1.2)]
    rows = [(_at(m), "h", "Home", e, 100.0 + e, _at(m + 1), i) for i, (m, e) in enumerate(steps)]
    # a late reading inside the first day arrives after the second day
    rows.append((_at(150), "h", "Home", 2.0, 102.0, _at(1700), 99))
    rows.append((_at(30), "g", None, float("nan"), None, _at(31), 100))
    landing, output, checkpoint = _dirs()
    ordered = sorted(rows, key=lambda r: (r[5], r[6]))
    spark.createDataFrame(ordered[:7], METER_READINGS).coalesce(1).write.parquet(landing)
    incremental.run_power(spark, landing, output, checkpoint)
    spark.createDataFrame(ordered[7:], METER_READINGS).coalesce(1).write.mode("append").parquet(landing)
    got = incremental.run_power(spark, landing, output, checkpoint)
    want = energy_ops.power_series(energy_ops.conform_readings(spark.createDataFrame(rows, METER_READINGS)))
    want = want.select("home_id", "seq", "ts", "raw_kw", "p_kw")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_late_readings_recompute_only_the_days_they_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rnd = random.Random(4)
    rows, seq = [], 0
    for home in ("a", "b", None):
        total = 0.0
        for hour in range(0, 24 * 12, 4):
            total = total + rnd.choice([1.0, 2.0, 3.0, 90.0]) if hour % 24 else 0.5
            rows.append((_at(60 * hour), home, "Home", total if rnd.random() > 0.1 else None, total, _at(60 * hour + 1), seq))
            seq += 1
    rnd.shuffle(rows)
    landing, output, checkpoint = _dirs()
    timeless = [(None, "a", "Home", 1.0, 1.0, _at(0), 1000)]
    for part in (timeless, rows[:150], rows[150:200], rows[200:]):
        spark.createDataFrame(part, METER_READINGS).coalesce(1).write.mode("append").parquet(landing)
        got = incremental.run_power(spark, landing, output, checkpoint)
        if part is timeless:
            assert got.count() == 0
    want = energy_ops.power_series(energy_ops.conform_readings(spark.createDataFrame(rows, METER_READINGS))).select("home_id", "seq", "ts", "raw_kw", "p_kw")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # A reading long before all others changes its own day and the next, and later ones only until the held value is the same again.
    day = spark.read.parquet(output + "/power").filter("home_id = 'b'").agg({"ts": "min"}).first()[0].replace(tzinfo=dt.timezone.utc)
    spark.createDataFrame([(day - dt.timedelta(days=400), "b", "Home", 1.0, 1.0, _at(0), 2000)], METER_READINGS).coalesce(1).write.mode("append").parquet(landing)
    incremental.run_power(spark, landing, output, checkpoint)
    chunks = spark.read.parquet(output + "/starts").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert chunks[-1]["count"] <= 3


def test_watermarked_counts_set_late_rows_aside(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        ("v", _at(0), 60.0, 5.0, _at(1), 1),
        ("v", _at(300), 60.0, 5.0, _at(301), 2),
        ("v", _at(100), 60.0, 5.0, _at(302), 3),  # 200 min behind the newest: late
        ("v", _at(200), 60.0, 5.0, _at(303), 4),  # 100 min behind: counted
        ("v", _at(400), None, 5.0, _at(304), 5),  # invalid: ignored, moves nothing
    ]
    landing, output, checkpoint = _dirs()
    spark.createDataFrame(rows, VEHICLE_TELEMETRY).coalesce(1).write.parquet(landing)
    got = jobs.run_hourly_fixes_watermarked(spark, landing, output, checkpoint)
    counted = sorted((r.hour_start, r.n) for r in got.collect())
    assert [n for _, n in counted] == [1, 1, 1]
    late = spark.read.parquet(output + "/late").select("seq").collect()
    assert [r.seq for r in late] == [3]


def test_files_that_share_their_arrival_times_are_judged_as_one_batch(spark):
    # The late row lands in the first file, the row that makes it late in the second.
    rows = [("v", _at(100), 60.0, 5.0, _at(302), 3), ("v", _at(300), 60.0, 5.0, _at(301), 2), ("v", _at(310), 60.0, 5.0, _at(303), 4)]
    landing, output, checkpoint = _dirs()
    for row in rows:
        spark.createDataFrame([row], VEHICLE_TELEMETRY).coalesce(1).write.mode("append").parquet(landing)
    got = jobs.run_hourly_fixes_watermarked(spark, landing, output, checkpoint, files_per_batch=None)
    assert sum(r.n for r in got.collect()) == 2
    assert [r.seq for r in spark.read.parquet(output + "/late").collect()] == [3]


def test_fixes_that_land_hours_out_of_order_are_stored_once(spark):
    landing, output, checkpoint = _dirs()
    fix = lambda seq, arrival: ("v1", _at(seq), 60.0, 5.0, _at(arrival), seq)
    for rows in ([fix(1, 300), fix(2, 301)], [fix(3, 10), fix(4, 11), fix(1, 300)], [fix(5, 302), fix(3, 10)]):
        spark.createDataFrame(rows, VEHICLE_TELEMETRY).coalesce(1).write.mode("append").parquet(landing)
        stored = jobs.run_ingest_telemetry(spark, landing, output, checkpoint)
    assert sorted(row.seq for row in stored.collect()) == [1, 2, 3, 4, 5]
