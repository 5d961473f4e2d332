"""Merging batches: the latest arrival wins, reruns change nothing, order does not matter."""

import datetime as dt
import tempfile

from telemark.plans import ingest

T0 = dt.datetime(2024, 3, 30, 23, 0, tzinfo=dt.timezone.utc)
METER = "ts timestamp, home_id string, home_name string, accumulated_consumption double, last_meter_consumption double, received_at timestamp, seq long"


def _meter_rows():
    h = dt.timedelta(hours=1)
    return [
        (T0, "a", "Home", 1.0, 10.0, T0 + h, 1),
        (T0, "a", "Home", 2.0, 11.0, T0 + 3 * h, 2),  # same key, later arrival wins
        (T0, "a", "Home", 2.0, 11.0, T0 + 3 * h, 2),  # repeated delivery
        (T0 + h, "a", None, float("nan"), 12.0, T0 + 2 * h, 3),
        (None, "a", "Home", 3.0, 13.0, T0 + 2 * h, 4),  # no time: skipped
        (T0 + 25 * h, "A", "Home", 4.0, 14.0, T0 + 26 * h, 5),
    ]


def _run(spark, rows, batches):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/meters"
    for i, idx in enumerate(batches):
        part = spark.createDataFrame([rows[j] for j in idx], METER)
        ingest.merge_meter_batch(spark, part, table, f"b{i}")
    return table


def _state(spark, table):
    return sorted(
        (r.home_id, r.ts, r.seq, r.accumulated_consumption) for r in ingest.read_upserted_meters(spark, table).collect()
    )


def test_latest_arrival_wins_whatever_the_batches(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _meter_rows()
    one = _state(spark, _run(spark, rows, [range(6)]))
    split = _state(spark, _run(spark, rows, [[1, 2, 5], [0, 3], [4]]))
    assert one == split
    assert [(h, s, a) for h, _, s, a in one] == [("A", 5, 4.0), ("a", 2, 2.0), ("a", 3, None)]


def test_rerun_of_a_batch_changes_nothing(spark):
    rows = _meter_rows()
    table = _run(spark, rows, [[0, 1], [2, 3]])
    before = _state(spark, table)
    late = spark.createDataFrame([rows[0]], METER)
    assert ingest.merge_meter_batch(spark, late, table, "b0") is False
    assert _state(spark, table) == before


def test_telemetry_merge_keeps_one_row_per_seq(spark):
    schema = "vin string, reading_ts timestamp, latitude double, longitude double, received_at timestamp, seq long"
    rows = [("v", T0, 60.0, 5.0, T0, 1), ("v", T0, 60.0, 5.0, T0, 1), (None, None, float("nan"), None, T0, 2)]
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fixes"
    ingest.merge_telemetry_batch(spark, spark.createDataFrame(rows[:2], schema), table, "b0")
    ingest.merge_telemetry_batch(spark, spark.createDataFrame(rows[1:], schema), table, "b1")
    got = sorted(r.seq for r in ingest.read_upserted_telemetry(spark, table).collect())
    assert got == [1, 2]


def test_thinned_archive_keeps_the_other_frames_byte_for_byte(spark, odd, tmp_path):
    removed = ingest.thin_frame_archive(spark, odd, output=str(tmp_path))
    before = spark.read.parquet(f"{odd}/images.parquet")
    gone = {row.seq for row in removed.collect()}
    left = [tuple(row) for row in before.collect() if row.seq not in gone]
    assert gone and sorted(map(tuple, spark.read.parquet(f"{tmp_path}/images").collect()), key=repr) == sorted(left, key=repr)
