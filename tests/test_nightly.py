"""The nightly run publishes whole sets, made of what was loaded."""

import tempfile

import pytest

from telemark.plans import archive, dwell, energy, nightly
from telemark.schemas import TABLES


def _rows(df):
    return sorted(map(repr, df.collect()))


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_published_tables_equal_the_single_jobs_over_what_was_loaded(spark, odd):
    once, output = _folder(), _folder()
    for name in TABLES:
        rows = spark.read.parquet(f"{odd}/{name}.parquet").distinct()
        # Fixes of unknown vehicles are set aside by loading.
        (rows.where("vin is not null") if name == "vehicle_telemetry" else rows).write.parquet(f"{once}/{name}.parquet")
    counts = {row.table_name: row for row in nightly.nightly_refresh(spark, odd, output=output).collect()}
    single = {"dwell_map": dwell.dwell_map, "energy_report": energy.energy_report, "home_cards": energy.home_cards, "camera_start_view": archive.camera_start_view}
    for name, job in single.items():
        want = _rows(job(spark, once))
        assert _rows(nightly.published(spark, name, output)) == want
        assert tuple(counts[name]) == (name, None, None, None, len(want))
    for name in nightly.LOADS:
        raw = spark.read.parquet(f"{odd}/{name}.parquet")
        row = counts[name]
        assert (row.rows_read, row.rows_read - row.repeats) == (raw.count(), raw.select("seq").distinct().count())
        assert row.rows_written == nightly.published(spark, name, output).count()
    assert len(counts) == 7


def test_a_failed_run_leaves_the_old_set_and_empty_tables_are_fine(spark):
    output, empty, wrong = _folder(), _folder(), _folder()
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{wrong}/{name}.parquet")
    counts = nightly.nightly_refresh(spark, empty, output=output).collect()
    assert sorted(tuple(row)[1:] for row in counts if row.table_name in nightly.LOADS) == [(0, 0, 0, 0)] * 3
    assert [row.rows_written for row in counts] == [0] * 7
    before = nightly.published(spark, "counts", output).inputFiles()
    # Two different readings under one seq: one would pass for a repeat of the other, yet both are written.
    readings = spark.createDataFrame([("2024-05-01 10:00:00", "a"), ("2024-05-01 10:00:00", "b")], "t string, home_id string").selectExpr(
        "cast(t as timestamp) ts", "home_id", "home_id home_name", "1D accumulated_consumption", "1D last_meter_consumption", "cast(t as timestamp) received_at", "7L seq")
    readings.write.mode("overwrite").parquet(f"{wrong}/meter_readings.parquet")
    with pytest.raises(nightly.CountMismatchError):
        nightly.nightly_refresh(spark, wrong, output=output)
    assert nightly.published(spark, "counts", output).inputFiles() == before
