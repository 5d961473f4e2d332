"""Text readings: which times and numbers are readable, and what happens to the others."""

import datetime as dt

import pytest

from telemark.operators.curate import curate_exports

UTC = dt.timezone.utc
MOMENT = dt.datetime(2024, 3, 1, 10, 0, 5, tzinfo=UTC)
TIMES = {
    "2024-03-01T10:00:05Z": MOMENT,
    "2024-03-01 10:00:05": MOMENT,
    " 2024-03-01T11:00:05+01:00  ": MOMENT,
    "2024-03-01 04:30:05-05:30": MOMENT,
    "2024-03-01T10:00:05.25": MOMENT.replace(microsecond=250_000),
    "2024-03-01T10:00:05.000001Z": MOMENT.replace(microsecond=1),
    "2024-02-29 00:00:00": dt.datetime(2024, 2, 29, tzinfo=UTC),
}
NO_TIMES = [
    None, "", " ", "2024-02-30 10:00:00", "2023-02-29 10:00:00", "2024-13-01 10:00:00", "2024-03-01 24:00:00", "2024-03-01 10:60:00", "2024-03-01 10:00:60",
    "2024-03-01", "2024-03-01 10:00", "1709287205", "yesterday", "2024-3-1 10:00:05", "2024-03-01  10:00:05", "2024-03-01T10:00:05.1234567",
    "2024-03-01T10:00:05.", "2024-03-01T10:00:05 Z", "2024-03-01T10:00:05+0100", "2024-03-01T10:00:05+01", "2024-03-01T10:00:05CET", "01.03.2024 10:00:05",
    "2024-03-01t10:00:05z", "2024-03-01T10:00:05Z\n", "T10:00:05", "now",
]
NUMBERS = {"12.345": 12.345, " +4.5 ": 4.5, "-0.5": -0.5, "4.37e+01": 43.7, "1E3": 1000.0, "7": 7.0, "7.": 7.0}
NO_NUMBERS = [None, "", " ", "12,345", "12.3 kWh", "12.3f", "12.3d", "NaN", "nan", "n/a", "Infinity", "1e", "e5", "1.2.3", "0x10", "--1", "+", ".", "1 2", "5\n"]


@pytest.fixture(scope="module")
def curated(spark):
    """Made-up exports: one row for each form of a time, then of a number; every row twice."""
    rows = [(k, text, "h", None, "1", "2") for k, text in enumerate([*TIMES, *NO_TIMES])]
    rows += [(100 + k, "2024-03-01 10:00:05", "h", " Ås ", text, text) for k, text in enumerate([*NUMBERS, *NO_NUMBERS])]
    schema = "row_id long, ts string, home_id string, home_name string, accumulated_consumption string, last_meter_consumption string"
    return [part.collect() for part in curate_exports(spark.createDataFrame(rows * 2, schema))]


def test_readable_times_become_instants(curated):
    typed, _ = curated
    assert {r.row_id: r.ts.astimezone(UTC) for r in typed if r.row_id < 100} == dict(enumerate(TIMES.values()))


def test_rows_without_a_readable_time_keep_their_text(curated):
    typed, quarantined = curated
    assert sorted((r.row_id, r.ts, r.accumulated_consumption) for r in quarantined) == [(len(TIMES) + k, text, "1") for k, text in enumerate(NO_TIMES)]
    assert len(typed) + len(quarantined) == len(TIMES) + len(NO_TIMES) + len(NUMBERS) + len(NO_NUMBERS)


def test_unreadable_numbers_are_null(curated):
    typed, _ = curated
    want = [*NUMBERS.values(), *[None] * len(NO_NUMBERS)]
    assert {r.row_id - 100: (r.e_daily, r.e_total, r.home_name) for r in typed if r.row_id >= 100} == {k: (v, v, " Ås ") for k, v in enumerate(want)}
