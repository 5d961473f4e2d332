"""Hand-worked counter steps, power and the spike hold on a small made-up meter."""

import datetime as dt

from telemark.operators import energy as ops
from telemark.schemas import METER_READINGS

T0 = dt.datetime(2024, 2, 28, 22, 0, tzinfo=dt.timezone.utc)


def _row(minutes, daily, seq, home="h", name="Home"):
    ts = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (ts, home, name, daily, 1000.0, T0, seq)


def test_counter_steps_and_power(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        _row(0, 1.0, 1),
        _row(30, 2.0, 2),  # +1 kWh in 0.5 h: 2 kW
        _row(30, 2.5, 3),  # same instant: dt 0, no rate
        _row(90, 0.5, 4),  # a fall is a reset: dE = 0.5 over 1 h
        _row(120, None, 5),  # missing counter: no step, no rate
        _row(150, 3.0, 6),  # after a null: a reset, dE = 3.0 over 0.5 h = 6 kW
        _row(180, float("nan"), 7),  # NaN is treated as missing
        _row(None, 9.0, 8),  # no time: dropped
    ]
    readings = ops.conform_readings(spark.createDataFrame(rows, METER_READINGS))
    got = {r.seq: r for r in ops.power_series(readings).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert got[1].dt_h is None and got[1].de == 1.0 and got[1].raw_kw is None
    assert got[2].dt_h == 0.5 and got[2].de == 1.0 and got[2].raw_kw == 2.0
    assert got[3].dt_h == 0.0 and got[3].raw_kw is None and got[3].p_kw == 2.0
    assert got[4].de == 0.5 and got[4].raw_kw == 0.5 and got[4].p_kw == 0.5
    assert got[5].de is None and got[5].raw_kw is None and got[5].p_kw == 0.5
    assert got[6].de == 3.0 and got[6].raw_kw == 6.0 and got[6].p_kw == 6.0
    assert got[7].de is None and got[7].p_kw == 6.0


def test_hold_latches_on_a_lasting_shift(spark):
    # made-up rates: a first spike of 50 kW is accepted and then held
    steps = [(0, 0.0), (6, 5.0), (12, 5.2), (18, 5.5), (24, 5.7)]
    rows = [_row(m, e, i) for i, (m, e) in enumerate(steps)]
    held = ops.power_series(ops.conform_readings(spark.createDataFrame(rows, METER_READINGS)))
    got = [r.p_kw for r in held.orderBy("seq").collect()]
    assert got[0] is None and got[1] == 50.0 and got[2:] == [50.0, 50.0, 50.0]


def test_recent_readings_have_no_upper_bound(spark):
    rows = [_row(0, 1.0, 1), _row(60 * 24 * 400, 1.0, 2), _row(-60 * 24 * 30, 1.0, 3)]
    readings = ops.conform_readings(spark.createDataFrame(rows, METER_READINGS))
    kept = ops.recent_readings(readings, "2024-02-20T00:00:00+00:00")
    assert sorted(r.seq for r in kept.collect()) == [1, 2]


def test_home_summary_text(spark):
    rows = [(T0, "h", None, 1.0, 1234567.5, T0, 1), (T0, "g", "G", 1.0, None, T0, 2)]
    summary = {r.home_id: r for r in ops.home_summary(ops.conform_readings(spark.createDataFrame(rows, METER_READINGS))).collect()}
    assert summary["h"].latest_total_text == "1 234 568"
    assert summary["g"].latest_total is None and summary["g"].latest_total_text is None
