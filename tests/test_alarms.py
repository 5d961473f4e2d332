"""Alarms equal a plain scan of all rows, in whatever order these arrive."""

import datetime as dt
import math
import random
import tempfile

from telemark.schemas import VEHICLE_IGNITION, VEHICLE_TELEMETRY
from telemark.streaming.alarms import run_moved_engine_off

T0 = dt.datetime(2024, 5, 1, 20, 0, tzinfo=dt.timezone.utc)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def _plain(fixes, switches):
    out = set()
    for vin in {f[0] for f in fixes}:
        # Engine switches take effect before a fix of the same instant.
        rows = sorted([(s[1], 0, s[4], s[2]) for s in set(switches) if s[0] == vin] + [(f[1], 1, f[5], f[2:4]) for f in set(fixes) if f[0] == vin])
        since = first = None
        for at, kind, _, what in rows:
            if kind == 0:
                if what or since is None:
                    since, first, raised = (None if what else at), None, False
            elif since is not None:
                first = first or what
                if not raised and _metres(first, what) > 500:
                    out.add((vin, since, at, *what))
                    raised = True
    return out


def _runner(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(fixes, switches):
        spark.createDataFrame(fixes, VEHICLE_TELEMETRY).coalesce(1).write.mode("append").parquet(base + "/fixes")
        spark.createDataFrame(switches, VEHICLE_IGNITION).coalesce(1).write.mode("append").parquet(base + "/switches")
        table = run_moved_engine_off(spark, base + "/fixes", base + "/switches", base + "/output", base + "/checkpoint")
        utc = lambda t: t.astimezone(dt.timezone.utc)
        return {(r.vin, utc(r.off_since), utc(r.moved_at), r.latitude, r.longitude) for r in table.collect()}

    return run, base + "/output"


def test_alarms_equal_a_plain_scan(spark):
    rnd = random.Random(6)
    fixes, switches = [], []
    for n in range(240):
        vin, at = rnd.choice("AB"), _at(rnd.randrange(0, 5000, 5))
        fixes.append((vin, at, 60.0 + rnd.choice([0, 0, 0, 0.001, 0.01]), 5.0, at, n))
        if n % 5 == 0:
            at = _at(rnd.randrange(0, 5000, 5))
            switches.append((vin, at, rnd.random() < 0.5, at, n))
    run, _ = _runner(spark)
    for part in range(3):
        # Some rows arrive twice.
        got = run(fixes[part * 80 : part * 80 + 90], switches[part * 16 : part * 16 + 18])
        assert got == _plain(fixes[: part * 80 + 90], switches[: part * 16 + 18]) and got


def test_a_late_switch_withdraws_an_alarm(spark):
    run, output = _runner(spark)
    fix = lambda minute, lat, seq, vin=" a ": (vin, _at(minute), lat, 5.0, _at(minute), seq)
    switch = lambda minute, on, seq: ("A", _at(minute), on, _at(minute), seq)
    alarm = {("A", _at(0), _at(20), 60.1, 5.0)}
    odd = [fix(15, None, 8), fix(16, float("nan"), 9), fix(17, 70.0, 10, None), ("A", _at(18), 0.0, 0.0, _at(18), 11), ("A", None, 70.0, 5.0, _at(1), 12)]
    assert run([fix(10, 60.0, 1), fix(20, 60.1, 2), *odd], [switch(0, False, 1), ("A", None, True, _at(1), 2), ("A", _at(12), None, _at(1), 3)]) == alarm
    assert run([fix(30, 60.2, 3)], []) == alarm
    assert spark.read.parquet(output + "/log").count() == 1
    assert run([], [switch(15, True, 4)]) == set()
    assert sorted(r.active for r in spark.read.parquet(output + "/log").collect()) == [False, True]


def test_alarms_are_not_computed_in_one_task(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fixes = spark.createDataFrame([("A", _at(10 * k), 60.0 + k / 10, 5.0, _at(k), k) for k in range(3)], VEHICLE_TELEMETRY)
    fixes.write.parquet(base + "/fixes")
    spark.createDataFrame([("A", _at(0), False, _at(0), 1)], VEHICLE_IGNITION).write.parquet(base + "/switches")

    def one_task(*_):
        raise AssertionError("a coalesce also takes the joins before it into its few tasks")

    monkeypatch.setattr(type(fixes), "coalesce", one_task)
    assert run_moved_engine_off(spark, base + "/fixes", base + "/switches", base + "/output", base + "/checkpoint").count() == 1
