"""The chunked spike hold equals the plain sequential scan."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from telemark.operators.spikes import chain, chunk_candidates, hold, hold_spikes, scan, summaries


def brute(values, max_step=10.0):
    out, last = [], None
    for v in values:
        if v is None:
            out.append(last)
        elif last is None or abs(v - last) <= max_step:
            out.append(v)
            last = v
        else:
            out.append(last)
    return out


def test_documented_examples():
    assert brute([50.0, 2.0, 3.0, 2.0]) == [50.0] * 4
    out, _ = scan(np.array([np.nan, 1.0, 11.0, 21.5, np.nan]), float("nan"), 10.0)
    assert [None if math.isnan(x) else x for x in out] == [None, 1.0, 11.0, 11.0, 11.0]


def test_chunk_summary_chains_like_a_scan():
    rnd = random.Random(3)
    for _ in range(300):
        vals = [rnd.choice([None, rnd.uniform(-5, 40), rnd.choice([0.0, 10.0, 20.0])]) for _ in range(rnd.randrange(0, 12))]
        arr = np.array([np.nan if v is None else v for v in vals], dtype=float)
        xs, ts = chunk_candidates(arr, 10.0)
        for start in [float("nan"), -3.0, 0.0, 10.0, 15.5, 35.0, 60.0]:
            _, end = scan(arr, start, 10.0)
            got = chain(xs, ts, start, 10.0)
            assert (math.isnan(end) and math.isnan(got)) or end == got


def test_chunks_end_to_end_equal_the_plain_scan():
    rnd = random.Random(8)
    for _ in range(500):
        spread = rnd.choice([9, 25, 60])
        chunks = [[None if rnd.random() < 0.2 else rnd.uniform(0, spread) for _ in range(rnd.randrange(1, 30))] for _ in range(4)]
        init = [rnd.choice([None, 4.0, 30.0]) for _ in chunks]
        number = lambda vs: np.array([np.nan if v is None else v for v in vs], dtype=float)
        values, first = number(sum(chunks, [])), np.cumsum([0] + [len(c) for c in chunks[:-1]])
        want = number(sum((brute([s, *c])[1:] for s, c in zip(init, chunks)), []))
        assert np.array_equal(hold(values, first, number(init), 10.0), want, equal_nan=True)
        for c, s, (xs, ts) in zip(chunks, init, summaries(values, first, 10.0)):
            assert np.array_equal(number([chain(xs, ts, np.nan if s is None else s, 10.0)]), number(brute([s, *c])[-1:]), equal_nan=True)


def test_spark_hold_crosses_day_chunks(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for home in ["h1", "h2", "h3"]:
        t = base
        for i in range(300):
            t += dt.timedelta(minutes=rnd.randrange(1, 900))
            raw = None if rnd.random() < 0.1 else rnd.choice([rnd.uniform(0, 8), rnd.uniform(15, 40)])
            rows.append((home, t, i, raw))
    df = spark.createDataFrame(rows, "home_id string, ts timestamp, seq long, raw_kw double")
    got = {(r.home_id, r.seq): r.p_kw for r in hold_spikes(df).collect()}
    for home in ["h1", "h2", "h3"]:
        series = sorted((r for r in rows if r[0] == home), key=lambda r: (r[1], r[2]))
        want = brute([r[3] for r in series])
        assert [got[(home, r[2])] for r in series] == want


def test_no_row_dropped_with_nulls(spark):
    df = spark.createDataFrame(
        [("h", dt.datetime(2024, 1, 1, i, tzinfo=dt.timezone.utc), i, None) for i in range(3)],
        "home_id string, ts timestamp, seq long, raw_kw double",
    )
    out = hold_spikes(df).select(F.col("p_kw")).collect()
    assert [r.p_kw for r in out] == [None, None, None]
