"""Properties: chunk summaries compose like the scan, sizes fit, order and layout do not matter."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from telemark.operators.spikes import chain, chunk_candidates, scan
from telemark.plans import archive, dwell

rates = st.one_of(st.none(), st.floats(-50, 80, allow_nan=False), st.sampled_from([0.0, 10.0, 20.0, 30.0]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(rates, max_size=15), min_size=1, max_size=5))
def test_chained_chunks_equal_one_scan(chunks):
    whole = np.array([np.nan if v is None else v for c in chunks for v in c], dtype=float)
    out, end = scan(whole, float("nan"), 10.0)
    state = float("nan")
    pieces = []
    for c in chunks:
        arr = np.array([np.nan if v is None else v for v in c], dtype=float)
        xs, ts = chunk_candidates(arr, 10.0)
        part, _ = scan(arr, state, 10.0)
        pieces.append(part)
        state = chain(xs, ts, state, 10.0)
    joined = np.concatenate(pieces) if pieces else np.array([])
    assert np.array_equal(joined, out, equal_nan=True)
    assert (math.isnan(state) and math.isnan(end)) or state == end


def test_input_layout_does_not_change_dwell(spark, odd):
    base = dwell.cell_dwell(spark, odd)
    fixes = spark.read.parquet(f"{odd}/vehicle_telemetry.parquet")
    shuffled = fixes.repartition(17, F.rand(3)).orderBy(F.rand(5))
    from telemark.operators import dwell as ops

    again = ops.cell_dwell(ops.fix_intervals(ops.grid_bins(shuffled))).select("vin", "lat_bin", "lon_bin", "seconds_parked")
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_seasonality_and_timeline_totals_agree(spark, odd):
    season = {r.source: r.n for r in archive.seasonality(spark, odd).groupBy("source").agg(F.sum("n").alias("n")).collect()}
    timeline = {r.source: r.n for r in archive.monthly_timeline(spark, odd).groupBy("source").agg(F.sum("n").alias("n")).collect()}
    assert season == timeline
