"""Levels of overlapping spans and order statistics against plain versions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from telemark.operators.sequence import values_at_shares
from telemark.operators.sweep import peak_levels


@pytest.mark.parametrize("latest", [40, 10 * 86_400_000_000])
def test_peaks_are_those_of_every_instant(spark, latest):
    rng = random.Random(latest)
    rows = []
    for _ in range(300):
        start = rng.randrange(latest)
        rows.append((rng.choice("abc"), start, start + rng.choice([0, 1, latest // 50, latest // 3]), 1))
    found = {r.key: (r.n, r.first_us, r.held_us) for r in peak_levels(spark.createDataFrame(rows, "key string, start_us long, end_us long, n int"), ["key"], "n").collect()}
    for key in "abc":
        spans = [(a, b) for k, a, b, _ in rows if k == key and a < b]
        edges = sorted({t for span in spans for t in span})
        level = {t: sum(a <= t < b for a, b in spans) for t in edges}
        most = max(level.values())
        held = sum(u - t for t, u in zip(edges, edges[1:]) if level[t] == most)
        assert found[key] == (most, min(t for t in edges if level[t] == most), held)


def test_values_at_shares_are_exact_ranks(spark):
    rng = random.Random(3)
    values = {k: [rng.randrange(rng.choice([5, 1000])) for _ in range(n)] for k, n in enumerate([1, 2, 3, 10, 11, 500])}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k int, v long")
    found = values_at_shares(df, ["k"], "v", {"least": (0, 1), "half": (1, 2), "most": (9, 10), "all": (1, 1)}, F.floor(F.col("v") / 7))
    at = lambda vs, share: sorted(vs)[max(math.ceil(share), 1) - 1]
    assert {tuple(r) for r in found.collect()} == {
        (k, len(vs), min(vs), at(vs, len(vs) / 2), at(vs, 9 * len(vs) / 10), max(vs)) for k, vs in values.items()}
