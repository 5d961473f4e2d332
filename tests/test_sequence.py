"""Bucketed neighbour lookups equal a plain per-key window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from telemark.operators.sequence import day_bucket, neighbour


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
    keys = ["a", "b", "B", None, "c "]
    out = []
    for i in range(n):
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 6 * 86400))
        out.append((rnd.choice(keys), ts, i, float(i)))
    # repeated rows and a shared time within one key
    out += [out[0], out[1], (out[2][0], out[2][1], 10_000, -1.0)]
    return out


def test_next_and_previous_match_plain_window(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(_rows(7), "k string, ts timestamp, seq long, v double")
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select(
        "k", "ts", "seq", "v", F.lead("v").over(w).alias("next_v"), F.lag("v").over(w).alias("prev_v")
    )
    nxt = neighbour(df, ["k"], ["ts", "seq"], ["v"], day_bucket(F.col("ts")), "next")
    both = neighbour(nxt, ["k"], ["ts", "seq"], ["v"], day_bucket(F.col("ts")), "previous")
    got = both.select("k", "ts", "seq", "v", "next_v", "prev_v")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "k string, ts timestamp, seq long, v double")
    out = neighbour(df, ["k"], ["ts", "seq"], ["v"], day_bucket(F.col("ts")), "next")
    assert out.count() == 0
    assert "next_v" in out.columns
