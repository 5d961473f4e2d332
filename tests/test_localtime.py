"""Local time labels, day bounds and text formats."""

import datetime as dt

from pyspark.sql import functions as F

from telemark.functions.formatting import grouped_whole
from telemark.functions.localtime import epoch_instant, local_day_bounds, time_label


def test_autumn_hour_labels(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(1729989000,), (1729992600,)], "t long")
    got = [r.l for r in df.select(time_label(epoch_instant(F.col("t"))).alias("l")).collect()]
    assert got == ["2024-10-27 02:30:00 CEST", "2024-10-27 02:30:00 CET"]


def test_day_bounds_follow_dst():
    assert local_day_bounds(dt.date(2024, 10, 27)) == (1729980000, 1730070000)
    start, end = local_day_bounds(dt.date(2024, 3, 31))
    assert end - start == 82800


def test_grouped_whole(spark):
    df = spark.createDataFrame([(1234567.5,), (2.5,), (-1234.4,), (None,)], "v double")
    got = [r.t for r in df.select(grouped_whole(F.col("v")).alias("t")).collect()]
    assert got == ["1 234 568", "2", "-1 234", None]


def test_sunset_in_bergen_is_taken_for_midnight_utc():
    """On 2024-09-15 the equations give 18:01:19 for 00:00 UTC, and 17:59 for local noon."""
    import datetime as dt

    import numpy as np

    from telemark.functions.solar import sun_event_seconds

    day = float((dt.date(2024, 9, 15) - dt.date(1970, 1, 1)).days)
    _, sets = sun_event_seconds(np.array([day]), np.array([60.3921407]), np.array([5.3184211]))
    assert abs(sets[0] - dt.datetime(2024, 9, 15, 18, 1, 19, tzinfo=dt.timezone.utc).timestamp()) <= 1
