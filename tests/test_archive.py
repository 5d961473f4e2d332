"""Frame browsing rules on small hand-made archives."""

from pyspark.sql import functions as F

from telemark.operators import archive as ops

DAY0 = 1718920800  # 2024-06-21 00:00 Europe/Oslo


def _frames(spark, rows):
    df = spark.createDataFrame(rows, "source string, timestamp long, image_data binary, seq long")
    return ops.frame_index(df)


def test_neighbours_and_jumps(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    offsets = [0, 1800, 3600, 7300]
    rows = [("cam", DAY0 + 3600 * 8 + o, None, i) for i, o in enumerate(offsets)]
    rows.append(rows[1])  # a repeated delivery
    frames = _frames(spark, rows)
    nb = {r.timestamp - DAY0 - 28800: r for r in ops.frame_neighbours(frames).collect()}
    assert nb[0].prev_ts is None and nb[0].next_ts - DAY0 - 28800 == 1800 and nb[0].position == 3
    assert nb[7300].position == 0 and not nb[7300].has_next
    jumps = {r.timestamp - DAY0 - 28800: r for r in ops.hour_jumps(frames).collect()}
    rel = lambda v: None if v is None else v - DAY0 - 28800
    assert (rel(jumps[3600].back_ts), rel(jumps[3600].forward_ts)) == (0, 7300)
    assert (rel(jumps[1800].back_ts), rel(jumps[1800].forward_ts)) == (None, 7300)


def test_calendar_pads_whole_weeks(spark):
    rows = [("cam", 1727733600 + 3600, None, 1), ("cam", 1727647200 + 60, None, 2)]  # Oct 1 and Sep 30
    frames = ops.valid_frames(spark.createDataFrame(rows, "source string, timestamp long, image_data binary, seq long"))
    grid = ops.calendar_grid(frames, ops.day_counts(frames, 2024, 10), 2024, 10).orderBy("day").collect()
    assert len(grid) == 35 and str(grid[0].day) == "2024-09-30" and str(grid[-1].day) == "2024-11-03"
    assert grid[0].n == 0 and not grid[0].in_month  # padding days count zero even with frames
    assert grid[1].n == 1 and grid[1].available and grid[1].weekday == 1


def test_invalid_times_are_ignored(spark):
    rows = [("cam", None, None, 1), ("cam", 1718950000000, None, 2), ("cam", -5, None, 3), ("cam", DAY0, None, 4)]
    frames = _frames(spark, rows)
    assert [r.seq for r in frames.collect()] == [4]
    assert ops.list_sources(spark.createDataFrame(rows, "source string, timestamp long, image_data binary, seq long")).count() == 1


def test_middle_frame_position(spark):
    hourly = spark.createDataFrame(
        [("c", "2024-06-21", f"2024-06-21 0{h}:00:00", 100 + h, h) for h in range(4)],
        "source string, day_local string, hour_local string, timestamp long, seq long",
    ).withColumn("hour_local", F.to_timestamp_ntz("hour_local"))
    assert [r.seq for r in ops.middle_frame(hourly).collect()] == [2]


def test_start_view_previews_only_opening_frames(spark, sf001):
    from telemark.plans import archive as jobs

    view = jobs.camera_start_view(spark, sf001, previews=True)
    rows = view.collect()
    assert len(rows) == jobs.camera_start_view(spark, sf001).count()
    assert all(r.open_preview is None or r.open_preview == "" or r.open_preview.startswith("<img ") for r in rows)
    assert any(r.open_preview for r in rows)


def test_hourly_and_latest_previews_keep_rows(spark, sf001):
    from telemark.plans import archive as jobs

    for job in (jobs.hourly_frames, jobs.latest_frames):
        plain = job(spark, sf001).count()
        rows = job(spark, sf001, previews=True).collect()
        assert len(rows) == plain
        assert all(r.preview == "" or r.preview.startswith("<img src='data:image/jpeg;base64,") for r in rows)
