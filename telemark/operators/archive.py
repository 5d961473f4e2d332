"""Camera archive: frames indexed by local calendar time and daylight.

Frames are keyed by camera (``source``) and capture time in epoch seconds.
Local days run from local midnight to the next local midnight (23, 24 or 25
hours). Everything here reads frame metadata only; payload bytes are fetched
by :func:`fetch_frames` for chosen frames, late in the plan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.localtime import (
    DEFAULT_TZ,
    as_utc,
    day_end_epoch,
    day_start_epoch,
    epoch_instant,
    local_day_bounds,
    local_month_bounds,
    local_wall,
    time_label,
    truncate_hour,
    valid_epoch,
    zone_label,
)
from telemark.functions.solar import with_sun_times
from telemark.operators.sequence import neighbour

# Position used for cameras whose site is unknown (latitude, longitude).
DEFAULT_SITE = (60.3921407, 5.3184211)
# Frames shown per camera and day in the newest-frames strip.
LATEST_FRAMES = 10
# Jump distance of the frame browser's hour buttons, in seconds.
JUMP_SECONDS = 3600
# Longest silence of a camera that is not reported as a gap, in seconds.
GAP_SECONDS = 21600

T = "timestamp"


def _date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def _epoch(moment: dt.datetime | str) -> int:
    return int(as_utc(moment).timestamp())


def valid_frames(images: DataFrame) -> DataFrame:
    """Rows with a usable capture time (non-null, within [0, 2100-01-01) epoch seconds)."""
    return images.filter(valid_epoch(F.col(T)))


def conform_images(images: DataFrame) -> DataFrame:
    """Usable frames with the capture time also as a UTC instant; payload bytes unchanged."""
    return valid_frames(images).select("source", T, epoch_instant(F.col(T)).alias("ts_utc"), "image_data", "seq")


def frame_index(images: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Metadata of usable frames with local wall time and local day, without payloads."""
    inst = epoch_instant(F.col(T))
    return valid_frames(images).select(
        "source",
        T,
        "seq",
        local_wall(inst, tz).alias("local_ts"),
        F.to_date(local_wall(inst, tz)).alias("day_local"),
    )


def list_sources(images: DataFrame) -> DataFrame:
    """Every camera with any row, ascending."""
    return images.select("source").distinct().orderBy("source")


def list_days(frames: DataFrame) -> DataFrame:
    """Local days with frames per camera, newest first."""
    return frames.select("source", "day_local").distinct().orderBy("source", F.desc("day_local"))


def local_time(frames: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local time, day, zone label and the day's epoch bounds of every frame."""
    inst = epoch_instant(F.col(T))
    return frames.select(
        "source",
        "seq",
        T,
        "local_ts",
        "day_local",
        time_label(inst, tz=tz).alias("label"),
        day_start_epoch(F.col("day_local"), tz).alias("day_start"),
        day_end_epoch(F.col("day_local"), tz).alias("day_end"),
    )


def frames_on_day(images: DataFrame, day: dt.date | str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Frame times of every camera within one local day, newest first.

    The day becomes an epoch range first, so the filter reaches the scan.
    """
    lo, hi = local_day_bounds(_date(day), tz)
    return (
        images.filter((F.col(T) >= lo) & (F.col(T) < hi))
        .select("source", T, "seq")
        .orderBy("source", F.desc(T))
    )


def fetch_frames(images: DataFrame, keys: DataFrame, image_col: str = "image_data") -> DataFrame:
    """One payload per requested (source, timestamp): the lowest-seq row's, null if none.

    Winners are chosen on metadata; only their payloads are then read and joined. The span
    of their row ids is a filter on the payload scan, so row groups outside are not read.
    """
    keys = keys.select("source", T).distinct()
    meta = images.select("source", T, "seq").join(keys, on=["source", T], how="left_semi")
    winners = meta.groupBy("source", T).agg(F.min("seq").alias("seq"))
    wanted = F.col("seq").between(winners.agg(F.min("seq")).scalar(), winners.agg(F.max("seq")).scalar())
    payloads = (
        images.where(wanted).select("source", T, "seq", F.col(image_col).alias("image_data"))
        .join(winners, on=["source", T, "seq"], how="left_semi")
        .dropDuplicates(["source", T])
        .select("source", T, "image_data")
    )
    return keys.join(payloads, on=["source", T], how="left")


def day_counts(frames_src: DataFrame, year: int, month: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """Frames per camera and local day of one local month (an epoch range on the scan)."""
    lo, hi = local_month_bounds(year, month, tz)
    inst = epoch_instant(F.col(T))
    return (
        frames_src.filter((F.col(T) >= lo) & (F.col(T) < hi))
        .groupBy("source", F.to_date(local_wall(inst, tz)).alias("day_local"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _calendar_cells(month_start: Column) -> Column:
    """Dates from the Monday on or before the month's first to the Sunday on or after its last."""
    last = F.last_day(month_start)
    first_cell = F.date_sub(month_start, F.weekday(month_start))
    last_cell = F.date_add(last, F.lit(6) - F.weekday(last))
    return F.sequence(first_cell, last_cell)


def _grid(rows: DataFrame) -> DataFrame:
    """Expand rows with ``month_start`` into Monday-first calendar cells."""
    cells = rows.withColumn("day", F.explode(_calendar_cells(F.col("month_start"))))
    first_cell = F.date_sub(F.col("month_start"), F.weekday(F.col("month_start")))
    return cells.withColumns(
        {
            "week": F.floor(F.datediff(F.col("day"), first_cell) / 7).cast("int"),
            "weekday": F.weekday(F.col("day")).cast("int"),
            "in_month": F.trunc(F.col("day"), "month") == F.col("month_start"),
        }
    )


def calendar_grid(frames: DataFrame, counts: DataFrame, year: int, month: int) -> DataFrame:
    """Monday-first month calendar of every camera with frames, with counts per in-month day."""
    sources = frames.select("source").distinct().withColumn("month_start", F.make_date(F.lit(year), F.lit(month), F.lit(1)))
    grid = _grid(sources)
    joined = grid.join(counts.withColumnRenamed("day_local", "day"), on=["source", "day"], how="left")
    n = F.when(F.col("in_month"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select("source", "day", "week", "weekday", "in_month", n.alias("n"), (n > 0).alias("available"))


def month_calendars(frames: DataFrame) -> DataFrame:
    """Calendar grids for every camera and every local month it has frames in."""
    counts = frames.groupBy("source", "day_local").agg(F.count(F.lit(1)).alias("n"))
    months = frames.select("source", F.trunc("day_local", "month").alias("month_start")).distinct()
    grid = _grid(months)
    joined = grid.join(counts.withColumnRenamed("day_local", "day"), on=["source", "day"], how="left")
    n = F.when(F.col("in_month"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "source", "month_start", "day", "week", "weekday", "in_month", n.alias("n"), (n > 0).alias("available")
    )


def seasonality(frames: DataFrame) -> DataFrame:
    """Frames per month of the year per camera, all years pooled, zero-filled to 12 rows."""
    counts = frames.groupBy("source", F.month("day_local").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = frames.select("source").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return months.join(counts, on=["source", "month"], how="left").select(
        "source",
        F.col("month").cast("int").alias("month"),
        F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMM").alias("month_name"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def monthly_timeline(frames: DataFrame) -> DataFrame:
    """Frames per calendar year-month per camera, only months with frames."""
    return frames.groupBy("source", F.trunc("day_local", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n")
    ).select("source", "month_start", F.date_format("month_start", "yyyy-MM").alias("label"), "n")


def locate_sources(sources: DataFrame, sites: DataFrame, default: tuple[float, float] = DEFAULT_SITE) -> DataFrame:
    """Each camera's position from the site table, or the default site when unknown."""
    known = sites.select("source", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    return sources.select("source").distinct().join(known, on="source", how="left").select(
        "source",
        F.coalesce("_lat", F.lit(default[0])).alias("lat"),
        F.coalesce("_lon", F.lit(default[1])).alias("lon"),
        F.col("_lat").isNotNull().alias("known"),
    )


def sun_times(days: DataFrame, located: DataFrame) -> DataFrame:
    """Sunrise and sunset (UTC, floored to the second) for every (camera, local day)."""
    with_pos = days.select("source", "day_local").join(located.select("source", "lat", "lon"), on="source")
    return with_sun_times(with_pos, "day_local", "lat", "lon")


def daylight_windows(sun: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sunrise rounded down and sunset rounded up to whole local hours."""
    rise = local_wall(F.col("sunrise"), tz)
    sets = local_wall(F.col("sunset"), tz)
    sets_floor = truncate_hour(sets)
    end = F.when(sets == sets_floor, sets).otherwise(sets_floor + F.expr("INTERVAL 1 HOUR"))
    return sun.filter(F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()).select(
        "source", "day_local", truncate_hour(rise).alias("window_start"), end.alias("window_end")
    )


def hourly_frames(frames: DataFrame, windows: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The earliest frame (by time, then seq) of each local daylight hour.

    A range join on (camera, day) with the window bounds; the winner per hour
    is an aggregate, so a busy camera is combined map-side.
    """
    inside = frames.join(windows, on=["source", "day_local"]).filter(
        F.col("local_ts").between(F.col("window_start"), F.col("window_end"))
    )
    best = inside.groupBy("source", "day_local", truncate_hour(F.col("local_ts")).alias("hour_local")).agg(
        F.min(F.struct(T, "seq")).alias("w")
    )
    hour_text = F.date_format("hour_local", "yyyy-MM-dd HH:00")
    return best.select(
        "source",
        "day_local",
        "hour_local",
        F.col("w.timestamp").alias(T),
        F.col("w.seq").alias("seq"),
        F.concat_ws(" ", hour_text, zone_label(epoch_instant(F.col("w.timestamp")), tz)).alias("hour_label"),
    )


def middle_frame(hourly: DataFrame) -> DataFrame:
    """Per camera-day, the hourly row at zero-based position floor(n / 2)."""
    day = Window.partitionBy("source", "day_local")
    ranked = hourly.withColumns(
        {"_rn": F.row_number().over(day.orderBy("hour_local")), "_n": F.count(F.lit(1)).over(day)}
    )
    return ranked.filter(F.col("_rn") == F.floor(F.col("_n") / 2) + 1).select(
        "source", "day_local", "hour_local", T, "seq"
    )


def _distinct_times(frames: DataFrame) -> DataFrame:
    return frames.select("source", "day_local", T).distinct()


def frame_neighbours(frames: DataFrame) -> DataFrame:
    """Newest-first position and the next older and newer time of every distinct frame time.

    Windows are per camera and local day, so they never cross a day.
    """
    day = Window.partitionBy("source", "day_local")
    ordered = day.orderBy(T)
    out = _distinct_times(frames).select(
        "source",
        "day_local",
        T,
        (F.count(F.lit(1)).over(day) - F.row_number().over(ordered)).alias("position"),
        F.lag(T).over(ordered).alias("prev_ts"),
        F.lead(T).over(ordered).alias("next_ts"),
    )
    return out.withColumns({"has_prev": F.col("prev_ts").isNotNull(), "has_next": F.col("next_ts").isNotNull()})


def hour_jumps(frames: DataFrame, seconds: int = JUMP_SECONDS) -> DataFrame:
    """For every distinct frame time, the latest time at least ``seconds`` earlier and the
    earliest at least ``seconds`` later on the same camera-day."""
    day = Window.partitionBy("source", "day_local")
    back = day.orderBy(T).rangeBetween(Window.unboundedPreceding, -seconds)
    forward = day.orderBy(F.desc(T)).rangeBetween(Window.unboundedPreceding, -seconds)
    return _distinct_times(frames).select(
        "source", "day_local", T, F.max(T).over(back).alias("back_ts"), F.min(T).over(forward).alias("forward_ts")
    )


def default_frame(frames: DataFrame, sun: DataFrame, as_of: dt.datetime | str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The frame a viewer opens per camera-day.

    On the local day of ``as_of``: the latest frame from sunrise up to
    ``as_of``; otherwise, or if there is none, the day's latest frame.
    """
    now = _epoch(as_of)
    today = as_utc(as_of).astimezone(ZoneInfo(tz)).date()
    rises = sun.filter(F.col("day_local") == F.lit(today)).select(
        "source", "day_local", F.unix_seconds("sunrise").alias("_rise")
    )
    joined = frames.join(rises, on=["source", "day_local"], how="left")
    in_window = F.col("_rise").isNotNull() & (F.col(T) >= F.col("_rise")) & (F.col(T) <= F.lit(now))
    per_day = joined.groupBy("source", "day_local").agg(
        F.max(F.when(in_window, F.col(T))).alias("_win"), F.max(T).alias("_last")
    )
    return per_day.select(
        "source",
        "day_local",
        F.coalesce("_win", "_last").alias(T),
        F.col("_win").isNotNull().alias("from_window"),
    )


def latest_frames(frames: DataFrame, n: int = LATEST_FRAMES, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``n`` newest frames of every camera-day (time descending, then seq), labelled."""
    ordered = Window.partitionBy("source", "day_local").orderBy(F.desc(T), F.asc("seq"))
    ranked = frames.withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= n)
    return ranked.select(
        "source", "day_local", F.col("rank").cast("int").alias("rank"), T, "seq",
        time_label(epoch_instant(F.col(T)), tz=tz).alias("label"),
    )


def resolve_day(frames: DataFrame, wanted: dt.date | str) -> DataFrame:
    """Per camera, ``wanted`` if it has frames that local day, else its newest day."""
    want = F.lit(_date(wanted))
    per = frames.groupBy("source").agg(
        F.max(F.col("day_local") == want).alias("is_wanted"), F.max("day_local").alias("_newest")
    )
    return per.select(
        "source", F.when(F.col("is_wanted"), want).otherwise(F.col("_newest")).alias("day_local"), "is_wanted"
    )


def align_sources(frames: DataFrame, day: dt.date | str, moment: int) -> DataFrame:
    """Carry one chosen (day, time) to every camera; the time is adopted only on an exact match."""
    days = resolve_day(frames, day).select("source", "day_local")
    on_day = frames.join(days, on=["source", "day_local"], how="left_semi")
    per = on_day.groupBy("source", "day_local").agg(
        F.max(F.col(T) == F.lit(moment)).alias("exact_match"), F.max(T).alias("_last")
    )
    return per.select(
        "source",
        "day_local",
        F.when(F.col("exact_match"), F.lit(moment)).otherwise(F.col("_last")).cast("long").alias(T),
        "exact_match",
    )


def carry_selections(frames: DataFrame, openings: DataFrame, selections: DataFrame) -> DataFrame:
    """Carry every chosen (day, time) to every camera, as a viewer does for one choice.

    A camera shows the chosen day if it has frames then, else its newest day; on that day
    the chosen time if it has a frame at it, else the frame of ``openings`` (one per camera
    and day, from :func:`default_frame`). ``selections`` has distinct ``chosen_day`` and
    ``chosen_time``. Frames are read the same number of times however many there are.
    """
    days = openings.select("source", "day_local", F.col(T).alias("_opening"))
    newest = days.groupBy("source").agg(F.max(F.struct("day_local", "_opening")).alias("_newest"))
    # The result holds every pair of a selection and a camera.
    pairs = selections.select("chosen_day", "chosen_time").crossJoin(newest)
    shown = pairs.join(days.withColumnRenamed("day_local", "chosen_day"), on=["source", "chosen_day"], how="left").select(
        "chosen_day", "chosen_time", "source",
        F.when(F.col("_opening").isNotNull(), F.col("chosen_day")).otherwise(F.col("_newest.day_local")).alias("day_local"),
        F.coalesce("_opening", "_newest._opening").alias("_opening"),
    )
    taken = frames.select("source", "day_local", F.col(T).alias("chosen_time"), F.lit(True).alias("_exact")).distinct()
    return shown.join(taken, on=["source", "day_local", "chosen_time"], how="left").select(
        "chosen_day", "chosen_time", "source", "day_local",
        F.when(F.col("_exact"), F.col("chosen_time")).otherwise(F.col("_opening")).alias(T),
        F.coalesce("_exact", F.lit(False)).alias("exact_match"),
    )


def frame_gaps(frames: DataFrame, min_gap: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than ``min_gap`` seconds between consecutive distinct frame times."""
    times = frames.select("source", T).distinct()
    stepped = neighbour(
        times,
        keys=["source"],
        order=[T],
        carry=[T],
        bucket=F.floor(F.col(T) / 86400).cast("long"),
        direction="previous",
    )
    gap = F.col(T) - F.col("prev_timestamp")
    return stepped.filter(gap > min_gap).select(
        "source", F.col("prev_timestamp").alias("gap_start"), F.col(T).alias("gap_end"), gap.alias("gap_seconds")
    )


def duplicate_frame_keys(images: DataFrame, image_col: str = "image_data") -> DataFrame:
    """(source, time) keys carried by more than one distinct seq, and whether their payloads agree.

    Payloads are hashed where they are read, so only keys and digests are shuffled.
    """
    timed = images.filter(F.col(T).isNotNull())
    keys = (
        timed.groupBy("source", T)
        .agg(F.count_distinct("seq").alias("copies"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("copies") > 1)
    )
    digests = (
        timed.select("source", T, F.sha2(F.col(image_col), 256).alias("_digest"))
        .join(keys.select("source", T), on=["source", T], how="left_semi")
        .groupBy("source", T)
        .agg(F.count_distinct("_digest").alias("_variants"))
    )
    return keys.join(digests, on=["source", T], how="left").select(
        "source", T, "copies", "rows", (F.coalesce("_variants", F.lit(0)) <= 1).alias("same_payload")
    )


def daylight_coverage(windows: DataFrame, hourly: DataFrame) -> DataFrame:
    """Share of each camera-day's daylight hour buckets that hold a frame."""
    covered = hourly.groupBy("source", "day_local").agg(F.count(F.lit(1)).alias("covered_hours"))
    span = (F.unix_seconds(F.col("window_end").cast("timestamp")) - F.unix_seconds(F.col("window_start").cast("timestamp"))) / 3600
    out = windows.join(covered, on=["source", "day_local"], how="left").select(
        "source",
        "day_local",
        (F.floor(span) + 1).cast("long").alias("window_hours"),
        F.coalesce("covered_hours", F.lit(0)).cast("long").alias("covered_hours"),
    )
    return out.withColumn("coverage", F.col("covered_hours") / F.col("window_hours"))


def start_view(frames: DataFrame, sites: DataFrame, as_of: dt.datetime | str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per camera: newest local day, its frame count, the opening frame and the middle daylight frame."""
    newest = frames.groupBy("source").agg(F.max("day_local").alias("day_local"))
    on_day = frames.join(newest, on=["source", "day_local"], how="left_semi")
    counts = on_day.groupBy("source", "day_local").agg(F.count(F.lit(1)).alias("n_frames"))
    located = locate_sources(newest, sites)
    sun = sun_times(newest, located)
    opened = default_frame(on_day, sun, as_of, tz).select("source", "day_local", F.col(T).alias("open_ts"))
    middle = middle_frame(hourly_frames(on_day, daylight_windows(sun, tz), tz)).select(
        "source", "day_local", F.col(T).alias("middle_ts")
    )
    return (
        counts.join(opened, on=["source", "day_local"], how="left")
        .join(middle, on=["source", "day_local"], how="left")
        .select("source", "day_local", "n_frames", "open_ts", "middle_ts")
    )


def with_pictures(view: DataFrame, images: DataFrame, times: dict[str, str], image_col: str = "image_data") -> DataFrame:
    """Add to a view the stored payloads at some of its times; ``times`` maps a time column to the new column."""
    keys = [view.select("source", F.col(t).alias(T)).where(F.col(t).isNotNull()) for t in times]
    pictures = fetch_frames(images, reduce(DataFrame.union, keys), image_col)
    for t, name in times.items():
        view = view.join(pictures.select("source", F.col(T).alias(t), F.col("image_data").alias(name)), on=["source", t], how="left")
    return view


def superfluous_frames(frames: DataFrame, hourly: DataFrame, before: dt.date | str) -> DataFrame:
    """Frames of local days before a date that a viewer never opens by itself: seq, source, timestamp, day_local.

    The hourly frames of each camera-day stay, and its latest frame (of equal times the one of
    least ``seq``). Copies of a frame count once.
    """
    latest = frames.groupBy("source", "day_local").agg(F.max_by("seq", F.struct(F.col(T), -F.col("seq"))).alias("seq"))
    kept = hourly.select("seq").union(latest.select("seq"))
    old = frames.where(F.col("day_local") < F.lit(_date(before))).select("seq", "source", T, "day_local")
    return old.dropDuplicates(["seq"]).join(kept, on="seq", how="left_anti")


def camera_uptime(frames: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per camera and local day: frames, first and last frame, longest silence and daylight coverage.

    The longest silence is the largest gap between consecutive distinct frame
    times of the day (null with a single time); coverage columns are null on
    days without a daylight window (polar night or day).
    """
    days = frames.groupBy("source", "day_local").agg(
        F.count(F.lit(1)).alias("frames"), F.min(T).alias("first_ts"), F.max(T).alias("last_ts")
    )
    gaps = (
        frame_neighbours(frames)
        .groupBy("source", "day_local")
        .agg(F.max(F.col("next_ts") - F.col(T)).alias("longest_gap_s"))
    )
    return (
        days.join(gaps, on=["source", "day_local"])
        .join(coverage, on=["source", "day_local"], how="left")
        .select(
            "source", "day_local", "frames", "first_ts", "last_ts", "longest_gap_s",
            "window_hours", "covered_hours", "coverage",
        )
    )
