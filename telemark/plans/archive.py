"""Camera-browser jobs over ``images`` and ``camera_sites``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.localtime import DEFAULT_TZ, day_start_epoch
from telemark.operators import archive as ops
from telemark.session import Scratch, use_utc
from telemark.sources import read_table

# Parameters of the packaged browser views; each job takes others as arguments.
BROWSE_DAY = "2024-10-27"
BROWSE_YEAR, BROWSE_MONTH = 2024, 10
BROWSE_TIME = 1730030400
OPEN_AS_OF = "2024-06-21T10:00:00+00:00"
START_AS_OF = "2025-01-14T12:00:00+00:00"
# Epoch second every known camera is asked for by the packaged lookup view.
LOOKUP_TIME = 1704067200


def _images(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "images")


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "camera_sites")


def _frames(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return ops.frame_index(_images(spark, root), tz)


def _sun(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    frames = _frames(spark, root, tz)
    days = frames.select("source", "day_local").distinct()
    return ops.sun_times(days, ops.locate_sources(days, _sites(spark, root)))


def _hourly(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return ops.hourly_frames(_frames(spark, root, tz), ops.daylight_windows(_sun(spark, root, tz), tz), tz)


def conform_images(spark: SparkSession, root: str) -> DataFrame:
    """Frames with usable capture times, also as UTC instants."""
    return ops.conform_images(_images(spark, root))


def list_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every camera with any row."""
    return ops.list_sources(_images(spark, root))


def list_days(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local days with frames per camera."""
    return ops.list_days(_frames(spark, root, tz))


def local_time(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local time, day, zone label and day bounds of every frame."""
    return ops.local_time(_frames(spark, root, tz), tz)


def frames_on_day(spark: SparkSession, root: str, day: str = BROWSE_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """All frame times of every camera within one local day."""
    return ops.frames_on_day(_images(spark, root), day, tz)


def fetch_frames(spark: SparkSession, root: str, at: int = LOOKUP_TIME) -> DataFrame:
    """Payload lookup for every on-the-hour frame key and one fixed time per known camera."""
    images = _images(spark, root)
    hourly_keys = images.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") % 3600 == 0)).select(
        "source", "timestamp"
    )
    site_keys = _sites(spark, root).select("source", F.lit(at).cast("long").alias("timestamp"))
    return ops.fetch_frames(images, hourly_keys.unionByName(site_keys))


def day_counts(spark: SparkSession, root: str, year: int = BROWSE_YEAR, month: int = BROWSE_MONTH, tz: str = DEFAULT_TZ) -> DataFrame:
    """Frames per camera and local day of one month."""
    return ops.day_counts(ops.valid_frames(_images(spark, root)), year, month, tz)


def calendar_grid(spark: SparkSession, root: str, year: int = BROWSE_YEAR, month: int = BROWSE_MONTH, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monday-first month calendar per camera."""
    images = _images(spark, root)
    counts = ops.day_counts(ops.valid_frames(images), year, month, tz)
    return ops.calendar_grid(ops.valid_frames(images), counts, year, month)


def seasonality(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Frames per month of the year per camera, zero-filled."""
    return ops.seasonality(_frames(spark, root, tz))


def monthly_timeline(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Frames per calendar month per camera."""
    return ops.monthly_timeline(_frames(spark, root, tz))


def locate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each camera's position, with the default site for unknown cameras."""
    return ops.locate_sources(_images(spark, root).select("source"), _sites(spark, root))


def sun_times(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sunrise and sunset for every camera-day with frames."""
    return _sun(spark, root, tz)


def daylight_windows(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daylight window per camera-day, in whole local hours."""
    return ops.daylight_windows(_sun(spark, root, tz), tz)


def hourly_frames(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, previews: bool = False) -> DataFrame:
    """The earliest frame of each local daylight hour; ``previews`` adds its thumbnail."""
    hourly = _hourly(spark, root, tz)
    return _with_previews(spark, root, hourly) if previews else hourly


def _with_previews(spark: SparkSession, root: str, frames: DataFrame) -> DataFrame:
    from telemark.operators import imaging

    thumbs = imaging.previews_by_seq(_images(spark, root), frames)
    return frames.join(thumbs, on=["source", "timestamp", "seq"], how="left").withColumn(
        "preview", F.coalesce(F.col("preview"), F.lit(""))
    )


def middle_frame(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The middle hourly daylight frame of each camera-day."""
    return ops.middle_frame(_hourly(spark, root, tz))


def frame_neighbours(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Position and previous/next time of every frame within its day."""
    return ops.frame_neighbours(_frames(spark, root, tz))


def hour_jumps(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Nearest frames at least an hour earlier and later on the same day."""
    return ops.hour_jumps(_frames(spark, root, tz))


def default_frame(spark: SparkSession, root: str, as_of: str = OPEN_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """The frame a viewer opens first for each camera-day."""
    return ops.default_frame(_frames(spark, root, tz), _sun(spark, root, tz), as_of, tz)


def latest_frames(
    spark: SparkSession, root: str, n: int = ops.LATEST_FRAMES, tz: str = DEFAULT_TZ, previews: bool = False
) -> DataFrame:
    """The newest frames of every camera-day with their labels; ``previews`` adds thumbnails."""
    latest = ops.latest_frames(_frames(spark, root, tz), n, tz)
    return _with_previews(spark, root, latest) if previews else latest


def resolve_day(spark: SparkSession, root: str, wanted: str = BROWSE_DAY, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per camera, the wanted day if it has frames, else its newest day."""
    return ops.resolve_day(_frames(spark, root, tz), wanted)


def align_sources(spark: SparkSession, root: str, day: str = BROWSE_DAY, moment: int = BROWSE_TIME, tz: str = DEFAULT_TZ) -> DataFrame:
    """One chosen day and time carried to every camera."""
    return ops.align_sources(_frames(spark, root, tz), day, moment)


def carry_selections(spark: SparkSession, root: str, selections: DataFrame | None = None, as_of: str = OPEN_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """What every camera shows for each chosen day and time, with the sunrise rule for today.

    By default every frame time on the full hour and every day's local midnight is chosen.
    """
    frames = _frames(spark, root, tz)
    if selections is None:
        hours = frames.where("timestamp % 3600 = 0").select(F.col("day_local").alias("chosen_day"), F.col("timestamp").alias("chosen_time"))
        days = frames.select(F.col("day_local").alias("chosen_day"), day_start_epoch(F.col("day_local"), tz).alias("chosen_time"))
        selections = hours.union(days)
    return ops.carry_selections(frames, default_frame(spark, root, as_of, tz), selections.distinct())


def frame_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods longer than six hours without a frame."""
    return ops.frame_gaps(ops.valid_frames(_images(spark, root)))


def duplicate_frame_keys(spark: SparkSession, root: str) -> DataFrame:
    """Camera times carried by more than one distinct frame."""
    return ops.duplicate_frame_keys(_images(spark, root))


def daylight_coverage(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of daylight hours with a frame per camera-day."""
    windows = ops.daylight_windows(_sun(spark, root, tz), tz)
    return ops.daylight_coverage(windows, ops.hourly_frames(_frames(spark, root, tz), windows, tz))


def camera_month_calendars(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Calendar grids for every camera and month with frames."""
    return ops.month_calendars(_frames(spark, root, tz))


def camera_start_view(
    spark: SparkSession, root: str, as_of: str = START_AS_OF, tz: str = DEFAULT_TZ, previews: bool = False
) -> DataFrame:
    """The camera browser's opening state: newest day, frame count, opening and middle frames with their pictures.

    Frames are chosen on metadata; payloads are read for the chosen ones only. With
    ``previews`` an ``open_preview`` thumbnail of the opening frame is added.
    """
    # One row per camera, written once: it chooses the payloads to read and is joined to them.
    view = Scratch(spark, "start-view").table(ops.start_view(_frames(spark, root, tz), _sites(spark, root), as_of, tz))
    view = ops.with_pictures(view, _images(spark, root), {"open_ts": "open_image", "middle_ts": "middle_image"}).select(
        "source", "day_local", "n_frames", "open_ts", "middle_ts", "open_image", "middle_image")
    if not previews:
        return view
    from telemark.operators import imaging

    thumbs = imaging.frame_previews(_images(spark, root), view, "open_ts").withColumnRenamed("preview", "open_preview")
    return view.join(thumbs, on=["source", "open_ts"], how="left")


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Format, size and decodability of every stored frame."""
    from telemark.operators import imaging

    return imaging.decode_frames(_images(spark, root))


def thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Inline JPEG thumbnails of the whole archive."""
    from telemark.operators import imaging

    return imaging.thumbnails(_images(spark, root))


def frame_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per camera counts of missing, empty, decodable and broken payloads."""
    from telemark.operators import imaging

    return imaging.payload_audit(_images(spark, root))


# What every camera, meter and vehicle sent within one local day; the payload column is a parameter.
HEARD_IN_RANGE = """
SELECT 'camera' AS kind, source AS device, count(*) AS rows, coalesce(sum(octet_length(IDENTIFIER(:image_col))), 0) AS payload_bytes,
       min(timestamp) AS first_s, max(timestamp) AS last_s
FROM {images} WHERE timestamp >= :lo AND timestamp < :hi GROUP BY source
UNION ALL
SELECT 'meter', home_id, count(*), 0, min(unix_seconds(ts)), max(unix_seconds(ts))
FROM {meter_readings} WHERE ts >= timestamp_seconds(:lo) AND ts < timestamp_seconds(:hi) GROUP BY home_id
UNION ALL
SELECT 'vehicle', vin, count(*), 0, min(unix_seconds(reading_ts)), max(unix_seconds(reading_ts))
FROM {vehicle_telemetry} WHERE reading_ts >= timestamp_seconds(:lo) AND reading_ts < timestamp_seconds(:hi) GROUP BY vin
"""


def named_parameter_query(
    spark: SparkSession,
    root: str,
    statement: str = HEARD_IN_RANGE,
    params: dict | None = None,
    day: str = BROWSE_DAY,
    image_col: str = "image_data",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Caller SQL with named values over the fact tables; by default what each device sent in one local day."""
    import datetime as dt

    from telemark.functions.localtime import local_day_bounds
    from telemark.sources.sql import run_query

    use_utc(spark)
    if params is None:
        lo, hi = local_day_bounds(dt.date.fromisoformat(day), tz)
        params = {"lo": lo, "hi": hi, "image_col": image_col}
    return run_query(spark, root, statement, params)


def camera_uptime(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per camera and local day: frames, span, longest silence and daylight coverage."""
    frames = _frames(spark, root, tz)
    windows = ops.daylight_windows(_sun(spark, root, tz), tz)
    coverage = ops.daylight_coverage(windows, ops.hourly_frames(frames, windows, tz))
    return ops.camera_uptime(frames, coverage)
