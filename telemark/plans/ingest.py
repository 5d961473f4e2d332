"""Loading raw telemetry into curated tables, and merging late batches into them.

Curated tables are Parquet, partitioned by date, in the shared work folder
unless an output path is given. Loads overwrite their output, so a rerun on
the same input changes nothing. Merges rewrite only the date partitions a
batch touches and record each committed batch, so a rerun or a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.operators import archive, curate
from telemark.schemas import METER_READINGS, VEHICLE_TELEMETRY
from telemark.session import path_exists, shared_dir, touch, use_utc, work_path
from telemark.sources import read_table

CURATED_TELEMETRY = T.StructType(VEHICLE_TELEMETRY.fields + [T.StructField("reading_date", T.DateType())])
CURATED_METERS = T.StructType(METER_READINGS.fields + [T.StructField("reading_date", T.DateType())])
FRAME_METADATA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("day_local", T.DateType()),
    ]
)
UPSERTED_METERS = T.StructType(
    [
        T.StructField("home_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("home_name", T.StringType()),
        T.StructField("accumulated_consumption", T.DoubleType()),
        T.StructField("last_meter_consumption", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("reading_date", T.DateType()),
    ]
)
UPSERTED_TELEMETRY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("vin", T.StringType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("received_date", T.DateType()),
    ]
)


# First local day that the packaged thinning of the frame archive leaves alone.
KEEP_FROM = "2024-12-15"


def _read(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def ingest_vehicle_telemetry(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Curated GPS fixes: declared schema (failing on drift), exact repeats removed,
    invalid fixes quarantined with a reason, partitioned by UTC reading date."""
    use_utc(spark)
    raw = read_table(spark, root, "vehicle_telemetry", strict=True)
    curated, quarantined = curate.curate_telemetry(raw)
    base = output or work_path(spark, "curated", "vehicle_telemetry")
    curated.hint("rebalance", "reading_date").write.mode("overwrite").partitionBy("reading_date").parquet(base + "/table")
    quarantined.write.mode("overwrite").parquet(base + "/quarantine")
    return _read(spark, base + "/table", CURATED_TELEMETRY, [f.name for f in CURATED_TELEMETRY.fields])


def ingest_meter_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Curated meter readings: NaN counters null, exact repeats removed, timeless rows
    quarantined, partitioned by UTC reading date."""
    use_utc(spark)
    raw = read_table(spark, root, "meter_readings", strict=True)
    curated, quarantined = curate.curate_meters(raw)
    base = output or work_path(spark, "curated", "meter_readings")
    curated.hint("rebalance", "reading_date").write.mode("overwrite").partitionBy("reading_date").parquet(base + "/table")
    quarantined.write.mode("overwrite").parquet(base + "/quarantine")
    return _read(spark, base + "/table", CURATED_METERS, [f.name for f in CURATED_METERS.fields])


def ingest_meter_exports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed readings from exported text: unreadable counters null, rows without a readable time quarantined as they are.

    The table is laid out by time, so that a filter on it skips most row groups.
    """
    use_utc(spark)
    typed, quarantined = curate.curate_exports(read_table(spark, root, "meter_exports", strict=True))
    base = output or work_path(spark, "curated", "meter_exports")
    typed.repartitionByRange("ts").sortWithinPartitions("ts").write.mode("overwrite").parquet(base + "/table")
    quarantined.write.mode("overwrite").parquet(base + "/quarantine")
    return spark.read.schema(typed.schema).parquet(base + "/table")


def ingest_images(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Frame metadata partitioned by camera and local day, payloads stored apart keyed
    by seq, and rows with impossible times quarantined."""
    use_utc(spark)
    raw = read_table(spark, root, "images", strict=True)
    meta, payloads, quarantined = curate.curate_images(raw)
    base = output or work_path(spark, "curated", "images")
    meta.hint("rebalance", "source", "day_local").write.mode("overwrite").partitionBy("source", "day_local").parquet(base + "/metadata")
    payloads.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("overwrite").parquet(
        base + "/payloads"
    )
    quarantined.write.mode("overwrite").parquet(base + "/quarantine")
    return _read(spark, base + "/metadata", FRAME_METADATA, [f.name for f in FRAME_METADATA.fields])


def _committed(spark: SparkSession, table: str, batch_id: str) -> bool:
    return path_exists(spark, f"{table}/_batches/{batch_id}")


def _merge(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str],
    partition: str,
    batch_id: str,
) -> bool:
    """Merge one batch; returns False when the batch was already committed."""
    if _committed(spark, table, batch_id):
        return False
    shared_dir(spark)
    columns = [f.name for f in schema.fields]
    rows = batch.select(*columns)
    if path_exists(spark, f"{table}/data"):
        # The dates a batch touches are few (arrivals lag by hours to days), so they
        # become a literal filter that prunes every other partition of the table.
        touched = [r[0] for r in rows.select(partition).distinct().collect()]
        existing = spark.read.schema(schema).parquet(f"{table}/data").filter(
            F.col(partition).isin(touched) | (F.col(partition).isNull() if None in touched else F.lit(False))
        )
        rows = existing.select(*columns).unionByName(rows)
    merged = curate.latest_per_key(rows, keys, order).select(*columns).checkpoint()
    (
        merged.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(f"{table}/data")
    )
    touch(spark, f"{table}/_batches/{batch_id}")
    return True


def merge_meter_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> bool:
    """Merge newly arrived meter readings into ``table``, one row per (home_id, ts).

    The row with the greatest received_at, then seq, wins; rows without ts are
    skipped and NaN counters become null. A batch id already committed is
    skipped, so reruns change nothing.
    """
    use_utc(spark)
    rows = curate.conform_meter_counters(batch.filter(F.col("ts").isNotNull())).withColumn(
        "reading_date", F.to_date("ts")
    )
    return _merge(spark, rows, table, UPSERTED_METERS, ["home_id", "ts"], ["received_at", "seq"], "reading_date", batch_id)


def merge_telemetry_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> bool:
    """Merge re-delivered and late GPS fixes into ``table``, one row per seq, values as stored."""
    use_utc(spark)
    rows = batch.withColumn("received_date", F.to_date("received_at"))
    return _merge(spark, rows, table, UPSERTED_TELEMETRY, ["seq"], ["received_at"], "received_date", batch_id)


def read_upserted_meters(spark: SparkSession, table: str) -> DataFrame:
    """The merged meter table, in its published columns."""
    return spark.read.schema(UPSERTED_METERS).parquet(f"{table}/data").select(
        *[f.name for f in UPSERTED_METERS.fields if f.name != "reading_date"]
    )


def read_upserted_telemetry(spark: SparkSession, table: str) -> DataFrame:
    """The merged telemetry table, in its published columns."""
    return spark.read.schema(UPSERTED_TELEMETRY).parquet(f"{table}/data").select(
        *[f.name for f in UPSERTED_TELEMETRY.fields if f.name != "received_date"]
    )


def thin_frame_archive(spark: SparkSession, root: str, keep_from: str = KEEP_FROM, output: str | None = None) -> DataFrame:
    """Write a copy of the frame archive without the old frames that the browser never shows by itself, and list those.

    Days before ``keep_from`` keep their hourly frames and their latest one. The archive that
    is read stays as it is.
    """
    use_utc(spark)
    images = read_table(spark, root, "images", strict=True)
    frames = archive.frame_index(images)
    days = frames.select("source", "day_local").distinct()
    sun = archive.sun_times(days, archive.locate_sources(days, read_table(spark, root, "camera_sites")))
    gone = archive.superfluous_frames(frames, archive.hourly_frames(frames, archive.daylight_windows(sun)), keep_from)
    base = output or work_path(spark, "thinned")
    sizes = images.select("seq", F.coalesce(F.octet_length("image_data"), F.lit(0)).cast("long").alias("n_bytes")).dropDuplicates(["seq"])
    gone.join(sizes, on="seq").write.mode("overwrite").parquet(base + "/removed")
    removed = spark.read.parquet(base + "/removed")
    images.join(removed.select("seq"), on="seq", how="left_anti").select(images.columns).write.mode("overwrite").parquet(base + "/images")
    return removed
