"""The nightly run: from the raw tables to everything that the dashboards show, published as one set.

Each run writes a set of its own. Readers follow the newest marker in ``published``, which
is written last and in one step. So they see the old set or the new one, never a mix, and
a run that fails leaves the old set in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators import archive as frames_ops
from telemark.operators.energy import conform_readings
from telemark.plans import dwell, energy, ingest
from telemark.plans.archive import START_AS_OF
from telemark.session import children, touch, use_utc, work_path
from telemark.sources import read_table

LOADS = {
    "vehicle_telemetry": ingest.ingest_vehicle_telemetry,
    "meter_readings": ingest.ingest_meter_readings,
    "images": ingest.ingest_images,
}


class CountMismatchError(ValueError):
    """A loaded table does not account for every row that was read."""


def _camera_view(spark: SparkSession, meta: DataFrame, payloads: DataFrame, sites: DataFrame, as_of: str, path: str) -> DataFrame:
    """The camera browser's opening state; only the payloads of the chosen frames are joined to their times."""
    frames_ops.start_view(frames_ops.frame_index(meta), sites, as_of).write.parquet(path)
    view = spark.read.parquet(path)
    times = view.select("source", F.explode(F.array("open_ts", "middle_ts")).alias("timestamp")).distinct()
    chosen = meta.join(times, on=["source", "timestamp"], how="left_semi").select("source", "timestamp", "seq")
    return frames_ops.with_pictures(view, chosen.join(payloads, on="seq"), {"open_ts": "open_image", "middle_ts": "middle_image"}).select(
        "source", "day_local", "n_frames", "open_ts", "middle_ts", "open_image", "middle_image")


def _count(table: DataFrame, name: str) -> DataFrame:
    return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))


def nightly_refresh(
    spark: SparkSession, root: str, energy_as_of: str = energy.DASHBOARD_AS_OF, camera_as_of: str = START_AS_OF, output: str | None = None
) -> DataFrame:
    """Load fixes, readings and frames, build the dashboards' tables from what was loaded, and publish all of them together.

    Gives one row per table: table_name, rows_read, repeats, quarantined, rows_written. The first
    three are null for tables that are built from loaded ones. Raises :class:`CountMismatchError`,
    and publishes nothing, unless every row read is written, a repeat or quarantined.
    """
    use_utc(spark)
    base = output or work_path(spark, "nightly")
    version = uuid.uuid4().hex
    path = lambda name: f"{base}/sets/{version}/{name}"
    loaded = {name: load(spark, root, path(name)) for name, load in LOADS.items()}
    built = {
        "dwell_map": dwell.map_table(loaded["vehicle_telemetry"]),
        "energy_report": energy.report_table(conform_readings(loaded["meter_readings"]), energy_as_of),
        "home_cards": energy.cards_table(conform_readings(loaded["meter_readings"]), energy_as_of),
        "camera_start_view": _camera_view(
            spark, loaded["images"], spark.read.schema("seq long, image_data binary").parquet(path("images") + "/payloads"),
            read_table(spark, root, "camera_sites"), camera_as_of, path("chosen_frames")),
    }
    for name, table in built.items():
        table.write.parquet(path(name))

    # A null seq is a value of its own here, as it is for the repeats that loading removes.
    distinct = F.count_distinct("seq") + F.max(F.col("seq").isNull().cast("long"))
    distinct = F.coalesce(distinct, F.lit(0))
    read = reduce(DataFrame.union, [
        read_table(spark, root, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"), distinct.alias("distinct")) for name in LOADS])
    aside = reduce(DataFrame.union, [
        spark.read.schema("seq long").parquet(path(name) + "/quarantine").agg(F.lit(name).alias("table_name"), distinct.alias("quarantined")) for name in LOADS])
    written = reduce(DataFrame.union, [_count(table, name) for name, table in loaded.items()] + [_count(spark.read.parquet(path(name)), name) for name in built])
    written.join(read, on="table_name", how="left").join(aside, on="table_name", how="left").select(
        "table_name", "rows_read", (F.col("rows_read") - F.col("distinct")).alias("repeats"), "quarantined", "rows_written",
    ).coalesce(1).write.parquet(path("counts"))
    counts = spark.read.parquet(path("counts"))
    wrong = counts.where("rows_read <> repeats + quarantined + rows_written").collect()
    if wrong:
        raise CountMismatchError("; ".join(str(row.asDict()) for row in wrong))
    newest = children(spark, f"{base}/published")[-1:]
    number = int(newest[0].split("-")[0]) + 1 if newest else 0
    touch(spark, f"{base}/published/{number:010d}-{version}")
    return counts


def published(spark: SparkSession, name: str, output: str | None = None) -> DataFrame:
    """A table of the newest published set: a dashboard's table, a loaded one, or ``counts``."""
    base = output or work_path(spark, "nightly")
    markers = children(spark, f"{base}/published")
    if not markers:
        raise FileNotFoundError(f"nothing is published in {base}")
    path = f"{base}/sets/{markers[-1].split('-')[1]}/{name}"
    loaded = {"vehicle_telemetry": ("table", ingest.CURATED_TELEMETRY), "meter_readings": ("table", ingest.CURATED_METERS), "images": ("metadata", ingest.FRAME_METADATA)}
    if name not in loaded:
        return spark.read.parquet(path)
    folder, schema = loaded[name]
    return spark.read.schema(schema).parquet(f"{path}/{folder}").select(*schema.fieldNames())
