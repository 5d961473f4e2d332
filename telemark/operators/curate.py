"""Curating raw telemetry: typing, quarantine of invalid rows, repeat removal and merges.

Quarantined rows keep every stored column plus a ``reason``; curated rows are
distinct. Merges keep one row per key, chosen by an explicit order, so the
result does not depend on how rows were split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.localtime import DEFAULT_TZ, local_date, valid_epoch
from telemark.operators.dwell import nan_to_null


def telemetry_reason() -> Column:
    """Why a GPS row is invalid, or null when it is valid."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(F.col("vin").isNull(), "null_vin")
        .when(F.col("reading_ts").isNull(), "null_reading_ts")
        .when(lat.isNull() | lon.isNull(), "null_position")
        .when(F.isnan(lat) | F.isnan(lon), "nan_position")
    )


def meter_reason() -> Column:
    """Why a meter row is quarantined, or null when it is kept."""
    return F.when(F.col("ts").isNull(), "null_ts")


# Date, T or a space, time, up to six decimals, and Z or an offset.
READABLE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
READABLE_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_time(text: Column) -> Column:
    """An instant from its text, in UTC unless an offset is written; null if it is in no ISO form or does not exist."""
    text = F.trim(text)
    return F.when(text.rlike(READABLE_TIME) & ~text.contains("\n"), text.try_cast("timestamp"))


def read_number(text: Column) -> Column:
    """A number from its text; null for anything but a sign, digits, a decimal point and an exponent."""
    text = F.trim(text)
    return F.when(text.rlike(READABLE_NUMBER) & ~text.contains("\n"), text.try_cast("double"))


def curate_exports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings from text, one per ``row_id``, and the rows without a readable time as they are."""
    rows = raw.dropDuplicates(["row_id"]).withColumn("_instant", read_time(F.col("ts")))
    typed = rows.where("_instant is not null").select(
        "row_id", F.col("_instant").alias("ts"), "home_id", "home_name",
        read_number(F.col("accumulated_consumption")).alias("e_daily"), read_number(F.col("last_meter_consumption")).alias("e_total"))
    return typed, rows.where("_instant is null").drop("_instant")


def image_reason() -> Column:
    """Why a frame row is quarantined, or null when it is kept."""
    t = F.col("timestamp")
    return F.when(t.isNull(), "null_timestamp").when(~valid_epoch(t), "timestamp_out_of_range")


def split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def curate_telemetry(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid fixes with their UTC reading date, and the quarantined rows."""
    kept, quarantined = split(raw, telemetry_reason())
    curated = kept.distinct().withColumn("reading_date", F.to_date("reading_ts"))
    return curated, quarantined


def conform_meter_counters(df: DataFrame) -> DataFrame:
    """Meter rows with NaN counters turned into null, names and ids as stored."""
    return df.withColumns(
        {
            "accumulated_consumption": nan_to_null(F.col("accumulated_consumption")),
            "last_meter_consumption": nan_to_null(F.col("last_meter_consumption")),
        }
    )


def curate_meters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct timed readings with NaN counters null and their UTC date, and the quarantined rows."""
    kept, quarantined = split(raw, meter_reason())
    curated = conform_meter_counters(kept).distinct().withColumn("reading_date", F.to_date("ts"))
    return curated, quarantined


def curate_images(raw: DataFrame, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(frame metadata, payloads keyed by seq, quarantined rows).

    Metadata is distinct on (source, timestamp, seq, payload digest) so no
    payload bytes are shuffled to remove repeats; payloads are kept once per
    seq, as rows sharing a seq are copies.
    """
    kept, quarantined = split(raw, image_reason())
    payload = F.col("image_data")
    meta = (
        kept.select(
            "source",
            "timestamp",
            "seq",
            F.octet_length(payload).cast("long").alias("n_bytes"),
            F.sha2(payload, 256).alias("_digest"),
        )
        .distinct()
        .drop("_digest")
        .withColumn("day_local", local_date(F.timestamp_seconds("timestamp"), tz))
    )
    payloads = kept.select("seq", "image_data").dropDuplicates(["seq"])
    return meta, payloads, quarantined.drop("image_data")


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (an aggregate, combined map-side)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col("_best")[c].alias(c) for c in others])
