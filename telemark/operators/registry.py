"""One register of all devices: vehicles, meters and cameras."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from telemark.functions.localtime import epoch_instant, valid_epoch


def _heard(rows: DataFrame, kind: str, stored: str, device: Column, seq: Column, instant: Column) -> DataFrame:
    return rows.where(F.col(stored).isNotNull()).select(
        F.lit(kind).alias("kind"), device.alias("device_id"), F.col(stored).alias("spelling"), seq.alias("seq"), instant.alias("heard"))
