"""Caller-supplied SQL over the stored tables, with named parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from telemark.schemas import TABLES
from telemark.sources.tables import read_table


def run_query(spark: SparkSession, root: str, statement: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``statement`` with named parameters over the tables below ``root``.

    Tables are referenced as ``{vehicle_telemetry}``, ``{meter_readings}``,
    ``{images}`` and ``{camera_sites}``; values as ``:name``. A caller-chosen
    column, such as the payload column, is passed as a parameter and used as
    ``IDENTIFIER(:name)``, so no text is pasted into the statement. Only the
    tables the statement names are read, with their declared schemas.
    """
    frames = {name: read_table(spark, root, name) for name in TABLES if "{" + name + "}" in statement}
    return spark.sql(statement, args=params or {}, **frames)
