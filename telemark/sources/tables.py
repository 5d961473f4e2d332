"""Reading the fact tables from files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemark.schemas import TABLES


class SchemaDriftError(ValueError):
    """A stored file no longer matches the declared schema of its table."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when the stored columns differ from the declared ones.

    Reads only file footers. Every declared column must be present with the
    same type; extra stored columns are tolerated, as reads select by name.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDriftError(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    strict: bool = False,
    **options: str,
) -> DataFrame:
    """Scan a fact table with its declared schema.

    ``strict`` first compares the stored schema with the declared one and raises
    :class:`SchemaDriftError` on any difference. Column pruning and filters
    applied later reach the scan, so jobs that ignore payloads never read them.
    """
    declared = TABLES[name]
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    if strict and fmt == "parquet":
        check_schema(spark, path, declared)
    return spark.read.format(fmt).schema(declared).options(**options).load(path)
