"""Reading a fact table from a SQL store in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.schemas import TABLES


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "seq",
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC as ``num_partitions`` parallel ranges of ``column``.

    The bounds come from one MIN/MAX query run by the store. Spark's range
    reads cover every value (rows with a null ``column`` go to the first
    range), so nothing is lost or repeated. Connection settings, credentials
    included, come only from ``url`` and ``properties``. ``declared`` names a
    table whose declared schema the result is cast to.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = int(bounds[0]), int(bounds[1])
        df = spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, min(num_partitions, hi - lo + 1)),
            properties=props,
        )
    if declared:
        schema = TABLES[declared]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
