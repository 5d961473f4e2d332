"""A dwell map without places that tell who was there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.operators.dwell import MICROS_PER_SECOND
from telemark.session import Scratch

# Vehicles that a published square covers at least.
LEAST_VEHICLES = 5
# The largest squares are 2**13 cells wide.
LAST_LEVEL = 13


def shareable_squares(dwell: DataFrame, least: int = LEAST_VEHICLES, last_level: int = LAST_LEVEL) -> DataFrame:
    """Squares that each cover at least ``least`` vehicles: level, square_lat, square_lon, vehicles, total_seconds.

    ``dwell`` has one row per vehicle and cell. A cell with enough vehicles is published as it
    is; the rest pass on to squares of twice the width, again and again. What is left over is
    not published. From the first doubling on a square holds fewer than ``least`` vehicles from
    each of its quarters, so the rows that still meet in one place are few.
    """
    scratch = Scratch(dwell.sparkSession, "squares")
    square = ["square_lat", "square_lon"]
    entries = scratch.table(dwell.where("vin is not null and dwell_us > 0").select(
        "vin", F.col("lat_bin").alias("square_lat"), F.col("lon_bin").alias("square_lon"), "dwell_us"))
    totals = entries.groupBy(*square).agg(F.count(F.lit(1)).alias("vehicles"), F.sum("dwell_us").alias("total_us"))
    published = [totals.where(F.col("vehicles") >= least).withColumn("level", F.lit(0))]
    rest = entries.join(totals.where(F.col("vehicles") < least).select(*square), on=square, how="left_semi")
    for level in range(1, last_level + 1):
        wider = rest.groupBy("vin", *[F.floor(F.col(c) / 2).alias(c) for c in square]).agg(F.sum("dwell_us").alias("dwell_us"))
        counted = scratch.table(wider.withColumn("vehicles", F.count(F.lit(1)).over(Window.partitionBy(*square))))
        enough = counted.where(F.col("vehicles") >= least)
        published.append(enough.groupBy(*square).agg(F.count(F.lit(1)).alias("vehicles"), F.sum("dwell_us").alias("total_us")).withColumn("level", F.lit(level)))
        rest = counted.where(F.col("vehicles") < least).drop("vehicles")
    return reduce(DataFrame.unionByName, published).select("level", *square, "vehicles", (F.col("total_us") / F.lit(MICROS_PER_SECOND)).alias("total_seconds"))
