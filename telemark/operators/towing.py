"""Vehicles that move while their engine is off: theft and towing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.operators.sequence import DAY_MICROS, neighbour, running_totals
from telemark.operators.trips import haversine_m
from telemark.operators.visits import SPHERE_M

# How far from its first place, in metres, a vehicle may be seen before it counts as moved.
MOVED_M = 500.0


def _day():
    return F.floor(F.col("at") / F.lit(DAY_MICROS))


def off_periods(switches: DataFrame) -> DataFrame:
    """Times with the engine off: vin, since and until (microseconds; null while it lasts).

    ``switches`` has vin, at, seq and ignition_on. Each sets the engine's state until the next,
    so an event that repeats the state changes nothing. Copies count once.
    """
    order = ["at", "seq"]
    events = switches.select("vin", *order, "ignition_on").dropDuplicates(["vin", *order])
    changes = neighbour(events, ["vin"], order, ["ignition_on"], _day(), "previous").where("not (ignition_on <=> prev_ignition_on)")
    spans = neighbour(changes.select(events.columns), ["vin"], order, ["at"], _day())
    return spans.where("not ignition_on and (next_at is null or next_at > at)").select("vin", F.col("at").alias("since"), F.col("next_at").alias("until"))


def fixes_while_off(fixes: DataFrame, periods: DataFrame) -> DataFrame:
    """Fixes (vin, at, seq, latitude, longitude) inside a period, with its start ``since``.

    A vehicle's periods don't overlap. So a running total that a period's start raises by its
    time, and its end lowers again, names the period of every fix without comparing the two.
    """
    mark = lambda at, rank, sign: F.struct(F.col(at).alias("at"), F.lit(rank).alias("rank"), (F.col("since") * sign).alias("since"), F.lit(sign).cast("long").alias("off"))
    # At one instant, a period ends before the next starts, and fixes come last.
    marks = periods.select("vin", F.inline(F.array(mark("since", 1, 1), mark("until", 0, -1)))).where("at is not null")
    seen = fixes.select("vin", "at", "seq", "latitude", "longitude", *[F.lit(0).cast("long").alias(c) for c in ("since", "off")], F.lit(2).alias("rank"))
    return running_totals(seen.unionByName(marks, allowMissingColumns=True), ["vin"], ["at", "rank"], ["since", "off"], _day()).where(
        "rank = 2 and off > 0").drop("rank", "off")


def moved_while_off(fixes: DataFrame, periods: DataFrame, moved_m: float = MOVED_M) -> DataFrame:
    """The first fix of each period that is more than ``moved_m`` from the period's first: vin, since, moved, latitude, longitude."""
    inside = fixes_while_off(fixes, periods)
    first = inside.groupBy("vin", "since").agg(F.min(F.struct("at", "seq", "latitude", "longitude")).alias("first"))
    away = haversine_m(F.col("first.latitude"), F.col("first.longitude"), F.col("latitude"), F.col("longitude"), SPHERE_M)
    moved = inside.join(first, on=["vin", "since"]).where(away > moved_m)
    return moved.groupBy("vin", "since").agg(F.min(F.struct("at", "seq", "latitude", "longitude")).alias("m")).select(
        "vin", "since", F.col("m.at").alias("moved"), "m.latitude", "m.longitude")
