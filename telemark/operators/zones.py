"""Zones of touching grid cells, found as connected components.

Cells are first joined inside square blocks with a union-find (a block holds a
bounded number of cells). Block components that touch across block edges are
then joined by label propagation: every component starts with a random label
(a hash), takes the smallest label among its neighbours and jumps to the label
of the component its label names, so labels settle in a few rounds. A zone is
named by its smallest (lat_bin, lon_bin). Every round's labels are written to
the shared work folder and read back, so each round's plan stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.operators.dwell import MICROS_PER_SECOND, vin_identity
from telemark.session import Scratch

# Fleet dwell a cell needs to count as busy, in seconds.
BUSY_SECONDS = 3600.0
# Shortest gap to the next fix that counts as a parking stop, in seconds.
STOP_SECONDS = 300
# The eight neighbours of a cell: lat_bin and lon_bin each differ by at most one.
NEIGHBOUR_OFFSETS = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)]
# Side of the square blocks of cells solved locally before blocks are joined.
TILE_CELLS = 32


def touching_pairs(cells: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Pairs of cells of the same group that touch (corners count), both directions."""
    offsets = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db")) for a, b in NEIGHBOUR_OFFSETS])
    probes = cells.select(*group, "lat_bin", "lon_bin", F.explode(offsets).alias("o")).select(
        *group,
        F.col("lat_bin").alias("src_lat"),
        F.col("lon_bin").alias("src_lon"),
        (F.col("lat_bin") + F.col("o.da")).alias("lat_bin"),
        (F.col("lon_bin") + F.col("o.db")).alias("lon_bin"),
    )
    return probes.join(cells.select(*group, "lat_bin", "lon_bin"), on=[*group, "lat_bin", "lon_bin"]).select(
        *group, "src_lat", "src_lon", F.col("lat_bin").alias("dst_lat"), F.col("lon_bin").alias("dst_lon")
    )


def _propagate(
    scratch: Scratch, nodes: DataFrame, edges: DataFrame, group: list[str], max_rounds: int
) -> DataFrame:
    """Connected components of a graph of cells by label propagation with pointer jumping.

    ``nodes`` has ``group + [lat_bin, lon_bin]``; ``edges`` has ``group + [src_lat,
    src_lon, dst_lat, dst_lon]`` in both directions. Returns the nodes with
    ``lbl``, a label shared by exactly the nodes of one component. Working
    labels are random (a hash of the cell), so minima are spread along chains;
    cell coordinates break hash ties and let a label name its cell.
    """
    labels = scratch.table(
        nodes.select(
            *group,
            "lat_bin",
            "lon_bin",
            F.struct(
                F.xxhash64(*group, "lat_bin", "lon_bin").alias("h"),
                F.col("lat_bin").alias("a"),
                F.col("lon_bin").alias("b"),
            ).alias("lbl"),
        )
    )
    current = [scratch.last]
    for _ in range(max_rounds):
        seen = (
            edges.join(
                labels.withColumnRenamed("lat_bin", "src_lat").withColumnRenamed("lon_bin", "src_lon"),
                on=[*group, "src_lat", "src_lon"],
            )
            .groupBy(*group, F.col("dst_lat").alias("lat_bin"), F.col("dst_lon").alias("lon_bin"))
            .agg(F.min("lbl").alias("nb"))
        )
        step = scratch.table(
            labels.join(seen, on=[*group, "lat_bin", "lon_bin"], how="left").select(
                *group, "lat_bin", "lon_bin", "lbl", F.least("lbl", F.coalesce("nb", "lbl")).alias("new")
            )
        )
        written = [scratch.last]
        for _jump in range(2):
            hop = step.select(
                *group, F.col("lat_bin").alias("na"), F.col("lon_bin").alias("nb"), F.col("new").alias("hop")
            )
            step = scratch.table(
                step.withColumns({"na": F.col("new.a"), "nb": F.col("new.b")})
                .join(hop, on=[*group, "na", "nb"], how="left")
                .select(*group, "lat_bin", "lon_bin", "lbl", F.least("new", F.coalesce("hop", "new")).alias("new"))
            )
            written.append(scratch.last)
        changed = step.filter(F.col("new") != F.col("lbl")).limit(1).count()
        labels = step.select(*group, "lat_bin", "lon_bin", F.col("new").alias("lbl"))
        # Only the newest table is read from here on; earlier rounds' tables go.
        for path in current + written[:-1]:
            scratch.discard(path)
        current = written[-1:]
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


def _tile_components(group: list[str]):
    """Union-find over the cells of each tile; each cell gets its tile component's smallest cell."""
    keys = [*group, "_tx", "_ty"]

    def solve(cells: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
        parent = {c: c for c in cells}

        def find(c):
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        for a, b in cells:
            for da, db in NEIGHBOUR_OFFSETS:
                other = (a + da, b + db)
                if other in parent:
                    ra, rb = find((a, b)), find(other)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
        return {c: find(c) for c in cells}

    def run(batches):
        import pandas as pd

        key, rows = None, []

        def flush(rows):
            roots = solve([(r[-2], r[-1]) for r in rows])
            return [(*r[: len(group)], r[-2], r[-1], *roots[(r[-2], r[-1])]) for r in rows]

        for pdf in batches:
            out = []
            cols = [pdf[c].tolist() for c in [*keys, "lat_bin", "lon_bin"]]
            for rec in zip(*cols):
                k = rec[: len(keys)]
                if k != key:
                    if rows:
                        out.extend(flush(rows))
                    key, rows = k, []
                rows.append((*rec[: len(group)], rec[-2], rec[-1]))
            if out:
                yield pd.DataFrame(out, columns=[*group, "lat_bin", "lon_bin", "loc_a", "loc_b"])
        if rows:
            yield pd.DataFrame(flush(rows), columns=[*group, "lat_bin", "lon_bin", "loc_a", "loc_b"])

    return run


def connected_cells(
    cells: DataFrame, group: Sequence[str] = (), tile: int = TILE_CELLS, max_rounds: int = 200
) -> DataFrame:
    """Label every cell with the smallest (lat_bin, lon_bin) of its connected group.

    ``group`` columns split the graph (for example per vehicle); they must be
    non-null. Components are first found inside ``tile`` x ``tile`` blocks of
    cells with a union-find (a block holds a bounded number of cells), then the
    block components that touch across block edges are joined by label
    propagation over that much smaller graph. Returns
    ``group + [lat_bin, lon_bin, zone_lat_bin, zone_lon_bin]``.
    """
    spark = cells.sparkSession
    group = list(group)
    scratch = Scratch(spark, "zones")
    schema = cells.select(*group).schema
    nodes = cells.select(*group, "lat_bin", "lon_bin").distinct().withColumns(
        {"_tx": F.floor(F.col("lat_bin") / tile), "_ty": F.floor(F.col("lon_bin") / tile)}
    )
    out_schema = T.StructType(
        list(schema.fields)
        + [T.StructField(c, T.LongType()) for c in ("lat_bin", "lon_bin", "loc_a", "loc_b")]
    )
    local = scratch.table(
        nodes.repartition(*group, "_tx", "_ty")
        .sortWithinPartitions(*group, "_tx", "_ty")
        .select(*group, "_tx", "_ty", "lat_bin", "lon_bin")
        .mapInPandas(_tile_components(group), out_schema)
    )
    pairs = touching_pairs(local.select(*group, "lat_bin", "lon_bin"), group).filter(
        (F.floor(F.col("src_lat") / tile) != F.floor(F.col("dst_lat") / tile))
        | (F.floor(F.col("src_lon") / tile) != F.floor(F.col("dst_lon") / tile))
    )
    src = local.select(*group, F.col("lat_bin").alias("src_lat"), F.col("lon_bin").alias("src_lon"),
                       F.col("loc_a").alias("sa"), F.col("loc_b").alias("sb"))
    dst = local.select(*group, F.col("lat_bin").alias("dst_lat"), F.col("lon_bin").alias("dst_lon"),
                       F.col("loc_a").alias("da"), F.col("loc_b").alias("db"))
    links = (
        pairs.join(src, on=[*group, "src_lat", "src_lon"])
        .join(dst, on=[*group, "dst_lat", "dst_lon"])
        .select(*group, F.col("sa").alias("src_lat"), F.col("sb").alias("src_lon"),
                F.col("da").alias("dst_lat"), F.col("db").alias("dst_lon"))
        .distinct()
    )
    links = scratch.table(links)
    comp_nodes = links.select(*group, F.col("src_lat").alias("lat_bin"), F.col("src_lon").alias("lon_bin")).distinct()
    merged = _propagate(scratch, comp_nodes, links, group, max_rounds).select(
        *group, F.col("lat_bin").alias("loc_a"), F.col("lon_bin").alias("loc_b"), "lbl"
    )
    # Block components without links keep a label of their own smallest cell.
    own = F.struct(F.lit(0).cast("long").alias("h"), F.col("loc_a").alias("a"), F.col("loc_b").alias("b"))
    labelled = local.join(merged, on=[*group, "loc_a", "loc_b"], how="left").withColumn(
        "lbl", F.coalesce(F.col("lbl"), own)
    )
    names = labelled.groupBy(*group, "lbl").agg(F.min(F.struct("lat_bin", "lon_bin")).alias("z"))
    return labelled.join(names, on=[*group, "lbl"]).select(
        *group, "lat_bin", "lon_bin", F.col("z.lat_bin").alias("zone_lat_bin"), F.col("z.lon_bin").alias("zone_lon_bin")
    )


def dwell_zones(totals: DataFrame, min_seconds: float = BUSY_SECONDS) -> DataFrame:
    """Busy cells (fleet dwell >= ``min_seconds``) with the zone of touching cells they join."""
    busy = totals.filter(F.col("total_us") >= F.lit(int(min_seconds * MICROS_PER_SECOND))).select(
        "lat_bin", "lon_bin", "total_us", "total_seconds"
    )
    # Written once: the labelling and the final join both read the busy cells.
    busy = Scratch(totals.sparkSession, "busy-cells").table(busy)
    labels = connected_cells(busy)
    return busy.join(labels, on=["lat_bin", "lon_bin"])


def zone_totals(dwell: DataFrame, zoned: DataFrame) -> DataFrame:
    """Cells, dwell and distinct vehicles of every zone."""
    sizes = zoned.groupBy("zone_lat_bin", "zone_lon_bin").agg(
        F.count(F.lit(1)).alias("cells"),
        (F.sum("total_us") / F.lit(MICROS_PER_SECOND)).alias("total_seconds"),
    )
    owners = (
        dwell.select("vin", "lat_bin", "lon_bin")
        .join(zoned.select("lat_bin", "lon_bin", "zone_lat_bin", "zone_lon_bin"), on=["lat_bin", "lon_bin"])
        .groupBy("zone_lat_bin", "zone_lon_bin")
        .agg(F.count_distinct(vin_identity()).alias("vehicles"))
    )
    return sizes.join(owners, on=["zone_lat_bin", "zone_lon_bin"], how="left").select(
        "zone_lat_bin", "zone_lon_bin", "cells", "total_seconds", F.coalesce("vehicles", F.lit(0)).alias("vehicles")
    )


def place_clusters(intervals: DataFrame, stop_seconds: int = STOP_SECONDS) -> DataFrame:
    """Recurring parking places of every vehicle.

    A stop is a valid fix followed by at least ``stop_seconds`` without another
    fix. Touching cells holding a vehicle's stops form one place. Per place:
    its cells, stops, distinct UTC days with a stop, parked seconds, the
    dwell-weighted centre of its stops, whether it recurs (stops on two or more
    days) and its rank among the vehicle's places by parked time.
    """
    gap = F.unix_micros("next_ts") - F.unix_micros("reading_ts")
    stops = intervals.filter(F.col("next_ts").isNotNull() & (gap >= F.lit(stop_seconds * MICROS_PER_SECOND)))
    stops = stops.withColumns(
        {"_vn": F.col("vin").isNull(), "_vv": F.coalesce("vin", F.lit("")), "_us": gap}
    ).select("vin", "_vn", "_vv", "lat_bin", "lon_bin", "latitude", "longitude", "reading_ts", "_us")
    # Written once: the labelling and the per-place totals both read the stops.
    stops = Scratch(intervals.sparkSession, "stops").table(stops)
    labelled = connected_cells(stops.select("_vn", "_vv", "lat_bin", "lon_bin"), group=["_vn", "_vv"])
    joined = stops.join(labelled, on=["_vn", "_vv", "lat_bin", "lon_bin"])
    places = joined.groupBy("_vn", "_vv", "zone_lat_bin", "zone_lon_bin").agg(
        F.count_distinct(F.struct("lat_bin", "lon_bin")).alias("cells"),
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct(F.to_date("reading_ts")).alias("days"),
        F.sum("_us").alias("_us"),
        (F.sum(F.col("latitude") * F.col("_us")) / F.sum("_us")).alias("centre_lat"),
        (F.sum(F.col("longitude") * F.col("_us")) / F.sum("_us")).alias("centre_lon"),
    )
    by_vehicle = Window.partitionBy("_vn", "_vv").orderBy(F.desc("_us"), "zone_lat_bin", "zone_lon_bin")
    return places.select(
        F.when(~F.col("_vn"), F.col("_vv")).alias("vin"),
        F.col("zone_lat_bin").alias("place_lat_bin"),
        F.col("zone_lon_bin").alias("place_lon_bin"),
        "cells",
        "stops",
        "days",
        (F.col("_us") / F.lit(MICROS_PER_SECOND)).alias("parked_seconds"),
        "centre_lat",
        "centre_lon",
        (F.col("days") >= 2).alias("recurring"),
        F.row_number().over(by_vehicle).alias("place_rank"),
    )
