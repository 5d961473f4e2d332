"""Zones of touching cells equal a brute-force union-find."""

import random

import pytest
from telemark.operators.zones import connected_cells


def brute(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a in cells:
        for b in cells:
            if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: min(g) for g in groups.values() for c in g}


@pytest.mark.parametrize("tile", [32, 4, 1])
def test_components_match_union_find(spark, tile):
    rnd = random.Random(2)
    cells = sorted({(rnd.randrange(-6, 6), rnd.randrange(-6, 6)) for _ in range(50)})
    cells += [(100 + i, 100 + i) for i in range(12)]  # a long diagonal chain
    df = spark.createDataFrame(cells, "lat_bin long, lon_bin long")
    got = {(r.lat_bin, r.lon_bin): (r.zone_lat_bin, r.zone_lon_bin) for r in connected_cells(df, tile=tile).collect()}
    assert got == brute(cells)
