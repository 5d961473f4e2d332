"""Near copies among vectors: an exact cosine join by parts of rotated vectors.

Unit vectors with cosine c lie at squared distance 2 - 2c. Rotated at random and split into
parts, two such vectors must be close in at least one part: within that part's share of the
squared distance. So each part is joined by itself within its radius, and the pairs found are
checked exactly. A pair counts in the first part that finds it, so no list of pairs is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.batches import whole_keys
from telemark.llm.components import components
from telemark.session import Scratch

PARTS = 4
#: Vectors of one label that are compared in one task; more are compared in pairs of pieces.
CELL_VECTORS = 8_000
#: Slack for rounding when parts are compared; the final check has none.
ROUNDING = 1e-9


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def _columns(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(PARTS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _vectors(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, size)


def _slabs(cosine: float) -> Callable:
    """The slab of each part that a vector lies in; slabs are as wide as the part's radius."""
    @F.arrow_udf("array<int>")
    def find(column: pa.Array) -> pa.Array:
        sizes = np.diff(column.offsets.to_numpy())
        out: list = [None] * len(sizes)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            turned = _unit(_vectors(column.take(pa.array(rows)), size)) @ _rotation(size)
            first = turned[:, [part.start for part in _columns(size)]]
            radius = np.sqrt([(2 - 2 * cosine) * (part.stop - part.start) / size for part in _columns(size)]) + ROUNDING
            for row, slabs in zip(rows, np.floor(first / radius).astype(np.int32)):
                out[row] = slabs
        return pa.array(out, pa.list_(pa.int32()))
    return find


def _links(table: pa.Table, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of one cell: rows that lie in its slab, with each other and with the slab below."""
    size, part = table.column("size")[0].as_py(), table.column("part")[0].as_py()
    exact = _unit(_vectors(table.column("vector"), size))
    turned, columns = exact @ _rotation(size), _columns(size)
    own, piece = table.column("own").to_numpy(zero_copy_only=False), table.column("piece").to_numpy()
    apart = len(np.unique(piece)) > 1 or table.column("mixed")[0].as_py()
    mine = turned[:, columns[part]]
    square = (mine**2).sum(1)
    budget = [(2 - 2 * cosine) * (c.stop - c.start) / size + ROUNDING for c in columns]
    inside = np.flatnonzero(own)
    for start in range(0, len(inside), 512):
        rows = inside[start : start + 512]
        near = square[rows, None] + square - 2 * mine[rows] @ mine.T <= budget[part]
        a, b = np.nonzero(near)
        a = rows[a]
        keep = ~own[b] | (a < b)
        if apart:
            keep &= piece[a] != piece[b]
        a, b = a[keep], b[keep]
        for at in range(0, len(a), 100_000):
            x, y = a[at : at + 100_000], b[at : at + 100_000]
            close = (exact[x] * exact[y]).sum(1) >= cosine
            x, y = x[close], y[close]
            seen = np.zeros(len(x), bool)
            for k in range(part):
                seen |= ((turned[x, columns[k]] - turned[y, columns[k]]) ** 2).sum(1) <= budget[k]
            yield x[~seen], y[~seen]


def _join(cosine: float) -> Callable:
    """Links of each vector, and as many linked pairs as connecting them takes."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "cell", 1):
            node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            count, parent, pairs = np.zeros(len(node), np.int64), np.arange(len(node)), []
            for a, b in _links(table, cosine):
                count += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
                for x, y in zip(a.tolist(), b.tolist()):
                    p, q = x, y
                    while parent[p] != p:
                        parent[p] = p = parent[parent[p]]
                    while parent[q] != q:
                        parent[q] = q = parent[parent[q]]
                    if p != q:
                        parent[max(p, q)] = min(p, q)
                        pairs.append((x, y))
            some = np.flatnonzero(count)
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([node[some], node[a]])), pa.array(np.concatenate([node[some], node[b]])),
                 pa.array(np.concatenate([count[some], np.zeros(len(a), np.int64)]))], ["node", "other", "links"])
    return join


def similar_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = 0.93) -> DataFrame:
    """Links between vectors of one label with a cosine of ``cosine`` or more.

    Gives (id, n_links, component_id) for each row: the number of other vectors linked with
    it, and the least id that links lead to. Vectors that are null, empty or zero, hold a null or a
    number that isn't finite, or have no label or no id, are linked with nothing. Vectors of
    unequal length aren't linked. Rows equal in id, label and vector are one vector.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    value, kind = F.col(vector_col), dict(vectors.dtypes)[vector_col]
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.when(sound, value).alias("vector"))
    usable = rows.dropna().distinct()
    # Equal vectors are compared once.
    kinds = scratch.table(
        usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("slabs", _slabs(cosine)("vector"))
    )
    pieces = kinds.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("pieces"))
    placed = (
        kinds.join(pieces, "label").withColumn("piece", F.pmod(F.xxhash64("vector"), F.col("pieces")).cast("int"))
        .select("*", F.size("vector").alias("size"), F.posexplode("slabs").alias("part", "slab"))
        .withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("cell", F.xxhash64("label", "size", "part", F.col("slab") + F.when(F.col("own"), 0).otherwise(1), F.least("with", "piece"), F.greatest("with", "piece")))
        .select("cell", "node", "copies", "size", "part", "own", "piece", (F.col("with") != F.col("piece")).alias("mixed"), "vector")
    )
    found = scratch.table(placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_join(cosine), "node long, other long, links long"))
    links = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    members = usable.join(kinds.select("label", "vector", "node", "copies"), ["label", "vector"]).select("id", "label", "vector", "node", "copies")
    same = members.where("id <> node").select("id", "node")
    groups = components(found.where("links = 0").select(F.col("node").alias("a"), F.col("other").alias("b")).union(same))
    counted = (
        members.join(links, "node", "left").groupBy("id")
        .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        rows.select("id").join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
