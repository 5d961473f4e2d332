"""Neighbouring rows of a keyed sequence without one task per key.

A plain ``lag``/``lead`` window partitioned by the key sends all of one key's
rows to a single task, and a vehicle or meter can hold a large share of a
table. Here the window is partitioned by (key, time bucket) instead, so a busy
key spreads over many tasks; the rows at bucket edges take their neighbour
from a one-row-per-bucket summary, which is small enough to window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"

# One UTC day in microseconds: the default bucket width for time-ordered keys.
DAY_MICROS = 86_400_000_000


def day_bucket(ts: Column) -> Column:
    """UTC day number of a TIMESTAMP, a bucket that bounds rows per key by time."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("long")


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add (is-null, filled) column pairs so null keys group and join as one value."""
    cols: list[str] = []
    out = df
    for i, key in enumerate(keys):
        dtype = df.schema[key].dataType
        default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
        out = out.withColumns(
            {f"_k{i}n": F.col(key).isNull(), f"_k{i}v": F.coalesce(F.col(key), default)}
        )
        cols += [f"_k{i}n", f"_k{i}v"]
    return out, cols


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    direction: str = "next",
    prefix: str | None = None,
    keep_partitioning: bool = False,
) -> DataFrame | tuple[DataFrame, list[str]]:
    """Add the ``carry`` columns of the adjacent row of the same key.

    Rows of a key are ordered by ``order`` (ascending); ``bucket`` must be
    non-decreasing along that order (a time bucket of the first order column).
    ``direction`` is ``"next"`` or ``"previous"``; the new columns are
    ``prefix + name`` and are null at the key's end. Null keys form one key.

    With ``keep_partitioning`` the helper key and bucket columns stay, and their
    names are returned too, so a later step grouped by them needs no shuffle.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    forward = direction == "next"
    prefix = prefix if prefix is not None else ("next_" if forward else "prev_")
    shift = F.lead if forward else F.lag

    keyed, kcols = null_safe_keys(df, keys)
    keyed = keyed.withColumn(BUCKET, bucket)
    parts = kcols + [BUCKET]
    payload = F.struct(*[F.col(c) for c in carry])
    ordering = F.struct(*[F.col(c) for c in order])

    inner = Window.partitionBy(*parts).orderBy(*order)
    rows = keyed.withColumns(
        {
            "_inner": shift(payload, 1).over(inner),
            "_edge": shift(F.lit(True), 1).over(inner).isNull(),
        }
    )

    # First row of each bucket (for forward lookups) or last row (backward).
    pick = F.min_by if forward else F.max_by
    ends = keyed.groupBy(*parts).agg(pick(payload, ordering).alias("_end"))
    across = Window.partitionBy(*kcols).orderBy(BUCKET)
    links = ends.select(*parts, shift(F.col("_end"), 1).over(across).alias("_cross"))

    joined = rows.join(links, on=parts, how="left")
    chosen = F.when(F.col("_edge"), F.col("_cross")).otherwise(F.col("_inner"))
    out = joined.withColumn("_nb", chosen)
    out = out.withColumns({prefix + c: F.col("_nb")[c] for c in carry})
    out = out.drop("_inner", "_edge", "_cross", "_nb")
    if keep_partitioning:
        return out, parts
    return out.drop(*parts)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str], bucket: Column) -> DataFrame:
    """Turn the ``sums`` columns into running totals of each key, the row itself included.

    Like :func:`neighbour`, totals run inside (key, bucket), and each bucket starts from
    the sums of the earlier ones, taken from one row per bucket. Rows that are equal in
    ``order`` are added in any order. Null keys form one key.
    """
    keyed, kcols = null_safe_keys(df, keys)
    keyed = keyed.withColumn(BUCKET, bucket)
    parts = kcols + [BUCKET]
    inner = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*kcols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    each = keyed.groupBy(*parts).agg(*[F.sum(c).alias(f"_in_{c}") for c in sums])
    carried = each.select(*parts, *[F.sum(f"_in_{c}").over(before).alias(f"_from_{c}") for c in sums])
    rows = keyed.withColumns({c: F.sum(c).over(inner) for c in sums}).join(carried, on=parts)
    return rows.withColumns({c: F.col(c) + F.coalesce(f"_from_{c}", F.lit(0)) for c in sums}).select(*df.columns)


def values_at_shares(df: DataFrame, group: Sequence[str], value: str, shares: dict[str, tuple[int, int]], bucket: Column) -> DataFrame:
    """Exact order statistics: per group ``n`` and, for each (a, b) of ``shares``, the value at rank ceil(a * n / b).

    Equal values are counted before they are ordered, and running counts are split by
    ``bucket`` (non-decreasing in the value), so a group of any size spreads over tasks.
    Group columns must not be null.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_upto"))
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, group, [value], ["_upto"], bucket).join(sizes, on=list(group))
    reached = {name: F.col("_upto") * b >= F.col("n") * a for name, (a, b) in shares.items()}
    return ranked.groupBy(*group, "n").agg(*[F.min(F.when(at, F.col(value))).alias(name) for name, at in reached.items()])


# Buckets that each keep their own top rows before the final ranking.
TOP_BUCKETS = 64


def top_rows(df: DataFrame, k: int, ordering: Sequence[Column], spread: Sequence[str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``ordering``, numbered 1..k in column ``name``.

    Rows are hashed on ``spread`` into buckets that each keep their own first
    ``k`` (a per-group limit applied before the shuffle); only those at most
    ``TOP_BUCKETS * k`` rows meet in the final ranking.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(TOP_BUCKETS))
    local = Window.partitionBy("_top_bucket").orderBy(*ordering)
    kept = (
        df.withColumn("_top_bucket", bucket)
        .withColumn("_top_rank", F.row_number().over(local))
        .filter(F.col("_top_rank") <= k)
        .drop("_top_rank")
    )
    ranked = kept.withColumn(name, F.row_number().over(Window.orderBy(*ordering)))
    return ranked.filter(F.col(name) <= k).drop("_top_bucket")
