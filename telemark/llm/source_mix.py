"""Mixing sources by temperature, laid out as blocks that each hold the target mix."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.session import Scratch

#: Exponents tried in one pass over the sources, and passes.
SECTIONS, PASSES = 16, 7
#: Steps in which the order of a source's documents is measured.
STEPS = 1024


def _exponent(shares: DataFrame, entropy: float) -> float:
    """The largest exponent (1: natural shares, 0: all alike) whose weights have the entropy asked for.

    The interval that holds it is cut again and again; sums over all sources stay in Spark.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / SECTIONS for k in range(1, SECTIONS + 1)]
        power = lambda a: F.pow("share", F.lit(a))
        sums = shares.agg(*[F.sum(power(a)) for a in tried], *[F.sum(power(a) * a * F.log("share")) for a in tried]).first()
        reached = [a for a, z, s in zip(tried, sums[:SECTIONS], sums[SECTIONS:]) if math.log(z) - s / z >= entropy]
        low, high = (reached[-1], min(reached[-1] + (high - low) / SECTIONS, high)) if reached else (low, tried[0])
    return low


def _flattest(shares: DataFrame, passes: Callable[[float, float], float], repetitions: float) -> float:
    """The least exponent at which the rarest source is passed through ``repetitions`` times at most.

    ``passes`` takes an exponent and the sum of all weights before they are normalised. It
    falls as the exponent grows, so the interval is cut as for the entropy.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        width = (high - low) / SECTIONS
        tried = [low + width * k for k in range(SECTIONS)]
        norms = shares.agg(*[F.sum(F.pow("share", F.lit(a))) for a in tried]).first()
        kept = [a for a, norm in zip(tried, norms) if passes(a, norm) <= repetitions]
        low, high = (max(low, kept[0] - width), kept[0]) if kept else (tried[-1], high)
    return high


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", entropy: float | None = None,
                repetitions: float | None = None, budget: int | None = None, blocks: int = 256, seed: int = 0) -> DataFrame:
    """A training order in which every stretch holds the sources at their target weights.

    Weights are the sources' shares of words, raised to an exponent and normalised. The
    exponent meets ``entropy`` (a share of the largest possible, 0 to 1), or is the flattest
    that repeats no document more than ``repetitions`` times. ``budget`` is the number of words
    to lay out; by default as many as give every document a place. A budget that needs more
    repetitions at any exponent is an error.

    Gives one row for each time that a document is used: (id, source, words, weight, copy,
    block, place). Sort by block and place. Each source runs through its documents in a random
    order that is the same for every pass. A null source is a source; documents without words
    count as one word. Without documents the result is empty.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    spot = F.pmod(F.xxhash64(F.lit(seed), id_col, F.length(text_col)), F.lit(1 << 40)) / float(1 << 40)
    counted = scratch.table(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), spot.alias("spot"),
        F.greatest(F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long").alias("words")
    ).withColumn("step", F.floor(F.col("spot") * STEPS)))
    steps = scratch.table(counted.groupBy("source", "step").agg(F.sum("words").alias("here")))
    sizes = steps.groupBy("source").agg(F.sum("here").alias("all"))
    total = sizes.agg(F.sum("all")).first()[0] or 1
    shares = scratch.table(sizes.withColumn("share", F.col("all") / total))
    ends = shares.agg(F.count(F.lit(1)).alias("n"), F.min("share").alias("least"), F.max("share").alias("most")).first()
    asked = lambda a, norm: float(budget) if budget is not None else total * (ends.most or 1.0) ** (1 - a) * norm
    if repetitions is not None and ends.n and asked(1.0, 1.0) > repetitions * total:
        raise ValueError(f"{asked(1.0, 1.0):.0f} words can't be laid out from {total} with {repetitions} repetitions at most")
    exponent = 1.0
    if ends.n > 1 and ends.most > ends.least:
        if entropy is not None:
            exponent = _exponent(shares, entropy * math.log(ends.n))
        if repetitions is not None:
            flattest = _flattest(shares, lambda a, norm: ends.least ** (a - 1) / norm * asked(a, norm) / total, repetitions)
            exponent = max(exponent, flattest) if entropy is not None else flattest
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weight = F.pow("share", F.lit(exponent)) / norm
    weights = shares.select(F.col("source").alias("of"), "all", weight.alias("weight"), (weight * asked(exponent, norm) / F.col("all")).alias("passes"))

    # Where each step begins in a pass through its source, in words; a source has at most STEPS of them.
    before = steps.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("step", "here"))).alias("steps"))
    placed = before.select("source", F.explode(F.transform("steps", lambda s: F.struct(
        s["step"].alias("step"), s["here"].alias("here"),
        F.aggregate(F.filter("steps", lambda t: t["step"] < s["step"]), F.lit(0).cast("long"), lambda a, t: a + t["here"]).alias("before")))).alias("s"))
    layout = placed.join(weights, F.col("source").eqNullSafe(F.col("of"))).select("of", F.col("s.step").alias("at"), "s.here", "s.before", "all", "weight", "passes")
    inside: Column = (F.col("before") + (F.col("spot") * STEPS - F.col("step")) * F.col("here")) / F.col("all")
    used = (
        counted.join(layout, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("at")))
        .withColumn("inside", inside).where("inside < passes")
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("passes") - F.col("inside")) - 1)))
        .withColumn("place", (F.col("copy") + F.col("inside")) / F.col("passes"))
    )
    block = F.least(F.floor(F.col("place") * blocks), F.lit(blocks - 1)).cast("int")
    # Within a block the sources are shuffled together.
    order = F.xxhash64(F.lit(seed), "id", "copy", "place")
    return used.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "words", "weight", F.col("copy").cast("int").alias("copy"), block.alias("block"), order.alias("place"))
