"""Document quality from style and from the site that a document comes from."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.units import NOT_SPACE, blocks, words
from telemark.session import Scratch

#: Each measure is cut into so many steps, which get a weight of their own.
STEPS = 24
MEASURES = 6


def _style(texts: pa.Array) -> pa.Array:
    """Steps of six measures of the whole text: signs, capitals, digits, repeated words, word length, size."""
    out = np.zeros((len(texts), MEASURES), np.int32)
    sign, capital, digit = np.zeros(256, np.int64), np.zeros(256, np.int64), np.zeros(256, np.int64)
    sign[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'"]] = 1
    capital[65:91], digit[48:58] = 1, 1
    for block in blocks(texts):
        rows = slice(block.first_row, block.first_row + block.rows)
        found = words(block, NOT_SPACE)
        count, size = np.diff(found.offsets), np.maximum(np.diff(block.offsets), 1)
        share = [np.diff(np.append(0, np.cumsum(kind[block.data]))[block.offsets]) / size for kind in (sign, capital, digit)]
        again = np.append(0, np.cumsum(np.append(False, found.code[1:] == found.code[:-1]))) if len(found.code) else np.zeros(1, np.int64)
        share.append(np.diff(again[found.offsets]) / np.maximum(count, 1))
        # Shares matter most near 0, so steps are finer there.
        steps = [np.sqrt(x) * STEPS for x in share] + [size / np.maximum(count, 1), 1.5 * np.log2(size)]
        out[rows] = np.clip(np.column_stack(steps), 0, STEPS - 1)
    return pa.array(list(out), pa.list_(pa.int32()))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(rates: DataFrame, keys: list[str], prior: Column) -> DataFrame:
    """Posterior rate of each group: its own rate, drawn to ``prior`` the more the fewer documents it has.

    The strength of the prior is fitted to how much groups differ beyond chance.
    """
    spread = rates.agg(
        F.sum(F.pow(F.col("good") / F.col("n") - prior, 2) * F.col("n")).alias("between"), F.sum(prior * (1 - prior)).alias("chance"),
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.avg(prior * (1 - prior)).alias("level"),
    ).first()
    variance = max(((spread.between or 0) - (spread.chance or 0)) / max(spread.n or 1, 1), 1e-6)
    strength = min(max((spread.level or 0.25) / variance - 1, 1.0), 1e6)
    return rates.select(*keys, ((F.col("good") + strength * prior) / (F.col("n") + strength)).alias("rate"))


def site_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                 path_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """Probability that each document is good: (id, host, path, evidence, site_rate, score, keep).

    ``evidence`` is a naive Bayes log-odds ratio of the text's style, learned from all
    labelled documents. Every document's probability by style alone then counts towards
    its host and its path on that host. A path's rate is drawn to its host's, and a host's to that
    of the corpus, the more the fewer documents it has. The score adds both log odds.

    Null hosts and paths are groups of their own; a null text is an empty one. An id with
    both labels counts as bad. Without labels of both kinds the evidence is 0.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = scratch.table(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"), F.arrow_udf(_style, "array<int>")(text_col).alias("style")))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).dropna().groupBy("id").agg(F.min("good").alias("good"))
    steps = measured.join(known, "id").select("good", F.posexplode("style").alias("measure", "step"))
    counts = steps.groupBy("measure", "step").agg(F.sum(F.col("good").cast("long")).alias("good"), F.count(F.lit(1)).alias("n")).collect()  # at most MEASURES * STEPS rows
    good, bad = np.ones((MEASURES, STEPS)), np.ones((MEASURES, STEPS))
    for row in counts:
        good[row.measure, row.step] += row.good
        bad[row.measure, row.step] += row.n - row.good
    labelled = good.sum(1)[0] > STEPS and bad.sum(1)[0] > STEPS
    ratio = np.log(good / good.sum(1, keepdims=True)) - np.log(bad / bad.sum(1, keepdims=True)) if labelled else np.zeros((MEASURES, STEPS))
    overall = float(good.sum() / (good.sum() + bad.sum()))
    weights = [F.element_at(F.array(*map(F.lit, row.tolist())), F.element_at("style", k + 1) + 1) for k, row in enumerate(ratio)]
    judged = measured.select("id", "host", "path", reduce(Column.__add__, weights).alias("evidence"))
    judged = judged.withColumn("alone", 1 / (1 + F.exp(-F.col("evidence") - float(np.log(overall / (1 - overall))))))

    paths = scratch.table(judged.groupBy("host", "path").agg(F.sum("alone").alias("good"), F.count(F.lit(1)).alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    host_rates = _shrunk(hosts, ["host"], F.lit(overall)).select(F.col("host").alias("site"), F.col("rate").alias("host_rate"))
    rates = _shrunk(paths.join(host_rates, F.col("host").eqNullSafe(F.col("site"))), ["host", "path"], F.col("host_rate"))
    rates = rates.select(F.col("host").alias("site"), F.col("path").alias("part"), F.col("rate").alias("site_rate"))
    return (
        judged.join(rates, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
        .withColumn("score", 1 / (1 + F.exp(-F.col("evidence") - _logit(F.col("site_rate")))))
        .select(F.col("id").alias(id_col), "host", "path", "evidence", "site_rate", "score", (F.col("score") >= 0.5).alias("keep"))
    )
