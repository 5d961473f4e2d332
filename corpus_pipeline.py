"""From raw documents to a training order, in stages that can be resumed.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps. ``run`` writes
every stage's result below the shared work folder and reads it again, so a lost executor
never costs more than the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.benchmark_leaks import benchmark_matches
from telemark.llm.byte_repeats import repeated_bytes, without_ranges
from telemark.llm.jaccard_join import similar_groups
from telemark.llm.jobs import REPETITIONS, table
from telemark.llm.source_mix import mix_sources
from telemark.llm.toxicity import fit_toxicity, toxicity
from telemark.session import Scratch, temporary_tables


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have, whatever the case of its letters."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic; all of them if no labelled text tells which are.

    Null and empty texts stay unless most labelled texts are toxic. Repeated rows get one verdict.
    """
    weights = fit_toxicity(docs, table(spark, folder, "labels"))
    if not weights.any():
        return docs
    return docs.where(toxicity(spark, weights, F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one of least id.

    Different texts under one id are different documents; of rows with equal id and text,
    one stays. Documents without an id stay.
    """
    key = _unused(docs, "key")
    keyed = docs.where("doc_id is not null").withColumn(key, F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed, id_col=key, size=5, percent=80).groupBy(key, "component_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = keyed.select(key, "doc_id").distinct()
    chosen = groups.join(ids, key).groupBy("component_id").agg(F.min(F.struct("doc_id", key, "rows")).alias("first"))
    chosen = Scratch(spark, "chosen").table(chosen.select("first.*"))
    kept = keyed.join(chosen.select(key).hint("shuffle_hash"), key, "left_semi")
    if not chosen.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates([key])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without strings of 100 bytes or more that stand in an earlier one.

    A null text stays null. Rows with equal id and text count as one document, so both stay whole.
    """
    repeats = _unused(docs, "repeats")
    found = repeated_bytes(docs, out_col=repeats)
    found = found.withColumn("text", without_ranges("text", repeats))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark; null and empty texts hold none."""
    matches = _unused(docs, "matches")
    found = benchmark_matches(docs, table(spark, folder, "benchmark"), out_col=matches)
    return found.where(F.col(matches)["n_hit"] == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The order in which to train on the documents, with small sources raised; rows without a source are one source."""
    return mix_sources(docs, repetitions=REPETITIONS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark, "pipeline")
    docs, written = table(spark, folder, "documents"), None
    for _, stage in STAGES:
        with temporary_tables():
            docs = scratch.table(stage(spark, docs, folder))
        if written:
            scratch.discard(written)
        written = scratch.last
    return docs
