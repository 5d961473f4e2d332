"""The text jobs over the tables of a folder: (spark, folder) to a DataFrame."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import toxicity as tox
from telemark.llm.benchmark_leaks import benchmark_matches
from telemark.llm.byte_repeats import repeated_bytes
from telemark.llm.jaccard_join import similar_groups
from telemark.llm.passages import spans
from telemark.llm.phrases import collocations
from telemark.llm.rule_votes import voted_quality
from telemark.llm.site_quality import site_quality
from telemark.llm.source_mix import mix_sources
from telemark.llm.units import NOT_SPACE, blocks, covered, words
from telemark.llm.url_filter import ALLOW, BLOCK, judge_urls
from telemark.llm.vector_join import similar_vectors
from telemark.llm.word_repeats import repeated_words

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
#: Most uses of a document when small sources are raised.
REPETITIONS = 3.0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a fifth of the labels.

    Labels of ids whose CRC-32 is divisible by 5 are held out for judging the scores.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    weights = tox.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), tox.toxicity(spark, weights, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found.

    A passage is ten words of an item in a row, or all words of a shorter item.
    """
    found = benchmark_matches(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.hits.item", lambda item: item.isNotNull())))
    return found.select(
        "doc_id", "matches.n_words", "matches.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("matches.n_hit") > 0).alias("contaminated"),
    )


def _kept_words(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Count words, and hash those outside the given ranges, joined by one space."""
    owner, start, end = spans(repeats)
    total, gone, digest = [], [], []
    for block in blocks(texts):
        found = words(block, NOT_SPACE)
        for row in range(block.rows):
            first, last = found.offsets[row], found.offsets[row + 1]
            mine = slice(*np.searchsorted(owner, [block.first_row + row, block.first_row + row + 1]))
            kept = np.flatnonzero(~covered(last - first, start[mine], end[mine])) + first
            text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes()
            shift = block.offsets[row]
            total.append(last - first)
            gone.append(last - first - len(kept))
            digest.append(hashlib.sha256(b" ".join([text[a:b] for a, b in zip((found.start[kept] - shift).tolist(), (found.end[kept] - shift).tolist())])).hexdigest())
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(digest, pa.string())], ["n_words", "n_removed", "kept_sha256"])


def _kept_bytes(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Count bytes and removed ranges, and hash what lies outside the ranges."""
    owner, start, end = spans(repeats)
    at = np.searchsorted(owner, np.arange(len(texts) + 1))
    total, gone, digest = [], [], []
    for block in blocks(texts):
        for row in range(block.rows):
            text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes()
            mine = slice(*at[block.first_row + row : block.first_row + row + 2])
            first, last = start[mine].tolist(), end[mine].tolist()
            kept = b"".join([text[a:b] for a, b in zip([0, *last], [*first, len(text)])])
            total.append(len(text))
            gone.append(len(text) - len(kept))
            digest.append(hashlib.sha256(kept).hexdigest())
    return pa.StructArray.from_arrays(
        [pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(np.diff(at)), pa.array(digest, pa.string())],
        ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without sequences of 20 words that stand earlier in the corpus."""
    found = repeated_words(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.arrow_udf(_kept_words, "struct<n_words: bigint, n_removed: bigint, kept_sha256: string>")("text", "repeats").alias("kept")).select("doc_id", "kept.*")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 100 bytes that stand earlier in the corpus."""
    found = repeated_bytes(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.arrow_udf(_kept_bytes, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")("text", "repeats").alias("kept")).select("doc_id", "kept.*")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: three-word shingles with a Jaccard similarity of 0.9 or more."""
    return similar_groups(table(spark, folder, "documents"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among embeddings of one label, with a cosine of 0.93 or more."""
    return similar_vectors(table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every crawled page."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as the site and the language as its section."""
    return site_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A training order of all documents that raises small sources, up to three uses of a document."""
    return mix_sources(table(spark, folder, "documents"), repetitions=REPETITIONS)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by rules weighted for how right each of them proves."""
    return voted_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", "votes")


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best set phrases of two or three words in each language."""
    return collocations(table(spark, folder, "documents"))
