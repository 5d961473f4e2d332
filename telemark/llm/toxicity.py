"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.batches import tidy
from telemark.llm.units import LETTERS, blocks, grams, mix, words

#: Hashed features; weights are sent to all executors, so this bounds their size (12 bytes each).
FEATURE_BITS = 20
#: Labelled texts that the model is fitted on; of more, the first by a hash of their id are taken.
TRAINING_TEXTS = 8_000
#: Features in fewer training texts say nothing about other texts.
LEAST_TEXTS = 3
PASSES = 6


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, and the row and the hashed index of each feature.

    Features are words, pairs of neighbours, and pairs with one word between them;
    case and punctuation do not count.
    """
    for block in blocks(texts):
        found = words(block, LETTERS, fold=True)
        row = np.repeat(np.arange(block.rows), np.diff(found.offsets))
        rows, values = [row], [found.code]
        pair = grams(found.code, 2)
        rows.append(np.where(row[1:] == row[:-1], row[1:], -1))
        values.append(pair)
        skip = mix(found.code[:-2] * np.uint64(3) + found.code[2:])
        rows.append(np.where(row[2:] == row[:-2], row[2:], -1))
        values.append(skip)
        row, value = np.concatenate(rows), np.concatenate(values)
        keep = row >= 0
        yield block.first_row, row[keep], (value[keep] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class Ftrl:
    """Per-coordinate FTRL-proximal updates for logistic loss over binary features."""

    def __init__(self, size: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.0) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, at: np.ndarray, label: float) -> None:
        weight = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - label
        grown = np.sqrt(self.n[at] + slope * slope)
        self.z[at] += slope - (grown - np.sqrt(self.n[at])) / self.alpha * weight
        self.n[at] += slope * slope


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learn from (text, label) rows; gives the weights that are not zero. The last index is the bias."""
    bias = 1 << FEATURE_BITS
    examples = []
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for first, row, index in _features(batch.column(0)):
            pairs = np.unique(row << FEATURE_BITS | index)
            texts, starts = np.unique(pairs >> FEATURE_BITS, return_index=True)
            for text, at in zip(texts, np.split((pairs & (bias - 1)).astype(np.int32), starts[1:])):
                examples.append((np.append(at, np.int32(bias)), float(labels[first + text])))
    seen = np.zeros(bias + 1, np.int32)
    for at, _ in examples:
        seen[at] += 1
    seen[bias] = LEAST_TEXTS
    examples = [(at[seen[at] >= LEAST_TEXTS], label) for at, label in examples]
    model, shuffle = Ftrl(bias + 1), np.random.default_rng(11)
    for _ in range(PASSES):
        for k in shuffle.permutation(len(examples)):
            model.learn(*examples[k])
    weight = model.weights()
    at = np.flatnonzero(weight)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weight[at])], ["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights of all hashed features, from at most ``most`` labelled texts.

    Rows with a null id, text or label teach nothing; an id with both labels counts
    as toxic. Without any labelled text all weights are 0.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropna().groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    found = (
        texts.join(F.broadcast(chosen), "id").select("text", "label")
        .repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
        .mapInArrow(tidy(_fit), "feature long, weight double").toPandas()
    )
    weight = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    weight[found["feature"].to_numpy(np.int64)] = found["weight"]
    return weight


def toxicity(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Probability that a text is toxic, from 0 to 1, over the whole text.

    A null or empty text gets the score of the bias alone.
    """
    sent = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight = sent.value
        total = np.full(len(texts), float(weight[-1]))
        for first, row, index in _features(texts):
            telling = weight[index] != 0
            pairs = np.unique(row[telling] << FEATURE_BITS | index[telling])
            total += np.bincount(first + (pairs >> FEATURE_BITS), weight[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)
