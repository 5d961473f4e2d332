"""Small made-up tables for the training-text operators, with odd rows among them."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, count: int, kinds: int = 4000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(count)]


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(3)
    base, shared = prose(rng, 300), prose(rng, 40)
    texts = [" ".join(base), " ".join(base), " ".join(base[:150] + ["new"] + base[150:]), " ".join(base[:100] + prose(rng, 100) + base[200:])]
    texts += [" ".join(prose(rng, 30) + shared + prose(rng, 30)) for _ in range(5)]
    texts += [" ".join(prose(rng, rng.randrange(1, 60))) for _ in range(20)]
    texts += ["same " * 3000, "a" * 5000, "", " \n\t ", None, "one", "one", "One two", "é ñ  ü\x00 x", "  ".join(prose(rng, 20_000))]
    rows = [(k, text, "en", f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
    return [*rows, rows[0], rows[5], (7, "another text under a used id", None, None, None), (None, " ".join(base), None, "s1", 1)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, DOCUMENTS).repartition(3)
