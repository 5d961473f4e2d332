"""Set phrases against a plain count over the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from telemark.llm import phrases
from telemark.llm.phrases import FILTER_BITS, Summary, _exact_counts, _languages, _phrases, collocations, frequent_phrases
from telemark.llm.units import blocks


def plain(rows, longest, least, top, inside):
    """Collocations by counting every phrase in memory."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and 100 * b >= inside * a and any(q[k : k + len(phrase)] == phrase for k in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k, of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences with set phrases, odd separators, copies, nulls and a very long text."""
    rng = random.Random(5)
    vocabulary = [f"v{k}" for k in range(60)] + ["É", "the", "The", "x\x00y", "　", "a\x1cb"]
    sets = [["New", "york", "city"], ["new", "york"], ["of", "course"], ["the", "the", "the", "the"]]

    def sentence(size):
        found = [w for _ in range(size) for w in (rng.choice(sets) if rng.random() < 0.2 else [rng.choice(vocabulary)])]
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in found)

    rows = [(sentence(rng.randrange(60)), rng.choice(["en", "de", None, "und", ""])) for _ in range(300)]
    return [*rows, *rows[:20], (sentence(20_000), "en"), (None, "en"), ("", "en"), (None, None), ("...", "only breaks")]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (2, 3, 7), (4, 5, 50)])
def test_phrases_are_those_of_a_plain_count(spark, texts, longest, least, top):
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in texts], "text string, lang string, n int, phrase string").repartition(5)
    found = collocations(docs, longest=longest, least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(texts, longest, least, top, 50)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_products_beyond_64_bits_stay_exact(spark):
    docs = spark.createDataFrame([("a b " * 60_000, "en")] * 60, "text string, lang string")
    row = collocations(docs, longest=2).where("rank = 1").first()
    a, n = 60 * 60_000, 60 * 60_000
    assert (row.phrase, row.a, row.l, row.r, row.score) == ("a b", a, n, n, 10**6) and 10**6 * a * a > 2**63


def test_summaries_never_lose_a_frequent_phrase():
    rng = np.random.default_rng(2)
    seen = np.append(rng.integers(0, 1 << 20, 40_000), np.repeat(np.arange(50) << 21, 10)).astype(np.uint32)
    rng.shuffle(seen)
    summary = Summary(len(seen) // 10 + 1)
    for part in np.array_split(seen, 40):
        summary.merge(part, np.ones(len(part), np.int64))
    codes, counts = np.unique(seen, return_counts=True)
    assert 0 < summary.lost < 10 and len(summary.codes) <= summary.capacity
    assert set(codes[counts >= 10]) <= set(summary.frequent(10))


def test_totals_count_every_word(spark):
    rows = frequent_phrases(spark.createDataFrame([("a b. c", "en"), ("d", None)], "text string, lang string")).collect()
    assert sorted(map(tuple, rows)) == [("en", 0, "", 3), ("und", 0, "", 1)]


def test_a_phrase_with_a_rare_word_is_not_counted():
    names, texts = pa.array(["en"]), pa.array(["a b c"])
    words = next(_phrases(next(iter(blocks(texts))), _languages(names), 1)[2])[2]
    marked = np.full(1 << FILTER_BITS - 3, 255, np.uint8)
    rare = int(words[2] >> np.uint64(64 - FILTER_BITS))
    marked[rare >> 3] ^= 1 << (rare & 7)
    counted = _exact_counts(SimpleNamespace(value=marked), 3)(iter([pa.RecordBatch.from_arrays([names, texts], ["lang", "text"])]))
    assert {row["phrase"] for batch in counted for row in batch.to_pylist()} == {"", "a", "b", "a b"}


def test_a_task_sends_each_phrase_once(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 12)
    marked = np.full(1 << FILTER_BITS - 3, 255, np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array(["A  b\tÉ d"])], ["lang", "text"])
    counted = [row for out in _exact_counts(SimpleNamespace(value=marked), 3)(iter([batch] * 5)) for row in out.to_pylist()]
    assert {row["phrase"]: row["n"] for row in counted} == {"": 20} | dict.fromkeys(["a", "b", "É", "d", "a b", "b É", "É d", "a b É", "b É d"], 5)
    assert len(counted) == 10
