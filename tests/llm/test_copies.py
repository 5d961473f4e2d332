"""Repeats, near copies and leaks, each against a plain search over the same rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from telemark.llm.benchmark_leaks import benchmark_matches
from telemark.llm.byte_repeats import maximal_repeats, repeated_bytes, without_ranges
from telemark.llm.components import components
from telemark.llm.jaccard_join import similar_groups
from telemark.llm.vector_join import similar_vectors
from telemark.llm.word_repeats import repeated_words
from tests.llm.conftest import DOCUMENTS, prose

SPACE = re.compile(rb"[^\x20\x09-\x0D]+")


def _unique(corpus):
    """One row for each id and text, in the order in which first occurrences count."""
    return [row for row in dict.fromkeys((row[0], row[1]) for row in corpus if row[0] != 7)]


def _ranges(texts, length):
    """Covered ranges of units per text, by a plain scan."""
    seen, out = set(), []
    for units in texts:
        gone = [False] * len(units)
        for k in range(len(units) - length + 1):
            window = units[k : k + length] if isinstance(units, bytes) else tuple(units[k : k + length])
            if window in seen:
                gone[k : k + length] = [True] * length
            seen.add(window)
        edges = [k for k in range(len(units) + 1) if (0 < k and gone[k - 1]) != (k < len(units) and gone[k])]
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


@pytest.mark.parametrize("find, units, length", [
    (repeated_words, lambda text: SPACE.findall((text or "").encode()), 20), (repeated_bytes, lambda text: (text or "").encode(), 100)])
def test_repeats_are_those_of_a_plain_scan(spark, corpus, find, units, length):
    rows = sorted(_unique(corpus), key=lambda row: (row[0] is not None, row[0] or 0))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, doc string")
    found = {row.doc_id: [tuple(x) for x in row.repeats] for row in find(docs).collect()}
    assert found == dict(zip([i for i, _ in rows], _ranges([units(t) for _, t in rows], length)))


def test_repeated_rows_and_used_ids_keep_their_rows(documents, corpus):
    found = repeated_bytes(documents)
    assert found.columns == [*documents.columns, "repeats"]
    assert found.count() == len(corpus)


def test_texts_under_one_id_with_equal_short_hashes_stay_apart(spark):
    first, other = (" ".join(prose(random.Random(k), 60)) for k in (1, 2))
    texts = [first + " w6967", other + " w163348"]
    docs = spark.createDataFrame([(1, first), *[(2, text) for text in texts]], "doc_id long, text string")
    assert docs.where("doc_id = 2").select(F.hash("text")).distinct().count() == 1
    for find, size in ((repeated_words, 60), (repeated_bytes, len(first))):
        found = {r.text: [tuple(x) for x in r.repeats] for r in find(docs).collect()}
        assert found == {first: [], texts[0]: [(0, size)], texts[1]: []}


def test_maximal_repeats_give_all_places():
    data = np.frombuffer(b"xabcdeYabcdeZabcdQ", np.uint8)
    length, members, place = maximal_repeats(data, np.array([0, len(data)]), 4)
    groups = {(n, tuple(sorted(p))) for n, p in zip(length.tolist(), np.split(place, np.cumsum(members)[:-1]))}
    assert groups == {(5, (1, 7)), (4, (1, 7, 13))}


def test_cut_characters_go_with_the_range(spark):
    row = spark.createDataFrame([("aéb", [(2, 3)]), (None, None)], "text string, cut array<struct<start: int, end: int>>")
    assert [r[0] for r in row.select(without_ranges("text", "cut")).collect()] == ["ab", None]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_are_those_of_comparing_all_pairs(spark, documents, corpus, size, percent):
    sets, parent = [], {}
    for i, text in dict.fromkeys((row[0], row[1]) for row in corpus):
        words = SPACE.findall((text or "").lower().encode())
        sets.append((i, {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}))

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    order = lambda i: float("inf") if i is None else i
    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            x, y = root(order(i)), root(order(j))
            parent[max(x, y)] = min(x, y)
    want = {(i, len(s), None if root(order(i)) == float("inf") else root(order(i))) for i, s in sets}
    found = similar_groups(documents, size=size, percent=percent).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(corpus)


def test_different_texts_under_one_id_are_no_near_copies(spark):
    rng = random.Random(5)
    one, two, three = (" ".join(prose(rng, 50)) for _ in range(3))
    rows = [(1, one), (2, two), (2, three), (2, three), (3, one), (4, two), (5, three), (None, one), (6, None)]
    docs = spark.createDataFrame([(k, text, "en", "s", 0) for k, text in rows], DOCUMENTS)
    kept = [(r.doc_id, r.text) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (2, three), (None, one), (6, None)], key=str)


def test_leaks_are_whole_short_items_and_windows_of_long_ones(spark):
    long = [f"b{k}" for k in range(30)]
    items = spark.createDataFrame([(1, " ".join(long)), (2, "Short, item!"), (3, ""), (4, None), (None, "lone words")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "x " + " ".join(long[3:18]).upper() + " y"), (2, " ".join(long[:9])), (3, "a short item; short-item b"), (4, None), (5, "lone words")],
        "doc_id long, text string")
    found = {r.doc_id: (r.matches.n_words, r.matches.n_hit, [tuple(h) for h in r.matches.hits]) for r in benchmark_matches(docs, items).collect()}
    assert found == {1: (17, 15, [(1, 15, "1")]), 2: (9, 0, []), 3: (6, 4, [(1, 2, "2"), (3, 2, "2")]), 4: (0, 0, []), 5: (2, 2, [(0, 2, None)])}


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    rows = [(k, (base[k % 12] + rng.normal(size=16) * 0.25).tolist(), k % 2) for k in range(240)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, rows[0][1], 0), (905, [1.0], 0), rows[3]]
    unit = np.array([v for _, v, _ in rows] + [rows[0][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows] + [0])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[k].n_links for k in [*range(240), 904]] == links.tolist()
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in (900, 901, 902, 903, 905))


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(100, 160)] + [(5, 5), (9, 7)], "a long, b long")
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, 7: 7, 9: 7}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert repeated_words(docs).isEmpty() and repeated_bytes(docs).isEmpty() and similar_groups(docs).isEmpty()
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
