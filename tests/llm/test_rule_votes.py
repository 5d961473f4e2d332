"""Rule votes: measures against a plain count, accuracies against known ones, verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from telemark.llm.rule_votes import fit_accuracies, quality_rules, voted_quality
from tests.llm.conftest import prose

SPACE = "\x20\x09-\x0d"


def plain(text):
    text = text or ""
    found = re.findall(f"[^{SPACE}]+", text)
    runs = Counter(zip(found, found[1:], found[2:]))
    inside = {k + j for k in range(len(found) - 2) if runs[tuple(found[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_are_those_of_a_plain_count(spark, corpus):
    rng = random.Random(9)
    odd = ["a b\na b\n\n \n a b\na b\r\n", "é#é ** |\x85 　 <x>", "x y z x y z x y", "\n\n", "z"]
    odd += ["\n".join(rng.choice(["one two", "one  two", " three#", "", "\t", "four five six"]) for _ in range(50)) for _ in range(20)]
    rows = [(row[0], row[1]) for row in corpus] + [(100 + k, text) for k, text in enumerate(odd)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, quality double").repartition(3)
    found = voted_quality(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found), key=str)
    assert got == sorted(((i, *plain(t)) for i, t in rows), key=str)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept == (not r.base_failed and r.quality >= 0.5)


def test_accuracies_are_found_without_labels():
    rng = np.random.default_rng(4)
    good = rng.random(40_000) < 0.7
    right = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    votes = np.where(rng.random((len(good), 5)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, texts = np.unique(votes, axis=0, return_counts=True)
    found = fit_accuracies(patterns, texts.astype(float))
    assert abs(found.good - 0.7) < 0.02
    assert np.allclose(found.votes[1, :, 2], 0.8 * right, atol=0.02) and np.allclose(found.votes[0, :, 0], 0.8 * right, atol=0.02)
    start, step = found.log_odds()
    score = start + sum(step[k, votes[:, k] + 1] for k in range(5))
    majority = votes.sum(axis=1) > 0
    assert ((score > 0) == good).mean() > max((majority == good).mean(), 0.95)


def test_one_failed_rule_does_not_reject_a_text(spark):
    rng = random.Random(6)
    letters = str.maketrans("0123456789", "aeioumnrst")
    line = lambda: " ".join(prose(rng, 12)).translate(letters).capitalize() + "."
    clean = ["\n".join(line() for _ in range(8)) for _ in range(300)]
    marked = [re.sub(r"(\w) ", r"\1*** ", text) for text in clean[:40]]  # made-up junk: signs after every word
    listing = clean[50].replace(".", "")  # ends no line as a sentence, but is fine otherwise
    docs = spark.createDataFrame(list(enumerate([*clean, *marked, listing, None, ""])), "doc_id int, text string")
    kept = {row.doc_id for row in voted_quality(docs).where("kept").collect()}
    assert kept == {*range(300), 340}


def test_an_empty_table_gives_no_rows(spark):
    found = voted_quality(spark.createDataFrame([], "doc_id long, text string"))
    assert found.isEmpty() and len(quality_rules()) == 10
