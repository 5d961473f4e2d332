"""Filters, mixing and conversations on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from telemark.llm.jobs import URL_RULES
from telemark.llm.quotes import reply_threads
from telemark.llm.site_quality import site_quality
from telemark.llm.source_mix import mix_sources
from telemark.llm.toxicity import fit_toxicity, toxicity
from telemark.llm.url_filter import ALLOW, BLOCK, judge_urls
from tests.llm.conftest import DOCUMENTS, prose


def test_toxicity_holds_on_texts_that_the_model_has_not_seen(spark):
    # Made-up texts; "nasty" and "vile" stand for insults.
    rng = random.Random(1)
    rows = [(k, " ".join(prose(rng, 40, 200) + (rng.sample(["nasty", "Vile!"], 1) if k % 4 == 0 else [])), k % 4 == 0) for k in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 600] + [(None, 1), (1, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(spark, fit_toxicity(docs, labels), F.col("text")).alias("score")).collect()}
    assert sum((score[i] >= 0.5) == y for i, _, y in rows if i >= 600) >= 195
    assert 0 <= score[5000] < 0.5 and 0 <= score[None] < 0.5


def test_quality_tells_junk_from_prose_with_and_without_labels(spark):
    rng = random.Random(4)
    text = lambda k: " ".join(w + ("%%%" if k % 5 == 0 else "") for w in prose(rng, 50))
    docs = spark.createDataFrame([(k, text(k), None if k == 7 else "en", f"s{k % 4}", 0) for k in range(400)] + [(None, None, None, None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(200)], "doc_id long, quality int")
    found = {r.doc_id: r.keep for r in site_quality(docs, labels).collect()}
    assert len(found) == 401 and all(found[k] == (k % 5 > 0) for k in range(400))
    assert site_quality(docs, labels.limit(0)).where("evidence <> 0").isEmpty()


def test_rules_decide_first_and_the_model_follows_them(spark):
    rules = (("org", "/", ALLOW), ("bad.org", "/x/", BLOCK))
    urls = [f"http://a{k}.good.org/news/{k}" for k in range(40)] + [f"https://WWW.bad.org/x/casino{k}?q#f" for k in range(40)]
    urls += ["http://a.net/news/9", "https://WWW.bad.net/x/casino9?q#f", None, "no scheme", "http://notbad.org/x/1", "http://h?x/y"]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in (0, 40)] == [
        ("a0.good.org", "/news/0", "org/", ALLOW), ("www.bad.org", "/x/casino0", "bad.org/x/", BLOCK)]
    assert (found[80].verdict, found[81].verdict) == (ALLOW, BLOCK)
    assert [(found[k].host, found[k].path) for k in (82, 83, 85)] == [("", ""), ("", ""), ("h", "")] and found[84].rule == "org/"


def test_site_rules_give_each_site_its_own_verdict(spark):
    urls = ["http://a.org/en/1", "http://example.org/es/1", "http://www.example.org/en/12", "http://example.org/en/2", "http://a.com/fr/1", "http://a.com/de/1"]
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()}
    assert [found[k] for k in range(6)] == [
        ("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("org/", ALLOW), ("com/fr/", ALLOW), ("com/de/", BLOCK)]


def test_every_block_holds_the_target_mix(spark):
    docs = spark.createDataFrame([(k, "w " * 10, "en", "big" if k % 10 else None, 20) for k in range(20_000)] + [(None, None, None, None, None)], DOCUMENTS)
    used = mix_sources(docs, repetitions=3.0, blocks=8).cache()
    assert used.select("doc_id").distinct().count() == 20_001  # nothing is left out
    assert used.agg(F.max("copy")).first()[0] == 2
    share = F.sum(F.when(F.col("source").isNull(), F.col("words"))) / F.sum("words")
    assert all(abs(r[1] - 0.25) < 0.02 for r in used.groupBy("block").agg(share).collect())
    even = mix_sources(docs, entropy=1.0).groupBy("source").agg(F.sum("words").alias("n")).collect()
    assert abs(even[0].n - even[1].n) < 0.02 * even[0].n
    assert mix_sources(docs.limit(0), repetitions=2.0).isEmpty()


def test_no_document_repeats_too_often_under_a_larger_budget(spark):
    docs = spark.createDataFrame([(k, "w " * 10, "en", "small" if k % 10 == 0 else "big", 20) for k in range(2000)], DOCUMENTS)
    used = mix_sources(docs, repetitions=3.0, budget=40_000).groupBy("source").agg(F.max("copy").alias("copy"), F.sum("words").alias("words")).collect()
    found = {r.source: r for r in used}
    assert found["small"].copy == 2 and found["small"].words == pytest.approx(6000, rel=0.02)
    assert found["big"].copy == 1 and found["big"].words == pytest.approx(34_000, rel=0.02)
    with pytest.raises(ValueError, match="repetitions"):
        mix_sources(docs, repetitions=3.0, budget=70_000)


def test_replies_find_what_they_quote(spark):
    # A made-up exchange of messages.
    said = [
        (1, 0, "a", "Hello there\nall"), (1, 1, "b", "> hello  THERE\n> all\nHi!"), (1, 2, "a", ">> Hello there\n>> all\n> Hi!\nHow are you?"),
        (1, 3, "c", "> nobody said this\nStrange"), (1, 4, "b", "> How are you?\nFine"), (2, 0, "a", "> Hi!\nOther thread"), (None, None, None, None)]
    rows = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in reply_threads(rows).collect()}
    assert found == {
        (1, 0): ("Hello there\nall", None, 0, 0), (1, 1): ("Hi!", 0, 0, 1), (1, 2): ("How are you?", 1, 0, 2), (1, 3): ("Strange", None, 3, 0),
        (1, 4): ("Fine", 2, 0, 3), (2, 0): ("Other thread", None, 0, 0), (None, None): ("", None, None, 0)}


def test_replies_find_the_message_of_which_they_quote_a_part(spark):
    # A made-up exchange of messages.
    said = [
        (0, "Hi all,\nthe pump leaks.\n\nIt began on Monday\nafter the storm.\nWho can look?"), (1, "Hi all,\nlunch is ready"),
        (2, "> the pump leaks.\nWhere?"), (3, "> It began on  Monday after\n> the storm.\nNo, before"),
        (4, "> the pump leaks.\nYes\n> Who can look?\nI can"), (5, "> Hi all,\n> the pump leaks.\nStill?"), (6, "> lunch is ready\n> the pump leaks.\n> Who can look?\nBoth"),
        (7, "> It began\n> on Monday after\n> the storm.\n>\n> lunch is ready\nSo?")]
    rows = spark.createDataFrame([(1, turn, "a", text) for turn, text in said], "conv_id long, turn long, role string, text string")
    assert {r.turn: r.reply_to for r in reply_threads(rows).collect()} == {0: None, 1: None, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_a_quote_of_repeated_words_means_the_latest_message_that_has_them(spark):
    # A made-up exchange of messages.
    said = [(0, "Shall we?"), (1, "Thanks"), (2, "> Thanks\nSure"), (6, "And now?"), (7, "> And now?\nThanks"), (8, "> thanks\nThanks"), (9, "Thanks")]
    rows = spark.createDataFrame([(1, turn, "a", text) for turn, text in said], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.reply_to, r.thread, r.depth) for r in reply_threads(rows).collect()}
    assert found == {0: (None, 0, 0), 1: (None, 1, 0), 2: (1, 1, 1), 6: (None, 6, 0), 7: (6, 6, 1), 8: (7, 6, 2), 9: (None, 9, 0)}
