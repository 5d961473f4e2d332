"""Each stage of the corpus pipeline on a few made-up documents, and all of them together."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from telemark.session import shared_dir, path_exists
from tests.llm.conftest import DOCUMENTS, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Toxic texts share made-up words; two documents are near copies, two share a passage, one holds a benchmark item."""
    rng = random.Random(12)
    text = lambda size: " ".join(prose(rng, size))
    rows = [(k, text(80) + (" vileword awfulword" * 3 if k % 5 == 0 else ""), "en", f"s{k % 3}", 0) for k in range(400)]
    item, shared, copy = text(12), text(60), text(100)
    rows += [(500, copy, "en", "s0", 0), (501, copy + " end", "en", "s0", 0), (502, text(50) + " " + shared, "en", "s1", 0),
             (503, shared + " " + text(50), "en", "s1", 0), (504, text(30) + " " + item, "en", "s2", 0), (505, None, None, None, None), (506, "", "en", "s0", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


@pytest.fixture(scope="module")
def documents(spark, folder):
    """The documents, with columns that the stages might use names of."""
    return spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit("mine") for name in ("key", "Repeats", "matches", "rows")})


def kept_columns(found, documents):
    assert found.columns == documents.columns
    assert found.where("key <> 'mine' or Repeats <> 'mine' or matches <> 'mine' or rows <> 'mine'").isEmpty()
    return ids(documents) - ids(found)


def test_toxic_documents_go(spark, folder, documents):
    assert kept_columns(pipeline.drop_toxic(spark, documents, folder), documents) == set(range(0, 400, 5))


def test_without_labels_all_documents_stay(spark, folder, documents, tmp_path):
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept_columns(pipeline.drop_toxic(spark, documents, str(tmp_path)), documents) == set()


def test_one_of_two_near_copies_stays(spark, folder, documents):
    assert kept_columns(pipeline.drop_near_copies(spark, documents, folder), documents) == {501}


def test_repeated_passages_are_cut_from_the_later_document(spark, folder, documents):
    found = pipeline.cut_repeated_passages(spark, documents, folder)
    assert kept_columns(found, documents) == set()
    before, after = ({row.doc_id: row.text for row in docs.collect()} for docs in (documents, found))
    assert {k for k in before if before[k] != after[k]} == {501, 503}
    assert after[503] in before[503] and len(after[503].split()) in (50, 51)
    assert found.where("n_chars <> length(text)").isEmpty()


def test_documents_with_benchmark_passages_go(spark, folder, documents):
    assert kept_columns(pipeline.drop_benchmark_leaks(spark, documents, folder), documents) == {504}


def test_all_stages_leave_only_the_last_table(spark, folder):
    found = pipeline.run(spark, folder)
    gone = {*range(0, 400, 5), 501, 504}
    assert ids(found) == {*range(400), *range(500, 507)} - gone
    tables = [path for path in found.inputFiles()]
    assert tables and all(path_exists(spark, path) and shared_dir(spark).split(":")[-1] in path for path in tables)
    assert len({path.rsplit("/", 1)[0] for path in tables}) == 1
