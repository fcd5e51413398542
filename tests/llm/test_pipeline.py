"""Stages of the corpus pipeline on rows made up for these tests, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    from starforge.session import run_dir
    path = run_dir(spark, "test-pipeline")
    item = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame([("a", item), (None, None)], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None if t is None else len(t)) for i, t in texts], COLUMNS)


ITEM = " ".join(f"item{i}" for i in range(30))
LONG = " ".join(f"w{i}" for i in range(30000))
ODD = [(1, None), (2, ""), (3, "one two three four five six"), (4, "one two three four five six"), (5, LONG),
       (6, LONG + " more"), (7, ITEM), (8, "write to x@y.zz"), (8, "write to x@y.zz")]


@pytest.mark.parametrize("stage, want", [
    (P.keep_one_of_each_group, [1, 2, 3, 5, 7, 8, 8]), (P.drop_benchmark_passages, [1, 2, 3, 4, 5, 6, 8, 8]),
    (P.redact_people, [1, 2, 3, 4, 5, 6, 7, 8, 8])])
def test_stages_keep_columns_and_clean_rows(spark, folder, stage, want):
    docs = documents(spark, ODD)
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = sorted(kept.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == want
    redacted = stage is P.redact_people
    assert {r.text for r in rows if r.doc_id == 8} == {"write to [email]" if redacted else "write to x@y.zz"}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_quality_drops_what_reads_like_bad_text(spark, folder):
    texts = [(i, " ".join(("good plain words here" if i % 2 else "$$ buy !! 0000 ##").split() * (5 + i % 7)))
             for i in range(60)]
    kept = {r.doc_id for r in P.keep_good_text(spark, documents(spark, texts), folder).collect()}
    assert kept == {i for i, _ in texts if i % 2}


def test_all_stages_in_a_row(spark, folder):
    texts = [(i, f"good plain words number {i} stand here " * 9 if i % 2 else "$$ buy !! 0000 ##" * 9)
             for i in range(40)]
    documents(spark, texts + [(100, None)]).write.parquet(f"{folder}/documents.parquet")
    packed = P.run(spark, folder).collect()
    assert {r.doc_id for r in packed} - {100} == {i for i, _ in texts if i % 2}
