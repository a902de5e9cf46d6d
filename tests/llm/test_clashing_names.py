"""Functions that keep a caller's columns keep them whatever they are called, and nulls and empty tables pass."""

import numpy as np
import pytest

import corpus_pipeline
from footfall.llm import mixing, near_duplicates, quality, secrets

NAMES = ["_key", "_copy", "_s", "last_key", "_id", "_content", "_kept", "_quality", "quality_score", "_row", "row", "key", "_spans_found", "found_spans", "built_text", "_done", "_source", "group"]
ROWS = [(1, "one two three four", "a"), (2, "one two three four", "a"), (3, "password=HorseBatteryStaple", "b"), (4, None, None), (5, "", "b"), (5, "", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, *(f"{n}{r[0]}" for n in NAMES)) for r in ROWS], ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in NAMES)]))


def model():
    return quality.fit([np.zeros((1, quality.FEATURES), np.float32)], np.array([1.0]))


@pytest.mark.parametrize("keep", [mixing.mix, near_duplicates.keep_first, secrets.mask_live, lambda d: quality.keep_good(d, model(), 0.0)],
                         ids=["mix", "keep_first", "mask_live", "keep_good"])
def test_all_columns_stay(docs, keep):
    kept = keep(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)
    assert keep(docs.limit(0)).count() == 0


def test_checksums_and_commits_are_not_masked(spark):
    """The numbers are made up for the test."""
    text = "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 fixes it; md5 d41d8cd98f00b204e9800998ecf8427e"
    df = spark.createDataFrame([(1, text, "a"), (2, "auth token is 9fceb02d0ae598e95dc970b74767f193", "a")], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in secrets.mask_live(df).collect()} == {1: text, 2: "auth token is [secret]"}


def test_pipeline_with_nulls_and_an_empty_table(spark, docs, tmp_path):
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        root = str(tmp_path / name)
        rows.write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(3, 1), (None, 1), (1, None)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
        pieces = corpus_pipeline.run(spark, root)
        assert {"doc_id", "sequence_id", "offset"} <= set(pieces.columns) and (pieces.count() == 0) == (name == "none")
