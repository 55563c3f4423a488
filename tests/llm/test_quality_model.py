"""The quality classifier: held-out accuracy, and odd rows that the tests make up."""

import os
from zlib import crc32

import pytest
from flatstream.llm import quality_model


def test_held_out_accuracy(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = {r.doc_id: r for r in quality_model.score_quality(docs, labels).collect()}
    assert len(scored) == docs.count()
    assert all(r.held_out == (crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for i, r in scored.items())
    held_out = [(r.quality, scored[r.doc_id].predicted) for r in labels.collect() if r.doc_id in scored and scored[r.doc_id].held_out]
    poor, good = ([p for q, p in held_out if q == quality] for quality in (0, 1))
    assert poor.count(0) >= 0.85 * len(poor) and good.count(1) >= 0.97 * len(good)


def test_labels_of_held_out_rows_are_never_read(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    turned = labels.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 4 = 2, 1 - quality, quality) quality")
    one, two = (sorted(map(tuple, quality_model.score_quality(docs, t).collect())) for t in (labels, turned))
    assert one == two


def test_odd_rows(spark):
    """Made-up rows: nulls, repeats, a long text, and columns that share names with those in use."""
    rows = [(1, "good words here", "x", "y"), (1, "good words here", "x", "y"), (2, None, "x", "y"), (3, "", None, None),
            (None, "bad ### bad", "x", "y"), (4, "word " * 200_000, "x", "y"), (5, "\x00 é 日本 😀", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, id string")
    labels = spark.createDataFrame([(1, 1, "a"), (1, 0, "b"), (3, None, "c"), (None, 1, "d")], "doc_id long, quality int, text string")
    for known in (labels, labels.limit(0)):
        got = quality_model.score_quality(docs, known).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (2, 3)}) == 1
    assert all(r.score == pytest.approx(0.5) for r in got)
    assert quality_model.score_quality(docs.limit(0), labels).collect() == []
