"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

from corpus_pipeline import one_of_each_group


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    clean = "quite another text with words of its own"
    rows = [(3, text), (3, text), (7, text + " more"), (7, clean), (None, text),
            (None, other), (None, other), (None, other + " more"), (8, None), (9, ""), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in one_of_each_group(spark, docs, "").collect()]
    nameless = [t for i, t in got if i is None]
    assert len(nameless) == 1 and nameless[0] in (other, other + " more")
    assert sorted((i, t or "") for i, t in got if i is not None) == [(3, text), (7, clean), (8, ""), (9, "")]
