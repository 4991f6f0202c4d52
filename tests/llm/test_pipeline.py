"""The corpus pipeline keeps clean documents and drops planted ones."""

from __future__ import annotations

import corpus_pipeline


def test_copies_with_a_few_changed_words_go(spark):
    text = [f"w{k}" for k in range(200)]
    changed = ["new" if k in (30, 70, 110, 150) else w for k, w in enumerate(text)]
    rows = [(1, " ".join(text)), (2, " ".join(changed)), (3, "another text of its own")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_stages(spark, data_root):
    data = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == columns
        assert 0.7 * docs.count() < kept.count() <= docs.count()
        docs = kept
    mixed = corpus_pipeline.run(spark, data)
    assert mixed.count() == docs.count()
