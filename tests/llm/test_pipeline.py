"""The whole pipeline on stored tables, and what each stage leaves alone."""

from __future__ import annotations

import corpus_pipeline
from tagpulse.sources.tables import read_table


def test_stages_keep_columns_and_hand_on_what_they_kept(spark, small):
    docs = read_table(spark, small, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept <= ids, name
        ids = kept
    packed = corpus_pipeline.pack(spark, docs, small)
    assert {r.doc_id for r in packed.collect()} == ids


def test_run_gives_batches(spark, small):
    assert corpus_pipeline.run(spark, small).where("batch is not null").count() > 0


def test_near_dedup_keeps_one_row_of_every_text_whatever_the_ids(spark):
    """Made-up texts: repeated and missing ids, empty and null texts, exact copies."""
    a, b, c = (" ".join(f"{w}{k}" for k in range(30)) for w in "abc")
    rows = [(3, a), (5, a), (5, b), (7, b), (9, b), (9, b), (None, c), (None, c), (1, None), (1, ""), (2, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(t for t in texts if t) == [a, b, c] and len(texts) == 6
