"""The corpus pipeline on made-up documents: each stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from tributary.sources.tables import scan_table


def test_stages_keep_clean_documents(spark, tiny_dir):
    known = scan_table(spark, tiny_dir, "documents")
    clean = {r.doc_id for r in known.collect()}
    item = scan_table(spark, tiny_dir, "benchmark").first().text
    base = " ".join(f"the word{i} and" for i in range(80))
    # Made-up rows: no letters, a near copy, a benchmark passage, an e-mail address.
    rows = [(9000, "123 456", None), (9001, base, "en"), (9002, base + " more", "en"),
            (9003, f"before it {item} after it", "en"), (9004, "the and write to me@example.org of that", "en"),
            (9005, None, "en")]
    extra = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], known.schema)
    docs, left = known.unionAll(extra), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == known.columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {9000, 9005} & left["language_id"].keys() == set() and clean <= left["language_id"].keys()
    assert 9001 in left["near_duplicates"] and 9002 not in left["near_duplicates"]
    assert 9003 in left["near_duplicates"] and 9003 not in left["decontamination"]
    assert left["personal_data"][9004] == "the and write to <email> of that"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left["personal_data"].keys()


def test_run_returns_sequences(spark, tiny_dir):
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.count() > 100 and packed.agg({"length": "max"}).first()[0] <= 4096
