"""The corpus pipeline on the smallest tables, and on odd rows. The odd rows are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from dealerlake.llm.common import delete_tables, read_table, store, stored_tables


def test_stages_keep_the_columns_and_end_in_packed_sequences(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_a_tables_own_columns_and_odd_rows_pass_through(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", passage + " first ending", "another start " + passage, "short text"]
    own = "text string, score double, starts string, label int, doc_id long, component long"
    docs = spark.createDataFrame([(t, 7.0, "mine", 3, i, 9) for i, t in enumerate(texts)], own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            kept = stage(spark, rows, folder)
            assert kept.columns == docs.columns, name
            found = kept.collect()
            assert {(r["score"], r["starts"], r["label"], r["component"]) for r in found} <= {(7.0, "mine", 3, 9)}
            assert {r["doc_id"] for r in found} <= set(range(5)) if rows is docs else not found
            if name == "repeated_passages" and rows is docs:
                assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate([*texts[:3], "another start", "short text"]))
    assert corpus_pipeline.pack(spark, docs.limit(0), folder).count() == 0
    assert {r["doc_id"] for r in corpus_pipeline.pack(spark, docs, folder).collect()} == set(range(5))


def test_only_stored_tables_are_deleted(spark):
    with stored_tables() as tables:
        first, second = store(spark.range(3), "first"), store(spark.range(4), "second")
    store(spark.range(5), "outside")
    assert len(tables) == 2 and first.count() == 3
    delete_tables(spark, tables[:1])
    assert not os.path.exists(tables[0].removeprefix("file:")) and second.count() == 4
