"""The stages on the smallest tables: columns stay, decisions take effect."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_each_stage_keeps_columns_and_the_last_packs_the_rest(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns and before / 2 < docs.count() <= before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_documents_without_id_and_repeated_rows(spark, small_dir):
    text = lambda k: " ".join(f"word{k * 100 + i}" for i in range(40))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (2, text(3)), (None, text(4)), (None, text(4)), (None, text(2)), (None, text(5)), (3, text(5)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, small_dir)
    found = [(x.doc_id, x.text) for x in kept.collect()]
    assert sorted(x[1] or "" for x in found) == ["", *(text(k) for k in range(1, 6))]
    assert {(1, text(1)), (2, text(3)), (None, text(4)), (3, text(5)), (None, None)} <= set(found)
    lines = spark.createDataFrame([(None if i % 2 else i, f"shared line of all\n{text(i)}") for i in range(12)], "doc_id long, text string")
    left = corpus_pipeline.drop_lines(spark, lines, small_dir).collect()
    assert len(left) == 12 and not any("shared" in x.text for x in left)
    assert corpus_pipeline.pack(spark, kept, small_dir).select("ids_crc32").count() == 6


def test_columns_named_like_those_of_the_stages(spark, small_dir):
    docs = spark.createDataFrame([(i, f"text of {i}\nsame line", -1, -2, -3, -4) for i in range(12)],
                                 "doc_id long, text string, given_id long, n_lines long, n_dropped long, kept long")
    for stage in (corpus_pipeline.drop_lines, corpus_pipeline.keep_one_copy):
        docs = stage(spark, docs, small_dir)
        assert {tuple(x)[2:] for x in docs.collect()} == {(-1, -2, -3, -4)}
    assert {x.text for x in docs.collect()} == {f"text of {i}" for i in range(12)}
