"""End-to-end tests for the corpus pipeline. The email address in the corpus is synthetic."""

from __future__ import annotations

import zlib

import corpus_pipeline
from smeltery.operators.frames import pin
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose, split_words


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (doc_id, prose(doc_id, 100), "en", ("news", "web")[doc_id % 2])
        for doc_id in range(10, 70)
    ]
    dirty_rows = [
        (1, prose(1).upper()),
        (2, f"{prose(2)} a@example.com"),
        (100, f"{clean_rows[0][1]} more"),
    ]
    docs_df = make_docs_df(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = pin(stage(spark, docs_df, ""))
        outputs[name] = docs_df.collect()
        assert name == "packing" or tuple(docs_df.columns) == corpus_pipeline.COLUMNS

    valid_ids = {*range(10, 70), 2, -5, None, 2**40}
    assert {row.doc_id for row in outputs["quality"]} == valid_ids | {100}
    assert sorted(
        (row.doc_id for row in outputs["near_duplicates"]), key=str
    ) == sorted(valid_ids, key=str)
    (masked,) = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert masked.text == f"{prose(2)} [EMAIL]" and masked.n_chars == len(masked.text)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("personal_data", "mixing")
    )
    assert abs(words_after - 1.5 * words_before) <= 2
    assert sum(segment.start == 0 for segment in outputs["packing"]) == len(
        outputs["mixing"]
    )
    assert all(
        zlib.crc32(segment.ids) == segment.ids_crc32 for segment in outputs["packing"]
    )


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
