"""Tests for sequence packing: token ID round trips, and the schedule against a reference round-robin scheduler."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from smeltery.llm.packing import (
    PackingConfig,
    RoundRobinSchedule,
    assemble_windows,
    pack_documents,
)
from smeltery.llm.tokens import Encoder
from smeltery.llm.words import concat_ranges
from smeltery.operators.frames import pin
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, prose

TEXT_FRAGMENTS = [
    "The",
    "ÉTÉ",
    "ß",
    "İ",
    "J",
    "̌",
    "Σ",
    "'s",
    "7",
    ".",
    "?!",
    "<|endoftext|>",
    " ",
    "\n",
    "\xa0",
    "\x1c",
]


def read_tokenizer_definition(name: str = PackingConfig().tokenizer) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr("smeltery.llm.tokens.REMEMBERED_BYTES", 1000)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name), end_id=1)

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=6,
        )
    )
    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    def assert_ids_match(texts: list[str]) -> None:
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]

    assert_ids_match()


def test_schedule_matches_deficit_round_robin():
    quanta = [Fraction(5, 4), Fraction(59, 8), Fraction(27, 8)]
    totals = [90, 61, 200]
    deficits, remaining, served = [0] * 3, totals.copy(), []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            quota, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            served += [queue] * min(quota, remaining[queue])
            remaining[queue] -= min(quota, remaining[queue])

    schedule = RoundRobinSchedule(
        np.array([int(quantum * 2**16) for quantum in quanta]), np.array(totals)
    )
    for queue, total in enumerate(totals):
        _, positions, lengths = schedule.stretches(
            np.full(3, queue), np.array([0, 1, 40]), np.array([1, 39, total - 40])
        )
        assert concat_ranges(positions, lengths).tolist() == [
            i for i, served_queue in enumerate(served) if served_queue == queue
        ]


def test_every_token_is_packed_once_and_windows_are_full(spark):
    rare_source_rows = [
        (doc_id, prose(doc_id, 3), "en", f"source {doc_id}") for doc_id in range(300)
    ]
    rows = [*rare_source_rows, *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    segments_df = pin(pack_documents(make_docs_df(spark, rows)))
    windows = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_windows(segments_df).collect()
    }
    token_ids = {
        row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in rows
    }

    covered, positions = Counter(), []
    for segment in segments_df.collect():
        packed_ids = windows[segment.sequence_id][
            segment.offset : segment.offset + segment.length
        ]
        assert (
            packed_ids.tolist()
            == token_ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        covered.update(
            (segment.doc_id, segment.start + i) for i in range(segment.length)
        )
        positions += [
            segment.sequence_id * 2048 + segment.offset + i
            for i in range(segment.length)
        ]
    assert covered == Counter(
        (row[0], i) for row in rows for i in range(len(token_ids[row[0]]))
    )
    assert sorted(positions) == list(range(len(positions))) and set(
        map(len, windows.values())
    ) == {2048}


def test_windows_match_target_mix_until_a_source_is_exhausted(spark):
    rows = [
        (doc_id, prose(doc_id, 30), "en", ("a", "b", None)[doc_id % 3])
        for doc_id in range(150)
    ]
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 4)], "source string, weight int"
    )
    windows = defaultdict(Counter)
    for segment in pack_documents(
        make_docs_df(spark, rows, 5), weights_df, PackingConfig(window=100)
    ).collect():
        windows[segment.sequence_id][segment.source] += segment.length
    last_with_all_sources = max(
        sequence_id for sequence_id, mix in windows.items() if mix[None]
    )
    assert last_with_all_sources > 30
    for sequence_id in range(last_with_all_sources):
        assert windows[sequence_id] == pytest.approx(
            {"a": 100 / 7, "b": 200 / 7, None: 400 / 7}, abs=2
        )
    assert windows[len(windows) - 2] == {"a": 100}


def test_repeated_documents_are_packed_in_epoch_order(spark):
    docs_df = make_docs_df(spark, [(doc_id, prose(doc_id, 10)) for doc_id in range(30)])
    repeated_df = docs_df.withColumn(
        "use", explode(sequence(lit(0), col("doc_id") % 3))
    )
    first_segments_df = (
        pack_documents(repeated_df, packing=PackingConfig(window=100))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    doc_order = [segment.doc_id for segment in first_segments_df.collect()]
    epochs = [sorted(doc_order[:30]), sorted(doc_order[30:50]), sorted(doc_order[50:])]
    assert epochs == [
        [doc_id for doc_id in range(30) if doc_id % 3 >= epoch] for epoch in range(3)
    ]
