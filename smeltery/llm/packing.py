"""Pack documents into context windows that each match the target source proportions.

Uses deficit round-robin scheduling (Shreedhar and Varghese, 1995). Each source has a token queue. In every round, a
queue is credited with its quantum (its share of one window), emits as many whole tokens as its credit allows, and
carries the fractional remainder forward as its deficit. The output stream is then split into windows.

After ``n`` rounds, a queue has therefore emitted ``floor(n * quantum)`` tokens, capped at its size. This closed form
lets each task compute any deficit in any round and position its documents independently. Deficits carry across
windows and partitions as they would with a single scheduler, without shuffling any tokens.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.rows import broadcast_if_small, long_array
from smeltery.llm.tokens import Encoder
from smeltery.llm.words import (
    counts_to_offsets,
    limit_batch_bytes,
    concat_ranges,
    slice_by_bytes,
)
from smeltery.operators.frames import estimated_bytes, alias_columns, pin
from smeltery.operators.ordering import (
    ascending,
    with_window_columns,
    range_partition_and_sort,
)

# Sources with fewer tokens per window than this share one queue, which avoids tiny pieces and bounds the queue count.
MIN_QUANTUM = 4

# Consecutive repeats of a document are distributed round-robin over this many passes through its queue.
PASSES = 16

# Fixed-point scale: quanta are integer multiples of 1 / _UNIT tokens, so all tasks round identically.
_UNIT = 1 << 16

# Each task encodes a distinct word only once, so small input splits are coalesced up to this size.
_TASK_BYTES = 128 << 20
_SLICE_BYTES = 3 << 20

# Documents with the same key form a contiguous batch in their queue. Batches are ordered by these columns.
_BATCH_KEY = ["epoch", "task", "source_key"]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``tokenizer`` is the path to a vocabulary file. Relative paths are resolved against the ``TOKENIZER_DIR``
    environment variable.
    """

    tokenizer: str = "word_bpe_49k.json"
    window: int = 2048
    end_id: int = 1
    pad_id: int = 0


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule, defined by each queue's quantum and total token count in service order."""

    quanta: np.ndarray
    totals: np.ndarray

    def sent(self, queue: np.ndarray | int, num_rounds: np.ndarray) -> np.ndarray:
        return np.minimum(self.totals[queue], num_rounds * self.quanta[queue] // _UNIT)

    def turn_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        return ((token_offset + 1) * _UNIT - 1) // self.quanta[queue]

    def stretches(
        self, queue: np.ndarray, queue_offsets: np.ndarray, token_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, output position and length of each contiguous segment of the given documents."""
        first_round = self.turn_of(queue, queue_offsets)
        num_rounds = (
            self.turn_of(queue, queue_offsets + token_counts - 1) - first_round + 1
        )
        doc_index = np.repeat(np.arange(len(queue)), num_rounds)
        round_index = concat_ranges(first_round, num_rounds)
        doc_queue = queue[doc_index]
        start = np.maximum(queue_offsets[doc_index], self.sent(doc_queue, round_index))
        length = (
            np.minimum(
                (queue_offsets + token_counts)[doc_index],
                self.sent(doc_queue, round_index + 1),
            )
            - start
        )
        other_queue_tokens = (
            self.sent(other, round_index + (other < doc_queue)) * (other != doc_queue)
            for other in range(len(self.quanta))
        )
        position = start + sum(other_queue_tokens)
        segment_starts = np.flatnonzero(
            np.concatenate(
                [[True], (np.diff(doc_index) != 0) | (np.diff(position) != length[:-1])]
            )
        )
        return (
            doc_index[segment_starts],
            position[segment_starts],
            np.add.reduceat(length, segment_starts),
        )


def pack_documents(
    docs: DataFrame,
    weights: DataFrame | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into windows, returning one row per document piece.

    Each piece has its ``start`` within the document, ``length``, ``sequence_id``, ``offset`` within the window,
    ``doc_id``, ``source``, ``doc_tokens`` and token ``ids`` as little-endian 32-bit integers. Every token belongs to
    exactly one piece, and every window except the last is full. Each input row is a separate document, even if
    duplicated. Null or empty text encodes to just the end token, and null is treated as a regular source. Empty input
    produces an empty result.

    ``weights`` has ``source`` and ``weight`` columns. By default, sources are weighted by token count, which keeps the
    mix constant across windows. An exhausted queue's share is redistributed to the others. Documents are queued in
    storage order, except that consecutive rows with the same ID (the repeats produced by ``mix_sources``) are each
    deferred to the next pass through the queue, so that a model does not see the same text back to back.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), packing.tokenizer
    ).read_text(encoding="utf-8")
    id_type = Encoder(tokenizer_json, packing.end_id).id_type
    window_size = packing.window
    tokenized = pin(_tokenize_documents(docs, tokenizer_json, packing.end_id))
    batch_totals = pin(
        tokenized.groupBy(*_BATCH_KEY).agg(F.sum("doc_tokens").alias("tokens"))
    )
    dedicated_source_keys, schedule = _build_queues(batch_totals, weights, window_size)

    queue = array_position(long_array(dedicated_source_keys), col("source_key"))
    sorted_batches = range_partition_and_sort(
        batch_totals.withColumn("queue", queue), ascending("queue", *_BATCH_KEY)
    )
    running_totals = with_window_columns(
        sorted_batches, ["queue"], running={"through": col("tokens")}
    )
    batch_offsets = pin(
        running_totals.selectExpr(
            *_BATCH_KEY, "queue", "through - tokens AS before_batch"
        )
    )
    queued = tokenized.join(broadcast_if_small(batch_offsets, row_bytes=56), _BATCH_KEY)
    queued = queued.selectExpr(
        "doc_id",
        "source",
        "doc_tokens",
        "ids",
        "queue",
        "before_batch + before AS first",
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _split_into_pieces(batch[rows], schedule, window_size, id_type)
                for rows in slice_by_bytes(batch["ids"])
            )

    passthrough_ddl = queued.select("doc_id", "source", "doc_tokens").schema.toDDL()
    return queued.mapInArrow(
        split_batches,
        f"{passthrough_ddl}, start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_windows(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into one row per window.

    Returns ``sequence_id``, ``tokens`` (the count excluding padding), ``pieces`` (their offsets) and ``ids``. A partial
    window is padded unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    windows = pieces.groupBy("sequence_id").agg(
        *alias_columns(tokens=F.sum("length"), listed=sorted_pieces)
    )
    ids = aggregate(
        "listed.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens"))
        .otherwise(packing.window)
        .cast("int")
    )
    ids = rpad(ids, padded_length * 4, lit(packing.pad_id.to_bytes(4, "little")))
    return windows.select(
        "sequence_id", "tokens", *alias_columns(pieces="listed.offset", ids=ids)
    )


def _tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Return each document's token IDs, ``_BATCH_KEY`` columns and token offset within that batch (``before``)."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json, end_id)
        queued_tokens = Counter()
        previous_id = None
        epoch = 0
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], limit=_SLICE_BYTES)
        ):
            ids = encoder(chunk["text"].fill_null(""))
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // encoder.id_type.itemsize
            )
            epochs = np.empty_like(token_counts)
            offsets = np.empty_like(token_counts)
            for row, (doc_id, source_key) in enumerate(
                zip(chunk["doc_id"].to_pylist(), chunk["source_key"].to_pylist())
            ):
                epoch = (
                    (epoch + 1) % PASSES
                    if doc_id is not None and doc_id == previous_id
                    else 0
                )
                epochs[row], offsets[row], previous_id = (
                    epoch,
                    queued_tokens[source_key, epoch],
                    doc_id,
                )
                queued_tokens[source_key, epoch] += token_counts[row]
            pa.default_memory_pool().release_unused()
            token_columns = {
                "doc_tokens": token_counts,
                "epoch": epochs,
                "before": offsets,
                "ids": ids,
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "source", "source_key")}
                | token_columns
            )

    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        "doc_id", "source", xxhash64("source").alias("source_key"), "text"
    )
    input_bytes = min(estimated_bytes(docs), 2**56)
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(input_bytes / _TASK_BYTES),
    )
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, doc_tokens long, epoch long, before long, ids binary"
    return (
        texts.coalesce(num_partitions)
        .mapInArrow(tokenize_batches, schema)
        .withColumn("task", spark_partition_id())
    )


def _build_queues(
    batch_totals: DataFrame, weights: DataFrame | None, window_size: int
) -> tuple[list[int], RoundRobinSchedule]:
    """Return the keys of sources with a dedicated queue, and the round-robin schedule.

    Dedicated queues are numbered from 1. All other sources share queue 0.
    """
    sources = batch_totals.groupBy("source_key").agg(F.sum("tokens").alias("tokens"))
    if weights is None:
        sources = sources.withColumn("weight", col("tokens").cast("double"))
    else:
        weights_by_source = weights.filter("weight > 0").groupBy(
            xxhash64("source").alias("source_key")
        )
        sources = sources.join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
    total_tokens, total_weight = sources.agg(F.sum("tokens"), F.sum("weight")).first()
    quantum = floor(col("weight") / (total_weight or 1.0) * window_size * _UNIT)
    dedicated_queues = sorted(
        sources.filter(quantum >= MIN_QUANTUM * _UNIT)
        .select("source_key", quantum, "tokens")
        .collect()
    )
    source_keys, quanta, totals = (
        zip(*dedicated_queues) if dedicated_queues else ((), (), ())
    )
    shared_quantum = max(window_size * _UNIT - sum(quanta), _UNIT)
    shared_tokens = (total_tokens or 0) - sum(totals)
    return list(source_keys), RoundRobinSchedule(
        np.array([shared_quantum, *quanta]), np.array([shared_tokens, *totals])
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    schedule: RoundRobinSchedule,
    window_size: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    token_counts = docs["doc_tokens"].to_numpy()
    doc_index, position, length = schedule.stretches(
        docs["queue"].to_numpy(), docs["first"].to_numpy(), token_counts
    )
    windows_spanned = (
        (position + length - 1) // window_size - position // window_size + 1
    )
    sequence_id = concat_ranges(position // window_size, windows_spanned)
    doc_index, position, end = (
        np.repeat(values, windows_spanned)
        for values in (doc_index, position, position + length)
    )
    position = np.maximum(position, sequence_id * window_size)
    length = np.minimum(end, (sequence_id + 1) * window_size) - position

    # Pieces are in the same order as the token IDs, so they only need new offsets into the same values.
    piece_offsets = counts_to_offsets(length)
    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype("<u4")
    buffers = [
        None,
        pa.py_buffer((piece_offsets * 4).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    piece_columns = {
        "start": piece_offsets[:-1] - counts_to_offsets(token_counts)[doc_index],
        "length": length,
        "sequence_id": sequence_id,
        "offset": position % window_size,
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
    }
    return pa.record_batch(
        {
            name: docs[name].take(doc_index)
            for name in ("doc_id", "source", "doc_tokens")
        }
        | piece_columns
    )
