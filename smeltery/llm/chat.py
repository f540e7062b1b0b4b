"""Render conversations as training text with a loss mask, using a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)

from smeltery.llm.rows import broadcast_if_small
from smeltery.llm.templates import Template
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import (
    ascending,
    with_window_columns,
    range_partition_and_sort,
)

PART_CHARS = 1 << 20

TAGGED_TURNS = """
{{- bos -}}
{%- for message in messages -%}
    {{- '<|role|>' + message.role + '<|text|>' -}}
    {%- if message.role == 'assistant' -%}
        {%- generation -%} {{- message.text -}} {%- endgeneration -%}
    {%- else -%}
        {{- message.text -}}
    {%- endif -%}
    {{- '<|end|>' + '\\n' -}}
{%- endfor -%}
{{- '<|role|>assistant<|text|>' if add_generation_prompt else eos -}}
"""
CONSTANTS = {"bos": "<s>", "eos": "</s>", "add_generation_prompt": False}
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<|role|>",
    "<|text|>",
    "<|end|>",
    "[INST]",
    "[/INST]",
)

# Estimated template overhead per turn, excluding its role and text.
_MARKUP_CHARS = 32

_TAGGED_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN)})
_DIGEST_SCHEMA = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, values that extend or override ``CONSTANTS``, and control strings reserved for the template."""

    template: str = TAGGED_TURNS
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)
    control_strings: tuple[str, ...] = CONTROL_STRINGS

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @cached_property
    def _breaks(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string, ignoring case."""
        return self._breaks.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``ChatFormat.escape``, restoring the exact original text."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation's ``text`` and ``loss_spans`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Spans are end-exclusive code point offsets. Null roles and texts are treated as empty. Turns are ordered by
    ``turn`` (nulls last), then by role and text, and are not deduplicated. Rows with a null ID form one conversation,
    other columns are ignored, and empty input produces no rows.

    A conversation longer than ``part_chars`` is never collected into one row. It is split into rows with ``whole``
    set to false, whose texts concatenate in ``part`` order. Span offsets are relative to each part's own text.
    """
    template = Template(chat_format.template, CONSTANTS | dict(chat_format.constants))
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    message = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    size = length(role).cast("long") + length(text) + _MARKUP_CHARS
    messages_df = turns_df.select(
        col("conv_id").cast("long"), *alias_columns(message=message, size=size)
    )

    @arrow_udf(
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
    )
    def render(
        roles: pa.Array, texts: pa.Array, turn_offsets: pa.Array, turn_counts: pa.Array
    ) -> pa.Array:
        def escape_turns(row: int) -> list[tuple[str, str]]:
            return list(
                zip(
                    map(chat_format.escape, roles[row].as_py()),
                    map(chat_format.escape, texts[row].as_py()),
                )
            )

        positions = enumerate(zip(turn_offsets.to_pylist(), turn_counts.to_pylist()))
        return pa.array(
            [
                template.render(escape_turns(row), *position)
                for row, position in positions
            ],
            _RENDERED,
        )

    parts_df = _split_into_parts(messages_df, part_chars).withColumn(
        "shown", render("listed.role", "listed.text", "earlier", "total")
    )
    return parts_df.select("conv_id", "part", "whole", "shown.*")


def _split_into_parts(messages_df: DataFrame, part_chars: int) -> DataFrame:
    """Return each part's messages (``listed``), turn offset (``earlier``) and conversation turn count (``total``)."""

    def collect_messages(
        df: DataFrame, part: Column, **aggregates: Column
    ) -> DataFrame:
        sorted_messages = sort_array(collect_list("message"))
        return df.groupBy("conv_id", part.cast("long").alias("part")).agg(
            *alias_columns(listed=sorted_messages, **aggregates)
        )

    sizes_df = messages_df.groupBy("conv_id").agg(
        *alias_columns(total=count("*"), size=F.sum("size"))
    )
    oversized_df = pin(sizes_df.filter(col("size") > part_chars).drop("size"))
    single_part_aggs = {"earlier": lit(0).cast("long"), "total": count("*")}
    if oversized_df.isEmpty():
        return collect_messages(messages_df, lit(0), **single_part_aggs).withColumn(
            "whole", lit(True)
        )

    oversized_df = broadcast_if_small(oversized_df)
    single_part_df = collect_messages(
        lookup_join(messages_df, oversized_df, ["conv_id"], "left_anti"),
        lit(0),
        **single_part_aggs,
    )
    partitioned = range_partition_and_sort(
        lookup_join(messages_df, oversized_df, ["conv_id"], "inner"),
        ascending("conv_id", "message"),
    )
    numbered_df = with_window_columns(
        partitioned, ["conv_id"], running={"number": lit(1), "through": col("size")}
    )
    part = floor((col("through") - col("size")) / part_chars)
    multi_part_df = collect_messages(
        numbered_df, part, earlier=F.min("number") - 1, total=first("total")
    )
    return single_part_df.withColumn("whole", lit(True)).unionByName(
        multi_part_df.withColumn("whole", lit(False))
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``TAGGED_TURNS`` back into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TAGGED_TURN.findall(text)
    ]


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and checksum conversations in the default format, to verify lossless rendering and a correct loss mask.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. A digest must be computed sequentially, so the parts
    of a long conversation are streamed through a single task, one at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for row in range(len(batch))
            for part in batch.slice(row, 1).to_pylist()
        )
        digests = (
            _digest(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(islice(digests, 1024)):
            arrow_types = (
                pa.int64() if dtype == "long" else pa.string()
                for dtype in _DIGEST_SCHEMA.values()
            )
            yield pa.record_batch(
                [pa.array(*column) for column in zip(zip(*chunk), arrow_types)],
                list(_DIGEST_SCHEMA),
            )

    sorted_parts_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _DIGEST_SCHEMA.items())
    return (
        formatted_df.filter("whole")
        .union(sorted_parts_df)
        .mapInArrow(digest_batches, schema)
    )


def _digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = parse_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
