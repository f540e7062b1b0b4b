"""Read and write CSV files losslessly, reading each file only once and in parallel.

Spark's reader supports either file splits or quoted line breaks, never both, and it skips blank lines, so files are
read as text. In a single pass, ``parse_simple_lines`` parses every line that is clearly a valid row and leaves the few
others *unparsed*. ``reparse_lines`` then processes only those: it drops the headers and reassembles multiline
records. A split's parsed rows are read back only when a quoted value spans lines that were mistaken for rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from smeltery.functions.csv import (
    may_close_record,
    may_continue_record,
    may_open_record,
    strip_carriage_return,
)
from smeltery.operators.frames import alias_columns, pin, explode_rows
from smeltery.operators.ordering import PLACE, RANGE, with_window_columns
from smeltery.sources.feeds import BIGINT, INT, TEXT, MAX_TEXT_LENGTH, build_schema

UNPARSED = "doubtful"

# Location of a row's source line; ``RANGE`` is the file split. An unquoted line can be reconstructed from the row and
# its line ending. A line with quotes has a null ending and can't be in the middle of a multiline record.
LINE_ORIGIN = build_schema(
    _source_file=TEXT, **{RANGE: BIGINT, PLACE: BIGINT}, _line_ending=TEXT
)

# Spark's parser treats a carriage return or U+FFFF as a line ending, and a leading NUL as a comment.
_SPECIAL_CHARS = r"\r\uFFFF\x00"
_PLAIN_FIELD = {
    TEXT: rf'(?:"(?:[^"{_SPECIAL_CHARS}]|""){{0,{MAX_TEXT_LENGTH}}}+"|[^,"{_SPECIAL_CHARS}]{{0,{MAX_TEXT_LENGTH}}}+)',
    INT: r'(?:0|-?[1-9]\d{0,8}|"-?\d{1,9}")?',
    BIGINT: r'(?:0|-?[1-9]\d{0,17}|"-?\d{1,18}")?',
}

# A record larger than this, excluding whitespace and zeros, can't fit any table, so it is rejected without being
# reassembled in a single task. Only its first line is reported.
_HOPELESS_BYTES = 16 << 20

_SPLIT_KEYS = ["source_file", RANGE]
_SPAN_KEYS = ["source_file", "first_line"]


class ReparseResult(NamedTuple):
    """The result of ``reparse_lines``. Each field is None if there are no rows of that kind.

    ``records`` and ``oversized`` have the columns ``source_file``, ``line_no`` (the record's first line) and
    ``record_text``. ``false_rows`` has the ``PLACE`` of parsed rows that were actually a header or part of a record.
    """

    records: DataFrame | None = None
    oversized: DataFrame | None = None
    false_rows: DataFrame | None = None


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with headers to a new folder. Nulls are unquoted empty fields; empty strings are quoted."""
    df.write.csv(
        path,
        compression=compression,
        header=True,
        escape='"',
        nullValue="",
        emptyValue='""',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_simple_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return each line under ``path`` either as a parsed row with its ``LINE_ORIGIN`` or in the ``UNPARSED`` struct.

    Columns bind by position. Possible headers (no digits, or starting with the first column's name) stay unparsed.
    """
    position_columns = {
        RANGE: col("_metadata.file_block_start"),
        PLACE: monotonically_increasing_id(),
    }
    lines_df = spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            source_file="_metadata.file_path", **position_columns, line="value"
        )
    )
    line = col("line")
    has_quotes = col("line").contains('"')
    fields_pattern = ",".join(_PLAIN_FIELD[field.dataType] for field in schema)
    is_row = line.rlike(
        rf'\A(?=\D*+\d)(?!"?(?i:{schema[0].name})\b){fields_pattern}\r?\z'
    )
    classified_df = lines_df.withColumn(
        "plain", is_row & ~(has_quotes & may_continue_record(line))
    )

    # A single line never contains a line feed, so using that as the null marker keeps "" an empty string.
    options = {"escape": '"', "nullValue": "\n", "mode": "FAILFAST"}
    parsed_df = classified_df.withColumn(
        "row",
        from_csv(
            when(col("plain"), strip_carriage_return(line)), schema.toDDL(), options
        ),
    )
    line_ending = when(~has_quotes, when(line.endswith("\r"), "\r").otherwise(""))
    unparsed_struct = when(~col("plain"), struct(*lines_df.columns)).alias(UNPARSED)
    return parsed_df.select(
        "row.*",
        *alias_columns(_source_file="source_file", _line_ending=line_ending),
        RANGE,
        PLACE,
        unparsed_struct,
    )


def reparse_lines(
    parsed_df: DataFrame, unparsed_df: DataFrame, columns: Sequence[str]
) -> ReparseResult:
    """Assemble the lines in ``unparsed_df`` into records. ``parsed_df`` has the stored rows from ``parse_simple_lines``."""
    line_text = concat_ws(
        ",", *(coalesce(col(name).cast("string"), lit("")) for name in columns)
    )
    parsed_lines_df = parsed_df.select(
        *alias_columns(
            source_file="_source_file", line=concat(line_text, "_line_ending")
        ),
        RANGE,
        PLACE,
    )
    parsed_lines_df = parsed_lines_df.withColumn("taken", lit(True))
    unparsed_df = unparsed_df.withColumn("taken", lit(False))
    splits_df = pin(_summarize_splits(unparsed_df.unionByName(parsed_lines_df)))
    sums = (
        F.sum(name).alias(name) for name in ("doubts", "odd_lines", "taken_headers")
    )
    (totals,) = (
        splits_df.coalesce(1)
        .agg(*sums, count_if(col(RANGE) == 0).alias("files"))
        .collect()
    )
    if not totals.doubts and not totals.taken_headers:
        return ReparseResult()

    lines_df = _with_line_numbers(unparsed_df, splits_df)
    multiline_df = None
    oversized_df = None
    misparsed_df = None
    if totals.taken_headers:
        misparsed_df = splits_df.filter("taken_headers > 0").select(
            (1 - col("shift")).alias(PLACE)
        )
    if totals.odd_lines > 1:
        pairs_df = pin(_find_quote_pairs(lines_df, totals.odd_lines))
        tagged_df, spans_df = _find_multiline_spans(
            lines_df, pairs_df, totals.doubts + totals.files
        )
        if not (
            incomplete_spans_df := spans_df.filter(
                "lines <= last_line - first_line"
            ).alias("span")
        ).isEmpty():
            overlaps_span = expr(
                "split.source_file = span.source_file AND first_line < to_line AND last_line > from_line"
            )
            reread_df = _with_line_numbers(
                parsed_lines_df,
                pin(
                    splits_df.alias("split").join(
                        incomplete_spans_df, overlaps_span, "left_semi"
                    )
                ),
            )
            tagged_df, spans_df = _find_multiline_spans(
                lines_df.unionByName(reread_df), pairs_df
            )
            in_span_df = (
                tagged_df.filter("taken")
                .join(spans_df, _SPAN_KEYS, "left_semi")
                .select(PLACE)
            )
            misparsed_df = (
                in_span_df if misparsed_df is None else misparsed_df.union(in_span_df)
            )
        lines_df = tagged_df.join(spans_df, _SPAN_KEYS, "left_anti")
        multiline_df = tagged_df.join(spans_df.filter("first_line > 1"), _SPAN_KEYS)

    record_columns = [
        "source_file",
        "line_no",
        strip_carriage_return(col("line")).alias("record_text"),
    ]
    records_df = lines_df.filter("line_no > 1 AND NOT taken").select(*record_columns)
    if multiline_df is not None:
        is_oversized = col("solid_bytes") > _HOPELESS_BYTES
        sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
        reassembled_df = (
            multiline_df.filter(~is_oversized)
            .groupBy(*_SPAN_KEYS)
            .agg(strip_carriage_return(array_join(sorted_lines, "\n")))
        )
        records_df = records_df.union(reassembled_df)
        oversized_df = (
            multiline_df.filter(is_oversized)
            .filter("line_no = first_line")
            .select(*record_columns)
        )
    return ReparseResult(records_df, oversized_df, misparsed_df)


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's counts of lines to reparse, line range, and offset (``shift``) from ``PLACE`` to line number."""
    line = col("line")
    is_parsed = col("taken")
    is_first_split = col(RANGE) == 0
    quote_parity = when(~is_parsed, regexp_count(line, lit('"')) % 2)
    is_first_line_parsed = min_by(is_parsed, PLACE)
    aggregations = alias_columns(
        lines=count("*"),
        last_place=F.max(PLACE),
        doubts=count_if(~is_parsed)
        - (is_first_split & ~is_first_line_parsed).cast("int"),
        odd_lines=count_if(col("odd") == 1),
        taken_headers=(is_first_split & is_first_line_parsed).cast("int"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy(RANGE)
    )
    numbering_columns = {
        "shift": cumulative_lines - col("last_place"),
        "from_line": cumulative_lines - col("lines") + 1,
        "to_line": cumulative_lines,
    }
    return (
        lines_df.withColumn("odd", quote_parity)
        .drop("line")
        .groupBy(*_SPLIT_KEYS)
        .agg(*aggregations)
        .withColumns(numbering_columns)
    )


def _with_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return the lines of the given splits, numbered from 1 in each file."""
    joined_df = lines_df.join(splits_df.select(*_SPLIT_KEYS, "shift"), _SPLIT_KEYS)
    return joined_df.withColumn("line_no", col(PLACE) + col("shift")).drop("shift")


def _find_quote_pairs(lines_df: DataFrame, unbalanced_count: int) -> DataFrame:
    """Pair the lines with unbalanced quotes: one opens a multiline quoted value and the next closes it.

    Most of these lines can only open or only close a value, and pairing restarts at each such line.
    This keeps a stray quote from inverting the quote state for the rest of the file.
    """
    line = col("line")
    can_open = col("opens")
    can_close = col("closes")
    unbalanced_df = lines_df.filter(
        line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    )
    quote_flags = {"opens": may_open_record(line), "closes": may_close_record(line)}
    runs_df = with_window_columns(
        pin(unbalanced_df.withColumns(quote_flags).drop("line")),
        ["source_file"],
        running={"run": (~(can_open & can_close)).cast("int")},
        following={"last_line": when(can_close, col("line_no"))},
        row_count=unbalanced_count,
    )
    numbered_df = with_window_columns(
        runs_df,
        ["source_file", "run"],
        running={"nth": can_open.cast("int")},
        row_count=unbalanced_count,
    )
    pairs_df = numbered_df.filter("nth % 2 = 1 AND last_line IS NOT NULL")
    return pairs_df.select(
        "source_file", col("line_no").alias("first_line"), "last_line"
    )


def _find_multiline_spans(
    lines_df: DataFrame, pairs_df: DataFrame, line_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines tagged with their quote pair's ``first_line``, and the spans whose inner lines all continue a record.

    ``first_line`` is added where a pair opens and subtracted where it closes, so a running sum fills a span of any length.
    """
    first_line = col("first_line")
    step = zeroifnull("step")
    span_start = {"line_no": first_line, "step": first_line}
    span_end = {"line_no": col("last_line"), "step": -first_line}
    boundaries_df = pairs_df.select("source_file", explode_rows(span_start, span_end))
    joined_df = lines_df.join(boundaries_df, ["source_file", "line_no"], "left")
    running_sum_df = with_window_columns(
        joined_df, ["source_file"], running={"open": step}, row_count=line_count
    )
    tagged_df = pin(
        running_sum_df.withColumn(
            "first_line", when(step < 0, -step).when(col("open") > 0, col("open"))
        )
    )
    aggregations = alias_columns(
        lines=count("*"),
        last_line=F.max("line_no"),
        unbroken=bool_and(
            (step != 0) | coalesce(may_continue_record(col("line")), lit(False))
        ),
        solid_bytes=F.sum(octet_length(regexp_replace("line", r"[\s0]+", ""))),
    )
    return tagged_df, pin(
        tagged_df.filter(first_line.isNotNull())
        .groupBy(*_SPAN_KEYS)
        .agg(*aggregations)
        .filter("unbroken")
    )
