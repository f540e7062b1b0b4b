"""Validate and deduplicate landing files, stored as one row per CSV record. File sizes may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    sha2,
    shiftright,
    substring,
    when,
)

from smeltery.bronze.records import to_bronze_rows, validate_records
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import PLACE, RANGE, with_window_columns
from smeltery.sources.feeds import Feed

FILE_KEY = ["file_id", "feed"]
LOADED = "loaded"
REJECTED = "rejected"
RESENT = "resent"

# Each file is partitioned into ranges of 2**14 record numbers.
_RANGE_BITS = 14


def is_data_record() -> Column:
    """Check whether a record is a data row. Record 1 is always treated as the header."""
    return col("record_no") != 1


def summarize_files(landing_df: DataFrame) -> DataFrame:
    """Return each file's total and malformed record counts and ``status``. Any malformed record rejects the file."""
    is_malformed = is_data_record() & col("reason").isNotNull()
    agg_exprs = alias_columns(
        records=count_if(is_data_record()),
        bad_records=count_if(is_malformed),
        first_bad_record=F.min(when(is_malformed, col("record_no"))),
    )
    file_stats_df = validate_records(landing_df).groupBy(*FILE_KEY).agg(*agg_exprs)
    status = when(col("bad_records") == 0, LOADED).otherwise(REJECTED)
    return file_stats_df.select(
        *FILE_KEY, status.alias("status"), "records", "bad_records", "first_bad_record"
    )


def filter_records_by_file_status(
    landing_df: DataFrame, summary_df: DataFrame, status: str
) -> DataFrame:
    """Return the data records of files with the given status."""
    return landing_df.filter(is_data_record()).join(
        summary_df.filter(col("status") == status), FILE_KEY, "left_semi"
    )


def get_accepted_rows(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the bronze rows from a feed's accepted files."""
    landing_df = landing_df.filter(col("feed") == feed.name)
    return to_bronze_rows(
        filter_records_by_file_status(
            landing_df, pin(summarize_files(landing_df)), LOADED
        ),
        feed,
    )


def compute_file_fingerprints(landing_df: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` for each file with data records, based on its feed, records and record order.

    Positions are normally derived from record numbers, which avoids shuffling the records. They are
    recomputed only for files with gaps in their record numbers.
    """
    records_df = landing_df.filter(is_data_record())
    fingerprints_df = pin(
        _sum_hashes(records_df.withColumn("position", col("record_no") - 1))
    )
    with_gaps_df = records_df.join(
        fingerprints_df.filter("NOT gapless"), FILE_KEY, "left_semi"
    )
    ranged_df = with_gaps_df.withColumns(
        {RANGE: shiftright("record_no", _RANGE_BITS), PLACE: col("record_no")}
    )
    recomputed_df = _sum_hashes(
        with_window_columns(ranged_df, FILE_KEY, running={"position": lit(1)})
    )
    return fingerprints_df.filter("gapless").union(recomputed_df).drop("gapless")


def _sum_hashes(records_df: DataFrame) -> DataFrame:
    """Hash each record with its ``position``, and sum four 60-bit parts of the SHA-256 digests per file.

    Sums are order-independent and allow partial aggregation, so no task needs a whole file.
    """
    hashed_df = records_df.withColumn(
        "hash", sha2(concat_ws(",", "position", "record_text"), 256)
    )
    sums = (
        F.sum(conv(substring("hash", start, 15), 16, 10).cast("decimal(28)"))
        for start in (1, 16, 31, 46)
    )
    agg_exprs = alias_columns(
        records=count("*"),
        fingerprint=sha2(
            concat_ws(",", "feed", *(part.cast("string") for part in sums)), 256
        ),
        gapless=(F.min("position") == 1) & (F.max("position") == count("*")),
    )
    return hashed_df.groupBy(*FILE_KEY).agg(*agg_exprs)


def flag_duplicate_files(fingerprints_df: DataFrame) -> DataFrame:
    """Add ``original_file_id``, the first file with the same fingerprint, and flag later copies as ``resent``."""
    fingerprints_df = pin(fingerprints_df)
    originals_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("file_id").alias("original_file_id")
    )
    is_duplicate = col("file_id") != col("original_file_id")
    return lookup_join(fingerprints_df, originals_df, ["fingerprint"]).withColumn(
        "resent", is_duplicate
    )
