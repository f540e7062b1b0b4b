"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join

ROW = "row"

BROADCAST_BYTES = 32 << 20
PAIRS_PER_PIECE = 1024


def nest_rows(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """Nest each document in the ``ROW`` struct, so that ``columns`` can be added without name collisions."""
    return docs.select(struct("*").alias(ROW), *alias_columns(**columns))


def unnest_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Expand the ``ROW`` struct. The given columns replace fields of the same name and are otherwise appended."""
    fields = {name: col(ROW)[name] for name in rows.schema[ROW].dataType.names}
    retained_fields = {
        name: value
        for name, value in fields.items()
        if name in columns or name.lower() not in columns
    }
    return rows.select(*alias_columns(**(retained_fields | columns)))


def broadcast_if_small(df: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Hint a broadcast join up to ``BROADCAST_BYTES``, else a sort-merge join. Counts ``df``, so materialize it first."""
    return (
        broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df.hint("merge")
    )


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join materialized pairs of ``node`` and ``other`` to their values, returned as ``own`` and ``theirs``.

    ``values`` has two columns, a node and its value. Pairs are tiny compared with the joined values, so adaptive query
    execution wouldn't detect the skew from a node that appears in millions of them. Such hot keys are salted, and
    their values are replicated once per salt.
    """
    pairs = pairs.filter("node != other")
    num_salts = coalesce("pieces", lit(1))
    endpoints = pairs.select(explode(array("node", "other")).alias("node"))
    salt_counts = endpoints.groupBy("node").agg(
        ceil(count("*") / PAIRS_PER_PIECE).alias("pieces")
    )
    hot_keys = broadcast_if_small(pin(salt_counts.filter("pieces > 1")))
    for join_key in ("node", "other"):
        pairs = lookup_join(pairs, hot_keys.toDF(join_key, "pieces"), [join_key])
        pairs = pairs.withColumn(
            f"{join_key}_piece", pmod(xxhash64("node", "other"), num_salts)
        ).drop("pieces")

    all_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
    salted_values = lookup_join(
        values.toDF("node", "value"), hot_keys, ["node"]
    ).select("node", all_salts, "value")
    for join_key, value_column in (("other", "theirs"), ("node", "own")):
        pairs = pairs.join(
            salted_values.toDF(join_key, f"{join_key}_piece", value_column).hint(
                "merge"
            ),
            [join_key, f"{join_key}_piece"],
        )
    return pairs.select("node", "other", "own", "theirs")


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest ``doc_id`` hash. A prefilter shuffles only about twice that many."""
    uniform_hash = xxhash64("doc_id", lit("sample")) / 2.0**64 + 0.5
    return (
        rows.filter(uniform_hash <= 2 * max_rows / max(rows.count(), 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal from a single SQL expression, avoiding one JVM call per element."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
