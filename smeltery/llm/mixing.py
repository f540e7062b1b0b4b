"""Mix data sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Documents are range-partitioned and sorted by source and key, and a
cumulative word count across partitions locates each source's budget cutoff. A budget larger than the source is filled
with full epochs first. Only keys and counts are shuffled, and sources are never collected to the driver, so there is
no limit on their number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.rows import ROW, broadcast_if_small, nest_rows, unnest_rows
from smeltery.llm.words import WORD_PATTERN
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import (
    ascending,
    with_window_columns,
    range_partition_and_sort,
    with_sequential_key,
)


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``share`` is the total word budget as a fraction of the corpus, split across sources by weight. ``most_epochs`` is
    the maximum number of epochs sampled from any source.
    """

    share: float = 1.0
    most_epochs: float = 4.0
    seed: int = 0

    def key(self) -> Column:
        return xxhash64(lit(self.seed), "doc_id", "text")


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources sorted by name, nulls last."""
    sources = with_sequential_key(
        docs.select("source").distinct(), ascending("source"), "turn"
    )
    assigned_weight = lit([float(weight) for weight in weights])[
        ((col("turn") - 1) % len(weights)).cast("int")
    ]
    return sources.select("source", assigned_weight.alias("weight"))


def allocate_words(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``. Sizes are word
    counts. ``taken`` includes repeats and sums to the rounded ``target`` for each source.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source, and sources without a weight
    are allocated no words. Rows with the same ID, text and source are collapsed into one, whose ``taken`` is the total
    over all ``copies``. Empty input produces an empty result.
    """
    total_words = col("size") * col("copies")
    partial_epoch_words = least(
        greatest(col("rest") - col("before"), lit(0)), total_words
    )
    taken = (col("epochs") * total_words + partial_epoch_words).alias("taken")
    return _build_sampling_plan(docs, weights, config).select(
        "doc_id", "size", "source_size", "target", taken, "source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample documents according to ``allocate_words``, returning one row per sampled occurrence.

    At most one row per source is truncated to fit the budget. Documents with no words are dropped.
    """
    remaining_words = col("rest") - col("before")
    cutoff_docs = _build_sampling_plan(docs, weights, config).filter(
        (remaining_words >= 0) & (remaining_words < col("size") * col("copies"))
    )
    cutoffs = pin(
        cutoff_docs.select(
            "epochs",
            "size",
            *alias_columns(
                source_key=xxhash64("source"), cut=col("key"), words=remaining_words
            ),
        )
    )
    keyed = nest_rows(
        docs.filter(col("text").rlike(WORD_PATTERN)),
        source_key=xxhash64("source"),
        key=config.key(),
    )
    keyed = keyed.join(broadcast_if_small(cutoffs, row_bytes=64), "source_key")

    repeat_count = col("epochs") + (col("key") < col("cut")).cast("int")
    full_docs = keyed.select(
        ROW, explode(array_repeat(lit(0), repeat_count.cast("int")))
    )

    at_cutoff = (
        keyed.filter("key = cut AND words > 0")
        .groupBy("source_key", "size", "words")
        .agg(first(ROW).alias(ROW))
    )
    remainder = at_cutoff.select(
        ROW, explode(sequence("words", lit(1), -col("size"))).alias("words")
    )
    return unnest_rows(full_docs).unionByName(
        unnest_rows(remainder, text=_first_words(col(ROW)["text"], col("words")))
    )


def _first_words(text: Column, count: Column) -> Column:
    words = regexp_extract_all(text, lit(rf"\G\s*{WORD_PATTERN}(?:\s+\z)?"), 0)
    return array_join(F.slice(words, 1, least(count, length(text)).cast("int")), "")


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per distinct document with its word offset and its source's budget.

    ``before`` is the number of preceding words in the source. The budget is ``epochs`` full epochs plus ``rest`` words.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    distinct_docs = docs.select(
        "source", "doc_id", *alias_columns(key=config.key(), size=word_count)
    )
    distinct_docs = distinct_docs.groupBy(distinct_docs.columns).agg(
        F.count("*").alias("copies")
    )
    sorted_docs = range_partition_and_sort(
        distinct_docs, ascending("source", "key", "doc_id")
    )

    total_words = col("size") * col("copies")
    source_sizes = sorted_docs.groupBy("source").agg(
        F.sum(total_words).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    budgets = _allocate_source_budgets(
        pin(
            lookup_join(
                source_sizes, source_weights.filter("weight > 0"), ["source"]
            ).fillna({"weight": 0.0})
        ),
        config,
    )
    running_totals = with_window_columns(
        sorted_docs, ["source"], running={"through": total_words}
    )
    return lookup_join(running_totals, budgets, ["source"]).withColumn(
        "before", col("through") - total_words
    )


def _allocate_source_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word budgets by water-filling, redistributing the shortfall of capped sources to the rest by weight."""
    max_words = col("source_size") * float(config.most_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(config.share) - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    targets = sources.withColumn(
        "target", least(max_words, col("weight") * words_per_weight)
    )
    budget_sql = "cast(round(target) AS long)"
    size_sql = "greatest(source_size, 1)"
    return targets.selectExpr(
        "* EXCEPT (weight)",
        f"{budget_sql} div {size_sql} AS epochs",
        f"{budget_sql} % {size_sql} AS rest",
    )
