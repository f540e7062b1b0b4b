"""Small test corpora. All text is synthetic, including any PII, secret keys and toxic language."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "group",
        "counts",
        "kept",
        "node",
        "other",
        "component",
        "digest",
        "signatures",
        "spans",
    ),
    *(
        "range",
        "shard",
        "slot",
        "before",
        "task",
        "ids",
        "weight",
        "target",
        "findings",
        "scores",
        "Masked",
        "a.b",
    ),
)

_STOPWORDS = "the of and to a in is it that was".split()
_SYLLABLES = "ba ko mi ru sel tan vo wen zi lor pha gu".split()
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: int, length: int = 80) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return rng.choice(_STOPWORDS) if rng.random() < 0.3 else rare_word

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [88, 5, 5, 2])[0]
        for _ in range(length)
    ).strip()


def perturb_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = Random(seed), split_words(text)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, "", "en", ""),
    (-3, " \t\r\n\x0b\x0c ", None, "web"),
    (
        -4,
        "Été İ ΣΑΣ J̌ é \x00 \x1c \U0001f6b2 x <|endoftext|> It's <|ENDOFTEXT|>.",
        "fr",
        None,
    ),
    (-5, prose(-5, 30_000), "en", "web"),
    (-6, "w" * 20_000, "en", "web"),
    (None, prose(-7), "en", "web"),
    *[(2**40, prose(-8), "en", "books")] * 2,
]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples, with extra columns to test name collisions."""
    records = [dict(zip(_SCHEMA.names, (*row, "en", "web")[:4])) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(
        partitions
    )
    extra_cols = (lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select("*", F.length("text").cast("long").alias("n_chars"), *extra_cols)


def brute_force_clusters(
    sets: Mapping[int, frozenset], is_similar: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each id to its cluster's minimum id by comparing all pairs. ``is_similar`` takes intersection and union sizes."""
    labels = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations((doc_id for doc_id in sets if sets[doc_id]), 2):
        if labels[left] != labels[right] and is_similar(
            len(sets[left] & sets[right]), len(sets[left] | sets[right])
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels
