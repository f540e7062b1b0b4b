"""Document fingerprinting with spot signatures, using only built-in Spark functions.

See Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections" (2008). A
signature is a stopword (the anchor) plus the chain of content words that follows it. Anchors are frequent in prose
but rare in menus and lists, so the signature set captures a page's main content and ignores its boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.rows import join_pair_values
from smeltery.operators.components import connected_components
from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join

# Articles, forms of "to be" and the most common function words in English, German, French and Spanish.
ANCHORS = tuple(
    "a an the this that it is are was be of to and in "
    "der die das den ein eine ist und zu von "
    "le la les un une des du est et de que "
    "el los las una es y del en".split()
)

BLOCK_SIZE = 1024


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings. A chain takes every ``distance``-th content word after its anchor, up to ``chain`` words."""

    anchors: tuple[str, ...] = ANCHORS
    chain: int = 2
    distance: int = 1


def spot_signatures(
    text: Column | str, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the sorted, distinct signatures of the full text as longs, ignoring case and punctuation.

    If no content word follows an anchor, a chain is built from every word instead, so that such texts don't all match
    each other. A null text, or one without letters or digits, has no signatures.
    """

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        positions = (
            start + step * config.distance - 1 for step in range(1, config.chain + 1)
        )
        return xxhash64(anchor, *(get(content_words, pos) for pos in positions))

    def hash_anchor_chains(words: Column, content_words: Column) -> Column:
        anchor_positions = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda pos: get(words, pos).isin(*config.anchors),
        )

        # An anchor's position minus the number of preceding anchors is the index of the next content word.
        def build_signature(pos: Column, anchor_index: Column) -> Column:
            return when(
                pos - anchor_index < size(content_words),
                hash_chain(get(words, pos), content_words, pos - anchor_index),
            )

        return array_compact(transform(anchor_positions, build_signature))

    def extract_signatures(words: Column) -> Column:
        anchored = _let(
            F.filter(words, lambda word: ~word.isin(*config.anchors)),
            lambda content_words: hash_anchor_chains(words, content_words),
        )
        fallback = transform(words, lambda word, pos: hash_chain(word, words, pos + 1))
        return _let(
            anchored,
            lambda signatures: when(size(signatures) > 0, signatures).otherwise(
                fallback
            ),
        )

    tokens = split(lower(coalesce(text, lit(""))), r"[^a-z\p{L}\p{N}]+")
    return sort_array(
        array_distinct(_let(array_remove(tokens, ""), extract_signatures))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as space-separated hex values. Identical texts have identical fingerprints."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""
    total_length = size(left) + size(right)
    jaccard = _let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (total_length - overlap),
    )
    return when(total_length == 0, 1.0).otherwise(jaccard)


def is_similar(left: Column, right: Column, threshold: float) -> Column:
    """Check whether the Jaccard similarity reaches ``threshold``, skipping pairs ruled out by their lengths."""
    lengths = size(left), size(right)
    fails_length_filter = try_divide(least(*lengths), greatest(*lengths)) < threshold
    return when(fails_length_filter, False).otherwise(
        likeness(left, right) >= threshold
    )


def length_bucket(length: Column, threshold: float) -> Column:
    """Bucket set lengths so that sets meeting the similarity ``threshold`` fall in the same or adjacent buckets."""
    return floor(log(greatest(length, lit(1))) / math.log(1.001 / threshold))


def match_fingerprints(
    docs: DataFrame, threshold: float = 0.8, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures`` and ``class_id`` (the smallest id in its connected component) for each row.

    Every pair with a Jaccard similarity of at least ``threshold`` is in the same component. Documents with no
    signatures or a null id match nothing, and rows with the same id share their matches. Empty input gives no rows.

    Identical sets are deduplicated first, then bucketed by length and rarest signatures. Each set is compared with the
    smallest node in its buckets. Bucket members that are still in different components are then compared in blocks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    doc_signatures = pin(
        docs.select("doc_id", spot_signatures("text", config).alias("signatures"))
    )
    is_matchable = col("doc_id").isNotNull() & (size("signatures") > 0)
    doc_signatures = doc_signatures.withColumn(
        "digest", when(is_matchable, sha2(fingerprint("signatures"), 256))
    )
    by_digest = doc_signatures.filter(is_matchable).groupBy("digest")
    signature_sets = pin(
        by_digest.agg(
            *alias_columns(node=F.min("doc_id"), signatures=first("signatures"))
        )
    )

    postings = pin(_build_inverted_index(signature_sets, threshold))
    with_min_node = lookup_join(
        postings,
        postings.groupBy("bucket").agg(F.min("node").alias("other")),
        ["bucket"],
    )
    edges = _verify_pairs(
        with_min_node.groupBy("node").agg(F.min("other").alias("other")),
        signature_sets,
        threshold,
    )
    candidates = _generate_candidate_pairs(
        _with_component(postings, connected_components(edges)), threshold
    )
    components = _with_component(
        signature_sets,
        connected_components(
            edges.union(_verify_pairs(candidates, signature_sets, threshold))
        ),
    )

    clustered = lookup_join(
        doc_signatures, components.select("digest", "component"), ["digest"]
    )
    output_columns = alias_columns(
        n_signatures=size("signatures"), class_id=coalesce("component", "doc_id")
    )
    return clustered.select("doc_id", *output_columns)


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build postings of ``bucket``, ``node``, set ``length`` and ``left`` (signatures from this one on, rarest first).

    Prefix filtering skips the most frequent signatures: similar sets must share one early enough in both orderings.
    """
    set_columns = alias_columns(
        node="node", set_key=F.hash("digest"), length=size("signatures")
    )
    occurrences = signature_sets.select(
        *set_columns, explode("signatures").alias("signature")
    )
    shared = lookup_join(
        occurrences,
        occurrences.groupBy("signature").count().filter("count > 1"),
        ["signature"],
        "inner",
    )
    by_frequency_desc = sort_array(
        collect_list(struct("count", "signature")), asc=False
    ).alias("ranked")
    ranked = shared.groupBy("node", "set_key", "length").agg(by_frequency_desc)
    exploded = ranked.select(
        "node", "length", posexplode("ranked").alias("place", "use")
    )
    prefixes = exploded.withColumn("left", col("place") + 1).filter(
        col("left") / col("length") >= threshold
    )
    length_bucket_id = length_bucket(col("length"), threshold)
    postings = prefixes.withColumn(
        "class", explode(array(length_bucket_id, length_bucket_id + 1))
    )
    return postings.select(
        xxhash64("use.signature", "class").alias("bucket"), "node", "length", "left"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _generate_candidate_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair each node outside its bucket's largest component with possible matches in the bucket's other components."""
    postings = pin(postings)
    bucket_aggs = alias_columns(
        largest=max_by("component", "count"), blocks=ceil(F.sum("count") / BLOCK_SIZE)
    )
    component_sizes = postings.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        *bucket_aggs, count("*").alias("classes")
    )
    multi_component = postings.join(pin(buckets.filter("classes > 1")), "bucket")
    members = multi_component.withColumn(
        "block", pmod(xxhash64("node"), col("blocks"))
    ).alias("member")
    all_blocks = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    probes = (
        multi_component.filter("component != largest")
        .withColumn("block", all_blocks)
        .alias("stray")
    )

    max_overlap = least("stray.left", "member.left")
    can_reach_threshold = (
        max_overlap / (col("stray.length") + col("member.length") - max_overlap)
        >= threshold
    )
    is_canonical_order = expr(
        "member.component = member.largest OR member.component < stray.component"
    )
    pairs = probes.join(members, ["bucket", "block"]).filter(
        is_canonical_order & can_reach_threshold
    )
    return pairs.select(
        *alias_columns(node="stray.node", other="member.node")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pair_signatures = join_pair_values(
        pin(pairs), signature_sets.select("node", "signatures")
    )
    return pin(
        pair_signatures.filter(is_similar(col("own"), col("theirs"), threshold)).select(
            "node", "other"
        )
    )
