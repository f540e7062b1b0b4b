"""Exact frequent pair and itemset mining, even when one basket contains most of the items.

Both operators take distinct (``basket``, ``item``) rows. The input is read several times, so materialize it with ``pin``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from smeltery.operators.frames import alias_columns, pin, union_all
from smeltery.operators.joins import lookup_join

# Number of items paired within one row. Larger baskets are split into blocks of about this size.
ITEMS_PER_BLOCK = 128
_MAX_DEFERRED_ITEMS = 100


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_items: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return each pair (``item_a`` < ``item_b``) found in at least ``min_support`` baskets, with its ``support``.

    Large baskets have too many pairs to enumerate. Each item can skip its ``min_support - 1`` largest
    baskets, because every frequent pair still co-occurs in another one (the prefix filter of Chaudhuri
    et al., 2006). The candidate pairs are then looked up in the deferred baskets to complete their counts.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = pin(basket_sizes.filter(col("size") > block_items))
    if large_baskets.isEmpty():
        return _sum_support(_pairs_within_groups(basket_items, ["basket"])).filter(
            col("support") >= min_support
        )

    large_basket_items = pin(basket_items.join(large_baskets, "basket"))
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    deferred = pin(
        large_basket_items.withColumn("place", size_rank).filter(
            col("place") <= min(min_support - 1, _MAX_DEFERRED_ITEMS)
        )
    )
    prefix_items = large_basket_items.join(deferred, ["basket", "item"], "left_anti")
    small_basket_items = lookup_join(
        basket_items, large_baskets, ["basket"], "left_anti"
    )
    candidates = pin(
        _sum_support(
            _pairs_within_groups(small_basket_items, ["basket"]).union(
                _pairs_by_blocks(prefix_items, block_items)
            )
        )
    )

    def find_deferred_pairs(
        deferred_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        baskets = candidates.join(
            deferred.select("basket", col("item").alias(deferred_col)), deferred_col
        )
        matches = baskets.join(
            other_items.select("basket", col("item").alias(other_col)),
            ["basket", other_col],
            "left_semi",
        )
        return matches.select("item_a", "item_b", lit(1))

    pair_counts = candidates.union(
        find_deferred_pairs("item_a", "item_b", large_basket_items)
    ).union(find_deferred_pairs("item_b", "item_a", prefix_items))
    return _sum_support(pair_counts).filter(col("support") >= min_support)


def _sum_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("support").alias("support"))


def _pairs_within_groups(basket_items: DataFrame, group_cols: list[str]) -> DataFrame:
    """Generate all item pairs within each group. The groups must be small."""
    following_items = F.slice("items", col("place") + 2, size("items"))
    return (
        basket_items.groupBy(*group_cols)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item_a"))
        .select(
            "item_a", explode(following_items).alias("item_b"), lit(1).alias("support")
        )
    )


def _pairs_by_blocks(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Generate the item pairs of large baskets within and across blocks, distributing block pairs over tasks."""
    block_id = pmod(xxhash64("item"), ceil(col("size") / block_items))
    blocked = basket_items.withColumn("block", block_id)
    blocks = blocked.groupBy("basket", "size", "block").agg(
        collect_list("item").alias("items")
    )
    block_pairs = blocks.withColumn(
        "partner", explode(sequence(lit(0), ceil(col("size") / block_items) - 1))
    )
    lower = block_pairs.filter("block < partner").select(
        "basket", "block", "partner", col("items").alias("ours")
    )
    upper = block_pairs.filter("block > partner").select(
        "basket", *alias_columns(block="partner", partner="block", theirs="items")
    )
    return (
        lower.hint("merge")
        .join(upper, ["basket", "block", "partner"])
        .select(explode("ours").alias("our"), "theirs")
        .select("our", explode("theirs").alias("their"))
        .select(
            *alias_columns(
                item_a=least("our", "their"),
                item_b=greatest("our", "their"),
                support=lit(1),
            )
        )
        .union(_pairs_within_groups(blocked, ["basket", "block"]))
    )


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, block_items: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the sorted ``items`` and ``support`` of each itemset of size 2+ in at least ``min_support`` baskets.

    Itemsets grow by one item per pass, using only frequent pairs and always adding the more frequent item,
    so popular items have few extensions. An occurrence is extended if its basket also contains the next
    item. That check is a join on basket and item, so basket size doesn't matter.
    """
    pairs = pin(frequent_pairs(basket_items, min_support, block_items))
    paired_items = pairs.select(
        explode(array("item_a", "item_b")).alias("item")
    ).distinct()
    basket_items = pin(lookup_join(basket_items, paired_items, ["item"], "left_semi"))
    edges = pin(_orient_pairs_by_frequency(pairs, basket_items))

    results = [pairs.select(array("item_a", "item_b").alias("items"), "support")]
    occurrences = basket_items.select("basket", array("item").alias("items"))
    occurrences = _extend_itemsets(
        occurrences, edges.select(array("last").alias("items"), "item"), basket_items
    )
    itemsets = edges.select(array("last", "item").alias("items"))
    while not (extensions := pin(_candidate_extensions(itemsets, edges))).isEmpty():
        occurrences = pin(_extend_itemsets(occurrences, extensions, basket_items))
        support_counts = occurrences.groupBy("items").agg(count("*").alias("support"))
        itemsets = pin(support_counts.filter(col("support") >= min_support))
        results.append(itemsets)
    return union_all(results).withColumn("items", sort_array("items"))


def _orient_pairs_by_frequency(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Turn each pair into a directed edge from its less frequent item (``last``) to the other (``item``)."""
    ranks = basket_items.groupBy("item").agg(
        struct(count("*").alias("baskets"), "item").alias("rank")
    )
    for side in ("a", "b"):
        pairs = lookup_join(pairs, ranks.toDF(f"item_{side}", side), [f"item_{side}"])
    return pairs.select(
        *alias_columns(last=least("a", "b")["item"], item=greatest("a", "b")["item"])
    )


def _candidate_extensions(itemsets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each itemset's candidate next items. Replacing its last item with one must also give a frequent set."""
    extended = itemsets.select("items").join(
        edges, element_at("items", -1) == col("last")
    )
    sibling = array_append(array_remove("items", col("last")), col("item"))
    siblings = itemsets.select(col("items").alias("sibling"))
    return (
        extended.withColumn("sibling", sibling)
        .join(siblings, "sibling", "left_semi")
        .select("items", "item")
    )


def _extend_itemsets(
    occurrences: DataFrame, extensions: DataFrame, basket_items: DataFrame
) -> DataFrame:
    matches = occurrences.join(extensions, "items").join(
        basket_items, ["basket", "item"], "left_semi"
    )
    return matches.select("basket", array_append("items", col("item")).alias("items"))
