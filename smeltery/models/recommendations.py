"""Recommend products bought by customers in the same cluster.

Customers are clustered by purchase history (the ``taste`` column), and products are ranked within
each cluster. This takes a few passes over the purchases, whereas scoring every customer-product
pair, or every pair of products a customer bought, would take quadratic work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from smeltery.operators.frames import alias_columns, pin
from smeltery.operators.joins import lookup_join
from smeltery.operators.ordering import with_sequential_key

# Weight of the global popularity prior, as an equivalent number of purchases within a cluster.
_SMOOTHING = 100.0

# Maximum number of ranks handled per row. Bounds array sizes regardless of how much a customer has bought.
PAGE_SIZE = 1024


def recommend(
    sales: DataFrame,
    products: DataFrame,
    length: int = 10,
    refinements: int = 1,
    page: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top ``length`` unpurchased ``products`` for each customer in the silver order lines."""
    order_lines = sales.select(
        *alias_columns(customer_id="sls_cust_id", product_number="sls_prd_key")
    ).dropna()
    purchase_counts = pin(
        order_lines.groupBy(order_lines.columns).agg(count("*").alias("times")),
        tight=True,
    )
    product_totals = purchase_counts.groupBy("product_number").agg(
        *alias_columns(all_buyers=count("*"), all_times=F.sum("times"))
    )
    # From here on, a product's ID is its overall sales rank, and each cluster is labelled with a product ID.
    sort_order = [desc("all_times"), asc("product_number")]
    catalogue = with_sequential_key(
        product_totals.join(products, "product_number", "left_semi"),
        sort_order,
        "product",
    )
    product_count, total_purchases = catalogue.agg(
        count("*"), F.sum("all_times")
    ).first()
    catalogue = catalogue.withColumn("share", col("all_times") / (total_purchases or 1))
    purchases = purchase_counts.join(catalogue, "product_number")
    purchases = pin(
        purchases.select("customer_id", "product", "times", "share", "all_buyers"),
        tight=True,
    )

    # A customer who bought n products excludes at most n candidates, so the top n + length ranks are enough.
    depth = least(col("products") + length, lit(product_count))
    tastes = _cluster_customers(purchases, catalogue, refinements).withColumn(
        "depth", depth
    )
    clustered_purchases = purchases.join(tastes, "customer_id", "left")
    clustered_purchases = pin(
        clustered_purchases.select("customer_id", "product", "taste", "depth"),
        tight=True,
    )
    rankings = _rank_products_by_cluster(clustered_purchases, tastes, catalogue, page)

    fits_one_page = col("depth") <= page
    recommendations = _recommend_from_first_page(
        rankings.filter(col("rank") <= page),
        clustered_purchases.filter(fits_one_page),
        length,
    )
    multi_page_customers = pin(tastes.filter(~fits_one_page))
    multi_page_rankings = lookup_join(
        rankings,
        multi_page_customers.select("taste").distinct(),
        ["taste"],
        "left_semi",
    )
    return recommendations.unionByName(
        _best_unbought(
            multi_page_customers,
            multi_page_rankings,
            clustered_purchases.filter(~fits_one_page),
            length,
            page,
        )
    )


def _cluster_customers(
    purchases: DataFrame, catalogue: DataFrame, refinements: int
) -> DataFrame:
    """Return each customer's cluster (``taste``) and number of distinct ``products`` purchased.

    The initial cluster is the customer's most informative product: one they buy often that is neither
    common nor rare overall. Each refinement assigns products to the clusters where they are most
    over-represented, then reassigns customers by a weighted vote over their purchases.
    """
    informativeness = -col("times") * log("share") * log1p("all_buyers")
    tastes = _assign_clusters_by_vote(
        purchases.select(
            "customer_id",
            *alias_columns(taste="product", vote=informativeness, products=lit(1)),
        )
    )
    vote_aggs = alias_columns(
        vote=F.sum(col("times") * col("weight")), products=count("*")
    )
    for _ in range(refinements):
        votes = purchases.join(
            _assign_product_clusters(
                _count_purchases_by_cluster(purchases, tastes), catalogue
            ),
            "product",
            "left",
        )
        tastes = _assign_clusters_by_vote(
            votes.groupBy("customer_id", "taste").agg(*vote_aggs)
        )
    return tastes


def _assign_clusters_by_vote(vote_totals: DataFrame) -> DataFrame:
    # Cast to single precision so that votes differing only by summation order are treated as ties.
    top_cluster = F.max(struct(col("vote").cast("float"), "taste"))["taste"]
    return pin(
        vote_totals.groupBy("customer_id").agg(
            *alias_columns(taste=top_cluster, products=F.sum("products"))
        )
    )


def _count_purchases_by_cluster(purchases: DataFrame, tastes: DataFrame) -> DataFrame:
    purchase_count = F.sum("times").alias("times")
    return pin(
        purchases.join(tastes, "customer_id", "left")
        .groupBy("taste", "product")
        .agg(purchase_count),
        tight=True,
    )


def _assign_product_clusters(
    purchase_counts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Assign each product to the cluster whose purchases most exceed the expected count, with log lift as its weight."""
    cluster_totals = purchase_counts.groupBy("taste").agg(F.sum("times").alias("size"))
    expected_count = col("size") * col("share")
    affinity = struct(
        col("times") - expected_count,
        "taste",
        log(col("times") / expected_count).alias("weight"),
    )
    candidates = lookup_join(
        lookup_join(purchase_counts, cluster_totals, ["taste"]),
        catalogue.select("product", "share"),
        ["product"],
    )
    assignments = candidates.groupBy("product").agg(F.max(affinity).alias("claim"))
    return pin(assignments.select("product", "claim.taste", "claim.weight"))


def _rank_products_by_cluster(
    placed: DataFrame, tastes: DataFrame, catalogue: DataFrame, page: int
) -> DataFrame:
    """Rank each cluster's products to the maximum depth its customers need, padding with overall best sellers."""
    max_depths = tastes.groupBy("taste").agg(F.max("depth").alias("depth"))
    best_sellers = (
        _explode_pages(max_depths, page)
        .repartition("taste", "page")
        .select("taste", explode(_page_ranks(page)), lit(0))
    )
    candidates = placed.select("taste", "product", lit(1).alias("buyers")).union(
        best_sellers
    )
    scores = (
        candidates.groupBy("taste", "product")
        .agg(F.sum("buyers").alias("buyers"))
        .join(catalogue, "product", "left")
        .select(
            "taste",
            "product",
            (col("buyers") + _SMOOTHING * col("share")).alias("score"),
        )
    )
    # Number all rows globally, then derive each rank from the offset to its cluster's first row.
    numbered = with_sequential_key(
        scores, [asc("taste"), desc("score"), asc("product")], "place"
    )
    cluster_offsets = pin(
        numbered.groupBy("taste")
        .agg(F.min("place").alias("start"))
        .join(max_depths, "taste")
    )
    ranked = (
        lookup_join(numbered, cluster_offsets, ["taste"])
        .withColumn("rank", col("place") - col("start") + 1)
        .filter(col("rank") <= col("depth"))
        .join(catalogue, "product", "left")
    )
    return pin(ranked.select("taste", "rank", "product", "product_number", "score"))


def _recommend_from_first_page(
    rankings: DataFrame, placed: DataFrame, length: int
) -> DataFrame:
    """Recommend as ``_best_unbought`` does, for customers whose purchases and recommendations fit in one page.

    Each customer is joined to their cluster's page as a single row, which avoids shuffling individual
    purchases or recommendations.
    """
    baskets = placed.groupBy("customer_id", "taste", "depth").agg(
        collect_list("product").alias("basket")
    )
    entries = sort_array(
        collect_list(struct("rank", "product", "product_number", "score"))
    )
    ranking_arrays = alias_columns(
        products=entries["product"],
        numbers=entries["product_number"],
        scores=entries["score"],
    )
    unpurchased = array_except(
        F.slice("products", 1, col("depth").cast("int")), "basket"
    )
    recommendations = lookup_join(
        baskets, rankings.groupBy("taste").agg(*ranking_arrays), ["taste"]
    )
    recommendations = recommendations.select(
        "*", posexplode(F.slice(unpurchased, 1, length)).alias("index", "product")
    )
    product_index = (array_position("products", col("product")) - 1).cast("int")
    output_columns = alias_columns(
        product_number=get("numbers", product_index), score=get("scores", product_index)
    )
    return recommendations.select(
        "customer_id", (col("index") + 1).alias("list_position"), *output_columns
    )


def _best_unbought(
    tastes: DataFrame, rankings: DataFrame, placed: DataFrame, length: int, page: int
) -> DataFrame:
    """Return each customer's top ``length`` unpurchased products from their cluster's ranking."""
    purchased_ranks = (
        placed.join(rankings, ["taste", "product"])
        .filter(col("rank") <= col("depth"))
        .groupBy("customer_id", floor((col("rank") - 1) / page).alias("page"))
        .agg(collect_list("rank").alias("taken"))
    )
    unpurchased_ranks = F.slice(
        array_except(_page_ranks(page), coalesce("taken", array())), 1, length
    )
    position_offset = F.sum(size("free")).over(
        Window.partitionBy("customer_id").orderBy("page")
    ) - size("free")
    recommendations = (
        _explode_pages(tastes, page)
        .join(purchased_ranks, ["customer_id", "page"], "left")
        .withColumn("free", unpurchased_ranks)
        .withColumn("listed_before", position_offset)
        .select("*", posexplode("free").alias("index", "rank"))
        .withColumn(
            "list_position", (col("listed_before") + col("index") + 1).cast("int")
        )
        .filter(col("list_position") <= length)
    )
    output_columns = ["customer_id", "list_position", "product_number", "score"]
    return recommendations.join(rankings, ["taste", "rank"], "left").select(
        *output_columns
    )


def _explode_pages(rows: DataFrame, page: int) -> DataFrame:
    """Explode each row into one row per page of size ``page``, covering ranks 1 to its ``depth``."""
    return rows.withColumn(
        "page", explode(sequence(lit(0), floor((col("depth") - 1) / page)))
    )


def _page_ranks(page: int) -> Column:
    return sequence(col("page") * page + 1, least((col("page") + 1) * page, "depth"))
