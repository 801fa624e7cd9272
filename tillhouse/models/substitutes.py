"""Find substitute products from basket co-occurrence.

A product's companions are the products it co-occurs with significantly more often than expected by chance. Only a
customer's first purchase of each product is counted, so repeat purchases don't inflate the counts. Two products in
the same aisle are substitutes if they share companions but are not companions of each other: they appear in similar
baskets, but shoppers buy one or the other. A product with a null aisle is a candidate in every aisle where it shares
a companion.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    ln,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.kernels import find_top_k_neighbours
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.graphs import symmetrize_edges
from tillhouse.operators.parallelism import repartition_across_tasks
from tillhouse.plans.fact import load_purchases
from tillhouse.sources.scratch import materialize

MIN_COMPANION_BASKETS = 3
MIN_COMPANION_LIFT = 2

# Minimum likelihood-ratio statistic for a pair. About one in three million pairs reaches it by chance.
MIN_COMPANION_EVIDENCE = 25

SUBSTITUTES_PER_PRODUCT = 5
PRODUCTS_PER_BLOCK = 1024


def find_substitutes(
    fact_df: DataFrame,
    count: int = SUBSTITUTES_PER_PRODUCT,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return the top `count` substitutes for each product, ranked by `similarity`.

    The score is the cosine similarity of the two companion vectors, weighted by the log of the likelihood-ratio
    statistic, multiplied by n / (n + 1) for n `shared_companions`. Each aisle's similarity matrix is computed in
    tiles, and each tile emits only its top matches.
    """
    first_purchases = materialize(
        fact_df.groupBy("user_id", "product_id", "aisle_id").agg(
            F.min("order_id").alias("order_id")
        )
    )
    # Wrap the aisle in a struct so that a null aisle still matches as a join key.
    product_aisles = first_purchases.select(
        col("product_id").alias("node"), struct("aisle_id").alias("shelf")
    ).distinct()
    companions = materialize(
        symmetrize_edges(_find_companion_pairs(first_purchases)).join(
            product_aisles, "node"
        )
    )

    def score_tile(tile: pa.Table) -> pa.Table:
        return find_top_k_neighbours(
            tile.filter(tile["asks"]), tile.filter(tile["offers"]), count
        )

    tile_keys = ["shelf", "asking_block", "offering_block"]
    output_schema = "product_id bigint, substitute_id bigint, shared_companions bigint, similarity double"
    scored = (
        repartition_across_tasks(_tiles(companions, block_size), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(score_tile, output_schema)
    )
    deduplicated = scored.groupBy(scored.columns[:3]).agg(
        F.max("similarity").alias("similarity")
    )
    top_matches = top_n_per_group(
        deduplicated, ["product_id"], [desc("similarity"), "substitute_id"], count
    )
    return top_matches.select(
        "product_id", "place", "substitute_id", "shared_companions", "similarity"
    )


def _find_companion_pairs(order_lines: DataFrame) -> DataFrame:
    """Return significantly co-occurring pairs `(a, b)`, with the log of the likelihood-ratio statistic as `weight`.

    Expected counts are based on each product's total co-occurrences (`partners`), so that large baskets don't make
    all of their products companions.
    """
    items = sort_array(collect_list("product_id")).alias("items")
    baskets = materialize(
        order_lines.groupBy(col("order_id").alias("basket")).agg(items)
    )
    basket_items = baskets.select(
        (size("items") - 1).alias("partners"), explode("items").alias("item")
    )
    marginal_counts = materialize(
        basket_items.groupBy("item").agg(
            F.sum("partners").cast("double").alias("partners")
        )
    )
    lift = (
        col("count")
        * marginal_counts.agg(F.sum("partners")).first()[0]
        / (col("of_a") * col("of_b"))
    )
    lr_statistic = 2 * col("count") * (ln(lift) - 1 + 1 / lift)
    return (
        frequent_pairs(baskets, MIN_COMPANION_BASKETS)
        .join(marginal_counts.toDF("item_a", "of_a"), "item_a")
        .join(marginal_counts.toDF("item_b", "of_b"), "item_b")
        .where((lift >= MIN_COMPANION_LIFT) & (lr_statistic >= MIN_COMPANION_EVIDENCE))
        .select(
            col("item_a").alias("a"),
            col("item_b").alias("b"),
            ln(lr_statistic).alias("weight"),
        )
    )


def _tiles(companions: DataFrame, block_size: int) -> DataFrame:
    """Replicate each product's companion vector to every tile where it is a query (`asks`) or candidate (`offers`)."""
    missing_aisle = companions.where("shelf.aisle_id IS NULL").select(
        "node", "neighbour"
    )
    inferred_aisles = missing_aisle.join(
        companions.select("neighbour", "shelf").distinct(), "neighbour"
    )
    product_aisles = materialize(
        companions.select("node", "shelf")
        .union(inferred_aisles.select("node", "shelf"))
        .distinct()
    )
    block_counts = product_aisles.groupBy("shelf").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    vectors = companions.groupBy("node").agg(
        collect_list(struct("neighbour", "weight")).alias("company")
    )
    own_block = pmod(xxhash64("node"), "blocks")
    other_block = col("other")
    is_query = col("asks")
    return (
        product_aisles.join(block_counts, "shelf")
        .join(vectors, "node")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("asks", explode(lit([True, False])))
        .select(
            "shelf",
            when(is_query, own_block).otherwise(other_block).alias("asking_block"),
            when(is_query, other_block).otherwise(own_block).alias("offering_block"),
            "asks",
            (~is_query).alias("offers"),
            col("node").alias("id"),
            col("company.neighbour").alias("items"),
            col("company.weight").alias("weights"),
        )
    )


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List up to five substitutes for each product, to offer when it is out of stock."""
    return find_substitutes(load_purchases(spark, data_dir))
