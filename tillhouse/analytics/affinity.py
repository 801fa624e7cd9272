"""Market basket analysis: pair affinity, frequent itemsets, association rules, product families and centrality."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
)

from tillhouse.analytics.baskets import get_cart_transitions
from tillhouse.functions.numbers import meets_min_share
from tillhouse.operators.cooccurrence import frequent_pairs, frequent_sets
from tillhouse.operators.graphs import symmetrize_edges, connected_components, page_rank
from tillhouse.plans.fact import load_order_lines, load_purchases
from tillhouse.sources.scratch import materialize, materialize_with_count


class SupportThreshold(NamedTuple):
    """Minimum support as an order count and a fraction of all orders. Both must be met."""

    orders: int
    share: Fraction = Fraction(0)


MIN_PAIR_SUPPORT = SupportThreshold(5, Fraction(1, 10_000))
MIN_ITEMSET_SUPPORT = SupportThreshold(5, Fraction(1, 200))
MIN_EDGE_SUPPORT = SupportThreshold(3)
MAX_ITEMSET_SIZE = 4
MIN_CONFIDENCE = Fraction(1, 2)
MIN_EDGE_OVERLAP = Fraction(1, 20)


class FrequentProducts(NamedTuple):
    """Order data pruned to products that meet minimum support, since an itemset is never more frequent than its items."""

    order_count: int
    min_count: int
    products: DataFrame
    baskets: DataFrame


def find_frequent_products(
    fact: DataFrame, support: SupportThreshold
) -> FrequentProducts:
    """Materialize the frequent `products` as `(item, count)` and the `baskets` containing at least two of them."""
    baskets, order_count = materialize_with_count(
        fact.groupBy(col("order_id").alias("basket")).agg(
            collect_list("product_id").alias("items")
        )
    )
    min_count = max(support.orders, math.ceil(support.share * order_count))
    lines = baskets.select("basket", explode("items").alias("item"))
    products = materialize(
        lines.groupBy("item").count().where(col("count") >= min_count)
    )
    items_by_basket = lines.join(products, "item", "left_semi").groupBy("basket")
    pruned_baskets = items_by_basket.agg(
        sort_array(collect_list("item")).alias("items")
    ).where(size("items") > 1)
    return FrequentProducts(
        order_count, min_count, products, materialize(pruned_baskets)
    )


def _get_pairs_with_counts(frequent: FrequentProducts) -> DataFrame:
    pairs = frequent_pairs(frequent.baskets, frequent.min_count).toDF(
        "product_a", "product_b", "orders_both"
    )
    return (
        pairs.join(frequent.products.toDF("product_a", "orders_a"), "product_a")
        .join(frequent.products.toDF("product_b", "orders_b"), "product_b")
        .select(*pairs.columns, "orders_a", "orders_b")
    )


def pair_affinity(
    fact: DataFrame, support: SupportThreshold = MIN_PAIR_SUPPORT
) -> DataFrame:
    """Return product pairs that meet minimum support, with their order counts and `lift`."""
    frequent = find_frequent_products(fact, support)
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("orders_both") * float(frequent.order_count) / lift_denominator
    return _get_pairs_with_counts(frequent).withColumn("lift", lift)


def _mine_frequent_itemsets(frequent: FrequentProducts, max_size: int) -> DataFrame:
    singletons = frequent.products.select(array("item").alias("itemset"), "count")
    return singletons.unionByName(
        frequent_sets(frequent.baskets, frequent.min_count, max_size)
    )


def _ids_to_string(column_name: str) -> Column:
    return array_join(col(column_name).cast("array<string>"), ",").alias(column_name)


def mine_itemsets(
    fact: DataFrame,
    support: SupportThreshold = MIN_ITEMSET_SUPPORT,
    max_size: int = MAX_ITEMSET_SIZE,
) -> DataFrame:
    """Return all itemsets of up to `max_size` products that meet minimum support."""
    frequent = find_frequent_products(fact, support)
    return _mine_frequent_itemsets(frequent, max_size).select(
        _ids_to_string("itemset"),
        size("itemset").alias("num_items"),
        col("count").alias("num_orders"),
        (col("count") / frequent.order_count).alias("support"),
    )


def derive_rules(
    fact: DataFrame,
    support: SupportThreshold = MIN_ITEMSET_SUPPORT,
    max_size: int = MAX_ITEMSET_SIZE,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Return association rules (`antecedent` itemset -> `consequent` product) that meet minimum support and confidence."""
    frequent = find_frequent_products(fact, support)
    itemsets = _mine_frequent_itemsets(frequent, max_size)
    confidence = col("count") / col("antecedent_count")
    return (
        itemsets.withColumn("consequent", explode("itemset"))
        .withColumn("antecedent", array_remove("itemset", col("consequent")))
        .join(itemsets.toDF("antecedent", "antecedent_count"), "antecedent")
        .where(meets_min_share(col("count"), col("antecedent_count"), min_confidence))
        .join(frequent.products.toDF("consequent", "consequent_count"), "consequent")
        .select(
            _ids_to_string("antecedent"),
            "consequent",
            col("count").alias("num_orders"),
            confidence.alias("confidence"),
            (confidence * frequent.order_count / col("consequent_count")).alias("lift"),
        )
    )


def group_families(
    fact: DataFrame,
    support: SupportThreshold = MIN_EDGE_SUPPORT,
    min_jaccard: Fraction = MIN_EDGE_OVERLAP,
) -> DataFrame:
    """Group products into connected components, linking frequent pairs with Jaccard similarity >= `min_jaccard`."""
    union_count = col("orders_a") + col("orders_b") - col("orders_both")
    pairs = _get_pairs_with_counts(find_frequent_products(fact, support))
    similar_pairs = pairs.where(
        meets_min_share(col("orders_both"), union_count, min_jaccard)
    )
    edges = materialize(similar_pairs.select("product_a", "product_b").toDF("a", "b"))
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("num_links"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    families = members.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    return members.join(families, "component").select(
        col("node").alias("product_id"), "family_id", "family_size", "num_links"
    )


def rank_by_centrality(fact: DataFrame) -> DataFrame:
    """Compute each product's PageRank on the weighted graph of add-to-cart transitions."""
    transitions = materialize(
        get_cart_transitions(fact, "product_id")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = transitions.where(col("target").isNotNull())
    scores = page_rank(
        transitions.select(col("source").alias("node")).distinct(), edges
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranked = scores.join(in_weights, "node", "left").fillna(0, ["in_weight"])
    return ranked.select(col("node").alias("product_id"), "in_weight", "score")


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-purchased product pairs and compute their lift."""
    return pair_affinity(load_purchases(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of one to four products."""
    return mine_itemsets(load_purchases(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules for cross-selling from frequent itemsets."""
    return derive_rules(load_purchases(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families for bundles and shelf placement."""
    return group_families(load_purchases(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in add-to-cart sequences."""
    return rank_by_centrality(load_order_lines(spark, data_dir))
