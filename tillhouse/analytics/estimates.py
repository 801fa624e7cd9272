"""Approximate reports that accept a documented error in order to shuffle bounded-size sketches instead of rows."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    size,
    sort_array,
)

from tillhouse.analytics.affinity import SupportThreshold, find_frequent_products
from tillhouse.operators.cooccurrence import approx_frequent_pairs
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.plans.fact import load_purchases
from tillhouse.plans.marts import SEGMENT_KEY
from tillhouse.plans.sales import load_clean_sales
from tillhouse.sources.lake import Lakehouse

REACH_SUMMARIES_TABLE = "gold.reach_summaries"

# HyperLogLog precision (log2 of the bucket count): standard errors of 1.2% and 0.8%, using at most 4 and 8 KB.
PRODUCT_SKETCH_BITS = 13
REACH_SKETCH_BITS = 14

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000

HEAVY_PAIR_SHARE = Fraction(2, 1000)
HEAVY_PAIR_ERROR = Fraction(1, 1000)

MIN_PRODUCTS_TO_COMPARE = 10
MIN_CUSTOMER_SIMILARITY = Fraction(1, 2)


def estimate_product_customers(fact: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct customer count for each product."""
    customers = hll_sketch_estimate(hll_sketch_agg("user_id", PRODUCT_SKETCH_BITS))
    return fact.groupBy("product_id").agg(
        count("*").alias("times_ordered"), customers.alias("approx_customers")
    )


def summarize_reach(fact: DataFrame) -> DataFrame:
    """Return the line count and a mergeable HyperLogLog sketch of `customers` per aisle and weekday."""
    return fact.groupBy("aisle_id", "order_dow").agg(
        count("*").alias("num_lines"),
        hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("customers"),
    )


def roll_up_reach(summaries: DataFrame) -> DataFrame:
    """Cube line counts and approximate customer counts by aisle and weekday, using only the summaries."""
    level = get(lit(["cell", "aisle", "weekday", "total"]), grouping_id().cast("int"))
    cube = summaries.cube("aisle_id", "order_dow").agg(
        level.alias("level"),
        F.sum("num_lines").alias("num_lines"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return cube.select(
        "level", "aisle_id", "order_dow", "num_lines", "approx_customers"
    )


def publish_reach(lake: Lakehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the reach summaries table and return its rollup at every level."""
    lake.write(REACH_SUMMARIES_TABLE, summarize_reach(fact))
    return roll_up_reach(lake.read(REACH_SUMMARIES_TABLE))


def estimate_ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 ticket size per segment and category, with a rank error of at most 0.05%."""
    ticket = col("total_revenue").cast("double")
    quantiles = percentile_approx(
        ticket, list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(TICKET_QUANTILES)
    )
    return (
        sales.groupBy(SEGMENT_KEY)
        .agg(count(ticket).alias("num_sales"), *quantile_cols)
        .where("num_sales > 0")
    )


def estimate_heavy_pairs(
    fact: DataFrame,
    share: Fraction = HEAVY_PAIR_SHARE,
    error: Fraction = HEAVY_PAIR_ERROR,
) -> DataFrame:
    """Return all pairs with support of at least `share` and none below `share - error`; those between may appear."""
    frequent = find_frequent_products(fact, SupportThreshold(1, share))
    pairs = approx_frequent_pairs(
        frequent.baskets, math.ceil((share - error) * frequent.order_count), error
    )
    return pairs.toDF("product_a", "product_b", "approx_orders")


def find_similar_customers(
    fact: DataFrame,
    threshold: Fraction = MIN_CUSTOMER_SIMILARITY,
    min_products: int = MIN_PRODUCTS_TO_COMPARE,
) -> DataFrame:
    """Find customer pairs whose product sets meet the Jaccard `threshold`. Set size is bounded by the catalogue."""
    sets = fact.groupBy(col("user_id").alias("id")).agg(
        sort_array(collect_set("product_id")).alias("items")
    )
    pairs = find_similar_sets(sets.where(size("items") >= min_products), threshold)
    return pairs.toDF("user_a", "user_b", "shared_products", "jaccard")


def approx_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for every product, not just the top 20."""
    return estimate_product_customers(load_purchases(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per aisle and weekday, and merge the stored sketches at every level."""
    return publish_reach(Lakehouse.temporary(spark), load_purchases(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket size per segment and category."""
    return estimate_ticket_quantiles(load_clean_sales(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent product pairs without keeping a count for every pair."""
    return estimate_heavy_pairs(load_purchases(spark, data_dir))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with similar purchases, such as one household counted as two customers."""
    return find_similar_customers(load_purchases(spark, data_dir))
