"""Count item co-occurrences without exploding each basket into one row per pair.

Baskets are rows of `(basket, items)`, where `items` is a sorted array of distinct 64-bit ids. They are scanned more
than once, so callers should pass a materialized DataFrame.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.functions.kernels import count_cooccurrences, count_cooccurrences_batched
from tillhouse.operators.joins import union_all
from tillhouse.operators.parallelism import TASK_COLUMN, repartition_groups_round_robin
from tillhouse.sources.scratch import materialize, materialize_with_count

PAIRS_PER_GROUP = 4_000_000

# Maximum number of oversized baskets handled by lookup. Any others go through regular pair counting.
MAX_LOOKUP_BASKETS = 16

_PAIR_SCHEMA = "item_a bigint, item_b bigint, count bigint"


def frequent_pairs(
    baskets: DataFrame, min_count: int, pairs_per_group: int = PAIRS_PER_GROUP
) -> DataFrame:
    """Return all pairs `item_a < item_b` that occur in at least `min_count` baskets, with their exact `count`.

    Fewer than `min_count` baskets can't make a pair frequent on their own, so the largest few oversized baskets are
    never expanded into pairs. Instead, candidate pairs from the remaining baskets are looked up in them.
    """
    pair_count = _pairs_in_basket()
    total_pairs, oversized_count = baskets.agg(
        coalesce(F.sum(pair_count), lit(0)), count_if(pair_count > pairs_per_group)
    ).first()
    num_lookups = min(oversized_count, min_count // 2, MAX_LOOKUP_BASKETS)
    if not num_lookups:
        return _count_by_shard(baskets, min_count, total_pairs, pairs_per_group)

    lookup_baskets = materialize(
        baskets.where(pair_count > pairs_per_group)
        .orderBy(pair_count.desc(), "basket")
        .limit(num_lookups)
    )
    (lookup_pairs,) = lookup_baskets.agg(F.sum(pair_count)).first()
    regular_baskets = baskets.join(lookup_baskets, "basket", "left_anti")
    counts = _count_by_shard(
        regular_baskets,
        min_count - num_lookups,
        total_pairs - lookup_pairs,
        pairs_per_group,
    )
    baskets_by_item = (
        lookup_baskets.select("basket", explode("items").alias("item"))
        .groupBy("item")
        .agg(collect_list("basket"))
    )
    baskets_by_item = materialize(baskets_by_item)
    lookup_support = coalesce(
        array_size(array_intersect("holders_a", "holders_b")), lit(0)
    )
    return (
        counts.join(baskets_by_item.toDF("item_a", "holders_a"), "item_a", "left")
        .join(baskets_by_item.toDF("item_b", "holders_b"), "item_b", "left")
        .select("item_a", "item_b", (col("count") + lookup_support).alias("count"))
        .where(col("count") >= min_count)
    )


def approx_frequent_pairs(
    baskets: DataFrame, min_count: int, max_error: Fraction
) -> DataFrame:
    """Return the pairs with an estimated `count` of at least `min_count`, without shuffling the baskets.

    Each batch is counted map-side, dropping pairs that occur in at most a fraction `max_error` of its baskets.
    Estimates therefore never overcount, and undercount by at most `max_error` times the number of baskets.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch["items"]
            yield from count_cooccurrences(
                items,
                items.value_lengths().to_numpy(),
                math.floor(max_error * len(batch)) + 1,
            )

    return _sum_and_filter_counts(
        baskets.select("items").mapInArrow(count_batches, _PAIR_SCHEMA), min_count
    )


def frequent_sets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each `itemset` of 2 to `max_size` items found in at least `min_count` baskets, with its exact `count`.

    Itemsets are mined level by level, as in Apriori (Agrawal and Srikant, 1994): an itemset is a candidate only if
    all of its subsets are frequent.
    """
    pairs = frequent_pairs(baskets, min_count).select(
        array("item_a", "item_b").alias("itemset"), "count"
    )
    levels = [materialize(pairs)]
    for size in range(3, max_size + 1):
        candidates, candidate_count = materialize_with_count(
            _generate_candidates(levels[-1].select("itemset"), size)
        )
        if not candidate_count:
            break
        counts = (
            _find_candidate_occurrences(baskets, candidates, size)
            .groupBy("itemset")
            .count()
        )
        levels.append(materialize(counts.where(col("count") >= min_count)))
    return union_all(levels)


def _pairs_in_basket() -> Column:
    size = F.size("items").cast("bigint")
    return size * (size - 1) / 2


def _count_by_shard(
    baskets: DataFrame, min_count: int, total_pairs: float, pairs_per_group: int
) -> DataFrame:
    """Count frequent pairs, splitting the baskets' `total_pairs` into groups of about `pairs_per_group`.

    Items are hashed into shards, as in parallel FP-growth (Li et al., 2008). A shard owns the pairs that start with
    one of its items and receives only the suffixes of the baskets containing such an item. A large basket is thus
    spread across all shards, and infrequent pairs are pruned in the task that counts them. A skewed shard, such as
    one with a hot item, is salted by basket and its partial counts are summed. Each group is streamed to Python one
    batch at a time, so worker memory scales with its distinct pairs rather than its baskets.
    """
    size = F.size("items").cast("bigint")
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    shard_count = max(parallelism, math.ceil(total_pairs / pairs_per_group))

    def get_shard(item: Column) -> Column:
        return pmod(xxhash64(item), lit(shard_count))

    def count_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        is_unsalted = first_batch["parts"][0].as_py() == 1
        yield from count_cooccurrences_batched(
            chain([first_batch], batches), min_count if is_unsalted else 1
        )

    salt_counts = (
        baskets.select(explode("items").alias("item"), (size / 2).alias("pairs"))
        .groupBy(get_shard(col("item")).alias("shard"))
        .agg(ceil(F.sum("pairs") / (2 * pairs_per_group)).alias("parts"))
    )
    sharded_items = sort_array(
        transform(
            "items", lambda item: struct(get_shard(item).alias("s"), item.alias("i"))
        )
    )
    suffix_start = array_position("shards", col("shard")).cast("int")
    suffixes = (
        baskets.select("basket", sharded_items.alias("entries"))
        .select(
            "basket", col("entries.s").alias("shards"), col("entries.i").alias("items")
        )
        .withColumn(
            "shard",
            explode(array_distinct(F.slice("shards", 1, greatest(size - 1, lit(0))))),
        )
        .join(materialize(salt_counts), "shard")
        .select(
            "shard",
            "parts",
            pmod(xxhash64("basket"), "parts").alias("part"),
            F.slice("items", suffix_start, size).alias("tail"),
            (size - F.size(array_remove("shards", col("shard")))).alias("anchors"),
        )
    )
    groups = repartition_groups_round_robin(
        suffixes, col("shard") + col("part"), shard_count
    ).groupBy(TASK_COLUMN, "shard", "part")
    return _sum_and_filter_counts(
        groups.applyInArrow(count_group, _PAIR_SCHEMA), min_count
    )


def _sum_and_filter_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    totals = partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("count").alias("count")
    )
    return totals.where(col("count") >= min_count)


def _generate_candidates(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of `size` items whose subsets of `size - 1` items are all in `frequent_itemsets`."""
    prefixes = frequent_itemsets.select(
        "itemset", F.slice("itemset", 2, size - 2).alias("overlap")
    )
    extensions = frequent_itemsets.select(
        F.slice("itemset", 1, size - 2).alias("overlap"),
        element_at("itemset", -1).alias("end"),
    )
    candidates = prefixes.join(extensions, "overlap").select(
        array_append("itemset", col("end")).alias("itemset")
    )
    frequent_subsets = frequent_itemsets.toDF("subset")
    for index in range(1, size - 1):
        subset = array_remove("itemset", get("itemset", index))
        candidates = candidates.join(
            frequent_subsets, subset == col("subset"), "left_semi"
        )
    return candidates


def _find_candidate_occurrences(
    baskets: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Return one row per occurrence of a candidate in a basket, extending only the prefixes of candidates."""
    matches = baskets.where(F.size("items") >= size).select(
        "items", explode("items").alias("item")
    )
    matches = matches.select("items", array("item").alias("itemset"))
    for prefix_length in range(1, size):
        extensions = candidates.groupBy(
            F.slice("itemset", 1, prefix_length).alias("prefix")
        ).agg(collect_set(get("itemset", prefix_length)).alias("next"))
        matches = (
            matches.join(extensions, col("itemset") == col("prefix"))
            .select(
                "items",
                "itemset",
                explode(array_intersect("next", "items")).alias("item"),
            )
            .select("items", array_append("itemset", col("item")).alias("itemset"))
        )
    return matches.select("itemset")
