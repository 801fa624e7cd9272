"""Set similarity join using MinHash LSH (Broder, 1997), with exact verification of candidate pairs."""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from tillhouse.functions.kernels import minhash_buckets, compute_parity_bitmaps
from tillhouse.functions.numbers import meets_min_share
from tillhouse.operators.parallelism import (
    repartition_by_row_count,
    repartition_across_tasks,
)
from tillhouse.operators.reuse import with_pushdown_barrier
from tillhouse.sources.scratch import materialize, materialize_with_count

# Target number of sets collected into one row (a tile). A bucket with more than about TILE_SIZE**2 sets is hot.
TILE_SIZE = 64

# In prefix filtering, an item that occurs in at most this many sets has them all compared, regardless of bucket.
MAX_UNSPLIT_ITEM_FREQUENCY = 256

# Sets are shuffled as 256-bit parity bitmaps, which prune unrelated sets of up to MAX_ITEMS_FOR_PARITY items.
PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
MAX_ITEMS_FOR_PARITY = 160
WIDE_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]

# Pruning about this many pairs with the parity filter costs as much as shuffling a set to one more bucket.
FALSE_CANDIDATES_PER_BAND = 64

# Up to this many sets, extra bands are too cheap to be worth trading for more false candidates.
SMALL_INPUT_SET_COUNT = 100_000

# Assumed similarity of two unrelated sets. Affects only cost, never recall.
BACKGROUND_SIMILARITY = 0.05


def choose_lsh_parameters(
    set_count: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Hashes per band grow with `set_count`, so a set collides with about one unrelated set per band at any scale.
    The band count is then chosen so that a pair exactly at the threshold collides with probability `recall`.
    """
    hashes_per_band = max(
        3, math.ceil(math.log(max(set_count, 1), 1 / BACKGROUND_SIMILARITY))
    )
    band_miss_prob = 1 - threshold**hashes_per_band
    return (
        math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1
    ), hashes_per_band


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    recall: float = 0.99,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs `id_a < id_b` with Jaccard similarity of at least `threshold`, with exact `shared` and `jaccard`.

    `sets` has the columns `id` and `items`, a sorted, non-empty array of distinct 64-bit ids. Identical sets are
    deduplicated before the search and always matched; other similar pairs are found with probability at least `recall`.
    """
    sets = materialize(sets)
    distinct_sets, set_count = materialize_with_count(
        sets.groupBy("items").agg(F.min("id").alias("id"), count("*").alias("count"))
    )
    matches = _find_verified_pairs(
        distinct_sets.drop("count"), set_count, threshold, recall, tile_size
    )
    self_matches = (
        distinct_sets.where("count > 1")
        .select("id", "id", size("items"), lit(1.0))
        .toDF(*matches.columns)
    )

    members = sets.join(distinct_sets.withColumnRenamed("id", "set"), "items")
    member_tiles = materialize(_tiles(members, "set", col("id"), tile_size))
    tile_pairs = (
        matches.unionByName(self_matches)
        .join(member_tiles.toDF("set_a", "tile_a", "members_a"), "set_a")
        .join(member_tiles.toDF("set_b", "tile_b", "members_b"), "set_b")
    )
    return (
        _explode_tile_pairs(
            repartition_across_tasks(tile_pairs, "set_a", "tile_a", "set_b", "tile_b")
        )
        .where((col("set_a") != col("set_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("id_a"),
            greatest("a", "b").alias("id_b"),
            "shared",
            "jaccard",
        )
    )


def _find_verified_pairs(
    sets: DataFrame, set_count: int, threshold: Fraction, recall: float, tile_size: int
) -> DataFrame:
    """Filter `candidate_pairs` by exact Jaccard similarity. Items are joined once per pair, not per shared bucket."""
    members = sets.select("id", struct("id", "items"))
    candidates = candidate_pairs(sets, set_count, threshold, recall, tile_size)
    pairs = candidates.join(members.toDF("id_a", "a"), "id_a").join(
        members.toDF("id_b", "b"), "id_b"
    )
    intersection_size = size(array_intersect("a.items", "b.items"))
    union_size = size("a.items") + size("b.items") - intersection_size
    return (
        pairs.where(meets_min_share(intersection_size, union_size, threshold))
        .select(
            "a.id",
            "b.id",
            intersection_size.cast("bigint"),
            intersection_size / union_size,
        )
        .toDF("set_a", "set_b", "shared", "jaccard")
    )


def candidate_pairs(
    sets: DataFrame, set_count: int, threshold: Fraction, recall: float, tile_size: int
) -> DataFrame:
    """Return distinct candidates `(id_a, id_b)`: all similar pairs that share a bucket, plus a few false positives.

    Buckets hold only ids, sizes and parity bitmaps, which is enough to prune most unrelated pairs within the join
    task. Hot buckets skip the self-join and use exact prefix filtering instead. They are detected from a sample of
    the sets, which affects only cost. If more pairs than sets remain, as happens with large sets, a wider parity
    bitmap prunes them further.
    """
    oversized_count = (
        sets.where(size("items") > MAX_ITEMS_FOR_PARITY).count()
        if set_count > SMALL_INPUT_SET_COUNT
        else 0
    )
    effective_set_count = max(
        min(set_count, SMALL_INPUT_SET_COUNT),
        oversized_count,
        set_count // FALSE_CANDIDATES_PER_BAND,
    )
    num_bands, hashes_per_band = choose_lsh_parameters(
        effective_set_count, float(threshold), recall
    )

    @arrow_udf("array<bigint>")
    def buckets_udf(items: pa.Array) -> pa.Array:
        return minhash_buckets(items, num_bands, hashes_per_band)

    sketches = materialize(
        _build_sketches(sets, PARITY_COLUMNS, buckets_udf("items").alias("buckets"))
    )
    bucket_entries = sketches.select(
        "id", "size", *PARITY_COLUMNS, explode("buckets").alias("bucket")
    )
    sample_counts = (
        bucket_entries.where(pmod(F.hash("id"), lit(tile_size)) == 0)
        .groupBy("bucket")
        .count()
    )
    hot_buckets, hot_bucket_count = materialize_with_count(
        sample_counts.where(col("count") > tile_size).select("bucket")
    )

    pairs = bucket_pairs(
        repartition_by_row_count(
            bucket_entries.join(hot_buckets, "bucket", "left_anti"),
            set_count * num_bands,
            "bucket",
        ),
        threshold,
    )
    if hot_bucket_count:
        hot_bucket_sets = bucket_entries.join(
            hot_buckets, "bucket", "left_semi"
        ).groupBy("id", "size", *PARITY_COLUMNS)
        hot_bucket_sets = materialize(
            hot_bucket_sets.agg(collect_list("bucket").alias("buckets")).join(
                sets, "id"
            )
        )
        prefix_pairs = _explode_tile_pairs(
            _prefix_filter_tile_pairs(hot_bucket_sets, threshold, tile_size)
        )
        pairs = pairs.union(
            prefix_pairs.where(_may_match(threshold, PARITY_COLUMNS)).select(
                "a.id", "b.id"
            )
        ).distinct()
    pairs, pair_count = materialize_with_count(pairs)
    if pair_count <= set_count:
        return pairs
    wide_sketches = materialize(_build_sketches(sets, WIDE_PARITY_COLUMNS)).select(
        "id", struct("*")
    )
    sketch_pairs = pairs.join(wide_sketches.toDF("id_a", "a"), "id_a").join(
        wide_sketches.toDF("id_b", "b"), "id_b"
    )
    return materialize(
        sketch_pairs.where(_may_match(threshold, WIDE_PARITY_COLUMNS)).select(
            "id_a", "id_b"
        )
    )


def _build_sketches(
    sets: DataFrame, parity_columns: list[str], *extra_columns: Column
) -> DataFrame:
    """Return each set's `id`, `size` and parity bitmap, with one 64-bit word in each of `parity_columns`."""
    word_count = len(parity_columns)

    @arrow_udf("array<bigint>")
    def parity_udf(items: pa.Array) -> pa.Array:
        return compute_parity_bitmaps(items, word_count)

    sketches = sets.select(
        "id",
        size("items").alias("size"),
        parity_udf("items").alias("words"),
        *extra_columns,
    )
    word_columns = {
        name: col("words")[index] for index, name in enumerate(parity_columns)
    }
    return with_pushdown_barrier(sketches).withColumns(word_columns).drop("words")


def bucket_pairs(bucket_entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join `(id, size, bucket)` rows on bucket and return distinct `(id_a, id_b)` pairs that pass the size filter.

    If `bucket_entries` has the `PARITY_COLUMNS`, pairs must also pass the parity filter.
    """
    collisions = bucket_entries.alias("a").join(
        bucket_entries.alias("b").hint("merge"), "bucket"
    )
    candidates = collisions.where(
        _may_match(
            threshold,
            [name for name in PARITY_COLUMNS if name in bucket_entries.columns],
        )
    )
    return candidates.select("a.id", "b.id").toDF("id_a", "id_b").distinct()


def _may_match(threshold: Fraction, parity_columns: list[str]) -> Column:
    """Build a predicate that checks that `a` precedes `b` by (size, id) and that the pair could reach `threshold`.

    Shared items flip the same bits, so the Hamming distance between two parity bitmaps is a lower bound on the size
    of the sets' symmetric difference (Sandes et al., 2020). The filter has no false negatives.
    """
    size_a, size_b = col("a.size"), col("b.size")
    a_is_smaller = (size_a < size_b) | (
        (size_a == size_b) & (col("a.id") < col("b.id"))
    )
    hamming_distance = sum(
        bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}")))
        for name in parity_columns
    )
    may_overlap = meets_min_share(
        size_a + size_b - hamming_distance,
        size_a + size_b + hamming_distance,
        threshold,
    )
    return a_is_smaller & meets_min_share(size_a, size_b, threshold) & may_overlap


def _prefix_filter_tile_pairs(
    hot_bucket_sets: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return tile pairs that cover every similar pair sharing a bucket, with the smaller set in `members_a`.

    Uses prefix filtering (Xiao et al., 2008). With items sorted by ascending frequency, the overlap of two sets lies
    within the suffix starting at their rarest shared item. Each set is therefore indexed only by its prefix: the items
    whose suffix is long enough to meet the threshold. The frequent items that make a bucket hot generate no candidates.
    """
    entries = hot_bucket_sets.select("id", "size", explode("items").alias("item"))
    item_frequencies = entries.groupBy("item").agg(count("*").alias("holders"))
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("holders"), "item")
    )
    ranked = entries.join(materialize(item_frequencies), "item").withColumn(
        "from_here_on", suffix_length
    )
    prefix_entries = ranked.where(
        meets_min_share(col("from_here_on"), col("size"), threshold)
    )
    keyed_entries = _with_search_keys(
        materialize(prefix_entries.join(hot_bucket_sets.drop("size", "items"), "id"))
    )

    def build_prefix_index(min_share: Fraction, side: str) -> DataFrame:
        index_entries = keyed_entries.where(
            meets_min_share(col("from_here_on"), col("size"), min_share)
        )
        members = index_entries.join(index_entries.groupBy("key").count(), "key")
        tiles = _tiles(members, "key", struct("id", "size", *PARITY_COLUMNS), tile_size)
        return tiles.toDF("key", f"tile_{side}", f"members_{side}")

    tile_pairs = build_prefix_index(2 * threshold / (1 + threshold), "a").join(
        build_prefix_index(threshold, "b"), "key"
    )
    return repartition_across_tasks(tile_pairs, "key", "tile_a", "tile_b").select(
        "members_a", "members_b"
    )


def _with_search_keys(entries: DataFrame) -> DataFrame:
    """Add a join `key` that hashes either `item` alone or `item` with each of the set's `buckets`, one row per bucket.

    Even a rare item's frequency grows with the input, so its entries are split by bucket when that yields fewer pairs.
    """
    bucket_entries = entries.withColumn("bucket", explode("buckets"))
    pair_count = F.pow("count", 2)
    split_pair_counts = (
        bucket_entries.groupBy("item", "bucket")
        .count()
        .groupBy("item")
        .agg(F.sum(pair_count).alias("pairs_apart"))
    )
    frequent_items = (
        entries.groupBy("item")
        .count()
        .where(col("count") > MAX_UNSPLIT_ITEM_FREQUENCY)
        .join(split_pair_counts, "item")
    )
    split_items = materialize(
        frequent_items.where(col("pairs_apart") < pair_count).select("item")
    )
    combined = bucket_entries.join(split_items, "item", "left_semi").unionByName(
        entries.join(split_items, "item", "left_anti"), True
    )
    return combined.withColumn("key", xxhash64("item", "bucket"))


def _tiles(df: DataFrame, group_key: str, member: Column, tile_size: int) -> DataFrame:
    """Split each group by hash of `id` into arrays of about `tile_size` members. `count` must hold the group size."""
    tile = pmod(xxhash64("id"), ceil(col("count") / tile_size))
    return df.groupBy(group_key, tile.alias("tile")).agg(
        collect_list(member).alias("members")
    )


def _explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    return tile_pairs.withColumn("a", explode("members_a")).withColumn(
        "b", explode("members_b")
    )
