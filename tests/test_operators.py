"""Test the generic operators against brute-force Python implementations on skewed data."""

import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import ceil, col, collect_list, desc, lit, sort_array

from tests.awkward import LONG_MAX, LONG_MIN
from tests.support import frame, collect_sorted_rows
from tillhouse.errors import DuplicateKeyError, SchemaError
from tillhouse.functions.kernels import count_cooccurrences_batched
from tillhouse.operators.columns import (
    move_audit_columns_last,
    conform_to_schema,
    lower_case_columns,
)
from tillhouse.operators.cooccurrence import (
    frequent_pairs,
    frequent_sets,
    approx_frequent_pairs,
)
from tillhouse.operators.counting import RowCounter
from tillhouse.operators.dedup import require_unique
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.ordered import (
    SLICE_COLUMN,
    running_totals,
    exact_order_statistics,
)
from tillhouse.operators.similarity import (
    _with_search_keys,
    choose_lsh_parameters,
    candidate_pairs,
    find_similar_sets,
)


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    """Return skewed baskets with a hot item (0), plus an oversized, a single-item and an empty basket."""
    rng = random.Random(3)
    typical_baskets = [
        {0, *rng.sample(range(1, 12), 3), *rng.sample(range(300), 2)}
        for _ in range(400)
    ]
    return [
        sorted(items)
        for items in [
            *typical_baskets,
            range(-5, 300),
            *[{LONG_MIN, -1, LONG_MAX}] * 6,
            {7},
            (),
        ]
    ]


def create_baskets_df(spark, baskets):
    return frame(spark, "basket bigint, items array<bigint>", list(enumerate(baskets)))


def count_subsets(baskets, size):
    return Counter(subset for items in baskets for subset in combinations(items, size))


def test_running_totals_split_hot_key_across_slices(scattered):
    rng = random.Random(4)
    group_sizes = {None: 40, "a": 1, "hot": 600, "z": 30}
    amounts = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, -step, amount)
        for key in group_sizes
        for step, amount in enumerate(amounts[key])
    ]
    shuffled_df = frame(
        scattered, "key string, step int, amount int", rng.sample(rows, len(rows))
    )

    result = running_totals(
        shuffled_df, {"total": col("amount")}, [desc("step")], ["key"]
    ).collect()

    expected = {
        (key, -step): total
        for key in group_sizes
        for step, total in enumerate(accumulate(amounts[key]))
    }
    assert {(row.key, row.step): row.total for row in result} == expected
    assert (
        max(Counter(row[SLICE_COLUMN] for row in result).values())
        < group_sizes["hot"] / 3
    )


def test_exact_order_statistics_handle_ties(scattered):
    groups = {None: [3], "even": [4, 1, 3, 2], "ties": [5] * 200 + list(range(100))}
    rows = [(key, value) for key, values in groups.items() for value in values]
    ranks = {
        "low": lambda size: lit(1),
        "middle": lambda size: ceil(size / 2),
        "high": lambda size: size,
    }
    result_df = exact_order_statistics(
        frame(scattered, "key string, value int", rows), ["key"], "value", ranks
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, 3, 3),
        ("even", 1, 2, 4),
        ("ties", 0, 5, 99),
    ]


@pytest.mark.parametrize(
    "pairs_per_group", [300, 10**9], ids=["split shards", "whole shards"]
)
def test_frequent_pairs_are_exact(spark, baskets, pairs_per_group):
    expected = sorted(
        (*pair, count)
        for pair, count in count_subsets(baskets, 2).items()
        if count >= 3
    )
    assert (
        collect_sorted_rows(
            frequent_pairs(create_baskets_df(spark, baskets), 3, pairs_per_group)
        )
        == expected
    )


def test_pair_counts_accumulate_across_arrow_batches(spark, baskets):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    expected = sorted(
        (*pair, count)
        for pair, count in count_subsets(baskets, 2).items()
        if count >= 3
    )
    assert (
        collect_sorted_rows(frequent_pairs(create_baskets_df(session, baskets), 3))
        == expected
    )


def test_pair_counting_memory_does_not_grow_with_basket_count():
    batch = pa.record_batch(
        {"tail": [list(range(11))] * 10_000, "anchors": [1] * 10_000}
    )
    peak_bytes = []
    for batch_count in (10, 100):
        tracemalloc.start()
        counts = pa.Table.from_batches(
            count_cooccurrences_batched([batch] * batch_count, 1)
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert collect_sorted_rows(counts) == [
            (0, item, 10_000 * batch_count) for item in range(1, 11)
        ]
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_frequent_pairs_are_exact_for_basket_with_fifty_million_pairs(spark):
    skewed_baskets = [list(range(10_000)), [5, 9_999], [17, 18, 20_000]]
    assert collect_sorted_rows(
        frequent_pairs(create_baskets_df(spark, skewed_baskets), 2)
    ) == [(5, 9_999, 2), (17, 18, 2)]


def test_frequent_pairs_are_exact_for_basket_too_large_to_enumerate(spark):
    skewed_baskets = [
        list(range(500_000)),
        [5, 499_999],
        [17, 18, -1],
        [17, 18],
        [-2, -1],
        [-2, -1],
        [-2, -1],
    ]
    baskets_df = create_baskets_df(spark, list(map(sorted, skewed_baskets)))
    assert collect_sorted_rows(frequent_pairs(baskets_df, 3)) == [
        (-2, -1, 3),
        (17, 18, 3),
    ]


def test_frequent_pairs_include_pairs_found_only_in_oversized_baskets(spark, baskets):
    all_baskets = baskets + [
        list(range(start, start + 60)) for start in (1000, 1010, 1020, 1030, 1030)
    ]
    expected = sorted(
        (*pair, count)
        for pair, count in count_subsets(all_baskets, 2).items()
        if count >= 4
    )
    assert (
        collect_sorted_rows(
            frequent_pairs(
                create_baskets_df(spark, all_baskets), 4, pairs_per_group=1500
            )
        )
        == expected
    )


def test_frequent_sets_are_exact(scattered, baskets):
    counts = sum(
        (count_subsets(baskets[:400] + baskets[401:], size) for size in (2, 3, 4)),
        Counter(),
    )
    counts.update(subset for subset in list(counts) if set(subset) <= set(baskets[400]))
    expected = sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 5
    )
    assert any(len(subset) == 4 for subset, _ in expected)
    assert (
        collect_sorted_rows(frequent_sets(create_baskets_df(scattered, baskets), 5, 4))
        == expected
    )


def test_approx_frequent_pairs_stay_within_error_bound(spark, baskets):
    error = Fraction(1, 25)
    estimates = {
        (a, b): count
        for a, b, count in collect_sorted_rows(
            approx_frequent_pairs(create_baskets_df(spark, baskets), 1, error)
        )
    }
    exact_counts = count_subsets(baskets, 2)
    assert all(
        0 <= count - estimates.get(pair, 0) <= error * len(baskets)
        for pair, count in exact_counts.items()
    )
    assert (
        set(estimates) <= set(exact_counts) and len(estimates) < len(exact_counts) / 100
    )


@pytest.mark.parametrize("edges_per_batch", [2, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, edges_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    subgraphs = [
        list(pairwise(range(300))),
        [(1000, leaf) for leaf in range(1001, 1200)],
        [(LONG_MAX, LONG_MIN)] * 2,
    ]
    edges_df = frame(
        session,
        "a bigint, b bigint",
        [edge for subgraph in subgraphs for edge in subgraph],
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    expected = [
        sorted({node for edge in subgraph for node in edge}) for subgraph in subgraphs
    ]
    assert sorted(nodes for _, nodes in components_df.collect()) == sorted(expected)


@pytest.mark.parametrize("edge_count", [0, 60])
def test_page_rank_matches_closed_form_solution(spark, edge_count):
    rng, num_nodes = random.Random(5), 30
    weights = Counter(
        (rng.randrange(20), rng.choice([0, rng.randrange(28)]))
        for _ in range(edge_count)
    )
    # A cycle with no outgoing edges is the worst case for convergence.
    weights.update([(26, 27), (27, 26), (0, 26)] if edge_count else [])
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = frame(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            page_rank(spark.range(num_nodes).toDF("node"), edges_df, tolerance=1e-8)
        )
    ]
    assert np.abs(scores - expected).sum() < 1e-8


def test_page_rank_with_broadcast_disabled(scattered):
    edges_df = frame(
        scattered, "source bigint, target bigint, weight bigint", [(0, 1, 1)]
    )
    scores_df = page_rank(
        scattered.range(2).toDF("node"), edges_df, tolerance=1e-3, max_broadcast=0
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        [1 / 2.85, 1.85 / 2.85], abs=5e-4
    )


def test_similar_sets_with_many_duplicates(scattered):
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(2000), 20)} for _ in range(120)]
    sets += [
        set(sorted(items)[:15]) | set(rng.sample(range(2000), rng.randrange(12)))
        for items in sets[:60]
    ]
    sets += (
        [sets[0]] * 90 + [sets[1] | {-extra} for extra in range(1, 30)] + [{LONG_MIN}]
    )
    overlaps = {
        (a, b): (len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    }
    expected = {
        (*pair, *overlap) for pair, overlap in overlaps.items() if overlap[1] >= 0.5
    }

    sets_df = frame(
        scattered, "id bigint, items array<bigint>", list(enumerate(map(sorted, sets)))
    )
    actual = collect_sorted_rows(
        find_similar_sets(sets_df, Fraction(1, 2), tile_size=8)
    )

    assert len(actual) == len(set(actual)) and set(actual) <= expected
    borderline = {
        pair for pair in expected if pair[3] < 0.7 and pair[0] > 1 and pair[1] < 180
    }
    assert len(borderline) > 30 and len(borderline & set(actual)) >= 0.95 * len(
        borderline
    )
    assert {pair for pair in expected if pair[3] > 0.9} <= set(actual)


def test_similar_sets_when_all_sets_share_hot_items(spark):
    hot_items = list(range(-10, 0))
    sets = [[*hot_items, *range(start, start + 6)] for start in range(0, 30_000, 6)]
    # Both sets match exactly at the Jaccard threshold: the first with a smaller set, the second with a larger one.
    sets += [
        [*hot_items, *range(6), *range(10**6, 10**6 + 16)],
        [*hot_items[2:], 6, 10**7, 10**7 + 1],
    ]
    sets_df = frame(spark, "id bigint, items array<bigint>", list(enumerate(sets)))
    assert collect_sorted_rows(find_similar_sets(sets_df, Fraction(1, 2))) == [
        (0, 5000, 16, 0.5),
        (1, 5001, 9, 0.5),
    ]


def test_search_in_oversized_buckets_has_full_recall(spark):
    rng = random.Random(9)
    sets = [set(rng.sample(range(14), rng.randint(3, 10))) for _ in range(150)]
    expected = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 5 * len(x & y) >= 3 * len(x | y)
    ]
    sets_df = frame(
        spark, "id bigint, items array<bigint>", list(enumerate(map(sorted, sets)))
    )
    assert (
        collect_sorted_rows(
            find_similar_sets(sets_df, Fraction(3, 5), tile_size=1).select(
                "id_a", "id_b"
            )
        )
        == expected
    )


@pytest.mark.parametrize("tile_size", [4, 64], ids=["crowded buckets", "roomy buckets"])
def test_candidates_sharing_mostly_hot_items_are_pruned(spark, tile_size):
    rng = random.Random(11)
    sets = [{-1, -2, -3, *rng.sample(range(300), 12)} for _ in range(3000)]
    sets += [items | {1000, 1001} for items in sets[:20]]
    sets_df = frame(
        spark, "id bigint, items array<bigint>", list(enumerate(map(sorted, sets)))
    )
    candidates = collect_sorted_rows(
        candidate_pairs(sets_df, len(sets), Fraction(1, 2), 0.99, tile_size)
    )
    assert {(set_id, 3000 + set_id) for set_id in range(20)} <= set(candidates) and len(
        candidates
    ) < 100


def test_large_candidates_with_low_overlap_are_pruned(spark):
    rng = random.Random(12)
    sets = [sorted(rng.sample(range(1500), 300)) for _ in range(200)]
    sets_df = frame(
        spark, "id bigint, items array<bigint>", list(enumerate([*sets, sets[0][:250]]))
    )
    assert collect_sorted_rows(
        candidate_pairs(sets_df, 201, Fraction(1, 2), 0.99, 64)
    ) == [(200, 0)]


def test_search_keys_split_by_bucket_only_when_it_reduces_pair_count(spark):
    dissimilar_df = spark.range(1000).selectExpr(
        "id", "1L AS item", "array(id % 10) AS buckets"
    )
    near_duplicates_df = spark.range(1000).selectExpr(
        "id", "2L AS item", "array(0L, 1L, 2L) AS buckets"
    )
    group_counts_df = (
        _with_search_keys(dissimilar_df.union(near_duplicates_df))
        .groupBy("item", "key")
        .count()
    )
    assert collect_sorted_rows(group_counts_df.drop("key")) == [(1, 100)] * 10 + [
        (2, 1000)
    ]


def test_lsh_parameters_preserve_recall_as_band_size_grows():
    lsh_params = [
        choose_lsh_parameters(count, 0.5, 0.99) for count in (0, 10**4, 10**9)
    ]
    assert [hashes for _, hashes in lsh_params] == [3, 4, 7]
    assert all(1 - (1 - 0.5**hashes) ** bands >= 0.99 for bands, hashes in lsh_params)


def test_require_unique_reports_duplicate_keys_and_ignores_nulls(spark):
    require_unique(
        {"aisle_id": frame(spark, "aisle_id bigint", [(1,), (None,), (None,)])}
    )
    with pytest.raises(DuplicateKeyError, match="aisle_id 2 is listed 3 times"):
        require_unique(
            {"aisle_id": frame(spark, "aisle_id bigint", [(1,), (2,), (2,), (2,)])}
        )


def test_row_counter_counts_rows_in_pruned_plan_branch(spark):
    counter = RowCounter(spark.range(7))
    assert counter.frame.join(spark.range(0), "id").collect() == []
    assert counter.rows() == 7


def test_conform_to_schema_reorders_casts_and_rejects_missing_columns(spark):
    df = frame(spark, "extra int, B string, a int", [(0, "x", 1), (0, "2", None)])
    assert collect_sorted_rows(
        conform_to_schema(lower_case_columns(df), {"a": "bigint", "b": "int"}, "t")
    ) == [(None, 2), (1, None)]
    with pytest.raises(SchemaError, match="t lacks the columns c"):
        conform_to_schema(df, {"a": "int", "c": "int"}, "t")
    with pytest.raises(SchemaError, match="differ only in case: a"):
        lower_case_columns(df.toDF("x", "A", "a"))


def test_move_audit_columns_last_preserves_relative_order(spark):
    assert move_audit_columns_last(
        frame(spark, "_z int, b int, _a int, a int", [])
    ).columns == ["b", "a", "_z", "_a"]
