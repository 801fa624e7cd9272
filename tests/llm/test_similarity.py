"""Tests for the Jaccard similarity join and embedding search, using brute force as the reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    ascii_words,
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    run_duckdb_query,
    words,
)
from tests.support import assert_same_rows, frame
from tillhouse.llm import links
from tillhouse.llm.cap_filters import design_filters
from tillhouse.llm.embeddings import embedding_groups
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_groups,
    compute_shingle_sets,
)
from tillhouse.llm.jobs_sql import COSINE_GROUPS, JACCARD_GROUPS
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.sparse import overlap_counts

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
FRAGMENTS = [*"aAbÄä \n\x00\xa0", " a ", "longer than", "x" * 8]


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    result = list(base_words)
    for _ in range(num_edits):
        position = rng.randrange(len(result))
        result[position : position + rng.randrange(3)] = words(
            rng.randrange(3), rng.randrange(10**9)
        )
    return result


def spy_on_tile_sizes(monkeypatch) -> list[int]:
    """Patch `links._tiles` and return a list that records the row count of each tile it produces."""
    tile_sizes, original_tiles = [], links._tiles

    def record_tile_sizes(*args):
        tile_sizes.extend(
            row[-1]
            for row in original_tiles(*args)
            .groupBy("group", "low_block", "high_block")
            .count()
            .collect()
        )
        return original_tiles(*args)

    monkeypatch.setattr(links, "_tiles", record_tile_sizes)
    return tile_sizes


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_hashed_shingles_preserve_overlap_counts(texts):
    shingle_sets = [
        {
            tuple(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, bool(tokens)))
        }
        for tokens in map(ascii_words, texts)
    ]
    hashed = compute_shingle_sets(pa.array(texts), 3)
    assert overlap_counts(hashed, hashed).tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 4000)) < np.linspace(0, 1, 4000) ** 4
        for num_rows in (90, 70)
    )
    blocks = [
        RaggedArray.of_lengths(np.nonzero(matrix)[1], matrix.sum(axis=1))
        for matrix in (left, right)
    ]
    assert (overlap_counts(*blocks) == left.astype(int) @ right.T).all()


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_jaccard_groups_match_brute_force(scattered, block_rows):
    rng = random.Random(3)
    texts = [None, "", "a b", "A  b", "a b c", "a a a a a a", "a a a a a"]
    for cluster_id in range(25):
        base_words = words(rng.choice([12, 40, 90, 200, 700]), cluster_id)
        texts += [
            " ".join(
                apply_random_edits(
                    base_words, rng.randrange(1 + len(base_words) // 30), rng
                )
            )
            for _ in range(cluster_id + 1)
        ]
    texts += [
        " ".join(words(400, 99)[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [
        f"{generate_text(80, 77)} {generate_text(suffix_length, 1000 + suffix_length)}"
        for suffix_length in range(1, 40)
    ]
    rng.shuffle(texts)
    docs = create_docs_from_texts(scattered, texts)
    expected = run_duckdb_query(
        "documents", docs.select("doc_id", "text"), JACCARD_GROUPS
    )
    assert_same_rows(
        jaccard_groups(docs, block_rows=block_rows).select(expected.column_names),
        expected,
    )


def test_jaccard_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(part)
        for part in (tokens[:10], tokens[:7], tokens[20:70], tokens[20:54])
    ]
    groups = collect_by_id(
        jaccard_groups(
            create_docs_from_texts(spark, texts), threshold=0.7, shingle_words=1
        )
    )
    assert [groups[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_large_groups_are_tiled_and_shared_boilerplate_adds_no_candidates(
    spark, monkeypatch
):
    similar_texts = [
        f"{generate_text(100, 1)} {' '.join(f'{j}-{i}' for j in range(11))}"
        for i in range(200)
    ]
    boilerplate_texts = [
        f"{generate_text(70, 2)} {generate_text(30, 1000 + i)}" for i in range(600)
    ]
    tile_sizes = spy_on_tile_sizes(monkeypatch)
    groups = jaccard_groups(
        create_docs_from_texts(
            spark, similar_texts + [generate_text(50, 3)] * 400 + boilerplate_texts
        ),
        block_rows=50,
    ).collect()
    assert Counter(row.n_links for row in groups) == {199: 200, 399: 400, 0: 600}
    assert max(tile_sizes) < 140 and sum(tile_sizes) == 200 * 4


def test_large_near_duplicate_group_is_compared_only_with_outliers(spark, monkeypatch):
    near_duplicates = [f"{generate_text(100, 1)} end{i}" for i in range(1000)]
    tile_sizes = spy_on_tile_sizes(monkeypatch)
    groups = jaccard_groups(
        create_docs_from_texts(
            spark, [*near_duplicates, near_duplicates[0], generate_text(115, 1)]
        ),
        block_rows=50,
    ).collect()
    assert {(row.n_links, row.component_id) for row in groups} == {(1001, 0)}
    # The outlier is replicated to each of the 20 near-duplicate blocks, plus its own tile.
    assert sum(tile_sizes) == 1000 + 20 + 1


def test_deduplicates_edge_case_documents_and_preserves_columns(odd_docs, no_docs):
    groups = jaccard_groups(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    assert all(
        row.component_id == row.doc_id and row.n_links == (row.doc_id == 6)
        for row in groups
    )
    assert_same_rows(drop_near_duplicates(odd_docs), odd_docs.distinct())
    assert drop_near_duplicates(no_docs).isEmpty()


def test_list_decoding_matches_exhaustive_filter_search():
    filters = design_filters(3000, 64, 0.95, 0.5)
    vectors = np.random.default_rng(1).standard_normal((40, 64))
    expected = set()
    for code in range(filters.codes):
        a, b, c = filters.block_scores(vectors, code)
        cosines = (
            a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
        ).reshape(len(vectors), -1)
        expected |= {
            (row, code * cosines.shape[1] + filter_index)
            for row, filter_index in np.argwhere(cosines >= filters.min_cosine)
        }
    assert expected and set(zip(*filters.passed(vectors))) == expected


@pytest.mark.parametrize(
    ("vectors", "dimensions"), [(100, 3), (50_000, 64), (10**10, 64), (10**7, 768)]
)
def test_filter_recall_at_threshold_holds_across_dataset_sizes(vectors, dimensions):
    axes = np.linalg.qr(
        np.random.default_rng(2).standard_normal((600, dimensions, 2))
    ).Q
    filters = design_filters(vectors, dimensions, 0.95, 0.995)
    left_matches, right_matches = (
        set(zip(*filters.passed(axes @ [cosine, (1 - cosine**2) ** 0.5])))
        for cosine in (1, 0.95)
    )
    assert len({row for row, _ in left_matches & right_matches}) >= 0.97 * 600


def test_embedding_groups_match_brute_force(scattered, monkeypatch):
    rng = np.random.default_rng(3)
    cluster_sizes = [150, 20, *[3] * 30, *[1] * 150]
    vectors = np.repeat(
        rng.standard_normal((len(cluster_sizes), 64)), cluster_sizes, axis=0
    )
    vectors += rng.uniform(0, 0.25, (len(vectors), 1)) * rng.standard_normal(
        vectors.shape
    )
    vectors = rng.permutation([*vectors, *[vectors[0]] * 100, *(3 * vectors[-5:])])
    embeddings = frame(
        scattered, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist()))
    ).repartition(3)
    tile_sizes = spy_on_tile_sizes(monkeypatch)
    groups = embedding_groups(embeddings, recall=0.99999, block_rows=32)
    assert_same_rows(groups, run_duckdb_query("embeddings", embeddings, COSINE_GROUPS))
    assert max(tile_sizes) < 100


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    vectors = 1 + 0.1 * np.random.default_rng(4).standard_normal((1500, 64))
    tile_sizes = spy_on_tile_sizes(monkeypatch)
    groups = embedding_groups(
        frame(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist()))), block_rows=32
    ).collect()
    assert {(row.n_links, row.component_id) for row in groups} == {(1499, 0)}
    assert sum(tile_sizes) < 1500


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e37]),
        (None, [1e-40, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    embeddings = frame(
        spark, EMBEDDING_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]
    ).selectExpr("*", "1 AS kept", "2 AS values")
    assert Counter(map(tuple, embedding_groups(embeddings).collect())) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in [*range(12), 22]},
        (20, 3, 20, True): 2,
        (21, 3, 20, False): 1,
        (None, 3, 20, False): 1,
    }
    assert embedding_groups(frame(spark, EMBEDDING_SCHEMA, [])).isEmpty()
