"""Tests for the subword language model, checked against brute-force segmentation and plain word counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    collect_by_id,
    create_docs_from_texts,
    generate_text,
)
from tests.support import frame
from tillhouse.llm.lattice import compute_expected_counts, compute_log_marginals
from tillhouse.llm.likelihood import (
    common_word_counts,
    fit_language_model,
    score_documents,
)
from tillhouse.llm.vocabulary import PieceTrie

TRAINING_TEXTS = [
    *(generate_text(80, seed) for seed in range(100, 200)),
    None,
    "",
    "ONE one",
]


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    return fit_language_model(create_docs_from_texts(spark, TRAINING_TEXTS), vocabulary)


def enumerate_segmentations(word: str, vocabulary) -> list[tuple[int, ...]]:
    piece_ids = {
        vocabulary.surfaces[piece_id]: piece_id
        for piece_id in [*vocabulary.byte_ids, *vocabulary.pieces.values()]
    }

    def segment(data: bytes) -> list[tuple[int, ...]]:
        prefix_ends = [
            end for end in range(1, len(data) + 1) if data[:end] in piece_ids
        ]
        return [
            (piece_ids[data[:end]], *rest)
            for end in prefix_ends
            for rest in segment(data[end:])
        ] or [()]

    return segment(f" {word}".encode())


def test_lattice_sums_over_all_segmentations(vocabulary):
    words = ["a", "the", "there", "intern", "interns", "véü", "🦜x", "nationally"]
    counts = np.arange(1, len(words) + 1)
    weights = vocabulary.log_probabilities()
    marginals = []
    expected_counts = np.zeros(len(weights))
    for word, count in zip(words, counts):
        path_probs = {
            path: math.exp(weights[list(path)].sum())
            for path in enumerate_segmentations(word, vocabulary)
        }
        marginals.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            np.add.at(expected_counts, list(path), count * probability / marginals[-1])
    trie = PieceTrie(vocabulary)
    np.testing.assert_allclose(
        compute_log_marginals(pa.array(words), trie, weights), np.log(marginals)
    )
    np.testing.assert_allclose(
        compute_expected_counts(pa.array(words), counts, trie, weights), expected_counts
    )


def test_very_long_words_match_dense_lattice_results(vocabulary, monkeypatch):
    words = pa.array(
        [
            "x" * 20_000,
            "the",
            generate_text(3000, 1).replace(" ", ""),
            "🦜é" * 1000,
            "a" * 4095,
            "a" * 4096,
        ]
    )
    counts = np.arange(1, len(words) + 1)
    trie = PieceTrie(vocabulary)
    weights = vocabulary.log_probabilities()
    log_marginals = compute_log_marginals(words, trie, weights)
    expected_counts = compute_expected_counts(words, counts, trie, weights)
    monkeypatch.setattr("tillhouse.llm.lattice._LONG_WORD", math.inf)
    np.testing.assert_allclose(
        log_marginals, compute_log_marginals(words, trie, weights)
    )
    np.testing.assert_allclose(
        expected_counts,
        compute_expected_counts(words, counts, trie, weights),
        rtol=1e-6,
    )


def test_likelihood_is_product_of_word_and_end_token_probabilities(
    spark, model, vocabulary
):
    assert np.exp(model.weights).sum() + math.exp(model.end_weight) == pytest.approx(1)
    segmentations = [
        enumerate_segmentations(word, vocabulary) for word in ("kalo", "the")
    ]
    word_probs = [
        sum(math.exp(model.weights[list(path)].sum()) for path in word_paths)
        for word_paths in segmentations
    ]
    (row,) = score_documents(
        create_docs_from_texts(spark, ["KALO\tthe the"]), model
    ).collect()
    assert row.score == pytest.approx(
        math.log10(word_probs[0] * word_probs[1] ** 2 * math.exp(model.end_weight))
    )
    assert row.perplexity == pytest.approx(10 ** (-row.score / 4))


@pytest.mark.parametrize("max_common_words", [0, 40, 100_000])
def test_edge_case_base_scores_match_word_counts_for_any_common_word_limit(
    odd_docs, model, max_common_words
):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*ascii_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*ascii_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(score, 4),
        )

    scored_rows = score_documents(odd_docs, model, max_common_words).collect()
    actual = [(*row[:4], round(row.base_score, 4)) for row in scored_rows]
    assert Counter(actual) == Counter(
        build_expected_row(*row) for row in EDGE_CASE_DOCUMENTS
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_common_words_include_frequent_long_word_but_skip_oversized_word(spark):
    url = "https://example.org/" + "terms/" * 10
    counts = [
        ("the", 9000),
        (url, 3000),
        ("x" * 10**6, 10_000),
        *((f"rare{i}", 2) for i in range(50)),
    ]
    common_words = common_word_counts(
        frame(spark, "word string, count bigint", counts), limit=10
    )
    assert sorted(common_words["word"].to_pylist()) == [url, "the"]


def test_fitting_improves_likelihood_of_unseen_text_and_ranks_it_above_noise(
    spark, model, vocabulary
):
    docs = create_docs_from_texts(
        spark, [generate_text(200, 1), generate_text(200, 1)[::-1]]
    )
    unfitted_model = fit_language_model(
        create_docs_from_texts(spark, TRAINING_TEXTS), vocabulary, iterations=0
    )
    before, after = (
        collect_by_id(score_documents(docs, language_model))
        for language_model in (unfitted_model, model)
    )
    assert after[0].score > before[0].score
    assert after[0].perplexity * 10 < after[1].perplexity


def test_empty_training_set_leaves_all_tokens_unknown(spark, no_docs, vocabulary):
    model = fit_language_model(no_docs, vocabulary)
    (row,) = score_documents(create_docs_from_texts(spark, ["a b"]), model).collect()
    assert row[1:5] == (3, 0, 0, 0.0) and row.score < 0
    assert score_documents(no_docs, model).isEmpty()
