"""Decontamination tests: linear algebra against a dense reference, and detection of injected benchmark items."""

import random

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_docs_from_texts,
    generate_text,
    words,
)
from tests.support import assert_same_rows, frame
from tillhouse.llm.decontamination import (
    DecontaminationSettings,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tillhouse.llm.latent import (
    FIRST_TERM,
    OTHER_WORD,
    STRIDE,
    Passages,
    randomised_svd,
)
from tillhouse.llm.ragged import RaggedArray

BENCHMARK_ITEMS = [words(15 + 3 * item_id, 500 + item_id) for item_id in range(20)]


def create_benchmark_df(spark, *extra_rows):
    return frame(
        spark,
        "item_id bigint, text string",
        [*enumerate(map(" ".join, BENCHMARK_ITEMS)), *extra_rows],
    )


def make_contaminated_text(passage: list[str], seed: int) -> str:
    return f"{generate_text(seed % 50, seed)} {' '.join(passage)} {generate_text(seed % 70, seed + 1)}"


def test_randomised_svd_of_passages_matches_dense_svd():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 5, 32, 33, 700, 0])
    num_terms = 60
    texts = RaggedArray.of_lengths(
        np.minimum(rng.zipf(1.3, lengths.sum()), num_terms - 1).astype(np.uint8),
        lengths,
    )
    passages = Passages(texts, 2)
    weights = np.append(0, rng.uniform(1, 3, num_terms - 1))
    windows = [
        texts[row][start : start + 2 * STRIDE]
        for row, start in zip(passages.owners, passages.starts)
    ]
    counts = np.array([np.bincount(window, minlength=num_terms) for window in windows])
    dense = counts * weights * (np.arange(num_terms) >= FIRST_TERM)
    dense /= np.sqrt(
        (dense**2).sum(axis=1) + counts[:, OTHER_WORD] * weights[OTHER_WORD] ** 2
    )[:, None]

    values, vectors = randomised_svd(
        lambda probes: passages.gram_times(weights, probes), num_terms, rank=6, passes=4
    )
    exact_svd = np.linalg.svd(dense)
    np.testing.assert_allclose(values, exact_svd.S[:6], rtol=0.01)
    assert abs(vectors[:, 0] @ exact_svd.Vh[0]) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    "settings",
    [
        DecontaminationSettings(),
        DecontaminationSettings(rank=32),
        DecontaminationSettings(block_bytes=2500, svd_passes=2),
    ],
)
def test_detects_copies_paraphrases_and_excerpts_without_false_positives(
    spark, settings
):
    rng = random.Random(0)
    texts = [generate_text(300, seed) for seed in range(2000, 2150)]
    expected = set()
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        passages = {
            "copy": [f"{word.upper()},\n" for word in item],
            "paraphrase": [
                f"other{position}" if position % 5 == 2 else word
                for position, word in enumerate(item)
            ],
            **({"excerpt": item[10:28]} if len(item) > 50 else {}),
        }
        for kind, passage in passages.items():
            expected.add((len(texts), item_id, kind))
            texts.append(make_contaminated_text(passage, rng.randrange(10_000, 10**6)))
        texts.append(make_contaminated_text(item[:5], rng.randrange(10_000, 10**6)))
    expected.add((len(texts), 3, "paraphrase"))
    matches = find_leaks(
        create_docs_from_texts(spark, [*texts, " ".join(reversed(BENCHMARK_ITEMS[3]))]),
        create_benchmark_df(spark),
        settings,
    ).collect()
    assert {(row.doc_id, row.item_id, row.kind) for row in matches} == expected
    assert all(
        row.lcs_share == 1 and 0 < row.cosine <= 1.001
        for row in matches
        if row.kind == "copy"
    )
    assert [
        row.lcs_share for row in matches if (row.item_id, row.kind) == (0, "paraphrase")
    ] == [12 / 15]


def test_weak_match_is_flagged_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(16)]
    benchmark_df = frame(
        spark,
        "item_id bigint, text string, answer string",
        [(0, " ".join(question), "Forty-two")],
    )
    weak_match = question[:11][::-1]
    texts = [
        make_contaminated_text(weak_match, 1),
        make_contaminated_text([*weak_match, "forty", "two"], 2),
        make_contaminated_text(["forty", "two"], 3),
    ]
    matches = find_leaks(
        create_docs_from_texts(
            spark, texts + [generate_text(400, seed) for seed in range(40)]
        ),
        benchmark_df,
    ).collect()
    assert [(row.doc_id, row.kind) for row in matches] == [(1, "answer")]


def test_flags_short_items_with_rare_words_but_not_common_phrases(spark):
    common_phrases = ["Yes", "all of them"]
    rare_phrases = ["Zyx quorb vlim?", "法国的首都是哪一座城市"]
    clean_texts = [
        f"Yes, {generate_text(400, seed)}, all of them." for seed in range(200)
    ]
    docs = create_docs_from_texts(
        spark,
        [*(make_contaminated_text([item], 30) for item in rare_phrases), *clean_texts],
    )
    benchmark_df = frame(
        spark,
        "item_id bigint, text string",
        list(enumerate([*rare_phrases, *common_phrases])),
    )
    assert sorted(
        find_leaks(docs, benchmark_df).select("doc_id", "item_id").collect()
    ) == [(0, 0), (1, 1)]
    common_items_df = benchmark_df.where("item_id >= 2")
    assert find_leaks(docs, common_items_df).isEmpty()
    assert find_leaks(
        docs, common_items_df, DecontaminationSettings(max_chance=1)
    ).count() == len(common_phrases) * len(clean_texts)


def test_short_paraphrase_detection_depends_on_word_and_answer_rarity(spark):
    # The questions and answers are synthetic.
    rows = [
        (0, "Which zyx quorb vlim fenwick drast?", ""),
        (1, "Who first said all this?", "Wob Jarnix of Quell"),
    ]
    benchmark_df = frame(spark, "item_id bigint, text string, answer string", rows)
    passages = [
        "Which zyx quorb other fenwick drast?",
        "Who once said all this? Wob Jarnix of Quell.",
        rows[1][2],
    ]
    clean_texts = [
        f"Who once said all this? {generate_text(200, seed)} first {generate_text(200, seed + 200)}"
        for seed in range(200)
    ]
    matches_df = find_leaks(
        create_docs_from_texts(
            spark,
            [
                *(make_contaminated_text([passage], 30) for passage in passages),
                *clean_texts,
            ],
        ),
        benchmark_df,
    )
    assert sorted(matches_df.select("doc_id", "item_id", "kind").collect()) == [
        (0, 0, "paraphrase"),
        (1, 1, "answer"),
    ]


def test_drops_only_contaminated_rows_from_edge_case_inputs(spark, odd_docs, no_docs):
    leaks = [
        (None, make_contaminated_text(BENCHMARK_ITEMS[1], 1)),
        (7, " ".join(BENCHMARK_ITEMS[2])),
        (9, f"{generate_text(50_000, 12)} What's nine?"),
    ]
    benchmark_df = create_benchmark_df(
        spark,
        (None, "what s NINE"),
        (30, None),
        (31, " ?! "),
        (0, " ".join(BENCHMARK_ITEMS[0])),
    )
    assert_same_rows(
        drop_leaks(
            documents(spark, [*EDGE_CASE_DOCUMENTS, *leaks, *leaks]), benchmark_df
        ),
        odd_docs,
    )
    assert sorted(
        flag_leaks(documents(spark, [(1, None), leaks[1]]), benchmark_df).collect()
    ) == [
        (1, False, [], 0.0),
        (7, True, [2], 1.0),
    ]
    assert flag_leaks(no_docs, benchmark_df).isEmpty()
    assert_same_rows(drop_leaks(odd_docs, benchmark_df.limit(0)), odd_docs)
