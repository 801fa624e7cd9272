"""Tests for the compression-based toxicity classifier on held-out texts. The insults are synthetic test data."""

import random
import string

import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    has_shuffle,
    create_docs_from_texts,
    words,
)
from tests.support import assert_same_rows, frame
from tillhouse.llm.toxicity import (
    CompressionDictionaries,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["numbskull", "Blockhead!", "dolt", "nincompoop", "kalorenzog"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def text(number: int) -> str:
    """Generate a text seeded by `number`, inserting insults when `number` is a multiple of five."""
    rng = random.Random(number)
    tokens = words(rng.randint(5, 400), number)
    for _ in range(2 + len(tokens) // 60 if number % 5 == 0 else 0):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def fit(spark, **fit_kwargs):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (None, 1),
        (501, None),
        (5, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        create_docs_from_texts(spark, map(text, range(800))),
        frame(spark, LABEL_SCHEMA, labels),
        **fit_kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def get_misclassified_ids(spark, model) -> list[int]:
    scored_df = score_toxicity(
        documents(spark, ((doc_id, text(doc_id)) for doc_id in range(500, 800))), model
    )
    assert not has_shuffle(scored_df)
    return [
        row.doc_id
        for row in scored_df.collect()
        if row.predicted != (row.doc_id % 5 == 0)
    ]


def test_classifies_unlabelled_texts(spark, model):
    assert len(get_misclassified_ids(spark, model)) <= 3
    assert (
        b" numbskull " in model.dictionaries.toxic
        and b" numbskull " not in model.dictionaries.ordinary
    )


def test_dictionaries_built_from_sample_remain_accurate(spark):
    assert len(get_misclassified_ids(spark, fit(spark, max_dictionary_texts=200))) <= 6


def test_scores_edge_case_documents_and_drops_only_toxic_rows(
    spark, model, odd_docs, no_docs
):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score < 0.7 for row in scored_rows
    )
    mixed_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, text(505)), (7, text(510)), (7, text(510))]
    )
    assert_same_rows(drop_toxic(mixed_df, model), odd_docs)
    assert drop_toxic(no_docs, model).isEmpty()


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = " ".join(words(20_000, 1))
    scores = collect_by_id(
        score_toxicity(
            create_docs_from_texts(
                spark, [clean_text, " ".join([clean_text, *INSULTS * 800])]
            ),
            model,
        )
    )
    assert (scores[0].predicted, scores[1].predicted) == (0, 1)


def test_detects_toxic_passage_within_long_clean_text(spark, model):
    passage = " ".join([*words(20, 2), *INSULTS[:2], *words(20, 3), *INSULTS[2:]])
    clean_words = words(200_000, 1)
    texts = [
        " ".join([*clean_words[:position], passage, *clean_words[position:]])
        for position in (0, 100_001, len(clean_words))
    ]
    assert [
        row.predicted
        for row in score_toxicity(
            create_docs_from_texts(spark, [passage, *texts]), model
        ).collect()
    ] == [1] * 4


def test_only_nearby_matches_are_counted_together(model):
    texts = ["", "numbskull", *(f"numbskull{' a' * gap} " * 5 for gap in (3, 299))]
    counts = model.dictionaries.savings(pa.array(texts))
    assert counts[:, [0, model.min_saving]].tolist() == [
        [0, 0],
        [1, 1],
        [5, 5],
        [64, 1],
    ]


def fit_model_from_texts(
    spark, toxic_texts: list[str], clean_texts: list[str], **fit_kwargs
):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    return fit_toxicity(
        create_docs_from_texts(spark, [*toxic_texts, *clean_texts]),
        frame(spark, LABEL_SCHEMA, labels),
        **fit_kwargs,
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(4500)]
    toxic_texts = [
        f"{first} {second} {filler}"
        for first, second in zip(insults[::2], insults[1::2])
        for filler in "abcde"
    ]
    clean_texts = [
        " ".join([*string.ascii_lowercase, *words(150, seed)]) for seed in range(2500)
    ]
    clean_texts += [" ".join(words(3, seed)) for seed in range(5000)]
    model = fit_model_from_texts(spark, toxic_texts, clean_texts)
    assert model.dictionaries.savings(pa.array(insults))[:, model.min_saving].all()
    scored_df = score_toxicity(
        create_docs_from_texts(spark, [*insults, *clean_texts[:50]]), model
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [1] * len(
        insults
    ) + [0] * 50


def test_learns_insults_in_cjk_text_without_spaces(spark):
    rng = random.Random(0)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(300)]

    def generate_cjk_text(insult: str) -> str:
        clauses = [
            "".join(rng.choices(cjk_chars, k=rng.randint(11, 30))) for _ in range(8)
        ]
        position = rng.randrange(len(clauses[3]))
        clauses[3] = clauses[3][:position] + insult + clauses[3][position:]
        return "。".join(clauses)

    toxic_texts = [generate_cjk_text("你这个大笨蛋") for _ in range(170)]
    clean_texts = [generate_cjk_text("") for _ in range(620)]
    model = fit_model_from_texts(spark, toxic_texts[20:], clean_texts[20:])
    scored_df = score_toxicity(
        create_docs_from_texts(spark, [*toxic_texts[:20], *clean_texts[:20]]), model
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [1] * 20 + [0] * 20


def test_matches_words_at_start_of_large_dictionary():
    rng = random.Random(0)
    insults = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(150_000)
    ]
    content = "".join(f" {insult} \n" for insult in insults).encode()
    assert (
        CompressionDictionaries(content, bytes(len(content)))
        .savings(pa.array(insults[:100]))[:, 5]
        .all()
    )


def test_model_fitted_without_labels_returns_neutral_scores(spark, odd_docs):
    model = fit_toxicity(odd_docs, frame(spark, LABEL_SCHEMA, []))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {0.5}
