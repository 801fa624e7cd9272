"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    has_shuffle,
    create_docs_from_texts,
    generate_text,
)
from tests.support import frame
from tillhouse.llm.boosting import fit_trees
from tillhouse.llm.pii import detect_pii, fit_detector, redact
from tillhouse.llm.pii_examples import (
    sample_annotated_examples,
    generate_synthetic_examples,
)
from tillhouse.llm.pii_spans import find_strict_spans


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
    ) % 10 == 0


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def examples(spark):
    return generate_synthetic_examples(
        create_docs_from_texts(spark, (generate_text(30, seed) for seed in range(200))),
        9500,
    )


@pytest.fixture(scope="module")
def detector(examples):
    return fit_detector(examples[:8000])


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ (é07",
                "@b.c",
                "1.2",
                ".255",
                ".256",
                "0000",
                "4242 ",
                "+49 30",
                "123456",
            ]
        )
    )
)
def test_strict_spans_equal_leftmost_valid_regex_matches(fragments):
    text = "".join(fragments)
    assert find_strict_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    assert (
        (fit_trees(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
        == labels[2000:]
    ).mean() > 0.95


def test_precision_and_recall_on_held_out_examples(examples, detector):
    texts, annotations = zip(*examples[8000:])
    detections = [
        (span, true_spans)
        for spans, true_spans in zip(detector.findings(pa.array(texts)), annotations)
        for span in spans
    ]
    assert (
        np.mean(
            [
                span[:3] in true_spans
                for span, true_spans in detections
                if not span.is_strict
            ]
        )
        > 0.96
    )
    assert sum(span[:3] in true_spans for span, true_spans in detections) > 0.9 * sum(
        map(len, annotations)
    )


def test_redacts_alternative_formats_and_preserves_non_pii(spark, detector):
    expected_redactions = {
        "😀 mail jo.doe@example.com or jo [at] example [dot] org.": "😀 mail [EMAIL] or [EMAIL].",
        "Call (202) 555-0143, or +44 20 7946 0958 today": "Call [PHONE], or [PHONE] today",
        "then +1 (269) 555-3296 4242424242424242 came": "then [PHONE] [CARD] came",
        "from 192.0.2.17 and 2001:db8:85a3::8a2 on": "from [IP] and [IP] on",
        "ssn 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "ssn [NATIONAL_ID], IBAN [IBAN].",
        'set password=c0ffee12ab34cd56ef and token = "Zx81Lq0aB7nM4kP2sT9vW3yU"': (
            'set password=[SECRET] and token = "[SECRET]"'
        ),
    }
    non_pii_texts = [
        "On 2024-03-15 we had 1 250 000 views.",
        "ISBN 978-3-161-48410-1, version 2.0",
        "Note: remember this",
    ]
    result = (
        redact(
            create_docs_from_texts(spark, [*expected_redactions, *non_pii_texts]),
            detector,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]
    assert [(span.start, span.end, span.is_strict) for span in result[0].spans] == [
        (7, 25, True),
        (29, 54, False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "a.", "1.", "+1(", "=", "A", "a-", ":", " at x"]
)
def test_repeated_patterns_are_scanned_in_linear_time(detector, unit):
    start = time.process_time()
    (spans,) = detector.findings(pa.array([unit * 100_000 + ", jo@example.com"]))
    assert spans[-1].kind == "email" and time.process_time() - start < 10


def test_edge_case_documents_have_no_pii_spans(odd_docs, no_docs, detector):
    result = detect_pii(odd_docs, detector)
    assert [row.spans for row in result.collect()] == [[]] * len(
        EDGE_CASE_DOCUMENTS
    ) and not has_shuffle(result)
    assert detect_pii(
        no_docs, fit_detector(generate_synthetic_examples(no_docs, 200))
    ).isEmpty()


def test_samples_training_examples_from_annotated_rows(spark, examples):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    sampled = sample_annotated_examples(
        frame(spark, schema, [*examples[:50], (None, None)])
    )
    assert sorted(sampled) == sorted([*examples[:50], ("", [])])
    with pytest.raises(ValueError, match="no personal data"):
        fit_detector([])
