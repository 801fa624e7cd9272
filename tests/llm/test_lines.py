"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_docs_from_texts,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from tillhouse.llm.deletions import DeletionNeighbourhood, is_within_edit_distance
from tillhouse.llm.lines import dedup_lines, drop_duplicate_lines


def distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    lines=st.lists(st.text("ab😀", min_size=3, max_size=8), min_size=2, max_size=6),
    max_edits=st.integers(0, 2),
)
def test_lines_share_blocking_key_and_variant_iff_within_edit_distance(
    lines, max_edits
):
    neighbourhood = DeletionNeighbourhood(max_edits)
    keys = [set() for _ in lines]
    blocking_keys = neighbourhood.outlines(pa.array(lines))
    for index, shape in enumerate(neighbourhood.shapes):
        for rows, variants in neighbourhood.variants(pa.array(lines), shape):
            for row, variant in zip(rows, variants):
                keys[row].add((blocking_keys[row, index], variant))
    for line, line_keys in zip(lines, keys):
        is_close = distance(lines[0], line) <= max_edits
        assert (
            bool(keys[0] & line_keys)
            == is_close
            == is_within_edit_distance(lines[0], line, max_edits)
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_character_level_dedup_matches_brute_force(scattered, max_edits):
    rng = random.Random(max_edits)

    def generate_line() -> str:
        chars = list(generate_text(rng.randint(0, 5), rng.randrange(6)))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choices(
                "xé😀 ", k=rng.randrange(2)
            )
        return "".join(chars) + rng.choice(["", "", " ", "\r"])

    def is_duplicate(line: str, other: str) -> bool:
        can_fuzzy_match = (
            min(len(line), len(other)) >= 12
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or can_fuzzy_match and distance(line, other) <= max_edits

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(45)]
    seen = set()
    expected = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line.strip(), other) for other in seen
            ):
                retained_lines.append(line)
            seen.add(line.strip())
        expected.append((doc_id, "\n".join(retained_lines), 6, 6 - len(retained_lines)))
    assert (
        sorted(
            dedup_lines(
                create_docs_from_texts(scattered, texts), max_edits, min_near_length=12
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("settings", [{}, {"max_edits": 2}])
def test_word_level_dedup_matches_brute_force(spark, settings):
    rng = random.Random(0)
    max_edits = settings.get("max_edits", 1)

    def generate_line() -> list[str]:
        seed = rng.randrange(5)
        line_words = words([7, 8, 9, 20, 79][seed], seed)
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [
                    0,
                    len(line_words) - 1,
                    len(line_words),
                    rng.randrange(len(line_words)),
                ]
            )
            line_words[position : position + rng.randrange(2)] = rng.choices(
                ["new", "NEW", "漢字😀"], k=rng.randrange(2)
            )
        return line_words

    def is_duplicate(line: list[str], other: list[str]) -> bool:
        return (
            line == other
            or min(len(line), len(other)) >= 8
            and distance(line, other) <= max_edits
        )

    lines = [generate_line() for _ in range(120)]
    expected = [
        int(any(is_duplicate(line, other) for other in lines[:index]))
        for index, line in enumerate(lines)
    ]
    deduped_df = dedup_lines(
        create_docs_from_texts(spark, map(" ".join, lines)), **settings
    )
    assert [row.n_removed for row in sorted(deduped_df.collect())] == expected


def test_deduplicates_high_frequency_lines_and_very_long_near_duplicates(spark):
    long_line = generate_text(40_000, 1)
    texts = [
        long_line,
        f"{long_line[:100_000]}?{long_line[100_000:]}\nown",
        *(f"Menu\nitem {i}" for i in range(2000)),
    ]
    result = (
        dedup_lines(create_docs_from_texts(spark, [*texts, "x\n" * 20_000]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        long_line,
        "own",
        texts[2],
        *(text[5:] for text in texts[3:]),
        "x\n",
    ]


def test_keeps_edge_case_rows_and_drops_documents_with_only_duplicate_lines(
    spark, odd_docs, no_docs
):
    duplicate_rows = [(8, f" {generate_text(40, 6)}!\n\nOne"), (None, "One")]
    assert_same_rows(
        drop_duplicate_lines(documents(spark, [*EDGE_CASE_DOCUMENTS, *duplicate_rows])),
        odd_docs,
    )
    assert Counter(map(tuple, dedup_lines(odd_docs).collect())) == Counter(
        (doc_id, text or "", text.count("\n") + 1 if text else 0, 0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert dedup_lines(no_docs).isEmpty()
