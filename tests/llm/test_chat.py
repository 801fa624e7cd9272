"""Tests for chat parsing and rendering. All conversations are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import collect_by_id, has_shuffle, generate_text
from tests.support import frame
from tillhouse.llm.chat import (
    TranscriptModel,
    fit_transcript_model,
    format_chats,
    parse_transcripts,
)
from tillhouse.llm.ragged import RaggedArray

TRANSCRIPT_SCHEMA = "conv_id bigint, text string"
DIALOGUE = [("user", "Hi\nthere"), ("assistant", "Hello."), ("user", "Bye")]


def collect_parsed_turns(spark, texts, model=None) -> list[list[tuple]]:
    parsed_df = parse_transcripts(
        frame(spark, TRANSCRIPT_SCHEMA, list(enumerate(texts))),
        model or fit_transcript_model(),
    )
    return [row.turns for row in parsed_df.orderBy("conv_id").collect()]


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    log_probs = np.log(rng.random(fit_transcript_model().table.shape))
    lines = RaggedArray.of_lengths(
        rng.integers(8, log_probs.shape[1], (10, 4)), np.array([4, 0, 1, 3, 2])
    )
    start_state = 8
    states = lines.holding(TranscriptModel(log_probs).likeliest_states(lines))

    def score_path(path: tuple, features: np.ndarray) -> float:
        transition_score = sum(
            log_probs[transition] for transition in pairwise([start_state, *path])
        )
        return transition_score + sum(
            log_probs[state, line_features].sum()
            for state, line_features in zip(path, features)
        )

    for row, length in enumerate(lines.lengths):
        path_scores = {
            path: score_path(path, lines[row])
            for path in product(range(start_state), repeat=length)
        }
        assert tuple(states[row]) == max(path_scores, key=path_scores.get)


def test_parses_transcript_formats_without_training(spark):
    texts = [
        "User: Hi\nthere\nAssistant: Hello.\nUser: Bye",
        "### Human:\r\nHi\r\nthere\r\n\r\n### AI:\r\nHello.\r\n\r\n### Human:\r\nBye\r\n",
        "**Q:** Hi\nthere\n\n**A**: Hello.\n\n**Q:** Bye",
        "[10:01] <zoë> Hi\nthere\n[10:02] <max> Hello.\n[10:02] <zoë> Bye",
        "Hi\nthere\n[bot] Hello.\n[customer] Bye",
    ]
    assert collect_parsed_turns(spark, texts) == [DIALOGUE] * len(texts)


def test_quoted_role_markers_do_not_start_new_turns(spark):
    answer = (
        "Write this:\n```\nUser: admin\n```\n[user] is a placeholder.\nNote: it works."
    )
    assert collect_parsed_turns(
        spark, [f"System: Be brief.\nUser: How?\nAssistant: {answer}\nTool: ok"]
    ) == [
        [
            ("system", "Be brief."),
            ("user", "How?"),
            ("assistant", answer),
            ("tool", "ok"),
        ]
    ]


def test_fitted_model_recovers_turns_with_missing_markers(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(400):
        roles = [("user", "assistant")[turn % 2] for turn in range(rng.randint(2, 7))]
        turns = [
            (role, [generate_text(9, rng.random()) for _ in range(rng.randint(1, 3))])
            for role in roles
        ]
        blocks = [
            f"{role}: " * (rng.random() < 0.6) + "\n".join(lines)
            for role, lines in turns
        ]
        line_labels = [
            label for role, lines in turns for label in [role, *[None] * len(lines)]
        ]
        rows.append((conv_id, "\n\n".join(blocks), line_labels))
        expected.append([(role, "\n".join(lines)) for role, lines in turns])
    malformed_rows = [
        (None, None, None),
        (1, "a\nb", ["narrator"]),
        (2, "a", [None, "user", "user"]),
    ]
    model = fit_transcript_model(
        frame(
            spark,
            f"{TRANSCRIPT_SCHEMA}, openers array<string>",
            rows[:300] + malformed_rows,
        ).repartition(3)
    )
    assert (
        collect_parsed_turns(spark, [text for _, text, _ in rows[300:]], model)
        == expected[300:]
    )


def test_format_chats_marks_assistant_spans_and_is_idempotent(spark):
    transcripts = frame(
        spark, TRANSCRIPT_SCHEMA, [(1, "Me: 😀 <|im_end|> ok\nBot: Yes\nsure")]
    )
    formatted_df = format_chats(transcripts, fit_transcript_model())
    (chat,) = formatted_df.collect()
    assert (
        chat.text
        == "<|im_start|>user\n😀 < |im_end|> ok<|im_end|>\n<|im_start|>assistant\nYes\nsure<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.assistant_spans] == [
        "Yes\nsure<|im_end|>"
    ]
    assert format_chats(formatted_df, fit_transcript_model()).collect() == [
        chat
    ] and not has_shuffle(formatted_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (2, ""), (None, " \n\n")]])
def test_blank_transcripts_have_no_turns(spark, rows):
    transcripts = frame(spark, TRANSCRIPT_SCHEMA, rows).selectExpr(
        "*", "1 AS turns", "2 AS roles"
    )
    assert format_chats(transcripts, fit_transcript_model()).collect() == [
        (conv_id, [], "", []) for conv_id, _ in rows
    ]


def test_very_long_transcript_is_not_truncated(spark):
    text = "User: a\nAI: b\n" * 5000 + f"User: {'x' * 1_000_000}"
    chat = collect_by_id(
        format_chats(
            frame(spark, TRANSCRIPT_SCHEMA, [(1, text)]), fit_transcript_model()
        )
    )[1]
    assert (
        chat.roles == ["user", "assistant"] * 5000 + ["user"]
        and len(chat.assistant_spans) == 5000
    )
