"""Parse chat transcripts of any layout into turns and render them in a canonical format.

A speaker marker such as `User:` may be missing, a personal name, or merely quoted, so parsing uses a hidden Markov
model (HMM). Each non-blank line starts or continues a turn of some role, and emits a speaker marker and a few other
features. Viterbi decoding finds the most likely states. Each transcript is one row, so only model counts are shuffled.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import map_texts, slice_batches, sanitized_text
from tillhouse.llm.ragged import RaggedArray

# Canonical roles and their aliases in transcripts.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions", "context", "developer"),
    "user": ("user", "human", "customer", "client", "me", "q", "question", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "gpt",
        "a",
        "answer",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,20})?)"
_MARKER_PATTERNS = (
    rf"{re.escape(TURN_START)}{_SPEAKER_NAME_PATTERN}$",
    rf"<\|{_SPEAKER_NAME_PATTERN}\|>",
    rf"#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_NAME_PATTERN}\]:?",
    rf"<{_SPEAKER_NAME_PATTERN}>",
    rf"{_SPEAKER_NAME_PATTERN}:(?= |$)",
)
_MARKER_REGEX = re.compile(
    rf"(?:\[[0-9:]{{4,8}}\] )?(?:{'|'.join(_MARKER_PATTERNS)}) ?"
)
_ROLE_INDEX_BY_ALIAS = {
    name: role for role, names in enumerate(ROLE_ALIASES.values()) for name in names
}

# State 2r starts a turn of role r, and state 2r + 1 continues it. An extra initial state precedes the first line.
_NUM_STATES = 2 * len(ROLES)

# Speaker feature values that follow the role indices.
_FIRST_NAME, _SECOND_NAME, _LATER_NAME, _QUOTED, _UNMARKED = range(
    len(ROLES), len(ROLES) + 5
)
_NAME_FOR_ROLE = {"user": _FIRST_NAME, "assistant": _SECOND_NAME}

# Column groups of the count matrix: next state, speaker, preceding context, line length and final punctuation.
_COLUMN_OFFSETS = np.cumsum([0, _NUM_STATES, _UNMARKED + 1, 5, 6, 5])

# Strength of the prior, as a pseudo-count of lines per state.
_PRIOR_LINES = 20


class TranscriptModel(NamedTuple):
    """HMM transition and emission log-probabilities, indexed by `[state, column]`."""

    table: np.ndarray

    def likeliest_states(self, lines: RaggedArray) -> np.ndarray:
        """Return the Viterbi path of each transcript, processing the n-th line of all transcripts in one step."""
        transitions = self.table[:, :_NUM_STATES]
        emissions = self.table[:_NUM_STATES].T[lines.values].sum(axis=1)
        scores = emissions + transitions[_NUM_STATES]
        backpointers = np.zeros(emissions.shape, np.int8)
        steps = [
            lines.starts[lines.lengths > offset] + offset
            for offset in range(1, lines.lengths.max(initial=0))
        ]
        for indices in steps:
            paths = scores[indices - 1, :, None] + transitions[:_NUM_STATES]
            backpointers[indices], scores[indices] = (
                paths.argmax(axis=1),
                paths.max(axis=1) + emissions[indices],
            )
        states = scores.argmax(axis=1)
        for indices in reversed(steps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return states


def fit_transcript_model(labelled_df: DataFrame | None = None) -> TranscriptModel:
    """Fit the HMM by counting states and features in labelled `(text, openers)` transcripts.

    `openers` has one entry per line of text: the role whose turn starts on that line, or null. Lines with unknown
    roles are ignored. Without labelled data, the model uses only its prior on markers and alternating turns.
    """
    counts = _prior_counts()
    if labelled_df is not None:
        counts_df = labelled_df.select(sanitized_text(), "openers").mapInArrow(
            _count_states_and_features, "state bigint, column bigint, n bigint"
        )
        for state, column, count in (
            counts_df.groupBy("state", "column").sum("n").collect()
        ):
            counts[state, column] += count
    totals = np.repeat(
        np.add.reduceat(counts, _COLUMN_OFFSETS[:-1], axis=1),
        np.diff(_COLUMN_OFFSETS),
        axis=1,
    )
    with np.errstate(divide="ignore"):
        return TranscriptModel(np.log(counts / totals))


def parse_transcripts(
    transcripts_df: DataFrame,
    model: TranscriptModel,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each row's `text` and return its `keys` and `turns`, an array of `(role, content)`.

    Rows with null or duplicate keys are preserved. A null or blank transcript has no turns. Ties between equally
    likely parses are broken by the order of `ROLES`.
    """

    def parse_batch(texts: pa.Array) -> list[pa.Array]:
        transcripts = [_Transcript(text) for text in texts.to_pylist()]
        features = [transcript.features for transcript in transcripts]
        lines = RaggedArray.of_lengths(
            np.concatenate(features), np.array(list(map(len, features)))
        )
        states = lines.holding(model.likeliest_states(lines))
        turns = [
            transcript.turns(states[row]) for row, transcript in enumerate(transcripts)
        ]
        return [
            pa.array(
                turns,
                pa.list_(pa.struct({"role": pa.string(), "content": pa.string()})),
            )
        ]

    return map_texts(
        transcripts_df.select(*keys, sanitized_text()),
        parse_batch,
        "turns array<struct<role string, content string>>",
    )


def format_chats(
    transcripts_df: DataFrame,
    model: TranscriptModel,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Return each transcript's `keys`, `roles`, canonical `text` and `assistant_spans` for loss masking.

    A span covers an assistant turn's content and its end token, measured in code points. Special tokens inside the
    content are escaped with a space so that a turn cannot inject another turn.
    """

    def render_header(turn: Column) -> Column:
        return concat(lit(TURN_START), turn.role, lit("\n"))

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn.content, r"<(\|im_(start|end)\|>)", "< $1")
        return concat(render_header(turn), content, lit(f"{TURN_END}\n"))

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc.size + length(render_turn(turn))
        span = struct(
            (acc.size + length(render_header(turn))).alias("start"),
            (end - 1).alias("end"),
        )
        spans = when(
            turn.role == "assistant", concat(acc.spans, array(span))
        ).otherwise(acc.spans)
        return struct(end.alias("size"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<size int, spans array<struct<start int, end int>>>"
    )
    return parse_transcripts(transcripts_df, model, keys).select(
        *keys,
        col("turns.role").alias("roles"),
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, add_turn).spans.alias("assistant_spans"),
    )


class _Transcript:
    """A transcript's lines, with the markers and `features` (model column indices) of the non-blank ones."""

    def __init__(self, text: str):
        self._lines = re.split(r"\r?\n", text)
        self.filled = [
            line_index for line_index, line in enumerate(self._lines) if line.strip()
        ]
        self._markers = [
            _MARKER_REGEX.match(self._lines[line_index]) for line_index in self.filled
        ]
        lines = [self._lines[line_index].rstrip() for line_index in self.filled]
        length_buckets = [min(len(line).bit_length() // 2, 5) for line in lines]
        endings = [".?!:".find(line[-1]) + 1 for line in lines]
        values = np.array(
            [list(self._speakers()), list(self._settings()), length_buckets, endings],
            np.int64,
        )
        self.features = values.T + _COLUMN_OFFSETS[1:-1]

    def _speakers(self) -> Iterator[int]:
        """Yield each line's speaker feature. Markers in a code fence or in a non-dominant style count as quoted."""
        style_scores, seen_roles = Counter(), set()
        for marker in filter(None, self._markers):
            role = _ROLE_INDEX_BY_ALIAS.get(marker[marker.lastindex].lower())
            style_scores[marker.lastindex] += (
                1 + (not style_scores) + (role is not None)
            )
            seen_roles.add((marker.lastindex, role))
        main_style = max(style_scores, key=style_scores.get, default=None)
        speaker_by_name = {}
        in_code = False
        # A personal name can map to the user or assistant only if no marker already names that role.
        unassigned = (
            value
            for role, value in _NAME_FOR_ROLE.items()
            if (main_style, ROLES.index(role)) not in seen_roles
        )
        for line_index, marker in zip(self.filled, self._markers):
            if not marker:
                yield _UNMARKED
            elif in_code or marker.lastindex != main_style:
                yield _QUOTED
            elif (name := marker[main_style].lower()) in _ROLE_INDEX_BY_ALIAS:
                yield _ROLE_INDEX_BY_ALIAS[name]
            else:
                yield speaker_by_name.get(name) or speaker_by_name.setdefault(
                    name, next(unassigned, _LATER_NAME)
                )
            in_code ^= self._lines[line_index].count("```") % 2 == 1

    def _settings(self) -> Iterator[int]:
        """Yield what precedes each line: nothing, a bare marker, a blank line, or text.

        The value for text depends on whether the transcript uses blank lines as separators anywhere.
        """
        gaps = [current - previous > 1 for previous, current in pairwise(self.filled)]
        text_context = 3 if any(gaps) else 4
        if self.filled:
            yield 0
        for marker, is_gap in zip(self._markers, gaps):
            yield (
                1
                if marker and marker.end() == len(marker.string)
                else 2 if is_gap else text_context
            )

    def turns(self, states: np.ndarray) -> list[tuple[str, str]]:
        """Return the role and content of each turn, with its markers stripped."""
        turn_starts = np.flatnonzero(states % 2 == 0)
        line_indices = [*self.filled, len(self._lines)]
        turns = []
        for start, end in pairwise([*turn_starts, len(self.filled)]):
            content = "\n".join(self._lines[line_indices[start] : line_indices[end]])
            has_marker = self.features[start, 0] - _COLUMN_OFFSETS[1] < _QUOTED
            content = content[self._markers[start].end() if has_marker else 0 :].strip()
            turns.append(
                (ROLES[states[start] // 2], content.removesuffix(TURN_END).rstrip())
            )
        return turns


def _prior_counts() -> np.ndarray:
    """Return the prior pseudo-counts.

    They assume that markers are accurate and rarely missing, users and assistants alternate, and a turn keeps its role.
    """
    counts = np.full((_NUM_STATES + 1, _COLUMN_OFFSETS[-1]), 0.05)
    transitions = counts[:, :_NUM_STATES]
    speakers = counts[:, _NUM_STATES : _COLUMN_OFFSETS[2]]
    transitions[:, ::2], transitions[:, 1::2], speakers[:] = 1, 0, 0.01
    system, user, assistant = (
        2 * ROLES.index(role) for role in ("system", "user", "assistant")
    )
    for role in range(len(ROLES)):
        start, continuation = 2 * role, 2 * role + 1
        transitions[
            start : continuation + 1,
            [continuation, assistant if start == user else user],
        ] = _PRIOR_LINES
        speakers[start, role] = speakers[continuation, _UNMARKED] = _PRIOR_LINES
        speakers[continuation, _FIRST_NAME:_UNMARKED] = 0.5
    transitions[_NUM_STATES, [system, user]] = _PRIOR_LINES / 4, _PRIOR_LINES
    speakers[user, _FIRST_NAME] = speakers[assistant, _SECOND_NAME] = _PRIOR_LINES / 4
    speakers[[user, assistant], _UNMARKED] = 1
    return counts


def _count_states_and_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_NUM_STATES + 1, _COLUMN_OFFSETS[-1]), np.int64)
    for batch in slice_batches(batches):
        for text, labels in zip(
            batch["text"].to_pylist(), batch["openers"].to_pylist()
        ):
            transcript = _Transcript(text)
            roles = dict(enumerate(labels or ()))
            role = None
            prev_state = _NUM_STATES
            for line_index, features in zip(transcript.filled, transcript.features):
                role = roles.get(line_index) or role
                if role in ROLES:
                    state = 2 * ROLES.index(role) + (not roles.get(line_index))
                    counts[prev_state, state] += 1
                    counts[state, features] += 1
                    prev_state = state
    states, columns = np.nonzero(counts)
    yield pa.record_batch(
        {"state": states, "column": columns, "n": counts[states, columns]}
    )
