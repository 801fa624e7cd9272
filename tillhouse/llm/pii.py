"""PII detection and redaction using boosted trees over high-recall candidate spans.

Addresses and numbers in standard formats are always reported. In addition, generators propose overlapping candidate
spans in any format, the trees score each one on its format and context, and the most probable spans that meet the
calibrated threshold for their kind are added. No shuffle is needed. Each input row produces one output row, even if
its `doc_id` is null or duplicated.
"""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.boosting import BoostedTrees, fit_trees
from tillhouse.llm.calibration import LogisticModel, fit_logistic
from tillhouse.llm.corpus import map_texts, sanitized_text
from tillhouse.llm.pii_examples import TrainingExample
from tillhouse.llm.pii_spans import (
    CANDIDATE_GENERATORS,
    KINDS,
    STRICT_TRIGGER,
    Span,
    extract_span_features,
    find_strict_spans,
)

_CANDIDATES_PER_CHUNK = 10_000
_CALIBRATION_FOLDS = 4

_SPANS_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, probability double, is_strict boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "is_strict": pa.bool_(),
    }
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    is_strict: bool


class PiiDetector(NamedTuple):
    """Boosted trees, a calibration curve from margin to probability, and a probability threshold per PII kind."""

    trees: BoostedTrees
    curve: LogisticModel
    thresholds: dict[str, float]

    def findings(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the PII findings for each text, sorted by start offset and then by kind."""
        strings = texts.to_pylist()
        findings_by_row = [[] for _ in strings]
        for row in _find_matching_rows(texts, STRICT_TRIGGER):
            findings_by_row[row] = [
                Finding(*span, 1.0, True) for span in find_strict_spans(strings[row])
            ]
        candidates = _generate_candidates(texts, strings)
        while chunk := list(islice(candidates, _CANDIDATES_PER_CHUNK)):
            features = np.array(
                [extract_span_features(strings[row], span) for row, span in chunk],
                float,
            )
            for (row, span), probability in zip(
                chunk, self.curve(self.trees.margins(features)[:, None])
            ):
                if probability >= self.thresholds[span.kind]:
                    findings_by_row[row].append(Finding(*span, probability, False))
        return [_resolve_overlaps(row_findings) for row_findings in findings_by_row]


def fit_detector(
    examples: Sequence[TrainingExample], min_precision: float = 0.97
) -> PiiDetector:
    """Fit the trees on three quarters of the examples and calibrate on the held-out quarter.

    Each kind gets the lowest threshold, starting from 0.5, at which its precision reaches `min_precision`.
    """
    strings = [example.text for example in examples]
    candidates = list(_generate_candidates(pa.array(strings, pa.string()), strings))
    labels = np.array([span in examples[row].spans for row, span in candidates], int)
    is_holdout = np.array(
        [row % _CALIBRATION_FOLDS == 0 for row, _ in candidates], bool
    )
    if not labels[~is_holdout].any():
        raise ValueError("the examples hold no personal data to learn from")
    features = np.array(
        [extract_span_features(strings[row], span) for row, span in candidates], float
    )
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])

    margins, labels = trees.margins(features[is_holdout])[:, None], labels[is_holdout]
    calibrator = fit_logistic(margins, labels)
    kinds = np.array([span.kind for _, span in candidates])[is_holdout]
    probabilities = calibrator(margins)
    thresholds = np.linspace(0.5, 0.99, 50)

    def select_threshold(kind: str) -> float:
        predicted = (probabilities >= thresholds[:, None]) & (kinds == kind)
        return min(
            thresholds[predicted @ labels >= min_precision * predicted.sum(axis=1)],
            default=thresholds[-1],
        )

    return PiiDetector(
        trees, calibrator, {kind: select_threshold(kind) for kind in KINDS}
    )


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return `doc_id` and the detected `spans`, an array of `(kind, start, end, probability, is_strict)`.

    Offsets are in code points, and `end` is exclusive. Strict spans of different kinds may overlap. When overlapping
    candidates have the same probability, the longer one is kept.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(detector.findings(texts), pa.list_(_SPAN_TYPE))]

    return map_texts(
        docs.select("doc_id", sanitized_text()), detect_batch, _SPANS_SCHEMA
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Like `detect_pii`, but also return the redacted `text`.

    Each span, or group of overlapping spans, is replaced by a placeholder such as `[EMAIL]`.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        findings = detector.findings(texts)
        return [
            pa.array(findings, pa.list_(_SPAN_TYPE)),
            pa.array(map(_mask_spans, texts.to_pylist(), findings)),
        ]

    return map_texts(
        docs.select("doc_id", sanitized_text()),
        redact_batch,
        f"{_SPANS_SCHEMA}, text string",
    )


def _find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _generate_candidates(
    texts: pa.Array, strings: list[str]
) -> Iterator[tuple[int, Span]]:
    for prefilter, generate in CANDIDATE_GENERATORS.items():
        for row in _find_matching_rows(texts, prefilter):
            yield from ((row, span) for span in generate(strings[row]))


def _resolve_overlaps(findings: list[Finding]) -> list[Finding]:
    """Keep all strict findings, then greedily add non-overlapping ones in descending order of probability."""
    selected = []
    covered = bytearray(max((finding.end for finding in findings), default=0))
    for finding in sorted(
        findings,
        key=lambda span: (not span.is_strict, -span.probability, span.start - span.end),
    ):
        if finding.is_strict or covered.find(1, finding.start, finding.end) < 0:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            selected.append(finding)
    return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


def _mask_spans(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
