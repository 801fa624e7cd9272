"""A pretrained SentencePiece vocabulary as plain arrays, which are sent to executors instead of the model file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillhouse.llm.ragged import IntHashTable, RaggedArray

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Zipf-Mandelbrot offset: the piece of rank r has a relative frequency of 1 / (r + offset).
_ZIPF_OFFSET = 10

_BYTES_PER_CHUNK = 2**14


@dataclass(frozen=True)
class Vocabulary:
    """`surfaces` maps each id to its decoded bytes; `pieces` maps each regular piece, with plain spaces, to its id."""

    surfaces: list[bytes]
    scores: np.ndarray
    pieces: dict[str, int]
    byte_ids: np.ndarray
    unknown_id: int

    @property
    def scores_are_ranks(self) -> bool:
        """Whether this is a byte-pair encoding (BPE) vocabulary, which scores pieces by merge order."""
        return bool((self.scores == np.round(self.scores)).all())

    def log_probabilities(self) -> np.ndarray:
        """Return each id's unigram natural log probability. Byte-fallback tokens get that of the rarest piece.

        A unigram vocabulary stores these scores directly. A BPE vocabulary lists its merges and its characters by
        descending frequency, so probabilities are estimated from those ranks using Zipf's law.
        """
        piece_ids = np.fromiter(self.pieces.values(), np.int64)
        log_probs = np.full(len(self.surfaces), -np.inf)
        if self.scores_are_ranks:
            is_char = np.array([len(piece) == 1 for piece in self.pieces])
            frequencies = 1 / (
                np.where(is_char, np.cumsum(is_char), np.cumsum(~is_char))
                + _ZIPF_OFFSET
            )
            log_probs[piece_ids] = np.log(
                frequencies
                / (frequencies.sum() + len(self.byte_ids) * frequencies.min())
            )
        else:
            log_probs[piece_ids] = self.scores[piece_ids]
        log_probs[self.byte_ids] = log_probs[piece_ids].min()
        return log_probs


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model, by default `$TOKENIZER_DIR/piece_bpe_32k.model`.

    The model must use byte fallback for unknown characters and apply no normalization other than a leading space.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    probe = "A\t\N{LATIN SMALL LIGATURE FI}  b "
    if model.unk_id() in byte_ids or model.normalize(probe) != f" {probe}".replace(
        " ", SPACE_MARKER
    ):
        raise ValueError(
            f"{model_file} must have byte fallback, a leading space and no other normalisation"
        )

    piece_ids = list(range(len(model)))
    surfaces, pieces = [], {}
    for piece_id, piece in zip(piece_ids, model.id_to_piece(piece_ids)):
        if model.is_byte(piece_id):
            surfaces.append(bytes([byte_ids.index(piece_id)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            pieces[piece := piece.replace(SPACE_MARKER, " ")] = piece_id
            surfaces.append(piece.encode())
    return Vocabulary(
        surfaces,
        np.array(model.get_score(piece_ids)),
        pieces,
        np.array(byte_ids),
        model.unk_id(),
    )


class PreTokenizer:
    """Splits texts at boundaries that no vocabulary piece can span, so each part can be tokenized independently."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = RaggedArray.of_bytes(pa.array(list(vocabulary.pieces)))
        is_same_piece = np.diff(pieces.owners()) == 0
        self._cuts = np.ones((256, 256), bool)
        self._cuts[
            pieces.values[:-1][is_same_piece], pieces.values[1:][is_same_piece]
        ] = False
        self._cuts[:, 0x80:0xC0] = (
            False  # Never split before a UTF-8 continuation byte.
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.StringArray, RaggedArray]:
        """Return the distinct pre-tokens, and each text as indices into them."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        text_bytes = RaggedArray.of_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._cuts[text_bytes.values[:-1], text_bytes.values[1:]]
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        indices = RaggedArray(
            pre_tokens.indices.to_numpy(),
            np.searchsorted(boundaries, text_bytes.offsets),
        )
        return pre_tokens.dictionary.cast(pa.string()), indices


class PieceTrie:
    """A byte-level trie of vocabulary pieces, including every single byte. State -1 means no piece has this prefix."""

    ROOT = 0

    def __init__(self, vocabulary: Vocabulary):
        children, piece_id_by_state = {}, {}
        for piece_id in [*vocabulary.byte_ids, *vocabulary.pieces.values()]:
            state = self.ROOT
            for byte in vocabulary.surfaces[piece_id]:
                state = children.setdefault(state * 256 + byte, len(children) + 1)
            piece_id_by_state[state] = piece_id
        self._children = IntHashTable.of(children)
        self._piece_at = np.full(len(children) + 2, -1, np.int32)
        self._piece_at[list(piece_id_by_state)] = list(piece_id_by_state.values())

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the states reached by consuming one more byte."""
        is_active = states >= 0
        next_states = np.full(states.shape, -1)
        next_states[is_active] = self._children[(states * 256 + next_bytes)[is_active]]
        return next_states

    def pieces(self, states: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each state, or -1 if there is none."""
        return self._piece_at[states]

    def matches(
        self, word: np.ndarray, backwards: bool = False
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, piece_id)` for every piece in a word's bytes, ordered by start and scanned in chunks."""
        direction = -1 if backwards else 1
        for chunk_start in range(0, len(word), _BYTES_PER_CHUNK)[::direction]:
            starts = ends = np.arange(
                chunk_start, min(chunk_start + _BYTES_PER_CHUNK, len(word))
            )
            states = np.full(len(starts), self.ROOT)
            matches_by_depth = []
            while len(starts):
                states = self.step(states, word[ends])
                ends = ends + 1
                piece_ids = self.pieces(states)
                is_active = (states >= 0) & (ends < len(word))
                matches_by_depth.append(
                    np.column_stack([starts, ends, piece_ids])[piece_ids >= 0]
                )
                starts = starts[is_active]
                ends = ends[is_active]
                states = states[is_active]
            chunk_matches = np.concatenate(matches_by_depth)
            yield from zip(
                *chunk_matches[
                    np.argsort(chunk_matches[:, 0], kind="stable")[::direction]
                ].T.tolist()
            )
