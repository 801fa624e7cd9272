"""Subword segmentation lattices and the forward-backward algorithm over them.

Words of similar length are batched into a dense lattice and processed in one vectorised step per byte. A very long word
would need a lattice of its own, so it runs the same recursions piece by piece and keeps only their values in memory.
"""

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import RaggedArray, batch_slices
from tillhouse.llm.vocabulary import PieceTrie

_BYTES_PER_LATTICE = 2**16
_LONG_WORD = 2**12

# Two sentinel ids index weights appended after the vocabulary: -2 is zero-cost padding past a word's end, -1 is no piece.
_PADDING = -2
_EXTRA_WEIGHTS = [0.0, -np.inf]


def compute_log_marginals(
    words: pa.Array, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    """Return each word's log probability, marginalised over all segmentations. Each word is prefixed with a space."""
    word_bytes = _to_space_prefixed_bytes(words)
    weights = np.append(weights, _EXTRA_WEIGHTS)
    log_marginals = np.zeros(len(words))
    for rows, lattice in _iter_lattice_batches(word_bytes, trie):
        log_marginals[rows] = _forward(weights[lattice])[-1]
    for row in np.flatnonzero(word_bytes.lengths > _LONG_WORD):
        log_marginals[row] = _forward_single_word(word_bytes[row], trie, weights)[-1]
    return log_marginals


def compute_expected_counts(
    words: pa.Array, word_counts: np.ndarray, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations of `words`, weighted by `word_counts`."""
    word_bytes = _to_space_prefixed_bytes(words)
    piece_counts = np.zeros(len(weights))
    weights = np.append(weights, _EXTRA_WEIGHTS)
    for rows, lattice in _iter_lattice_batches(word_bytes, trie):
        edge_values = weights[lattice]
        width = lattice.shape[1]
        log_alpha = _forward(edge_values)
        node_counts = np.zeros_like(log_alpha)
        node_counts[-1] = word_counts[rows]
        for pos in reversed(range(len(lattice))):
            starts, end = slice(pos, pos + width), pos + width
            edge_values[pos] = node_counts[end] * np.exp(
                log_alpha[starts] + edge_values[pos] - log_alpha[end]
            )
            node_counts[starts] += edge_values[pos]
        piece_counts += np.bincount(
            lattice[lattice >= 0], edge_values[lattice >= 0], len(piece_counts)
        )
    for row in np.flatnonzero(word_bytes.lengths > _LONG_WORD):
        piece_counts += word_counts[row] * _expected_counts_single_word(
            word_bytes[row], trie, weights[: len(piece_counts)]
        )
    return piece_counts


def _to_space_prefixed_bytes(words: pa.Array) -> RaggedArray:
    return RaggedArray.of_bytes(pc.binary_join_element_wise("", words, " "))


def _iter_lattice_batches(
    words: RaggedArray, trie: PieceTrie
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a lattice for each batch of similar-length words, skipping those over `_LONG_WORD` bytes."""
    short_rows = np.flatnonzero(words.lengths <= _LONG_WORD)
    length_buckets = np.ceil(4 * np.log2(words.lengths[short_rows]))
    for bucket in np.unique(length_buckets):
        bucket_rows = short_rows[length_buckets == bucket]
        for batch in batch_slices(words.lengths[bucket_rows], _BYTES_PER_LATTICE):
            yield bucket_rows[batch], _build_lattice(
                words.take(bucket_rows[batch]), trie
            )


def _build_lattice(words: RaggedArray, trie: PieceTrie) -> np.ndarray:
    """Return the ids of the pieces ending at each byte of each word, indexed by `[byte, piece (longest first), word]`."""
    positions = np.arange(words.lengths.max())[:, None]
    in_bounds = positions < words.lengths
    byte_matrix = words.values.take(words.starts + positions, mode="clip")
    layers = []
    states = trie.step(np.where(in_bounds, PieceTrie.ROOT, -1), byte_matrix)
    while (states >= 0).any():
        layers.append(trie.pieces(states))
        states = trie.step(
            np.where(in_bounds & (positions > 0), np.roll(states, 1, axis=0), -1),
            byte_matrix,
        )
    layers[0][~in_bounds] = _PADDING
    return np.stack(layers[::-1], axis=1)


def _forward(weights: np.ndarray) -> np.ndarray:
    """Run the forward algorithm in log space. Row `width + i` sums over all segmentations ending at byte `i`."""
    length, width, n_words = weights.shape
    log_alpha = np.full((width + length, n_words), -np.inf)
    log_alpha[width - 1] = 0
    for pos in range(length):
        path_scores = log_alpha[pos : pos + width] + weights[pos]
        max_score = path_scores.max(axis=0)
        log_alpha[pos + width] = max_score + np.log(
            np.exp(path_scores - max_score).sum(axis=0)
        )
    return log_alpha


def _forward_single_word(
    word: np.ndarray, trie: PieceTrie, weights: np.ndarray
) -> array:
    """Run the forward algorithm for one word. Entry `i` sums over all segmentations of its first `i` bytes."""
    log_alpha = array("d", [-math.inf]) * (len(word) + 1)
    log_alpha[0] = 0
    for start, end, piece in trie.matches(word):
        path_score = log_alpha[start] + weights.item(piece)
        log_total = log_alpha[end]
        log_alpha[end] = max(path_score, log_total) + math.log1p(
            math.exp(-abs(path_score - log_total))
        )
    return log_alpha


def _expected_counts_single_word(
    word: np.ndarray, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    """Compute the expected piece counts for one word by propagating posterior probabilities backwards from its end."""
    log_alpha = _forward_single_word(word, trie, weights)
    node_posteriors = array("d", [0]) * len(log_alpha)
    piece_counts = array("d", [0]) * len(weights)
    node_posteriors[-1] = 1
    for start, end, piece in trie.matches(word, backwards=True):
        edge_posterior = node_posteriors[end] * math.exp(
            log_alpha[start] + weights.item(piece) - log_alpha[end]
        )
        node_posteriors[start] += edge_posterior
        piece_counts[piece] += edge_posterior
    return np.frombuffer(piece_counts)
