"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity meets a threshold. A code's directions are
all concatenations of one unit codeword per block, in a randomly rotated space. A few thousand inner products therefore
give a vector's similarity to billions of directions, and list decoding finds the matching filters without a full scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_PASSES_PER_CODE = 4
_VECTORS_PER_FILTER = 0.1
_MAX_WORDS_PER_BLOCK = 256
_BLOCK_WIDTHS = 48, 512
_NUM_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """Locality-sensitive filters built from `codes` independent product codes.

    Each code has `blocks` blocks of `block_width` dimensions, with `words` codewords per block.
    """

    blocks: int
    block_width: int
    words: int
    min_cosine: float
    codes: int = 1

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry for each filter that a vector passes."""
        row_idx, filter_ids = zip(
            *(
                self._decode(self.block_scores(vectors, code_id), code_id)
                for code_id in range(self.codes)
            )
        )
        return np.concatenate(row_idx), np.concatenate(filter_ids)

    def block_scores(self, vectors: np.ndarray, code_id: int) -> np.ndarray:
        """Return each codeword's contribution to a vector's cosine with a filter, indexed by `[block, vector, word]`."""
        rng = np.random.default_rng(code_id)
        input_dim = vectors.shape[1]
        code_dim = self.blocks * self.block_width
        codewords = _unit(
            rng.standard_normal((self.blocks, self.words, self.block_width))
        ) / math.sqrt(self.blocks)
        rotation, _ = np.linalg.qr(
            rng.standard_normal((max(input_dim, code_dim), min(input_dim, code_dim)))
        )
        rotated = _unit(vectors @ (rotation if input_dim >= code_dim else rotation.T))
        subvectors = rotated.reshape(
            len(vectors), self.blocks, self.block_width
        ).swapaxes(0, 1)
        return subvectors.astype(np.float32) @ codewords.swapaxes(1, 2).astype(
            np.float32
        )

    def _decode(
        self, scores: np.ndarray, code_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode block by block, pruning prefixes whose best possible completion can't reach `min_cosine`."""
        max_scores = scores.max(axis=2)
        row_idx = np.arange(max_scores.shape[1])
        filter_ids = np.full(max_scores.shape[1], code_id)
        slack = max_scores.sum(0) - self.min_cosine
        for block in range(self.blocks):
            score_gaps = max_scores[block, row_idx, None] - scores[block, row_idx]
            prefix_idx, codeword_idx = np.nonzero(score_gaps <= slack[:, None])
            row_idx = row_idx[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * self.words + codeword_idx
            slack = slack[prefix_idx] - score_gaps[prefix_idx, codeword_idx]
        return row_idx, filter_ids


def design_filters(
    num_vectors: int, dim: int, threshold: float, recall: float
) -> CapFilters:
    """Tune the filters so that a pair with cosine similarity `threshold` shares a filter with probability `recall`.

    More similar pairs have higher recall. The number of filters grows with `num_vectors`, which keeps the false
    positives per vector roughly constant across table sizes. The rotations are random, so a simulation on random
    pairs estimates the required number of codes regardless of the data.
    """
    num_filters = max(num_vectors, 100) * _PASSES_PER_CODE / _VECTORS_PER_FILTER
    num_blocks = max(2, math.ceil(math.log(num_filters, _MAX_WORDS_PER_BLOCK)))
    num_codewords = math.ceil(num_filters ** (1 / num_blocks))
    block_width = math.ceil(np.clip(dim, *_BLOCK_WIDTHS) / num_blocks)
    single_code = CapFilters(
        num_blocks,
        block_width,
        num_codewords,
        _cap_cosine(
            num_blocks * block_width, _PASSES_PER_CODE / num_codewords**num_blocks
        ),
    )

    left, noise = _unit(
        np.random.default_rng([0, 1]).standard_normal(
            (2, _NUM_TRIAL_PAIRS, max(dim, _BLOCK_WIDTHS[0]))
        )
    )
    orthogonal = _unit(noise - left * (noise * left).sum(axis=1, keepdims=True))
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    collisions = set(zip(*single_code.passed(left))) & set(
        zip(*single_code.passed(right))
    )
    collision_prob = (len({row for row, _ in collisions}) + 1) / (_NUM_TRIAL_PAIRS + 2)
    return replace(
        single_code,
        codes=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
    )


def _cap_cosine(dim: int, area_fraction: float) -> float:
    """Return the cosine threshold of a spherical cap that covers `area_fraction` of the sphere."""
    cosines = np.linspace(1, -1, 100_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dim - 3) / 2))
    return float(
        cosines[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
