"""Hashed deletion neighbourhoods of lines, using code points or words as symbols.

Two lines are within edit distance k if and only if they reduce to the same text with k gaps, where each line has zero
or one symbol in each gap. A variant is that text, with the gap symbols deleted, plus the gap positions. All lines that
share a variant are therefore within k edits of each other.

A line of length n has about n**k variants, so coarse signatures (`outlines`) are used as a prefilter. A signature omits
every block that contains a gap, and lines that share a variant also share the signature for its deletion pattern.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.ragged import RaggedArray, fmix64
from tillhouse.llm.words import normalize_whitespace, hash_words

_NUM_BLOCKS = 3
_VARIANTS_PER_CHUNK = 2**18
_HASH_BASE = 0x9E3779B97F4A7C15


class EditUnit(NamedTuple):
    """Edit granularity: how to encode a batch of lines as integers and how to tokenize one line for comparison."""

    encode: Callable[[pa.Array], RaggedArray]
    split: Callable[[str], Sequence]


CHARACTER_UNIT = EditUnit(RaggedArray.of_code_points, str)
WORD_UNIT = EditUnit(
    lambda texts: hash_words(normalize_whitespace(texts)),
    lambda text: text.encode().split(),
)


class DeletionPattern(NamedTuple):
    """The block index and number of deleted symbols (0 or 1) for each gap, from left to right."""

    blocks: tuple[int, ...]
    deleted: tuple[int, ...]


class DeletionNeighbourhood:
    """Computes signatures and variant hashes for matching lines within `max_edits` edits of the given `unit`."""

    def __init__(self, max_edits: int, unit: EditUnit = CHARACTER_UNIT):
        self._max_edits, self._unit = max_edits, unit
        blocks = combinations_with_replacement(range(_NUM_BLOCKS), max_edits)
        deletions = product((0, 1), repeat=max_edits)
        self.shapes = [
            DeletionPattern(*combination) for combination in product(blocks, deletions)
        ]
        self._powers = self._inverses = np.ones(0, np.uint64)

    def outlines(self, texts: pa.Array) -> np.ndarray:
        """Return each line's signature for each deletion pattern, indexed by `[line, pattern]`."""
        return self._outlines(*self._prefix_sums(texts))

    def long_outlines(self, texts: pa.Array, min_length: int) -> RaggedArray:
        """Return each line's signatures, or an empty row if it has fewer than `min_length` symbols."""
        lines, prefix_sums = self._prefix_sums(texts)
        is_long = lines.lengths >= min_length
        return RaggedArray.of_lengths(
            self._outlines(lines, prefix_sums)[is_long].ravel(),
            is_long * len(self.shapes),
        )

    def are_close(self, a: str, b: str) -> bool:
        """Return whether two lines are within the maximum edit distance, comparing symbols rather than hashes."""
        return is_within_edit_distance(
            self._unit.split(a), self._unit.split(b), self._max_edits
        )

    def _outlines(self, lines: RaggedArray, prefix_sums: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(lines), len(self.shapes)), np.uint64)
        for index, pattern in enumerate(self.shapes):
            length = np.maximum(lines.lengths - sum(pattern.deleted), 0)
            key = length.view(np.uint64)
            for block in range(_NUM_BLOCKS):
                if block in pattern.blocks:
                    block_key = pattern.blocks.count(block)
                else:
                    origin = lines.starts + sum(
                        count for gap_block, count in zip(*pattern) if gap_block < block
                    )
                    bounds = (
                        np.minimum(origin + length * i // _NUM_BLOCKS, lines.ends)
                        for i in (block, block + 1)
                    )
                    block_key = self._hash(prefix_sums, *bounds)
                key = fmix64(key) + block_key
            keys[:, index] = key
        return keys.view(np.int64)

    def variants(
        self, texts: pa.Array, pattern: DeletionPattern
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and hash keys of all variants of one deletion pattern, in bounded chunks."""
        lines, prefix_sums = self._prefix_sums(texts)
        length = lines.lengths - sum(pattern.deleted)
        lows = [length * block // _NUM_BLOCKS for block in pattern.blocks]
        widths = [
            length * (block + 1) // _NUM_BLOCKS - low + 1
            for block, low in zip(pattern.blocks, lows)
        ]
        offsets = np.append(
            0, np.cumsum(np.prod([np.ones_like(length), *widths], axis=0))
        )
        for chunk_start in range(0, offsets[-1], _VARIANTS_PER_CHUNK):
            variant_indices = np.arange(
                chunk_start, min(chunk_start + _VARIANTS_PER_CHUNK, offsets[-1])
            )
            rows = np.searchsorted(offsets, variant_indices, "right") - 1
            local_index = variant_indices - offsets[rows]
            start = lines.starts[rows]
            origin = start
            keys = length[rows].view(np.uint64)
            in_order = np.ones(len(rows), bool)
            for low, width, deleted in zip(lows, widths, pattern.deleted):
                local_index, gap_offset = np.divmod(local_index, width[rows])
                gap = origin + low[rows] + gap_offset
                in_order &= gap >= start
                keys = fmix64(keys) + self._hash(prefix_sums, start, gap)
                start, origin = gap + deleted, origin + deleted
            keys = fmix64(keys) + self._hash(prefix_sums, start, lines.ends[rows])
            yield rows[in_order], keys[in_order].view(np.int64)

    def _prefix_sums(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the encoded lines and prefix sums that give the polynomial hash of any span in constant time."""
        lines = self._unit.encode(texts)
        size = len(lines.values)
        if len(self._powers) <= size:
            bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            capacity = size + size // 4 + 1
            self._powers, self._inverses = (
                np.cumprod(np.full(capacity, base, np.uint64)) for base in bases
            )
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(lines.values + 1, self._powers[:size], out=prefix_sums[1:])
        return lines, np.cumsum(prefix_sums, out=prefix_sums)

    def _hash(
        self, prefix_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]


def is_within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Return whether `a` and `b` are within Levenshtein distance `max_edits`, in time linear in their length."""
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + x :], b[prefix_len + y :], max_edits - 1)
        for x, y in ((1, 1), (1, 0), (0, 1))
    )
