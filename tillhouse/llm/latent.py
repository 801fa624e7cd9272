"""Sparse TF-IDF passage matrices and their distributed randomised SVD.

A text is a sequence of term ids. Id 0 is padding, and id 1 is any out-of-vocabulary word, which adds to a passage's
length but never matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import slice_batches
from tillhouse.llm.ragged import RaggedArray, concat_ranges

NO_WORD, OTHER_WORD, FIRST_TERM = 0, 1, 2

# Number of words between the starts of consecutive passages.
STRIDE = 16

SLICE_BYTES = 2**18

_OVERSAMPLING = 8
_ROWS_PER_GATHER = 64
_VALUES_PER_SHARD = 2**11


class Passages:
    """Sliding-window passages over a batch of texts, each `span` strides long.

    With a span of two, any run of `STRIDE` words is fully contained in a passage. `owners` and `starts` hold each
    passage's text index and first word offset. Matrix products are computed per stride and then summed.
    """

    def __init__(self, texts: RaggedArray, span: int):
        n_strides = np.where(
            texts.lengths > 0, np.maximum(-(-texts.lengths // STRIDE), span), 0
        )
        stride_offsets = np.cumsum(n_strides) - n_strides
        n_passages = np.maximum(n_strides - span + 1, 0)
        pad_positions = np.repeat(texts.ends, n_strides * STRIDE - texts.lengths)
        self._grid = np.insert(texts.values, pad_positions, NO_WORD).reshape(-1, STRIDE)
        self._parts = concat_ranges(stride_offsets, n_passages)[:, None] + np.arange(
            span
        )
        self.owners = np.repeat(np.arange(len(texts)), n_passages)
        self.starts = concat_ranges(0, n_passages) * STRIDE

    def __len__(self) -> int:
        return len(self._parts)

    def term_counts(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct terms in each passage and their frequencies."""
        width = self._parts.shape[1] * STRIDE
        terms = np.sort(
            self._grid[self._parts].reshape(len(self), width).astype(np.int32)
        ).ravel()
        is_run_start = terms != np.roll(terms, 1)
        is_run_start[::width] = True
        run_starts = np.flatnonzero(is_run_start)
        offsets = np.searchsorted(run_starts, np.arange(len(self) + 1) * width)
        return RaggedArray(terms[run_starts], offsets), np.diff(
            run_starts, append=len(terms)
        )

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, treating all out-of-vocabulary words as distinct."""
        terms, counts = self.term_counts()
        squares = (
            np.where(terms.values == OTHER_WORD, counts, counts * counts)
            * (weights**2)[terms.values]
        )
        return np.sqrt(terms.holding(squares).sums(), dtype=np.float32)

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the term-count matrix by a dense matrix with one row per term."""
        return _gather_and_sum_rows(
            _gather_and_sum_rows(term_matrix, self._grid), self._parts
        )

    def transposed_times(self, passage_matrix: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the transposed term-count matrix by a dense matrix with one row per passage."""
        stride_matrix = np.zeros(
            (len(self._grid) + 1, passage_matrix.shape[1]), np.float32
        )
        for passage_strides in self._parts.T:
            stride_matrix[passage_strides] += passage_matrix
        term_ids = self._grid.ravel()
        counts = np.bincount(term_ids, minlength=n_terms)
        stride_ids = (
            np.argsort(term_ids, kind="stable")[counts[:FIRST_TERM].sum() :] // STRIDE
        )
        counts[:FIRST_TERM] = 0
        # Pad each term's stride list with the index of the zero row so it can be summed in fixed-size chunks.
        n_chunks = -(-counts // STRIDE)
        padded_ids = np.insert(
            stride_ids,
            np.repeat(np.cumsum(counts), n_chunks * STRIDE - counts),
            len(self._grid),
        )
        chunk_sums = _gather_and_sum_rows(stride_matrix, padded_ids.reshape(-1, STRIDE))
        result = np.zeros((n_terms, passage_matrix.shape[1]), np.float32)
        chunk_offsets = np.cumsum(n_chunks) - n_chunks
        result[n_chunks > 0] = chunk_sums[chunk_offsets[n_chunks > 0]]
        for term in np.flatnonzero(n_chunks > 1):
            result[term] = chunk_sums[
                chunk_offsets[term] : chunk_offsets[term] + n_chunks[term]
            ].sum(axis=0)
        return result

    def gram_times(self, weights: np.ndarray, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply A^T A by `term_matrix`, where the rows of A are the passages' L2-normalised TF-IDF vectors."""
        scale = matching_weights(weights)
        projected = self.times(scale * term_matrix) / self.norms(weights)[:, None] ** 2
        return scale * self.transposed_times(projected, len(weights))


def matching_weights(weights: np.ndarray) -> np.ndarray:
    """Return the term weights as a column vector, with zeros for the padding and out-of-vocabulary ids."""
    return np.where(np.arange(len(weights)) < FIRST_TERM, 0, weights).astype(
        np.float32
    )[:, None]


def _gather_and_sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` selected by each row of `indices`, in chunks that fit the CPU cache."""
    sums = np.empty((len(indices), matrix.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    for start in range(0, len(indices), _ROWS_PER_GATHER):
        chunk = slice(start, start + _ROWS_PER_GATHER)
        np.matmul(ones, matrix.take(indices[chunk], axis=0), out=sums[chunk])
    return sums


def sum_over_texts(
    texts: DataFrame, kernel: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `kernel` to each slice of the `text` column and sum the resulting arrays.

    Each task computes a partial sum. These are merged shard by shard, so only the total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, SLICE_BYTES):
            total += kernel(batch["text"])
        shards = RaggedArray(
            total.ravel(),
            np.append(np.arange(0, total.size, _VALUES_PER_SHARD), total.size),
        )
        yield pa.record_batch({"start": shards.starts, "values": shards.to_binary()})

    def sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                RaggedArray.of_bytes(batch["values"])
                .values.view(np.float64)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "values": [total.tobytes()]}
        )

    schema = "start bigint, values binary"
    result = np.zeros(shape)
    for start, values in (
        texts.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_shard, schema)
        .collect()
    ):
        result.flat[start : start + _VALUES_PER_SHARD] = np.frombuffer(values)
    return result


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    n_terms: int,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of A, given a function that multiplies by A^T A.

    Each pass reads A once. All but the last are power iterations on a random sketch, and the last gives a Nystrom
    approximation of A^T A (Halko, Martinsson and Tropp, 2011), so no matrix with a row per passage is ever stored.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (n_terms, min(n_terms, rank + _OVERSAMPLING))
    )
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q.astype(np.float32)
        sketch = gram_matmul(basis)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigvals > 1e-6 * eigvals[-1]
    vectors, values, _ = np.linalg.svd(
        sketch @ eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]),
        full_matrices=False,
    )
    return values[:rank], vectors[:, :rank].astype(np.float32)
