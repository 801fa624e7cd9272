"""Pairwise overlap counts, computed as the product of two blocks of a sparse incidence matrix."""

import numpy as np
import pandas as pd

from tillhouse.llm.ragged import RaggedArray, batch_slices

_PAIRS_PER_BATCH = 2**20
_DENSE_COLUMNS = 1024

# Dense multiplication processes about this many cells in the time sparse multiplication takes for one pair of entries.
_DENSE_SPEEDUP = 256


def overlap_counts(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Count the values shared by each pair of `left` and `right` rows. Values must be unique within a row.

    Sparse columns increment the count of each row pair directly. Dense columns use batched matrix multiplication.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    columns, distinct_values = pd.factorize(np.concatenate([left.values, right.values]))
    columns_by_side = np.split(columns, [len(left.values)])
    left_index, right_index = (
        _build_inverted_index(rows, cols, len(distinct_values))
        for rows, cols in zip((left, right), columns_by_side)
    )
    pair_counts = left_index.lengths * right_index.lengths
    is_dense = pair_counts * _DENSE_SPEEDUP > counts.size

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for batch in batch_slices(pair_counts[sparse_columns], _PAIRS_PER_BATCH):
        left_rows = left_index.take(sparse_columns[batch])
        right_rows = right_index.take(
            np.repeat(sparse_columns[batch], left_rows.lengths)
        )
        flat_indices = (
            np.repeat(left_rows.values, right_rows.lengths) * len(right)
            + right_rows.values
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMNS):
        chunk = dense_columns[start : start + _DENSE_COLUMNS]
        product = _to_dense_matrix(
            left_index.take(chunk), len(left)
        ).T @ _to_dense_matrix(right_index.take(chunk), len(right))
        counts += product.astype(np.int64)
    return counts


def _build_inverted_index(
    rows: RaggedArray, columns: np.ndarray, num_columns: int
) -> RaggedArray:
    """Map each of the `num_columns` columns to the indices of the rows that contain it."""
    return RaggedArray.of_lengths(
        rows.owners()[np.argsort(columns)], np.bincount(columns, minlength=num_columns)
    )


def _to_dense_matrix(columns: RaggedArray, num_rows: int) -> np.ndarray:
    matrix = np.zeros((len(columns), num_rows), np.float32)
    matrix[columns.owners(), columns.values] = 1
    return matrix
