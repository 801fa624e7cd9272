"""Detect near-duplicate embeddings by exactly comparing vectors that pass the same spherical-cap filter."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, lit, struct, when, xxhash64

from tillhouse.llm.cap_filters import design_filters
from tillhouse.llm.corpus import stored, stored_result
from tillhouse.llm.links import BLOCK_ROWS, cluster_similar_rows
from tillhouse.llm.ragged import RaggedArray

_VECTORS_PER_CHUNK = 2048
_ROUNDING_MARGIN = 1e-9


@stored_result
def embedding_groups(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate `(vec_id, embedding)` rows and return `vec_id`, `n_links`, `component_id` and `kept`.

    `component_id` is the lowest ID in the row's connected component, and `kept` flags the rows with that ID.
    Vectors are linked if their double-precision cosine similarity is at least `threshold`. A pair exactly at the
    threshold is found with probability `recall`, closer pairs with higher probability, and exact duplicates always.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Duplicate rows are linked like any other exact duplicates. A null ID is never used as the
    `component_id` of a component that has a non-null ID. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    fingerprint = when(is_valid, struct(xxhash64(vector), xxhash64(lit(1), vector)))
    vectors_df = stored(
        embeddings_df.select(
            col("vec_id").alias("id"),
            fingerprint.alias("fingerprint"),
            vector.alias("values"),
        )
    )

    def assign_filter_keys(nodes_df: DataFrame) -> DataFrame:
        dimensions, count = nodes_df.groupBy("size").count().orderBy(
            desc("count"), "size"
        ).first() or (0, 0)
        filters = design_filters(count, dimensions, threshold, recall)

        def apply_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _VECTORS_PER_CHUNK):
                    chunk = batch[start : start + _VECTORS_PER_CHUNK]
                    for row_indices, vectors in _build_matrices_by_dimension(
                        RaggedArray.of_lists(chunk["values"])
                    ).values():
                        passing, keys = filters.passed(vectors)
                        yield chunk.drop_columns("values").take(
                            row_indices[passing]
                        ).append_column("key", keys)

        return nodes_df.mapInArrow(
            apply_filters, "node bigint, rank bigint, size int, key bigint"
        )

    clusters_df = cluster_similar_rows(
        vectors_df, assign_filter_keys, _Angle(threshold), block_rows
    )
    return clusters_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


class _Angle(NamedTuple):
    """Angular distance metric that links vectors of equal dimension with cosine similarity of at least `min_cosine`."""

    min_cosine: float

    def are_linked(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        linked = np.zeros((len(left), len(right)), bool)
        left_by_dim = _build_matrices_by_dimension(left)
        right_by_dim = _build_matrices_by_dimension(right)
        for dim in left_by_dim.keys() & right_by_dim.keys():
            (left_indices, a), (right_indices, b) = left_by_dim[dim], right_by_dim[dim]
            norms = np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
            linked[np.ix_(left_indices, right_indices)] = (
                a @ b.T / norms >= self.min_cosine
            )
        return linked

    def halved(self) -> "_Angle":
        return _Angle(np.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_MARGIN)

    def centre(self, rows: RaggedArray) -> np.ndarray:
        vectors = max(
            (matrix for _, matrix in _build_matrices_by_dimension(rows).values()),
            key=len,
        )
        return (
            (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            .mean(axis=0)
            .astype(rows.values.dtype)
        )


def _build_matrices_by_dimension(
    vectors: RaggedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its row indices and float64 vectors, scaled by powers of two so squares cannot overflow."""
    matrices_by_dim = {}
    for dim in np.unique(vectors.lengths).tolist():
        row_indices = np.flatnonzero(vectors.lengths == dim)
        matrix = vectors.take(row_indices).values.reshape(-1, dim).astype(np.float64)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        matrices_by_dim[dim] = row_indices, np.ldexp(matrix, -exponents)
    return matrices_by_dim
