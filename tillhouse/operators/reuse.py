"""Helpers that avoid recomputing intermediate results within a step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lineage is preserved, so lost blocks can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions into the predicate. Expensive
    expressions, such as those that split or parse text, are then evaluated again for every copy.
    """
    return df.select(inline(array(struct("*"))))
