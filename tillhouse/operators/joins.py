"""Size-based join hints, null-safe joins, unions, and partition pruning and data skipping for incremental jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    width_bucket,
)
from pyspark.sql.types import NumericType

MAX_BROADCAST_BYTES = 16 * 2**20
RANGES_PER_FILTER = 16
PARTITIONS_PER_FILTER = 20_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name. A missing column raises an error."""
    return reduce(DataFrame.unionByName, dfs)


def row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of each row of a flat table."""
    concatenated = concat_ws(
        "", *(name for name, dtype in table.dtypes if dtype == "string")
    )
    return octet_length(concatenated) + 8 * (len(table.columns) + 1)


def join_strategy(
    side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, size: int | None = None
) -> str:
    """Choose the join hint for a flat table: `broadcast` if it fits in `max_bytes`, otherwise `merge`.

    Spark estimates size from compressed files, so it can mistakenly broadcast millions of rows, even from the larger
    side. Always returns `merge` if the session has disabled broadcast joins. If the sum of `row_bytes` is already
    known, pass it as `size`.
    """
    if side.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return "merge"
    if size is None:
        (size,) = side.agg(F.sum(row_bytes(side))).first()
    return "broadcast" if (size or 0) <= max_bytes else "merge"


def measured(side: DataFrame) -> DataFrame:
    """Apply the `join_strategy` hint for the table's current size. Intended for tables that grow with the data."""
    return side.hint(join_strategy(side))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def filter_affected_partitions(
    table: DataFrame, changes: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter `table` to the partitions that appear in `changes`.

    Collects one key per partition to build a literal IN list, so that Spark can prune the other partitions.
    """
    if not partition_by:
        return table
    partition_key = concat_ws(
        "/", *(coalesce(col(name).cast("string"), lit("")) for name in partition_by)
    )
    return table.where(
        partition_key.isin(
            [key for (key,) in changes.select(partition_key).distinct().collect()]
        )
    )


def build_data_skipping_filter(changes: DataFrame, column: str) -> Column:
    """Build a predicate that covers every non-null `column` value in `changes` and lets Parquet skip most other files.

    Numeric values are covered by a few ranges. Ids increase over time, so a very late-arriving id gets its own range.
    Other values, such as file names, go into an IN list. If there are too many, the predicate matches every row.
    """
    values = changes.select(column).dropna()
    if not isinstance(values.schema[column].dataType, NumericType):
        distinct_values = [
            value for (value,) in values.distinct().take(PARTITIONS_PER_FILTER + 1)
        ]
        return (
            col(column).isin(distinct_values)
            if len(distinct_values) <= PARTITIONS_PER_FILTER
            else lit(True)
        )
    bounds = F.min(column), F.max(column)
    bucket = width_bucket(
        column, *map(lit, values.agg(*bounds).first()), RANGES_PER_FILTER
    )
    ranges = values.groupBy(bucket).agg(*bounds).collect()
    return reduce(
        operator.or_,
        (col(column).between(low, high) for _, low, high in ranges),
        lit(False),
    )
