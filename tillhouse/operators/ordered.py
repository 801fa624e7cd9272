"""Distributed running totals, row numbers and exact quantiles.

A plain window sorts each group, or the whole table, in a single task. These operators avoid that by range-partitioning
the rows, computing within each partition, and then adding an offset from the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each named non-null expression in `totals`.

    `order_by` should break all ties. The result also includes `_slice`, the range partition id, which is
    non-decreasing in that order.
    """
    range_partitioned = df.repartitionByRange(*partition_by, *order_by)
    # Range boundaries are sampled, so materialize to ensure that both uses below see the same partitions.
    partitioned = materialize(
        range_partitioned.withColumn(SLICE_COLUMN, spark_partition_id())
    )
    keys = [*partition_by, SLICE_COLUMN]

    offset_window = (
        Window.partitionBy(*partition_by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"_carried_{name}" for name in totals}
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in totals.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(offset_window).alias(alias)
                for name, alias in offset_columns.items()
            ),
        )
        .dropna(subset=list(offset_columns.values()))
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        name: F.sum(amount).over(running_window)
        + coalesce(offset_columns[name], lit(0))
        for name, amount in totals.items()
    }
    # Only a partition's first group can start in an earlier one, so `offsets` has at most one row per partition.
    joined = join_null_safe(partitioned, broadcast(offsets), keys, "left")
    return joined.withColumns(cumulative_sums).drop(*offset_columns.values())


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a `position` column with the 1-based global row number in the given order."""
    return running_totals(df, {"position": lit(1)}, order_by).select(
        "position", *df.columns
    )


def top_n_with_position(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows with their `position`. Each task emits only its local top `n`."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def exact_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics: each group's values at the given 1-based ranks in ascending order.

    `rank_fns` maps each output column to a function that takes the group size and returns the target rank.
    """
    value_counts = df.groupBy(*keys, value_column).agg(count("*").alias("_copies"))
    cumulative_counts = running_totals(
        value_counts, {"_reached": col("_copies")}, [value_column], keys
    )
    group_sizes = cumulative_counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))

    def value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            col("_reached") - col("_copies") + 1, col("_reached")
        )
        return F.max(when(contains_rank, col(value_column)))

    agg_exprs = (
        value_at_rank(rank_fn(col("_size"))).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    return (
        join_null_safe(cumulative_counts, group_sizes, keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
