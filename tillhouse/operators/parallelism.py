"""Repartitioning helpers for data that is small in bytes but expensive to process."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

TASK_COLUMN = "_task"

# A task can sort or aggregate this many rows in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000

_SAMPLES_PER_TASK = 100


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully use the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into `task_count` partitions. The explicit count stops AQE from coalescing them by size."""
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_by_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, targeting at most `ROWS_PER_TASK` rows per partition given the row count `rows`.

    The partition count is a multiple of the core count, so tasks run in full waves. AQE sizes partitions by
    compressed bytes, which would put enough narrow rows in one task to cause a spill.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(1, math.ceil(rows / ROWS_PER_TASK / cores)), *keys
    )


def has_hot_key(df: DataFrame, rows: int, key: str) -> bool:
    """Estimate from a sample whether any value of `key`, including null, has more than `ROWS_PER_TASK` rows."""
    if rows <= ROWS_PER_TASK:
        return False
    sample_counts = (
        df.select(key)
        .sample(_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
        .groupBy(key)
        .count()
    )
    return not sample_counts.where(col("count") > _SAMPLES_PER_TASK).isEmpty()


def repartition_groups_round_robin(
    df: DataFrame, number: Column, max_tasks: int
) -> DataFrame:
    """Assign groups to partitions round-robin by group `number`, avoiding the imbalance of hash partitioning.

    A subsequent groupBy that includes the added `_task` column needs no further shuffle.
    """
    num_tasks = min(max_tasks, task_count(df.sparkSession))
    return df.withColumn(
        TASK_COLUMN, pmod(number, lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, TASK_COLUMN)
