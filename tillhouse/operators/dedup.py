"""Deterministic deduplication and key uniqueness checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from tillhouse.errors import DuplicateKeyError
from tillhouse.operators.joins import union_all


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit to each input partition before the shuffle, so a skewed group stays small.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_column) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. The result is deterministic if `order_by` breaks all ties."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record for each non-null key of a bronze table.

    File names start with their date, so the greatest source path is the latest. Ties go to the greatest column values.
    """
    value_columns = [
        name for name in df.columns if name not in keys and not name.startswith("_")
    ]
    order_by = [desc_nulls_last(name) for name in ("_source_file", *value_columns)]
    return keep_first(df.dropna(subset=keys), keys, order_by)


def require_unique(tables_by_key: Mapping[str, DataFrame]) -> None:
    """Raise `DuplicateKeyError` on duplicate ids, which would cause join fan-out.

    `tables_by_key` maps each id column to its table.
    """
    duplicates = union_all(
        table.groupBy(col(key).alias("id"))
        .count()
        .where("id IS NOT NULL AND count > 1")
        .select(lit(key).alias("key"), "id", "count")
        for key, table in tables_by_key.items()
    )
    examples = duplicates.orderBy("key", "id").take(5)
    if examples:
        details = "; ".join(
            f"{key} {value} is listed {count} times" for key, value, count in examples
        )
        raise DuplicateKeyError(f"ids must be unique, but {details}")
