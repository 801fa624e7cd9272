"""Detect and count changed rows while shuffling as few unchanged rows as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from tillhouse.operators.parallelism import repartition_by_row_count
from tillhouse.sources.scratch import materialize, scratch_scope

# Maximum number of 64-bit words in a key bitmap, which bounds its broadcast size.
MARK_WORDS = 2**20


class KeyBitmap:
    """A bounded-size hash bitmap of the `column` values in `keys_df`, used to split a table without a shuffle.

    Rows with the same key always get the same result. Hash collisions cause a few false positives.
    The bitmap is materialized eagerly unless `lazy` is set, in which case the query that uses it computes it.
    """

    def __init__(self, keys_df: DataFrame, column: str, lazy: bool = False):
        bit_index = pmod(xxhash64(column), lit(64 * MARK_WORDS))
        word_index = shiftright(bit_index, 6)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        words = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        self._words = broadcast(words if lazy else materialize(words))
        self._is_marked = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )

    def marked(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._is_marked, "left_semi")

    def marked_or(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Return the rows that match the bitmap or satisfy `condition`, in a single pass."""
        joined = rows.join(self._words, self._is_marked, "left")
        return joined.where(col("_word").isNotNull() | condition).drop("_word", "_bits")

    def unmarked(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._is_marked, "left_anti")


@scratch_scope()
def count_changes(
    old_df: DataFrame, new_df: DataFrame, group_key: str | None = None
) -> tuple[int, int, int, int]:
    """Return the old, new, removed and added row counts.

    Duplicates are matched one to one, and comparison is null-safe. `group_key` names a column whose rows tend to
    change together. If it is given, groups with the same row count and 64-bit checksum on both sides are treated as
    unchanged, and only the rest are compared row by row.
    """
    combined = old_df.withColumn("_side", lit(-1)).unionByName(
        new_df.withColumn("_side", lit(1)), True
    )
    if group_key:
        combined = _filter_changed_groups(combined, new_df.columns, group_key)
    net_counts = combined.groupBy(new_df.columns).agg(F.sum("_side").alias("_surplus"))
    (added_count,) = net_counts.selectExpr(
        "coalesce(sum(greatest(_surplus, 0)), 0)"
    ).first()
    old_count = old_df.count()
    new_count = new_df.count()
    return old_count, new_count, old_count + added_count - new_count, added_count


def _filter_changed_groups(
    combined: DataFrame, columns: list[str], group_key: str
) -> DataFrame:
    """Return all rows of the groups that differ between the two sides, plus a few bitmap false positives."""
    digest, sign = col("_digest"), col("_side")
    # Sum the high and low 32 bits of the digest separately to avoid overflow.
    terms = (
        sign,
        sign * shiftright(digest, 32),
        sign * shiftright(shiftleft(digest, 32), 32),
    )
    has_changed = greatest(*(F.sum(term) != 0 for term in terms))
    groups = combined.withColumn("_digest", _digest(columns)).groupBy(group_key)
    changed_groups = materialize(
        groups.agg(has_changed.alias("_differs"), count("*").alias("_rows")).where(
            "_differs"
        )
    )
    (row_count,) = changed_groups.agg(F.sum("_rows")).first()
    return repartition_by_row_count(
        KeyBitmap(changed_groups, group_key).marked(combined),
        row_count or 0,
        *_non_float_columns(combined, columns)
    )


def _digest(columns: list[str]) -> Column:
    """Return a row hash. Null flags are included because Spark's hash functions skip nulls."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def _non_float_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Return the non-floating-point columns, or all of `columns` if there are none.

    Spark normalises floating-point keys before grouping, so partitioning by them would cause a second shuffle.
    """
    dtypes = dict(df.dtypes)
    return [
        name for name in columns if dtypes[name] not in ("float", "double")
    ] or columns
