"""Row-level reconciliation of the published gold tables against their silver source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from tillhouse.errors import ControlTotalError
from tillhouse.operators.joins import union_all
from tillhouse.plans.gold import MARTS
from tillhouse.sources.lake import Lakehouse


def reconcile_gold(lake: Lakehouse) -> DataFrame:
    """Compare each stored gold table with the rows recomputed from current silver data. No table is modified.

    Rows are matched on the table's key and compared on all business columns with null-safe equality. A column
    missing from the stored table is treated as null, and a key that is stored twice counts as one extra row.
    """
    return union_all(
        _reconcile_table(
            table, lake.read(table), mart.build(lake.read(mart.source)), mart.key
        )
        for table, mart in MARTS.items()
    )


def verify_gold(lake: Lakehouse) -> None:
    """Raise `ControlTotalError` if any gold table has missing, extra or changed rows relative to silver."""
    failures = [
        f"{row.table_name} has {row.stored_rows} rows where silver gives {row.expected_rows}: "
        f"{row.missing_rows} missing, {row.extra_rows} extra, {row.changed_rows} changed"
        for row in reconcile_gold(lake).where("is_behind").collect()
    ]
    if failures:
        raise ControlTotalError("; ".join(sorted(failures)))


def _reconcile_table(
    table: str, stored_df: DataFrame, expected_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    row_struct = struct(*expected_df.columns)
    is_stored = col("_is_stored").isNotNull()
    grouped = expected_df.unionByName(
        stored_df.withColumn("_is_stored", lit(True)), allowMissingColumns=True
    ).groupBy(key_columns)
    key_stats = grouped.agg(
        count_if(is_stored).alias("stored"),
        count_if(~is_stored).alias("expected"),
        (F.min(row_struct) != F.max(row_struct)).alias("differs"),
    )
    counts = key_stats.selectExpr(
        f"'{table.removeprefix('gold.')}' AS table_name",
        "coalesce(sum(stored), 0) AS stored_rows",
        "coalesce(sum(expected), 0) AS expected_rows",
        "count_if(stored = 0) AS missing_rows",
        "coalesce(sum(greatest(stored - expected, 0)), 0) AS extra_rows",
        "count_if(differs AND expected > 0) AS changed_rows",
    )
    return counts.withColumn(
        "is_behind", expr("missing_rows + extra_rows + changed_rows > 0")
    )
