"""Tests that table diffs produce exact change counts while skipping comparison of most unchanged rows."""

import pytest
from pyspark.sql.functions import lit

from tests.support import frame, collect_sorted_rows
from tillhouse.operators import differences
from tillhouse.operators.differences import count_changes

SCHEMA = "key bigint, a int, b int, amount double"


@pytest.mark.parametrize(
    ("group", "mark_words"), [(None, 1), ("key", 1), ("key", differences.MARK_WORDS)]
)
def test_count_changes_handles_duplicates_nulls_and_swapped_values(
    spark, monkeypatch, group, mark_words
):
    monkeypatch.setattr(differences, "MARK_WORDS", mark_words)
    unchanged_rows = [(key, 1, None, float("nan")) for key in (None, *range(200))]
    old_rows = [
        (1, None, 7, 1.0),
        *[(2, 5, 5, 1.0)] * 3,
        (3, 1, 2, 1.0),
        (3, 2, 1, 1.0),
        (4, 0, 0, 0.0),
    ]
    new_rows = [
        (1, 7, None, 1.0),
        (2, 5, 5, 1.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 1.0),
        (4, 0, 0, -0.0),
        (None, 0, 0, None),
    ]
    assert count_changes(
        frame(spark, SCHEMA, unchanged_rows + old_rows),
        frame(spark, SCHEMA, unchanged_rows + new_rows),
        group,
    ) == (208, 207, 5, 4)


def test_only_changed_groups_are_compared_row_by_row(spark):
    old_df = spark.range(50_000).selectExpr("id div 10 AS key", "id")
    combined_df = old_df.withColumn("_side", lit(-1)).union(
        old_df.where("id != 123").withColumn("_side", lit(1))
    )
    changed_groups_df = differences._filter_changed_groups(
        combined_df, old_df.columns, "key"
    )
    assert collect_sorted_rows(changed_groups_df.groupBy("key").count()) == [(12, 19)]
