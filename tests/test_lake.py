"""Tests for lakehouse table overwrites, upserts and appends, including interrupted writes."""

from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import list_data_files, frame, collect_sorted_rows
from tillhouse import Lakehouse
from tillhouse.errors import TableError
from tillhouse.sources import lake as lake_module
from tillhouse.sources.catalog import with_catalog_registration, register_tables
from tillhouse.sources.location import Location
from tillhouse.sources.scratch import materialize, scratch_scope

SCHEMA = "part string, id int, value string"
ROWS = [(None, 1, "a"), ("007", None, "b"), ("007", 2, "c"), ("x", 3, "d")]


def test_overwrite_replaces_schema_and_all_data_files(spark, lake):
    lake.write("silver.t", frame(spark, SCHEMA, ROWS), partition_by=["part"])
    old_files = list_data_files(lake, "silver.t")
    assert (
        collect_sorted_rows(lake.read("silver.t").select("part", "id", "value")) == ROWS
    )

    assert lake.write("silver.t", spark.range(2)) == ("silver.t", 2, 1)
    assert lake.read("silver.t").dtypes == [("id", "bigint")]
    assert not old_files & list_data_files(lake, "silver.t")


def create_failing_df(spark):
    return (
        spark.range(9)
        .where(assert_true(col("id") < 8, "broken").isNull())
        .toDF("other")
    )


def test_failed_write_preserves_previous_version_and_cleans_up_staging(spark, lake):
    with pytest.raises(Exception, match="broken"):
        lake.write("gold.t", create_failing_df(spark))
    with pytest.raises(TableError, match="missing or half-written"):
        lake.read("gold.t")

    lake.write("gold.t", spark.range(2))
    with pytest.raises(Exception, match="broken"):
        lake.write("gold.t", create_failing_df(spark))
    assert lake.read("gold.t").columns == ["id"] and collect_sorted_rows(
        lake.read("gold.t")
    ) == [(0,), (1,)]
    assert (lake.root / "gold/_staging/t").names() == []


def test_overwrite_can_read_from_its_target_and_retains_previous_version(spark, lake):
    lake.write("gold.t", spark.range(2))
    assert lake.write(
        "gold.t", lake.read("gold.t").withColumn("next", col("id") + 1)
    ) == ("gold.t", 2, 2)
    assert collect_sorted_rows(lake.read("gold.t")) == [(0, 1), (1, 2)]
    assert collect_sorted_rows(lake.read_previous("gold.t")) == [(0,), (1,)]


def test_upsert_rewrites_only_changed_partitions(spark, lake):
    lake.upsert("silver.t", frame(spark, SCHEMA, ROWS), ["id"], ["part"])
    unchanged_files = {
        file for file in list_data_files(lake, "silver.t") if "part=x" in file
    }
    for _ in range(2):
        lake.upsert(
            "silver.t",
            frame(spark, SCHEMA, [("007", None, "B"), (None, 5, "e"), ("new", 6, "f")]),
            ["id"],
        )
        assert [
            value
            for (value,) in collect_sorted_rows(lake.read("silver.t").select("value"))
        ] == list("Bacdef")
    assert unchanged_files and unchanged_files <= list_data_files(lake, "silver.t")


@pytest.mark.parametrize("partition_by", [[], ["part"]])
@pytest.mark.parametrize("whole", [True, False], ids=["overwrite", "upsert"])
def test_write_is_atomic_when_interrupted_at_any_rename(
    spark, lake, monkeypatch, whole, partition_by
):
    changes = [("007", 2, "C"), ("y", 4, "e")]
    original_move = Location.move_to
    outcomes = []
    new_rows = changes if whole else [*ROWS[:2], changes[0], ROWS[3], changes[1]]

    def apply_changes(table):
        changes_df = frame(spark, SCHEMA, changes)
        return (
            lake.write(table, changes_df)
            if whole
            else lake.upsert(table, changes_df, ["id"])
        )

    def move_or_interrupt(source, target):
        if next(move_counter) == len(outcomes):
            raise KeyboardInterrupt
        original_move(source, target)

    for table in (f"silver.t{index}" for index in count()):
        lake.write(table, frame(spark, SCHEMA, ROWS), partition_by)
        move_counter = count()
        with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
            patch.setattr(Location, "move_to", move_or_interrupt)
            apply_changes(table)
            break
        outcomes.append([ROWS, new_rows].index(collect_sorted_rows(lake.read(table))))
        apply_changes(table)
        assert collect_sorted_rows(lake.read(table)) == new_rows
    assert outcomes == sorted(outcomes) and set(outcomes) == {0, 1}


def test_upserts_and_deletes_rewrite_only_affected_files_in_one_pass(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "ROWS_PER_FILE", (100, 100))
    lake.upsert("silver.t", spark.range(1000).withColumn("value", lit(0)), ["id"])
    files_before = list_data_files(lake, "silver.t")
    original_save = lake_module._save
    written_counts = []
    monkeypatch.setattr(
        lake_module,
        "_save",
        lambda df, *args: (written_counts.append(df.count()), original_save(df, *args)),
    )

    lake.upsert("silver.t", spark.range(995, 1020).withColumn("value", lit(1)), ["id"])
    lake.delete_keys("silver.t", spark.range(3), ["id"])
    lake.delete_where("silver.t", col("id") == 500)
    assert (
        len(files_before),
        len(files_before - list_data_files(lake, "silver.t")),
    ) == (10, 3)
    assert len(written_counts) == 3 and sum(written_counts) < 400
    assert collect_sorted_rows(lake.read("silver.t")) == [
        (n, int(n >= 995)) for n in range(3, 1020) if n != 500
    ]


def test_upsert_from_multiple_tasks_writes_one_file_per_partition(spark, lake):
    lake.upsert(
        "silver.t",
        spark.range(0, 800, 1, 8).withColumn("part", col("id") % 8),
        ["id"],
        ["part"],
    )
    assert len(list_data_files(lake, "silver.t")) == 8


def test_upsert_batch_appends_changes_and_compacts_when_they_exceed_table_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "BATCHES_PER_COMPACTION", 2)
    expected, retained_batches = {}, []
    for batch_id, step in [(0, 1), (1, 500), (2, 700), (3, 1), (3, 1), (4, 900)]:
        lake.upsert_batch(
            "gold.t",
            spark.range(0, 5000, step).withColumn("value", lit(batch_id)),
            ["id"],
            batch_id,
        )
        expected |= dict.fromkeys(range(0, 5000, step), batch_id)
        assert collect_sorted_rows(lake.read("gold.t")) == list(expected.items())
        retained_batches.append(lake.batches("gold.t"))
    assert (
        retained_batches == [[0], [0, 1], [0, 1, 2], [3], [3], [3, 4]]
        and len(list_data_files(lake, "gold.t")) == 2
    )
    assert register_tables(lake, "log_") == ["log_gold.t_changes"]


def test_append_batch_is_idempotent(spark, lake):
    for batch_id in (0, 1, 1):
        lake.append_batch("bronze.t", spark.range(2), batch_id)
    assert collect_sorted_rows(lake.read("bronze.t")) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    lake.write("bronze.t", spark.range(2))
    with pytest.raises(TableError, match="written as a whole"):
        lake.append_batch("bronze.t", spark.range(2), 2)


def test_mounted_layers_are_read_only(spark, small_dir):
    lake = Lakehouse.temporary(spark, bronze=small_dir)
    assert lake.read("bronze.grocery_aisles").count() > 0
    with pytest.raises(TableError, match="read-only"):
        lake.write("bronze.new_table", spark.range(1))


@pytest.mark.parametrize(
    "name", ["orders", "raw.orders", "gold.", "gold.../../x", "gold.a/b"]
)
def test_rejects_invalid_table_names_and_path_traversal(spark, lake, name):
    with pytest.raises(TableError, match="not a table name"):
        lake.write(name, spark.range(1))


def test_sql_resolves_tables_when_root_path_contains_glob_characters(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "a [b] {c}"))
    lake.write("gold.numbers", spark.range(4))
    assert collect_sorted_rows(lake.sql("SELECT sum(id) FROM gold_numbers")) == [(6,)]


def test_registered_tables_are_queryable_and_reregistration_updates_schema(spark, lake):
    lake.write("silver.t", frame(spark, SCHEMA, ROWS), partition_by=["part"])
    lake.write("gold.t", spark.range(0))
    assert register_tables(lake, "shop_") == ["shop_silver.t", "shop_gold.t"]
    assert (
        collect_sorted_rows(spark.sql("SELECT part, id, value FROM shop_silver.t"))
        == ROWS
    )
    assert spark.table("shop_gold.t").count() == 0

    lake.write("gold.t", spark.range(2).toDF("number"))
    register_tables(lake, "shop_")
    assert collect_sorted_rows(spark.sql("SELECT number FROM shop_gold.t")) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(lake.read("silver.t")) == ROWS


def test_catalog_table_refreshes_automatically_after_each_write(spark, lake):
    lake = with_catalog_registration(lake, "live_")
    for write in (
        lambda: lake.write("gold.t", spark.range(2)),
        lambda: lake.write("gold.t", spark.range(5)),
        lambda: lake.write("gold.t", frame(spark, SCHEMA, ROWS), ["part"]),
        lambda: lake.upsert(
            "gold.t", frame(spark, SCHEMA, [("new", 9, "z"), ("x", 3, "D")]), ["id"]
        ),
    ):
        write()
        assert collect_sorted_rows(
            spark.table("live_gold.t").select(lake.read("gold.t").columns)
        ) == collect_sorted_rows(lake.read("gold.t"))


def test_registration_does_not_replace_managed_tables(spark, lake):
    spark.sql("CREATE SCHEMA owned_gold")
    spark.range(3).write.saveAsTable("owned_gold.t")
    lake.write("gold.t", spark.range(1))
    with pytest.raises(TableError, match="of its own"):
        register_tables(lake, "owned_")
    with pytest.raises(TableError, match="of its own"):
        with_catalog_registration(lake, "owned_").write("gold.t", spark.range(2))
    assert (spark.table("owned_gold.t").count(), lake.read("gold.t").count()) == (3, 1)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(checkpoint_dir.removeprefix("file:")).as_uri() in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Location(spark, materialize(outer_df).inputFiles()[0])
        assert scratch_file.exists()
    Location(spark, str(tmp_path)).remove_if_temporary()
    assert not scratch_file.exists() and outer_df.count() == 3 and tmp_path.exists()
