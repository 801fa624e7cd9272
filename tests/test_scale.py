"""Scalability tests for query plans, partition sizes, data skipping and checkpoint locations."""

import re
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_name,
    spark_partition_id,
    when,
)

from tests.awkward import LONG_MAX, LONG_MIN
from tests.support import frame, collect_sorted_rows, count_scanned_rows
from tillhouse import open_raw_zone
from tillhouse.analytics.baskets import department_aisle_rollup
from tillhouse.errors import TillhouseError
from tillhouse.operators import differences, joins, parallelism
from tillhouse.operators.columns import utc_now
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import (
    filter_affected_partitions,
    join_strategy,
    measured,
    build_data_skipping_filter,
)
from tillhouse.operators.parallelism import (
    TASK_COLUMN,
    repartition_groups_round_robin,
    task_count,
)
from tillhouse.operators.similarity import bucket_pairs
from tillhouse.plans import marts
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.plans.fact import (
    best_copies,
    deduplicate_and_partition_by_order,
    join_lines_with_orders,
    load_order_lines,
    load_purchases,
    union_lines,
)
from tillhouse.plans.sales import PARSERS, clean_sales, load_clean_sales
from tillhouse.plans.silver import write_clean_sales
from tillhouse.plans.tables import CLEAN_SALES
from tillhouse.sources.delimited import parse_feed_records, build_file_layouts
from tillhouse.sources.feeds import PRIOR_LINES, SALES, TRAIN_LINES
from tillhouse.sources.scratch import get_checkpoint_folder
from tillhouse.streaming import top_products


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_raw_load_avoids_shuffle_and_pushes_down_feed_filter(spark, small_dir, plan_of):
    lines = open_raw_zone(spark, small_dir).lines([PRIOR_LINES.pattern])
    plan = plan_of(
        parse_feed_records(
            lines, build_file_layouts(lines, [PRIOR_LINES]), PRIOR_LINES, utc_now()
        ),
        "formatted",
    )
    assert not re.search(r"\bExchange", plan)
    assert "StringStartsWith(file_path,order_products_prior/)" in plan


def test_clean_sales_parses_each_column_once_and_shuffles_once(
    spark, small_dir, plan_of
):
    plan = plan_of(load_clean_sales(spark, small_dir))
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (len(PARSERS), 1)


def create_sales_with_units(spark, num_rows: int, units_expr: str):
    """Create bronze sales rows that differ only in `units_sold`, with null discount and segment."""
    column_exprs = {
        "sale_date": "'2024-01-01'",
        "product_category": "'Toys'",
        "price": "5",
        "units_sold": units_expr,
    }
    column_exprs |= {"_ingest_ts": "'2024-01-02'", "_source_file": "'sales.csv'"}
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in SALES.table_columns.items()
    )
    return spark.range(num_rows).selectExpr(*columns)


def test_sales_are_deduplicated_in_bounded_partitions_after_single_shuffle(
    spark, lake, plan_of, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 2000)
    lake.write(SALES.table, create_sales_with_units(spark, 8000, "id % 6000 + 1"))
    assert write_clean_sales(lake) == {SALES.table: 8000, CLEAN_SALES: 6000}
    assert (
        max(
            count
            for _, count in lake.read(CLEAN_SALES)
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        < 500
    )
    _, before_shuffle = plan_of(clean_sales(lake.read(SALES.table), 8000)).split(
        "Exchange"
    )
    assert "Aggregate" not in before_shuffle


def test_skewed_sales_are_partially_deduplicated_before_shuffle(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 1000)
    sales = clean_sales(
        create_sales_with_units(spark, 10_000, "greatest(id, 1999)"), 10_000
    )
    assert re.search(r"Exchange.*\n.*HashAggregate", plan_of(sales))
    assert sales.count() == 8001


def test_row_count_hint_does_not_change_clean_sales_on_edge_cases(spark, awkward_dir):
    (bronze,) = read_bronze_folder(spark, awkward_dir, SALES)
    for df in (bronze.union(bronze), bronze.limit(0)):
        assert collect_sorted_rows(clean_sales(df, df.count())) == collect_sorted_rows(
            clean_sales(df)
        )


def test_order_lines_are_partially_deduplicated_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        best_copies(
            union_lines(*read_bronze_folder(spark, small_dir, PRIOR_LINES, TRAIN_LINES))
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("hot_order", [False, True])
def test_sort_merge_join_shuffles_lines_once_or_splits_skewed_order(
    spark, plan_of, hot_order
):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    order_id_expr = f"if({hot_order} AND id % 3 > 0, 0, id div 10) AS order_id"
    lines = session.range(90_000).selectExpr(
        order_id_expr, "id AS product_id", "id % 7 AS add_to_cart_order"
    )
    lines = lines.selectExpr("*", "product_id % 2 AS reordered", "false AS from_train")
    orders = session.range(9_000).selectExpr(
        "id AS order_id", "id AS user_id", "1D AS days_since_prior_order"
    )
    catalogue = measured(session.range(90_000).toDF("product_id"))
    fact = join_lines_with_orders(lines, orders, "merge").join(catalogue, "product_id")

    assert len(fact.collect()) == 90_000
    plan = plan_of(fact).partition("Initial Plan")[0]
    shuffle_keys = [
        re.findall(r"(\w+)#", match)
        for match in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert (
        sorted(shuffle_keys)
        == [["order_id"]] * 2 + [["order_id", "product_id"]] * hot_order
    )
    assert ("skew=true" in plan) == hot_order


def get_max_partition_rows(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_order_join_with_row_count_hint_bounds_partitions_and_sorts_each_side_once(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 1000)
    lines = spark.range(40_000).selectExpr(
        "id div 10 AS order_id", "id % 9 AS product_id", "id AS add_to_cart_order"
    )
    lines = lines.selectExpr("*", "0 AS reordered", "false AS from_train")
    orders = spark.range(4_000).selectExpr(
        "id AS order_id", "id AS user_id", "1D AS days_since_prior_order"
    )
    fact = join_lines_with_orders(lines, orders, "merge", 40_000)
    assert fact.count() == 36_000 and get_max_partition_rows(fact) < 1500
    assert plan_of(fact).count("Sort [") == 2


def test_load_order_lines_bounds_partition_size(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 3000)
    assert get_max_partition_rows(load_order_lines(spark, medium_dir)) < 6000


def test_skewed_order_is_deduplicated_before_repartitioning(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 1000)
    lines = spark.range(10_000).selectExpr(
        "if(id < 9000, 0, id) AS order_id", "id % 5 AS product_id"
    )
    baskets = deduplicate_and_partition_by_order(lines, lambda df: df.distinct())
    assert re.search(r"REPARTITION_BY_NUM.*\n.*HashAggregate", plan_of(baskets))
    assert baskets.count() == 1005


def test_only_first_cart_line_candidates_are_ranked(spark, monkeypatch):
    ranked_counts = []

    def count_and_keep_first(lines, *args):
        ranked_counts.append(lines.count())
        return keep_first(lines, *args)

    monkeypatch.setattr(marts, "keep_first", count_and_keep_first)
    ids = spark.range(1, 10_000)
    fact = ids.selectExpr(
        "id div 10 AS order_id", "id % 10 + 1 AS add_to_cart_order", "id AS product_id"
    )
    fact = fact.selectExpr(
        "*",
        "0 AS order_dow",
        "9 AS order_hour_of_day",
        "string(add_to_cart_order) AS department",
    )
    assert collect_sorted_rows(marts.orders_by_dow_hour(fact)) == [
        (0, "Sunday", 9, 1000, 2)
    ]
    # Order 0 has no line at cart position 1, so all nine of its lines are ranked.
    assert ranked_counts == [999 + 9]


@pytest.mark.parametrize("mark_words", [1, differences.MARK_WORDS])
def test_selects_first_cart_line_with_missing_null_duplicate_or_negative_positions(
    spark, monkeypatch, mark_words
):
    monkeypatch.setattr(differences, "MARK_WORDS", mark_words)
    carts = [
        [(1, 7, "first"), (2, 1, "later"), (None, 2, "later")],
        [(3, 7, "first"), (4, 1, "later"), (None, 2, "later")],
        [(None, 1, "first"), (None, 2, "later")],
        [(-2, 7, "first"), (0, 1, "later"), (1, 2, "later")],
        [(1, None, "first"), (1, None, "first"), (1, 2, "later")],
        [(2, 1, None), (5, 2, "later")],
    ]
    orders = [(None, carts[1]), *enumerate(carts * 20)]
    schema = (
        "order_id bigint, add_to_cart_order int, product_id bigint, department string"
    )
    fact = frame(
        spark,
        schema,
        [(order_id, *line) for order_id, cart in orders for line in reversed(cart)],
    )
    fact = fact.selectExpr("*", "0 AS order_dow", "int(null) AS order_hour_of_day")
    assert collect_sorted_rows(marts.orders_by_dow_hour(fact)) == [
        (0, "Sunday", None, len(orders), 1)
    ]
    assert collect_sorted_rows(marts.orders_by_dow_hour(fact.limit(0))) == []


def test_rollup_aggregates_customers_before_expand(spark, small_dir, plan_of):
    (expand_input,) = re.findall(
        r"\) Expand\nInput (.*)",
        plan_of(department_aisle_rollup(spark, small_dir), "formatted"),
    )
    assert "user_id" not in expand_input


def test_load_purchases_bounds_partition_size_and_shuffles_lines_once(
    scattered, medium_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 3000)
    monkeypatch.setattr(
        joins,
        "join_strategy",
        lambda df: "merge" if "order_id" in df.columns else "broadcast",
    )
    purchases = load_purchases(scattered, medium_dir)
    assert get_max_partition_rows(purchases) < 6000
    assert (
        plan_of(purchases.groupBy("order_id").count()).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_header_detection_pushes_down_line_number_filter(spark, medium_dir, plan_of):
    zone = open_raw_zone(spark, medium_dir)
    leading_lines = zone.leading_lines()
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(line_no,1\)",
        plan_of(leading_lines, "formatted"),
    )
    assert leading_lines.count() < zone.lines().count() / 5


def test_bucket_pairs_returns_distinct_pairs_using_only_id_and_size(spark):
    bucket_rows = [
        (set_id, size, bucket)
        for set_id, size in ((1, 20), (2, 10), (3, 9))
        for bucket in range(5)
    ]
    pairs = bucket_pairs(
        frame(spark, "id bigint, size int, bucket bigint", bucket_rows), Fraction(1, 2)
    )
    assert collect_sorted_rows(pairs) == [(2, 1), (3, 2)]


def test_data_skipping_filter_isolates_late_file_name(spark, lake):
    file_names = spark.range(10_000).select(
        "id", format_string("sales/%05d.csv", "id").alias("name")
    )
    lake.write("silver.t", file_names)
    assert (
        lake.read("silver.t")
        .where(
            build_data_skipping_filter(file_names.where("id = 3 OR id >= 9900"), "name")
        )
        .count()
        == 101
    )


def test_count_customers_for_new_top_product_avoids_full_scan(spark, lake):
    pairs = spark.range(500_000).selectExpr("id % 1000 AS product_id", "id AS user_id")
    lake.upsert_batch(top_products.PRODUCT_CUSTOMERS, pairs, pairs.columns, 0)
    customer_counts = top_products.count_customers(lake, [417])
    assert count_scanned_rows(customer_counts) < 70_000 and collect_sorted_rows(
        customer_counts
    ) == [(417, 500)]


def test_report_prunes_columns_and_does_not_force_broadcast(
    scattered, small_dir, plan_of
):
    plan = plan_of(
        load_purchases(scattered, small_dir).groupBy("user_id").count(), "formatted"
    )
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {"order_id", "product_id", "user_id"}
    assert "Broadcast" not in plan


def test_join_strategy_uses_uncompressed_size(spark, scattered, lake):
    lake.write(
        "silver.t", spark.range(100).withColumn("text", when(col("id") > 0, "é" * 5000))
    )
    assert [
        join_strategy(lake.read("silver.t"), threshold)
        for threshold in (990_000, 1_000_000)
    ] == ["merge", "broadcast"]
    assert join_strategy(spark.range(0)) == "broadcast"
    assert join_strategy(scattered.range(1)) == "merge"


def test_data_skipping_filter_skips_rows_between_late_and_recent_ids(
    spark, lake, plan_of
):
    lake.write("silver.t", spark.range(10_000))
    changes = frame(
        spark, "id bigint", [(None,), (3,), *((n,) for n in range(9_900, 10_000))]
    )
    filtered = lake.read("silver.t").where(build_data_skipping_filter(changes, "id"))
    assert collect_sorted_rows(filtered) == collect_sorted_rows(changes.dropna())
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(id,3\)", plan_of(filtered, "formatted")
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", []),
        ("bigint", [None]),
        ("bigint", [LONG_MAX, LONG_MAX - 1]),
        ("bigint", [LONG_MIN, 0, LONG_MAX]),
        ("string", [None, "", "～", "😀", "it's", *map(str, range(50))]),
    ],
)
def test_data_skipping_filter_covers_all_non_null_keys(spark, kind, values):
    changes = frame(spark, f"key {kind}", [(value,) for value in values])
    assert collect_sorted_rows(
        changes.where(build_data_skipping_filter(changes, "key"))
    ) == collect_sorted_rows(changes.dropna())


def test_unaffected_partitions_are_pruned(spark, lake, plan_of):
    lake.write(
        "gold.t",
        spark.range(6).selectExpr("id", "id % 2 AS year", "id % 3 AS month"),
        ["year", "month"],
    )
    affected = filter_affected_partitions(
        lake.read("gold.t"),
        frame(spark, "year int, month int", [(1, 2)]),
        ["year", "month"],
    )
    assert collect_sorted_rows(affected) == [(5, 1, 2)]
    assert re.search(r"PartitionFilters: .*1/2", plan_of(affected, "formatted"))


def test_round_robin_assigns_one_group_per_partition_in_single_shuffle(spark, plan_of):
    num_tasks = task_count(spark)
    repartitioned = repartition_groups_round_robin(
        spark.range(num_tasks), col("id"), num_tasks
    )
    assert collect_sorted_rows(repartitioned.select(spark_partition_id())) == [
        (task,) for task in range(num_tasks)
    ]
    assert (
        plan_of(repartitioned.groupBy(TASK_COLUMN, "id").count()).count("Exchange") == 1
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
