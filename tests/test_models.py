"""Tests for model accuracy on held-out data, label leakage and robustness to edge cases."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, frame, collect_sorted_rows, run_sql
from tillhouse.models import (
    aisles,
    forecast,
    recommendations,
    reorders,
    segments,
    substitutes,
    units,
)
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.plans.fact import load_purchases
from tillhouse.plans.sales import load_clean_sales
from tillhouse.plans.silver_sql import CLEAN_SALES, ORDER_FACT
from tillhouse.sources.feeds import AISLES, PRODUCTS, SALES


def table(data_dir, query) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def test_units_model(spark, lake, any_dir, medium_dir):
    result = units.train_units_model(lake, load_clean_sales(spark, any_dir))
    holdout_query = f"SELECT {', '.join(SALES.columns)} FROM ({CLEAN_SALES}) WHERE sale_date >= '2024-10-01'"
    assert_same_rows(result.drop("predicted_units"), run_sql(any_dir, holdout_query))
    scored_pdf = result.toPandas()
    assert scored_pdf.predicted_units.between(0, np.inf, inclusive="left").all()

    if any_dir == medium_dir:
        train_pdf = table(
            any_dir, f"FROM ({CLEAN_SALES}) WHERE sale_date < '2024-10-01'"
        )
        baseline = scored_pdf.product_category.map(
            train_pdf.groupby("product_category").units_sold.mean()
        )
        mae_values = [
            (predicted - scored_pdf.units_sold).abs().mean()
            for predicted in (scored_pdf.predicted_units, baseline)
        ]
        assert mae_values[0] <= 0.8 * mae_values[1]
        assert list(lake.read("gold.units_sold_quality").first()[:2]) == pytest.approx(
            mae_values
        )
        assert_same_rows(
            units.predict_units(
                lake.read(units.MODEL_TABLE), result.drop("predicted_units")
            ),
            result,
        )


def test_units_model_ignores_holdout_labels_and_handles_minimal_training_data(
    spark, lake, awkward_dir
):
    sales_df = load_clean_sales(spark, awkward_dir)
    is_holdout = col("sale_date") >= units.FIRST_TEST_DAY

    def train_and_predict(df):
        return units.train_units_model(lake, df).select("predicted_units")

    altered_labels_df = sales_df.withColumn(
        "units_sold", when(is_holdout, 77).otherwise(col("units_sold"))
    )
    assert np.allclose(
        collect_sorted_rows(train_and_predict(altered_labels_df)),
        collect_sorted_rows(train_and_predict(sales_df)),
    )
    assert set(collect_sorted_rows(train_and_predict(sales_df.where(is_holdout)))) == {
        (None,)
    }
    single_example_df = sales_df.where(
        is_holdout | (col("sale_date") == date(2024, 4, 1))
    )
    assert np.allclose(collect_sorted_rows(train_and_predict(single_example_df)), 5)


@pytest.mark.parametrize("categories", [400, 5000])
def test_units_model_stays_accurate_with_high_cardinality_categories(spark, categories):
    sales_df = spark.range(categories * 20).selectExpr(
        f"string(id % {categories}) AS product_category",
        f"int(1 + pmod(hash(id % {categories}), 30)) AS units_sold",
        "double(5 + id % 7) AS price",
        "string(id % 3) AS customer_segment",
        "0D AS discount",
        "9D AS marketing_spend",
    )
    predictions_df = units.predict_units(units.fit_units_model(sales_df), sales_df)
    assert (
        predictions_df.selectExpr("avg(abs(predicted_units - units_sold))").first()[0]
        < 0.15
    )


def test_forecast(spark, any_dir, medium_dir):
    result = (
        forecast.category_units_forecast(spark, any_dir)
        .toPandas()
        .set_index(["product_category", "sale_date"])
    )
    daily_units = (
        table(any_dir, CLEAN_SALES)
        .groupby(["product_category", "sale_date"])
        .units_sold.sum()
        .to_dict()
    )
    forecast_start = date(2024, 12, 1)
    history = {
        key: units_sold
        for key, units_sold in daily_units.items()
        if key[1] < forecast_start
    }
    categories = {category for category, _ in history}
    keys = [
        (category, forecast_start + timedelta(days=n))
        for category in categories
        for n in range(28)
    ]
    assert len(result) == len(keys) and result.actual_units.to_dict() == {
        key: daily_units.get(key, 0) for key in keys
    }
    assert result.forecast_units.between(0, np.inf, inclusive="left").all()

    if any_dir == medium_dir:
        daily_means = (
            pd.Series(history).groupby(level=0).sum()
            / (forecast_start - min(day for _, day in history)).days
        )
        seasonal_naive = [
            daily_units.get(
                (
                    category,
                    forecast_start
                    + timedelta(days=(day - forecast_start).days % 7 - 7),
                ),
                0,
            )
            for category, day in result.index
        ]
        forecasts = (
            result.forecast_units,
            seasonal_naive,
            [daily_means[category] for category, _ in result.index],
        )
        model_rmse, *baseline_rmses = (
            np.sqrt(np.mean((result.actual_units - predicted) ** 2))
            for predicted in forecasts
        )
        assert model_rmse <= min(baseline_rmses)


def test_forecast_reproduces_weekly_seasonality_and_ignores_holdout_data(spark):
    days = [date(2024, 12, 1) + timedelta(days=n) for n in range(-700, 28)]
    rows = [
        ("Lamps", day, 10 * day.isoweekday() if day < date(2024, 12, 1) else 9999)
        for day in days
    ]
    result = forecast.forecast_units(
        frame(spark, "product_category string, sale_date date, units_sold int", rows)
    )
    for row in result.collect():
        assert row.forecast_units == pytest.approx(
            10 * row.sale_date.isoweekday(), abs=0.5
        )


def test_reorder_model(spark, lake, any_dir, medium_dir):
    result = reorders.train_reorder_model(lake, load_purchases(spark, any_dir))
    labels_query = f"""
        SELECT user_id, product_id, count(*) FILTER (WHERE eval_set = 'prior') AS times_bought,
               CASE WHEN bool_or(bool_or(eval_set = 'train')) OVER (PARTITION BY user_id)
                    THEN bool_or(eval_set = 'train')::INTEGER END AS label
        FROM ({ORDER_FACT}) GROUP BY user_id, product_id QUALIFY times_bought > 0"""
    assert_same_rows(result.drop("probability"), run_sql(any_dir, labels_query))
    scored_pdf = result.toPandas()
    assert scored_pdf.probability.between(0, 1).all()

    if any_dir == medium_dir:
        labelled_pdf = scored_pdf.dropna()
        positive_ranks = labelled_pdf.probability.rank()[labelled_pdf.label == 1]
        auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(labelled_pdf) - len(positive_ranks)
        )
        assert auc >= 0.75 and lake.read(
            "gold.reorder_quality"
        ).first().area_under_curve == pytest.approx(auc)


def test_customer_next_order_does_not_leak_into_their_reorder_probabilities(
    spark, lake, awkward_dir
):
    fact_df = load_purchases(spark, awkward_dir)
    is_target_user = col("user_id") == 3_000_000_000
    labels_removed_df = fact_df.where(
        ~is_target_user | ~col("eval_set").eqNullSafe("train")
    )
    scores_with_labels, scores_without_labels = (
        collect_sorted_rows(
            reorders.train_reorder_model(lake, df)
            .where(is_target_user)
            .select("product_id", "probability")
        )
        for df in (fact_df, labels_removed_df)
    )
    assert labels_removed_df.count() < fact_df.count() and np.allclose(
        scores_with_labels, scores_without_labels, atol=1e-9
    )


def test_recommendations(spark, lake, any_dir, medium_dir):
    result = recommendations.recommend(lake, load_purchases(spark, any_dir)).toPandas()
    result = result.sort_values(["user_id", "place"])
    fact_pdf = table(
        any_dir, f"SELECT DISTINCT user_id, product_id, eval_set FROM ({ORDER_FACT})"
    )
    history_pdf = fact_pdf[fact_pdf.eval_set == "prior"]
    holdout_pdf = fact_pdf[fact_pdf.eval_set == "train"]
    popular_products = list(
        history_pdf.product_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_user = dict(iter(result.groupby("user_id")))
    holdout_by_user = holdout_pdf.groupby("user_id").product_id.agg(set)
    hits = baseline_hits = 0
    for user, purchased in history_pdf.groupby("user_id").product_id.agg(set).items():
        baseline = [
            product
            for product in popular_products[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        user_recs = recs_by_user.pop(user, result[:0])
        assert (
            list(user_recs.place) == list(range(1, len(baseline) + 1))
            and user_recs.score.is_monotonic_decreasing
        )
        assert user_recs.product_id.is_unique and purchased.isdisjoint(
            user_recs.product_id
        )
        hits += len(holdout_by_user.get(user, set()) & set(user_recs.product_id))
        baseline_hits += len(holdout_by_user.get(user, set()) & set(baseline))
    assert (
        not recs_by_user
        and set(result.product_id) <= set(popular_products)
        and np.isfinite(result.score).all()
    )
    assert lake.read("gold.product_recommendations_quality").first()[:2] == (
        hits,
        baseline_hits,
    )
    if any_dir == medium_dir:
        assert hits > baseline_hits >= 100


def test_clusters(spark, lake, any_dir, medium_dir):
    result = segments.cluster_customers(lake, load_purchases(spark, any_dir)).toPandas()
    result = result.set_index("user_id").sort_index()
    fact_pdf = table(
        any_dir,
        f"SELECT user_id, coalesce(department_id, -1) AS department FROM ({ORDER_FACT})",
    )
    line_counts = pd.crosstab(fact_pdf.user_id, fact_pdf.department)
    assert (
        result.num_lines.to_dict() == line_counts.sum(axis=1).to_dict()
        and result.cluster.between(0, 7).all()
    )

    shares = line_counts.div(line_counts.sum(axis=1), axis=0)
    centroids = shares.groupby(result.cluster).mean()
    assert np.allclose(
        result.distance,
        np.linalg.norm(shares.values - centroids.loc[result.cluster].values, axis=1),
    )
    centroid_rows = lake.read(segments.CLUSTER_MEANS).fillna(-1).collect()
    assert len(centroid_rows) == centroids.size
    for row in centroid_rows:
        assert row.customers == (result.cluster == row.cluster).sum()
        assert row.mean_share == pytest.approx(
            centroids.loc[row.cluster, row.department_id]
        )

    if any_dir == medium_dir:
        assert (result.distance**2).sum() <= 0.5 * (
            (shares - shares.mean()) ** 2
        ).values.sum()
        min_distances = np.linalg.norm(
            shares.values[:, None] - centroids.values, axis=2
        ).min(axis=1)
        assert (result.distance <= min_distances + 1e-9).mean() >= 0.95


def test_aisle_suggestions(spark, any_dir, medium_dir):
    result = aisles.aisle_from_name(spark, any_dir)
    labels_query = """SELECT product_id, a.aisle_id AS known_aisle_id
               FROM grocery_products p LEFT JOIN grocery_aisles a ON p.aisle_id = a.aisle_id
               WHERE product_name IS NOT NULL"""
    assert_same_rows(result.drop("suggested_aisle_id"), run_sql(any_dir, labels_query))
    suggestions_pdf = result.toPandas()
    assert set(suggestions_pdf.suggested_aisle_id) <= set(
        table(any_dir, "FROM grocery_aisles").aisle_id
    )
    if any_dir == medium_dir:
        correct_count = (
            suggestions_pdf.suggested_aisle_id == suggestions_pdf.known_aisle_id
        ).sum()
        assert correct_count >= 0.7 * suggestions_pdf.known_aisle_id.count()


def test_aisle_suggestion_ignores_own_label_case_and_whitespace(spark, awkward_dir):
    products_df, aisles_df = read_bronze_folder(spark, awkward_dir, PRODUCTS, AISLES)

    def get_suggestions(aisle_id):
        name_variants = [
            (900, "Unique Quince Jam", aisle_id),
            (901, "  unique QUINCE   jam", aisle_id),
        ]
        variants_df = frame(
            spark,
            "product_id bigint, product_name string, aisle_id bigint",
            name_variants,
        )
        combined_df = products_df.unionByName(variants_df, allowMissingColumns=True)
        return collect_sorted_rows(
            aisles.suggest_aisles(combined_df, aisles_df)
            .where("product_id >= 900")
            .select("suggested_aisle_id")
        )

    assert len({*get_suggestions(2), *get_suggestions(5)}) == 1


def generate_random_baskets(spark, sample_extra_products=lambda rng: ()):
    """Generate baskets of four products sampled from 300 products across three aisles.

    Each random basket also includes the output of `sample_extra_products`. Product IDs of 1000 and above have no aisle.
    """
    rng = random.Random(4)
    random_lines = [
        (order, order, product, product % 3 if product < 1000 else None)
        for order in range(4000)
        for product in (*rng.sample(range(300), 4), *sample_extra_products(rng))
    ]
    repeat_purchase_lines = [
        (order, -order % 2, product, 0)
        for order in range(-60, 0)
        for product in (900 + order % 2, 902, 903)
    ]
    return frame(
        spark,
        "order_id bigint, user_id bigint, product_id bigint, aisle_id bigint",
        random_lines + repeat_purchase_lines,
    )


@pytest.mark.parametrize("block_size", [2, 1024])
def test_finds_injected_substitutes_with_or_without_an_aisle(spark, block_size):
    pastas = (300, 303, 306, 1000)
    sauce = 301
    cheese = 302

    def sample_pasta_meal(rng):
        return (rng.choice(pastas), sauce, cheese) if rng.random() < 0.05 else ()

    result = substitutes.find_substitutes(
        generate_random_baskets(spark, sample_pasta_meal), block_size=block_size
    ).collect()
    similarity_by_pair = {
        (row.product_id, row.substitute_id): row.similarity for row in result
    }
    assert (
        all(
            similarity_by_pair.pop((a, b)) > 0.5
            for a in pastas
            for b in pastas
            if a != b
        )
        and len(similarity_by_pair) <= 4
    )


def test_random_baskets_and_repeat_purchases_yield_few_false_positive_substitutes(
    spark,
):
    assert substitutes.find_substitutes(generate_random_baskets(spark)).count() <= 2
