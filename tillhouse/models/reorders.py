"""Predict which previously purchased products will be in a customer's next order.

Features come from `prior` orders and labels from `train` orders. To prevent label leakage, customers are split
into folds and each fold is scored by a logistic regression fitted on the other folds.
"""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    ln,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.models.store import load_model, report_metrics, save_model
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import running_totals
from tillhouse.plans.fact import load_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.scratch import materialize

MODEL = "reorder"
FOLDS = 2
FEATURES = [
    "log_times_bought",
    "order_share",
    "log_orders",
    "log_orders_since",
    "product_repeat_rate",
]

_OUTPUT_COLUMNS = ["user_id", "product_id", "times_bought", "label"]


def build_reorder_features(fact: DataFrame) -> DataFrame:
    """Return one row per customer and product in `prior` orders, with the `FEATURES` and, if known, the `label`."""
    is_prior = col("eval_set") == "prior"
    is_train = col("eval_set") == "train"
    prior_order_number = when(is_prior, col("order_number").cast("bigint"))
    order_lines = fact.select(
        "user_id", "order_id", "product_id", "eval_set", "order_number"
    )
    order_lines = materialize(order_lines.where(is_prior | is_train))
    user_product_stats = materialize(
        order_lines.groupBy("user_id", "product_id")
        .agg(
            count_if(is_prior).alias("times_bought"),
            F.max(prior_order_number).alias("last_bought"),
            bool_or(is_train).alias("bought_next"),
        )
        .where("times_bought > 0")
    )
    user_stats = order_lines.groupBy("user_id").agg(
        count_distinct(when(is_prior, col("order_id"))).alias("orders"),
        F.max(prior_order_number).alias("last_order"),
        bool_or(is_train).alias("is_labelled"),
    )
    # Smooth with a pseudo-count of one-time buyers so that products with few buyers don't get inflated repeat rates.
    repeat_rate = count_if(col("times_bought") > 1) / (count("*") + 5)
    product_stats = materialize(
        user_product_stats.groupBy("product_id").agg(
            repeat_rate.alias("product_repeat_rate")
        )
    )
    orders_since = coalesce(col("last_order") - col("last_bought"), col("orders"))
    return (
        user_product_stats.join(product_stats, "product_id")
        .join(materialize(user_stats), "user_id")
        .withColumn("label", when(col("is_labelled"), col("bought_next").cast("int")))
        .select(
            *_OUTPUT_COLUMNS,
            ln("times_bought").alias("log_times_bought"),
            (col("times_bought") / (col("orders") + 1)).alias("order_share"),
            ln("orders").alias("log_orders"),
            log1p(orders_since).alias("log_orders_since"),
            "product_repeat_rate",
        )
    )


def fit_reorder_model(training_data: DataFrame) -> PipelineModel:
    """Fit the model on labelled rows from `build_reorder_features`. At least one row is required."""
    classifier = LogisticRegression(
        family="binomial", regParam=1e-4, tol=1e-4, probabilityCol="chances"
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), classifier]
    ).fit(training_data)


def predict_reorders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score each row from `build_reorder_features` with the `probability` that the product is in the next order."""
    return model.transform(features).select(
        *_OUTPUT_COLUMNS, vector_to_array("chances")[1].alias("probability")
    )


def area_under_curve(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    label_counts = scored.groupBy("probability").agg(
        count_if(col("label") == 1).cast("double").alias("ones"),
        count_if(col("label") == 0).cast("double").alias("zeros"),
    )
    cumulative_counts = running_totals(
        label_counts, {"zeros_so_far": col("zeros")}, ["probability"]
    )
    concordant_pairs = F.sum(col("ones") * (col("zeros_so_far") - col("zeros") / 2))
    return cumulative_counts.agg(
        try_divide(concordant_pairs, F.sum("ones") * F.sum("zeros"))
    ).first()[0]


def train_reorder_model(lake: Lakehouse, fact: DataFrame) -> DataFrame:
    """Train and save one model per fold, report the ROC AUC, and return every row's out-of-fold score."""
    features = materialize(build_reorder_features(fact))
    fold = pmod(xxhash64("user_id"), lit(FOLDS))

    def score_fold(fold_id: int) -> DataFrame:
        holdout = features.where(fold == fold_id)
        training_data = features.where(fold != fold_id).dropna(subset="label")
        if training_data.isEmpty():
            return holdout.select(
                *_OUTPUT_COLUMNS, col("order_share").alias("probability")
            )
        model_name = f"{MODEL}_fold_{fold_id}"
        save_model(lake, model_name, fit_reorder_model(training_data))
        # Unlike a freshly fitted model, a reloaded one holds no SparkSession, so it can be serialized to executors.
        return predict_reorders(load_model(lake, model_name), holdout)

    scored = materialize(
        union_all(
            run_concurrently(
                lake.spark, (partial(score_fold, fold_id) for fold_id in range(FOLDS))
            )
        )
    )
    report_metrics(lake, MODEL, area_under_curve=area_under_curve(scored))
    return scored


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each product a customer has bought is in their next order."""
    return train_reorder_model(
        Lakehouse.temporary(spark), load_purchases(spark, data_dir)
    )
