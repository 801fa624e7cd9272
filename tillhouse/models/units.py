"""Predict units sold from a sale's category, segment, price, discount and marketing spend.

Demand is assumed to be multiplicative, so the model is log-linear, with a separate price elasticity for each category
and segment. Exponentiating the prediction gives the median, which minimises absolute error.

A single pass aggregates the sales into sufficient statistics per category and segment. The global coefficients and
the category and segment effects are then estimated from them by backfitting. The model is stored as a table, so it
scales to any number of categories and segments.
"""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, least, lit

from tillhouse.models.store import report_metrics
from tillhouse.operators.columns import (
    cast_decimals_to_double,
    create_literal_dataframe,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans.sales import load_clean_sales
from tillhouse.sources.feeds import SALES
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.scratch import materialize

MODEL = "units_sold"
MODEL_TABLE = "gold.units_sold_model"
FIRST_TEST_DAY = date(2024, 10, 1)
MAX_UNITS = 1e9

_FEATURE_EXPRESSIONS = {
    "constant": "1D",
    "log_price": "coalesce(ln(price), 0)",
    "discount_share": "if(discount BETWEEN 0 AND 100, double(discount) / 100, 0)",
    "discount_unknown": "if(discount BETWEEN 0 AND 100, 0D, 1D)",
    "log_spend": "coalesce(ln(marketing_spend), 0)",
    "spend_unknown": "if(marketing_spend > 0, 0D, 1D)",
}
_VARIABLE_EXPRESSIONS = {**_FEATURE_EXPRESSIONS, "log_units": "ln(units_sold)"}
_CATEGORICAL_EXPRESSIONS = {
    "_category": "coalesce(lower(trim(product_category)), '')",
    "_segment": "coalesce(lower(trim(customer_segment)), '')",
}
_MODEL_COLUMNS = {
    "term": "string",
    "label": "string",
    "effect": "double",
    "elasticity": "double",
}

# Pseudo-counts that shrink each label's effect and elasticity towards zero. Both are zero for unseen labels.
_EFFECT_SHRINKAGE = 0.1
_ELASTICITY_SHRINKAGE = 2.0
_RIDGE_PENALTY = 1e-3
_BACKFIT_ITERATIONS = 3


def fit_units_model(sales: DataFrame) -> DataFrame:
    """Fit the model to cleaned sales, which must not be empty.

    Each output row holds either a feature's coefficient or a categorical label's `effect` and `elasticity`.
    """
    pairs = list(combinations_with_replacement(sorted(_VARIABLE_EXPRESSIONS), 2))
    variables_df = sales.selectExpr(
        *(
            f"{expr} AS {name}"
            for name, expr in (_CATEGORICAL_EXPRESSIONS | _VARIABLE_EXPRESSIONS).items()
        )
    )
    group_moments = materialize(
        variables_df.groupBy(*_CATEGORICAL_EXPRESSIONS).agg(
            *(
                F.expr(f"sum({a} * {b}) AS {_moment_column_name(a, b)}")
                for a, b in pairs
            )
        )
    )
    totals = group_moments.selectExpr(
        *(
            f"sum({_moment_column_name(*pair)}) AS {_moment_column_name(*pair)}"
            for pair in pairs
        )
    ).first()
    moments = np.array(
        [
            [totals[_moment_column_name(a, b)] for b in _VARIABLE_EXPRESSIONS]
            for a in _FEATURE_EXPRESSIONS
        ]
    )
    ridge = _RIDGE_PENALTY * np.diag(
        [name != "constant" for name in _FEATURE_EXPRESSIONS]
    )

    effects: dict[str, DataFrame] = {}
    for _ in range(_BACKFIT_ITERATIONS):
        explained = (
            _with_effects(group_moments, effects)
            .agg(*(F.sum(_explained_moment(name)) for name in _FEATURE_EXPRESSIONS))
            .first()
        )
        coefficients = dict(
            zip(
                _FEATURE_EXPRESSIONS,
                np.linalg.solve(
                    moments[:, :-1] + ridge, moments[:, -1] - explained
                ).tolist(),
            )
        )
        for term in _CATEGORICAL_EXPRESSIONS:
            with_other_effects = _with_effects(
                group_moments,
                {
                    name: effect_df
                    for name, effect_df in effects.items()
                    if name != term
                },
            )
            effects[term] = materialize(
                _fit_categorical_effects(
                    with_other_effects,
                    term,
                    coefficients,
                    moments[0, 1] / moments[0, 0],
                )
            )

    coefficient_rows = [
        (name, None, coefficient, None) for name, coefficient in coefficients.items()
    ]
    effect_dfs = (
        effect_df.withColumn("term", lit(term)) for term, effect_df in effects.items()
    )
    return union_all(
        [
            create_literal_dataframe(
                sales.sparkSession, coefficient_rows, _MODEL_COLUMNS
            ),
            *effect_dfs,
        ]
    )


def predict_units(model: DataFrame, sales: DataFrame) -> DataFrame:
    """Add a `predicted_units` column, which is always finite and non-negative."""
    linear_predictor = sum(
        F.expr(_FEATURE_EXPRESSIONS[row.term]) * row.effect
        for row in sorted(model.where("label IS NULL").collect())
    )
    effects = {
        term: model.where(col("term") == term).drop("term")
        for term in _CATEGORICAL_EXPRESSIONS
    }
    sales_with_effects = _with_effects(
        sales.withColumns(
            {term: F.expr(expr) for term, expr in _CATEGORICAL_EXPRESSIONS.items()}
        ),
        effects,
    )
    units = exp(
        linear_predictor
        + col("_effect")
        + col("_elasticity") * F.expr(_FEATURE_EXPRESSIONS["log_price"])
    )
    return sales_with_effects.select(
        *sales.columns, least(units, lit(MAX_UNITS)).alias("predicted_units")
    )


def _moment_column_name(a: str, b: str) -> str:
    """Return the name of the column that holds the sum of products of two variables."""
    return "_by_".join(sorted((a, b)))


def _with_effects(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Join each row to its categorical effects and sum them into `_effect` and `_elasticity`."""
    effect_columns = "_effect", "_elasticity"
    df = df.withColumns(dict.fromkeys(effect_columns, lit(0.0)))
    for term, effect_df in effects.items():
        df = df.join(
            effect_df.toDF(term, *(term + name for name in effect_columns)),
            term,
            "left",
        )
        df = df.withColumns(
            {
                name: F.expr(f"{name} + coalesce({term + name}, 0)")
                for name in effect_columns
            }
        )
    return df


def _explained_moment(feature: str) -> Column:
    """Return a group's sum of `feature` multiplied by the categorical effects' contribution to the prediction."""
    return F.expr(
        f"_effect * {_moment_column_name('constant', feature)} + _elasticity * {_moment_column_name('log_price', feature)}"
    )


def _fit_categorical_effects(
    group_moments: DataFrame,
    term: str,
    coefficients: dict[str, float],
    mean_log_price: float,
) -> DataFrame:
    """For each label, regress the partial residuals on log price using regularised least squares."""

    def residual_moment(feature: str) -> Column:
        global_fit_sql = " + ".join(
            f"double({value!r}) * {_moment_column_name(feature, other)}"
            for other, value in coefficients.items()
        )
        return F.sum(
            F.expr(f"{_moment_column_name(feature, 'log_units')} - ({global_fit_sql})")
            - _explained_moment(feature)
        )

    n = F.sum(_moment_column_name("constant", "constant")) + _EFFECT_SHRINKAGE
    sum_x = (
        F.sum(_moment_column_name("constant", "log_price"))
        + _EFFECT_SHRINKAGE * mean_log_price
    )
    sum_xx = (
        F.sum(_moment_column_name("log_price", "log_price"))
        + _EFFECT_SHRINKAGE * mean_log_price**2
        + _ELASTICITY_SHRINKAGE
    )
    sum_y = residual_moment("constant")
    sum_xy = residual_moment("log_price")
    determinant = n * sum_xx - sum_x * sum_x
    return group_moments.groupBy(col(term).alias("label")).agg(
        ((sum_xx * sum_y - sum_x * sum_xy) / determinant).alias("effect"),
        ((n * sum_xy - sum_x * sum_y) / determinant).alias("elasticity"),
    )


def train_units_model(
    lake: Lakehouse, sales: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on the sales before `first_test_day`, save the model, and return the test set with predictions.

    The test error is reported alongside that of a baseline that always predicts the category mean.
    """
    sales = materialize(cast_decimals_to_double(sales.select(*SALES.columns)))
    is_train = col("sale_date") < first_test_day
    train_df = sales.where(is_train)
    test_df = sales.where(~is_train)
    if train_df.isEmpty():
        return test_df.withColumn("predicted_units", lit(None).cast("double"))
    lake.write(MODEL_TABLE, fit_units_model(train_df))
    predictions = predict_units(lake.read(MODEL_TABLE), test_df)
    _evaluate_model(lake, train_df, predictions)
    return predictions


def _evaluate_model(
    lake: Lakehouse, train_df: DataFrame, predictions: DataFrame
) -> None:
    category_means = train_df.groupBy("product_category").agg(
        avg("units_sold").alias("category_mean")
    )
    baseline = coalesce("category_mean", train_df.agg(avg("units_sold")).scalar())
    eval_df = predictions.join(
        materialize(category_means), "product_category", "left"
    ).withColumn("baseline", baseline)
    mae_exprs = (
        avg(F.abs(col(name) - col("units_sold")))
        for name in ("predicted_units", "baseline")
    )
    model_error, baseline_error = eval_df.agg(*mae_exprs).first()
    report_metrics(
        lake, MODEL, mean_absolute_error=model_error, baseline_error=baseline_error
    )


def units_sold_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the units-sold model and score the sales from Q4 2024 onwards."""
    return train_units_model(
        Lakehouse.temporary(spark), load_clean_sales(spark, data_dir)
    )
