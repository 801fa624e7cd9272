"""Recommend products that a customer hasn't bought yet.

Each customer is modelled as choosing a department by personal preference, then a product by its popularity in that
department. Preferences follow a Dirichlet prior whose mean and concentration are estimated from all customers.
Product ranking within a department is the same for every customer, so the exact top N can be found without scoring
the full catalogue per customer.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
)

from tillhouse.models.store import report_metrics
from tillhouse.operators.columns import with_processing_timestamp, drop_audit_columns
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.ordered import with_position
from tillhouse.plans.fact import load_purchases
from tillhouse.sources.lake import Lakehouse
from tillhouse.sources.scratch import materialize

RECOMMENDATIONS = "gold.product_recommendations"
RECOMMENDATIONS_PER_CUSTOMER = 10

# Bounds on the prior's concentration, expressed as a pseudo-count of purchased products per customer.
MIN_PRIOR, MAX_PRIOR = 0.1, 1e6

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def _rank_products(history: DataFrame) -> DataFrame:
    """Rank products by buyer count, both overall and within their department."""
    buyer_counts = history.groupBy("product_id", "department").agg(
        F.count("*").alias("buyers")
    )
    department_window = Window.partitionBy("department")
    return with_position(buyer_counts, [desc("buyers"), "product_id"]).withColumns(
        {
            "shelf_place": row_number()
            .over(department_window.orderBy("position"))
            .cast("bigint"),
            "shelf_share": col("buyers") / F.sum("buyers").over(department_window),
        }
    )


def _first_unused_ranks(rank_column: str, count: int) -> Column:
    """Return an aggregate expression for the `count` lowest 1-based ranks that are absent from the group."""
    return F.slice(
        array_except(sequence(lit(1), F.count("*") + count), collect_list(rank_column)),
        1,
        count,
    )


def _estimate_prior_weight_per_buyer(user_departments: DataFrame) -> float:
    """Estimate what each buyer adds to a product's score for any customer: prior concentration / total purchases.

    The concentration is fitted by the method of moments, comparing how often two products share a department when
    drawn from one customer's purchases versus from all purchases.
    """
    purchase_count = col("owned").cast("double")
    per_user = user_departments.groupBy("user_id").agg(
        F.sum(purchase_count).alias("owned"),
        F.sum(purchase_count * (purchase_count - 1)).alias("alike"),
    )
    rate_subquery = per_user.agg(
        try_divide(F.sum("alike"), F.sum(purchase_count * (purchase_count - 1)))
    ).scalar()
    per_department = user_departments.groupBy("department").agg(
        F.sum(purchase_count).alias("owned")
    )
    total, sum_squares, within_user_rate = (
        per_department.agg(
            F.sum(purchase_count), F.sum(purchase_count * purchase_count)
        )
        .select("*", rate_subquery)
        .first()
    )
    if not total:
        return 0.0
    excess_rate = (within_user_rate or 0.0) - sum_squares / total**2
    concentration = (
        (1 - within_user_rate) / excess_rate if excess_rate > 0 else MAX_PRIOR
    )
    return min(max(concentration, MIN_PRIOR), MAX_PRIOR) / total


def recommend(
    lake: Lakehouse, fact: DataFrame, count: int = RECOMMENDATIONS_PER_CUSTOMER
) -> DataFrame:
    """Write and return each customer's top `count` unpurchased products, trained on `prior` orders only.

    Also report the number of hits in `train` orders, alongside the hits of a popularity baseline.
    """
    # Map a null department to an empty string so it forms its own group and needs no null-safe joins.
    department = coalesce(col("department_id").cast("string"), lit("")).alias(
        "department"
    )
    purchases = materialize(
        fact.select(*_USER_PRODUCT_KEY, department, "eval_set").distinct()
    )
    history = purchases.where(col("eval_set") == "prior")
    products = materialize(_rank_products(history))
    ranked_history = history.join(products.drop("department"), "product_id")
    user_departments = materialize(
        ranked_history.groupBy("user_id", "department").agg(
            F.count("*").alias("owned"),
            _first_unused_ranks("shelf_place", count).alias("free"),
        )
    )
    customers = materialize(
        ranked_history.groupBy("user_id").agg(
            collect_set("department").alias("visited"),
            _first_unused_ranks("position", count).alias("free"),
        )
    )

    seen_dept_candidates = user_departments.select(
        "user_id", "department", "owned", explode("free").alias("shelf_place")
    )
    seen_dept_candidates = seen_dept_candidates.join(
        products, ["department", "shelf_place"]
    )
    baseline = customers.select(
        "user_id", "visited", explode("free").alias("position")
    ).join(products, "position")
    unseen_dept_candidates = baseline.where(
        ~array_contains("visited", col("department"))
    ).drop("visited")
    score = coalesce("owned", lit(0)) * col("shelf_share") + col(
        "buyers"
    ) * _estimate_prior_weight_per_buyer(user_departments)
    scored = seen_dept_candidates.unionByName(
        unseen_dept_candidates, allowMissingColumns=True
    ).select(*_USER_PRODUCT_KEY, score.alias("score"))
    top_products = top_n_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], count
    )
    lake.write(
        RECOMMENDATIONS,
        with_processing_timestamp(
            top_products.select("user_id", "place", "product_id", "score"), "gold"
        ),
    )

    recommendations = drop_audit_columns(lake.read(RECOMMENDATIONS))
    holdout = purchases.where(col("eval_set") == "train")
    hits, baseline_hits = (
        df.join(holdout, _USER_PRODUCT_KEY, "left_semi").count()
        for df in (recommendations, baseline)
    )
    report_metrics(
        lake, "product_recommendations", hits=hits, baseline_hits=baseline_hits
    )
    return recommendations


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they haven't bought yet."""
    return recommend(Lakehouse.temporary(spark), load_purchases(spark, data_dir))
