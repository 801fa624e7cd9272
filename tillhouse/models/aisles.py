"""Predict a product's aisle from its name.

Each unigram and bigram votes for the aisles it occurs in, weighted by how concentrated it is in each one.
Terms spread across many aisles, such as brands and pack sizes, therefore carry almost no weight.
Names are hashed into folds, and each prediction uses only out-of-fold counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

from tillhouse.operators.dedup import keep_first
from tillhouse.plans.bronze import read_bronze_folder
from tillhouse.sources.feeds import AISLES, PRODUCTS
from tillhouse.sources.scratch import materialize

FOLDS = 5

# A term votes for its most frequent aisle, and for any other with at least this share of its occurrences.
MIN_AISLE_SHARE = 0.1


def _extract_terms(name: Column) -> Column:
    """Return the name's distinct unigrams and bigrams, plus an empty term shared by all names as a fallback."""
    normalized = trim(regexp_replace(lower(name), r"[^\p{L}\p{N}]+", " "))
    bigrams = regexp_extract_all(normalized, lit("(?<![^ ])(?=([^ ]++ [^ ]++))"))
    return array_distinct(concat(lit([""]), split(normalized, " "), bigrams))


def _out_of_fold_votes(product_terms: DataFrame) -> DataFrame:
    """Compute the vote weight per term, fold and aisle, using only examples from the other folds."""
    counts = product_terms.groupBy("term", "known_aisle_id").agg(
        array(*(count_if(col("fold") != fold) for fold in range(FOLDS))).alias(
            "outside"
        )
    )
    fold_counts = counts.select(
        "term",
        col("known_aisle_id").alias("aisle"),
        posexplode("outside").alias("fold", "seen"),
    )
    # The size of each window partition is bounded by the number of aisles.
    term_window = Window.partitionBy("term", "fold")
    share = col("seen") / (F.sum("seen").over(term_window) + 1)
    shares = fold_counts.where("seen > 0").withColumns(
        {"share": share, "most_seen": F.max("seen").over(term_window)}
    )
    candidates = shares.where(
        (col("share") >= MIN_AISLE_SHARE) | (col("seen") == col("most_seen"))
    )
    return candidates.select(
        "term", "fold", "aisle", (col("share") ** 2 * log1p("seen")).alias("vote")
    )


def suggest_aisles(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Return the known aisle, if any, and the suggested aisle for each product with a non-null name."""
    known_aisles = aisles.select(col("aisle_id").alias("known_aisle_id")).distinct()
    named_products = materialize(
        products.dropna(subset="product_name")
        .join(known_aisles, col("aisle_id") == col("known_aisle_id"), "left")
        .select(
            "product_id",
            "known_aisle_id",
            _extract_terms(col("product_name")).alias("terms"),
        )
        .withColumn("fold", pmod(F.hash("terms"), lit(FOLDS)))
    )
    product_terms = named_products.select(
        "product_id", "known_aisle_id", "fold", explode("terms").alias("term")
    )
    votes = materialize(
        _out_of_fold_votes(product_terms.dropna(subset="known_aisle_id"))
    )
    # Round so that floating-point summation order can't give identical names different suggestions.
    total_votes = F.round(F.sum("vote"), 9).alias("votes")
    aisle_scores = (
        product_terms.join(votes, ["term", "fold"])
        .groupBy("product_id", "aisle")
        .agg(total_votes)
    )
    top_aisles = keep_first(aisle_scores, ["product_id"], [desc("votes"), "aisle"])
    suggested_aisle = col("aisle").alias("suggested_aisle_id")
    return named_products.join(top_aisles, "product_id", "left").select(
        "product_id", "known_aisle_id", suggested_aisle
    )


def aisle_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an aisle from each product's name, for imputing missing aisles in the fact table."""
    return suggest_aisles(*read_bronze_folder(spark, data_dir, PRODUCTS, AISLES))
