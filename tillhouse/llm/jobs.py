"""Job entry points that take `(spark, data_dir)` and run each operator on full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tillhouse.llm.corpus import is_held_out, read_table
from tillhouse.llm.decontamination import flag_leaks
from tillhouse.llm.embeddings import embedding_groups
from tillhouse.llm.jaccard import jaccard_groups
from tillhouse.llm.likelihood import fit_language_model, score_documents
from tillhouse.llm.lines import dedup_lines
from tillhouse.llm.pieces import round_trip
from tillhouse.llm.pii import detect_pii, fit_detector
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.llm.vocabulary import load_vocabulary

TOXICITY_FOLDS = 3
LIKELIHOOD_FOLDS = 5


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document.

    Returns per-kind counts and a digest of the strict spans, all `spans` formatted as `kind:start:end`, and the number
    of non-strict spans (`n_added`).
    """
    docs = read_table(spark, data_dir, "documents")
    detections = detect_pii(docs, fit_detector(generate_synthetic_examples(docs)))
    strict_spans = F.filter("spans", lambda span: span.is_strict)

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(strict_spans)).cast("bigint").alias("n_added"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` and the `labels` table, holding out a third of the labels for testing."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~is_held_out(TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select("doc_id", is_held_out(TOXICITY_FOLDS), "score", "predicted")


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LIKELIHOOD_FOLDS)
    scored = score_documents(
        docs, fit_language_model(docs.where(~held_out), load_vocabulary())
    )
    return scored.select("doc_id", held_out, *scored.columns[1:])


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = jaccard_groups(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_table(spark, data_dir, "documents"), load_vocabulary())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one character edit or one word edit of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def compute_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count, SHA-256 digests of its token ids and decoded text, and the token `ids`."""
    return round_trip(docs, load_vocabulary()).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece and return digests of the results."""
    return compute_round_trip_digests(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors using a cosine similarity threshold of 0.95 and flag the one kept per cluster."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from the `benchmark` table and report the matching items."""
    return flag_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
