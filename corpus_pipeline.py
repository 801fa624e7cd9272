"""Five-stage pipeline that turns raw documents into token ids for training.

The stages are toxicity filtering, line deduplication, near-duplicate removal, benchmark decontamination and
tokenization. Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input columns.

Documents with null or empty text are treated as clean and kept. Distinct documents with null or duplicate ids are
handled separately, identical rows count as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.corpus import read_table, stored_result
from tillhouse.llm.decontamination import drop_leaks
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.jobs import compute_round_trip_digests, train_toxicity_model
from tillhouse.llm.lines import drop_duplicate_lines
from tillhouse.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it classifies as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents with only duplicate lines, and recompute `n_chars`."""
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count, and digests of the ids and the decoded text."""
    return compute_round_trip_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored_result(stage)(spark, docs, sf_dir)
    return docs
