"""Synthetic text and edge-case documents for testing the text operators."""

import os
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame
from tillhouse.llm.vocabulary import DEFAULT_MODEL

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "or",
    "in",
    "pla",
    "du",
    "est",
    "ü",
    "no",
    "bri",
    "ga",
]

# Column names that the operators also use internally.
CLASHING_COLUMNS = [
    "score",
    "text_hash",
    "values",
    "count",
    "ids",
    "spans",
    "line_nos",
    "component_id",
    "doc",
    "found",
]


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "  Two\n\nLINES \r\nÄß ▁ 😀 \x00 \U0010ffff 漢字\xa0"),
    (6, generate_text(40, 6)),
    (6, generate_text(40, 6)),
    (7, generate_text(30, 7)),
    (7, generate_text(30, 8)),
    (None, generate_text(20, 9)),
    (None, None),
    (-(2**63), generate_text(150_000, 10)),
    (2**63 - 1, "x" * 3000 + " " * 3000 + "".join(words(1500, 11))),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` rows, with extra columns to catch name collisions."""
    docs = frame(spark, "doc_id bigint, text string", list(rows))
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra"))).repartition(
        3
    )


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def get_tokenizer_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def run_duckdb_query(table_name: str, df: DataFrame, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        return connection.register(table_name, df.toArrow()).sql(query).to_arrow_table()


def has_shuffle(df: DataFrame) -> bool:
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )
