"""Exact Jaccard self-join of documents on word n-grams, implemented as a blocked sparse matrix product.

Given the document-shingle incidence matrix A, A A^T contains all pairwise overlaps. A set of size n can only match one
that shares at least `threshold * n` of its shingles, so two filters prune most of the product up front:

- Prefilter: skip a document if too few of its lowest shingle hashes appear among those of other documents.
- Prefix filter: order the remaining sets' shingles by ascending frequency. Matching sets must share a prefix shingle,
  so boilerplate common to many documents sorts last and generates no candidate pairs.

The remaining blocks are multiplied in bounded-size tiles (see `links`). Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    join_documents,
    map_texts,
    stored,
    stored_result,
    text_hash,
    sanitized_text,
)
from tillhouse.llm.links import BLOCK_ROWS, cluster_similar_rows
from tillhouse.llm.ragged import RaggedArray, fmix64, concat_ranges
from tillhouse.llm.sparse import overlap_counts
from tillhouse.llm.words import normalize_case_and_whitespace, hash_words
from tillhouse.operators.joins import measured

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# The prefilter extends each prefix by one shingle per this many, so it can require proportionally more matches.
_EXTRA_PREFIX_SHINGLES = 10

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@stored_result
def jaccard_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns `doc_id`, `text_hash`, `n_shingles`, `n_links` and `component_id` (the lowest id in the connected component)
    for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words matches nothing. `threshold` is inclusive. Duplicate rows match each other like
    any other copies. `component_id` is null only if the component has no non-null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    bound = Fraction(threshold).limit_denominator(10_000)

    def compute_shingle_columns(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, shingle_words)
        checksums = np.column_stack(
            [
                sets.sums(),
                sets.holding(fmix64(sets.values.view(np.uint64)).view(np.int64)).sums(),
            ]
        )
        return [
            sets.lengths,
            RaggedArray(checksums.ravel(), 2 * np.arange(len(sets) + 1)).to_binary(),
            sets.to_lists(),
        ]

    texts = docs.select("doc_id", text_hash(), sanitized_text())
    flagged_texts = texts.join(
        measured(_find_isolated_docs(texts, bound, shingle_words)), "doc_id", "left"
    )
    shingle_sets = map_texts(
        flagged_texts,
        compute_shingle_columns,
        "n_shingles bigint, fingerprint binary, values array<bigint>",
    )
    is_candidate = col("isolated").isNull() & (col("n_shingles") > 0)
    masked_columns = {
        name: when(is_candidate, col(name)) for name in ("fingerprint", "values")
    }
    rows = stored(
        shingle_sets.withColumns(masked_columns)
        .drop("isolated")
        .withColumnRenamed("doc_id", "id")
    )
    clusters = cluster_similar_rows(
        rows, partial(_select_prefix_shingles, bound=bound), _Jaccard(bound), block_rows
    )
    return clusters.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the lowest-id document in each cluster, with all its columns. Duplicate rows are reduced to one."""
    representatives = jaccard_groups(docs, threshold, shingle_words).where(
        "doc_id <=> component_id"
    )
    retained_keys = stored(representatives.groupBy("doc_id", "text_hash").count())
    retained_docs = join_documents(docs, measured(retained_keys), "left_semi")
    return (
        retained_docs
        if retained_keys.where("count > 1").isEmpty()
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    word_hashes = hash_words(normalize_case_and_whitespace(texts))
    # Zero-pad each text so that a short one still produces a shingle of all its words.
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.ends, shingle_words), 0
    )
    rolling_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = (
            rolling_hashes + padded[offset : offset + len(rolling_hashes)]
        ) * _HASH_MULTIPLIER
        rolling_hashes ^= rolling_hashes >> 32
    counts = np.maximum(
        word_hashes.lengths - shingle_words + 1, word_hashes.lengths > 0
    )
    positions = concat_ranges(
        word_hashes.starts + shingle_words * np.arange(len(word_hashes)), counts
    )
    shingles = RaggedArray.of_lengths(rolling_hashes[positions].view(np.int64), counts)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.starts[counts > 0]] = True
    return shingles.where(is_first)


class _Jaccard(NamedTuple):
    """Matches sets whose Jaccard similarity is at least `bound`. Jaccard distance (1 - similarity) is a metric."""

    bound: Fraction

    def are_linked(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        numerator, denominator = self.bound.as_integer_ratio()
        return overlap_counts(left, right) * (numerator + denominator) >= numerator * (
            left.lengths[:, None] + right.lengths
        )

    def halved(self) -> "_Jaccard":
        return _Jaccard((1 + self.bound) / 2)

    def centre(self, rows: RaggedArray) -> np.ndarray:
        shingles, counts = np.unique(rows.values, return_counts=True)
        return shingles[2 * counts > len(rows)]


def _find_isolated_docs(
    texts: DataFrame, bound: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ids of documents that are guaranteed to have no match.

    If a set of size n shares at least o shingles with another, the j-th lowest shared hash is among its n - o + j
    lowest. With k = `_EXTRA_PREFIX_SHINGLES`, each set emits its n - o + n / k lowest hashes as a prefix. A set can
    only have a match if at least o / k of them also appear in other prefixes.
    """

    def extract_prefixes(batch: pa.Array) -> list:
        sets = compute_shingle_sets(batch, shingle_words)
        min_overlap = _ceil_div(sets.lengths * bound.numerator, bound.denominator)
        prefix_lengths = np.minimum(
            sets.lengths,
            sets.lengths
            - min_overlap
            + _ceil_div(sets.lengths, _EXTRA_PREFIX_SHINGLES),
        )
        prefix_hashes = RaggedArray.of_lengths(
            sets.values[concat_ranges(sets.starts, prefix_lengths)], prefix_lengths
        )
        return [
            prefix_lengths - _ceil_div(min_overlap, _EXTRA_PREFIX_SHINGLES),
            prefix_hashes.to_lists(),
        ]

    prefixes = map_texts(
        texts.select("doc_id", "text"),
        extract_prefixes,
        "allowed bigint, shingles array<bigint>",
    )
    unmatched_shingles = (
        prefixes.select("doc_id", "allowed", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("offers"),
            F.min("doc_id").alias("doc_id"),
            F.min("allowed").alias("allowed"),
        )
        .where("offers = 1")
    )
    isolated_docs = (
        unmatched_shingles.groupBy("doc_id")
        .agg((count("*") > F.min("allowed")).alias("isolated"))
        .where("isolated")
    )
    unique_ids = texts.groupBy("doc_id").count().where("count = 1")
    return stored(isolated_docs.join(unique_ids, "doc_id", "left_semi"))


def _ceil_div(numbers: np.ndarray, divisor: int) -> np.ndarray:
    return -(-numbers // divisor)


def _select_prefix_shingles(nodes: DataFrame, bound: Fraction) -> DataFrame:
    """Select each set's prefix: the shingles that could be the rarest one it shares with a matching set.

    The entire overlap lies in the suffix starting at that shingle. For threshold t, it covers at least t of the larger
    set and 2t / (1 + t) of the smaller one, so a set only needs to be a leader for a shingle (non-null `rank`) if that
    suffix meets the second bound.
    """
    postings = nodes.select("node", "size", explode("values").alias("key"))
    shared_key_counts = stored(postings.groupBy("key").count().where("count > 1"))
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "key"))
        .cast("bigint")
    )
    scaled_min_overlap = col("size").cast("bigint") * bound.numerator
    is_leader_candidate = (
        col("behind") * (bound.numerator + bound.denominator) >= 2 * scaled_min_overlap
    )
    return (
        postings.join(shared_key_counts, "key")
        .withColumn("behind", suffix_length)
        .where(col("behind") * bound.denominator >= scaled_min_overlap)
        .select(
            "node",
            when(is_leader_candidate, shiftrightunsigned(xxhash64("node"), 1)).alias(
                "rank"
            ),
            "size",
            "key",
        )
    )
