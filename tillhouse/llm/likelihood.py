"""Document scoring with a subword unigram language model, marginalised over all segmentations.

A text is tokenised into words, with A-Z lowercased, followed by an end token. Pieces never cross word boundaries, so a
text's marginal probability is the product of its word marginals. Piece scores are initialised from an existing
vocabulary and fitted to the training texts; the pieces themselves are fixed. A smoothed word model is the baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tillhouse.llm.corpus import (
    WIDE_SLICE_BYTES,
    map_texts,
    slice_batches,
    stored,
    stored_result,
    configure_arrow_batch_size,
    sanitized_text,
)
from tillhouse.llm.lattice import compute_expected_counts, compute_log_marginals
from tillhouse.llm.vocabulary import PieceTrie, Vocabulary
from tillhouse.llm.words import dictionary_encode_words, normalize_case_and_whitespace

# Maximum slots in the word-count lookup table shipped to tasks. A word uses one slot per `_COMMON_WORD_BYTES` bytes.
MAX_COMMON_WORDS = 250_000
_COMMON_WORD_BYTES = 40

# Weight of the prior (the vocabulary's original scores), as a pseudo-count of training pieces.
_PRIOR_PIECES = 10_000

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Natural-log probabilities of the pieces and the end token, plus the `(word, count)` table from training."""

    trie: PieceTrie
    weights: np.ndarray
    end_weight: float
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 1
) -> LanguageModel:
    """Count the words in `docs` and fit the piece scores using expectation maximisation (EM).

    With zero iterations or no documents, the pieces keep their relative probabilities from the vocabulary.
    """
    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _count_words, "word string, count bigint"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_distinct_words = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_docs = docs.count()

    trie = PieceTrie(vocabulary)
    prior = np.exp(vocabulary.log_probabilities())
    piece_counts = (n_words + _PRIOR_PIECES) * prior
    for _ in range(iterations):
        piece_counts = (
            _compute_expected_piece_counts(
                word_counts, trie, _to_log_probabilities(piece_counts)
            )
            + _PRIOR_PIECES * prior
        )
    weights = _to_log_probabilities(np.append(piece_counts, n_docs + 1))
    return LanguageModel(
        trie,
        weights[:-1],
        weights[-1],
        word_counts,
        n_docs,
        n_words + n_docs,
        n_distinct_words + (n_docs > 0),
    )


@stored_result
def score_documents(
    docs: DataFrame, model: LanguageModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score every input row, including rows with a null or duplicate `doc_id`.

    `score` is the text's log10 probability and `perplexity` is its per-token perplexity. An empty text consists of the
    end token only. `n_known` is how many of its `n_tokens` were seen among the `train_tokens`, and `base_score` is the
    log10 probability under the baseline word model.

    Common words are looked up within each task. Only rare words are joined to their counts, which avoids join skew.
    """
    trie = model.trie
    weights = model.weights
    end_weight = model.end_weight
    lookup_table = common_word_counts(model.word_counts, max_common_words)
    common_words = lookup_table["word"].combine_chunks()
    common_counts = np.append(lookup_table["count"].to_numpy(), 0)

    def score_batch(texts: pa.Array) -> list:
        words, word_ids = dictionary_encode_words(normalize_case_and_whitespace(texts))
        counts = common_counts[
            pc.index_in(words, common_words).fill_null(-1).to_numpy()
        ]
        log_counts = np.where(counts > 0, np.log10(counts / _SMOOTHING + 1), 0)
        log_marginals = compute_log_marginals(words, trie, weights)
        rare_word_ids = word_ids.where(counts[word_ids.values] == 0)
        return [
            word_ids.lengths,
            (word_ids.holding(log_marginals[word_ids.values]).sums() + end_weight)
            / np.log(10),
            word_ids.holding(log_counts[word_ids.values]).sums(),
            pa.ListArray.from_arrays(
                rare_word_ids.offsets, words.take(rare_word_ids.values)
            ),
            word_ids.lengths - rare_word_ids.lengths,
        ]

    schema = "words bigint, score double, common_gain double, rare_words array<string>, common_words bigint"
    scored = map_texts(
        docs.select("doc_id", sanitized_text()), score_batch, schema, WIDE_SLICE_BYTES
    )
    scored = stored(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", explode("rare_words").alias("word"))
        .join(model.word_counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / _SMOOTHING + 1)).alias("rare_gain"),
        )
    )

    # A token's baseline score is the log probability of an unseen token plus a gain that increases with its count.
    unseen_log_prob = np.log10(
        _SMOOTHING / (model.tokens + _SMOOTHING * (model.distinct_tokens + 1))
    )
    gain = (
        col("common_gain")
        + col("rare_gain")
        + np.log10(model.documents / _SMOOTHING + 1)
    )
    n_tokens = col("words") + 1
    return (
        scored.join(rare_word_stats, "row", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("common_words") + col("rare_known") + int(model.documents > 0)).alias(
                "n_known"
            ),
            lit(model.tokens).cast("bigint").alias("train_tokens"),
            (n_tokens * unseen_log_prob + gain).alias("base_score"),
            "score",
            F.pow(10, least(-col("score") / n_tokens, lit(300))).alias("perplexity"),
        )
    )


def common_word_counts(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words into a lookup table of at most `limit` slots.

    Words are selected by count per slot, using the lowest power-of-two cutoff that fits. This includes a URL that
    appears on every page, without letting a single very long word displace the others.
    """
    slots = ceil(octet_length("word") / _COMMON_WORD_BYTES)
    frequency_bucket = floor(log2(col("count") / slots))
    bucket_sizes = dict(
        word_counts.groupBy(frequency_bucket).agg(F.sum(slots)).collect()
    )
    top_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
        <= limit
    ]
    return word_counts.where(frequency_bucket.isin(top_buckets)).toArrow()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, WIDE_SLICE_BYTES):
        words, word_ids = dictionary_encode_words(
            normalize_case_and_whitespace(batch["text"])
        )
        yield pa.record_batch({"word": words, "count": np.bincount(word_ids.values)})


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum())


def _compute_expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece across all words in `word_counts` (the E-step)."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(weights))
        for batch in batches:
            piece_counts += compute_expected_counts(
                batch["word"], batch["count"].to_numpy(), trie, weights
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        word_counts.mapInArrow(sum_partition, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(weights))
