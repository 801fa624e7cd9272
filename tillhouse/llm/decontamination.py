"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents are split into overlapping passages and TF-IDF weighted over the benchmark vocabulary. A randomised SVD of all
passages, with the benchmark and corpus weighted equally, defines a latent space. Passages close to an item chunk in
that space are verified word by word. The benchmark is sent to tasks in blocks, and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm.corpus import (
    join_documents,
    map_texts,
    slice_batches,
    stored,
    stored_result,
    text_hash,
    sanitized_text,
)
from tillhouse.llm.latent import (
    FIRST_TERM,
    NO_WORD,
    OTHER_WORD,
    SLICE_BYTES,
    STRIDE,
    Passages,
    matching_weights,
    randomised_svd,
    sum_over_texts,
)
from tillhouse.llm.ragged import IntHashTable, RaggedArray, concat_ranges
from tillhouse.llm.words import normalize_case_and_punctuation, hash_words
from tillhouse.operators.joins import join_null_safe, measured, union_all

_COSINES_PER_CHUNK = 2**18

# Number of trailing words used as the answer when an item has none.
_SUFFIX_WORDS = 5

# This many matched words are significant regardless of frequency (every word looks common in a small corpus).
# Smaller matches must consist of rare words.
_SUFFICIENT_WORDS = 8

# An item whose words total fewer bytes than this may be a common phrase, such as "Yes" or "All of them".
_COMMON_PHRASE_BYTES = 20


class DecontaminationSettings(NamedTuple):
    """Retrieval parameters and match thresholds.

    A passage is a candidate if its latent cosine similarity to an item chunk is at least `min_closeness` times what an
    exact copy of that chunk would give it. A very short item is searched for only if its probability of occurring in a
    passage by chance is at most `max_chance`; the same limit applies to matches of only a few words. `block_bytes` is
    the approximate size of the benchmark block handled by one set of corpus passes.
    """

    rank: int = 128
    svd_passes: int = 1
    min_closeness: float = 0.45
    min_lcs_share: float = 0.6
    min_weight_share: float = 0.5
    min_reordered_share: float = 0.8
    min_excerpt_words: int = 13
    max_chance: float = 1e-12
    block_bytes: int = 500_000


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per document and matching benchmark item `(item_id, text[, answer])`.

    Matching ignores case and punctuation. `lcs_share` is the fraction of the item's words in the longest common
    subsequence with the best-matching region, `weight_share` is the fraction of its IDF weight present there in any
    order, and `cosine` is the latent cosine similarity. The match `kind` is `copy` (the whole item), `paraphrase`,
    `answer` (much of the item plus its answer) or `excerpt` (a long run of consecutive words).
    Items without words, and common phrases that occur in clean text by chance, never match. Duplicate documents or
    items produce duplicate rows.
    """
    answer = (
        col("answer").cast("string") if "answer" in benchmark_df.columns else lit(None)
    )
    items_df = benchmark_df.select(
        "item_id", sanitized_text(), coalesce(answer, lit("")).alias("answer")
    )
    (total_bytes,) = items_df.agg(
        F.sum(octet_length("text") + octet_length("answer") + 8)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / settings.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))

    texts_df = docs_df.select("doc_id", text_hash(), sanitized_text())
    keys_ddl = ", ".join(
        df.schema.toNullable().toDDL()
        for df in (texts_df.drop("text"), items_df.select("item_id"))
    )
    schema = (
        f"{keys_ddl}, lcs_share double, weight_share double, kind string, cosine double"
    )
    return union_all(
        _search_benchmark_block(
            texts_df, items_df.where(block_id == i).toArrow(), settings, schema
        )
        for i in range(num_blocks)
    )


def flag_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each input row's `doc_id`, `contaminated` flag, matched `item_ids` and maximum `lcs_share`.

    Matches are aggregated across rows with the same ID, treating null IDs as equal.
    """
    matches = find_leaks(docs_df, benchmark_df, settings).groupBy("doc_id")
    matches = matches.agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    return join_null_safe(docs_df.select("doc_id"), matches, ["doc_id"], "left").select(
        "doc_id",
        col("lcs_share").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("lcs_share", lit(0.0)).alias("lcs_share"),
    )


def drop_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    matches_df = find_leaks(docs_df, benchmark_df, settings).select(
        "doc_id", "text_hash"
    )
    return join_documents(docs_df, measured(matches_df), "left_anti")


@stored_result
def _search_benchmark_block(
    texts_df: DataFrame, block: pa.Table, settings: DecontaminationSettings, schema: str
) -> DataFrame:
    """Return the matches for one block of the benchmark."""
    normalized_texts = normalize_case_and_punctuation(block["text"].combine_chunks())
    questions, answers = hash_words(normalized_texts), hash_words(
        normalize_case_and_punctuation(block["answer"].combine_chunks())
    )
    if not len(questions.values):
        return texts_df.sparkSession.createDataFrame([], schema)
    hashes = np.union1d(questions.values, answers.values)
    num_terms = FIRST_TERM + len(hashes)
    term_dtype = np.min_scalar_type(num_terms)
    term_by_hash = IntHashTable(
        hashes, np.arange(FIRST_TERM, num_terms, dtype=term_dtype), OTHER_WORD
    )
    questions, answers = (
        words.holding(term_by_hash[words.values]) for words in (questions, answers)
    )

    def pack_terms(texts: pa.Array) -> list[pa.Array]:
        words = hash_words(normalize_case_and_punctuation(texts))
        return [words.holding(term_by_hash[words.values]).to_binary()]

    def unpack_terms(packed: pa.Array) -> RaggedArray:
        data = RaggedArray.of_bytes(packed)
        return RaggedArray(
            data.values.view(term_dtype), data.offsets // term_dtype.itemsize
        )

    def count_passages(packed: pa.Array) -> np.ndarray:
        passages = Passages(unpack_terms(packed), 2)
        return np.append(
            np.bincount(passages.term_counts()[0].values, minlength=num_terms),
            len(passages),
        )

    corpus_df = stored(map_texts(texts_df, pack_terms, "text binary"))
    *frequencies, num_passages = sum_over_texts(
        corpus_df, count_passages, (num_terms + 1,)
    )
    weights = np.log((2 + num_passages) / (1 + np.array(frequencies)))
    weights[NO_WORD], weights[OTHER_WORD] = 0, np.median(weights[FIRST_TERM:])
    is_common = _are_common_phrases(
        normalized_texts,
        questions.holding(weights[questions.values]),
        settings.max_chance,
    )
    chunks = _ItemChunks(questions.where(~is_common[questions.owners()]))
    if not len(chunks.passages):
        return texts_df.sparkSession.createDataFrame([], schema)

    def multiply_gram(probes: np.ndarray) -> np.ndarray:
        corpus_product = sum_over_texts(
            corpus_df,
            lambda packed: Passages(unpack_terms(packed), 2).gram_times(
                weights, probes
            ),
            probes.shape,
        )
        return corpus_product / max(num_passages, 1) + chunks.passages.gram_times(
            weights, probes
        ) / len(chunks.passages)

    _, basis = randomised_svd(
        multiply_gram, num_terms, settings.rank, settings.svd_passes
    )
    retriever = _Retriever(chunks, weights, basis, settings.min_closeness)
    items = [
        _BenchmarkItem(questions[row].tolist(), answers[row].tolist(), weights)
        for row in range(len(block))
    ]
    item_ids = block["item_id"].combine_chunks()

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            words = unpack_terms(batch["text"])
            best_matches = {}
            for (row, item_index, start), cosine in retriever.candidates(words).items():
                if match := items[item_index].check(words[row], start, settings):
                    best_matches[row, item_index] = max(
                        (*match, cosine), best_matches.get((row, item_index), ())
                    )
            if best_matches:
                rows, item_indices = map(list, zip(*best_matches))
                columns = [
                    *batch.drop_columns("text").take(rows).columns,
                    item_ids.take(item_indices),
                    *zip(*best_matches.values()),
                ]
                names = [
                    "doc_id",
                    "text_hash",
                    "item_id",
                    "lcs_share",
                    "weight_share",
                    "kind",
                    "cosine",
                ]
                yield pa.record_batch(columns, names=names)

    return corpus_df.mapInArrow(find_matches, schema)


def _are_common_phrases(
    normalized_texts: RaggedArray, weights: RaggedArray, max_chance: float
) -> np.ndarray:
    """Flag short items whose words, judging by their IDF `weights`, are common enough to match by chance."""
    is_short = (
        normalized_texts.where(normalized_texts.values != ord(" ")).lengths
        < _COMMON_PHRASE_BYTES
    )
    return is_short & (
        _random_match_probability(weights.sums(), weights.lengths - 1) > max_chance
    )


def _random_match_probability(
    total_idf: np.ndarray | float, num_fixed: np.ndarray | int
) -> np.ndarray | float:
    """Estimate the probability that a passage contains words of weight `total_idf`, `num_fixed` at fixed positions."""
    return np.exp(-total_idf - num_fixed * math.log(2 * STRIDE))


class _ItemChunks:
    """Items split into chunks of one stride. An item's last chunk overlaps the previous one to reach full length."""

    def __init__(self, items: RaggedArray):
        chunk_counts = -(-items.lengths // STRIDE)
        self.items = np.repeat(np.arange(len(items)), chunk_counts)
        lengths = np.minimum(items.lengths[self.items], STRIDE)
        self.starts = np.minimum(
            concat_ranges(0, chunk_counts) * STRIDE, items.lengths[self.items] - lengths
        )
        words = items.values[
            concat_ranges(items.starts[self.items] + self.starts, lengths)
        ]
        self.passages = Passages(RaggedArray.of_lengths(words, lengths), 1)


class _Retriever:
    """Cosine similarity search between passages and item chunks in the latent space."""

    def __init__(
        self,
        parts: _ItemChunks,
        weights: np.ndarray,
        basis: np.ndarray,
        min_closeness: float,
    ):
        self._parts = parts
        self._weights = weights
        self._min_closeness = min_closeness
        self._projection = matching_weights(weights) * basis
        latent = parts.passages.times(self._projection)
        self._lengths = np.maximum(np.linalg.norm(latent, axis=1), 1e-6)
        # Scale so that a passage containing a chunk and no other related text scores 1.
        self._probes = (latent / self._lengths[:, None] ** 2).T

    def candidates(self, texts: RaggedArray) -> dict[tuple[int, int, int], float]:
        """Return each candidate's cosine similarity, keyed by text, item and the item's earliest word offset."""
        passages, best_cosines = Passages(texts, 2), {}
        latent = passages.times(self._projection)
        batch_size = max(64, _COSINES_PER_CHUNK // len(self._lengths))
        for offset in range(0, len(passages), batch_size):
            scores = latent[offset : offset + batch_size] @ self._probes
            rows, chunks = np.divmod(
                np.flatnonzero(scores >= self._min_closeness), len(self._lengths)
            )
            cosines = (
                scores[rows, chunks]
                * self._lengths[chunks]
                / np.linalg.norm(latent[offset + rows], axis=1)
            )
            starts = passages.starts[offset + rows] - self._parts.starts[chunks]
            keys = np.column_stack(
                [passages.owners[offset + rows], self._parts.items[chunks], starts]
            )
            for key, cosine in zip(map(tuple, keys.tolist()), cosines.tolist()):
                best_cosines[key] = max(cosine, best_cosines.get(key, 0))
        return best_cosines


class _BenchmarkItem:
    """A benchmark item preprocessed for word-level verification."""

    def __init__(self, words: list[int], answer: list[int], weights: np.ndarray):
        self._length, self._weights = len(words), weights
        self._places = _build_position_masks(words)
        self._answer = answer or words[-_SUFFIX_WORDS:]
        term_weights = 1 + weights[list(self._places)]
        self._shares = dict(
            zip(self._places, (term_weights / term_weights.sum()).tolist())
        )

    def check(
        self, text: np.ndarray, start: int, settings: DecontaminationSettings
    ) -> tuple[float, float, str] | None:
        """Return `(lcs_share, weight_share, kind)` for a match near `start`, or None if there is none.

        The search region is padded by half the item's length on each side.
        """
        margin = self._length // 2
        region = text[
            max(start - margin, 0) : start
            + STRIDE
            + self._length
            + margin
            + len(self._answer)
        ].tolist()
        matched = self._shares.keys() & region
        weight_share = min(math.fsum(self._shares[term] for term in matched), 1.0)
        is_related = weight_share >= settings.min_weight_share
        if not is_related and sum(term in matched for term in region) < min(
            self._length, settings.min_excerpt_words
        ):
            return None
        lcs_length = _lcs_length(self._places, self._length, region)
        run_length = _longest_common_run_length(self._places, region)
        is_paraphrase = (
            lcs_length >= settings.min_lcs_share * self._length
            or weight_share >= settings.min_reordered_share
        )
        if run_length == self._length:
            kind = "copy"
        elif (
            is_related
            and is_paraphrase
            and self._is_telling(matched, run_length, [], settings.max_chance)
        ):
            kind = "paraphrase"
        elif is_related and self._is_answered(
            region, matched, run_length, settings.max_chance
        ):
            kind = "answer"
        elif run_length >= settings.min_excerpt_words:
            kind = "excerpt"
        else:
            return None
        return lcs_length / self._length, weight_share, kind

    def _is_answered(
        self, region: list[int], matched: set[int], run_length: int, max_chance: float
    ) -> bool:
        has_answer = _longest_common_run_length(
            _build_position_masks(self._answer), region
        ) == len(self._answer)
        return has_answer and self._is_telling(
            matched, run_length, self._answer, max_chance
        )

    def _is_telling(
        self, matched: set[int], run_length: int, answer: list[int], max_chance: float
    ) -> bool:
        """Return whether the `matched` terms (`run_length` consecutive) and `answer` are an unlikely chance match."""
        extra_terms = set(answer) - matched
        total_idf = math.fsum(self._weights[term] for term in matched | extra_terms)
        return (
            len(matched) >= _SUFFICIENT_WORDS
            or _random_match_probability(
                total_idf, run_length - 1 + max(len(extra_terms) - 1, 0)
            )
            <= max_chance
        )


def _build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each distinct word to a bitmask of its positions."""
    masks = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _lcs_length(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Return the longest common subsequence length using bit-parallel dynamic programming (Hyyrö, 2004)."""
    row = full_mask = (1 << length) - 1
    for word in words:
        if matches := row & position_masks.get(word, 0):
            row = (row + matches | row - matches) & full_mask
    return length - row.bit_count()


def _longest_common_run_length(
    position_masks: dict[int, int], words: Sequence[int]
) -> int:
    """Return the length of the longest run of `words` that occurs at consecutive positions in `position_masks`."""
    runs, length = {
        end: position_masks[word]
        for end, word in enumerate(words)
        if word in position_masks
    }, 0
    while runs:
        runs = {
            end: extended
            for end, mask in runs.items()
            if (extended := mask & runs.get(end - 1, 0) << 1)
        }
        length += 1
    return length
