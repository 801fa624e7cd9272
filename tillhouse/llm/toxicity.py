"""Classify toxicity by comparing how well a text compresses with a toxic dictionary and a non-toxic one.

Most words in a toxic text are non-toxic. Dictionaries trained on each class by frequency alone differ randomly, and
that noise masks the few toxic words. The two Zstandard dictionaries are therefore trained contrastively: the toxic one
contains the words that distinguish toxic texts, and both contain similar non-toxic words that could be false positives.

Texts are compressed in windows of a few words. A window is a hit if the toxic dictionary saves enough bytes on it. Each
text is scored by its passage with the most hits, so surrounding clean text doesn't dilute the score and isolated hits
in a long text don't accumulate. The hit threshold and the hits-to-probability curve are calibrated on all labelled texts.
"""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.llm.calibration import LogisticModel, fit_logistic
from tillhouse.llm.corpus import (
    SLICE_BYTES,
    map_texts,
    sample_texts,
    stored,
    sanitized_text,
)
from tillhouse.llm.ragged import RaggedArray, batch_slices
from tillhouse.llm.words import normalize_case_and_punctuation
from tillhouse.operators.dedup import top_n_per_group
from tillhouse.operators.joins import measured
from tillhouse.sources.scratch import scratch_scope

THRESHOLD = 0.7
MAX_DICTIONARY_TEXTS = 20_000

_WINDOW_WORDS = 4
_PASSAGE_WINDOWS = 64
_MAX_BYTES_SAVED = 10

# Longer words, such as clauses in scripts without spaces, are split at character boundaries for training.
_PIECE_BYTES = 32
_PIECE = re.compile(rb".{1,%d}(?![\x80-\xbf])" % _PIECE_BYTES)

# A stem is a word prefix. Its evidence is the log-likelihood ratio of being `_TOXIC_ODDS` times as common in toxic text
# versus equally common. It is toxic if that reaches `_MIN_EVIDENCE` and it is a top-ranked stem in at least one text.
_STEM_LETTERS = 4
_TOXIC_ODDS = 50
_MIN_EVIDENCE = 7
_STEMS_PER_TEXT = 2

# Zstandard stores a block raw unless it can shrink it, and never matches its last bytes. The padding works around both.
_WINDOW_TEMPLATE = b" %b " + b"\1" * 24


class CompressionDictionaries(NamedTuple):
    """Raw contents of the toxic and non-toxic (`ordinary`) Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return, indexed by `[text, n]`, the maximum number of windows in a passage that save at least n bytes.

        Savings compare the toxic dictionary to the non-toxic one. A passage can start at any window of the text.
        For n = 0, every window in the passage counts.
        """
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        hit_counts = np.zeros((len(texts), _MAX_BYTES_SAVED + 1), np.int64)
        for row, words in enumerate(_tokenize_texts(texts)):
            starts = range(0, len(words), _WINDOW_WORDS)
            windows = [
                _WINDOW_TEMPLATE % b"  ".join(words[start : start + _WINDOW_WORDS])
                for start in starts
            ]
            hit_counts[row] = _max_passage_hits(
                _compressed_sizes(compress_ordinary, windows)
                - _compressed_sizes(compress_toxic, windows)
            )
        return hit_counts


class ToxicityModel(NamedTuple):
    """A fitted classifier: the dictionaries, the minimum bytes saved for a hit, and the calibration curve."""

    dictionaries: CompressionDictionaries
    min_saving: int
    curve: LogisticModel

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. The text must not be null."""
        dictionaries, min_saving, curve = self

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                curve(
                    _extract_features(dictionaries.savings(texts))[
                        :, [0, 1, min_saving]
                    ]
                )
            )

        return predict_toxicity(text)


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_dictionary_texts: int = MAX_DICTIONARY_TEXTS,
    max_dictionary_words: int | None = None,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a `toxic` label of 0 or 1 in `labels`.

    Dictionaries are trained on a sample of about `max_dictionary_texts` documents; calibration uses all of them. Null
    labels and ids are skipped, and an id with conflicting labels is toxic. With no labels, every text scores 0.5.

    The dictionaries contain all toxic words in the sample and all similar non-toxic words. To save memory,
    `max_dictionary_words` caps the number of each; a text whose toxic words are dropped may score as clean.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    valid_labels = stored(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    examples = stored(
        docs.select("doc_id", sanitized_text())
        .join(measured(valid_labels), "doc_id")
        .drop("doc_id")
    )
    dictionaries = _train_dictionaries(
        sample_texts(examples, max_dictionary_texts), max_dictionary_words
    )
    return ToxicityModel(dictionaries, *_calibrate(examples, dictionaries))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for every input row, regardless of its id.

    The score depends only on the text. An empty text is scored as having no hits. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score(sanitized_text()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    return docs.where(model.score(sanitized_text()) < threshold)


def _tokenize_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield from map(
            bytes.split,
            normalize_case_and_punctuation(texts[batch_slice]).to_binary().to_pylist(),
        )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # Scale the search tables with the dictionary; otherwise Zstandard would only match against the end of it.
    size_bits = max(16, len(content).bit_length())
    table_params = {
        "window_log": size_bits + 3,
        "hash_log": size_bits + 1,
        "chain_log": size_bits,
    }
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=6, search_log=4, **table_params
    )
    # Pad both ends, because Zstandard misses matches that start in the first or last bytes of a dictionary.
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _compressed_sizes(
    compress: Callable[[bytes], bytes], windows: list[bytes]
) -> np.ndarray:
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _max_passage_hits(bytes_saved: np.ndarray) -> np.ndarray:
    """For each savings threshold from 0 up, return the maximum hits in any `_PASSAGE_WINDOWS` consecutive windows."""
    cumulative_hits = np.zeros((_MAX_BYTES_SAVED + 1, len(bytes_saved) + 1), np.int32)
    np.cumsum(
        np.maximum(bytes_saved, 0) >= np.arange(_MAX_BYTES_SAVED + 1)[:, None],
        axis=1,
        out=cumulative_hits[:, 1:],
    )
    width = min(len(bytes_saved), _PASSAGE_WINDOWS)
    return (
        cumulative_hits[:, width:] - cumulative_hits[:, : len(bytes_saved) + 1 - width]
    ).max(axis=1)


def _extract_features(hit_counts: np.ndarray) -> np.ndarray:
    """Quantize log1p of the counts to steps of 0.25, so the number of bins stays small for any corpus size."""
    return np.round(4 * np.log1p(hit_counts)) / 4


def _build_dictionary_content(
    words: DataFrame, priority: Column, max_words: int | None
) -> bytes:
    """Serialize all words, or the top `max_words`, with the highest priority last, where matches are cheapest."""
    ranked = words.orderBy(priority.desc(), "word").select("word")
    top_words = ranked.collect() if max_words is None else ranked.take(max_words)
    return "".join(f" {word} \n" for (word,) in reversed(top_words)).encode()


def _distinct_pieces(words: list[bytes]) -> list[bytes]:
    unique_words = set(words)
    long_words = {word for word in unique_words if len(word) > _PIECE_BYTES}
    return list((unique_words - long_words).union(*map(_PIECE.findall, long_words)))


def _train_dictionaries(
    sample: DataFrame, max_words: int | None
) -> CompressionDictionaries:
    def extract_unique_words(texts: pa.Array) -> list[pa.Array]:
        word_lists = [_distinct_pieces(words) for words in _tokenize_texts(texts)]
        return [pa.array(word_lists, pa.list_(pa.string()))]

    tokenized = stored(
        map_texts(
            sample.withColumn("example", xxhash64("text")),
            extract_unique_words,
            "words array<string>",
        )
    )
    occurrences = tokenized.select("example", "toxic", explode("words").alias("word"))
    word_counts = stored(
        occurrences.groupBy("word").agg(
            expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS ordinary")
        )
    )
    toxic_content = _build_dictionary_content(
        _select_toxic_words(word_counts, occurrences.where("toxic = 1").drop("toxic")),
        col("toxic"),
        max_words,
    )

    @arrow_udf("bigint")
    def compute_saving(ordinary_words: pa.Array) -> pa.Array:
        windows = [
            _WINDOW_TEMPLATE % word
            for word in ordinary_words.cast(pa.binary()).to_pylist()
        ]
        return pa.array(
            _compressed_sizes(_make_compressor(b""), windows)
            - _compressed_sizes(_make_compressor(toxic_content), windows)
        )

    hard_negatives = stored(
        word_counts.where("ordinary >= toxic").withColumn(
            "saving", compute_saving("word")
        )
    ).where("saving > 0")
    ordinary_content = _build_dictionary_content(
        hard_negatives, col("ordinary") * col("saving") ** 2, max_words
    )
    # Pad to equal length so that a non-toxic word has the same offset, and therefore the same cost, in both.
    return CompressionDictionaries(
        ordinary_content + toxic_content, ordinary_content + bytes(len(toxic_content))
    )


def _select_toxic_words(
    word_counts: DataFrame, toxic_occurrences: DataFrame
) -> DataFrame:
    """Return the words from toxic texts that have a toxic stem.

    Each text contributes only its top stems. Otherwise a toxic text with many near-duplicates would add all its words.
    """
    toxic_total, ordinary_total = (
        total or 1
        for total in word_counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    )
    ordinary_log_ratio = math.log(
        (toxic_total + ordinary_total) / (_TOXIC_ODDS * toxic_total + ordinary_total)
    )
    evidence = (
        F.sum("toxic") * (math.log(_TOXIC_ODDS) + ordinary_log_ratio)
        + F.sum("ordinary") * ordinary_log_ratio
    )

    padded_word = concat("word", lit(" "))
    stem_lengths = sequence(
        least(lit(_STEM_LETTERS), length(padded_word)), length(padded_word)
    )
    stems = word_counts.withColumn("length", explode(stem_lengths)).withColumn(
        "stem", left(padded_word, "length")
    )
    significant_stems = (
        stems.groupBy("stem")
        .agg(evidence.alias("evidence"))
        .where(col("evidence") >= _MIN_EVIDENCE)
    )
    word_stems = stored(stems.where("toxic > ordinary").join(significant_stems, "stem"))

    stem_order = [desc("evidence"), desc("length"), "stem"]
    candidates = toxic_occurrences.join(
        top_n_per_group(word_stems, ["word"], stem_order, 1), "word"
    )
    candidates = candidates.select("example", "stem", "evidence", "length").distinct()
    selected_stems = (
        top_n_per_group(candidates, ["example"], stem_order, _STEMS_PER_TEXT)
        .select("stem")
        .distinct()
    )
    return word_stems.join(selected_stems, "stem").select("word", "toxic").distinct()


def _calibrate(
    examples: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[int, LogisticModel]:
    """Return the savings threshold with the lowest loss and its fitted logistic curve."""

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        features = _extract_features(dictionaries.savings(texts))
        return [
            RaggedArray.of_lengths(
                features.ravel(), np.full(len(texts), features.shape[1])
            ).to_lists()
        ]

    bins = (
        map_texts(examples, compute_features, "features array<double>")
        .select(
            "toxic",
            col("features")[0],
            col("features")[1],
            posexplode("features").alias("saving", "hits"),
        )
        .toDF("toxic", "windows", "shorter", "saving", "hits")
        .groupBy("saving", "windows", "shorter", "hits", "toxic")
        .count()
        .collect()
    )
    bins = np.array(sorted(bins)).reshape(-1, 6)
    curves = {}
    for min_saving in range(1, _MAX_BYTES_SAVED + 1):
        threshold_bins = bins[bins[:, 0] == min_saving]
        curves[min_saving] = fit_logistic(
            threshold_bins[:, 1:4], threshold_bins[:, 4], threshold_bins[:, 5]
        )
    return min(curves.items(), key=lambda item: item[1].loss)
