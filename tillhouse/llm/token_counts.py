"""Count tokens per document under a unigram vocabulary without materializing the tokens.

The distinct pre-tokens in each batch are inserted into a trie. The Viterbi forward score depends only on the byte
prefix, so it is computed once per trie node, and each pre-token's terminal node holds its token count.
"""

import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillhouse.llm.corpus import WIDE_SLICE_BYTES, map_texts, sanitized_text
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.vocabulary import PieceTrie, PreTokenizer, Vocabulary

# Past this many bytes a pre-token no longer shares its trie branch, so vectorizing each level isn't worth the overhead.
_LONG_WORD = 1024


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes`, and the `n_tokens` and natural `log_probability` of each text's best segmentation.

    Empty texts have no tokens. Ties go to the segmentation with the shorter last piece. Each input row produces
    one output row, even if its `doc_id` is null or duplicated. No shuffle is required.
    """
    pre_tokenizer = PreTokenizer(vocabulary)
    trie = PieceTrie(vocabulary)
    log_probs = np.append(vocabulary.log_probabilities(), -np.inf)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        unique_words, word_indices = pre_tokenizer(texts)
        word_stats = _viterbi_batch(RaggedArray.of_bytes(unique_words), trie, log_probs)
        return [
            word_indices.holding(values[word_indices.values]).sums()
            for values in word_stats
        ]

    texts_df = docs.select("doc_id", sanitized_text()).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    return map_texts(
        texts_df,
        count_batch_tokens,
        "n_tokens bigint, log_probability double",
        WIDE_SLICE_BYTES,
    )


def _viterbi_batch(
    words: RaggedArray, trie: PieceTrie, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token count and score, building and scoring the word trie one level at a time.

    Each level has one row per node. Column `j` tracks the candidate piece starting `j` bytes before the node: its
    state in the piece `trie`, and the score and token count of the best segmentation preceding it.
    """
    word_counts = np.zeros(len(words), np.int64)
    word_scores = np.zeros(len(words))
    for index in np.flatnonzero(words.lengths > _LONG_WORD):
        word_counts[index], word_scores[index] = _viterbi_single_word(
            words[index], trie, log_probs
        )

    active = np.flatnonzero(words.lengths <= _LONG_WORD)
    nodes = np.zeros(len(active), np.int64)
    states = np.full((1, 1), PieceTrie.ROOT)
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    for depth in range(words.lengths[active].max(initial=0)):
        edges, nodes = np.unique(
            nodes * 256 + words.values[words.starts[active] + depth],
            return_inverse=True,
        )
        parents, next_bytes = np.divmod(edges, 256)
        states = trie.step(states[parents], next_bytes[:, None])
        scores = scores[parents]
        counts = counts[parents]
        candidate_scores = scores + log_probs[trie.pieces(states)]
        best_indices = np.arange(len(edges)), candidate_scores.argmax(axis=1)
        node_scores = candidate_scores[best_indices]
        node_counts = counts[best_indices] + 1

        is_terminal = words.lengths[active] == depth + 1
        word_counts[active[is_terminal]] = node_counts[nodes[is_terminal]]
        word_scores[active[is_terminal]] = node_scores[nodes[is_terminal]]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]

        width = np.flatnonzero((states >= 0).any(axis=0))[-1] + 1
        states = np.column_stack(
            [np.full(len(edges), PieceTrie.ROOT), states[:, :width]]
        )
        scores = np.column_stack([node_scores, scores[:, :width]])
        counts = np.column_stack([node_counts, counts[:, :width]])
    return word_counts, word_scores


def _viterbi_single_word(
    word: np.ndarray, trie: PieceTrie, log_probs: np.ndarray
) -> tuple[int, float]:
    """Return the token count and score of one long word, running Viterbi one matched piece at a time."""
    scores = array("d", [-math.inf]) * (len(word) + 1)
    counts = array("q", [0]) * (len(word) + 1)
    scores[0] = 0
    for start, end, piece_id in trie.matches(word):
        if (candidate_score := scores[start] + log_probs.item(piece_id)) >= scores[end]:
            scores[end], counts[end] = candidate_score, counts[start] + 1
    return counts[-1], scores[-1]
