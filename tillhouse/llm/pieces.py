"""SentencePiece byte-pair encoding (BPE) and decoding, producing the same token ids as the sentencepiece library.

The distinct words of a batch are stored in one flat symbol array. In each round, every word merges its best-ranked pair
(the leftmost on ties), and words with no mergeable pair are dropped from later rounds. No shuffle is needed. Each input
row produces one output row, even if its `doc_id` is null or duplicated.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from tillhouse.llm.corpus import map_texts, sanitized_text
from tillhouse.llm.ragged import IntHashTable, RaggedArray, concat_ranges, batch_slices
from tillhouse.llm.vocabulary import PreTokenizer, Vocabulary

# Vectorised merging takes one round per merge. Words longer than this use a heap to make the same merges in O(n log n).
_LONG_WORD = 1024

_REMOVED = -1
_IDS_PER_SLICE = 2**20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the token `ids` of each text, without BOS or EOS tokens. Empty text gives an empty list."""
    encoder = Encoder(vocabulary)
    texts = docs.select("doc_id", sanitized_text())
    return map_texts(texts, lambda batch: [encoder(batch).to_lists()], "ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. Null ids are skipped; a null list is treated as empty."""
    decoder = Decoder(vocabulary)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = batch_slices(id_lists.value_lengths().to_numpy(), _IDS_PER_SLICE)
        return pa.concat_arrays(
            [decoder(RaggedArray.of_lists(id_lists[rows])) for rows in slices]
        )

    ids = coalesce(array_compact("ids"), array().cast("array<int>"))
    return encoded.select("doc_id", decode_ids(ids).alias("text"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode`, but also decode the ids into a `decoded` column in the same pass."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids.to_lists(), decoder(ids)]

    texts = docs.select("doc_id", sanitized_text())
    return map_texts(texts, encode_and_decode, "ids array<int>, decoded string")


class Encoder:
    """Encodes a batch of texts as token ids."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.scores_are_ranks:
            raise ValueError(
                "merging needs a byte-pair vocabulary, and this is a unigram one"
            )
        pieces = vocabulary.pieces
        self._size = len(vocabulary.surfaces)
        self._pairs = {
            pieces[piece[:split_at]] * self._size + pieces[piece[split_at:]]: piece_id
            for piece, piece_id in pieces.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in pieces and piece[split_at:] in pieces
        }
        self._merged = IntHashTable.of(self._pairs)
        self._characters = IntHashTable.of(
            {
                ord(piece): piece_id
                for piece, piece_id in pieces.items()
                if len(piece) == 1
            }
        )
        # Append a sentinel rank, indexed by id -1, for pairs that cannot be merged.
        self._ranks = np.append(
            np.unique(-vocabulary.scores, return_inverse=True)[1], self._size
        )
        self._byte_ids = vocabulary.byte_ids
        self._split = PreTokenizer(vocabulary)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        distinct_words, word_indices = self._split(texts)
        words = self._symbols(distinct_words)
        is_long = words.lengths > _LONG_WORD
        self._merge_in_rounds(
            words.values, words.starts[~is_long], words.lengths[~is_long]
        )
        for word_idx in np.flatnonzero(is_long):
            words[word_idx][:] = self._merge_from_heap(words[word_idx].tolist())
        ids = (
            words.holding(words.values.astype(np.int32))
            .where(words.values != _REMOVED)
            .take(word_indices.values)
        )
        return RaggedArray(ids.values, ids.offsets[word_indices.offsets])

    def _symbols(self, words: pa.StringArray) -> RaggedArray:
        """Return one symbol per character, falling back to one per byte for out-of-vocabulary characters."""
        utf8 = RaggedArray.of_bytes(words)
        is_char_start = (utf8.values & 0xC0) != 0x80
        char_ids = self._characters[
            RaggedArray.of_code_points(words).values.astype(np.int64)
        ][np.cumsum(is_char_start) - 1]
        return utf8.holding(
            np.where(char_ids < 0, self._byte_ids[utf8.values], char_ids)
        ).where(is_char_start | (char_ids < 0))

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges to the given words in place. The right symbol of each merged pair is set to `_REMOVED`."""
        positions = concat_ranges(starts, lengths)
        while len(positions):
            current = symbols[positions]
            ends = np.cumsum(lengths)
            merged = self._merged[current * self._size + np.roll(current, -1)]
            merged[ends - 1] = -1
            best = np.minimum.reduceat(
                self._ranks[merged] << 32 | np.arange(len(positions)), ends - lengths
            )
            has_pair = best >> 32 < self._size
            left = best[has_pair] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = (
                merged[left],
                _REMOVED,
            )
            is_active = np.repeat(has_pair, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_pair] - 1

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def lookup_merge(left: int) -> int | None:
            if left < 0 or symbols[left] == _REMOVED or next_pos[left] == end:
                return None
            return self._pairs.get(symbols[left] * self._size + symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (self._ranks.item(piece_id), left, piece_id))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                symbols[left], symbols[right] = piece_id, _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols


class Decoder:
    """Decodes lists of token ids to text. Control tokens are skipped; out-of-vocabulary ids map to the unknown piece."""

    def __init__(self, vocabulary: Vocabulary):
        leading_surfaces = list(vocabulary.surfaces)
        for piece_id in vocabulary.pieces.values():
            leading_surfaces[piece_id] = leading_surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(
            [*vocabulary.surfaces, *leading_surfaces], pa.binary()
        )
        self._is_spoken = np.array([bool(surface) for surface in vocabulary.surfaces])
        self._unknown_id = vocabulary.unknown_id

    def __call__(self, ids: RaggedArray) -> pa.StringArray:
        vocab_size = len(self._is_spoken)
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, self._unknown_id
        )
        surface_ids = ids.holding(valid_ids).where(self._is_spoken[valid_ids])
        surface_ids.values[surface_ids.starts[surface_ids.lengths > 0]] += vocab_size
        token_bytes = RaggedArray.of_bytes(self._surfaces.take(surface_ids.values))
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[surface_ids.offsets]
        ).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
            )
