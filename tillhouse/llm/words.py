"""Split a batch of texts into words, represented as strings or 64-bit hashes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import RaggedArray, fmix64, concat_ranges

_SPACE = ord(" ")

# Non-ASCII whitespace and punctuation: Latin-1 symbols, General Punctuation, and the most common CJK marks.
_UNICODE_PUNCTUATION = (
    r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}\x{ff01}\x{ff0c}\x{ff1f}]"
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize_case_and_whitespace(texts: pa.Array) -> RaggedArray:
    """Return each text's bytes with A-Z lowercased, ASCII whitespace replaced by spaces, and a space appended."""
    return _normalize_bytes(texts, string.whitespace)


def normalize_case_and_punctuation(texts: pa.Array) -> RaggedArray:
    """Like `normalize_case_and_whitespace`, but lowercase all scripts and also replace punctuation with spaces."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return _normalize_bytes(cleaned, string.whitespace + string.punctuation)


def normalize_whitespace(texts: pa.Array) -> RaggedArray:
    """Like `normalize_case_and_whitespace`, but preserve case."""
    return _normalize_bytes(texts, string.whitespace, capitals="")


def _normalize_bytes(
    texts: pa.Array, separators: str, capitals: str = string.ascii_uppercase
) -> RaggedArray:
    from_chars = capitals + separators
    to_chars = capitals.lower() + " " * len(separators)
    padded = RaggedArray.of_bytes(pc.binary_join_element_wise(texts, "", " "))
    normalized = padded.values.tobytes().translate(
        bytes.maketrans(from_chars.encode(), to_chars.encode())
    )
    return padded.holding(np.frombuffer(normalized, np.uint8))


def _word_bounds(normalized: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word start positions, word lengths, and each text's offset into those arrays."""
    boundaries = np.flatnonzero(np.diff(normalized.values != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    return (
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, normalized.offsets),
    )


def dictionary_encode_words(
    normalized: RaggedArray,
) -> tuple[pa.StringArray, RaggedArray]:
    """Return the distinct words in the normalized texts, and each text as indices into them."""
    _, lengths, offsets = _word_bounds(normalized)
    words = (
        RaggedArray.of_lengths(normalized.values[normalized.values != _SPACE], lengths)
        .to_binary()
        .dictionary_encode()
    )
    return words.dictionary.cast(pa.string()), RaggedArray(
        words.indices.to_numpy(), offsets
    )


def hash_words(normalized: RaggedArray) -> RaggedArray:
    """Return the word hashes of each normalized text. Words are hashed in full, in 8-byte blocks."""
    starts, lengths, offsets = _word_bounds(normalized)
    padded = np.append(normalized.values, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(normalized.values), "<u8", padded, strides=(1,))
    hashes = fmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_word_indices] += RaggedArray.of_lengths(
        fmix64(tail_blocks + fmix64(byte_offsets.view(np.uint64))), tail_counts
    ).sums()
    return RaggedArray(hashes, offsets)
